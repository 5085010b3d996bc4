"""Chat formatting: turns of a conversation as one training text with loss spans.

A turn is written as `<turn>ROLE`, a line break, its text, `</turn>` and a line break. Inside
roles and texts a backslash is doubled and a control string gets one in front, so a text can
quote the template and still be read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import text_buffers

OPEN, CLOSE = "<turn>", "</turn>"
_CONSTANTS = (OPEN.encode(), b"\n", CLOSE.encode() + b"\n")
_TURN = re.compile(rb"<turn>((?:[^\\\n]|\\.)*+)\n((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)
_ESCAPED = re.compile(rb"\\(.)", re.S)
_SPANS = "array<struct<start: long, end: long>>"


def _escape(column: pa.Array) -> pa.Array:
    column = pc.replace_substring(pc.fill_null(column, ""), "\\", "\\\\")
    for control in (OPEN, CLOSE):
        column = pc.replace_substring(column, control, "\\" + control)
    return column


def _unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(lambda m: b"\n" if m[1] == b"n" else m[1], text) if b"\\" in text else text


def _assemble(rows: pa.Table, trained_role: str) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer; the offsets of turns in it, and where their texts start and end."""
    roles = pc.replace_substring(_escape(rows["role"].combine_chunks()), "\n", "\\n")
    sources = [text_buffers(roles), text_buffers(_escape(rows["text"].combine_chunks()))]
    head, gap, tail = _CONSTANTS
    pool = np.concatenate([np.frombuffer(head + gap + tail, np.uint8), *(data for data, _ in sources)])
    n = rows.num_rows
    start, length = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    start[:, 0], length[:, 0] = 0, len(head)
    start[:, 2], length[:, 2] = len(head), len(gap)
    start[:, 4], length[:, 4] = len(head) + len(gap), len(tail)
    base = len(head) + len(gap) + len(tail)
    for column, (data, offsets) in zip((1, 3), sources):
        start[:, column], length[:, column] = base + offsets[:-1], np.diff(offsets)
        base += len(data)
    ends = np.cumsum(length).reshape(n, 5)
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, np.uint8)
    # Scatter some turns at a time: the indices take sixteen bytes for each byte of text.
    cuts = [0, *(np.flatnonzero(np.diff(ends[:, -1] // 4_000_000)) + 1), n]
    for a, b in zip(cuts, cuts[1:]):
        sizes, left, right = length[a:b].ravel(), ends[a, 0] - length[a, 0], ends[b - 1, -1]
        shift = start[a:b].ravel() - (ends[a:b].ravel() - sizes)
        out[left:right] = pool[np.repeat(shift, sizes) + np.arange(left, right)]
    turns = np.concatenate([[0], ends[:, -1]])
    trained = pc.equal(pc.fill_null(rows["role"], ""), trained_role).to_numpy()
    return buffer, turns, np.where(trained, ends[:, 2], -1), ends[:, 3]


def _pieces(rows: pa.Table, first_part: int, trained_role: str) -> pa.RecordBatch:
    """One output row for each conversation in rows, which are sorted by conversation."""
    buffer, turns, text_start, text_end = _assemble(rows, trained_role)
    ids = rows["conv_id"].combine_chunks()
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    missing = ids.is_null().to_numpy(zero_copy_only=False)
    same |= missing[1:] & missing[:-1]
    starts = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(ids)]])
    piece = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    used = text_start >= 0
    shift = turns[starts[piece[used]]]
    spans = pa.StructArray.from_arrays([pa.array(text_start[used] - shift), pa.array(text_end[used] - shift)], ["start", "end"])
    span_offsets = np.concatenate([[0], np.cumsum(np.bincount(piece[used], minlength=len(starts) - 1))])
    part = np.zeros(len(starts) - 1, np.int32)
    part[0] = first_part
    texts = pa.StringArray.from_buffers(len(part), pa.py_buffer(turns[starts].astype(np.int32)), buffer)
    loss = pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(starts[:-1])), pa.array(part), texts, loss], ["conv_id", "part", "text", "loss_bytes"])


def format_conversations(
    conversations: DataFrame, trained_role: str = "assistant", part_bytes: int = 32_000_000
) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as conv_id, part, text, loss_bytes.

    loss_bytes lists the byte ranges of text that hold what trained_role said, without the
    template. A conversation is one row (part 0) unless it is longer than part_bytes; then it
    continues in further parts, cut where a batch of turns ends, so no conversation has to fit in memory.
    Turns follow `turn`, null first, ties role and text; a null role or text is empty, repeated rows are
    repeated turns, and rows without conv_id form one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = None, 0  # the turns of the last conversation, which may go on

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if held is not None:
                rows = pa.concat_tables([held, rows])
            if not rows.num_rows:
                continue
            last = rows["conv_id"][-1].as_py()
            ours = pc.is_null(rows["conv_id"]) if last is None else pc.fill_null(pc.equal(rows["conv_id"], last), False)
            first = pc.index(ours, True).as_py()
            if first:
                yield _pieces(rows.slice(0, first), part, trained_role)
                part = 0
            held = rows.slice(first)
            if held.nbytes > part_bytes:
                yield _pieces(held, part, trained_role)
                held, part = held.slice(held.num_rows), part + 1
        if held is not None and held.num_rows:
            yield _pieces(held, part, trained_role)

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, f"conv_id long, part int, text string, loss_bytes {_SPANS}")
    )


def read_turns(text: bytes) -> list[tuple[bytes, bytes]]:
    """The roles and texts of a formatted conversation, unescaped."""
    return [(_unescape(m[1]), _unescape(m[2])) for m in _TURN.finditer(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, to prove that nothing was lost.

    Takes the direct result of format_conversations, whose parts follow each other, and returns
    conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars, loss_sha256 (the trained texts on end) and formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        state: list | None = None

        def finish(state: list) -> list:
            return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

        for batch in batches:
            done = []
            for conv, part, text, spans in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if part == 0:
                    if state:
                        done.append(finish(state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[5] += len(text)
                text = text.encode()
                for role, said in read_turns(text):
                    state[1] += 1
                    state[2].update(b"%b\n%b\n" % (role, said))
                for span in spans:
                    said = _unescape(text[span["start"] : span["end"]])
                    state[3] += len(said.decode())
                    state[4].update(said)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in finish(state)], names)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
