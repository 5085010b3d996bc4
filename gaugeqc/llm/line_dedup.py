"""Line deduplication: text that stands in an earlier document is cut from later ones.

Documents that overlap are found by the lines they share, then aligned pair by pair with a
patience diff: lines that occur once in both are anchors, and what joins them into common blocks
follows. Blocks in another order are looked up. Passages of very many documents are cut where they
stand, without aligning each document with the first. A common block goes from the document with the
larger id, so its first copy always stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import LOWER, WORD_BYTE, slices, span_hashes, text_buffers
from gaugeqc.llm.memo import releasing_memory
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table

_WORD_BITS = 8  # a line's hash ends in its number of words, up to 255
_MOST_WORDS = 2**_WORD_BITS - 1
_SLICE_BYTES = 500_000  # of texts hashed at once; it takes some 70 times as much memory
_BLOCK_COLUMNS = ["doc_id", "text_hash", "earlier", "start", "end"]
_BLOCK_SCHEMA = ", ".join(f"{name} long" for name in _BLOCK_COLUMNS)


def line_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines in order, which also tell their words, and len + 1 offsets of each text's lines."""
    data, offsets = text_buffers(column)
    breaks = np.flatnonzero(data == ord("\n"))
    # A text of n line breaks has n + 1 lines: each starts with the text or behind a break.
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    inside = np.concatenate([[False], WORD_BYTE[LOWER[data]]])
    begins = inside[1:] & ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[1:][firsts]
    words = np.concatenate([[0], np.cumsum(begins)])
    counts = np.minimum(words[ends] - words[starts], _MOST_WORDS).astype(np.uint64)
    hashes = span_hashes(data, starts, ends) & ~np.uint64(_MOST_WORDS) | counts
    lines = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return hashes.view(np.int64), lines


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of pairs, sorted by their first number, in which the second one grows too."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        place = bisect_left(tops, value)
        before.append(at[place - 1] if place else -1)
        tops[place:place + 1] = [value]
        at[place:place + 1] = [i]
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of two lists of lines: start in a, start in b and length, in order."""
    matched: list[tuple[int, int]] = []
    ranges = [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {line: i for i, line in enumerate(a[a0:a1], a0) if in_a[line] == 1 and in_b.get(line) == 1}
        anchors = _increasing([(i, place[line]) for i, line in enumerate(b[b0:b1], b0) if line in place])
        if not anchors:
            # Without such lines the first common one has to do.
            first = next(((i, a.index(line, a0, a1)) for i, line in enumerate(b[b0:b1], b0) if line in in_a), None)
            if first is None:
                continue
            anchors = [first]
        edges = [(b0 - 1, a0 - 1), *anchors, (b1, a1)]
        matched += [(i, j) for j, i in anchors]
        for (j, i), (next_j, next_i) in zip(edges, edges[1:]):
            if next_i > i + 1 and next_j > j + 1:
                ranges.append((i + 1, next_i, j + 1, next_j))
    blocks: list[list[int]] = []
    for i, j in sorted(matched):
        if blocks and (i, j) == (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]):
            blocks[-1][2] += 1
        else:
            blocks.append([i, j, 1])
    return [tuple(block) for block in blocks]


def line_runs(lines: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of lines with least_words words: one from each line on, one up to each.

    No run leaves its text. Together they hold every line of every longer run.
    """
    words = np.concatenate([[0], np.cumsum(lines & _MOST_WORDS)])
    each = np.arange(len(lines))
    starts = np.concatenate([each, np.searchsorted(words, words[1:] - least_words, "right") - 1])
    ends = np.concatenate([np.searchsorted(words, words[:-1] + least_words), each + 1])
    text = np.tile(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), 2)
    inside = (starts >= offsets[text]) & (ends <= offsets[text + 1])
    return np.divmod(np.unique(starts[inside] * (len(lines) + 1) + ends[inside]), len(lines) + 1)


def _keyed_runs(lines: list[int], least_words: int) -> Iterator[tuple[int, int, int]]:
    """Hash, start and end of the shortest runs of one text, in order."""
    array = np.array(lines, np.int64)
    runs = line_runs(array, np.array([0, len(array)]), least_words)
    return zip(*(x.tolist() for x in (span_hashes(array, *runs), *runs)))


def repeats(a: list[int], b: list[int], least_words: int) -> Iterator[tuple[int, int]]:
    """Blocks of b, as start and end, that a has too, in whatever order.

    Aligning finds those that stand in the order of a. Where it leaves a line that a has, the
    runs of b are looked up among those of a, so no common run of least_words words stays.
    """
    left = np.ones(len(b), np.int64)
    for _, start, size in patience_blocks(a, b):
        if sum(line & _MOST_WORDS for line in b[start : start + size]) >= least_words:
            yield start, start + size
            left[start : start + size] = 0
    held = set(a)
    if not any(b[i] & _MOST_WORDS and b[i] in held for i in np.flatnonzero(left).tolist()):
        return
    place = {key: start for key, start, _ in _keyed_runs(a, least_words)}
    left, done = [0, *np.cumsum(left).tolist()], 0
    for key, start, end in _keyed_runs(b, least_words):
        if key in place and end > done and left[end] > left[max(start, done)]:
            shift = place[key] - start
            while end < len(b) and end + shift < len(a) and a[end + shift] == b[end]:
                end += 1
            yield start, end
            done = end


def _read_lines(documents: DataFrame) -> DataFrame:
    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE_BYTES)):
            hashes, offsets = line_hashes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes))], ["doc_id", "text_hash", "lines"]
            )

    columns = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return columns.mapInArrow(run, "doc_id long, text_hash long, lines array<long>")


def _worded_runs(hashes: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the shortest runs of lines with least_words words that start and end with a word."""
    starts, ends = line_runs(hashes, offsets, least_words)
    worded = (hashes[starts] & _MOST_WORDS > 0) & (hashes[ends - 1] & _MOST_WORDS > 0)
    return span_hashes(hashes, starts[worded], ends[worded]).view(np.int64), starts[worded], ends[worded]


def _shared_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """Runs that an earlier document has: doc_id, run, earlier (the first document with it) and places, in all documents."""

    @releasing_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("lines")
            offsets = column.offsets.to_numpy().astype(np.int64)
            keys, starts, _ = _worded_runs(column.flatten().to_numpy(), offsets - offsets[0], least_words)
            text = np.searchsorted(offsets - offsets[0], starts, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(keys)], ["doc_id", "run"])

    runs = lines.select("doc_id", "lines").mapInArrow(read, "doc_id long, run long")
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("earlier"), F.max("doc_id").alias("last"), F.count("*").alias("places"))
    return runs.join(firsts.where("earlier < last").drop("last"), "run").where("earlier < doc_id")


def _overlapping_pairs(lines: DataFrame, runs: DataFrame, rare: int) -> DataFrame:
    """Pairs (earlier, later) of documents that share a line or run of up to `rare` documents."""
    blocks = runs.where(F.col("places") <= rare).select("earlier", F.col("doc_id").alias("later"))
    held = lines.select("doc_id", F.explode(F.array_distinct("lines")).alias("line")).where(F.col("line").bitwiseAND(_MOST_WORDS) > 0)
    shared = held.groupBy("line").agg(F.count("*").alias("holders")).where(F.col("holders").between(2, rare))
    groups = held.join(shared, "line").groupBy("line").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    pairs = groups.select("ids", F.explode("ids").alias("earlier")).select("earlier", F.explode("ids").alias("later")).where("earlier < later")
    return blocks.unionByName(pairs).distinct()


def covered_blocks(lines: np.ndarray, firsts: dict[int, int], least_words: int) -> Iterator[tuple[int, int, int]]:
    """Blocks of a text that runs in firsts cover: the first one's document, start and end.

    Runs that overlap, or have only lines without words between them, make one block.
    """
    worded = np.concatenate([[0], np.cumsum(lines & _MOST_WORDS > 0)]).tolist()
    block = None
    for key, start, end in zip(*(x.tolist() for x in _worded_runs(lines, np.array([0, len(lines)]), least_words))):
        if key not in firsts:
            continue
        if block and worded[start] <= worded[block[2]]:
            block = (*block[:2], max(end, block[2]))
            continue
        if block:
            yield block
        block = (firsts[key], start, end)
    if block:
        yield block


def _cut_frequent(least_words: int):
    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                doc_id, text_hash = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                lines, runs, earlier = (batch.column(c)[i].values.to_numpy() for c in ("lines", "runs", "earlier"))
                firsts = dict(zip(runs.tolist(), earlier.tolist()))
                found += [(doc_id, text_hash, *block) for block in covered_blocks(lines, firsts, least_words)]
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], _BLOCK_COLUMNS)

    return run


def _align(least_words: int):
    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for earlier, later, text_hash, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                found += [(later, text_hash, earlier, start, end) for start, end in repeats(a, b, least_words)]
            if found:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*found))], _BLOCK_COLUMNS)

    return run


def repeated_blocks(documents: DataFrame, folder: str, least_words: int = 10, rare: int = 8) -> DataFrame:
    """Blocks of lines that stand in an earlier document too: doc_id, text_hash, earlier, start, end (lines from 0).

    A block has at least least_words words, as shorter ones may agree by chance. Documents that share
    a line or passage of up to `rare` documents are aligned. A passage that stands in more places is
    looked up in each document, so the first one that has it need not travel to all others.
    """
    spark, path = documents.sparkSession, join_path(folder, "lines")
    _read_lines(documents).withColumns({"digest": F.xxhash64("lines"), "check": F.xxhash64(F.lit(1), "lines")}).write.parquet(path)
    lines = spark.read.parquet(path)
    # Whole copies need no alignment, and only the first one can be the earlier document of others.
    firsts = lines.groupBy("digest", "check").agg(F.min("doc_id").alias("earlier"))
    path = join_path(folder, "firsts")
    lines.join(firsts, ["digest", "check"]).drop("digest", "check").write.parquet(path)
    lines = spark.read.parquet(path)
    words = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line.bitwiseAND(_MOST_WORDS))
    copies = lines.where((F.col("doc_id") > F.col("earlier")) & (words >= least_words)).select(
        "doc_id", "text_hash", "earlier", F.lit(0).cast("long").alias("start"), F.size("lines").cast("long").alias("end")
    )
    lines = lines.where("doc_id = earlier").drop("earlier")
    path = join_path(folder, "runs")
    _shared_runs(lines, least_words).write.parquet(path)
    runs = spark.read.parquet(path)
    frequent = runs.where(F.col("places") > rare).groupBy("doc_id").agg(F.collect_list(F.struct("run", "earlier")).alias("held"))
    looked_up = lines.join(frequent, "doc_id").select(
        "doc_id", "text_hash", "lines", F.col("held.run").alias("runs"), F.col("held.earlier").alias("earlier")
    ).mapInArrow(_cut_frequent(least_words), _BLOCK_SCHEMA)
    pairs = _overlapping_pairs(lines, runs, rare)
    side = lambda name, *more: lines.select(F.col("doc_id").alias(name), *more, F.col("lines").alias(f"{name}_lines"))
    both = pairs.join(side("earlier"), "earlier").join(side("later", "text_hash"), "later")
    aligned = both.select("earlier", "later", "text_hash", "earlier_lines", "later_lines").mapInArrow(_align(least_words), _BLOCK_SCHEMA)
    return copies.unionByName(looked_up).unionByName(aligned)


def remove_repeated_lines(documents: DataFrame, folder: str, least_words: int = 10, rare: int = 8) -> DataFrame:
    """Documents (doc_id, text) without the blocks of lines that an earlier document has.

    All columns stay; text is shortened, and lines_removed (long) and repeats_of (the earlier
    documents, sorted) are added, replacing columns of that name. A text of which nothing is left
    is empty. Null texts stay null. Rows that repeat a doc_id are not compared with each other, and
    each loses only what its own text repeats.
    """
    blocks = repeated_blocks(documents, folder, least_words, rare).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("blocks"), F.sort_array(F.collect_set("earlier")).alias("earlier_ids")
    ).select(F.col("doc_id").alias("block_doc_id"), F.col("text_hash").alias("block_text_hash"), F.struct("blocks", "earlier_ids").alias("repeated_blocks"))
    kept = [c for c in documents.columns if c not in ("lines_removed", "repeats_of")]
    joined = documents.select(*kept).join(blocks, (F.col("doc_id") == F.col("block_doc_id")) & (F.xxhash64("text") == F.col("block_text_hash")), "left")
    lines, stays = F.split("text", "\n", -1), lambda line, i: ~F.exists("repeated_blocks.blocks", lambda b: (i >= b.start) & (i < b.end))
    left = F.filter(lines, stays)
    changed = F.col("block_doc_id").isNotNull()
    return joined.select(
        *(F.when(changed, F.array_join(left, "\n")).otherwise(F.col("text")).alias("text") if c == "text" else c for c in kept),
        F.when(changed, F.size(lines) - F.size(left)).otherwise(0).cast("long").alias("lines_removed"),
        F.coalesce("repeated_blocks.earlier_ids", F.array().cast("array<long>")).alias("repeats_of"),
    )


def remove_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated blocks of lines from the documents table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(documents, scratch_path(spark, "lines"))
