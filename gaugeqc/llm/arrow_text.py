"""Arrow string columns as numpy byte buffers, and word hashes computed over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)
_INVERSES = np.ones(1, np.uint64)

# True for the bytes of words: digits, lower-case letters and all of UTF-8 beyond ASCII.
WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[ord("0") : ord("9") + 1] = True
WORD_BYTE[ord("a") : ord("z") + 1] = True
WORD_BYTE[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and len + 1 offsets. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about max_bytes; a longer text stays whole."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        inverse = np.uint64(pow(int(_FACTOR), -1, 2**64))
        steps = np.full(max(n, 2 * len(_POWERS)), _FACTOR)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
        steps[1:] = inverse
        _INVERSES = np.multiply.accumulate(steps)
    return _POWERS[:n], _INVERSES[:n]


def forget_powers() -> None:
    """Drop the stored powers; they take 16 bytes for each byte of the longest input so far, or twice that."""
    global _POWERS, _INVERSES
    _POWERS = _INVERSES = np.ones(1, np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every span, from running sums of one polynomial."""
    powers, inverses = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and len + 1 offsets of each text's words.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as a-z.
    """
    data, offsets = text_buffers(column)
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A word also ends where its text does.
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
