"""Benchmark decontamination: verbatim passages of test items in training documents.

Each task joins its documents into shards and sorts the places of a shard by the words that follow
them: a suffix array. Every suffix of every test item is then looked up by binary search, one word
further at a time, until nothing matches. That gives its longest verbatim match, and on the way all
places where a whole window of it stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import mix, slices, word_hashes
from gaugeqc.sources.tables import read_table

_PAIRS = 4_000_000
_SCHEMA = (
    "doc_id long, text_hash long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>, "
    "matches array<struct<start:long,n_words:long,item_id:string,item_start:long>>"
)


def _with_ends(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Texts of the given sizes on end, with a 0 after each."""
    out = np.zeros(len(values) + len(sizes), np.int32)
    out[np.arange(len(values)) + np.repeat(np.arange(len(sizes)), sizes)] = values
    return out


@dataclass(frozen=True)
class Benchmark:
    """Test items on end, each followed by a 0. Words are numbered from 1 by their place in vocabulary."""

    ids: np.ndarray  # sorted
    vocabulary: np.ndarray  # hashes
    common: np.ndarray  # whether a hash's last bits occur in the vocabulary
    words: np.ndarray
    item: np.ndarray  # number of the item at each word
    place: np.ndarray  # of each word in its item
    left: np.ndarray  # words up to the item's end
    window: np.ndarray

    @classmethod
    def prepare(cls, ids: list[str], texts: list[str], window: int) -> Benchmark:
        hashes, offsets = word_hashes(pa.array(texts, pa.string()))
        sizes = np.diff(offsets)
        vocabulary, number = np.unique(hashes, return_inverse=True)
        common = np.zeros(2 ** int(16 * len(vocabulary) + 1).bit_length(), bool)
        common[vocabulary & np.uint64(len(common) - 1)] = True
        names, item = np.unique(np.array(ids, object), return_inverse=True)
        place = np.arange(len(hashes)) - np.repeat(offsets[:-1], sizes)
        spread = lambda values: _with_ends(values, sizes)
        return cls(
            names, vocabulary, common, spread(number + 1), spread(np.repeat(item, sizes)), spread(place),
            spread(np.repeat(sizes, sizes) - place), spread(np.repeat(np.minimum(sizes, window), sizes)),
        )

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words; 0 for words of no item."""
        numbers = np.zeros(len(hashes), np.int32)
        at = np.flatnonzero(self.common[hashes & np.uint64(len(self.common) - 1)])
        if len(at):
            found = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
            numbers[at] = np.where(self.vocabulary[found] == hashes[at], found + 1, 0)
        return numbers


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """All places with a word, sorted by the depth words from there on. A 0 ends a suffix; one stands last.

    Every round sorts by twice as many words, and only places that are still tied.
    """
    order = np.flatnonzero(words)
    order = order[np.argsort(words[order])]
    first = np.diff(words[order], prepend=0) != 0
    rank = np.zeros(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0)) + 1
    length = 1
    while length < depth:
        tied = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(tied):
            break
        places = order[tied]
        keys = (rank[places] << 32) | rank[np.minimum(places + length, len(words) - 1)]
        by = np.argsort(keys)
        order[tied], keys = places[by], keys[by]
        first[tied] = np.diff(keys, prepend=-1) != 0
        rank[order[tied]] = np.maximum.accumulate(np.where(first[tied], tied, 0)) + 1
        length *= 2
    return order


def _bound(value: Callable, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each range low:high, over which value rises, where wanted first stands, or where it ends."""
    while (low < high).any():
        middle = (low + high) // 2
        lower = (value(middle) <= wanted) if after else (value(middle) < wanted)
        low, high = np.where((low < high) & lower, middle + 1, low), np.where((low < high) & ~lower, middle, high)
    return low


def search(tests: Benchmark, words: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Look up all suffixes of the tests in a suffix array.

    Returns the length of each one's longest match, a place where it stands, and the windows found:
    their places in tests and the ranges of order that start with them.
    """
    length, place = np.zeros(len(tests.words), np.int64), np.zeros(len(tests.words), np.int64)
    at, depth, windows = np.flatnonzero(tests.words), 0, []
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order))
    while len(at):
        wanted = tests.words[at + depth]

        def following(middle: np.ndarray) -> np.ndarray:
            # Ranges that are already empty may ask for places beyond the end.
            return words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)]

        low, high = _bound(following, low, high, wanted, False), _bound(following, low, high, wanted, True)
        found = low < high
        at, low, high, depth = at[found], low[found], high[found], depth + 1
        length[at], place[at] = depth, order[low]
        whole = tests.window[at] == depth
        windows.append(np.stack([at[whole], low[whole], high[whole]]))
        more = tests.left[at] > depth
        at, low, high = at[more], low[more], high[more]
    return length, place, np.concatenate(windows, axis=1) if windows else np.zeros((3, 0), np.int64)


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges on end, and which range each is of."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owner


def _documents_and_items(document: np.ndarray, group: np.ndarray, item: np.ndarray, window: np.ndarray, items: int) -> np.ndarray:
    """Distinct document * items + item, for windows (group) in documents and the items that have them.

    window is sorted and names the window of each item. Windows of equal items count as one.
    """
    starts = np.flatnonzero(np.diff(window, prepend=-1))
    sets = np.add.reduceat(mix(item.astype(np.uint64) + np.uint64(1)), starts) if len(starts) else np.zeros(0, np.uint64)
    _, same, number = np.unique(sets, return_index=True, return_inverse=True)
    pairs = np.unique(document * len(same) + number[group]) if len(same) else document
    document, group = np.divmod(pairs, max(len(same), 1))
    starts, stops = starts[same], np.append(starts[1:], len(item))[same]
    held = np.zeros(0, np.int64)
    parts = np.cumsum((stops - starts)[group]) // _PAIRS
    for part in np.unique(parts):
        chosen = parts == part
        at, owner = _ranges(starts[group[chosen]], stops[group[chosen]])
        held = np.union1d(held, document[chosen][owner] * items + item[at])
    return held


def _scan(tests: Benchmark, ids: pa.Array, hashes: pa.Array, words: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each document of a shard; words are those of all documents, each followed by a 0."""
    starts = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(words, int(tests.left.max(initial=0)))
    length, place, (at, low, high) = search(tests, words, order)

    # Equal windows of several items have the same range.
    window = tests.window[at]
    ranges, number = np.unique(np.stack([low, high, window]), axis=1, return_inverse=True)
    hits, group = _ranges(ranges[0], ranges[1])
    hits = order[hits]
    covering = np.bincount(hits, minlength=len(words) + 1) - np.bincount(hits + ranges[2][group], minlength=len(words) + 1)
    edges = np.diff(np.cumsum(covering) > 0, prepend=False)
    span = np.flatnonzero(edges).reshape(-1, 2)
    document = lambda places: np.searchsorted(starts, places, "right") - 1

    by = np.lexsort((tests.item[at], number.ravel()))
    distinct = np.flatnonzero(np.diff(number.ravel()[by] * len(tests.ids) + tests.item[at][by], prepend=-1))
    by = by[distinct]
    held = _documents_and_items(document(hits), group, tests.item[at][by].astype(np.int64), number.ravel()[by], len(tests.ids))

    # A match is part of a longer one if the one from the word before reaches as far.
    longest = np.flatnonzero((length >= tests.window) & (tests.words > 0) & (np.append(0, length[:-1]) <= length))
    longest = longest[np.argsort(place[longest], kind="stable")]

    def lists(owner: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32()), values)

    def structs(**columns) -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))

    owner, match = document(span[:, 0]), document(place[longest])
    return pa.RecordBatch.from_arrays(
        [
            ids, hashes, pa.array(sizes),
            lists(owner, structs(start=span[:, 0] - starts[owner], stop=span[:, 1] - starts[owner])),
            lists(held // max(len(tests.ids), 1), pa.array(tests.ids[held % max(len(tests.ids), 1)], pa.string())),
            lists(match, structs(
                start=place[longest] - starts[match], n_words=length[longest],
                item_id=pa.array(tests.ids[tests.item[longest]], pa.string()), item_start=tests.place[longest].astype(np.int64),
            )),
        ],
        ["doc_id", "text_hash", "n_words", "spans", "items", "matches"],
    )


def _pass(documents: DataFrame, tests: Benchmark, shard_words: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(tests)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests, held, size = shared.value, [], 0

        def shard() -> pa.RecordBatch:
            ids, hashes, words, sizes = zip(*held)
            return _scan(tests, pa.concat_arrays(ids), pa.concat_arrays(hashes), np.concatenate(words), np.concatenate(sizes))

        for batch in (part for whole in batches for part in slices(whole, "text")):
            hashes, offsets = word_hashes(batch.column("text"))
            sizes = np.diff(offsets)
            if held and size + len(hashes) > shard_words:
                yield shard()
                held, size = [], 0
            held.append((batch.column(0), batch.column(1), _with_ends(tests.number(hashes), sizes), sizes))
            size += len(hashes)
        if held:
            yield shard()

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, _SCHEMA)


def find_test_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 64_000_000, shard_words: int = 4_000_000
) -> DataFrame:
    """Find passages of benchmark (item_id, text) in documents (doc_id, text).

    A window is window words of an item in a row; an item of fewer words is one window, one without
    words has none. Words are runs of digits, letters and characters beyond ASCII, and A-Z count as
    a-z. Returns a row for each document: doc_id, text_hash, n_words, n_hit (words that a window
    covers), spans (stretches of them: start, and stop after the last), items (distinct ids, sorted, of
    items with a window there) and matches (longest verbatim matches of test suffixes that have one of
    their places here: start, n_words, item_id, item_start). A null text has no words. Documents equal
    in id and text give one row, others that share an id one each. Items that share an id count as one,
    and those without an id are named ''.

    The benchmark goes to all tasks in blocks of about block_bytes, and documents are read once for
    each block. Spans that several blocks find may overlap. A shard holds about shard_words words, and
    longer documents stay whole.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks, found = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1, None
    for number in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        part = _pass(documents, Benchmark.prepare([r["item_id"] for r in rows], [r["text"] for r in rows], window), shard_words)
        found = part if found is None else found.unionByName(part)
    joined = {name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name) for name in ("spans", "items", "matches")}
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["stop"] - F.greatest(span["start"], done["end"]), F.lit(0))).alias("n"),
            F.greatest(done["end"], span["stop"]).alias("end"),
        ),
        lambda done: done["n"],
    )
    merged = found.groupBy("doc_id", "text_hash").agg(F.max("n_words").alias("n_words"), *joined.values())
    return merged.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), *joined)


def remove_affected(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents in which find_test_items has found no window, with all their columns."""
    affected = found.where("n_hit > 0").select(F.col("doc_id").alias("affected_id"), F.col("text_hash").alias("affected_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("affected_id")) & (F.xxhash64("text") == F.col("affected_hash"))
    return documents.join(affected, same, "left_anti")


def longest_matches(found: DataFrame) -> DataFrame:
    """For each item found, its longest verbatim match and a document that has it."""
    matches = found.select("doc_id", F.explode("matches").alias("match"))
    longest = F.max_by(F.struct("doc_id", "match"), F.struct("match.n_words", -F.col("doc_id"), -F.col("match.start"))).alias("longest")
    return matches.groupBy("match.item_id").agg(longest).select(
        "item_id", "longest.match.item_start", "longest.match.n_words", "longest.doc_id", "longest.match.start"
    )


def find_test_items_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far each row of the documents table holds items of the benchmark table."""
    found = find_test_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
