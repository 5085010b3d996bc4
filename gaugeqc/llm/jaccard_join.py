"""N-gram Jaccard join by chosen paths: documents whose sets of five-word shingles are alike.

Documents with equal sets count as one. A few shingles of every set are sampled, by a hash so that
similar sets mostly sample the same ones, and documents that share one are put into a bucket. Small
buckets are compared at once; large ones are split again by a further shingle of each set, chosen by a
hash that differs from bucket to bucket. A set goes into one part only, so splitting never multiplies the
rows of a large group. As many shingles are sampled at first as it takes to find a pair at the threshold with
the wanted probability. Sketches only choose what is worth comparing: links are decided on whole
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.arrow_text import mix, slices, word_hashes
from gaugeqc.llm.groups import connected_components, in_blocks, links_to_roots, map_groups
from gaugeqc.llm.memo import releasing_memory
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table

_BITS = 46  # of a shingle's hash; the rest of a 64-bit integer numbers the texts of a slice
_BINS = 128
_STEPS = 64  # shingles of a set to split large buckets by
_LEVELS = 3
_SMALL_BUCKET = 64
_BLOCK = 512
_SLICE_BYTES = 500_000  # of texts shingled at once; it takes some 60 times as much memory
_SLACK = 0.15  # more than four standard errors of a sketch


def shingle_sets(column: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's shingles on end, and len + 1 offsets.

    A text of fewer words is one shingle, one without words has none.
    """
    hashes, offsets = word_hashes(column)
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    ends, padded = offsets[1:][text], np.append(hashes, np.zeros(words, np.uint64))
    joined = np.zeros(len(at), np.uint64)
    for i in range(words):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + np.where(at + i < ends, padded[at + i], np.uint64(0))
    keys = np.sort((text.astype(np.uint64) << np.uint64(_BITS)) | (mix(joined) >> np.uint64(64 - _BITS)))
    keys = keys[np.diff(keys, prepend=np.uint64(2**64 - 1)) != 0]
    text = keys >> np.uint64(_BITS)
    return keys & np.uint64(2**_BITS - 1), np.searchsorted(text, np.arange(len(sizes) + 1).astype(np.uint64))


def _first_picks(threshold: float, recall: float) -> int:
    """Shingles to sample at first, so that a pair at the threshold stays together on one path with probability recall.

    A tenth more than that takes on average, as the steps of two sets may agree less often than expected.
    """
    return math.ceil(-1.1 * math.log(1 - recall) / threshold**_LEVELS)


def _sketches(documents: DataFrame, words: int, first_picks: int) -> DataFrame:
    """doc_id, size and digest of the shingle set, a sketch of it, the shingles sampled at first, and steps to split by."""

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE_BYTES)):
            shingles, offsets = shingle_sets(batch.column("text"), words)
            sizes, n = np.diff(offsets), batch.num_rows
            text = np.repeat(np.arange(n), sizes)
            digests = []
            for seed in (1, 2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles * np.uint64(2) + np.uint64(seed << 60)))])
                digests.append(pa.array((sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)))
            # The least hash of each of 128 ranges; sorted sets have it first.
            bins = text * _BINS + (shingles >> np.uint64(_BITS - 7)).astype(np.int64)
            first = np.flatnonzero(np.diff(bins, prepend=-1))
            sketch = np.zeros(n * _BINS, np.uint16)
            sketch[bins[first]] = (mix(shingles[first]) % np.uint64(65535)).astype(np.uint16) + 1
            # A step is what the sketch has in the next range that is not empty.
            ranges = np.where(np.tile(sketch.reshape(n, _BINS), 2) != 0, np.arange(2 * _BINS, dtype=np.int16), np.int16(2 * _BINS - 1))
            following = np.minimum.accumulate(ranges[:, ::-1], axis=1)[:, ::-1][:, : _BINS : _BINS // _STEPS] % _BINS
            steps = np.take_along_axis(sketch.reshape(n, _BINS), following, axis=1).astype(np.int32)
            rolled = mix(shingles ^ np.uint64(0x632BE59BD9B4E019))
            limit = (np.minimum(first_picks / np.maximum(sizes, 1), 1) * 2.0**53)[text]
            chosen = np.flatnonzero((rolled >> np.uint64(11)).astype(np.float64) < limit)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[chosen], minlength=n))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(sizes), *digests,
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * _BINS), n, [None, pa.py_buffer(sketch)]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rolled[chosen].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * _STEPS, pa.int32()), pa.array(steps.ravel())),
                ],
                ["doc_id", "size", "digest_a", "digest_b", "sketch", "picks", "steps"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, digest_a long, digest_b long, sketch binary, picks array<long>, steps array<int>"
    )


def _buckets(sets: DataFrame, folder: str) -> DataFrame:
    """bucket, id and the bucket's size: small buckets of any level and what is left on the last."""
    spark, done = sets.sparkSession, []
    rows = sets.select("id", F.explode("picks").alias("bucket"))
    for level in range(1, _LEVELS + 1):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        path = join_path(folder, f"level-{level}")
        rows.join(sizes, "bucket").write.parquet(path)
        stored = spark.read.parquet(path)
        if level == _LEVELS:
            return done[0].unionByName(done[1]).unionByName(stored)
        done.append(stored.where(F.col("members") <= _SMALL_BUCKET))
        step = F.element_at("steps", F.pmod("bucket", F.lit(_STEPS)).cast("int") + 1)
        rows = stored.where(F.col("members") > _SMALL_BUCKET).join(sets.select("id", "steps"), "id").select(
            "id", F.xxhash64("bucket", step).alias("bucket")
        )


def _sketch_links(least: float):
    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        ids = rows["id"].to_numpy()
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(len(ids), _BINS)
        filled = sketches != 0
        linked = np.zeros((len(ids), len(ids)), bool)
        for i in range(len(ids)):
            same = ((sketches == sketches[i]) & filled[i]).sum(axis=1)
            linked[i] = same >= least * np.maximum((filled | filled[i]).sum(axis=1), 1)
        roots = links_to_roots(linked, ids)
        moved = roots != ids
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(roots[moved])], ["a", "b"])

    return compare


def _exact_links(threshold: float):
    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        lists = rows["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, token, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Shingles of one document alone add nothing to what two have in common.
        shared = np.flatnonzero(seen > 1)
        column = np.full(len(seen), -1)
        column[shared] = np.arange(len(shared))
        column = column[token]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, len(shared), 4096):
            a, b = np.searchsorted(column, [start, start + 4096])
            has = np.zeros((len(ids), min(4096, len(shared) - start)), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has @ has.T
        linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
        np.fill_diagonal(linked, False)
        if rows["block_a"][0] != rows["block_b"][0]:
            linked &= block[:, None] != block[None, :]
        roots = links_to_roots(linked, ids)
        found = linked.any(axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array((linked @ copies)[found].astype(np.int64)), pa.array(roots[found])], ["id", "links", "root"]
        )

    return compare


def jaccard_join(
    documents: DataFrame, folder: str, threshold: float = 0.8, words: int = 5, recall: float = 0.99
) -> DataFrame:
    """Link documents (doc_id, text) whose sets of shingles have a Jaccard similarity of threshold or more.

    Returns one row per document: doc_id, n_links (other documents linked directly), class_id
    (smallest doc_id reachable by links) and kept (whether it is that document). Words are
    lower-cased runs of letters and digits; a text of fewer words is one shingle. Texts without
    words, null ones included, link with nothing. Rows that repeat a doc_id count as copies.
    Intermediate tables go under folder.
    """
    spark = documents.sparkSession
    path = join_path(folder, "sketches")
    _sketches(documents, words, _first_picks(threshold, recall)).write.parquet(path)
    sketches = spark.read.parquet(path)
    digest = ["digest_a", "digest_b", "size"]
    classes = sketches.where("size > 0").groupBy(*digest).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    path = join_path(folder, "sets")
    sketches.select("doc_id", "sketch", "picks", "steps").join(classes.select(F.col("id").alias("doc_id"), "copies"), "doc_id").dropDuplicates(
        ["doc_id"]
    ).withColumnRenamed("doc_id", "id").write.parquet(path)
    sets = spark.read.parquet(path)

    buckets = in_blocks(_buckets(sets, folder), "id", "members", 4 * _BLOCK)
    compared = map_groups(
        buckets.join(sets.select("id", "sketch"), "id").select("bucket", "block_a", "block_b", "id", "sketch"),
        ["bucket", "block_a", "block_b"], _sketch_links(threshold - _SLACK), "a long, b long",
    )
    likely = connected_components(compared, join_path(folder, "likely"))
    sizes = likely.groupBy("component").agg(F.count("*").alias("members"))
    members = likely.join(sizes, "component").join(sets.select(F.col("id").alias("node"), "copies"), "node")

    @releasing_memory
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", _SLICE_BYTES)):
            shingles, offsets = shingle_sets(batch.column("text"), words)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lists], ["id", "component", "members", "copies", "shingles"])

    texts = members.join(documents.select(F.col("doc_id").alias("node"), "text"), "node").select(
        F.col("node").alias("id"), "component", "members", "copies", "text"
    ).dropDuplicates(["id"])
    with_sets = texts.mapInArrow(shingled, "id long, component long, members long, copies long, shingles array<long>")
    links = map_groups(
        in_blocks(with_sets, "id", "members", _BLOCK), ["component", "block_a", "block_b"],
        _exact_links(threshold), "id long, links long, root long",
    )
    path = join_path(folder, "links")
    links.write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), join_path(folder, "groups"))
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "id"), "id")
    classed = classes.join(linked, "id", "left").select(
        *digest, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("class_id")
    )
    rows = sketches.select("doc_id", *digest)
    empty = rows.where("size = 0").select("doc_id", F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("class_id"))
    joined = rows.where("size > 0").join(classed, digest).select("doc_id", "n_links", "class_id")
    return joined.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents table by near-equal texts: five-word shingles, similarity 0.8 or more."""
    return jaccard_join(read_table(spark, folder, "documents"), scratch_path(spark, "jaccard"))
