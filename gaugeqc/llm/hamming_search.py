"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments of 16 bits, each with an index of its own. A search looks up all
values within a radius of each segment of the query and widens the radius step by step: a code not
met with radius r differs in more than r bits in every segment. It stops once the k-th distance found is
covered that way, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeqc.llm.groups import map_groups
from gaugeqc.sources.tables import read_table

_VALUES = np.arange(2**16, dtype=np.uint16)
_DISTANT = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(17)]  # values that differ from 0 in r bits
_QUERIES_AT_ONCE = 64


class SegmentIndex:
    """Codes as rows of 16-bit segments, with the rows of each value of each segment."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray):
        self.codes, self.ids = codes, ids
        self.rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.starts = [np.searchsorted(segment[rows], np.arange(2**16 + 1)) for segment, rows in zip(codes.T, self.rows)]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the k nearest codes of other ids, nearer and then smaller ids first: query, row, distance."""
        found = [np.zeros((0, 3), np.int64)]
        segments, active = queries.shape[1], np.arange(len(queries))
        best = np.zeros((0, 3), np.int64)
        for radius in range(17):
            new = [best]
            for segment in range(segments):
                values = queries[active, segment][:, None] ^ _DISTANT[radius][None, :]
                first = self.starts[segment][values].ravel()
                counts = self.starts[segment][values.astype(np.int64) + 1].ravel() - first
                query = np.repeat(np.repeat(active, len(_DISTANT[radius])), counts)
                at = np.arange(len(query)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
                row = self.rows[segment][at]
                apart = np.bitwise_count(self.codes[row] ^ queries[query])
                # Each code counts where its nearest segment, the first of equals, is looked up.
                fresh = (apart[:, :segment] > radius).all(axis=1) & (apart[:, segment:] >= radius).all(axis=1)
                fresh &= self.ids[row] != query_ids[query]
                new.append(np.stack([query[fresh], apart[fresh].sum(axis=1, dtype=np.int64), row[fresh]], axis=1))
            best = np.concatenate(new)
            best = best[np.lexsort((self.ids[best[:, 2]], best[:, 1], best[:, 0]))]
            rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            best = best[rank < k]
            covered = segments * (radius + 1) - 1
            complete = np.bincount(best[best[:, 1] <= covered, 0], minlength=len(queries)) >= k
            done = complete[best[:, 0]]
            found.append(best[done])
            best, active = best[~done], active[~complete[active]]
            if not len(active):
                break
        query, distance, row = np.concatenate([*found, best]).T
        return query, row, distance


def binary_codes(embeddings: DataFrame) -> DataFrame:
    """vec_id and code: a bit for each component of embedding that is positive, padded to 16-bit segments.

    Vectors that are null, empty or hold null components have no code and are left out.
    """

    def run(batches):
        for batch in batches:
            lists = batch.column("embedding")
            bits = lists.flatten().to_numpy(zero_copy_only=False) > 0
            sizes = lists.value_lengths().to_numpy()
            padded = -(-sizes // 16) * 16
            out = np.zeros(int(padded.sum()), bool)
            out[np.arange(len(bits)) + np.repeat(np.cumsum(padded - sizes) - (padded - sizes), sizes)] = bits
            offsets = np.concatenate([[0], np.cumsum(padded // 8)]).astype(np.int32)
            codes = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(out))])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), codes], ["vec_id", "code"])

    whole = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull())
    return embeddings.where(whole).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, code binary")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 20_000, block_queries: int = 2_000) -> DataFrame:
    """The k nearest codes of each query (both vec_id, code): vec_id, rank, neighbour_id, distance.

    Ties go to smaller ids, rows with the query's own id do not count, and codes of another
    length are never met. Codes are dealt into shards and queries into blocks; each shard answers
    each block exactly, and the answers are merged. Rows without an id are left out, and rows that
    repeat an id and code count once. A query id with several codes asks with the smallest one.
    """
    codes = codes.where("vec_id IS NOT NULL").select("vec_id", "code").distinct()
    queries = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("code").alias("code"))
    shards = codes.count() // shard_rows + 1
    blocks = queries.count() // block_queries + 1

    def dealt(rows: DataFrame, own: str, own_parts: int, other: str, other_parts: int, is_query: bool) -> DataFrame:
        parts = F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))
        return rows.select(
            "vec_id", "code", F.octet_length("code").alias("bytes"), F.lit(is_query).alias("is_query"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("long").alias(own), F.explode(parts).alias(other),
        )

    rows = dealt(codes, "shard", shards, "query_block", blocks, False).unionByName(
        dealt(queries, "query_block", blocks, "shard", shards, True)
    )

    def search(rows: pa.Table) -> pa.RecordBatch | None:
        is_query, ids = rows["is_query"].to_numpy(), rows["vec_id"].to_numpy()
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint16).reshape(len(ids), -1)
        if is_query.all() or not is_query.any():
            return None
        index, asked, names = SegmentIndex(codes[~is_query], ids[~is_query]), codes[is_query], ids[is_query]
        parts = []
        for start in range(0, len(names), _QUERIES_AT_ONCE):
            own = names[start : start + _QUERIES_AT_ONCE]
            query, row, distance = index.search(asked[start : start + _QUERIES_AT_ONCE], own, k)
            parts.append((own[query], index.ids[row], distance))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], ["vec_id", "neighbour_id", "distance"])

    answers = map_groups(rows, ["bytes", "shard", "query_block"], search, "vec_id long, neighbour_id long, distance long")
    nearest = Window.partitionBy("vec_id").orderBy("distance", "neighbour_id")
    return answers.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "distance")


def nearest_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest codes of every fiftieth vector (by id) among all vectors of the embeddings table."""
    codes = binary_codes(read_table(spark, folder, "embeddings"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"))
