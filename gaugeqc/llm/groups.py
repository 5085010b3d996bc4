"""Spark building blocks for comparing rows within groups and for joining links into groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeqc.llm.memo import releasing_memory
from gaugeqc.session import join_path


def map_groups(rows: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply function to the rows of each key, one group at a time in memory.

    Like groupBy().applyInArrow(), but a group of a few rows costs microseconds, which counts
    where groups are many and small. Null keys form a group.
    """

    @releasing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            changed = np.zeros(batch.num_rows, bool)
            for key in keys:
                values = batch.column(key).to_pandas().to_numpy()
                changed[1:] |= values[1:] != values[:-1]
            starts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
            first = [batch.column(key)[0].as_py() for key in keys]
            if held and first != last:
                yield from _result(function, held)
                held = []
            for start, end in zip(starts, starts[1:]):
                if start:
                    yield from _result(function, held)
                    held = []
                held.append(table.slice(start, end - start))
            last = [batch.column(key)[-1].as_py() for key in keys]
        if held:
            yield from _result(function, held)

    # A fixed number of tasks: comparing takes far more time than the size of the rows suggests.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _result(function: Callable, held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    out = function(held[0] if len(held) == 1 else pa.concat_tables(held).combine_chunks())
    if out is not None and out.num_rows:
        yield out


def in_blocks(rows: DataFrame, row_id: str, group_size: Column | str, block_rows: int) -> DataFrame:
    """Let large groups be compared in pieces: adds block, block_a and block_b.

    A group of more than block_rows rows is dealt into blocks, and each row goes to every pair
    (block_a, block_b) with its own block in it. Two rows of different blocks then meet once, and
    rows of one block meet where both are equal.
    """
    size = F.col(group_size) if isinstance(group_size, str) else group_size
    blocks = F.ceil(size / F.lit(block_rows)).cast("int")
    rows = rows.withColumn("block", F.pmod(F.xxhash64(row_id), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    return rows.select("*", other).select(
        *rows.columns, F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")
    )


def links_to_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches in a symmetric matrix of links."""
    roots = ids.copy()
    while True:
        reached = roots.copy()
        # Some rows at a time, as the ids of all links take eight times the memory of the matrix.
        for start in range(0, len(ids), 256):
            rows = slice(start, start + 256)
            reached[rows] = np.minimum(roots[rows], np.where(linked[rows], roots, np.iinfo(np.int64).max).min(axis=1))
        if (reached == roots).all():
            return roots
        roots = reached


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Group nodes that are connected by links (a, b): columns node and component, its smallest node.

    Every round points each neighbour, first larger then smaller ones, at the smallest node next
    to both, until all links lead straight to the smallest node of their group. Rounds are stored
    under folder, so a lost executor never sets the work back by more than one of them.
    """
    spark = links.sparkSession

    def point(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        joined = sides.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b"))
            )
        return moved.where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, number = None, 0
    while True:
        path = join_path(folder, f"round-{number}")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, number = now, number + 1
        edges = point(point(edges, larger=True), larger=False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
