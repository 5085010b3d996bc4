"""Near-duplicate embeddings by a subspace pigeonhole join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart. After a rotation that spreads this
distance evenly, the vectors are split into low-dimensional blocks. Blocks cannot all exceed
their share of the squared distance, so a pair that no block keeps within its share is no link;
the others are checked on whole vectors in double precision. Vectors meet only within their label,
in pieces of limited size, and a piece reports sums and roots, never its pairs.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm.groups import connected_components, in_blocks, links_to_roots, map_groups
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table

_PIECE = 2048
_TILE = 256


@functools.cache
def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))[0]


def linked_pairs(vectors: np.ndarray, least_cosine: float, block_dimensions: int, first: int | None = None) -> np.ndarray:
    """A symmetric matrix telling which vectors have at least this cosine; none is linked with itself.

    Given first, only pairs of one of the first vectors and one of the others are compared.
    """
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    count, dimensions = vectors.shape
    rotated, ones = (vectors @ _rotation(dimensions)).astype(np.float32), np.ones(count, np.float32)
    blocks = []
    for start in range(0, dimensions, block_dimensions):
        part = rotated[:, start : start + block_dimensions]
        half = (part * part).sum(axis=1) / 2
        # The product of both sides is minus half the squared distance. The small addition covers the rounding of single precision.
        share = (2 - 2 * least_cosine) * part.shape[1] / dimensions + 1e-5
        blocks.append((np.column_stack([part, half, ones]), np.column_stack([part, -ones, -half]), -share / 2))
    linked = np.zeros((count, count), bool)
    end = count if first is None else first
    for start in range(0, end, _TILE):
        stop, other = min(start + _TILE, end), start if first is None else first
        near = np.zeros((stop - start, count - other), bool)
        for left, right, limit in blocks:
            near |= left[start:stop] @ right[other:].T >= limit
        a, b = np.nonzero(near)
        a, b = a + start, b + other
        a, b = a[a < b], b[a < b]
        for i in range(0, len(a), 100_000):
            left, right = a[i : i + 100_000], b[i : i + 100_000]
            linked[left, right] = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= least_cosine
    return linked | linked.T


def embedding_links(embeddings: DataFrame, folder: str, least_cosine: float = 0.93, block_dimensions: int = 16) -> DataFrame:
    """Link embeddings (vec_id, label, embedding) of one label whose cosine is at least least_cosine.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable by links) and kept (whether it is that vector). Vectors that are
    null, zero or hold null or non-finite components, and those without label, link with nothing;
    vectors of different length neither. Intermediate tables go under folder.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    # A comparison with a null component is null, and NaN is larger than any number.
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    path = join_path(folder, "classes")
    rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(path)
    classes = spark.read.parquet(path).withColumn("dimensions", F.size("embedding"))
    sizes = classes.groupBy("label", "dimensions").agg(F.count("*").alias("members"))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        first = None
        if rows["block_a"][0] != rows["block_b"][0]:
            rows = rows.sort_by("block")
            first = int((rows["block"].to_numpy() == rows["block_a"][0].as_py()).sum())
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        vectors = rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        linked = linked_pairs(vectors, least_cosine, block_dimensions, first)
        found = linked.any(axis=1)
        roots = links_to_roots(linked, ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[found]), pa.array(linked[found].astype(np.int64) @ copies), pa.array(roots[found])], ["id", "links", "root"]
        )

    pieces = in_blocks(classes.join(sizes, ["label", "dimensions"]), "id", "members", _PIECE // 2)
    path = join_path(folder, "links")
    map_groups(pieces, ["label", "dimensions", "block_a", "block_b"], compare, "id long, links long, root long").write.parquet(path)
    links = spark.read.parquet(path)
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), join_path(folder, "groups"))
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "id"), "id")
    classed = classes.join(linked, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    joined = rows.where(usable).join(classed, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-equal vectors of the embeddings table."""
    return embedding_links(read_table(spark, folder, "embeddings"), scratch_path(spark, "embeddings"))
