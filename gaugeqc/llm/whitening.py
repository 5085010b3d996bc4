"""Whitening of embeddings: their leading principal components, each scaled to variance 1.

The components come from a Jacobi-Davidson iteration that never forms the covariance matrix: all it
asks of Spark is the product of the covariance with a few columns, summed over the centred vectors.
Every round extends a search space by a correction for each component that is still inexact, and
takes the best components within it. Those whose residual has reached double precision are locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table

_LARGEST = 1e12  # entries beyond it would not be counted exactly
_BLOCK_VALUES = 2_000_000
_EXACT = 64 * np.finfo(float).eps  # a residual's norm, as a share of the largest eigenvalue
_INNER_STEPS = 12
_SPACE = 6  # largest search space, in multiples of the wanted components

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what columns add to the orthonormal columns of against."""
    for _ in range(2):
        columns = columns - against @ (against.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-8]
    return columns[:, : len(against) - against.shape[1]]


def minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Solve product(x) = right for all columns at once, each with the least residual after every step."""
    x, v_old, w, w_old = (np.zeros_like(right) for _ in range(4))
    start = np.linalg.norm(right, axis=0)
    v, left, link = right / np.where(start > 0, start, 1), start, np.zeros_like(start)
    cos = cos_old = np.ones_like(start)
    sin = sin_old = np.zeros_like(start)
    for _ in range(steps):
        if (np.abs(left) <= reduction * start).all():
            break
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - link * v_old
        beta = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_old * sin * link
        pivot = np.hypot(delta, beta)
        pivot = np.where(pivot > 0, pivot, 1)
        w, w_old = (v - (sin * alpha + cos_old * cos * link) * w - sin_old * link * w_old) / pivot, w
        cos_old, sin_old, cos, sin = cos, sin, delta / pivot, beta / pivot
        x += cos * left * w
        left = -sin * left
        v, v_old, link = image / np.where(beta > 0, beta, 1), v, beta
    return x


def leading_eigenvectors(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The count largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    The matrix has size rows and is only known by its product with a few columns.
    """
    count, locked, found = min(count, size), np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).normal(size=(size, count)), locked)
    images, best, waited = product(basis), np.inf, 0
    while True:
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, basis, images = values[::-1], basis @ turn[:, ::-1], images @ turn[:, ::-1]
        wanted = count - len(found)
        near = np.hstack([locked, basis[:, :wanted]])

        def outside(columns: np.ndarray) -> np.ndarray:
            return columns - near @ (near.T @ columns)

        residuals = outside(images[:, :wanted])
        errors = np.linalg.norm(residuals, axis=0)
        limit = _EXACT * max(values[0], *found[:1], 0)
        exact = errors <= limit
        # Rounding in the products may set a floor just above the limit; a full space has no more to add.
        waited, best = (0, errors.max()) if errors.max() < best / 2 else (waited + 1, best)
        if exact.all() or (waited >= 3 and best <= 100 * limit) or len(found) + basis.shape[1] == size:
            locked, found = near, np.append(found, values[:wanted])
            break
        done = int(np.argmin(exact))
        if done:
            locked, found, best = np.hstack([locked, basis[:, :done]]), np.append(found, values[:done]), np.inf
            basis, images, values, residuals = basis[:, done:], images[:, done:], values[done:], residuals[:, done:]
            wanted -= done
        if basis.shape[1] + wanted > _SPACE * count:
            basis, images = basis[:, : 2 * count], images[:, : 2 * count]
        shifts = values[:wanted]
        corrections = minres(lambda t: outside(product(t) - t * shifts), -residuals, _INNER_STEPS, 0.01)
        more = _orthonormal(corrections, np.hstack([locked, basis]))
        basis, images = np.hstack([basis, more]), np.hstack([images, product(more)])
    order = np.argsort(-found, kind="stable")
    return found[order], locked[:, order]


def _steps(embeddings: DataFrame, resolution: int) -> DataFrame:
    """vec_id and steps, the vector in whole steps of 1 / resolution; unusable vectors are left out."""
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < _LARGEST, F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * resolution))
    return embeddings.where((F.size("embedding") > 0) & usable).select("vec_id", steps.alias("steps"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(blocks: DataFrame, shape: tuple[int, ...], kind: str, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of function over all blocks, added up in Spark; shape is that of its results."""
    width = blocks.schema["block"].metadata["width"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            for block in batch.column(0):
                total += function(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = blocks.mapInArrow(run, f"place long, value {'long' if kind == 'int64' else 'double'}").groupBy("place").agg(F.sum("value"))
    total = np.zeros(shape, kind)
    for place, value in sums.collect():
        total.flat[place] = value
    return total


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the n fitted vectors: their sums, and components (columns) with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float
    resolution: int


def fit_whitening(embeddings: DataFrame, folder: str, count: int = 16, resolution: int = 64) -> Whitening:
    """Find the count leading components of the distinct vectors of embeddings (vec_id, embedding).

    Entries are counted in whole steps of 1 / resolution, so that sums are exact, and vectors that
    are then equal count once. Vectors that are null or empty, or hold null, non-finite or huge
    entries (1e12 or more) are left out, and so are those of another length than most (the longer
    one, if tied). Components without variance are left out, so there may be fewer than count. The vectors are stored in folder as blocks, and what reaches the
    driver has the size of count vectors.
    """
    spark = embeddings.sparkSession
    vectors = _steps(embeddings, resolution).select("steps")
    usual = vectors.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0, resolution)
    width = usual["width"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(_BLOCK_VALUES // width, 1)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                block = _matrix(batch.column(0).slice(start, rows)).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    vectors.where(F.size("steps") == width).distinct().mapInArrow(pack, "block binary").write.parquet(folder)
    blocks = spark.read.parquet(folder).withMetadata("block", {"width": width})

    moments = _summed(blocks, (width + 2,), "int64", lambda x: np.concatenate([x.sum(axis=0), [(x * x).sum(), len(x)]]))
    n, sums = int(moments[-1]), moments[:width]
    total = (n * int(moments[-2]) - sum(int(s) ** 2 for s in sums)) / n**2

    def product(columns: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            centred = (n * x - sums) / n
            return centred.T @ (centred @ columns)

        return _summed(blocks, columns.shape, "float64", add) / n

    variances, components = leading_eigenvectors(product, width, count)
    real = variances > 1e-12 * total
    variances, components = variances[real], components[:, real]
    scaled = components / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max() if len(variances) else 0.0
    return Whitening(n, sums, components, variances, variances / total if total else variances, float(error), resolution)


def whiten(embeddings: DataFrame, fit: Whitening) -> DataFrame:
    """One row for each vector that fit_whitening can use and each component.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors fitted), deviation
    (squared distance from the mean in steps, times n * n; exact, null beyond a long), whitened (the
    vector's value on the component, with mean 0 and variance 1 over the fitted vectors), explained
    (the component's share of all variance) and identity_error (how far the covariance of whitened
    values is from the identity). Rows that repeat a vec_id are whitened each.
    """
    n, sums, width, parts = fit.n, fit.sums, len(fit.sums), len(fit.variances)
    scaled = fit.components / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = n * _matrix(batch.column(1)) - sums
            too_far = (centred.astype(float) ** 2).sum(axis=1) >= 2.0**63
            deviation = pa.array((centred * centred).sum(axis=1), mask=too_far)
            row = np.repeat(np.arange(batch.num_rows), parts)
            columns = [
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(row), n)),
                deviation.take(pa.array(row)),
                pa.array((centred / n @ scaled).ravel()),
                pa.array(np.tile(fit.explained, batch.num_rows)),
                pa.array(np.full(len(row), fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    usable = _steps(embeddings, fit.resolution).where(F.size("steps") == width)
    return usable.select(F.col("vec_id").cast("long"), "steps").mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )


def whiten_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the embeddings table on its 16 leading components."""
    embeddings = read_table(spark, folder, "embeddings")
    fit = fit_whitening(embeddings, join_path(scratch_path(spark, "whitening"), "blocks"))
    return whiten(embeddings, fit)
