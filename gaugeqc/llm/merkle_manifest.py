"""A manifest of hash trees that proves, document by document, that a copy of a dataset is unchanged.

Each source has a tree over its documents, and one more tree joins the roots of all sources, so one
digest stands for the whole dataset. A level is made by a pivot: conditional aggregates spread the
children of a node into one column each. Joined in order, the columns give the node's digest;
without a child's own column, they are the siblings that its proof needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.session import join_path

FANOUT = 16
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_PARENT = f"position div {FANOUT}"
_STEPS = "array<struct<left:string,right:string>>"


def _field(name: str) -> Column:
    """A value with its length in bytes before it, so that no two rows give the same text; null is '-'."""
    value = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def _leaves(documents: DataFrame) -> DataFrame:
    """key (the id as text), doc_id, tree (one per source, null first) and digest of each document."""
    return documents.select(
        _field("doc_id").alias("key"),
        "doc_id",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        F.sha2(F.concat(*map(_field, ("doc_id", "source", "lang", "n_chars", "text"))), 256).alias("digest"),
    )


def _store_in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Store rows by tree and order, over many tasks; returns them with their positions."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("serial")).write.parquet(folder)
    return _with_positions(rows.sparkSession.read.parquet(folder))


def _with_positions(stored: DataFrame) -> DataFrame:
    """Add position, the place of a row in its tree from 0, and nodes, the rows of the tree.

    Each task's part of a tree is moved on by the parts before it, so a tree may hold any share of all rows.
    """
    parts = stored.groupBy("tree", "part").agg(F.min("serial").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")
    parts = parts.select("tree", "part", shift, F.sum("held").over(tree).alias("nodes"))
    return stored.join(parts, ["tree", "part"]).withColumn("position", F.col("serial") + F.col("shift")).drop("part", "serial", "shift")


def _grow(leaves: DataFrame, folder: str) -> None:
    """Store the parents of each level: their slots, digest, and the nodes of the tree below and beside them."""
    spark, rows, level = leaves.sparkSession, leaves, 0
    while level == 0 or not rows.isEmpty():
        level += 1
        slots = [F.max(F.when(F.col("position") % FANOUT == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
        parents = rows.groupBy("tree", F.expr(_PARENT).alias("parent"), F.col("nodes").alias("below")).agg(*slots)
        # A lone leaf is its tree's root itself.
        digest = F.when(F.col("below") > 1, F.sha2(F.concat_ws("", *_SLOTS), 256)).otherwise(F.col("slot_0"))
        beside = F.ceil(F.col("below") / FANOUT).alias("nodes")
        path = join_path(folder, f"level={level}")
        parents.select("tree", F.col("parent").alias("position"), "below", beside, digest.alias("digest"), *_SLOTS).write.parquet(path)
        rows = spark.read.parquet(path).where("nodes > 1")


def _climb(nodes: DataFrame, parents: DataFrame, carried: list[str]) -> DataFrame:
    """Give nodes the path of their parents, with their own siblings before it."""
    slot = F.col("position") % FANOUT
    left = F.concat_ws("", *[F.when(slot > i, F.col(name)) for i, name in enumerate(_SLOTS)])
    right = F.concat_ws("", *[F.when(slot < i, F.col(name)) for i, name in enumerate(_SLOTS)])
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    above = parents.select("tree", F.col("position").alias("parent"), F.col("below").alias("brood"), "path", *carried, *_SLOTS)
    own = nodes.withColumn("parent", F.expr(_PARENT)).withColumnsRenamed({name: f"own_{name}" for name in _SLOTS})
    path = F.when(F.col("brood") > 1, F.concat(step, "path")).otherwise(F.col("path"))
    joined = own.join(above, ["tree", "parent"], "left").select(*own.columns, path.alias("path"), *carried)
    return joined.drop("parent").withColumnsRenamed({f"own_{name}": name for name in _SLOTS})


def _paths(nodes: DataFrame, folder: str, tips: DataFrame | None = None) -> DataFrame:
    """Add to the lowest nodes their path (siblings left and right, level by level) and their tree's root.

    tips continue the path of each tree beyond its root.
    """
    levels = nodes.sparkSession.read.parquet(folder)
    parents, carried = None, ["root"] if tips is None else ["subroot", "root"]
    for level in range(levels.agg(F.max("level")).first()[0] or 1, 0, -1):
        rows = levels.where(F.col("level") == level).drop("level")
        top = rows.where("nodes = 1")
        top = top.join(tips, "tree") if tips is not None else top.select("*", F.array().cast(_STEPS).alias("path"), F.col("digest").alias("root"))
        parents = top if parents is None else top.unionByName(_climb(rows.where("nodes > 1"), parents, carried))
    return _climb(nodes, parents, carried)


def write_manifest(documents: DataFrame, folder: str) -> None:
    """Write the manifest of documents (doc_id, source, lang, n_chars, text) to a new folder.

    A leaf is the SHA-256 of a document's values, each with its length before it. The leaves of a
    source stand in order of doc_id; every 16 neighbours give a node, the last ones of a level also
    if they are fewer, until one node remains. The roots of the sources, ordered by source, are
    joined likewise. Nulls stand apart from empty texts, and a null source is a source of its own.
    Rows that repeat an id are leaves each, in order of their digests.
    """
    spark = documents.sparkSession
    digests = join_path(folder, "digests")
    # Stored before they are sorted, since finding the sort's ranges reads all rows once more.
    _leaves(documents).write.parquet(digests)
    leaves = _store_in_order(spark.read.parquet(digests), ["doc_id", "digest"], join_path(folder, "leaves"))
    _grow(leaves, join_path(folder, "levels"))
    levels = spark.read.parquet(join_path(folder, "levels")).where("nodes = 1")
    sources = levels.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = _store_in_order(sources, ["source"], join_path(folder, "sources"))
    _grow(sources, join_path(folder, "source-levels"))
    tips = _paths(sources, join_path(folder, "source-levels"))
    tips.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "path").write.parquet(join_path(folder, "roots"))


def verify_documents(received: DataFrame, folder: str) -> DataFrame:
    """Check received documents against the manifest in folder, each by its own proof.

    Returns doc_id, leaf, subroot (of its source) and root as the manifest has them, siblings (the
    proof: digests left and right of the path, level by level), folded_root (what the received
    document and the siblings give) and verified (whether that is the root). A document whose id the
    manifest lacks has nulls and is not verified. Rows that repeat an id are matched in order of
    their digests.
    """
    spark = received.sparkSession
    in_order = F.row_number().over(Window.partitionBy("key").orderBy("digest")).alias("copy")
    stored = _with_positions(spark.read.parquet(join_path(folder, "leaves")))
    known = stored.select("key", "tree", "position", F.col("digest").alias("leaf"), in_order)
    own = _leaves(received).select("key", "doc_id", F.col("digest").alias("received"), in_order)
    nodes = own.join(known, ["key", "copy"], "left").select("doc_id", "received", "leaf", "tree", "position")
    proofs = _paths(nodes, join_path(folder, "levels"), spark.read.parquet(join_path(folder, "roots")))
    folded = F.aggregate("path", F.col("received"), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.col("path").alias("siblings"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    )


def proof_digests(verified: DataFrame) -> DataFrame:
    """The results of verify_documents with one digest, proof_sha256, in the place of each proof."""
    proof = F.array_join(F.transform("siblings", lambda step: F.concat(step["left"], step["right"])), "")
    return verified.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root", "verified")
