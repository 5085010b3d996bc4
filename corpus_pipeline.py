"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents its predecessor kept. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.llm import jaccard_join, language_id, line_dedup, packing
from gaugeqc.llm.groups import connected_components
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and name the language where it was missing."""
    judged = language_id.identify_languages(docs, language_id.train_models(docs)).where(~F.col("rejected"))
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that an earlier document has; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs, scratch_path(spark, "lines"))
    left = cut.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-equal texts, and one of the rows that repeat its id and text.

    Texts are compared as they are now and as the documents table has them: once the lines that a near
    copy shares with an earlier document are cut, little shows that it was one.
    """
    scratch = scratch_path(spark, "near-duplicates")
    whole = jaccard_join.jaccard_join(read_table(spark, sf_dir, "documents"), join_path(scratch, "whole"))
    now = jaccard_join.jaccard_join(docs, join_path(scratch, "now"))
    # Of a group of whole texts, some may be gone already.
    present = whole.join(docs.select("doc_id"), "doc_id", "left_semi")
    first = present.groupBy("class_id").agg(F.min("doc_id").alias("first"))
    links = present.join(first, "class_id").selectExpr("doc_id AS a", "first AS b").unionByName(now.selectExpr("doc_id AS a", "class_id AS b"))
    groups = connected_components(links.where("a > b"), join_path(scratch, "groups"))
    left = docs.join(groups.where("node > component").select(F.col("node").alias("doc_id")), "doc_id", "left_anti")
    return left.withColumn("text_digest", F.md5("text")).dropDuplicates(["doc_id", "text_digest"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them, with their token ids, into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, path, scratch_path(spark, "packing"), keep_ids=True)


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        path = join_path(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
