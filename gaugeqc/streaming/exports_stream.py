"""Streaming load of export lines into the clean readings table.

Lines arrive in any order and batching, so a record may arrive before its file's
header. Each micro-batch (foreachBatch) keeps two small stores beside the table:
the header lines seen so far, and 'orphan' records that still wait for their header.
Records whose header is known are decoded at once; orphans are decoded when their
header arrives, and leave the store then. Decoded rows are stamped with the batch's load instant and merged
keep-first into the month-partitioned clean table. Every write is keyed by batch id
or is an idempotent keep-first merge, and progress lives in the stream checkpoint,
so a restart after a stop at any point neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.ingest import csv_files_only, ingest_exports
from gaugeqc.session import checkpoint_dir, join_path
from gaugeqc.sources.exports import number_lines
from gaugeqc.sources.sinks import read_versions, write_table
from gaugeqc.streaming.merge import merge_clean_rows

LINE_SCHEMA = "source_file string, line_no bigint, line string"


def _read_store(spark, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA + ", batch_id bigint").parquet(path)


def process_lines_batch(
    batch: DataFrame, batch_id: int, repairs: DataFrame, rules: DataFrame, table: str, state: str
) -> None:
    """Land one micro-batch of export lines into the clean table (idempotent per batch_id)."""
    spark = batch.sparkSession
    checkpoint_dir(spark)
    lines = csv_files_only(batch).select("source_file", "line_no", "line").persist()
    headers_path = join_path(state, "headers")
    orphans_path = join_path(state, "orphans")
    new_headers = lines.where(F.col("line_no") == 1)
    new_headers.write.mode("overwrite").parquet(join_path(headers_path, f"batch_id={batch_id}"))
    # A file that was written again may have another header now.
    latest = F.max_by(F.struct("line_no", "line"), "batch_id").alias("header")
    headers = _read_store(spark, headers_path).groupBy("source_file").agg(latest).select("source_file", "header.*")
    known_files = headers.select("source_file").distinct()
    records = lines.where(F.col("line_no") > 1)
    waiting = read_versions(spark, orphans_path, LINE_SCHEMA)
    if waiting is not None:
        # A batch that runs again after a stop may find its own lines here already.
        records = records.unionByName(waiting).dropDuplicates(["source_file", "line_no"])
    decodable = records.join(known_files, "source_file", "left_semi")
    files = decodable.select("source_file").distinct()
    # Batch-sized; checkpointed so the ingest's size checks do not re-read the stores.
    with_headers = decodable.unionByName(headers.join(files, "source_file", "left_semi")).checkpoint()
    loaded_at = dt.datetime.now(dt.timezone.utc)
    landed = ingest_exports(with_headers, repairs).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    merge_clean_rows(spark, table, clean_readings(landed, rules))
    # Last, so that a stop before it only merges the same rows again.
    write_table(records.join(known_files, "source_file", "left_anti"), orphans_path)
    lines.unpersist()


def start_export_stream(
    lines_stream: DataFrame,
    repairs: DataFrame,
    rules: DataFrame,
    table: str,
    state: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming load; `lines_stream` is a streaming DataFrame of export lines.

    It has source_file, line_no and line, or is the stream_exports of a folder.
    """
    repairs = repairs.persist()
    rules = rules.persist()

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch) if "piece" in batch.columns else batch
        process_lines_batch(lines, batch_id, repairs, rules, table, state)

    writer = lines_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
