"""Jobs that bring new data into what is already there, instead of reloading everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.ingest import INGEST_COLUMNS, ingest_exports
from gaugeqc.operators.joins import attach_totals
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table
from gaugeqc.sources.tables import read_table
from gaugeqc.streaming.merge import apply_batches, compact_batches, read_batches


def incremental_merge_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the readings table, one batch per load day, to a new clean table; apply the last day again."""
    path = scratch_path(spark, "merge")
    readings, rules = read_table(spark, folder, "readings"), read_table(spark, folder, "alias_rules")
    apply_batches(spark, path, readings, rules)
    compact_batches(spark, path)
    last = attach_totals(readings, readings.agg(F.to_date(F.max("loaded_at")).alias("_last")))
    apply_batches(spark, path, last.where(F.to_date("loaded_at") == F.col("_last")).drop("_last"), rules)
    return read_batches(spark, path)


def add_new_exports(readings: DataFrame, lines: DataFrame, repairs: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Add a delivery of export lines to the landed readings and publish the clean table of both.

    Writes `<out_dir>/landed` and `<out_dir>/readings`, and returns the latter. Delivered rows get one
    load instant, later than any before. A line that has landed before with the same station
    and time is not added again, so repeating a delivery changes nothing.
    """
    landed = readings.select(*INGEST_COLUMNS, "loaded_at")
    latest = landed.agg(F.max("loaded_at").alias("_latest"))
    delivered = attach_totals(ingest_exports(lines, repairs), latest).withColumn(
        "loaded_at", F.greatest(F.current_timestamp(), F.col("_latest") + F.expr("INTERVAL 1 SECOND"))
    )
    new = delivered.join(landed, ["source_file", "line_no", "station_id", "timestamp"], "left_anti")
    landed = write_table(landed.unionByName(new.select(landed.columns)), join_path(out_dir, "landed"))
    return write_table(clean_readings(landed, rules), join_path(out_dir, "readings")).select(*CLEAN_COLUMNS)


def add_new_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Add the export_lines table, as a delivery, to the readings table."""
    tables = (read_table(spark, folder, name) for name in ("readings", "export_lines", "header_repairs", "alias_rules"))
    return add_new_exports(*tables, scratch_path(spark, "delivery"))
