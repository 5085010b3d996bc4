"""The load job: raw export lines to the clean readings table, plus its manifest and audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators import ingest as I
from gaugeqc.functions import has_text
from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.quoted_records import quoted_records
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table
from gaugeqc.sources.tables import read_table
from gaugeqc.streaming.merge import MONTH, with_month


def stamp_load(landed: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp every landed row with one load instant (UTC)."""
    return landed.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))


def load_readings(
    lines: DataFrame,
    repairs: DataFrame,
    rules: DataFrame,
    out_dir: str,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Full-refresh load: ingest, stamp, merge aliases, parse times, keep first, write.

    Writes `<out_dir>/readings`, which takes the place of the earlier table, and
    `<out_dir>/manifest` (one row per export file). The written table also has `extra`, the
    cells of columns without a place of their own, so new sensors load without a change here.
    Without any record to load the job fails before anything is replaced.

    The table is partitioned by month of reading time and sorted by station and time
    inside each file, the layout the incremental merge and the streaming load keep
    up: month filters prune whole folders, station filters skip row groups. Rows are
    clustered by (month, station) with a rebalance, so adaptive execution splits a
    hot station-month over several write tasks instead of one.
    """
    csv = I.csv_files_only(lines)
    if I.decode_records(csv).isEmpty():
        raise ValueError("no records in *.csv export lines to load; the existing table is left unchanged")
    when = loaded_at or dt.datetime.now(dt.timezone.utc)
    landed = stamp_load(I.ingest_exports(csv, repairs, keep_extra=True), when)
    clean = with_month(clean_readings(landed, rules, keep=("extra",)))
    write_table(I.load_manifest(csv, repairs), join_path(out_dir, "manifest"))
    ordered = clean.hint("rebalance", MONTH, "station_id").sortWithinPartitions(MONTH, "station_id", "ts")
    return write_table(ordered, join_path(out_dir, "readings"), [MONTH]).select(*CLEAN_COLUMNS)


def file_records(lines: DataFrame, repairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The headers, records, widest record and padded records of export files with line breaks in quoted fields.

    Fails when two header names of a file are the same once normalised.
    """
    spark = lines.sparkSession
    headers = I.repair_headers(lines, repairs)
    named = F.filter("columns", lambda name: name != "")
    twice = headers.where(F.size(F.array_distinct(named)) < F.size(named)).select(F.min("source_file")).first()[0]
    if twice is not None:
        raise ValueError(f"two header names of {twice} are the same once normalised")
    scratch = join_path(scratch_path(spark, "records"), "records")
    quoted_records(lines).where((F.col("line_no") > 1) & has_text(F.get("fields", F.lit(0)))).write.parquet(scratch)
    kept = spark.read.parquet(scratch)
    # Every record of a file gets the width of its widest one, so all of them have the same extra cells.
    widest = kept.groupBy("source_file").agg(F.max(F.size("fields")).alias("_width"))
    missing = F.array_repeat(F.lit(""), F.col("_width") - F.size("fields"))
    padded = kept.join(widest, "source_file").select("source_file", "line_no", F.concat("fields", missing).alias("fields"))
    return headers, kept, widest, padded


def load_export_folder(
    folder: str, repairs: DataFrame, rules: DataFrame, out_dir: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Load the *.csv files of a folder as load_readings does, with line breaks in quoted fields.

    Besides the clean columns, the written table has a column for every other header name found and
    for every surplus position (extra_N). `extra` lists the same cells as name and value, in the
    order of the row's file. A header column named like a clean column gets the suffix _in_file.
    A file with two header names that normalise alike stops the load before anything is replaced.
    """
    lines = I.scan_exports(repairs.sparkSession, folder)
    headers, kept, widest, padded = file_records(lines, repairs)
    if kept.isEmpty():
        raise ValueError(f"no records in the *.csv files of {folder}; the existing table is left unchanged")
    landed = stamp_load(I.ingest_exports(lines, repairs, True, padded), loaded_at or dt.datetime.now(dt.timezone.utc))
    clean = with_month(clean_readings(landed, rules, keep=("extra",)))

    joined = widest.join(headers, "source_file")
    surplus = F.transform(F.sequence(F.lit(0), F.col("_width") - 1), lambda i: F.concat(F.lit("extra_"), i.cast("string")))
    names = joined.select(F.explode(F.concat("columns", F.slice(surplus, F.size("columns") + 1, F.col("_width")))).alias("name"))
    found = sorted(row["name"] for row in names.distinct().collect())
    taken = (*clean.columns, "version")

    def cell(name: str) -> Column:
        value = F.get(F.filter("extra", lambda c: c["name"] == name), F.lit(0))["value"]
        return value.alias(f"{name}_in_file" if name in taken else name)

    wide = clean.select("*", *[cell(name) for name in found if name not in (*I.RECORD_COLUMNS, "")])
    write_table(I.load_manifest(lines, repairs, kept), join_path(out_dir, "manifest"))
    ordered = wide.hint("rebalance", MONTH, "station_id").sortWithinPartitions(MONTH, "station_id", "ts")
    return write_table(ordered, join_path(out_dir, "readings"), [MONTH])


def load_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "load")
    return load_readings(
        read_table(spark, folder, "export_lines"),
        read_table(spark, folder, "header_repairs"),
        read_table(spark, folder, "alias_rules"),
        out,
    )


def ingest_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.ingest_exports(read_table(spark, folder, "export_lines"), read_table(spark, folder, "header_repairs"))


def load_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.load_manifest(read_table(spark, folder, "export_lines"), read_table(spark, folder, "header_repairs"))


def header_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return I.header_audit(
        read_table(spark, folder, "export_lines"),
        read_table(spark, folder, "header_repairs"),
        read_table(spark, folder, "known_layouts"),
    )


def malformed_export_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed export lines into a table and return it."""
    bad = I.malformed_export_lines(read_table(spark, folder, "export_lines"), read_table(spark, folder, "header_repairs"))
    return write_table(bad, join_path(scratch_path(spark, "quarantine"), "export_lines"))
