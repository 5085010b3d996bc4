"""Per-station profiles of the clean table: inventory, bounds, completeness, blank cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, METRICS, GapPolicy
from gaugeqc.functions import is_blank, round_ratio, seconds_between
from gaugeqc.operators.joins import attach_totals
from gaugeqc.session import checkpoint_dir

BLANK_NAMES = {
    "stage_ft": "blank_stage",
    "flow_cfs": "blank_flow",
    "precipitation_in": "blank_precip",
    "h2o_temperature_c": "blank_temp",
}


def station_inventory(clean: DataFrame) -> DataFrame:
    """Rows per (station_id, station_type): a site split under two ids or two types shows twice.

    Rows are counted per name first, since Spark sorts all rows to find the smallest of their texts.
    """
    names = clean.groupBy("station_id", "station_type", "station_name").agg(F.count(F.lit(1)).alias("n"))
    return names.groupBy("station_id", "station_type").agg(
        F.min("station_name").alias("station_name"), F.sum("n").alias("n")
    ).select("station_id", "station_type", "station_name", "n")


def duplicate_timestamps(df: DataFrame) -> DataFrame:
    """(station_id, timestamp text) keys landed more than once, with their row count."""
    return (
        df.groupBy("station_id", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def station_bounds(clean: DataFrame) -> DataFrame:
    """First and last readable time and the row count of each (station_id, station_name)."""
    return clean.groupBy("station_id", "station_name").agg(
        F.min("ts").alias("first_reading"),
        F.max("ts").alias("last_reading"),
        F.count(F.lit(1)).alias("actual_readings"),
    )


def completeness(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY, inclusive: bool = False) -> DataFrame:
    """Actual readings against those expected at the cadence over each station's observed span.

    expected_readings counts cadence intervals (whole seconds of span div cadence),
    so a perfect series scores above 100%; inclusive=True counts readings instead
    (one more). pct_complete is NULL when nothing is expected.
    """
    b = station_bounds(clean)
    span = seconds_between("first_reading", "last_reading")
    expected = (F.floor(span / F.lit(policy.cadence))).cast("long")
    if inclusive:
        expected = expected + 1
    return b.select(
        "station_id",
        "station_name",
        "first_reading",
        "last_reading",
        "actual_readings",
        expected.alias("expected_readings"),
    ).withColumn("pct_complete", round_ratio("actual_readings", "expected_readings", 1, scale=100))


def completeness_inclusive(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Completeness counting expected readings inclusively, so a perfect series scores 100."""
    return completeness(clean, policy, inclusive=True).select(
        "station_id", "station_name", "actual_readings", "expected_readings", "pct_complete"
    )


def metric_blank_counts(clean: DataFrame) -> DataFrame:
    """Rows per station whose stage, flow, precipitation or water temperature cell is blank."""
    return clean.groupBy("station_id", "station_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_blank(m)).alias(BLANK_NAMES[m]) for m in METRICS],
    )


def dedup_audit(landed: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: landed rows, rows kept by keep-first deduplication, and rows removed."""
    before = landed.agg(F.count(F.lit(1)).alias("rows_before"))
    after = clean.agg(F.count(F.lit(1)).alias("rows_after"))
    return attach_totals(before, after).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def rank_rows(df: DataFrame, *order) -> DataFrame:
    """Number rows 1, 2, ... in the given total order, without funnelling them into one task.

    The rows are range-partitioned and sorted (orderBy), then checkpointed so the
    partitioning is fixed. Inside a partition, monotonically_increasing_id counts rows
    consecutively; each partition is offset by the row counts of the partitions
    before it, taken from a table with one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint()
    ids = ordered.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    counts = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition of the ordered data: a proven bound for the broadcast.
    ranked = ids.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ranked.select((F.col("_offset") + local + 1).cast("int").alias("rank"), *df.columns)


def worst_completeness_ranking(comp: DataFrame) -> DataFrame:
    """Completeness rows ranked worst first: pct ascending with NULL first, then id and name."""
    return rank_rows(comp, F.col("pct_complete").asc_nulls_first(), "station_id", "station_name")


def station_type_conflicts(clean: DataFrame) -> DataFrame:
    """Stations whose clean rows carry more than one type or name."""
    g = clean.groupBy("station_id").agg(
        F.array_sort(F.collect_set("station_type")).alias("types"),
        F.array_sort(F.collect_set("station_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    )
    return g.where((F.size("types") > 1) | (F.size("names") > 1))


def station_directory(clean: DataFrame) -> DataFrame:
    """The station dimension: names, types, files, gauge flag and observed span per station_id."""
    return clean.groupBy("station_id").agg(
        F.min("station_name").alias("station_name"),
        F.array_sort(F.collect_set("station_type")).alias("station_types"),
        F.max("has_rain_gauge").alias("has_rain_gauge"),
        F.array_sort(F.collect_set("source_file")).alias("source_files"),
        F.min("ts").alias("first_reading"),
        F.max("ts").alias("last_reading"),
        F.count(F.lit(1)).alias("rows"),
    )


def quality_flag_counts(clean: DataFrame) -> DataFrame:
    """Rows per station and exact quality flag text, with the share of the station's rows."""
    per_flag = clean.groupBy("station_id", "quality").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("station_id"))
    return per_flag.select("station_id", "quality", "n", round_ratio("n", total, 1, scale=100).alias("pct"))
