"""Keep-first upserts into clean readings tables stored as Parquet.

Keep-first is a minimum per key under a total order (source_file, line_no,
loaded_at), so merging is associative, commutative and idempotent: merging a batch
twice, or several batches at once, gives the same table as merging them one by one.
The streams merge into a table partitioned by month of reading time, and rewrite only the
months a batch touches. Daily deliveries go into a table partitioned by load day instead: a day
is written once, and keys that several days hold are settled when the table is read or compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators.clean import aliased_readings, dedup_keep_first
from gaugeqc.sources.sinks import read_versions, write_table

MONTH = "ts_month"
LOAD_DAY = "load_day"
# Month partition of rows whose time is unreadable.
NO_TIME_MONTH = "0001-01-01"


def in_months(column: str, months: list):
    """column IN months, with the months as date literals (works for the year-1 marker too)."""
    return F.col(column).isin([F.lit(m.isoformat()).cast("date") for m in months])


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.coalesce(F.trunc("ts", "month"), F.lit(NO_TIME_MONTH).cast("date")))


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table at path, with the contract's columns (the month partition dropped)."""
    return read_versions(spark, path).select(*CLEAN_COLUMNS)


def merge_clean_rows(spark: SparkSession, path: str, incoming: DataFrame) -> list:
    """Upsert rows already in clean-table shape into the table at path; returns the touched months.

    Incoming rows are first reduced to one per key and kept at hand, so finding the
    touched months and merging them read the batch once; for each touched month, the stored
    rows and the incoming ones are merged keep-first, and a new version of those months alone
    is written. The rows are clustered by (month, station) with a rebalance and sorted by
    station and time, the load's layout; a busy month is split over several write tasks.
    """
    batch = rows = with_month(dedup_keep_first(incoming.select(*CLEAN_COLUMNS))).persist()
    months = [r[MONTH] for r in rows.select(MONTH).distinct().collect()]
    stored = read_versions(spark, path) if months else None
    if stored is not None:
        earlier = stored.where(in_months(MONTH, months)).select(*CLEAN_COLUMNS)
        rows = with_month(dedup_keep_first(earlier.unionByName(rows.select(*CLEAN_COLUMNS))))
    if months:
        ordered = rows.hint("rebalance", MONTH, "station_id").sortWithinPartitions(MONTH, "station_id", "ts")
        write_table(ordered, path, [MONTH], update=True)
    batch.unpersist()
    return months


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, rules: DataFrame) -> list:
    """Merge a batch of landed readings (aliases merged, times parsed, keep-first) into the table."""
    return merge_clean_rows(spark, path, aliased_readings(batch, rules))


def apply_batches(spark: SparkSession, path: str, readings: DataFrame, rules: DataFrame) -> None:
    """Merge landed readings into the table at path, one batch for each day of loaded_at.

    A day's batch is stored as a partition of its own, reduced to its first row per key, and
    read_batches settles keys that several days hold. So merging a day costs one write of that day,
    however long the history, and one call may apply any number of days. A batch is all that
    landed on its day: applying it again puts the same rows in the same place.
    """
    rows = aliased_readings(readings, rules).withColumn(LOAD_DAY, F.to_date("loaded_at"))
    ordered = dedup_keep_first(rows, LOAD_DAY).hint("rebalance", LOAD_DAY).sortWithinPartitions(LOAD_DAY, "station_id", "ts")
    write_table(ordered, path, [LOAD_DAY], update=True)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The clean table that all batches at path make together."""
    return dedup_keep_first(read_versions(spark, path)).select(*CLEAN_COLUMNS)


def compact_batches(spark: SparkSession, path: str) -> None:
    """Drop rows that another day's row has replaced, so readers no longer meet them.

    Every row stays with its day, so batches can still be applied again afterwards.
    """
    write_table(dedup_keep_first(read_versions(spark, path)).hint("rebalance", LOAD_DAY), path, [LOAD_DAY])
