"""Continuous gap detection as readings stream in, late and out of order.

Each micro-batch is merged keep-first into the month-partitioned clean table. Only
gaps with an end in a touched month can change, so only those are recomputed: from
the touched months' readings plus a small per-(station, month) table of each month's
first and last reading, which supplies the neighbours across untouched months. The
gap table is partitioned by the month of gap_end and only the affected months are
rewritten. A late row inside a known gap thereby splits or removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeqc.config import DEFAULT_POLICY, GapPolicy
from gaugeqc.operators.gaps import GAP_COLUMNS, gap_intervals
from gaugeqc.session import join_path
from gaugeqc.sources.sinks import read_versions, write_table
from gaugeqc.streaming.merge import MONTH, in_months, merge_batch

END_MONTH = "end_month"
GAP_TYPES = (
    ("station_id", "string"),
    ("station_name", "string"),
    ("gap_start", "timestamp_ntz"),
    ("gap_end", "timestamp_ntz"),
    ("gap_minutes", "double"),
)
GAPS_SCHEMA = ", ".join(f"{c} {t}" for c, t in GAP_TYPES) + f", {END_MONTH} date"


def _in_or_across(months: list) -> Column:
    """Whether a gap overlaps one of the months."""
    overlaps = F.lit(False)
    for month in months:
        start = F.lit(month.isoformat()).cast("timestamp_ntz")
        overlaps = overlaps | ((F.col("gap_end") >= start) & (F.col("gap_start") < F.add_months(start, 1).cast("timestamp_ntz")))
    return overlaps


def process_readings_batch(
    batch: DataFrame, rules: DataFrame, table: str, edges_path: str, gaps_path: str, policy: GapPolicy = DEFAULT_POLICY
) -> None:
    """Merge one batch of landed readings and revise the gaps it can affect."""
    spark = batch.sparkSession
    months = [m for m in merge_batch(spark, table, batch, rules)]
    if not months:
        return
    touched = read_versions(spark, table).where(in_months(MONTH, months) & F.col("ts").isNotNull())
    touched = touched.select("station_id", "station_name", "ts", MONTH)
    month_edges = touched.groupBy("station_id", MONTH).agg(
        F.min("ts").alias("first_ts"),
        F.min_by("station_name", "ts").alias("first_name"),
        F.max("ts").alias("last_ts"),
        F.max_by("station_name", "ts").alias("last_name"),
    )
    edges = write_table(month_edges.hint("rebalance", MONTH), edges_path, [MONTH], update=True)
    untouched = edges.where(~in_months(MONTH, months))
    neighbours = untouched.select(
        "station_id", F.col("first_name").alias("station_name"), F.col("first_ts").alias("ts")
    ).unionByName(
        untouched.select("station_id", F.col("last_name").alias("station_name"), F.col("last_ts").alias("ts"))
    ).distinct()
    series = touched.select("station_id", "station_name", "ts").unionByName(neighbours)
    end_month = F.trunc("gap_end", "month")
    revised = (
        gap_intervals(series, policy)
        .where(_in_or_across(months))
        .select(*GAP_COLUMNS, end_month.alias(END_MONTH))
        .persist()
    )
    stored = read_versions(spark, gaps_path, GAPS_SCHEMA)
    result = revised
    if stored is not None:
        stored = stored.where("station_id IS NOT NULL")
        stale = stored.where(_in_or_across(months))
        rewrite = [r[0] for r in stale.select(END_MONTH).unionByName(revised.select(END_MONTH)).distinct().collect()]
        kept = stored.where(in_months(END_MONTH, rewrite) & ~_in_or_across(months))
        # A month whose last gap was closed gets a new version too: one row without a station.
        markers = spark.createDataFrame([(m.isoformat(),) for m in rewrite], f"{END_MONTH} string").select(
            *[F.lit(None).cast(t).alias(c) for c, t in GAP_TYPES], F.col(END_MONTH).cast("date").alias(END_MONTH)
        )
        result = kept.unionByName(revised).unionByName(markers)
    write_table(result.hint("rebalance", END_MONTH), gaps_path, [END_MONTH], update=True)
    revised.unpersist()


def read_gaps(spark, gaps_path: str) -> DataFrame:
    """The current gaps (marker rows of emptied months left out)."""
    return read_versions(spark, gaps_path, GAPS_SCHEMA).where(F.col("station_id").isNotNull()).select(*GAP_COLUMNS)


def start_gap_monitor(
    readings_stream: DataFrame,
    rules: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    policy: GapPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start the monitor; writes <out_dir>/readings, <out_dir>/month_edges and <out_dir>/gaps."""
    rules = rules.persist()
    table, edges, gaps = (join_path(out_dir, n) for n in ("readings", "month_edges", "gaps"))

    def each(batch: DataFrame, batch_id: int) -> None:
        process_readings_batch(batch, rules, table, edges, gaps, policy)

    writer = readings_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
