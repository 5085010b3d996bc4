"""The published daily rollup, kept current as readings stream in.

A reading changes more than its own day: it may open, shorten or close a gap, and so damage or
restore the days up to the readings next to it. Those lie in the months that a batch touches or in the
nearest ones in which the station reported. Only these months are computed again, from their readings
and the first and last reading of every other month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeqc.config import CLEAN_COLUMNS, DEFAULT_POLICY, GapPolicy
from gaugeqc.operators.handling import gap_policy_rollup
from gaugeqc.session import join_path
from gaugeqc.sources.sinks import read_versions, write_table
from gaugeqc.streaming.merge import MONTH, in_months, merge_batch

DAY_MONTH = "day_month"


def process_readings_batch(batch: DataFrame, rules: DataFrame, out_dir: str, policy: GapPolicy = DEFAULT_POLICY) -> None:
    """Merge a batch of landed readings and compute again the months of the rollup that it can change."""
    spark, table = batch.sparkSession, join_path(out_dir, "readings")
    touched = merge_batch(spark, table, batch, rules)
    readings = read_versions(spark, table)
    if not touched or readings is None:
        return
    readings = readings.where(F.col("ts").isNotNull())
    row = F.struct(*CLEAN_COLUMNS)
    ends = readings.where(in_months(MONTH, touched)).groupBy("station_id", MONTH).agg(F.min_by(row, "ts").alias("first"), F.max_by(row, "ts").alias("last"))
    edges = write_table(ends.hint("rebalance", MONTH), join_path(out_dir, "month_ends"), [MONTH], update=True)

    station = Window.partitionBy("station_id").orderBy(MONTH)
    near = edges.select(MONTH, F.lag(MONTH).over(station).alias("before"), F.lead(MONTH).over(station).alias("after"))
    near = near.where(in_months(MONTH, touched)).select(F.explode(F.array(MONTH, "before", "after")).alias("month"))
    months = [r["month"] for r in near.where("month IS NOT NULL").distinct().collect()]
    if not months:
        return
    others = edges.where(~in_months(MONTH, months)).select(F.explode(F.array_distinct(F.array("first", "last"))).alias("row")).select("row.*")
    series = readings.where(in_months(MONTH, months)).select(*CLEAN_COLUMNS).unionByName(others)
    rollup = gap_policy_rollup(series, policy).withColumn(DAY_MONTH, F.trunc("day", "month")).where(in_months(DAY_MONTH, months))
    # A row without a station gives a month its new version also when all its days are withdrawn.
    markers = spark.createDataFrame([(m,) for m in months], f"{DAY_MONTH} date")
    result = rollup.unionByName(markers, allowMissingColumns=True).hint("rebalance", DAY_MONTH)
    write_table(result, join_path(out_dir, "daily_rollup"), [DAY_MONTH], update=True)


def read_rollup(spark, out_dir: str) -> DataFrame:
    """The current rollup: the rows of daily_rollup over all readings so far."""
    return read_versions(spark, join_path(out_dir, "daily_rollup")).where("station_id IS NOT NULL").drop(DAY_MONTH)


def start_rollup(readings: DataFrame, rules: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the rollup in out_dir current over a stream of landed readings, in any order."""
    rules = rules.persist()

    def each(batch: DataFrame, batch_id: int) -> None:
        process_readings_batch(batch, rules, out_dir)

    writer = readings.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
