"""Completeness against the cadence that a station really had, which changes when its logger is switched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.functions import round_ratio, seconds_between
from gaugeqc.operators.gaps import reading_intervals


def _changed(column: str, window: Window) -> Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(window))


def _most_frequent(n: str, minutes: str) -> Column:
    """The interval that occurs most often, the shortest if tied."""
    return F.max_by(minutes, F.struct(n, -F.col(minutes)))


def completeness_by_cadence(clean: DataFrame, least_days: int = 7) -> DataFrame:
    """Split each station's readings where its cadence changed for good, and score each segment by its own.

    A day's cadence is the most frequent interval (in whole minutes, halves up) before its readings.
    Days of equal cadence in a row form a run; runs of fewer than least_days are passed over, and equal
    neighbours among the others are one segment. Other days belong to the segment before them, or to
    the first. A station without such a run is one segment with its most frequent interval, and one
    without intervals is left out. Returns station_id, first_reading, last_reading, cadence_minutes,
    readings, expected_readings and pct_complete. After one pass over the readings, all work is on
    station-days.
    """
    intervals = reading_intervals(clean.select("station_id", "ts")).select(
        "station_id", F.to_date("ts").alias("day"), "ts", F.floor((F.col("elapsed_seconds") + 30) / 60).alias("minutes")
    )
    spacing = intervals.groupBy("station_id", "day", "minutes").agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    real = F.when(F.col("minutes") > 0, F.col("minutes"))
    days = spacing.withColumn("real", real).groupBy("station_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        F.max_by("real", F.when(F.col("real").isNotNull(), F.struct("n", -F.col("real")))).alias("cadence"),
    )
    usual = spacing.where("minutes > 0").groupBy("station_id", "minutes").agg(F.sum("n").alias("n")).groupBy("station_id").agg(
        _most_frequent("n", "minutes").alias("usual")
    )
    by_day = Window.partitionBy("station_id").orderBy("day")
    runs = days.where("cadence IS NOT NULL").withColumn("changed", _changed("cadence", by_day).cast("int"))
    runs = runs.withColumn("run", F.sum("changed").over(by_day))
    lasting = runs.withColumn("days", F.count("*").over(Window.partitionBy("station_id", "run"))).where(F.col("days") >= least_days)
    starts = lasting.withColumn("starts", _changed("cadence", by_day)).where("starts").select("station_id", "day", F.struct("day", "cadence").alias("segment"))
    # The first segment reaches back to the station's first day.
    all_days = days.drop("cadence").join(starts, ["station_id", "day"], "left")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    segment = F.coalesce(F.last("segment", ignorenulls=True).over(by_day), F.first("segment", ignorenulls=True).over(whole))
    scored = all_days.withColumn("segment", segment).groupBy("station_id", "segment").agg(
        F.min("first").alias("first_reading"), F.max("last").alias("last_reading"), F.sum("n").alias("readings")
    ).join(usual, "station_id")
    cadence = F.coalesce("segment.cadence", "usual").cast("long")
    expected = F.floor(seconds_between("first_reading", "last_reading") / (F.col("cadence_minutes") * 60)).cast("long")
    return scored.select("station_id", "first_reading", "last_reading", cadence.alias("cadence_minutes"), "readings").withColumn(
        "expected_readings", expected
    ).withColumn("pct_complete", round_ratio("readings", "expected_readings", 1, scale=100))
