"""Readings of loggers that write the wall clock of their zone, summer time included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, GapPolicy
from gaugeqc.functions import epoch_seconds, parse_reading_time, seconds_between
from gaugeqc.operators.sequence import with_previous

# No zone sets its clocks back by more than this at once.
LONGEST_REPEAT_SECONDS = 3 * 3600


def _plus(seconds: Column | int, ts: str) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds) if isinstance(seconds, int) else seconds, F.col(ts))


def known_zones(zones: DataFrame) -> DataFrame:
    """station_id and zone, without zones that the time zone database lacks."""
    names = zones.sparkSession.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
    return zones.select("station_id", "zone").where(F.col("zone").isin(sorted(names)))


def local_readings_to_utc(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Put local readings on UTC, telling the two passes of a repeated hour apart.

    readings: station_id, local_time (text), source_file, line_no, stage_ft, h2o_temperature_c,
    quality. zones: station_id, zone. One row per file line with a readable time. clock tells what
    the zone's clocks did at that time:

    - repeated_first, repeated_second: they showed it twice. A file's lines follow the order of
      measurement, so its second pass begins where the time steps back.
    - skipped: they never showed it. It takes the offset from before the change.
    - plain: anything else.

    A station without a known zone keeps its rows, with utc_time and clock NULL.
    """
    rows = readings.dropDuplicates(["source_file", "line_no"]).withColumn("local_ts", parse_reading_time("local_time"))
    rows = rows.where(F.col("local_ts").isNotNull()).join(known_zones(zones), "station_id", "left")

    def clock_at(utc: str) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col(utc))

    # The conversion takes the offset from before a change, both for repeated and for skipped times.
    rows = rows.withColumn("_first", F.convert_timezone(F.col("zone"), F.lit("UTC"), F.col("local_ts")))
    rows = rows.withColumn("_soon", _plus(LONGEST_REPEAT_SECONDS, "_first"))
    back = seconds_between("_first", "local_ts") - seconds_between("_soon", clock_at("_soon"))
    rows = rows.withColumn("_second", _plus(back.cast("int"), "_first"))
    repeated = (F.col("_second") > F.col("_first")) & (clock_at("_second") == F.col("local_ts"))
    rows = rows.withColumn("_repeated", F.coalesce(repeated, F.lit(False)))

    # No clocks change around noon, so the days from noon to noon keep each repeated stretch whole.
    change = F.to_date(_plus(12 * 3600, "local_ts"))
    lines = Window.partitionBy("station_id", "source_file", "_repeated", change).orderBy("line_no")
    rows = rows.withColumn("_back", F.col("local_ts") < F.lag("local_ts").over(lines))
    second = F.col("_repeated") & F.coalesce(F.max("_back").over(lines), F.lit(False))
    return rows.select(
        "station_id",
        "source_file",
        "line_no",
        "local_ts",
        F.timestamp_seconds(epoch_seconds(F.when(second, F.col("_second")).otherwise(F.col("_first")))).alias("utc_time"),
        F.when(F.col("zone").isNull(), None)
        .when(second, "repeated_second")
        .when(F.col("_repeated"), "repeated_first")
        .when(clock_at("_first") != F.col("local_ts"), "skipped")
        .otherwise("plain")
        .alias("clock"),
        "stage_ft",
        "h2o_temperature_c",
        "quality",
    )


def clock_change_artifacts(readings: DataFrame, zones: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """False gaps and false duplicates that clock changes leave in local readings; input as above.

    - false_gap: two neighbouring times of a station look like a gap, but its clocks skipped a span
      between them, and without that span they are no further apart than gap_threshold. A gap that
      stays longer is a real one. local_start and local_end are the two times.
    - false_duplicate: a time that the station's clocks showed twice, read in both passes.
      local_start and local_end are that time. One that recurs within a pass is a true duplicate.

    Returns station_id, kind, local_start, local_end and zone, for stations with a known zone.
    """
    on_utc, known = local_readings_to_utc(readings, zones), known_zones(zones)
    times = on_utc.groupBy("station_id", "local_ts").agg(
        F.min("utc_time").alias("first"), F.max("utc_time").alias("last"), F.max(F.col("clock") == "skipped").alias("skipped")
    ).where(F.col("first").isNotNull())
    pairs = with_previous(times, order="local_ts", carry=("first", "skipped"))
    apart, passed = seconds_between("prev_local_ts", "local_ts"), F.unix_seconds("first") - F.unix_seconds("prev_first")
    gap = (apart > policy.gap_threshold) & (passed < apart) & (passed <= policy.gap_threshold) & ~F.col("skipped") & ~F.col("prev_skipped")
    gaps = pairs.where(gap).select("station_id", F.lit("false_gap").alias("kind"), F.col("prev_local_ts").alias("local_start"), F.col("local_ts").alias("local_end"))
    twice = times.where("first < last").select("station_id", F.lit("false_duplicate").alias("kind"), F.col("local_ts").alias("local_start"), F.col("local_ts").alias("local_end"))
    return gaps.unionByName(twice).join(known, "station_id")
