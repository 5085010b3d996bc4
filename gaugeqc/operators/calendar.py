"""Calendar views of coverage: per day, month and year, across stations and the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, GapPolicy
from gaugeqc.functions import epoch_seconds, from_epoch_seconds, hours_from_tenths, round_ratio, round_tenths
from gaugeqc.operators.joins import attach_totals


def _station_days(clean: DataFrame) -> DataFrame:
    """First and last reading date of each station (rows with NULL ts ignored)."""
    return (
        clean.where(F.col("ts").isNotNull())
        .groupBy("station_id")
        .agg(F.to_date(F.min("ts")).alias("_first_day"), F.to_date(F.max("ts")).alias("_last_day"))
    )


def monthly_completeness(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Readings against expected slots per station and calendar month of its active span."""
    spans = _station_days(clean)
    months = spans.select(
        "station_id",
        "_first_day",
        "_last_day",
        F.explode(
            F.sequence(F.trunc("_first_day", "month"), F.trunc("_last_day", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    active_days = (
        F.datediff(
            F.least(F.col("_last_day"), F.last_day("month")),
            F.greatest(F.col("_first_day"), F.col("month")),
        )
        + 1
    )
    expected = months.select("station_id", "month", (active_days * policy.slots_per_day).cast("long").alias("expected_slots"))
    counts = (
        clean.where(F.col("ts").isNotNull())
        .groupBy("station_id", F.trunc("ts", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    return expected.join(counts, ["station_id", "month"], "left").select(
        "station_id",
        "month",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "expected_slots",
        round_ratio(F.coalesce("readings", F.lit(0)), "expected_slots", 1, scale=100).alias("pct_complete"),
    )


def daily_coverage(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per station and every date of its span: readings and distinct cadence slots covered."""
    spans = _station_days(clean)
    days = spans.select("station_id", F.explode(F.sequence("_first_day", "_last_day")).alias("day"))
    slot = F.floor(epoch_seconds("ts") / F.lit(policy.cadence))
    per_slot = (
        clean.where(F.col("ts").isNotNull())
        .groupBy("station_id", F.to_date("ts").alias("day"), slot.alias("_slot"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_day = per_slot.groupBy("station_id", "day").agg(
        F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("slots_covered")
    )
    joined = days.join(per_day, ["station_id", "day"], "left")
    readings = F.coalesce("readings", F.lit(0)).cast("long")
    slots = F.coalesce("slots_covered", F.lit(0)).cast("long")
    return joined.select(
        "station_id",
        "day",
        readings.alias("readings"),
        slots.alias("slots_covered"),
        round_ratio(slots, F.lit(policy.slots_per_day), 1, scale=100).alias("pct_slots"),
    )


def network_daily_availability(clean: DataFrame) -> DataFrame:
    """Per day of the network's span: stations in service, stations reporting, and the share."""
    spans = _station_days(clean)
    active = (
        spans.select("station_id", F.explode(F.sequence("_first_day", "_last_day")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("stations_active"))
    )
    reporting = (
        clean.where(F.col("ts").isNotNull())
        .select("station_id", F.to_date("ts").alias("day"))
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("stations_reporting"))
    )
    calendar = spans.agg(F.min("_first_day").alias("_a"), F.max("_last_day").alias("_b")).select(
        F.explode(F.sequence("_a", "_b")).alias("day")
    )
    joined = calendar.join(active, "day", "left").join(reporting, "day", "left")
    act = F.coalesce("stations_active", F.lit(0)).cast("long")
    rep = F.coalesce("stations_reporting", F.lit(0)).cast("long")
    return joined.select(
        "day",
        act.alias("stations_active"),
        rep.alias("stations_reporting"),
        round_ratio(rep, act, 1, scale=100).alias("pct_reporting"),
    )


def simultaneous_outages(gaps: DataFrame, min_stations: int = 2) -> DataFrame:
    """Clock hours in which at least `min_stations` stations sit wholly inside a gap.

    A station is down in the hour starting at h when a gap has gap_start ≤ h and
    gap_end ≥ h + 1 hour. Gaps are expanded by hour, bounded by their own length.
    """
    start = epoch_seconds("gap_start")
    end = epoch_seconds("gap_end")
    first_h = F.ceil(start / F.lit(3600)).cast("long")
    last_h = F.floor((end - 3600) / F.lit(3600)).cast("long")
    hours = gaps.where(last_h >= first_h).select(
        "station_id", F.explode(F.sequence(first_h, last_h)).alias("_h")
    )
    per_hour = hours.groupBy("_h").agg(
        F.count_distinct("station_id").alias("stations_down"),
        F.array_sort(F.collect_set("station_id")).alias("station_ids"),
    )
    return per_hour.where(F.col("stations_down") >= min_stations).select(
        from_epoch_seconds(F.col("_h") * 3600).alias("hour"), "stations_down", "station_ids"
    )


def stale_stations(clean: DataFrame, stale_hours: int = 24) -> DataFrame:
    """Stations whose last reading lags the network's latest reading by more than stale_hours."""
    last = clean.where(F.col("ts").isNotNull()).groupBy("station_id").agg(F.max("ts").alias("last_reading"))
    network = last.agg(F.max("last_reading").alias("_network_last"))
    behind = epoch_seconds("_network_last") - epoch_seconds("last_reading")
    hours = round_ratio(behind, F.lit(3600), 1)
    return attach_totals(last, network).select(
        "station_id", "last_reading", hours.alias("hours_behind"), (hours > stale_hours).alias("stale")
    )


def late_arrivals(aliased: DataFrame, late_seconds: int = 172800) -> DataFrame:
    """How late rows land after their reading time (ts read as UTC), per station."""
    rows = aliased.where(F.col("ts").isNotNull())
    latency_us = F.unix_micros("loaded_at") - epoch_seconds("ts") * 1_000_000
    per = rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(latency_us > late_seconds * 1_000_000).alias("late_rows"),
        F.max(latency_us).alias("_max_us"),
    )
    return per.select(
        "station_id",
        "rows",
        "late_rows",
        round_ratio("late_rows", "rows", 1, scale=100).alias("pct_late"),
        round_ratio("_max_us", F.lit(3_600_000_000), 1).alias("max_latency_hours"),
    )


def off_grid_summary(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Readings off the cadence grid per station, and the largest offset from the nearest slot."""
    r = F.pmod(epoch_seconds("ts"), F.lit(policy.cadence))
    offset = F.least(r, F.lit(policy.cadence) - r)
    return (
        clean.where(F.col("ts").isNotNull())
        .select("station_id", offset.alias("_off"))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_off") > 0).alias("off_grid"),
            F.max("_off").cast("long").alias("max_offset_seconds"),
        )
    )


def yearly_station_summary(clean: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per station and calendar year: readings, gaps (by start year), missing hours, longest gap."""
    readings = (
        clean.where(F.col("ts").isNotNull())
        .groupBy("station_id", F.year("ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )
    per_gap = gaps.groupBy("station_id", F.year("gap_start").alias("year")).agg(
        F.count(F.lit(1)).alias("num_gaps"), F.sum("_tenths").alias("_t"), F.max("_tenths").alias("_m")
    )
    joined = readings.join(per_gap, ["station_id", "year"], "full")
    return joined.select(
        "station_id",
        F.col("year").cast("int").alias("year"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("num_gaps", F.lit(0)).cast("long").alias("num_gaps"),
        F.coalesce(hours_from_tenths("_t"), F.lit(0.0)).alias("missing_hours"),
        round_tenths("_m", 1).alias("longest_gap_minutes"),
    )
