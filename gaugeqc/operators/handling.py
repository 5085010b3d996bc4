"""The gap policy: fill short gaps, exclude days damaged by longer ones, roll up, log outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, METRICS, GapPolicy
from gaugeqc.functions import epoch_seconds, from_epoch_seconds, hours_from_tenths, seconds_between
from gaugeqc.operators.clean import dealt_out, typed_readings
from gaugeqc.operators.gaps import GAP_COLUMNS, gap_class
from gaugeqc.operators.sequence import with_previous

INTERPOLATED_COLUMNS = ("station_id", "ts", *METRICS, "is_interpolated")


def interpolate_short_gaps(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Observed readings plus linearly interpolated rows on the cadence inside every short gap.

    A new row sits at gap_start + k × cadence, strictly before gap_end; each metric is
    v0 + (v1 − v0) × elapsed / gap, NULL when either end is NULL. Observed rows are
    unchanged and existing NULLs are never filled. A short gap adds at most
    short_max / cadence rows, so the expansion is bounded per gap.
    """
    typed, x = _metric_intervals(clean)
    return _with_filled(typed, x, policy)


def _metric_intervals(clean: DataFrame):
    """The typed readings, and each with its station's previous reading, metrics and _gap seconds."""
    typed = typed_readings(clean).select("station_id", "ts", *METRICS)
    x = with_previous(typed, "station_id", "ts", carry=METRICS)
    return typed, x.withColumn("_gap", seconds_between("prev_ts", "ts"))


def _with_filled(typed: DataFrame, x: DataFrame, policy: GapPolicy) -> DataFrame:
    short = x.where((F.col("_gap") > policy.gap_threshold) & (F.col("_gap") <= policy.short_max))
    n_new = F.floor((F.col("_gap") - 1) / F.lit(policy.cadence)).cast("int")
    slots = short.select(
        "station_id",
        "prev_ts",
        "_gap",
        *METRICS,
        *[f"prev_{m}" for m in METRICS],
        F.explode(F.sequence(F.lit(1), n_new)).alias("_k"),
    ).withColumn("_offset", F.col("_k") * F.lit(policy.cadence))
    filled = slots.select(
        "station_id",
        F.timestamp_add("SECOND", F.col("_offset"), F.col("prev_ts")).alias("ts"),
        *[
            (F.col(f"prev_{m}") + (F.col(m) - F.col(f"prev_{m}")) * F.col("_offset") / F.col("_gap")).alias(m)
            for m in METRICS
        ],
        F.lit(True).alias("is_interpolated"),
    )
    observed = typed.withColumn("is_interpolated", F.lit(False))
    return observed.unionByName(filled).select(*INTERPOLATED_COLUMNS)


def regular_series(interpolated: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per station and slot of the cadence, marked observed, filled or missing.

    interpolated: rows of interpolate_short_gaps. Long gaps cut a station's rows into segments,
    numbered from 1; no series crosses one. A reading belongs to the slot nearest to it (the
    later of two equally near). Of several, an observed one comes first, then the nearest,
    then the earliest. Slots inside a segment without a reading are missing and hold NULLs.
    A hole is at most medium_max long, so each row adds a bounded number of missing slots.

    The rows are read twice and shuffled by station and day; pass them as a stored table.
    """
    at = epoch_seconds("ts")
    slot = F.floor((at * 2 + policy.cadence) / (2 * policy.cadence)).cast("long") * policy.cadence
    rows = interpolated.where(F.col("ts").isNotNull()).withColumn("_slot", slot)
    dealt = dealt_out(rows.withColumn("_day", F.floor(F.col("_slot") / 86400)), "station_id", "_day")
    best = dealt.groupBy("station_id", "_day", "_slot").agg(
        F.min(F.struct("is_interpolated", F.abs(at - F.col("_slot")).alias("_off"), "ts", *METRICS)).alias("_row"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )

    def cut(before: str, after: str) -> Column:
        return F.coalesce(seconds_between(before, after) > policy.medium_max, F.lit(False)).cast("long")

    in_day = Window.partitionBy("station_id", "_day").orderBy("_slot")
    slots = best.select("*", F.lag("_slot").over(in_day).alias("_slot_before"), F.lag("_last").over(in_day).alias("_ts_before"))
    slots = slots.withColumn("_cut", cut("_ts_before", "_first"))
    # A day needs to know of earlier ones only their last reading and how often they were cut.
    days = slots.groupBy("station_id", "_day").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("_slot").alias("_slot"), F.sum("_cut").alias("_cuts")
    )
    in_time = Window.partitionBy("station_id").orderBy("_day")
    days = days.select("*", F.lag("_slot").over(in_time).alias("_day_before"), F.lag("_last").over(in_time).alias("_ts_before"))
    days = days.withColumn("_day_cut", cut("_ts_before", "_first"))
    cuts = F.sum(F.col("_cuts") + F.col("_day_cut")).over(in_time) - F.col("_cuts")
    days = days.select("station_id", "_day", "_day_before", "_day_cut", cuts.alias("_cuts"))

    joined = slots.join(days, ["station_id", "_day"], "left")
    segment = F.col("_cuts") + F.sum("_cut").over(in_day) + 1
    starts = F.when(F.col("_slot_before").isNull(), F.col("_day_cut")).otherwise(F.col("_cut")) == 1
    before = F.when(~starts, F.coalesce("_slot_before", "_day_before"))
    first = F.coalesce(before + policy.cadence, F.col("_slot"))
    series = joined.select("station_id", segment.alias("segment"), "_slot", "_row", first.alias("_from"))
    every = series.withColumn("_at", F.explode(F.sequence("_from", "_slot", F.lit(policy.cadence).cast("long"))))
    held = F.col("_at") == F.col("_slot")
    return every.select(
        "station_id",
        "segment",
        from_epoch_seconds("_at").alias("slot"),
        F.when(~held, "missing").when(F.col("_row.is_interpolated"), "filled").otherwise("observed").alias("status"),
        *[F.when(held, F.col(f"_row.{m}")).alias(m) for m in METRICS],
    )


def excluded_days(gaps: DataFrame, policy: GapPolicy = DEFAULT_POLICY, classes=("medium", "long")) -> DataFrame:
    """Station-days holding at least one missing slot of a medium or long gap.

    gaps: classified gap intervals (gap_start, elapsed_seconds, gap_class). A gap's
    missing slots are gap_start + k × cadence strictly before gap_end, so a gap ending
    exactly at midnight does not touch the next day. The expansion is by day, never by
    slot. reason is long when any long gap touches the day, else medium.
    """
    g = gaps.where(F.col("gap_class").isin(*classes))
    last_k = F.floor((F.col("elapsed_seconds") - 1) / F.lit(policy.cadence)).cast("int")
    first_slot = F.timestamp_add("SECOND", F.lit(policy.cadence), F.col("gap_start"))
    last_slot = F.timestamp_add("SECOND", last_k * F.lit(policy.cadence), F.col("gap_start"))
    days = g.select(
        "station_id",
        "gap_class",
        F.explode(F.sequence(F.to_date(first_slot), F.to_date(last_slot))).alias("day"),
    )
    return days.groupBy("station_id", "day").agg(
        F.when(F.max((F.col("gap_class") == "long").cast("int")) == 1, F.lit("long"))
        .otherwise(F.lit("medium"))
        .alias("reason")
    )


def _daily_aggs() -> list:
    observed = ~F.col("is_interpolated")
    filled = F.col("is_interpolated")
    return [
        F.count_if(observed).alias("observed_readings"),
        F.count_if(filled).alias("filled_readings"),
        F.avg("stage_ft").alias("stage_mean"),
        F.min("stage_ft").alias("stage_min"),
        F.max("stage_ft").alias("stage_max"),
        F.avg("flow_cfs").alias("flow_mean"),
        F.avg("h2o_temperature_c").alias("temp_mean"),
        F.sum(F.when(observed, F.col("precipitation_in"))).alias("precip_observed"),
        F.sum(F.when(filled, F.col("precipitation_in"))).alias("precip_filled"),
    ]


def daily_rollup(interpolated: DataFrame, excluded: DataFrame) -> DataFrame:
    """Daily aggregates per station over observed and filled rows, less the excluded days.

    Levels (stage, flow, temperature) are averaged over all rows; rain is summed
    separately for observed and filled rows, as per-interval amounts.
    """
    daily = interpolated.groupBy("station_id", F.to_date("ts").alias("day")).agg(*_daily_aggs())
    return daily.join(excluded.select("station_id", "day"), ["station_id", "day"], "left_anti")


def gap_policy_rollup(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """The daily rollup of interpolated readings less the excluded days, in one ordered pass.

    Same rows as daily_rollup(interpolate_short_gaps(clean), excluded_days(gaps)), but
    the previous-reading pass runs once: each reading emits itself, the interpolated
    slots of the short gap it closes, and one marker per day a medium or long gap it
    closes damages. A single groupBy(station, day) then aggregates the readings and
    drops every day that received a marker, with no second window pass and no join.
    """
    _, x = _metric_intervals(clean)
    cad = F.lit(policy.cadence)
    gap = F.col("_gap")
    is_short = (gap > policy.gap_threshold) & (gap <= policy.short_max)
    is_excluding = gap > policy.short_max
    last_k = F.floor((gap - 1) / cad).cast("int")
    n_metrics = len(METRICS)

    def item(day, ts, values, interpolated, mark):
        return F.struct(
            day.alias("day"),
            ts.alias("ts"),
            *[v.alias(m) for v, m in zip(values, METRICS)],
            interpolated.alias("is_interpolated"),
            mark.alias("_mark"),
        )

    observed = F.array(item(F.to_date("ts"), F.col("ts"), [F.col(m) for m in METRICS], F.lit(False),
                            F.lit(None).cast("int")))

    def slot(k):
        offset = k * cad
        at = F.timestamp_add("SECOND", offset, F.col("prev_ts"))
        values = [F.col(f"prev_{m}") + (F.col(m) - F.col(f"prev_{m}")) * offset / gap for m in METRICS]
        return item(F.to_date(at), at, values, F.lit(True), F.lit(None).cast("int"))

    def marker(d):
        return item(d, F.lit(None).cast("timestamp_ntz"), [F.lit(None).cast("double")] * n_metrics,
                    F.lit(None).cast("boolean"), F.when(gap > policy.medium_max, F.lit(2)).otherwise(F.lit(1)))

    first_slot = F.timestamp_add("SECOND", cad, F.col("prev_ts"))
    last_slot = F.timestamp_add("SECOND", last_k * cad, F.col("prev_ts"))
    filled = F.when(is_short, F.transform(F.sequence(F.lit(1), last_k), slot))
    marks = F.when(is_excluding, F.transform(F.sequence(F.to_date(first_slot), F.to_date(last_slot)), marker))
    empty = F.slice(observed, 2, 1)  # an empty array of the same element type
    items = F.concat(observed, F.coalesce(filled, empty), F.coalesce(marks, empty))
    rows = x.select("station_id", F.inline(items))
    daily = rows.groupBy("station_id", "day").agg(*_daily_aggs(), F.max("_mark").alias("_mark"))
    return daily.where(F.col("_mark").isNull()).drop("_mark")


def gap_fill_audit(interpolated: DataFrame) -> DataFrame:
    """Per station and month: readings observed, readings added by interpolation, and the filled share.

    Watches how much of a rollup rests on filled values. pct_filled is 100 × filled /
    (observed + filled), to 1 place. The aggregation combines map-side, so the
    shuffle carries one partial row per station-month and task.
    """
    month = F.date_trunc("month", F.col("ts")).cast("date").alias("month")
    counts = interpolated.groupBy("station_id", month).agg(
        F.count_if(~F.col("is_interpolated")).alias("observed_readings"),
        F.count_if(F.col("is_interpolated")).alias("filled_readings"),
    )
    total = F.col("observed_readings") + F.col("filled_readings")
    return counts.withColumn("pct_filled", F.round(F.lit(100.0) * F.col("filled_readings") / total, 1))


def outage_log(gaps: DataFrame) -> DataFrame:
    """Long gaps for data consumers, with each station's outage count and outage hours."""
    longs = gaps.where(F.col("gap_class") == "long")
    w = Window.partitionBy("station_id")
    return longs.select(
        *GAP_COLUMNS,
        F.count(F.lit(1)).over(w).alias("station_outages"),
        hours_from_tenths(F.sum("_tenths").over(w)).alias("station_outage_hours"),
    )


__all__ = [
    "interpolate_short_gaps",
    "regular_series",
    "excluded_days",
    "daily_rollup",
    "gap_policy_rollup",
    "gap_fill_audit",
    "outage_log",
    "gap_class",
]
