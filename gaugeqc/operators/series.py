"""Value-level checks on each station's series: rollups, runs, spikes, ranges, events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import METRICS
from gaugeqc.functions import (
    epoch_seconds,
    from_epoch_seconds,
    is_blank,
    is_number_text,
    round_ratio,
    seconds_between,
)
from gaugeqc.operators.sequence import latest_flagged, with_previous

# Physically plausible closed ranges per metric: stage in feet, flow in cubic feet per
# second, rain per interval in inches, water temperature in degrees Celsius.
PLAUSIBLE_RANGES = {
    "stage_ft": (-1.0, 50.0),
    "flow_cfs": (0.0, 100000.0),
    "precipitation_in": (0.0, 5.0),
    "h2o_temperature_c": (-5.0, 40.0),
}


def _unpivot_metrics(df: DataFrame, ids, value_name: str = "value") -> DataFrame:
    """One row per input row and metric: ids, metric, value."""
    return df.unpivot(list(ids), list(METRICS), "metric", value_name)


def hourly_rollup(typed: DataFrame) -> DataFrame:
    """Observed readings aggregated per station and clock hour."""
    hour = from_epoch_seconds(F.floor(epoch_seconds("ts") / F.lit(3600)) * 3600)
    return typed.groupBy("station_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("stage_ft").alias("stage_mean"),
        F.avg("flow_cfs").alias("flow_mean"),
        F.avg("h2o_temperature_c").alias("temp_mean"),
        F.sum("precipitation_in").alias("precip_sum"),
    )


def monthly_rainfall(typed: DataFrame) -> DataFrame:
    """Monthly rain totals, wet intervals and unreadable precipitation cells per station."""
    p = F.col("precipitation_in")
    return typed.groupBy("station_id", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(p).alias("precip_total"),
        F.count_if(p > 0).alias("wet_intervals"),
        F.count_if(p.isNull()).alias("missing_precip"),
    )


def stage_spikes(typed: DataFrame, max_step_seconds: int = 1200, max_jump: float = 1.0) -> DataFrame:
    """Stage jumps above max_jump between consecutive close readings with a stage value."""
    s = typed.where(F.col("stage_ft").isNotNull()).select("station_id", "ts", "stage_ft")
    x = with_previous(s, "station_id", "ts", carry=["stage_ft"])
    close = seconds_between("prev_ts", "ts") <= max_step_seconds
    jump = F.col("stage_ft") - F.col("prev_stage_ft")
    return x.where(F.col("prev_ts").isNotNull() & close & (F.abs(jump) > max_jump)).select(
        "station_id",
        "ts",
        "prev_ts",
        "stage_ft",
        F.col("prev_stage_ft").alias("prev_stage"),
        jump.alias("jump"),
    )


def _runs(rows: DataFrame, same_as_previous, keys=("station_id",)) -> DataFrame:
    """Label each row with the start time of its run; a run starts where `same_as_previous` is false."""
    marked = rows.withColumn("_starts", ~F.coalesce(same_as_previous, F.lit(False)))
    return latest_flagged(marked, "_starts", list(keys), "ts", out="run_start")


def flatline_runs(typed: DataFrame, min_rows: int = 8) -> DataFrame:
    """Runs of at least min_rows consecutive readings repeating exactly the same stage value.

    Consecutive means adjacent in the station's ts order; a NULL stage ends a run.
    """
    x = with_previous(typed.select("station_id", "ts", "stage_ft"), "station_id", "ts", carry=["stage_ft"])
    same = F.col("prev_stage_ft").isNotNull() & (F.col("prev_stage_ft") == F.col("stage_ft"))
    labelled = _runs(x.where(F.col("stage_ft").isNotNull()), same)
    runs = labelled.groupBy("station_id", "run_start").agg(
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("n"), F.first("stage_ft").alias("stage_ft")
    )
    return runs.where(F.col("n") >= min_rows).select("station_id", "run_start", "run_end", "n", "stage_ft")


def metric_blank_runs(clean: DataFrame, min_rows: int = 4) -> DataFrame:
    """Runs of at least min_rows consecutive rows (ts order) in which a metric stays blank."""
    rows = clean.where(F.col("ts").isNotNull()).select(
        "station_id", "ts", *[is_blank(m).alias(m) for m in METRICS]
    )
    long = _unpivot_metrics(rows, ["station_id", "ts"], "blank")
    x = with_previous(long, ["station_id", "metric"], "ts", carry=["blank"])
    labelled = latest_flagged(
        x.where(F.col("blank")).withColumn("_starts", ~F.coalesce(F.col("prev_blank"), F.lit(False))),
        "_starts",
        ["station_id", "metric"],
        "ts",
        out="run_start",
    )
    runs = labelled.groupBy("station_id", "metric", "run_start").agg(
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("n")
    )
    return runs.where(F.col("n") >= min_rows)


def longest_clean_stretch(clean: DataFrame, max_step_seconds: int = 1200) -> DataFrame:
    """Each station's longest stretch of consecutive readings with no step above max_step_seconds."""
    x = with_previous(clean.select("station_id", "ts"), "station_id", "ts")
    same = seconds_between("prev_ts", "ts") <= max_step_seconds
    labelled = _runs(x, same)
    stretches = labelled.groupBy("station_id", "run_start").agg(
        F.max("ts").alias("stretch_end"), F.count(F.lit(1)).alias("readings")
    ).withColumn("_dur", seconds_between("run_start", "stretch_end"))
    # Longest duration, earliest start on ties: max over (duration, -start).
    best = stretches.groupBy("station_id").agg(
        F.max(
            F.struct(
                F.col("_dur"), (-epoch_seconds("run_start")).alias("_neg"), "run_start", "stretch_end", "readings"
            )
        ).alias("_b")
    )
    return best.select(
        "station_id",
        F.col("_b.run_start").alias("stretch_start"),
        F.col("_b.stretch_end").alias("stretch_end"),
        F.col("_b.readings").alias("readings"),
        round_ratio("_b._dur", F.lit(3600), 1).alias("hours"),
    )


def rain_events(typed: DataFrame, dry_spell_seconds: int = 21600) -> DataFrame:
    """Storm events: wet rows no more than dry_spell_seconds after the previous wet row."""
    wet = typed.where(F.col("precipitation_in") > 0).select("station_id", "ts", "precipitation_in")
    x = with_previous(wet, "station_id", "ts")
    same = seconds_between("prev_ts", "ts") <= dry_spell_seconds
    labelled = _runs(x, same)
    return labelled.groupBy("station_id", F.col("run_start").alias("event_start")).agg(
        F.max("ts").alias("event_end"),
        F.count(F.lit(1)).alias("wet_intervals"),
        F.sum("precipitation_in").alias("total_precip"),
        F.max("precipitation_in").alias("peak_precip"),
    )


def storm_stage_response(
    events: DataFrame, typed: DataFrame, base_seconds: int = 21600, after_seconds: int = 86400
) -> DataFrame:
    """How far and how fast the water rises after each rain event of a gauge that also records stage.

    The base is the last stage at or before the event's start, at most base_seconds earlier. The
    peak is the highest stage after the start, up to after_seconds past the event's end but before
    the next event. Events without both are absent.

    Events and readings meet on (station, day), so a busy gauge is spread over its days; as dry
    spells part the events, a day has only a few of them for each reading.
    """
    later = Window.partitionBy("station_id").orderBy("event_start")
    start, until = F.col("event_start"), F.timestamp_add("SECOND", F.lit(after_seconds), F.col("event_end"))
    earliest = F.timestamp_add("SECOND", F.lit(-base_seconds), start)
    spans = events.select(
        "station_id", "event_start", "event_end", "total_precip", F.lead("event_start").over(later).alias("_next")
    )
    by_day = spans.withColumn("_day", F.explode(F.sequence(F.to_date(earliest), F.to_date(until))))
    stages = typed.where(F.col("stage_ft").isNotNull()).select("station_id", F.to_date("ts").alias("_day"), "ts", "stage_ft")
    ts = F.col("ts")
    is_base = (ts <= start) & (ts >= earliest)
    is_peak = (ts > start) & (ts <= until) & (F.col("_next").isNull() | (ts < F.col("_next")))
    found = by_day.join(stages, ["station_id", "_day"]).where(is_base | is_peak)
    per_event = found.groupBy("station_id", "event_start", "event_end", "total_precip").agg(
        F.max(F.when(is_base, F.struct("ts", "stage_ft"))).alias("_base"),
        F.max(F.when(is_peak, F.struct("stage_ft", (-epoch_seconds("ts")).alias("_early"), "ts"))).alias("_peak"),
    )
    return per_event.where(F.col("_base").isNotNull() & F.col("_peak").isNotNull()).select(
        "station_id",
        "event_start",
        "event_end",
        "total_precip",
        F.col("_base.stage_ft").alias("base_stage"),
        F.col("_peak.stage_ft").alias("peak_stage"),
        F.col("_peak.ts").alias("peak_ts"),
        (F.col("_peak.stage_ft") - F.col("_base.stage_ft")).alias("rise_ft"),
        seconds_between("event_start", "_peak.ts").alias("seconds_to_peak"),
    )


def out_of_range_values(typed: DataFrame) -> DataFrame:
    """Non-null metric values per station and metric, and how many fall outside the plausible range."""
    long = _unpivot_metrics(typed.select("station_id", *METRICS), ["station_id"]).where(F.col("value").isNotNull())
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for m, (a, b) in PLAUSIBLE_RANGES.items():
        lo = F.when(F.col("metric") == m, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("metric") == m, F.lit(b)).otherwise(hi)
    v = F.col("value")
    return long.groupBy("station_id", "metric").agg(
        F.count(F.lit(1)).alias("values"), F.count_if((v < lo) | (v > hi)).alias("out_of_range")
    )


def metric_first_last(typed: DataFrame) -> DataFrame:
    """First and last time each sensor of a station gave a usable value, and how many it gave."""
    long = _unpivot_metrics(typed.select("station_id", "ts", *METRICS), ["station_id", "ts"]).where(
        F.col("value").isNotNull()
    )
    return long.groupBy("station_id", "metric").agg(
        F.min("ts").alias("first_value_ts"), F.max("ts").alias("last_value_ts"), F.count(F.lit(1)).alias("n_values")
    )


def stage_percentiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly 5th, 50th and 95th percentile stage per station (mergeable sketch)."""
    q = F.percentile_approx("stage_ft", [0.05, 0.5, 0.95], accuracy)
    return (
        typed.where(F.col("stage_ft").isNotNull())
        .groupBy("station_id", F.trunc("ts", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("station_id", "month", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def metric_effective_completeness(clean: DataFrame, completeness: DataFrame) -> DataFrame:
    """Usable values per station and metric against the station's expected readings."""
    usable = clean.groupBy("station_id", "station_name").agg(
        *[F.count_if(is_number_text(m)).alias(m) for m in METRICS]
    )
    long = _unpivot_metrics(usable, ["station_id", "station_name"], "usable_readings")
    exp = completeness.select("station_id", "station_name", "expected_readings")
    return exp.join(long, ["station_id", "station_name"], "left").select(
        "station_id",
        "station_name",
        "metric",
        F.col("usable_readings").cast("long").alias("usable_readings"),
        "expected_readings",
        round_ratio("usable_readings", "expected_readings", 1, scale=100).alias("pct_usable"),
    )


def sensor_capabilities(clean: DataFrame, expectations: DataFrame) -> DataFrame:
    """Per station, type and metric: share of blank cells, absent/partial/full status, and
    whether an absent sensor is one the station type should have."""
    per = clean.groupBy("station_id", "station_type").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(is_blank(m)).alias(m) for m in METRICS]
    )
    long = _unpivot_metrics(per, ["station_id", "station_type", "_rows"], "_blank")
    status = (
        F.when(F.col("_blank") == F.col("_rows"), F.lit("absent"))
        .when(F.col("_blank") == 0, F.lit("full"))
        .otherwise(F.lit("partial"))
    )
    # At most one row per (station type, metric) of a fixed reference table: safe to broadcast.
    exp = expectations.groupBy("station_type", "metric").agg(F.max("expected").alias("_expected"))
    joined = long.join(F.broadcast(exp), ["station_type", "metric"], "left")
    return joined.select(
        "station_id",
        "station_type",
        "metric",
        round_ratio("_blank", "_rows", 1, scale=100).alias("pct_blank"),
        status.alias("status"),
        ((status == "absent") & F.coalesce(F.col("_expected"), F.lit(False))).alias("unexpected"),
    )
