"""Reading intervals and gaps: detection, scoring, classification and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, GapPolicy
from gaugeqc.functions import hours_from_tenths, minutes_tenths, round_ratio, round_tenths, seconds_between
from gaugeqc.operators.joins import attach_totals
from gaugeqc.operators.profile import rank_rows
from gaugeqc.operators.sequence import with_previous

GAP_COLUMNS = ("station_id", "station_name", "gap_start", "gap_end", "gap_minutes")


def reading_intervals(clean: DataFrame, carry=()) -> DataFrame:
    """Each readable reading with its station's previous reading time and the seconds between.

    Rows with NULL ts are ignored and do not break sequences.
    """
    x = with_previous(clean, "station_id", "ts", carry=carry)
    return x.withColumn("elapsed_seconds", seconds_between("prev_ts", "ts"))


def gap_intervals(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY, carry=(), keep=()) -> DataFrame:
    """Intervals strictly longer than the gap threshold, with exact seconds and minute tenths.

    Keeps elapsed_seconds and _tenths (gap minutes as integer tenths) for exact sums
    downstream, `keep` columns of the reading ending the gap, and `carry` columns of
    both ends (the start's as prev_<name>).
    """
    x = reading_intervals(clean.select("station_id", "station_name", "ts", *keep, *carry), carry=carry)
    return x.where(F.col("elapsed_seconds") > policy.gap_threshold).select(
        "station_id",
        "station_name",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        "elapsed_seconds",
        minutes_tenths("elapsed_seconds").alias("_tenths"),
        *[F.col(c) for c in keep],
        *[F.col(f"prev_{c}") for c in carry],
        *[F.col(c) for c in carry],
    ).withColumn("gap_minutes", round_tenths("_tenths", 1))


def detect_gaps(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every pair of consecutive readings of a station more than the threshold apart.

    station_name is that of the reading ending the gap; gap_minutes is rounded to 0.1.
    Silence before a station's first or after its last reading is never a gap.
    """
    return gap_intervals(clean, policy).select(*GAP_COLUMNS)


def gap_class(seconds, policy: GapPolicy = DEFAULT_POLICY):
    """short up to short_max seconds, medium up to medium_max, long beyond (exact seconds)."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return (
        F.when(s <= policy.short_max, F.lit("short"))
        .when(s <= policy.medium_max, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def classified_gaps(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Gap intervals with gap_class, keeping the exact working columns."""
    return gap_intervals(clean, policy).withColumn("gap_class", gap_class("elapsed_seconds", policy))


def classify_gaps(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every gap with its handling class."""
    return classified_gaps(clean, policy).select(*GAP_COLUMNS, "gap_class")


def score_gaps(gaps: DataFrame, keys=("station_id", "station_name")) -> DataFrame:
    """Count, total and longest missing time of gaps (with _tenths) per key.

    Sums use the already rounded minutes, held as integer tenths, so totals are exact.
    """
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_gaps"),
        F.sum("_tenths").alias("_sum_tenths"),
        F.max("_tenths").alias("_max_tenths"),
    ).select(
        *keys,
        "num_gaps",
        round_tenths("_sum_tenths", 0).alias("total_missing_minutes"),
        hours_from_tenths("_sum_tenths").alias("total_missing_hours"),
        round_tenths("_max_tenths", 0).alias("longest_gap_minutes"),
    )


def gap_scorecard(clean: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per station: number of gaps, total and longest missing minutes; gapless stations are absent.

    The whole gap counts as missing, one cadence more than the readings lost.
    """
    return score_gaps(gap_intervals(clean, policy))


def worst_gap_ranking(scorecard: DataFrame) -> DataFrame:
    """Scorecard rows ranked by total missing minutes, worst first; ties by id and name."""
    return rank_rows(scorecard, F.col("total_missing_minutes").desc(), "station_id", "station_name")


def longest_gaps(gaps: DataFrame, k: int = 15) -> DataFrame:
    """The k longest gaps of the network, ranked 1..k (ties by station_id, gap_start).

    A top-k: each task keeps its own k best before one small final merge.
    """
    top = gaps.orderBy(F.col("gap_minutes").desc(), "station_id", "gap_start").limit(k)
    w = Window.orderBy(F.col("gap_minutes").desc(), "station_id", "gap_start")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *GAP_COLUMNS)


def gap_distribution(gaps: DataFrame) -> DataFrame:
    """Each class's count and minutes with its share of all gaps and of all missing time."""
    per = gaps.groupBy("gap_class").agg(F.count(F.lit(1)).alias("num_gaps"), F.sum("_tenths").alias("_t"))
    totals = per.agg(F.sum("num_gaps").alias("_all_gaps"), F.sum("_t").alias("_all_t"))
    return attach_totals(per, totals).select(
        "gap_class",
        "num_gaps",
        round_ratio("num_gaps", "_all_gaps", 1, scale=100).alias("pct_of_gaps"),
        round_tenths("_t", 1).alias("total_minutes"),
        round_ratio("_t", "_all_t", 1, scale=100).alias("pct_of_minutes"),
    )


def interval_histogram(intervals: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """How often each spacing (whole minutes) between consecutive readings occurs."""
    s = F.col("elapsed_seconds")
    minutes = F.floor((F.abs(s) * 2 + 60) / 120).cast("long") * F.signum(s).cast("long")
    return (
        intervals.where(s.isNotNull())
        .groupBy(minutes.alias("interval_minutes"), (s > policy.gap_threshold).alias("is_gap"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def station_gap_classes(gaps: DataFrame) -> DataFrame:
    """Per station and gap class: count, minutes, longest, and share of the station's gap minutes."""
    per = gaps.groupBy("station_id", "station_name", "gap_class").agg(
        F.count(F.lit(1)).alias("num_gaps"),
        F.sum("_tenths").alias("_t"),
        F.max("_tenths").alias("_m"),
    )
    station_total = F.sum("_t").over(Window.partitionBy("station_id", "station_name"))
    return per.select(
        "station_id",
        "station_name",
        "gap_class",
        "num_gaps",
        round_tenths("_t", 1).alias("total_minutes"),
        round_tenths("_m", 1).alias("longest_minutes"),
        round_ratio("_t", station_total, 1, scale=100).alias("pct_of_station_minutes"),
    )


def gap_hour_profile(gaps: DataFrame) -> DataFrame:
    """Gaps by hour of day of their start and class, with the stations involved."""
    return gaps.groupBy(F.hour("gap_start").cast("int").alias("hour_of_day"), "gap_class").agg(
        F.count(F.lit(1)).alias("num_gaps"), F.countDistinct("station_id").alias("stations")
    )


def monthly_missing_hours(gaps: DataFrame) -> DataFrame:
    """Gaps and missing hours per station and month of the gap's start."""
    return gaps.groupBy("station_id", F.trunc("gap_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("num_gaps"), F.sum("_tenths").alias("_t")
    ).select("station_id", "month", "num_gaps", hours_from_tenths("_t").alias("missing_hours"))


def gap_length_quantiles(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 gap length per station from a mergeable quantile sketch."""
    q = F.percentile_approx("gap_minutes", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("station_id").agg(F.count(F.lit(1)).alias("num_gaps"), q.alias("_q")).select(
        "station_id",
        "num_gaps",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
