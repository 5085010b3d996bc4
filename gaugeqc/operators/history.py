"""Point-in-time views: what the reports showed at a past instant, and what late rows changed."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS, DEFAULT_POLICY, METRICS, GapPolicy
from gaugeqc.functions import minutes_tenths, round_tenths, seconds_between
from gaugeqc.operators.clean import aliased_readings, clean_readings, dealt_out
from gaugeqc.operators.gaps import GAP_COLUMNS, gap_intervals, score_gaps
from gaugeqc.operators.handling import gap_policy_rollup
from gaugeqc.operators.sequence import running_total, with_previous


def landed_by(readings: DataFrame, as_of) -> DataFrame:
    """Readings rows landed at or before the instant `as_of` (a Column or timestamp literal)."""
    t = as_of if not isinstance(as_of, str) else F.lit(as_of).cast("timestamp")
    return readings.where(F.col("loaded_at").isNotNull() & (F.col("loaded_at") <= t))


def scorecard_as_of(readings: DataFrame, rules: DataFrame, as_of, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """The gap scorecard as it stood at `as_of`, from the rows landed by then only."""
    return score_gaps(gap_intervals(clean_readings(landed_by(readings, as_of), rules), policy))


def gaps_closed_by_late_rows(
    readings: DataFrame, rules: DataFrame, as_of, policy: GapPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Gaps reported at `as_of` that rows landed later have filled or shortened.

    late_rows counts the station's readings now inside the early gap, and
    remaining_gap_minutes sums the current gaps within it. Both come from running
    counts over the full series (reading ordinal, cumulative gap tenths) looked up at
    the early gap's two ends, so no range join is needed: both ends are readings of
    the full series too.
    """
    return gaps_closed_between(landed_by(readings, as_of), readings, rules, policy)


def gaps_closed_between(
    early_readings: DataFrame, readings: DataFrame, rules: DataFrame, policy: GapPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Gaps of the early readings (a subset of `readings`) that the full readings no longer show."""
    early = gap_intervals(clean_readings(early_readings, rules), policy).select(*GAP_COLUMNS)
    full_clean = clean_readings(readings, rules)
    x = with_previous(full_clean.select("station_id", "ts"), "station_id", "ts")
    elapsed = seconds_between("prev_ts", "ts")
    steps = x.select(
        "station_id",
        "ts",
        F.lit(1).cast("long").alias("_one"),
        F.when(elapsed > policy.gap_threshold, minutes_tenths(elapsed)).otherwise(F.lit(0)).cast("long").alias("_t"),
        (elapsed > policy.gap_threshold).alias("_is_gap"),
        F.col("prev_ts"),
    )
    full_gaps = steps.where(F.col("_is_gap")).select(
        "station_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end")
    )
    totals = running_total(steps.select("station_id", "ts", "_one", "_t"), ["_one", "_t"])
    opened = early.join(full_gaps, ["station_id", "gap_start", "gap_end"], "left_anti")
    at_start = totals.select(
        "station_id", F.col("ts").alias("gap_start"), F.col("cum__one").alias("_os"), F.col("cum__t").alias("_ts")
    )
    at_end = totals.select(
        "station_id", F.col("ts").alias("gap_end"), F.col("cum__one").alias("_oe"), F.col("cum__t").alias("_te")
    )
    joined = opened.join(at_start, ["station_id", "gap_start"], "left").join(at_end, ["station_id", "gap_end"], "left")
    return joined.select(
        *GAP_COLUMNS,
        (F.col("_oe") - F.col("_os") - 1).alias("late_rows"),
        round_tenths(F.col("_te") - F.col("_ts"), 1).alias("remaining_gap_minutes"),
    )


def clean_readings_history(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every version of every clean row, with the instants between which it was in force.

    The clean table at an instant T holds the rows with valid_from <= T and valid_to NULL or
    later than T. A landed row opens a version when it comes before all earlier landed rows of its
    station and time in keep-first order (source_file, then line_no). Lines landed again count by
    their first landing.
    """
    rows = aliased_readings(readings, rules).withColumn("_text", F.when(F.col("ts").isNull(), F.col("timestamp")))
    key = ["station_id", "ts", "_text"]
    again = Window.partitionBy(*key, "source_file", "line_no").orderBy("loaded_at")
    landed = dealt_out(rows, *key).withColumn("_n", F.row_number().over(again)).where(F.col("_n") == 1)
    in_time = Window.partitionBy(*key).orderBy("loaded_at", "source_file", "line_no")
    line = F.struct("source_file", "line_no")
    best = F.min(line).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    versions = landed.withColumn("_best", best).where(F.col("_best").isNull() | (line < F.col("_best")))
    return versions.select(
        *CLEAN_COLUMNS,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def rollup_revisions(history: DataFrame, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """What each month's deliveries changed in the published daily rollup: days new, revised or withdrawn.

    history: rows of clean_readings_history, as a stored table, since it is read several times.
    A month's edition is the rollup of what had landed by its end. Numbers within a billionth of
    each other count as equal.

    A day's figures depend on its own readings and on the nearest ones before and after it. A
    station and time never disappears once it has landed, so an edition is computed only for days
    that got readings in that month and their neighbours, not for the whole history each time.
    """
    live = history.where(F.col("ts").isNotNull()).select(
        "station_id", "station_type", "ts", *METRICS, "quality", F.to_date("ts").alias("day"),
        F.trunc("valid_from", "month").alias("since"), F.trunc("valid_to", "month").alias("until"),
    ).where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    changed = live.select("station_id", "day", F.col("since").alias("month"), F.lit(True).alias("changed")).distinct()
    first = changed.groupBy("station_id", "day").agg(F.min("month").alias("first"))
    days = first.join(changed.select("station_id", "month").distinct(), "station_id").where(F.col("month") >= F.col("first"))
    edition = Window.partitionBy("station_id", "month").orderBy("day")

    def here_or_next_to(flag: str) -> Column:
        beside = [F.col(flag), F.lag(flag).over(edition), F.lead(flag).over(edition)]
        return functools.reduce(operator.or_, [F.coalesce(c, F.lit(False)) for c in beside])

    key = ["station_id", "day", "month"]
    days = days.join(changed, key, "left").withColumn("affected", here_or_next_to("changed"))
    days = days.withColumn("needed", here_or_next_to("affected")).where("needed").select(*key, "affected")
    rows = live.join(days, ["station_id", "day"]).where(
        (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    )
    # Each edition of a station is a series of its own.
    series = rows.withColumn("station_id", F.struct("station_id", "month"))
    rollup = gap_policy_rollup(series, policy)
    values = [c for c in rollup.columns if c not in ("station_id", "day")]
    figures = rollup.select("station_id.station_id", "day", "station_id.month", F.struct(*values).alias("now"))
    in_time = Window.partitionBy("station_id", "day").orderBy("month")
    both = days.where("affected").join(figures, key, "left").withColumn("before", F.lag("now").over(in_time))

    def differs(name: str) -> Column:
        a, b = F.col(f"now.{name}"), F.col(f"before.{name}")
        return F.coalesce(F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * 1e-9, a.isNull() != b.isNull())

    change = (
        F.when(F.col("before").isNull() & F.col("now").isNotNull(), "new")
        .when(F.col("before").isNotNull() & F.col("now").isNull(), "withdrawn")
        .when(functools.reduce(operator.or_, map(differs, values)), "revised")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "month", "station_id", "day", "change", *[F.col(f"now.{name}") for name in values]
    )


def midpoint_of_loads(readings: DataFrame) -> DataFrame:
    """One row, as_of: the instant halfway between the first and last load of the table."""
    return readings.agg(
        F.timestamp_seconds(
            F.floor((F.unix_seconds(F.min("loaded_at")) + F.unix_seconds(F.max("loaded_at"))) / 2)
        ).alias("as_of")
    )
