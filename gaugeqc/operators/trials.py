"""How far the recommended gap policy misses: short gaps cut on purpose into readings that are there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, METRICS, GapPolicy
from gaugeqc.functions import epoch_seconds

_EQUAL = 0.000001


def check_gap_filling(typed: DataFrame, policy: GapPolicy = DEFAULT_POLICY, most_missing: int = 7) -> DataFrame:
    """Fill gaps that are none, and compare with what was observed.

    A trial takes 1 to most_missing readings out from between two others that are then a short gap
    apart, where no two neighbours were one. Each is estimated by a straight line in time between the
    two. Returns, per station_id, metric and missing_readings, how many estimates there were, and their
    mean_error and max_error (differences below 0.000001 count as 0). Any of the values NULL: no estimate.

    Trials end at each reading and look back at most short_max, so windows hold one station's day
    and the hours before it.
    """
    at = epoch_seconds("ts")
    rows = typed.select("station_id", at.alias("at"), *METRICS)
    day = F.floor(F.col("at") / 86400)
    # A reading also stands before those of the next day that it may form a trial with.
    rows = rows.withColumn("day", F.explode(F.array_distinct(F.array(day, F.floor((F.col("at") + policy.short_max) / 86400)))))
    before = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(-most_missing - 1, 0)
    held = F.collect_list(F.struct("at", *METRICS)).over(before)
    ends = rows.withColumn("held", held).where(F.col("day") == day).select("station_id", F.reverse("held").alias("held"))
    # Neighbours from the latest reading back, up to the first real gap.
    steps = F.transform(F.sequence(F.lit(1), F.size("held") - 1), lambda i: F.get("held", i - 1)["at"] - F.get("held", i)["at"])
    joined = F.when(F.size("held") > 1, F.array_position(F.transform(steps, lambda s: s > policy.gap_threshold), F.lit(True))).otherwise(F.lit(1))
    reach = F.when(joined > 0, joined - 1).otherwise(F.size("held") - 1)
    trials = ends.withColumn("reach", reach.cast("int")).where("reach > 1").select(
        "station_id", "held", F.explode(F.sequence(F.lit(2), F.col("reach"))).alias("back")
    )
    last, first = F.get("held", F.lit(0)), F.get("held", F.col("back"))
    trials = trials.select("station_id", (F.col("back") - 1).alias("missing_readings"), last.alias("last"), first.alias("first"), F.slice("held", F.lit(2), F.col("back") - 1).alias("between"))
    length = F.col("last.at") - F.col("first.at")
    trials = trials.where((length > policy.gap_threshold) & (length <= policy.short_max)).withColumn("seen", F.explode("between"))

    def error(metric: str):
        start, end = F.col(f"first.{metric}"), F.col(f"last.{metric}")
        missed = F.abs(start + (end - start) * (F.col("seen.at") - F.col("first.at")) / length - F.col(f"seen.{metric}"))
        return F.when(missed < _EQUAL, F.lit(0.0)).otherwise(missed)

    errors = trials.select("station_id", "missing_readings", *[error(m).alias(m) for m in METRICS])
    sums = errors.groupBy("station_id", "missing_readings").agg(
        *[F.struct(F.lit(m).alias("metric"), F.count(m).alias("estimates"), F.avg(m).alias("mean_error"), F.max(m).alias("max_error")).alias(m) for m in METRICS]
    )
    each = sums.select("station_id", "missing_readings", F.explode(F.array(*METRICS)).alias("found")).where("found.estimates > 0")
    return each.select("station_id", "found.metric", F.col("missing_readings").cast("long"), "found.estimates", "found.mean_error", "found.max_error")
