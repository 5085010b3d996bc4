"""Comparing stations with each other: the same site under two names, and completeness over a common span."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import DEFAULT_POLICY, METRICS, GapPolicy
from gaugeqc.functions import parse_reading_time, round_ratio, seconds_between, to_number
from gaugeqc.session import join_path

POINT = ["ts", "metric", "value"]


def measured_points(readings: DataFrame) -> DataFrame:
    """The distinct points (station_id, ts, metric, value) of landed readings; a value of 0 is none.

    All dry gauges report 0, so it says nothing about which site a reading is from.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), to_number(m).alias("value")) for m in METRICS]))
    rows = readings.select("station_id", parse_reading_time("timestamp").alias("ts"), cells.alias("cell")).select("station_id", "ts", "cell.*")
    return rows.where("ts IS NOT NULL AND value <> 0").distinct()


def renamed_stations(readings: DataFrame, folder: str, least_points: int = 96, least_percent: int = 90) -> DataFrame:
    """Pairs of station ids that report the same measurements, whatever their names.

    Two ids pair when they share least_points points and least_percent of the points of the id that
    has fewer. Of that id's points, so few may be missing from the other that among slightly more of
    them at least one is shared. It is enough to look up its rarest ones: most stations have plenty of
    points of their own and meet nobody. Only the pairs that meet are counted in full.

    Returns station_a, station_b (in code-point order), points_a, points_b and shared_points. The
    points are stored in folder.
    """
    measured_points(readings).withColumn("holders", F.count("*").over(Window.partitionBy(*POINT))).write.parquet(folder)
    points = readings.sparkSession.read.parquet(folder)
    # How many ids hold a point, rarest first: one row per id and such a number, however long a series is.
    rarity = points.groupBy("station_id", "holders").agg(F.count("*").alias("n"))
    station = Window.partitionBy("station_id")
    before = F.sum("n").over(station.orderBy("holders").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    rarity = rarity.withColumns({"before": before, "points": F.sum("n").over(station)})
    sizes = rarity.groupBy("station_id").agg(F.first("points").alias("points")).where(F.col("points") >= least_points)
    may_miss = F.floor(F.col("points") * (100 - least_percent) / 100)
    looked_up = rarity.where((F.col("before") <= may_miss) & (F.col("holders") > 1) & (F.col("points") >= least_points))
    probes = points.join(looked_up.select("station_id", "holders"), ["station_id", "holders"])
    met = probes.join(points.select(F.col("station_id").alias("other"), *POINT), POINT).where("station_id <> other").select("station_id", "other").distinct()
    pairs = met.join(sizes, "station_id").join(sizes.select(F.col("station_id").alias("other"), F.col("points").alias("other_points")), "other")
    smaller = F.col("station_id") < F.col("other")
    pairs = pairs.where("points <= other_points").select(
        F.least("station_id", "other").alias("station_a"), F.greatest("station_id", "other").alias("station_b"),
        F.when(smaller, F.col("points")).otherwise(F.col("other_points")).alias("points_a"),
        F.when(smaller, F.col("other_points")).otherwise(F.col("points")).alias("points_b"),
    ).distinct()
    mine = points.where("holders > 1").select(F.col("station_id").alias("station_a"), *POINT)
    theirs = points.where("holders > 1").select(F.col("station_id").alias("station_b"), *POINT)
    shared = pairs.join(mine, "station_a").join(theirs, ["station_b", *POINT])
    counted = shared.groupBy("station_a", "station_b", "points_a", "points_b").agg(F.count("*").alias("shared_points"))
    enough = F.col("shared_points") * 100 >= F.least("points_a", "points_b") * least_percent
    return counted.where((F.col("shared_points") >= least_points) & enough)


def running_counts(clean: DataFrame) -> DataFrame:
    """For each day in a station's service, the readings before it and the seconds of day of its own.

    One row per station-day answers how many readings a station has up to any instant.
    """
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    days = clean.where("ts IS NOT NULL").groupBy("station_id", F.to_date("ts").alias("day")).agg(F.collect_list(second).alias("seconds"))
    station = Window.partitionBy("station_id").orderBy("day")
    total = F.sum(F.size("seconds")).over(station)
    days = days.select("*", total.alias("total"), F.coalesce(F.date_sub(F.lead("day").over(station), 1), "day").alias("until"))
    each = days.withColumn("at", F.explode(F.sequence("day", "until")))
    own = F.col("at") == F.col("day")
    return each.select(
        "station_id", F.col("at").alias("day"), F.when(own, F.col("total") - F.size("seconds")).otherwise(F.col("total")).alias("before"),
        F.when(own, F.col("seconds")).otherwise(F.array().cast("array<int>")).alias("seconds"),
    )


def readings_within(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to windows (station_id, start, stop) how many readings lie in them, both ends included.

    counts are the running_counts of the readings. Windows lie within a station's first and last reading.
    """
    def up_to(time: str, rows: DataFrame, included: bool) -> DataFrame:
        second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
        held = F.size(F.filter("seconds", lambda s: s <= second if included else s < second))
        joined = rows.withColumn("day", F.to_date(time)).join(counts, ["station_id", "day"])
        return joined.select(*rows.columns, (F.col("before") + held).alias(f"_{time}"))

    counted = up_to("stop", up_to("start", windows, False), True)
    return counted.select(*windows.columns, (F.col("_stop") - F.col("_start")).alias("readings"))


def compare_completeness(clean: DataFrame, folder: str, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Completeness of every two stations over the time both were in service.

    The span of a pair runs from the later first to the earlier last reading. Returns station_a,
    station_b (in code-point order), span_start, span_end, expected_readings (the span in cadences),
    readings_a, readings_b and their percentages pct_a and pct_b. Readings are counted from one row
    per station-day, stored in folder, so the number of pairs never meets the number of readings.
    """
    stored = join_path(folder, "counts")
    running_counts(clean).write.parquet(stored)
    counts = clean.sparkSession.read.parquet(stored)
    times = clean.where("ts IS NOT NULL").groupBy("station_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    stored = join_path(folder, "service")
    times.write.parquet(stored)
    a = clean.sparkSession.read.parquet(stored)
    b = a.select(F.col("station_id").alias("station_b"), F.col("first").alias("first_b"), F.col("last").alias("last_b"))
    both = a.join(b, (F.col("station_id") < F.col("station_b")) & (F.col("first") < F.col("last_b")) & (F.col("first_b") < F.col("last")))
    spans = both.select("station_id", "station_b", F.greatest("first", "first_b").alias("start"), F.least("last", "last_b").alias("stop"))
    spans = spans.where("start < stop")
    one = readings_within(counts, spans).withColumnsRenamed({"station_id": "station_a", "station_b": "station_id", "readings": "readings_a"})
    two = readings_within(counts, one).withColumn("expected_readings", F.floor(seconds_between("start", "stop") / policy.cadence).cast("long"))
    return two.select(
        "station_a", F.col("station_id").alias("station_b"), F.col("start").alias("span_start"), F.col("stop").alias("span_end"),
        "expected_readings", "readings_a", F.col("readings").alias("readings_b"),
        round_ratio("readings_a", "expected_readings", 1, scale=100).alias("pct_a"),
        round_ratio("readings", "expected_readings", 1, scale=100).alias("pct_b"),
    )
