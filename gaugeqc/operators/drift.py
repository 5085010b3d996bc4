"""Sensors whose values drift or jump away from those of comparable stations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.session import join_path

DRIFT_METRICS = ("stage_ft", "flow_cfs", "h2o_temperature_c")
SENSOR = ["station_id", "metric"]
QUARTER_DAYS = 92
BANDS, BAND_BITS = 24, 10
SHIFT = "station_id string, metric string, neighbours int, days_compared int, shift_day date, shift double, noise double, status string"


def daily_levels(typed: DataFrame, metrics: tuple[str, ...] = DRIFT_METRICS) -> DataFrame:
    """The mean value of each sensor and day: station_id, metric, day, value."""
    cells = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    rows = typed.where("ts IS NOT NULL").select("station_id", F.to_date("ts").alias("day"), cells.alias("cell"))
    return rows.select("station_id", "day", "cell.*").where("value IS NOT NULL").groupBy(*SENSOR, "day").agg(F.avg("value").alias("value"))


def quarterly_moves(levels: DataFrame) -> DataFrame:
    """One row per sensor and quarter: its moves from day to day, and sketches of them.

    A move is cut to three times the usual one, so that a jump does not hide what a sensor has in common
    with others. Each bit of a sketch tells on which side of a random plane the moves lie: the better
    two sensors correlate, the more of their bits agree. A missing day leaves moves of NaN.
    """
    planes = np.random.default_rng(7).normal(size=(QUARTER_DAYS - 1, BANDS * BAND_BITS))

    @F.pandas_udf("moves array<double>, sketches array<long>")
    def describe(days: pd.Series) -> pd.DataFrame:
        moves = np.diff(np.array([np.asarray(d, dtype=np.float64) for d in days]).reshape(-1, QUARTER_DAYS), axis=1)
        usual = pd.DataFrame(np.abs(moves)).median(axis=1).to_numpy()[:, None]
        moves = np.clip(moves, -3 * usual, 3 * usual)
        bits = np.nan_to_num(moves) @ planes > 0
        sketches = bits.reshape(-1, BANDS, BAND_BITS) @ (1 << np.arange(BAND_BITS))
        return pd.DataFrame({"moves": list(moves), "sketches": list(sketches)})

    quarter = F.trunc("day", "quarter")
    held = F.map_from_entries(F.collect_list(F.struct(F.datediff("day", quarter), "value")))
    rows = levels.groupBy(*SENSOR, quarter.alias("quarter")).agg(held.alias("held"))
    days = F.transform(F.sequence(F.lit(0), F.lit(QUARTER_DAYS - 1)), lambda i: F.coalesce(F.col("held")[i], F.lit(float("nan"))))
    return rows.select(*SENSOR, "quarter", describe(days).alias("d")).select(*SENSOR, "quarter", "d.*")


def comparable_sensors(moves: DataFrame, most: int = 7, least_days: int = 30, least_correlation: float = 0.7) -> DataFrame:
    """For each sensor, up to `most` others of its metric that move most alike.

    Sensors meet where a band of their sketches is equal. There they stand in random order, another one
    in each band, and each is compared with the next. So the comparisons grow with the number of
    sensors, also where a whole region moves alike. Returns station_id, metric, other, and ratio: how far station_id moves when other moves by 1.
    """
    bands = moves.select(*SENSOR, "quarter", F.posexplode("sketches").alias("band", "sketch"))
    bucket = Window.partitionBy("metric", "quarter", "band", "sketch").orderBy(F.xxhash64("station_id", "band"), "station_id")
    met = bands.withColumn("other", F.lead("station_id").over(bucket)).where("other IS NOT NULL").select(
        "metric", F.least("station_id", "other").alias("station_id"), F.greatest("station_id", "other").alias("other")
    ).distinct()
    theirs = moves.select("metric", "quarter", F.col("station_id").alias("other"), F.col("moves").alias("their_moves"))
    both = met.join(moves.drop("sketches"), SENSOR).join(theirs, ["metric", "quarter", "other"])
    steps = both.select(*SENSOR, "other", F.inline(F.arrays_zip("moves", "their_moves"))).where(~F.isnan("moves") & ~F.isnan("their_moves"))
    sums = steps.groupBy(*SENSOR, "other").agg(
        F.count("*").alias("days"), F.covar_pop("moves", "their_moves").alias("together"),
        F.stddev_pop("moves").alias("mine"), F.stddev_pop("their_moves").alias("its"),
    ).where((F.col("days") >= least_days) & (F.col("together") >= least_correlation * F.col("mine") * F.col("its")) & (F.col("together") > 0))
    alike = (F.col("together") / F.col("mine") / F.col("its")).alias("alike")
    pairs = sums.select(*SENSOR, "other", alike, (F.col("mine") / F.col("its")).alias("ratio")).unionByName(
        sums.select(F.col("other").alias("station_id"), "metric", F.col("station_id").alias("other"), alike, (F.col("its") / F.col("mine")).alias("ratio"))
    )
    rank = F.row_number().over(Window.partitionBy(*SENSOR).orderBy(F.desc("alike"), "other"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= most).select(*SENSOR, "other", "ratio")


def largest_shift(values: np.ndarray, least_days: int) -> tuple[int, float, float]:
    """Where a series falls best into two levels, the step between them, and the noise from day to day.

    Both parts have least_days values or more.
    """
    cuts = np.arange(least_days, len(values) - least_days + 1)
    before = np.cumsum(values)[cuts - 1]
    step = (values.sum() - before) / (len(values) - cuts) - before / cuts
    cut = int(cuts[np.argmax(step**2 * cuts * (len(values) - cuts))])
    noise = 1.4826 * float(np.median(np.abs(np.diff(values)))) / np.sqrt(2)
    return cut, float(np.median(values[cut:]) - np.median(values[:cut])), noise


def drifting_sensors(
    typed: DataFrame, folder: str, least_neighbours: int = 3, least_days: int = 14, least_shift: float = 5.0
) -> DataFrame:
    """Judge each sensor by how its daily level moves against comparable sensors at other stations.

    A sensor's level is compared with each neighbour's, scaled to the sensor's own range, and the middle one of
    these differences counts: a single drifting neighbour does not move it. Days with fewer than
    least_neighbours are left out. The series is cut where it falls best into two levels of at least
    least_days days each.

    Returns one row per station_id and metric with any value: neighbours (the most on a day),
    days_compared, shift_day (first day of the new level), shift (in the metric's unit), noise (usual
    deviation from day to day) and status: "jump" or "drift" where the shift exceeds least_shift times the
    noise, a jump if half of it came within a week; "steady" if not; "not compared" with
    fewer than two times least_days days. The shift is null there. Daily levels and moves are stored in folder.
    """
    spark = typed.sparkSession
    stored = {name: join_path(folder, name) for name in ("levels", "moves")}
    daily_levels(typed).write.parquet(stored["levels"])
    levels = spark.read.parquet(stored["levels"])
    quarterly_moves(levels).write.parquet(stored["moves"])
    neighbours = comparable_sensors(spark.read.parquet(stored["moves"]))

    theirs = levels.select("metric", "day", F.col("station_id").alias("other"), F.col("value").alias("their_value"))
    differences = neighbours.join(levels, SENSOR).join(theirs, ["metric", "other", "day"]).select(
        *SENSOR, "other", "day", (F.col("value") - F.col("ratio") * F.col("their_value")).alias("difference")
    )
    usual = differences.groupBy(*SENSOR, "other").agg(F.median("difference").alias("usual"))
    away = differences.join(usual, [*SENSOR, "other"]).groupBy(*SENSOR, "day").agg(
        F.median(F.col("difference") - F.col("usual")).alias("away"), F.count("*").cast("int").alias("neighbours")
    ).where(F.col("neighbours") >= least_neighbours)

    def judge(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        row = {
            "station_id": days["station_id"].iloc[0], "metric": days["metric"].iloc[0], "neighbours": days["neighbours"].max(),
            "days_compared": len(days), "shift_day": None, "shift": None, "noise": None, "status": "not compared",
        }
        if len(days) >= 2 * least_days:
            values = days["away"].to_numpy()
            cut, shift, noise = largest_shift(values, least_days)
            at_once = np.median(values[cut : cut + 7]) - np.median(values[cut - 7 : cut])
            moved = "jump" if abs(at_once) >= abs(shift) / 2 else "drift"
            row |= {"shift_day": days["day"].iloc[cut], "shift": shift, "noise": noise, "status": moved if abs(shift) > least_shift * noise else "steady"}
        return pd.DataFrame([row])

    judged = away.groupBy(*SENSOR).applyInPandas(judge, SHIFT)
    return levels.select(*SENSOR).distinct().join(judged, SENSOR, "left").fillna({"neighbours": 0, "days_compared": 0, "status": "not compared"})
