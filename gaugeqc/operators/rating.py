"""Stage-flow curves of stream gauges, fitted so that a few wild readings hardly move them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE = "station_id string, year int, readings long, coefficient double, exponent double, deviation double, off_curve long"


def _middle(values: np.ndarray, weights: np.ndarray) -> float:
    """The weighted median, from which all values together are least far away."""
    order = np.argsort(values)
    return float(values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)])


def least_deviation_line(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Intercept and slope with the least mean absolute deviation of y from the line, and that deviation.

    For a given slope the best intercept is a median, and the deviation left is convex in the slope.
    So the least one lies where it stops falling, which thirds of a bracket close in on.
    """
    def fit(slope: float) -> tuple[float, float]:
        rest = y - slope * x
        middle = _middle(rest, weights)
        return float(np.average(np.abs(rest - middle), weights=weights)), middle

    spread = x - np.average(x, weights=weights)
    centre = float((weights * spread * y).sum() / (weights * spread * spread).sum())
    width = 1.0
    while min(fit(centre - width)[0], fit(centre + width)[0]) <= fit(centre)[0] and width < 1e9:
        width *= 2
    low, high = centre - width, centre + width
    while high - low > 1e-10 * max(1.0, abs(low), abs(high)):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        if fit(left)[0] <= fit(right)[0]:
            high = right
        else:
            low = left
    slope = (low + high) / 2
    deviation, intercept = fit(slope)
    return intercept, slope, deviation


def rating_curves(typed: DataFrame, least_readings: int = 96) -> DataFrame:
    """Fit flow = coefficient * stage ^ exponent per station and year, and count readings far off it.

    Takes readings with stage and flow above 0; a year needs least_readings of them and two different
    stages. The curve has the least mean absolute deviation between the logarithms of observed and
    expected flow. off_curve counts readings with more than twice or less than half the expected flow.
    Equal pairs of stage and flow are counted first, so a group holds at most one year's different
    pairs of one station.
    """
    rows = typed.where("stage_ft > 0 AND flow_cfs > 0").select("station_id", F.year("ts").alias("year"), "stage_ft", "flow_cfs")
    pairs = rows.groupBy("station_id", "year", "stage_ft", "flow_cfs").agg(F.count("*").alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        n = group["n"].to_numpy(np.float64)
        if n.sum() < least_readings or group["stage_ft"].nunique() < 2:
            return pd.DataFrame([], columns=["station_id", "year", "readings", "coefficient", "exponent", "deviation", "off_curve"])
        stage, flow = np.log(group["stage_ft"].to_numpy()), np.log(group["flow_cfs"].to_numpy())
        intercept, slope, deviation = least_deviation_line(stage, flow, n)
        off = np.abs(flow - intercept - slope * stage) > np.log(2)
        return pd.DataFrame({
            "station_id": group["station_id"].iloc[:1], "year": group["year"].iloc[:1], "readings": int(n.sum()),
            "coefficient": np.exp(intercept), "exponent": slope, "deviation": deviation, "off_curve": int(n[off].sum()),
        })

    return pairs.groupBy("station_id", "year").applyInPandas(fit, CURVE)
