"""Stage-flow curves: the least deviation, and wild readings."""

import datetime as dt

import numpy as np
import pytest

from gaugeqc.operators.rating import least_deviation_line, rating_curves


@pytest.mark.parametrize("seed", range(5))
def test_no_other_line_deviates_less(seed):
    rng = np.random.default_rng(seed)
    x, y, weights = rng.normal(size=60), rng.standard_cauchy(60), rng.integers(1, 4, 60).astype(float)
    _, _, deviation = least_deviation_line(x, y, weights)
    # Some best line runs through two of the points.
    lines = [(y[i] - s * x[i], s) for i in range(60) for j in range(i) for s in [(y[i] - y[j]) / (x[i] - x[j])]]
    assert deviation <= min(np.average(np.abs(y - a - b * x), weights=weights) for a, b in lines) + 1e-9


def test_wild_readings_do_not_move_the_curve(spark):
    start, rows = dt.datetime(2024, 1, 1), []
    for i in range(400):
        stage = 1 + (i % 50) / 10
        rows.append(("elm", start + dt.timedelta(minutes=15 * i), stage, 3 * stage**1.7 * (40 if i % 20 == 0 else 1)))
    rows += [("elm", dt.datetime(2025, 1, 1, 0, i), 1.0, 2.0) for i in range(60)]  # too few
    rows += [("oak", start + dt.timedelta(minutes=i), 1.0, 2.0) for i in range(200)]  # one stage
    rows += [("ash", start, None, 2.0), ("ash", start, 0.0, 2.0)]
    typed = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, stage_ft double, flow_cfs double")
    (got,) = rating_curves(typed).collect()
    assert (got.station_id, got.year, got.readings, got.off_curve) == ("elm", 2024, 400, 20)
    assert abs(got.coefficient - 3) < 1e-6 and abs(got.exponent - 1.7) < 1e-6
