"""Drifting sensors: planted shifts among made-up stations that share their region's weather."""

import datetime as dt

import numpy as np
import pytest

from gaugeqc.operators.drift import comparable_sensors, daily_levels, drifting_sensors, largest_shift, quarterly_moves

START, DAYS = dt.date(2024, 1, 1), 200
SCHEMA = "station_id string, ts timestamp_ntz, stage_ft double, flow_cfs double, h2o_temperature_c double"


@pytest.fixture(scope="module")
def typed(spark):
    """Two regions of 12 stations and a lone one. a03 jumps by 3 degrees, b05 creeps up by 6."""
    rng, rows = np.random.default_rng(3), []
    days = [dt.datetime.combine(START, dt.time(6)) + dt.timedelta(days=i) for i in range(DAYS)]
    for region in "ab":
        weather = 12 + np.cumsum(rng.normal(0, 1, DAYS))
        for i in range(12):
            warmth = weather * (1 + i / 100) + i + rng.normal(0, 0.2, DAYS)
            if (region, i) == ("a", 3):
                warmth[120:] += 3
            if (region, i) == ("b", 5):
                warmth += np.linspace(0, 6, DAYS)
            rows += [(f"{region}{i:02}", day, None, None, float(t)) for day, t in zip(days, warmth)]
    rows += [("lone", day, None, None, float(t)) for day, t in zip(days, np.cumsum(rng.normal(0, 1, DAYS)))]
    return spark.createDataFrame(rows, SCHEMA)


def test_finds_planted_shifts_and_no_others(typed, tmp_path):
    got = {r.station_id: r for r in drifting_sensors(typed, str(tmp_path / "drift")).collect()}
    assert len(got) == 25 and {r.metric for r in got.values()} == {"h2o_temperature_c"}
    assert {s: r.status for s, r in got.items() if r.status != "steady"} == {"a03": "jump", "b05": "drift", "lone": "not compared"}
    assert got["a03"].shift_day == START + dt.timedelta(days=120) and abs(got["a03"].shift - 3) < 0.3
    assert got["b05"].shift > 2 and got["a03"].neighbours == 7 and got["a03"].days_compared == DAYS
    assert (got["lone"].neighbours, got["lone"].shift, got["lone"].shift_day) == (0, None, None)


def test_neighbours_are_of_the_same_region(typed):
    found = comparable_sensors(quarterly_moves(daily_levels(typed))).collect()
    assert {r.station_id[0] + r.other[0] for r in found} == {"aa", "bb"}
    assert len({r.station_id for r in found}) == 24


def test_missing_days_constant_and_empty_series(spark, typed, tmp_path):
    flat = [("flat", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), 2.0, None, None) for i in range(90)]
    odd = spark.createDataFrame([*flat, ("once", dt.datetime(2024, 1, 1), 1.0, None, None), ("none", None, 1.0, 1.0, 1.0)], SCHEMA)
    gappy = typed.where("day(ts) % 9 <> 0").unionByName(odd)
    got = {r.station_id: r.status for r in drifting_sensors(gappy, str(tmp_path / "gappy")).collect()}
    assert (got["a03"], got["flat"], got["once"]) == ("jump", "not compared", "not compared") and "none" not in got
    assert drifting_sensors(typed.limit(0), str(tmp_path / "empty")).count() == 0


def test_largest_shift():
    values = np.array([0.0, 0.1] * 20 + [5.0, 5.1] * 10)
    cut, shift, noise = largest_shift(values, 14)
    assert cut == 40 and abs(shift - 5) < 1e-9 and 0.1 < noise < 0.11
