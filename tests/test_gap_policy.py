"""Gap detection and the gap policy on small hand-built series with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators import gaps as G
from gaugeqc.operators import handling as H
from gaugeqc.operators import profile as P


def t(h, m, day=1):
    return dt.datetime(2024, 1, day, h, m)


SERIES = {
    "steady": [(t(0, 0), 1), (t(0, 15), 2), (t(0, 30), 3), (t(0, 45), 4)],
    "single": [(t(0, 0), 5)],
    "jitter": [(t(0, 0), 0), (t(0, 20), 0), (t(0, 41), 21), (t(0, 45), 4)],
    "ramp": [(t(0, 0), 0), (t(1, 15), 10), (t(1, 30), 12)],
    "blank": [(t(0, 0), 1), (t(0, 30), None), (t(0, 45), 3)],
    "midnight": [(t(21, 0), 1), (t(0, 0, 2), 2)],
    "tiers": [(t(0, 0), 1), (t(0, 30), 2), (t(2, 30), 10), (t(4, 45), 1), (t(4, 45, 2), 1), (t(5, 0, 3), 1),
              (t(5, 15, 3), 1)],
}


@pytest.fixture(scope="module")
def clean(spark):
    rows = []
    for sid, points in SERIES.items():
        for i, (ts, v) in enumerate(points):
            rows.append((sid, sid, "stream", 0, ts.isoformat(sep=" "), ts, "f.csv", i + 2, dt.datetime(2024, 2, 1),
                         None if v is None else str(float(v)), None, None, None, "ok"))
    schema = ("station_id string, station_name string, station_type string, has_rain_gauge int, timestamp string, "
              "ts timestamp_ntz, source_file string, line_no bigint, loaded_at timestamp, stage_ft string, "
              "flow_cfs string, precipitation_in string, h2o_temperature_c string, quality string")
    df = spark.createDataFrame(rows, schema)
    assert tuple(df.columns) == CLEAN_COLUMNS
    return df


def test_completeness(clean):
    got = {r["station_id"]: (r["actual_readings"], r["expected_readings"], r["pct_complete"])
           for r in P.completeness(clean).collect()}
    assert got == {
        "steady": (4, 3, 133.3), "single": (1, 0, None), "jitter": (4, 3, 133.3), "ramp": (3, 6, 50.0),
        "blank": (3, 3, 100.0), "midnight": (2, 12, 16.7), "tiers": (7, 213, 3.3),
    }


def test_gap_scorecard(clean):
    got = {r["station_id"]: (r["num_gaps"], r["total_missing_minutes"], r["total_missing_hours"],
                             r["longest_gap_minutes"]) for r in G.gap_scorecard(clean).collect()}
    assert got == {
        "jitter": (1, 21.0, 0.4, 21.0), "ramp": (1, 75.0, 1.3, 75.0), "blank": (1, 30.0, 0.5, 30.0),
        "midnight": (1, 180.0, 3.0, 180.0), "tiers": (5, 3180.0, 53.0, 1455.0),
    }


def test_interpolation(clean):
    filled = H.interpolate_short_gaps(clean).where("is_interpolated").orderBy("station_id", "ts").collect()
    by = {}
    for r in filled:
        by.setdefault(r["station_id"], []).append((r["ts"], r["stage_ft"]))
    assert [v for _, v in by["jitter"]] == [15.0] and by["jitter"][0][0] == t(0, 35)
    assert [v for _, v in by["ramp"]] == [2.0, 4.0, 6.0, 8.0]
    assert by["blank"] == [(t(0, 15), None)]
    assert [v for _, v in by["tiers"]][0] == 1.5
    assert [v for _, v in by["tiers"]][1:] == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    assert set(by) == {"jitter", "ramp", "blank", "tiers"}
    observed = H.interpolate_short_gaps(clean).where("NOT is_interpolated").count()
    assert observed == clean.count()


def test_excluded_days_and_rollup(clean):
    gaps = G.classified_gaps(clean)
    ex = {(r["station_id"], r["day"]) for r in H.excluded_days(gaps).collect()}
    assert ex == {("midnight", dt.date(2024, 1, 1)), ("tiers", dt.date(2024, 1, 1)),
                  ("tiers", dt.date(2024, 1, 2)), ("tiers", dt.date(2024, 1, 3))}
    roll = H.daily_rollup(H.interpolate_short_gaps(clean), H.excluded_days(gaps))
    means = {(r["station_id"], r["day"]): r["stage_mean"] for r in roll.collect()}
    assert means == {
        ("steady", dt.date(2024, 1, 1)): 2.5, ("single", dt.date(2024, 1, 1)): 5.0,
        ("jitter", dt.date(2024, 1, 1)): 8.0, ("ramp", dt.date(2024, 1, 1)): 6.0,
        ("blank", dt.date(2024, 1, 1)): 2.0, ("midnight", dt.date(2024, 1, 2)): 2.0,
    }


def test_single_pass_rollup_equals_composed_rollup(clean):
    composed = H.daily_rollup(H.interpolate_short_gaps(clean), H.excluded_days(G.classified_gaps(clean)))
    single = H.gap_policy_rollup(clean)
    assert sorted(map(tuple, single.collect())) == sorted(map(tuple, composed.collect()))


def test_gap_fill_audit(clean):
    got = {r["station_id"]: (r["month"], r["observed_readings"], r["filled_readings"], r["pct_filled"])
           for r in H.gap_fill_audit(H.interpolate_short_gaps(clean)).collect()}
    jan = dt.date(2024, 1, 1)
    assert got == {
        "steady": (jan, 4, 0, 0.0), "single": (jan, 1, 0, 0.0), "jitter": (jan, 4, 1, 20.0),
        "ramp": (jan, 3, 4, 57.1), "blank": (jan, 3, 1, 25.0), "midnight": (jan, 2, 0, 0.0),
        "tiers": (jan, 7, 8, 53.3),
    }


def test_gap_distribution(clean):
    got = {r["gap_class"]: (r["num_gaps"], r["total_minutes"]) for r in
           G.gap_distribution(G.classified_gaps(clean)).collect()}
    assert got == {"short": (5, 276.0), "medium": (3, 1755.0), "long": (1, 1455.0)}


def test_results_do_not_depend_on_partitioning(spark, clean):
    a = sorted(G.detect_gaps(clean).collect())
    b = sorted(G.detect_gaps(clean.repartition(7, F.rand(3))).collect())
    assert a == b


def test_sequences_cross_day_boundaries(spark):
    # Readings every 10 minutes over three days, with one missing day: every step,
    # including those crossing midnight and the empty day, must pair with its predecessor.
    start = dt.datetime(2024, 3, 1)
    times = [start + dt.timedelta(minutes=10 * i) for i in range(3 * 144) if not (144 <= i < 288)]
    df = spark.createDataFrame([("s", "s", ts) for ts in times], "station_id string, station_name string, ts timestamp_ntz")
    iv = G.reading_intervals(df).orderBy("ts").collect()
    assert iv[0]["prev_ts"] is None
    assert all(r["prev_ts"] == times[i - 1] for i, r in enumerate(iv) if i)
    gaps = G.detect_gaps(df).collect()
    assert len(gaps) == 1 and gaps[0]["gap_minutes"] == 24 * 60 + 10


def test_rank_rows_is_exact_across_partitions(spark):
    from gaugeqc.operators.profile import rank_rows

    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id")).repartition(9)
    ranked = rank_rows(df, F.col("k").desc(), "id").collect()
    got = sorted((r["rank"], r["k"], r["id"]) for r in ranked)
    want = [(i + 1, k, j) for i, (k, j) in enumerate(sorted(((r["k"], r["id"]) for r in df.collect()),
                                                         key=lambda x: (-x[0], x[1])))]
    assert got == want


def test_connected_components_on_long_chain(spark):
    from gaugeqc.operators.diagnostics import connected_components

    # A chain of 300 made-up ids plus a separate pair.
    ids = [f"s{i:04d}" for i in range(300)]
    edges = [(ids[i + 1], ids[i]) for i in range(299)] + [("x_b", "x_a")]
    df = spark.createDataFrame(edges, "station_a string, station_b string")
    got = {r["node"]: (r["group_id"], r["group_size"]) for r in connected_components(df).collect()}
    assert all(got[i] == ("s0000", 300) for i in ids)
    assert got["x_a"] == ("x_a", 2) and got["x_b"] == ("x_a", 2)
