"""Views over runs, storms, files and sensors, on small made-up tables with results counted by hand."""

import datetime as dt

import pytest

from gaugeqc.operators.calendar import late_arrivals
from gaugeqc.operators.diagnostics import conflicting_duplicates, redundant_exports
from gaugeqc.operators.handling import regular_series
from gaugeqc.operators.series import flatline_runs, metric_blank_runs, rain_events, sensor_capabilities, storm_stage_response

METRIC_CELLS = "stage_ft string, flow_cfs string, precipitation_in string, h2o_temperature_c string"
LANDED = f"station_id string, source_file string, line_no long, loaded_at timestamp, ts timestamp_ntz, {METRIC_CELLS}, quality string"


def at(hour, minute=0, day=1):
    return dt.datetime(2024, 1, day, hour, minute)


def landed(spark, rows):
    """Rows of one station from (file, line, ts, stage), loaded an hour after the day's start."""
    return spark.createDataFrame([("elm", file, line, at(1), ts, stage, None, "", "7", "ok") for file, line, ts, stage in rows], LANDED)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_storms_and_the_rise_after_them(spark):
    readings = [
        (at(0, 30), 0.0, 2.0), (at(1), 0.1, 2.1), (at(2), 0.3, None), (at(3), None, 4.0), (at(4), 0.0, 4.0),
        (at(5), 0.0, None), (at(8), 0.2, None), (at(14), None, 2.5), (at(14, 15), 0.5, None), (at(20), 0.0, 3.0),
    ]
    typed = spark.createDataFrame([("elm", *r) for r in readings], "station_id string, ts timestamp_ntz, precipitation_in double, stage_ft double")
    events = rain_events(typed)
    # 02:00 to 08:00 is a dry spell of exactly six hours, which does not part a storm; 08:00 to 14:15 does.
    first, second = rows_of(events)
    assert first[:4] == ("elm", at(1), at(8), 3) and first[4:] == pytest.approx((0.6, 0.3))
    assert second == ("elm", at(14, 15), at(14, 15), 1, 0.5, 0.5)
    # The first of equal peaks counts, and a storm's peak comes before the next storm.
    rises = {r.event_start: r for r in storm_stage_response(events, typed).collect()}
    one, two = rises[at(1)], rises[at(14, 15)]
    assert (one.base_stage, one.peak_stage, one.peak_ts, one.seconds_to_peak) == (2.1, 4.0, at(3), 7200)
    assert (two.base_stage, two.peak_stage, two.peak_ts, two.rise_ft, two.seconds_to_peak) == (2.5, 3.0, at(20), 0.5, 20700)


def test_stuck_stages(spark):
    stages = [1.0, 1.0, 1.0, None, 1.0, 1.0, 2.0, 2.0, 2.0, 2.0]
    typed = spark.createDataFrame([("elm", at(i), s) for i, s in enumerate(stages)], "station_id string, ts timestamp_ntz, stage_ft double")
    assert rows_of(flatline_runs(typed, min_rows=3)) == [("elm", at(0), at(2), 3, 1.0), ("elm", at(6), at(9), 4, 2.0)]


def test_blank_cells(spark):
    cells = [("1", "5", "", None), ("1", "5", None, None), ("1", "", "0.0", None), ("1", "5", "", None)]
    clean = spark.createDataFrame([("elm", "stream", at(i), *c) for i, c in enumerate(cells)], f"station_id string, station_type string, ts timestamp_ntz, {METRIC_CELLS}")
    assert rows_of(metric_blank_runs(clean, min_rows=2)) == [
        ("elm", "h2o_temperature_c", at(0), at(3), 4), ("elm", "precipitation_in", at(0), at(1), 2)
    ]
    expected = spark.createDataFrame([("stream", "h2o_temperature_c", True), ("rain", "flow_cfs", True)], "station_type string, metric string, expected boolean")
    assert rows_of(sensor_capabilities(clean, expected)) == [
        ("elm", "stream", "flow_cfs", 25.0, "partial", False), ("elm", "stream", "h2o_temperature_c", 100.0, "absent", True),
        ("elm", "stream", "precipitation_in", 75.0, "partial", False), ("elm", "stream", "stage_ft", 0.0, "full", False),
    ]


def test_times_reported_with_several_values(spark):
    rows = landed(spark, [
        ("b", 2, at(0), "1"), ("a", 5, at(0), "2"), ("a", 5, at(0), "2"), ("a", 6, at(1), "3"), ("b", 3, at(1), "3"), ("a", 7, None, "4"), ("b", 4, None, "5"),
    ])
    assert rows_of(conflicting_duplicates(rows)) == [("elm", at(0), 3, 2, "a", 5)]


def test_exports_that_hold_the_same_rows(spark):
    rows = landed(spark, [
        ("a", 2, at(0), "1"), ("a", 3, at(1), "2"), ("b", 2, at(0), "1"), ("b", 3, at(1), "2"), ("c", 2, at(1), "9"), ("c", 3, at(2), "3"), ("d", 2, None, "1"),
    ])
    assert rows_of(redundant_exports(rows)) == [
        ("elm", "a", "b", 2, 0, True), ("elm", "a", "c", 1, 1, False), ("elm", "a", "d", 0, 0, False),
        ("elm", "b", "c", 1, 1, False), ("elm", "b", "d", 0, 0, False), ("elm", "c", "d", 0, 0, False),
    ]


def test_rows_that_land_late(spark):
    landings = [(at(0), at(1)), (at(0), at(0, day=3)), (at(0), at(1, day=3)), (None, at(0, day=9))]
    rows = spark.createDataFrame([("elm", *r) for r in landings], "station_id string, ts timestamp_ntz, loaded_at timestamp")
    assert rows_of(late_arrivals(rows)) == [("elm", 3, 1, 33.3, 49.0)]


def test_slots_of_a_regular_series(spark):
    readings = [(at(0), False), (at(0, 15), True), (at(0, 31), False), (at(1), False), (at(2, 15, day=2), False)]
    filled = spark.createDataFrame(
        [("elm", ts, made, 1.0, None, None, None) for ts, made in readings],
        "station_id string, ts timestamp_ntz, is_interpolated boolean, " + METRIC_CELLS.replace("string", "double"),
    )
    got = rows_of(regular_series(filled).select("segment", "slot", "status"))
    assert got == [
        (1, at(0), "observed"), (1, at(0, 15), "filled"), (1, at(0, 30), "observed"), (1, at(0, 45), "missing"), (1, at(1), "observed"),
        (2, at(2, 15, day=2), "observed"),
    ]
