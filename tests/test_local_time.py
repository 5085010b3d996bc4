"""Local readings on UTC: repeated, skipped and plain times, checked against Python's zone database."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from gaugeqc.operators.local_time import clock_change_artifacts, local_readings_to_utc

READINGS = (
    "station_id string, local_time string, source_file string, line_no bigint, stage_ft string, "
    "h2o_temperature_c string, quality string"
)
ZONES = [("la", "America/Los_Angeles"), ("lh", "Australia/Lord_Howe"), ("ph", "America/Phoenix"), ("troll", "Antarctica/Troll"),
         ("nuuk", "America/Nuuk")]


def _rows(spark, times, station, file="a.csv", zones=ZONES):
    # Made-up export lines: one per time, in order.
    rows = [(station, t, file, i + 2, "1.0", "", "Approved") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows + rows[:1], READINGS)
    out = local_readings_to_utc(df, spark.createDataFrame(zones, "station_id string, zone string"))
    return {r["line_no"]: r for r in out.collect()}


def test_second_pass_starts_where_the_time_steps_back(spark):
    times = [f"2024-11-03 {t}:00" for t in ("00:45", "01:00", "01:30", "01:15", "01:30", "02:00")]
    got = _rows(spark, times, "la")
    assert [got[i]["clock"] for i in range(2, 8)] == [
        "plain", "repeated_first", "repeated_first", "repeated_second", "repeated_second", "plain"]
    assert [got[i]["utc_time"].strftime("%H:%M") for i in range(2, 8)] == ["07:45", "08:00", "08:30", "09:15", "09:30", "10:00"]


def test_skipped_unreadable_and_unknown(spark):
    got = _rows(spark, ["2024-03-10 01:45:00", "2024-03-10T02:15:00 ", "N/A", "2024-03-10 03:00:00"], "la")
    assert {n: (r["clock"], r["utc_time"].strftime("%H:%M")) for n, r in got.items()} == {
        2: ("plain", "09:45"), 3: ("skipped", "10:15"), 5: ("plain", "10:00")}
    lost = _rows(spark, ["2024-03-10 02:15:00"], "elsewhere")[2]
    assert lost["clock"] is None and lost["utc_time"] is None and lost["local_ts"] is not None


def test_every_quarter_hour_of_a_year_returns_to_utc(spark):
    for station, name in ZONES:
        zone = ZoneInfo(name)
        start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
        instants = [start + dt.timedelta(minutes=15 * i) for i in range(96 * 366)]
        got = _rows(spark, [i.astimezone(zone).strftime("%Y-%m-%d %H:%M:%S") for i in instants], station)
        assert [got[n + 2]["utc_time"].replace(tzinfo=dt.timezone.utc) for n in range(len(instants))] == instants, name
        folds = [i.astimezone(zone).fold for i in instants]
        assert [int(got[n + 2]["clock"] == "repeated_second") for n in range(len(instants))] == folds, name


def test_artifacts_of_clock_changes(spark):
    # Made up: a spring and an autumn night. elm's logger follows summer time, fir's does not, yew's zone is unknown.
    spring = ["2024-03-10 01:30:00", "2024-03-10 01:45:00", "2024-03-10 03:00:00", "2024-03-10 03:15:00"]
    autumn = ["2024-11-03 00:45:00", "2024-11-03 01:00:00", "2024-11-03 01:00:00", "2024-11-03 01:30:00", "2024-11-03 01:00:00", "2024-11-03 02:30:00", "2024-11-03 02:30:00"]
    rows = [(name, t, f"{name}.csv", i, "1", "", "") for name in ("elm", "yew") for i, t in enumerate(spring + autumn, 2)]
    rows += [("elm", t, "again.csv", i, "1", "", "") for i, t in enumerate(spring + autumn, 2)]
    rows += [("fir", t, "fir.csv", i, "1", "", "") for i, t in enumerate(["2024-03-10 01:45:00", "2024-03-10 02:00:00", "2024-03-10 03:00:00"], 2)]
    rows += [("oak", t, "oak.csv", i, "1", "", "") for i, t in enumerate(["2024-03-10 01:00:00", "2024-03-10 03:15:00", "2024-03-10 09:00:00"], 2)]
    zones = [("elm", ZONES[0][1]), ("fir", ZONES[0][1]), ("oak", ZONES[0][1]), ("yew", "Mars/Olympus")]
    got = clock_change_artifacts(spark.createDataFrame(rows, READINGS), spark.createDataFrame(zones, "station_id string, zone string"))
    assert got.columns == ["station_id", "kind", "local_start", "local_end", "zone"]
    assert sorted((r[0], r[1], str(r[2]), str(r[3])) for r in got.collect()) == [
        ("elm", "false_duplicate", "2024-11-03 01:00:00", "2024-11-03 01:00:00"),
        ("elm", "false_gap", "2024-03-10 01:45:00", "2024-03-10 03:00:00"),
    ]
