"""Ingest of raw export lines: hand-written export files, and a brute-force check over the tables."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from gaugeqc.operators import ingest as I
from gaugeqc.operators.clean import clean_readings
from gaugeqc.plans.incremental import add_new_exports
from gaugeqc.plans.load import load_readings
from gaugeqc.sources.sinks import read_versions, write_table

BOM = "﻿"

# Made-up export files covering the awkward cases: BOM and CRLF, quoted commas, blank
# lines, rows without a timestamp, short rows, trailing commas, a malformed combined
# header, the same gauge exported twice, one site under two names, an unlabelled file
# with an unreadable time, and a file that is not *.csv.
EXPORTS = {
    "Pine Creek (Stream).csv": BOM
    + "Timestamp,Stage (ft),Flow (cfs),H2O Temperature (C),Quality\r\n"
    + "2024-01-01 00:00:00,1.0,5.0,11.0,ok,\r\n"
    + '2024-01-01 00:15:00,,5.5,11.1,"ok, checked",\r\n'
    + "\r\n"
    + ",9.9,9.9,9.9,ok,\r\n"
    + "2024-01-01 00:45:00,1.3\r\n",
    "Ridge Rain Gauge (Rain & Precipitation).csv": "Timestamp,Precipitation (in.),Quality\n"
    "2024-01-01 00:00:00,0.00,ok\n"
    "2024-01-01 00:00:00,0.50,ok\n",
    "Mill Race (with rain gauge) (Stream).csv": "Timestamp,Precipitation (in.)Stage (ft),Flow (cfs),H2O Temperature (C),Quality\n"
    "2024-01-01 00:00:00,0.01,2.0,8.0,10.0,ok\n"
    "2024-01-01 00:15:00,0.02,2.1,8.2,10.0,ok\n",
    "Mill Race (with rain gauge) (Rain & Precipitation).csv": "Timestamp,Precipitation (in.)Stage (ft),Flow (cfs),H2O Temperature (C),Quality\n"
    "2024-01-01 00:00:00,0.01,2.0,8.0,10.0,ok\n"
    "2024-01-01 00:15:00,0.02,2.1,8.2,10.0,ok\n",
    "Elm Ford (Stream).csv": "Timestamp,Precipitation (in.)Stage (ft),Flow (cfs),H2O Temperature (C),Quality\n"
    "2024-01-01 00:00:00,0.00,3.0,1.0,9.0,ok\n",
    "Elm Ford (with rain gauge) (Rain & Precipitation).csv": "Timestamp,Precipitation (in.)Stage (ft),Flow (cfs),H2O Temperature (C),Quality\n"
    "2024-01-01 00:00:00,0.00,3.0,1.0,9.0,ok\n",
    "misc.csv": "Timestamp,Stage (ft),H2O Temperature (C),Quality\n"
    "2024-01-01 00:00:00,0.4,12.0,ok\n"
    "not a time,0.5,12.0,ok\n",
    "notes.txt": "Timestamp,Stage (ft)\n2024-01-01 00:00:00,1.0\n",
}

REPAIRS = [(1, "Precipitation (in.)Stage (ft)", "Precipitation (in.),Stage (ft)")]
RULES = [(1, 1, "elm_ford%", "elm_ford", "Elm Ford")]


def export_lines_of(files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")[:-1] if text.endswith("\n") else text.split("\n"), start=1):
            rows.append((name, i, line))
    return rows


@pytest.fixture(scope="module")
def fixture_tables(spark):
    lines = spark.createDataFrame(export_lines_of(EXPORTS), "source_file string, line_no bigint, line string")
    repairs = spark.createDataFrame(REPAIRS, "repair_id bigint, bad_text string, fixed_text string")
    rules = spark.createDataFrame(
        RULES, "rule_id bigint, priority int, pattern string, canonical_id string, canonical_name string"
    )
    return lines, repairs, rules


def test_fixture_exports_load_and_clean(spark, fixture_tables):
    lines, repairs, rules = fixture_tables
    landed = I.ingest_exports(lines, repairs).withColumn("loaded_at", F.lit(dt.datetime(2024, 2, 1)).cast("timestamp"))
    assert landed.count() == 13
    clean = clean_readings(landed, rules)
    assert clean.count() == 9
    stats = {
        r["station_id"]: r
        for r in clean.groupBy("station_id")
        .agg(
            F.first("station_type").alias("type"),
            F.max("has_rain_gauge").alias("gauge"),
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.coalesce(F.col(m), F.lit("")) == "").alias(m) for m in
              ("stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c")],
        )
        .collect()
    }
    expected = {
        "elm_ford": ("stream", 0, 1, (0, 0, 0, 0)),
        "mill_race_with_rain_gauge": ("rain", 1, 2, (0, 0, 0, 0)),
        "misc": ("unknown", 0, 2, (0, 2, 2, 0)),
        "pine_creek": ("stream", 0, 3, (1, 1, 3, 1)),
        "ridge_rain_gauge": ("rain", 0, 1, (1, 1, 0, 1)),
    }
    assert set(stats) == set(expected)
    for sid, (stype, gauge, n, blanks) in expected.items():
        r = stats[sid]
        assert (r["type"], r["gauge"], r["rows"]) == (stype, gauge, n), sid
        assert (r["stage_ft"], r["flow_cfs"], r["precipitation_in"], r["h2o_temperature_c"]) == blanks, sid
    mill_first = clean.where("station_id = 'mill_race_with_rain_gauge'").orderBy("ts").first()
    assert mill_first["stage_ft"] == "2.0"
    ridge = clean.where("station_id = 'ridge_rain_gauge'").first()
    assert ridge["precipitation_in"] == "0.00"
    assert clean.where("station_id = 'misc' AND ts IS NULL").count() == 1
    quoted = landed.where("source_file = 'Pine Creek (Stream).csv' AND line_no = 3").first()
    assert quoted["quality"] == "ok, checked" and quoted["precipitation_in"] is None


def test_manifest_and_malformed_lines(spark, fixture_tables):
    lines, repairs, _ = fixture_tables
    manifest = {r["source_file"]: r for r in I.load_manifest(lines, repairs).collect()}
    assert "notes.txt" not in manifest
    assert manifest["Pine Creek (Stream).csv"]["rows_loaded"] == 3
    assert manifest["misc.csv"]["unrecognised"] is True
    assert manifest["Elm Ford (Stream).csv"]["columns"] == [
        "timestamp", "precipitation_in", "stage_ft", "flow_cfs", "h2o_temperature_c", "quality"
    ]
    bad = {(r["line_no"], r["reason"]) for r in I.malformed_export_lines(lines, repairs)
           .where("source_file = 'Pine Creek (Stream).csv'").collect()}
    assert bad == {(4, "empty_line"), (5, "no_timestamp"), (6, "short_row")}


def test_load_refuses_empty_input(spark, fixture_tables, tmp_path):
    lines, repairs, rules = fixture_tables
    out = str(tmp_path / "out")
    first = load_readings(lines, repairs, rules, out, loaded_at=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    n = first.count()
    again = load_readings(lines, repairs, rules, out, loaded_at=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc))
    assert again.count() == n == 9
    with pytest.raises(ValueError):
        load_readings(lines.where("source_file = 'notes.txt'"), repairs, rules, out)
    assert read_versions(spark, os.path.join(out, "readings")).count() == 9


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,b,"c,d",e', ["a", "b", "c,d", "e"]),
        ('"say ""hi""",x', ['say "hi"', "x"]),
        ('"",,""', ["", "", ""]),
        ('a"b,c"d,e', ["ab,cd", "e"]),
        ('a,b"c,d', ["a", "bc,d"]),
        ('a,"b"', ["a", "b"]),
        ('a,b"', ["a", "b"]),
        ("a,,", ["a", "", ""]),
        (",".join(['"1,2"'] * 20_000), ["1,2"] * 20_000),
    ],
)
def test_fields_of_quoted_lines(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(I.record_fields(F.col("line"))).first()[0] == fields


def test_load_keeps_cells_of_unknown_columns(spark, fixture_tables, tmp_path):
    _, repairs, rules = fixture_tables
    # Made up: a sensor that no layout knows, and a row with a surplus field.
    rows = ["Timestamp,Stage (ft),Turbidity", "2024-01-01 00:00:00,1.0,7", "2024-01-01 00:15:00,1.1,8,late"]
    lines = spark.createDataFrame([("Ash (Stream).csv", i, t) for i, t in enumerate(rows, 1)], "source_file string, line_no bigint, line string")
    load_readings(lines, repairs, rules, str(tmp_path))
    table = read_versions(spark, str(tmp_path / "readings")).orderBy("line_no").collect()
    assert [[tuple(cell) for cell in r["extra"]] for r in table] == [[("turbidity", "7")], [("turbidity", "8"), ("extra_3", "late")]]


def test_earlier_table_survives_failed_and_empty_loads(spark, fixture_tables, tmp_path):
    lines, repairs, rules = fixture_tables
    load_readings(lines, repairs, rules, str(tmp_path))
    path = str(tmp_path / "readings")
    with pytest.raises(ValueError):
        load_readings(lines.where("line_no = 1"), repairs, rules, str(tmp_path))
    with pytest.raises(Exception):
        write_table(spark.range(5).select(F.raise_error(F.lit("stopped")).cast("string").alias("station_id")), path)
    assert read_versions(spark, path).count() == 9
    # A version without its final mark is what a write stopped half-way leaves.
    (tmp_path / "readings" / "version=00000099").mkdir()
    assert read_versions(spark, path).count() == 9


def test_scan_reads_every_csv_name(spark, tmp_path):
    names = ["_a b.csv", "c+d [1].csv", ".e.csv", "plain (Stream).csv"]
    for name in [*names, "notes.txt"]:
        (tmp_path / name).write_text("Timestamp\n" + name + "\n")
    got = {(r["source_file"], r["line_no"]): r["line"] for r in I.scan_exports(spark, str(tmp_path)).collect()}
    assert got == {(n, i): t for n in names for i, t in ((1, "Timestamp"), (2, n))}


def test_new_exports_join_the_landed_readings_once(spark, fixture_tables, tmp_path):
    lines, repairs, rules = fixture_tables
    first = lines.where("source_file LIKE 'Pine%'")
    landed = I.ingest_exports(first, repairs).withColumn("loaded_at", F.lit(dt.datetime(2024, 2, 1)).cast("timestamp"))
    got = add_new_exports(landed, lines, repairs, rules, str(tmp_path))
    assert got.count() == 9
    landed = read_versions(spark, str(tmp_path / "landed"))
    again = add_new_exports(landed, lines, repairs, rules, str(tmp_path))
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0
    assert read_versions(spark, str(tmp_path / "landed")).count() == landed.count()


# Brute force in plain Python over the export_lines table, following the same rules.

def _normalize(name: str) -> str:
    return re.sub(r"[^\w]+", "_", name.lower()).strip("_")


def brute_force_ingest(rows, repairs):
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    out = []
    for f, lines in files.items():
        if not f.endswith(".csv"):
            continue
        clean = {n: re.sub("\r$", "", re.sub("^﻿", "", s)) for n, s in lines.items()}
        header = clean.get(1)
        if header is None:
            continue
        for _, bad, fixed in sorted(repairs):
            header = header.replace(bad, fixed)
        names = [_normalize(re.sub(r"^\s+|\s+$", "", h)) for h in header.split(",")]
        base = f.replace(".csv", "")
        m = re.match(r"^(.*) \((Stream|Rain & Precipitation)\)$", base, re.S)
        station = m.group(1) if m else base
        stype = ("stream" if m.group(2) == "Stream" else "rain") if m else "unknown"
        for n in sorted(clean):
            if n == 1 or clean[n] == "":
                continue
            fields = next(csv.reader([clean[n]]))
            if not fields or re.sub(r"^\s+|\s+$", "", fields[0]) == "":
                continue
            bound = {}
            for i, name in enumerate(names):
                if name not in bound:
                    bound[name] = fields[i] if i < len(fields) else ""
            out.append((
                _normalize(station), station, stype, int("with rain gauge" in station.lower()),
                bound.get("timestamp"), f, n,
                *[bound.get(c) for c in ("stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c", "quality")],
            ))
    return sorted(out, key=lambda r: (r[5], r[6]))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lines = spark.read.parquet(os.path.join(path, "export_lines.parquet"))
    repairs = spark.read.parquet(os.path.join(path, "header_repairs.parquet"))
    want = brute_force_ingest([tuple(r) for r in lines.collect()], [tuple(r) for r in repairs.collect()])
    got = sorted((tuple(r) for r in I.ingest_exports(lines, repairs).collect()), key=lambda r: (r[5], r[6]))
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]


def test_loaded_files_are_sorted_by_station_and_time(spark, data_root, tmp_path):
    import pyarrow.parquet as pq

    path = os.path.join(data_root, "sf0.01")
    tables = [spark.read.parquet(os.path.join(path, f"{t}.parquet")) for t in ("export_lines", "header_repairs",
                                                                             "alias_rules")]
    out = str(tmp_path / "load")
    n = load_readings(*tables, out).count()
    folder = os.path.join(out, "readings")
    files = [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")]
    total = 0
    for name in files:
        t = pq.read_table(name, columns=["station_id", "ts"]).to_pylist()
        keys = [(r["station_id"], r["ts"] is None, r["ts"] or dt.datetime.min) for r in t]
        assert keys == sorted(keys), name
        month = os.path.basename(os.path.dirname(name)).split("=", 1)[1]
        assert {(r["ts"].strftime("%Y-%m-01") if r["ts"] else "0001-01-01") for r in t} <= {month}, name
        total += len(t)
    assert total == n
