"""Loading a folder of export files."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gaugeqc.operators.quoted_records import file_records, quoted_records
from gaugeqc.plans.load import load_export_folder
from gaugeqc.plans.sync import sync_export_folder
from gaugeqc.sources.sinks import read_versions

# Made-up exports with odd names, a sensor without a column of its own, line breaks in a quoted
# field, surplus fields and a quote in the middle of a field.
FILES = {
    "_Elm + Oak [2] (Stream).csv": '﻿Timestamp,Stage (ft),Turbidity\r\n2024-01-01 00:00:00,1.5,"a, ""b""\r\nc"\r\n\r\n'
    '2024-01-01 00:15:00,1.6,5"x,7\r\n2024-01-01 00:30:00\r\n',
    "Ash.csv": "Timestamp,Station ID\n2024-01-01 00:00:00,77\n",
}
REPAIRS = "SELECT 1L AS repair_id, 'no such text' AS bad_text, '' AS fixed_text"
RULES = "SELECT 1L AS rule_id, 1 AS priority, 'none' AS pattern, 'x' AS canonical_id, 'X' AS canonical_name"


def _load(spark, tmp_path, files, number):
    folder = tmp_path / f"exports-{number}"
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return load_export_folder(str(folder), spark.sql(REPAIRS), spark.sql(RULES), str(tmp_path / "out"))


def test_quotes():
    lines = ['a"b,"c""d"e,', '"x,', 'y",z', "", '"open,', "end"]
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    assert list(file_records(rows)) == [(1, ['a"b', 'c"de', ""]), (2, ["x,\ny", "z"]), (4, []), (5, ["open,\nend\n"])]


@pytest.mark.parametrize("chunk_lines", [1, 3, 50])
def test_files_cut_inside_quoted_fields_give_the_same_records(spark, chunk_lines):
    # Made-up lines full of quotes, in files of their own; some quotes are never closed.
    rng = random.Random(chunk_lines)
    pieces = ['"', '""', ",", "a", '"b",', ' "', "\r", '",', "\ufeff"]
    files = {f"{i}.csv": ["".join(rng.choices(pieces, k=rng.choice([0, 2, 2, 6]))) for _ in range(40)] for i in range(60)}
    files["plain.csv"] = ["a,b"] * 40
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "source_file string, line_no long, line string").repartition(5)
    got = sorted((r["source_file"], r["line_no"], r["fields"]) for r in quoted_records(table, chunk_lines).collect())
    expected = [(name, *record) for name, lines in files.items() for record in file_records((name, i + 1, line) for i, line in enumerate(lines))]
    assert got == sorted(expected)


def test_folder_is_loaded_whole_and_failures_change_nothing(spark, tmp_path):
    table = _load(spark, tmp_path, FILES, 1)
    rows = {(r["source_file"], r["line_no"]): r for r in table.collect()}
    elm = [rows["_Elm + Oak [2] (Stream).csv", n] for n in (2, 5, 6)]
    assert len(rows) == 4
    assert [(r["stage_ft"], r["turbidity"], r["extra_3"]) for r in elm] == [("1.5", 'a, "b"\r\nc', ""), ("1.6", '5"x', "7"), ("", "", "")]
    assert [[tuple(c) for c in r["extra"]] for r in elm[1:]] == [[("turbidity", '5"x'), ("extra_3", "7")], [("turbidity", ""), ("extra_3", "")]]
    assert elm[0]["station_id"] == "elm_oak_2" and elm[0]["flow_cfs"] is None
    ash = rows["Ash.csv", 2]
    assert (ash["station_id"], ash["station_id_in_file"], ash["turbidity"]) == ("ash", "77", None)
    with pytest.raises(ValueError, match="Yew.csv"):
        _load(spark, tmp_path, {**FILES, "Yew.csv": "Timestamp,Stage (ft),stage ft\n2024-01-01 00:00:00,1,2\n"}, 2)
    with pytest.raises(ValueError, match="no records"):
        _load(spark, tmp_path, {"Yew.csv": "Timestamp,Stage (ft)\n"}, 3)
    assert read_versions(spark, str(tmp_path / "out" / "readings")).where(F.col("station_id") == "ash").count() == 1
    manifest = read_versions(spark, str(tmp_path / "out" / "manifest"))
    assert {r["source_file"]: r["rows_loaded"] for r in manifest.collect()} == {"Ash.csv": 1, "_Elm + Oak [2] (Stream).csv": 3}


def test_table_follows_the_folder(spark, tmp_path):
    # Made up: both files hold the same gauge, so the first one's rows hide the second one's.
    head = "Timestamp,Stage (ft)\n"
    rows = lambda *stages, day=1: head + "".join(f"2024-0{i + 1}-0{day} 00:00:00,{s}\n" for i, s in enumerate(stages))
    a, b = "Ash (Rain & Precipitation).csv", "Ash (Stream).csv"
    states = [
        {a: rows(1, 2), b: rows(5, 6, 7)},
        {a: rows(1, 2), b: rows(5, 6, 7)},
        {a: rows(1), b: rows(5, 6, 7), "Elm.csv": head},
        {b: rows(5, 8, 7), "Elm.csv": rows(3, day=2)},
        {b: rows(5)},
    ]
    repairs, rules, out = spark.sql(REPAIRS), spark.sql(RULES), str(tmp_path / "synced")
    seen = []
    for i, files in enumerate(states):
        folder = tmp_path / f"state-{i}"
        folder.mkdir()
        for name, text in files.items():
            (folder / name).write_text(text)
        got = sync_export_folder(str(folder), repairs, rules, out)
        expected = load_export_folder(str(folder), repairs, rules, str(tmp_path / f"whole-{i}")).select(got.columns)
        assert sorted(map(str, got.drop("loaded_at").collect())) == sorted(map(str, expected.drop("loaded_at").collect()))
        seen.append({(r["source_file"], r["line_no"]): r["loaded_at"] for r in got.collect()})
    assert seen[0] == seen[1] and seen[2][b, 4] == seen[0][b, 4] and seen[3][b, 4] > seen[0][b, 4]
    (tmp_path / "none").mkdir()
    with pytest.raises(FileNotFoundError):
        sync_export_folder(str(tmp_path / "none"), repairs, rules, out)
    (tmp_path / "none" / "Elm.csv").write_text(head)
    with pytest.raises(ValueError, match="no records"):
        sync_export_folder(str(tmp_path / "none"), repairs, rules, out)
    assert read_versions(spark, f"{out}/readings").where("station_id IS NOT NULL").count() == 1
