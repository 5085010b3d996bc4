"""Versioned tables, the quality report and the header audit, with counts worked out by hand."""

from __future__ import annotations

import os
import shutil

import pytest

from gaugeqc.operators.ingest import header_audit
from gaugeqc.operators.profile import station_inventory
from gaugeqc.plans.report import STANDARD_CHECKS, quality_report
from gaugeqc.sources import sinks
from gaugeqc.sources.sinks import read_versions, replaced_folders, write_table

# Made-up clean rows of two gauges: Elm misses readings between 00:15 and 03:00, and has a blank flow cell.
CLEAN = """
SELECT station_id, upper(station_id) AS station_name, 'stream' AS station_type, 0 AS has_rain_gauge, t AS timestamp,
       CAST(t AS timestamp_ntz) AS ts, 'a.csv' AS source_file, 2L AS line_no, current_timestamp() AS loaded_at,
       '1' AS stage_ft, flow AS flow_cfs, CAST(NULL AS string) AS precipitation_in, '' AS h2o_temperature_c, 'ok' AS quality
FROM VALUES ('elm', '2024-01-01 00:00:00', '5'), ('elm', '2024-01-01 00:15:00', ''), ('elm', '2024-01-01 03:00:00', '7'),
            ('oak', '2024-01-01 00:00:00', '5') AS v(station_id, t, flow)
"""


def test_quality_report_counts_each_check_and_outlives_a_failing_one(spark, tmp_path):
    def broken(clean):
        raise ValueError("no such sensor")

    report = quality_report(spark.sql(CLEAN), str(tmp_path), {**STANDARD_CHECKS, "broken": broken})
    assert {r["check"]: (r["row_count"], r["error"]) for r in report.collect()} == {
        "station_inventory": (2, None), "duplicate_timestamps": (0, None), "completeness": (2, None), "detect_gaps": (1, None),
        "gap_scorecard": (1, None), "metric_blank_counts": (2, None), "broken": (None, "no such sensor"),
    }
    blanks = {r["station_id"]: r for r in read_versions(spark, str(tmp_path / "metric_blank_counts")).collect()}
    assert (blanks["elm"]["total_rows"], blanks["elm"]["blank_flow"], blanks["oak"]["blank_flow"]) == (3, 1, 0)
    gap = read_versions(spark, str(tmp_path / "detect_gaps")).first()
    assert (gap["station_id"], gap["gap_minutes"]) == ("elm", 165.0)


def test_quality_report_of_an_empty_table(spark, tmp_path):
    report = quality_report(spark.sql(CLEAN).limit(0), str(tmp_path), {"station_inventory": station_inventory})
    assert [tuple(r) for r in report.collect()] == [("station_inventory", 0, None)]


def test_header_audit(spark):
    # Made-up files: a header that lacks a comma, one without rows, one of no known layout.
    files = {
        "joined.csv": ["Timestamp,Precipitation (in.)Stage (ft)", "2024-01-01 00:00:00,0,1", "2024-01-01 00:15:00,0,1,2,3"],
        "header only.csv": ["Timestamp, Stage (ft)"],
        "other.csv": ["Time,Level", "2024-01-01 00:00:00,1"],
        "other.txt": ["Time,Level"],
    }
    lines = spark.createDataFrame([(f, i, t) for f, rows in files.items() for i, t in enumerate(rows, 1)], "source_file string, line_no long, line string")
    repairs = spark.sql("SELECT 1L AS repair_id, '(in.)Stage' AS bad_text, '(in.),Stage' AS fixed_text")
    layouts = [("both", 0, "Timestamp"), ("both", 1, "Precipitation (in.)"), ("both", 2, "Stage (ft)"), ("stage", 0, "Timestamp"), ("stage", 1, "Stage (ft)")]
    got = header_audit(lines, repairs, spark.createDataFrame(layouts, "layout_name string, position int, column_name string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "joined.csv": (2, 3, 3, 5, "both"), "header only.csv": (2, 2, None, None, "stage"), "other.csv": (2, 2, 2, 2, None),
    }


def _rows(spark, path):
    return sorted(tuple(r) for r in read_versions(spark, path).select("id", "part").collect())


def test_reading_stays_cheap_and_clean_up_keeps_what_is_in_use(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    write = lambda rows, **how: write_table(spark.createDataFrame(rows, "id long, part string").coalesce(1), path, ["part"], **how)
    write([(1, "a"), (2, "b"), (3, "c")])
    for i in range(10, 25):
        write([(i, "a")], update=True)
    expected = [(2, "b"), (3, "c"), (24, "a")]
    assert _rows(spark, path) == expected
    listed = []
    children = sinks._children
    monkeypatch.setattr(sinks, "_children", lambda spark, folder: listed.append(folder) or children(spark, folder))
    assert _rows(spark, path) == expected and len(listed) == 1
    # What the storage's clean-up may delete: never the first version's other partitions, though they are the oldest.
    replaced = replaced_folders(spark, path)
    assert os.path.join(path, "version=00000001", "part=a") in replaced and len(replaced) == 14
    for folder in replaced:
        shutil.rmtree(folder)
    assert _rows(spark, path) == expected and replaced_folders(spark, path) == []
    write([(9, "d")])
    assert _rows(spark, path) == [(9, "d")]
    assert len(replaced_folders(spark, path, keep=1)) == 3 and replaced_folders(spark, path, keep=10) == []


def test_an_update_without_rows_leaves_the_table(spark, tmp_path):
    path, none = str(tmp_path / "table"), spark.createDataFrame([], "id long, part string")
    assert write_table(none, path, ["part"], update=True) is None
    write_table(spark.createDataFrame([(1, "a")], none.schema), path, ["part"], update=True)
    write_table(none, path, ["part"], update=True)
    assert _rows(spark, path) == [(1, "a")]


def test_nothing_is_replaced_in_a_table_never_written(spark, tmp_path):
    assert replaced_folders(spark, str(tmp_path / "none")) == []


@pytest.mark.parametrize("text,blank", [("  ", True), (" \t", True), (" x", False), ("", True)])
def test_first_fields_of_unicode_white_space_are_blank(spark, text, blank):
    from gaugeqc.operators.ingest import decode_records

    lines = spark.createDataFrame([("a.csv", 2, text + ",1")], "source_file string, line_no long, line string")
    assert (decode_records(lines).count() == 0) == blank
