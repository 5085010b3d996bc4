"""Incremental merge and the streaming jobs: same final tables as the batch jobs, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS
from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.gaps import detect_gaps
from gaugeqc.operators.ingest import ingest_exports
from gaugeqc.sources.sinks import read_versions
from gaugeqc.streaming.exports_stream import LINE_SCHEMA, start_export_stream
from gaugeqc.streaming.gap_monitor import process_readings_batch, read_gaps, start_gap_monitor
from gaugeqc.streaming.merge import apply_batches, compact_batches, read_batches, read_clean_table
from tests.test_ingest import EXPORTS, REPAIRS, RULES, export_lines_of

READINGS_SCHEMA = (
    "station_id string, station_name string, station_type string, has_rain_gauge int, timestamp string, "
    "source_file string, loaded_at timestamp, stage_ft string, flow_cfs string, precipitation_in string, "
    "h2o_temperature_c string, quality string, line_no bigint"
)


def _same(a, b, cols):
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def _rules(spark):
    return spark.createDataFrame(RULES, "rule_id bigint, priority int, pattern string, canonical_id string, canonical_name string")


def _readings(spark):
    # Made-up landed rows: one gauge loaded over four days, with a late row that fills
    # part of a gap, a re-landed copy, and a conflicting version from a second file.
    def row(ts, load_day, stage, file="a (Stream).csv", line=2):
        return ("g", "G", "stream", 0, ts, file, dt.datetime(2024, 1, load_day, 12), stage, "", None, "", "ok", line)

    rows = [
        row("2024-01-01 00:00:00", 1, "1.0", line=2),
        row("2024-01-01 00:15:00", 1, "1.1", line=3),
        row("2024-01-01 03:00:00", 2, "1.5", line=10),
        row("2024-01-01 01:30:00", 3, "1.2", line=7),
        row("2024-01-01 00:15:00", 4, "9.9", file="0 (Stream).csv", line=3),
        row("2024-01-01 00:00:00", 4, "1.0", line=2),
        row("not a time", 4, "1.0", line=11),
        row("2024-02-03 10:00:00", 4, "2.0", line=12),
    ]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_daily_batches_make_the_clean_table(spark, tmp_path):
    readings, rules = _readings(spark), _rules(spark)
    by_day = {day: readings.where(F.dayofmonth("loaded_at") == day) for day in (1, 2, 3, 4)}
    one_by_one, at_once = str(tmp_path / "days"), str(tmp_path / "history")
    landed = readings.limit(0)
    for batch in by_day.values():
        apply_batches(spark, one_by_one, batch, rules)
        landed = landed.unionByName(batch)
        assert _same(read_batches(spark, one_by_one), clean_readings(landed, rules), CLEAN_COLUMNS)
    apply_batches(spark, at_once, readings, rules)
    assert read_versions(spark, at_once).select("load_day").distinct().count() == 4
    # Compacting, and applying any batch again before or after it, change nothing.
    expected = clean_readings(readings, rules)
    for path in (one_by_one, at_once):
        apply_batches(spark, path, by_day[1], rules)
        compact_batches(spark, path)
        assert read_versions(spark, path).count() == expected.count()
        apply_batches(spark, path, by_day[4], rules)
        apply_batches(spark, path, by_day[1], rules)
        assert _same(read_batches(spark, path), expected, CLEAN_COLUMNS)


def _land(spark, df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))


def test_export_stream_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="export-stream-")
    source = os.path.join(base, "arrivals")
    lines = spark.createDataFrame(export_lines_of(EXPORTS), LINE_SCHEMA)
    repairs = spark.createDataFrame(REPAIRS, "repair_id bigint, bad_text string, fixed_text string")
    rules = _rules(spark)
    # Records first, headers last, one file's records split over two arrivals.
    _land(spark, lines.where("line_no > 1 AND line_no % 2 = 0"), source, 0)
    _land(spark, lines.where("line_no > 1 AND line_no % 2 = 1"), source, 1)
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(source)
    table, state, ckpt = (os.path.join(base, n) for n in ("readings", "state", "checkpoint"))
    start_export_stream(stream, repairs, rules, table, state, ckpt).awaitTermination()
    # Stopped; the headers arrive later and the job restarts from its checkpoint.
    _land(spark, lines.where("line_no = 1"), source, 2)
    start_export_stream(stream, repairs, rules, table, state, ckpt).awaitTermination()
    start_export_stream(stream, repairs, rules, table, state, ckpt).awaitTermination()
    landed = ingest_exports(lines, repairs).withColumn("loaded_at", F.current_timestamp())
    expected = clean_readings(landed, rules)
    cols = [c for c in CLEAN_COLUMNS if c != "loaded_at"]
    got = read_clean_table(spark, table)
    assert got.count() == 9
    assert _same(got, expected, cols)
    # Only lines of files without a header still wait.
    waiting = read_versions(spark, os.path.join(state, "orphans"), LINE_SCHEMA)
    assert waiting.join(lines.where("line_no = 1"), "source_file", "left_semi").count() == 0


def test_gap_monitor_revises_gaps_with_late_rows(spark):
    base = tempfile.mkdtemp(prefix="gap-monitor-")
    source = os.path.join(base, "arrivals")
    readings, rules = _readings(spark), _rules(spark)
    for day in (1, 2, 3, 4):
        _land(spark, readings.where(F.dayofmonth("loaded_at") == day), source, day)
    stream = spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(source)
    out = os.path.join(base, "out")
    start_gap_monitor(stream, rules, out, os.path.join(base, "ckpt")).awaitTermination()
    got = read_gaps(spark, os.path.join(out, "gaps"))
    expected = detect_gaps(clean_readings(readings, rules))
    assert _same(got, expected, got.columns)
    starts = sorted(r["gap_start"] for r in got.collect())
    assert starts == [dt.datetime(2024, 1, 1, 0, 15), dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 3, 0)]


def test_late_row_splits_a_gap_over_several_months(spark, tmp_path):
    rules = _rules(spark)
    row = lambda day, line: ("g", "G", "stream", 0, f"{day} 00:00:00", "a (Stream).csv", dt.datetime(2024, 6, line), "1", "", None, "", "ok", line)
    paths = [str(tmp_path / name) for name in ("readings", "edges", "gaps")]
    for rows in ([row("2024-01-05", 1), row("2024-05-05", 2)], [row("2024-03-05", 3)], [row("2024-03-06", 4)]):
        process_readings_batch(spark.createDataFrame(rows, READINGS_SCHEMA), rules, *paths)
    found = sorted((r["gap_start"].date().isoformat(), r["gap_end"].date().isoformat()) for r in read_gaps(spark, paths[2]).collect())
    assert found == [("2024-01-05", "2024-03-05"), ("2024-03-05", "2024-03-06"), ("2024-03-06", "2024-05-05")]
