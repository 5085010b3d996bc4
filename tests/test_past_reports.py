"""Reports as of a past instant and approximate quantiles, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from gaugeqc.operators.gaps import gap_length_quantiles
from gaugeqc.operators.history import gaps_closed_by_late_rows, scorecard_as_of
from gaugeqc.operators.series import stage_percentiles
from tests.test_streaming import _readings, _rules


def test_scorecard_as_of_a_past_day(spark):
    # Until the second day only 00:00, 00:15 and 03:00 had landed: one gap of 165 minutes.
    (early,) = scorecard_as_of(_readings(spark), _rules(spark), dt.datetime(2024, 1, 2, 12)).collect()
    assert (early["station_id"], early["num_gaps"], early["total_missing_minutes"], early["longest_gap_minutes"]) == ("g", 1, 165.0, 165.0)
    (later,) = scorecard_as_of(_readings(spark), _rules(spark), dt.datetime(2024, 1, 3, 12)).collect()
    assert (later["num_gaps"], later["total_missing_minutes"], later["longest_gap_minutes"]) == (2, 165.0, 90.0)
    assert scorecard_as_of(_readings(spark), _rules(spark), dt.datetime(2023, 1, 1)).count() == 0


def test_gaps_that_late_rows_shorten(spark):
    (closed,) = gaps_closed_by_late_rows(_readings(spark), _rules(spark), dt.datetime(2024, 1, 2, 12)).collect()
    assert (str(closed["gap_start"]), str(closed["gap_end"])) == ("2024-01-01 00:15:00", "2024-01-01 03:00:00")
    # 01:30 came late and leaves gaps of 75 and 90 minutes.
    assert (closed["late_rows"], closed["remaining_gap_minutes"]) == (1, 165.0)
    assert gaps_closed_by_late_rows(_readings(spark), _rules(spark), dt.datetime(2024, 1, 3, 12)).count() == 0


def test_quantiles(spark):
    gaps = spark.range(1, 101).selectExpr("'elm' AS station_id", "CAST(id AS double) AS gap_minutes")
    assert [tuple(r) for r in gap_length_quantiles(gaps).collect()] == [("elm", 100, 50.0, 90.0, 99.0)]
    assert gap_length_quantiles(gaps.limit(0)).count() == 0
    stages = spark.range(1, 101).selectExpr(
        "'elm' AS station_id", "timestamp_ntz'2024-02-01' + make_interval(0, 0, 0, 0, id) AS ts", "IF(id = 100, NULL, CAST(id AS double)) AS stage_ft"
    )
    assert [tuple(r) for r in stage_percentiles(stages).collect()] == [("elm", dt.date(2024, 2, 1), 99, 5.0, 50.0, 95.0)]
