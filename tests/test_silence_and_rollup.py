"""Silence alarms and the current daily rollup, batch by batch, against plain computations over all rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.handling import gap_policy_rollup
from gaugeqc.streaming import rollup, silence
from tests.compare import rows_of_spark
from tests.test_streaming import READINGS_SCHEMA, _rules

DAY = dt.timedelta(days=1)


def made_up(seed, stations=3, days=70):
    """Made-up hourly readings that land late, twice or not at all, with outages of stations and of telemetry."""
    rng, rows = random.Random(seed), []
    for s in range(stations):
        at, line, held = dt.datetime(2024, 1, 20) + rng.random() * 5 * DAY, 2, None
        while at < dt.datetime(2024, 1, 20) + days * DAY:
            at = at.replace(microsecond=0) + dt.timedelta(minutes=rng.choice([15, 15, 60, 60, 60, 90]))
            if rng.random() < 0.01:
                at += rng.choice([0.2, 1.1, 3, 40]) * DAY
            if rng.random() < 0.01:
                held = at + rng.choice([0.5, 2, 5]) * DAY
            landed = max(at + dt.timedelta(minutes=rng.choice([1, 30, 600])), held or at)
            text = "no time" if rng.random() < 0.01 else str(at)
            row = (f"g{s}", f"G{s}", "stream", 0, text, "a.csv", landed, str(rng.randint(1, 9)), "", None, "", "ok", line)
            rows += [row] * rng.choice([1, 1, 1, 2])
            line += 1
    return sorted(rows, key=lambda r: r[6])


def silences(rows):
    """Alarms by definition: walks over all instants at which a station's state can change."""
    out, end = [], max(r[6] for r in rows)
    for station in sorted({r[0] for r in rows}):
        own = [(r[6], dt.datetime.fromisoformat(r[4])) for r in rows if r[0] == station and r[4] != "no time"]
        own = [(landed, at) for landed, at in own if at <= landed]
        latest, silent, heard = None, None, False
        for landed, at in [*own, (end, None)]:
            if heard and silent is None and landed > latest + DAY:
                silent = latest
            if at is None:
                break
            latest = max(latest or at, at)
            if landed <= latest + DAY:
                if silent is not None:
                    out.append((station, silent, landed))
                silent, heard = None, True
        if silent is not None:
            out.append((station, silent, None))
    late = lambda s, last: any(r[0] == s and r[4] != "no time" and r[6] > last + DAY and last < dt.datetime.fromisoformat(r[4]) <= min(last + DAY, r[6]) for r in rows)
    return [(s, last, last + DAY, cleared, late(s, last)) for s, last, cleared in out]


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 4)])
def test_alarms_match_the_definition(spark, tmp_path, seed, batches):
    rows = made_up(seed)
    for i in range(batches):
        part = spark.createDataFrame(rows[i * len(rows) // batches : (i + 1) * len(rows) // batches], READINGS_SCHEMA)
        silence.process_readings_batch(part, _rules(spark), str(tmp_path))
        if i == 1:  # as after a stop
            silence.process_readings_batch(part, _rules(spark), str(tmp_path))
    expected = silences(rows)
    assert len(expected) > 3 and {e[4] for e in expected} == {True, False}
    assert sorted(map(tuple, silence.read_alarms(spark, str(tmp_path)).collect()), key=str) == sorted(expected, key=str)


def test_rows_meet_only_the_silences_of_their_day(spark):
    # Made-up station with a silence every second day and a row in each, landed a week late.
    start = dt.datetime(2024, 1, 1, 12)
    silences = spark.createDataFrame([("g", start + 2 * i * DAY, start + (2 * i + 1) * DAY) for i in range(300)], "station_id string, last timestamp, raised_at timestamp")
    rows = spark.createDataFrame([("g", start + (2 * i + 0.5) * DAY, start + (2 * i + 7) * DAY) for i in range(300)], "station_id string, read_at timestamp, loaded_at timestamp")
    found = silence.late_alarms(rows, silences)
    assert sorted(r["raised_at"] for r in found.collect()) == [start + (2 * i + 1) * DAY for i in range(300)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 1 and "(day#" in joins[0]


def test_rollup_equals_the_batch_rollup_after_every_batch(spark, tmp_path):
    rows = made_up(5, stations=2, days=100)
    random.Random(1).shuffle(rows)
    read = 0
    for size in (0.5, 0.8, 0.99, 1):
        part, read = rows[read : int(size * len(rows))], int(size * len(rows))
        rollup.process_readings_batch(spark.createDataFrame(part, READINGS_SCHEMA), _rules(spark), str(tmp_path))
        expected = gap_policy_rollup(clean_readings(spark.createDataFrame(rows[:read], READINGS_SCHEMA), _rules(spark)))
        got = rollup.read_rollup(spark, str(tmp_path))
        assert got.columns == expected.columns
        assert rows_of_spark(got) == rows_of_spark(expected)
    assert got.where(F.col("filled_readings") > 0).count() > 0
