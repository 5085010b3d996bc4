"""Monthly revisions of the daily rollup, applied in order, must give every month's full rollup."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from gaugeqc.operators.clean import clean_readings
from gaugeqc.operators.handling import gap_policy_rollup
from gaugeqc.operators.history import clean_readings_history, rollup_revisions
from tests.compare import norm
from tests.test_streaming import READINGS_SCHEMA, _rules


def _landed(spark):
    # Made-up readings of gauges with outages, late rows and values replaced later.
    draw = random.Random(5)
    rows = []
    for station in ("g", "h"):
        at = dt.datetime(2024, 1, 1)
        for line in range(2, 400):
            at += dt.timedelta(minutes=draw.choice([15] * 40 + [45, 110, 300, 2000, 3100]))
            month = draw.choice([1] * 12 + [2, 3, 5])
            row = [station, station, "stream", 0, str(at), "b.csv", dt.datetime(2024, month, 20), str(draw.randint(1, 9)), "", None, "", "ok", line]
            rows.append(row)
            if draw.random() < 0.03:
                rows.append([*row[:5], "a.csv", dt.datetime(2024, draw.choice([2, 4, 5]), 25), "11", *row[8:]])
    # Its next reading lands two months later and shows that the first day ended in an outage.
    times = [(dt.datetime(2024, 1, 1, hour), 1) for hour in range(0, 20, 2)] + [(dt.datetime(2024, 1, 9), 3)]
    rows += [["k", "k", "stream", 0, str(at), "b.csv", dt.datetime(2024, month, 20), "1", "", None, "", "ok", i] for i, (at, month) in enumerate(times)]
    return spark.createDataFrame([tuple(r) for r in rows], READINGS_SCHEMA)


def test_revisions_give_each_edition(spark):
    readings, rules = _landed(spark), _rules(spark)
    revisions = rollup_revisions(clean_readings_history(readings, rules).checkpoint()).collect()
    published, changes = {}, set()
    for month in range(1, 6):
        edition = gap_policy_rollup(clean_readings(readings.where(F.col("loaded_at") < dt.datetime(2024, month + 1, 1)), rules))
        expected = {(r["station_id"], r["day"]): [norm(v) for v in r[2:]] for r in edition.collect()}
        for r in revisions:
            if r["month"] == dt.date(2024, month, 1):
                key, values = (r["station_id"], r["day"]), [norm(v) for v in r[4:]]
                changes.add(r["change"])
                assert r["change"] == ("withdrawn" if key not in expected else "revised" if key in published else "new")
                assert published.get(key) != values
                if r["change"] == "withdrawn":
                    assert values == [None] * 9
                    del published[key]
                else:
                    published[key] = values
        assert published == expected, month
    assert changes == {"new", "revised", "withdrawn"}
