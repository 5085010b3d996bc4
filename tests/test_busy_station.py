"""Cleaning spreads the rows of one busy station over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gaugeqc.operators import clean
from gaugeqc.operators.clean import aliased_readings, clean_readings, merge_station_aliases
from gaugeqc.operators.diagnostics import conflicting_duplicates
from gaugeqc.operators.handling import regular_series
from gaugeqc.operators.history import clean_readings_history
from gaugeqc.operators.profile import station_inventory
from gaugeqc.streaming import merge
from tests.test_streaming import READINGS_SCHEMA, _rules


@pytest.fixture
def busy(spark):
    """Made-up readings of a single station, one a minute, in eight partitions."""
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    at = F.date_format(F.timestamp_seconds(F.lit(1704067200) + F.col("id") * 60), "yyyy-MM-dd HH:mm:ss")
    made = {"station_id": F.lit("g"), "station_name": F.lit("G"), "timestamp": at, "source_file": F.lit("a.csv"), "line_no": F.col("id")}
    columns = [f.split() for f in READINGS_SCHEMA.split(", ")]
    yield spark.range(0, 4000, 1, 8).select(*[made.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def _rows_by_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_merging_aliases_leaves_rows_where_they_are(spark, busy):
    assert _rows_by_task(merge_station_aliases(busy, _rules(spark))) == [500] * 8


def test_deduplication_deals_a_station_to_all_partitions(spark, busy):
    per_task = _rows_by_task(clean_readings(busy, _rules(spark)))
    assert sum(per_task) == 4000 and len(per_task) == int(spark.conf.get("spark.sql.shuffle.partitions"))



def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()



def test_regular_series_shuffles_few_times(spark, busy, tmp_path):
    metrics = [F.lit(1.0).alias(m) for m in ("stage_ft", "flow_cfs", "precipitation_in", "h2o_temperature_c")]
    rows = busy.select("station_id", F.col("timestamp").cast("timestamp_ntz").alias("ts"), *metrics, F.lit(False).alias("is_interpolated"))
    rows.write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    assert _plan(regular_series(rows)).count("Exchange hashpartitioning") <= 4
    # 4000 minutes from midnight touch the slots from 0:00 to 66:45, the nearest one to the last minute.
    assert regular_series(rows).count() == 268



def test_a_batch_is_deduplicated_once_before_it_is_merged(spark, busy, tmp_path, monkeypatch):
    calls, real = [], clean.dedup_keep_first
    for module in (clean, merge):
        monkeypatch.setattr(module, "dedup_keep_first", lambda *args: calls.append(1) or real(*args))
    merge.merge_batch(spark, str(tmp_path / "readings"), busy, _rules(spark))
    assert len(calls) == 1
    assert merge.read_clean_table(spark, str(tmp_path / "readings")).count() == 4000



def _all_partitions(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))



def test_history_deals_a_station_to_all_partitions(spark, busy):
    per_task = _rows_by_task(clean_readings_history(busy, _rules(spark)))
    assert sum(per_task) == 4000 and len(per_task) == _all_partitions(spark)



def test_conflicts_of_a_station_are_found_in_all_partitions(spark, busy):
    twice = busy.unionByName(busy.withColumn("source_file", F.lit("b.csv")).withColumn("stage_ft", F.lit("1.5")))
    per_task = _rows_by_task(conflicting_duplicates(aliased_readings(twice, _rules(spark))))
    assert sum(per_task) == 4000 and len(per_task) == _all_partitions(spark)



def test_inventory_counts_rows_without_sorting_them(spark, busy):
    first_step = [line for line in _plan(station_inventory(busy)).splitlines() if "Aggregate" in line or " Sort " in line][-1]
    assert "HashAggregate" in first_step
