"""Proposed alias rules on hand-built station histories."""

from __future__ import annotations

from pyspark.sql import functions as F

from gaugeqc.operators import clean as C
from gaugeqc.operators import diagnostics as D

TIMES = ["2024-01-01 00:00:00", "2024-01-01 00:15:00", "2024-01-01 00:30:00"]
OTHER = ["2024-02-01 00:00:00", "2024-02-01 00:15:00"]

# Made-up station ids and names for the test.
HISTORIES = {
    ("mill_creek", "Mill Creek"): TIMES,
    ("mill_creek_2", "Mill Creek 2"): TIMES,
    ("mill_creek_2_old", "Mill Creek 2 Old"): TIMES,
    ("millxcreek_2", "Millx Creek 2"): OTHER,
    ("lone_gauge", "Lone Gauge"): TIMES[:2],
    ("fern_pond", "Fern Pond"): OTHER,
    ("fern_pond_b", "Fern Pond B"): OTHER + [" 2024-02-01 00:15:00 "],
}

SCHEMA = "station_id string, station_name string, timestamp string"
RULE_SCHEMA = "rule_id long, priority int, pattern string, canonical_id string, canonical_name string"


def _readings(spark):
    rows = [(sid, name, ts) for (sid, name), times in HISTORIES.items() for ts in times]
    return spark.createDataFrame(rows, SCHEMA)


def test_proposes_rules_for_unmapped_aliases(spark):
    readings = _readings(spark)
    rules = spark.createDataFrame([(7, 3, "fern_pond_b", "fern_pond", "Fern Pond")], RULE_SCHEMA)
    got = {r["alias_id"]: r.asDict() for r in D.alias_rules_proposal(readings, rules).collect()}
    assert set(got) == {"mill_creek_2", "mill_creek_2_old"}
    assert sorted(r["rule_id"] for r in got.values()) == [8, 9]
    assert {r["priority"] for r in got.values()} == {4}
    for r in got.values():
        assert (r["canonical_id"], r["canonical_name"], r["group_size"]) == ("mill_creek", "Mill Creek", 3)
        assert r["pattern"] == r["alias_id"]
    # 'mill_creek_2' also matches the unrelated 'millxcreek_2' through the '_' wildcard.
    assert got["mill_creek_2"]["matches_only_alias"] is False
    assert got["mill_creek_2_old"]["matches_only_alias"] is True


def test_exact_proposals_merge_the_group(spark):
    readings = _readings(spark)
    empty = spark.createDataFrame([], RULE_SCHEMA)
    proposal = D.alias_rules_proposal(readings, empty)
    approved = proposal.where("matches_only_alias").select(
        "rule_id", "priority", "pattern", "canonical_id", "canonical_name"
    )
    merged = C.merge_station_aliases(readings, approved)
    ids = {r["station_id"] for r in merged.select("station_id").distinct().collect()}
    assert "mill_creek_2_old" not in ids and "fern_pond_b" not in ids
    assert {"mill_creek", "mill_creek_2", "millxcreek_2", "lone_gauge", "fern_pond"} <= ids
    assert merged.where(F.col("station_id") == "mill_creek").count() == 6
