"""Cleaning landed readings: station aliases, time parsing and keep-first deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeqc.config import CLEAN_COLUMNS, METRICS
from gaugeqc.functions import is_number_text, parse_reading_time, to_number


def rule_matches(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (station_id, rule) pair where the station id matches the rule's LIKE pattern.

    rules: rule_id, priority, pattern (SQL LIKE over station_id), canonical_id, canonical_name.

    LIKE cannot be an equi-join key, so instead of pairing every station with every
    rule, each rule is keyed by its literal prefix (the text before its first
    wildcard) and each station id by all its prefixes; the equi-join on prefix finds
    the candidates, and `like` confirms them. Both sides are per-station sized.
    """
    ids = stations.select("station_id").distinct()
    prefixes = ids.select(
        "station_id",
        F.explode(F.sequence(F.lit(0), F.length("station_id"))).alias("_n"),
    ).select("station_id", F.substring("station_id", 1, F.col("_n")).alias("_prefix"))
    keyed_rules = rules.select(
        "rule_id",
        "priority",
        "pattern",
        "canonical_id",
        "canonical_name",
        F.regexp_extract("pattern", r"^([^%_]*)", 1).alias("_prefix"),
    )
    return prefixes.join(keyed_rules, "_prefix").where(F.like(F.col("station_id"), F.col("pattern"))).drop("_prefix")


def alias_map(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Map each station_id matching an alias rule to the winning rule's identity.

    Of several matching rules the lowest priority, then the lowest rule_id wins.
    """
    best = rule_matches(stations, rules).groupBy("station_id").agg(
        F.min(F.struct("priority", "rule_id", "canonical_id", "canonical_name")).alias("_rule")
    )
    return best.select(
        "station_id",
        F.col("_rule.canonical_id").alias("_alias_id"),
        F.col("_rule.canonical_name").alias("_alias_name"),
    )


def merge_station_aliases(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Give rows of aliased stations their canonical station_id and station_name.

    station_type and has_rain_gauge are left as landed. The map has one row per station id that a rule
    renames, so it is broadcast: the readings stay where they are, instead of meeting by station,
    where all rows of a busy one land in a single task.
    """
    mapping = alias_map(readings, rules)
    joined = readings.join(F.broadcast(mapping), "station_id", "left")
    cols = [
        F.coalesce("_alias_id", "station_id").alias("station_id")
        if c == "station_id"
        else F.when(F.col("_alias_id").isNotNull(), F.col("_alias_name")).otherwise(F.col("station_name")).alias(
            "station_name"
        )
        if c == "station_name"
        else F.col(c)
        for c in readings.columns
    ]
    return joined.select(*cols)


def with_parsed_time(df: DataFrame) -> DataFrame:
    """Add ts, the parsed zone-less reading time (NULL for unreadable text)."""
    return df.withColumn("ts", parse_reading_time("timestamp"))


def dealt_out(df: DataFrame, *key: str) -> DataFrame:
    """The rows, with all those of a key in one task and the keys spread over the session's shuffle partitions.

    Spark would otherwise first sort all that a task has read, at full width, to drop the few repeats
    in it. The number of partitions is stated, as Spark then keeps them all instead of joining them
    into a few large ones, so a task sorts little.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def dedup_keep_first(df: DataFrame, *within: str) -> DataFrame:
    """Keep one whole row per (station_id, ts), or per (station_id, timestamp text) when ts is NULL.

    within names columns whose values are deduplicated apart.

    The row kept is the first loaded: lowest source_file (code-point order), then
    lowest line_no, then earliest loaded_at; rows still tied are identical copies.

    Rows are dealt out by key before anything is sorted. A key that landed very often makes its task
    sort longer, on disk if need be.
    """
    key = [*within, "station_id", "ts", "_text"]
    w = Window.partitionBy(*key).orderBy("source_file", "line_no", "loaded_at")
    dealt = dealt_out(df.withColumn("_text", F.when(F.col("ts").isNull(), F.col("timestamp"))), *key)
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_text")


def clean_readings(readings: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean table: aliases merged, ts parsed, one first-loaded row per station and time.

    keep names further columns of readings to copy.
    """
    wanted = [c for c in readings.columns if c in (*CLEAN_COLUMNS, *keep)]
    merged = merge_station_aliases(readings.select(*wanted), rules)
    deduped = dedup_keep_first(with_parsed_time(merged))
    return deduped.select(*CLEAN_COLUMNS, *keep)


def aliased_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """All landed rows with aliases merged and ts parsed, before deduplication."""
    wanted = [c for c in readings.columns if c in CLEAN_COLUMNS]
    return with_parsed_time(merge_station_aliases(readings.select(*wanted), rules))


def typed_readings(clean: DataFrame) -> DataFrame:
    """Clean rows with a readable time and numeric metric columns (NULL when unreadable)."""
    return clean.where(F.col("ts").isNotNull()).select(
        "station_id",
        "station_type",
        "ts",
        *[to_number(m).alias(m) for m in METRICS],
        "quality",
    )


def _failures() -> Column:
    bad_number = F.lit(False)
    for metric in METRICS:
        cell = F.col(metric)
        bad_number = bad_number | (cell.isNotNull() & (cell != "") & ~is_number_text(cell))
    reasons = F.array(
        F.when(parse_reading_time("timestamp").isNull(), F.lit("bad_timestamp")), F.when(bad_number, F.lit("bad_number"))
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def validate_readings(readings: DataFrame) -> DataFrame:
    """Landed rows failing validation, with the reasons in a fixed order.

    bad_timestamp: the time text does not parse. bad_number: a metric cell is
    neither NULL, nor empty, nor a plain decimal number (NaN and spaces are bad).
    """
    checked = readings.select("source_file", "line_no", "station_id", "timestamp", _failures().alias("reasons"))
    return checked.where(F.size("reasons") > 0)


def passing_readings(readings: DataFrame) -> DataFrame:
    """Landed rows without any failure, unchanged."""
    return readings.where(F.size(_failures()) == 0)
