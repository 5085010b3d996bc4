"""Skew-safe ordered operations over each station's readings.

A plain window `partitionBy(station).orderBy(ts)` puts a whole station in one task;
one hot gauge (or a gauge whose history is re-landed again and again) then becomes
the straggler of every job. These helpers partition the window by (station, day)
instead. After deduplication a station has at most 86,400 distinct second-resolution
times per day, so no window partition can grow past that bound however skewed the
input is. The only cross-partition information needed — the last row of the previous
non-empty day, or the latest flagged time so far — comes from a per-(station, day)
summary, which is small (one row per station-day) and is ordered per station with an
ordinary window before being joined back on the same (station, day) partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_day"


def _bucketed(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(F.col(order)))


def with_previous(
    df: DataFrame,
    key: str | Sequence[str] = "station_id",
    order: str = "ts",
    carry: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's `order` value (and `carry` columns) within each key, by `order`.

    Rows with NULL `order` are dropped. `order` must be unique within a key. Adds
    `{prefix}{order}` and `{prefix}{c}` for each carried column; all NULL for a key's first row.

    Within a (key, day) window every row but the day's first already has its
    predecessor. The first and last rows of each day (at most two per key and day)
    form a small edge table; ordered per key, the predecessor of a day's first row
    there is the last row of the previous non-empty day. The two parts are unioned,
    so the full table is never joined or shuffled a second time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = _bucketed(df.where(F.col(order).isNotNull()), order)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    inner = b.select(
        "*",
        F.lag(order).over(w).alias("_in_prev"),
        F.lead(order).over(w).isNull().alias("_is_last"),
        *[F.lag(c).over(w).alias(f"_in_prev_{c}") for c in carry],
    )
    out_cols = [F.col(c) for c in df.columns]
    within = inner.where(F.col("_in_prev").isNotNull()).select(
        *out_cols,
        F.col("_in_prev").alias(f"{prefix}{order}"),
        *[F.col(f"_in_prev_{c}").alias(f"{prefix}{c}") for c in carry],
    )
    edges = inner.where(F.col("_in_prev").isNull() | F.col("_is_last"))
    ew = Window.partitionBy(*keys).orderBy(order)
    firsts = (
        edges.select(
            "*",
            F.lag(order).over(ew).alias("_edge_prev"),
            *[F.lag(c).over(ew).alias(f"_edge_prev_{c}") for c in carry],
        )
        .where(F.col("_in_prev").isNull())
        .select(
            *out_cols,
            F.col("_edge_prev").alias(f"{prefix}{order}"),
            *[F.col(f"_edge_prev_{c}").alias(f"{prefix}{c}") for c in carry],
        )
    )
    return within.unionByName(firsts)


def latest_flagged(
    df: DataFrame,
    flag: str,
    key: str | Sequence[str] = "station_id",
    order: str = "ts",
    out: str = "run_start",
) -> DataFrame:
    """Add, for each row, the largest `order` value at or before it (same key) whose `flag` is true.

    This is the running 'start of the current run' of gaps-and-islands problems,
    computed with (key, day) windows plus a per-day carry, so hot keys stay split.
    Rows with NULL `order` are dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = _bucketed(df.where(F.col(order).isNotNull()), order)
    marked = F.when(F.col(flag), F.col(order))
    w = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumn("_in_start", F.max(marked).over(w))
    summary = inner.groupBy(*keys, BUCKET).agg(F.max("_in_start").alias("_day_start"))
    sw = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    boundary = summary.select(*keys, BUCKET, F.max("_day_start").over(sw).alias("_carried"))
    joined = inner.join(boundary, [*keys, BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_in_start"), F.col("_carried")).alias(out),
    )


def running_total(
    df: DataFrame,
    values: Sequence[str],
    key: str | Sequence[str] = "station_id",
    order: str = "ts",
    prefix: str = "cum_",
) -> DataFrame:
    """Add, per key, the running sum of each `values` column over rows at or before this one.

    Same (key, day) split as latest_flagged: a within-day running sum plus the total
    of all earlier days, taken from a per-(key, day) summary. Rows with NULL `order`
    are dropped; NULL values count as 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = _bucketed(df.where(F.col(order).isNotNull()), order)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.select("*", *[F.sum(F.coalesce(F.col(v), F.lit(0))).over(w).alias(f"_in_{v}") for v in values])
    summary = b.groupBy(*keys, BUCKET).agg(*[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(f"_day_{v}") for v in values])
    sw = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    boundary = summary.select(
        *keys, BUCKET, *[F.coalesce(F.sum(f"_day_{v}").over(sw), F.lit(0)).alias(f"_before_{v}") for v in values]
    )
    joined = inner.join(boundary, [*keys, BUCKET], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_in_{v}") + F.col(f"_before_{v}")).alias(f"{prefix}{v}") for v in values],
    )
