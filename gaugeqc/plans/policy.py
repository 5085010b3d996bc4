"""The gap policy job and the gap-handling views it publishes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from gaugeqc.config import DEFAULT_POLICY, GapPolicy
from gaugeqc.operators import gaps as G
from gaugeqc.operators import handling as H
from gaugeqc.plans.base import clean_from
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table


def apply_gap_policy(clean: DataFrame, out_dir: str, policy: GapPolicy = DEFAULT_POLICY) -> DataFrame:
    """Classify gaps, fill short ones, exclude damaged days, publish daily rollups and outages.

    Writes gaps, interpolated, excluded_days, outage_log and daily_rollup under
    out_dir and returns the daily rollup read back. The clean input is stored
    once in the shared folder, so the five outputs read the columns they need instead of
    recomputing the deduplication for each.
    """
    clean = write_table(clean, join_path(scratch_path(clean.sparkSession, "clean"), "readings"))
    with ThreadPoolExecutor(max_workers=4) as pool:
        # Gaps and interpolation only share the stored input: run them side by side.
        gaps_job = pool.submit(lambda: write_table(G.classified_gaps(clean, policy), join_path(out_dir, "gaps")))
        filled_job = pool.submit(
            lambda: write_table(H.interpolate_short_gaps(clean, policy), join_path(out_dir, "interpolated"))
        )
        gaps = gaps_job.result()
        later = [
            pool.submit(lambda: write_table(gaps.select(*G.GAP_COLUMNS, "gap_class"), join_path(out_dir, "classified_gaps"))),
            pool.submit(lambda: write_table(H.outage_log(gaps), join_path(out_dir, "outage_log"))),
        ]
        excluded = write_table(H.excluded_days(gaps, policy), join_path(out_dir, "excluded_days"))
        filled = filled_job.result()
        for job in later:
            job.result()
    return write_table(H.daily_rollup(filled, excluded), join_path(out_dir, "daily_rollup"))


def apply_gap_policy_job(spark: SparkSession, folder: str) -> DataFrame:
    return apply_gap_policy(clean_from(spark, folder), scratch_path(spark, "gap-policy"))


def interpolate_short_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.interpolate_short_gaps(clean_from(spark, folder))


def regular_series_job(spark: SparkSession, folder: str) -> DataFrame:
    filled = H.interpolate_short_gaps(clean_from(spark, folder))
    return H.regular_series(write_table(filled, join_path(scratch_path(spark, "series"), "interpolated")))


def excluded_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.excluded_days(G.classified_gaps(clean_from(spark, folder)))


def daily_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.gap_policy_rollup(clean_from(spark, folder))


def gap_fill_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.gap_fill_audit(H.interpolate_short_gaps(clean_from(spark, folder)))


def outage_log_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.outage_log(G.classified_gaps(clean_from(spark, folder)))
