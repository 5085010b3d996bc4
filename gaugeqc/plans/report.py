"""The standard quality report: six checks over the clean readings, each written as a table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gaugeqc.operators import gaps as G
from gaugeqc.operators import profile as P
from gaugeqc.plans.base import clean_from
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table

REPORT_SCHEMA = StructType(
    [StructField("check", StringType()), StructField("row_count", LongType()), StructField("error", StringType())]
)

# The six standard checks, in report order.
STANDARD_CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "station_inventory": P.station_inventory,
    "duplicate_timestamps": P.duplicate_timestamps,
    "completeness": P.completeness,
    "detect_gaps": G.detect_gaps,
    "gap_scorecard": G.gap_scorecard,
    "metric_blank_counts": P.metric_blank_counts,
}


def quality_report(clean: DataFrame, out_dir: str, checks: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Run each check over one stored copy of the clean table and write its full result.

    Returns one row per check: its row count, or its error message when it failed.
    A failing check does not stop the others.
    """
    spark = clean.sparkSession
    clean = write_table(clean, join_path(scratch_path(spark, "clean"), "readings"))
    selected = checks or STANDARD_CHECKS

    def run(name: str, check: Callable[[DataFrame], DataFrame]) -> tuple:
        try:
            written = write_table(check(clean), join_path(out_dir, name))
            return (name, written.count(), None)
        except Exception as exc:  # a failed check is reported, not raised
            return (name, None, str(exc))

    # The checks are independent Spark jobs over the same stored input; submitting
    # them from several threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(selected)) as pool:
        rows = list(pool.map(lambda item: run(*item), selected.items()))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(clean_from(spark, folder), scratch_path(spark, "quality-report"))
