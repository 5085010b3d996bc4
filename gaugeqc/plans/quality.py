"""The standard data-quality checks over the clean readings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeqc.operators import gaps as G
from gaugeqc.operators import profile as P
from gaugeqc.operators.clean import passing_readings, typed_readings, validate_readings
from gaugeqc.plans.base import aliased_from, clean_from
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table
from gaugeqc.sources.tables import read_table


def clean_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table and return it."""
    return write_table(clean_from(spark, folder), join_path(scratch_path(spark, "clean"), "readings"))


def station_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.station_inventory(clean_from(spark, folder))


def duplicate_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_timestamps(aliased_from(spark, folder))


def station_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.station_bounds(clean_from(spark, folder))


def completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.completeness(clean_from(spark, folder))


def completeness_inclusive_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.completeness_inclusive(clean_from(spark, folder))


def reading_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.reading_intervals(clean_from(spark, folder).select("station_id", "ts")).select(
        "station_id", "ts", "prev_ts", "elapsed_seconds"
    )


def detect_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.detect_gaps(clean_from(spark, folder))


def gap_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_scorecard(clean_from(spark, folder))


def metric_blank_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.metric_blank_counts(clean_from(spark, folder))


def worst_completeness_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.worst_completeness_ranking(P.completeness(clean_from(spark, folder)))


def worst_gap_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.worst_gap_ranking(G.gap_scorecard(clean_from(spark, folder)))


def longest_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.longest_gaps(G.detect_gaps(clean_from(spark, folder)), k=15)


def classify_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.classify_gaps(clean_from(spark, folder))


def dedup_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    readings = read_table(spark, folder, "readings")
    return P.dedup_audit(readings, clean_from(spark, folder))


def gap_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_distribution(G.classified_gaps(clean_from(spark, folder)))


def interval_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.interval_histogram(G.reading_intervals(clean_from(spark, folder).select("station_id", "ts")))


def gap_scorecard_with_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder)
    comp = P.completeness(clean).select("station_id", "station_name", "pct_complete")
    return G.gap_scorecard(clean).join(comp, ["station_id", "station_name"], "left")


def station_gap_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.station_gap_classes(G.classified_gaps(clean_from(spark, folder)))


def gap_hour_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_hour_profile(G.classified_gaps(clean_from(spark, folder)))


def monthly_missing_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.monthly_missing_hours(G.gap_intervals(clean_from(spark, folder)))


def gap_length_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.gap_length_quantiles(G.gap_intervals(clean_from(spark, folder)))


def typed_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return typed_readings(clean_from(spark, folder))


def validate_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing readings to a quarantine table, which is returned, and the others to a table of their own."""
    readings, out = read_table(spark, folder, "readings"), scratch_path(spark, "validated")
    write_table(passing_readings(readings), join_path(out, "readings"))
    return write_table(validate_readings(readings), join_path(out, "quarantine"))


def quality_flag_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.quality_flag_counts(clean_from(spark, folder))


def station_type_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.station_type_conflicts(clean_from(spark, folder))


def station_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.station_directory(clean_from(spark, folder))
