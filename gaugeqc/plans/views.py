"""Station, calendar, series and diagnostic views over the readings of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeqc.operators import cadence
from gaugeqc.operators import calendar as C
from gaugeqc.operators import comparison
from gaugeqc.operators import diagnostics as D
from gaugeqc.operators import drift
from gaugeqc.operators import gaps as G
from gaugeqc.operators import history as Hs
from gaugeqc.operators import local_time as LT
from gaugeqc.operators import profile as P
from gaugeqc.operators import rating
from gaugeqc.operators import series as S
from gaugeqc.operators import trials
from gaugeqc.functions import hours_from_tenths
from gaugeqc.operators.clean import clean_readings, typed_readings
from gaugeqc.operators.joins import attach_totals
from gaugeqc.plans.base import aliased_from, clean_from
from gaugeqc.session import join_path, scratch_path
from gaugeqc.sources.sinks import write_table
from gaugeqc.sources.tables import read_table


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return typed_readings(clean_from(spark, folder))


def monthly_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.monthly_completeness(clean_from(spark, folder))


def daily_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.daily_coverage(clean_from(spark, folder))


def network_daily_availability_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.network_daily_availability(clean_from(spark, folder))


def simultaneous_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.simultaneous_outages(G.gap_intervals(clean_from(spark, folder)))


def stale_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.stale_stations(clean_from(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.late_arrivals(aliased_from(spark, folder))


def off_grid_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.off_grid_summary(clean_from(spark, folder))


def yearly_station_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder)
    return C.yearly_station_summary(clean, G.gap_intervals(clean))


def network_summary_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder)
    per_type = clean.groupBy("station_type").agg(
        F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("readings")
    )
    gaps = G.gap_intervals(clean, keep=["station_type"])
    per_gap_type = gaps.groupBy("station_type").agg(
        F.count(F.lit(1)).alias("num_gaps"),
        F.sum("_tenths").alias("_t"),
        F.count_if(F.col("elapsed_seconds") > 86400).alias("long_gaps"),
    )
    return per_type.join(per_gap_type, "station_type", "left").select(
        "station_type",
        "stations",
        "readings",
        F.coalesce("num_gaps", F.lit(0)).cast("long").alias("num_gaps"),
        F.coalesce(hours_from_tenths("_t"), F.lit(0.0)).alias("missing_hours"),
        F.coalesce("long_gaps", F.lit(0)).cast("long").alias("long_gaps"),
    )


def station_health_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder)
    keys = ["station_id", "station_name"]
    comp = P.completeness(clean).select(*keys, "pct_complete")
    gaps = G.classified_gaps(clean)
    score = G.score_gaps(gaps).select(*keys, "num_gaps", "total_missing_hours", "longest_gap_minutes")
    outages = (
        gaps.where(F.col("gap_class") == "long").groupBy(*keys).agg(F.count(F.lit(1)).alias("outage_count"))
    )
    blanks = P.metric_blank_counts(clean).select(
        *keys, (F.col("blank_stage") + F.col("blank_flow") + F.col("blank_precip") + F.col("blank_temp")).alias("blank_cells")
    )
    return (
        comp.join(score, keys, "left")
        .join(blanks, keys, "left")
        .join(outages, keys, "left")
        .select(
            *keys,
            "pct_complete",
            F.coalesce("num_gaps", F.lit(0)).cast("long").alias("num_gaps"),
            F.coalesce("total_missing_hours", F.lit(0.0)).alias("total_missing_hours"),
            "longest_gap_minutes",
            F.coalesce("blank_cells", F.lit(0)).cast("long").alias("blank_cells"),
            F.coalesce("outage_count", F.lit(0)).cast("long").alias("outage_count"),
        )
    )


def hourly_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.hourly_rollup(_typed(spark, folder))


def monthly_rainfall_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.monthly_rainfall(_typed(spark, folder))


def flatline_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.flatline_runs(_typed(spark, folder))


def stage_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_spikes(_typed(spark, folder))


def out_of_range_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.out_of_range_values(_typed(spark, folder))


def metric_first_last_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.metric_first_last(_typed(spark, folder))


def metric_blank_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.metric_blank_runs(clean_from(spark, folder))


def longest_clean_stretch_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.longest_clean_stretch(clean_from(spark, folder))


def rain_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.rain_events(_typed(spark, folder))


def stage_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.stage_percentiles(_typed(spark, folder))


def metric_effective_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_from(spark, folder)
    return S.metric_effective_completeness(clean, P.completeness(clean))


def sensor_capabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.sensor_capabilities(clean_from(spark, folder), read_table(spark, folder, "metric_expectations"))


def alias_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.alias_candidates(read_table(spark, folder, "readings"))


def alias_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.alias_groups(read_table(spark, folder, "readings"))


def alias_rules_proposal_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.alias_rules_proposal(read_table(spark, folder, "readings"), read_table(spark, folder, "alias_rules"))


def redundant_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.redundant_exports(aliased_from(spark, folder))


def conflicting_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.conflicting_duplicates(aliased_from(spark, folder))


def timestamp_format_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.timestamp_format_profile(read_table(spark, folder, "readings"))


def repeated_rows_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.repeated_rows_audit(read_table(spark, folder, "readings"))


def storm_stage_response_job(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    return S.storm_stage_response(S.rain_events(typed), typed)


def local_readings_to_utc_job(spark: SparkSession, folder: str) -> DataFrame:
    return LT.local_readings_to_utc(read_table(spark, folder, "local_readings"), read_table(spark, folder, "station_zones"))


def clean_readings_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history table and return it."""
    history = Hs.clean_readings_history(read_table(spark, folder, "readings"), read_table(spark, folder, "alias_rules"))
    return write_table(history, join_path(scratch_path(spark, "history"), "readings"))


def rollup_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return Hs.rollup_revisions(clean_readings_history_job(spark, folder))


def clock_change_artifacts_job(spark: SparkSession, folder: str) -> DataFrame:
    return LT.clock_change_artifacts(read_table(spark, folder, "local_readings"), read_table(spark, folder, "station_zones"))


def _readings_as_of(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readings, rules, and the readings landed by the midpoint of the table's load history."""
    readings = read_table(spark, folder, "readings")
    rules = read_table(spark, folder, "alias_rules")
    stamped = attach_totals(readings, Hs.midpoint_of_loads(readings))
    early = stamped.where(F.col("loaded_at") <= F.col("as_of")).drop("as_of")
    return readings, rules, early


def scorecard_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    _, rules, early = _readings_as_of(spark, folder)
    return G.gap_scorecard(clean_readings(early, rules))


def gaps_closed_by_late_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    readings, rules, early = _readings_as_of(spark, folder)
    return Hs.gaps_closed_between(early, readings, rules)


def renamed_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.renamed_stations(read_table(spark, folder, "readings"), scratch_path(spark, "points"))


def compare_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return comparison.compare_completeness(clean_from(spark, folder), scratch_path(spark, "service"))


def completeness_by_cadence_job(spark: SparkSession, folder: str) -> DataFrame:
    return cadence.completeness_by_cadence(clean_from(spark, folder))


def check_gap_filling_job(spark: SparkSession, folder: str) -> DataFrame:
    return trials.check_gap_filling(_typed(spark, folder))


def rating_curves_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating.rating_curves(_typed(spark, folder))


def drifting_sensors_job(spark: SparkSession, folder: str) -> DataFrame:
    return drift.drifting_sensors(_typed(spark, folder), scratch_path(spark, "drift"))
