"""Shared building blocks of the jobs: reading inputs and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeqc.operators.clean import aliased_readings, clean_readings
from gaugeqc.sources.tables import read_table


def clean_from(spark: SparkSession, folder: str) -> DataFrame:
    """clean_readings over the readings and alias_rules tables of a data folder."""
    return clean_readings(read_table(spark, folder, "readings"), read_table(spark, folder, "alias_rules"))


def aliased_from(spark: SparkSession, folder: str) -> DataFrame:
    """All landed rows with aliases merged and ts parsed (no deduplication)."""
    return aliased_readings(read_table(spark, folder, "readings"), read_table(spark, folder, "alias_rules"))
