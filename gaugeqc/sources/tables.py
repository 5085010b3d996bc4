"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeqc.session import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Column pruning and filters reach the scan."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))
