"""Reading the landed record tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("admissions", "vitals", "billing", "procedures", "audit_events", "discharges")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``data_dir``; Parquet, so filters and column pruning reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
