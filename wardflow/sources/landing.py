"""Exporting tables to a landing folder as CSV or JSON Lines, and reading them back.

Exports are written in parallel, one file per task. Asking for a single named file funnels the
rows through one task (``coalesce(1)``) and then moves that file into place; use it only for
extracts that one task can hold.

The options keep a round trip exact: text keeps its outer spaces, NULL is an empty field and an
empty string is a quoted ``""`` (Spark's default), dates are ``yyyy-MM-dd`` and timestamps keep
microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardflow.sources import fs

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "escape": '"',
}

# Reading: an unquoted empty field is NULL, while a quoted "" stays an empty string. Spark turns
# every field equal to ``nullValue`` into NULL, so reading uses a marker no real field holds
# and lets the parser map unquoted empty fields to it.
NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = dict(CSV_OPTIONS, nullValue=NULL_MARKER, emptyValue="")

JSON_OPTIONS = {
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _single_file(spark: SparkSession, df: DataFrame, folder: str, filename: str, fmt: str, options: dict) -> str:
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.format(fmt).options(**options).mode("errorifexists").save(staging)
    parts = [p for p, _ in fs.list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{filename}"
    fs.mkdirs(spark, folder)
    fs.rename(spark, parts[0], target)
    fs.delete(spark, staging)
    return target


def export_csv(df: DataFrame, folder: str, filename: str | None = None, header: bool = True) -> str:
    """Write ``df`` as CSV under ``folder`` (parallel part files, or one file named ``filename``)."""
    spark = df.sparkSession
    options = dict(CSV_OPTIONS, header=str(header).lower())
    if filename:
        return _single_file(spark, df, folder, filename, "csv", options)
    df.write.format("csv").options(**options).mode("errorifexists").save(folder)
    return folder


def export_json(df: DataFrame, folder: str, filename: str | None = None) -> str:
    """Write ``df`` as JSON Lines under ``folder`` (parallel part files, or one file named ``filename``)."""
    spark = df.sparkSession
    if filename:
        return _single_file(spark, df, folder, filename, "json", JSON_OPTIONS)
    df.write.format("json").options(**JSON_OPTIONS).mode("errorifexists").save(folder)
    return folder


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``export_csv`` with the given column types."""
    return spark.read.format("csv").options(**CSV_READ_OPTIONS).schema(schema).load(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines written by ``export_json`` with the given column types."""
    return spark.read.format("json").options(**JSON_OPTIONS).schema(schema).load(path)
