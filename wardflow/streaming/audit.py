"""Streaming table-read counts per table and hour over an audit log read as a stream.

Events are deduplicated by ``event_id`` across batches and restarts (state store), then
aggregated per (table, hour, reader). Each micro-batch writes only the counts it changed, so an
event that arrives late revises its hour. A view over them counts reads and exact distinct readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions import is_table_read, table_accessed, user_email
from wardflow.sources.tables import Lakehouse
from wardflow.streaming.admissions import run_aggregate


def reads_per_reader_hour(events: DataFrame) -> DataFrame:
    return (events.filter(is_table_read())
            .dropDuplicates(["event_id"])
            .groupBy(table_accessed().alias("table_accessed"),
                     F.date_trunc("hour", "event_time").alias("hour_start"),
                     user_email().alias("user_email"))
            .agg(F.count(F.lit(1)).alias("reads")))


def run_audit_access_counts(spark: SparkSession, lake: Lakehouse, log_folder: str, schema: T.StructType,
                            name: str = "audit_access_counts", files_per_batch: int = 1) -> str:
    """Drain new log files (Parquet) and return the view of reads and distinct readers per table and hour."""
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
              .option("maxFileAge", "36500d").parquet(log_folder))
    readers = run_aggregate(lake, reads_per_reader_hour(events), f"{name}_by_reader", ["table_accessed", "hour_start", "user_email"])
    view = lake.table_name("gold", name)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT table_accessed, hour_start, sum(reads) AS reads, "
              f"count(user_email) AS readers FROM {readers} GROUP BY table_accessed, hour_start")
    return view
