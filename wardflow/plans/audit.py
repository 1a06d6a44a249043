"""Access-audit reports over a table-access audit log.

The log may deliver an event twice; rows sharing an ``event_id`` are identical copies and are
counted once (``access_audit`` is the exception: it lists rows as delivered). One service
account makes a large share of all calls, so per-user ordered logic (sessions) runs on the
bucketed keyed scan and every count is a map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import approx_distinct, is_table_read, request_param, table_accessed, user_email
from wardflow.operators.dedup import any_per_key
from wardflow.operators.sequence import gap_sessions, minute_of
from wardflow.plans.data_quality import utc_date
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

SESSION_GAP_MINUTES = 30


def unique_events(log: DataFrame) -> DataFrame:
    """One row per event. Copies are identical, so reports filter first and their filters reach the scan."""
    return any_per_key(log, ["event_id"])


def access_audit(log: DataFrame, as_of: str, days: int = 7, k: int = 100) -> DataFrame:
    """The newest ``k`` table reads from ``as_of`` minus ``days`` onwards, with user and table.

    Ties on time are broken by user, table and action (NULLs first) so the cut is repeatable;
    ``orderBy().limit()`` runs as a top-k, not a full sort.
    """
    recent = log.filter(is_table_read() & (F.col("event_date") >= F.date_sub(F.lit(as_of).cast("date"), days)))
    rows = recent.select("event_time", user_email().alias("user_email"),
                         table_accessed().alias("table_accessed"), "action_name")
    return rows.orderBy(F.col("event_time").desc(), F.col("user_email").asc_nulls_first(),
                        F.col("table_accessed").asc_nulls_first(),
                        F.col("action_name").asc_nulls_first()).limit(k)


def audit_events_clean(log: DataFrame) -> DataFrame:
    """One row per event with the user, table, operation and workspace as plain columns."""
    return unique_events(log).select(
        "event_id", "event_time", "event_date", "service_name", "action_name",
        user_email().alias("user_email"), table_accessed().alias("table_accessed"),
        request_param("operation").alias("operation"), request_param("workspace_id").alias("workspace_id"),
        "response_status")


def audit_user_daily_activity(log: DataFrame) -> DataFrame:
    """Per user and day: events, table reads, distinct tables and denied requests."""
    return (unique_events(log)
            .groupBy(user_email().alias("user_email"), "event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_table_read(), 1)).alias("table_reads"),
                 F.count_distinct(table_accessed()).alias("distinct_tables"),
                 F.count(F.when(F.col("response_status") == 403, 1)).alias("denied")))


def audit_table_popularity(log: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Per table over the ``days`` up to ``as_of``: reads, distinct readers, first and last read."""
    end = F.lit(as_of).cast("date")
    recent = is_table_read() & (F.col("event_date") >= F.date_sub(end, days)) & (F.col("event_date") <= end)
    reads = (unique_events(log.filter(recent))
             .withColumn("table_accessed", table_accessed())
             .filter(F.col("table_accessed").isNotNull()))
    return (reads.groupBy("table_accessed")
            .agg(F.count(F.lit(1)).alias("reads"),
                 F.count_distinct(user_email()).alias("readers"),
                 F.min("event_time").alias("first_read"), F.max("event_time").alias("last_read")))


def audit_action_counts_daily(log: DataFrame) -> DataFrame:
    """Events, denials, not-found answers and distinct users per day, service and action."""
    return (unique_events(log)
            .groupBy("event_date", "service_name", "action_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("response_status") == 403, 1)).alias("denied"),
                 F.count(F.when(F.col("response_status") == 404, 1)).alias("not_found"),
                 F.count_distinct(user_email()).alias("users")))


def approx_audit_distinct_users(log: DataFrame) -> DataFrame:
    """Approximate distinct users (HLL sketch) per day and service; copies never add users."""
    return (log.groupBy("event_date", "service_name")
            .agg(approx_distinct(user_email()).alias("approx_users")))


def audit_denied_access(log: DataFrame) -> DataFrame:
    """Denied (403) attempts per user and table with first and last time and the actions tried."""
    denied = (unique_events(log.filter(F.col("response_status") == 403))
              .select(user_email().alias("user_email"), table_accessed().alias("table_accessed"),
                      "event_time", "action_name"))
    return (denied.groupBy("user_email", "table_accessed")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min("event_time").alias("first_attempt"), F.max("event_time").alias("last_attempt"),
                 F.array_sort(F.collect_set("action_name")).alias("actions"))
            .orderBy(F.col("last_attempt").desc(), "user_email", "table_accessed"))


def audit_user_table_first_last(log: DataFrame) -> DataFrame:
    """For each user and table read: first and last read, days with reads and number of reads."""
    reads = (unique_events(log.filter(is_table_read()))
             .select(user_email().alias("user_email"), table_accessed().alias("table_accessed"),
                     "event_time", "event_date")
             .filter(F.col("user_email").isNotNull() & F.col("table_accessed").isNotNull()))
    return (reads.groupBy("user_email", "table_accessed")
            .agg(F.min("event_time").alias("first_read"), F.max("event_time").alias("last_read"),
                 F.count_distinct("event_date").alias("read_days"), F.count(F.lit(1)).alias("reads")))


def audit_user_sessions(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's events grouped into sessions; more than ``gap_minutes`` of silence starts a new one.

    Sessions are numbered in one bucketed pass (minute buckets, see ``gap_sessions``), so a very
    busy account is spread over many tasks instead of one.
    """
    events = (unique_events(log)
              .select("event_id", "event_time", "action_name", user_email().alias("user_email"),
                      table_accessed().alias("table_accessed"))
              .filter(F.col("user_email").isNotNull()))
    numbered = gap_sessions(events, ["user_email"], ["event_time", "event_id"], minute_of("event_time"),
                            "event_time", F.expr(f"INTERVAL {gap_minutes} MINUTES"), name="__session")
    return (numbered.groupBy("user_email", "__session")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_table_read(), 1)).alias("table_reads"),
                 F.count_distinct("table_accessed").alias("distinct_tables"))
            .drop("__session"))


def audit_session_summary_daily(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per day of session start (UTC): sessions, active users, mean session length in seconds, mean
    events and table reads per session."""
    sessions = audit_user_sessions(log, gap_minutes)
    length = F.unix_micros("session_end") - F.unix_micros("session_start")
    return (sessions.groupBy(utc_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_email").alias("users"),
                 (F.avg(length) / F.lit(1_000_000)).alias("avg_session_seconds"),
                 F.avg("events").alias("avg_events"), F.avg("table_reads").alias("avg_table_reads")))


# -- jobs ----------------------------------------------------------------------------------------

def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "audit_events")


def access_audit_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                     days: int = 7, k: int = 100) -> DataFrame:
    return access_audit(_log(spark, data_dir), resolve_as_of(spark, as_of), days, k)


def audit_events_clean_job(spark: SparkSession, data_dir: str, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write the flattened log as ``silver.audit_events_clean`` partitioned by ``event_date``."""
    lake = lakehouse or Lakehouse.for_run(spark, "audit_events_clean")
    # Range partitioning on (day, event id) gives each task a contiguous run of days, so every
    # day is written by few tasks (few files), while a very busy day is split by event id
    # instead of landing on a single task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = audit_events_clean(_log(spark, data_dir)).repartitionByRange(parts, "event_date", "event_id")
    full = lake.replace(clean, "silver", "audit_events_clean", partition_by=["event_date"])
    return spark.table(full).select(
        "event_id", "event_time", "event_date", "service_name", "action_name", "user_email",
        "table_accessed", "operation", "workspace_id", "response_status")


def audit_user_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_user_daily_activity(_log(spark, data_dir))


def audit_table_popularity_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                               days: int = 30) -> DataFrame:
    return audit_table_popularity(_log(spark, data_dir), resolve_as_of(spark, as_of), days)


def audit_action_counts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_action_counts_daily(_log(spark, data_dir))


def approx_audit_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_audit_distinct_users(_log(spark, data_dir))


def audit_denied_access_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_denied_access(_log(spark, data_dir))


def audit_user_table_first_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_user_table_first_last(_log(spark, data_dir))


def audit_user_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_user_sessions(_log(spark, data_dir))


def audit_session_summary_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_session_summary_daily(_log(spark, data_dir))
