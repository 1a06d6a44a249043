"""Data-quality reports on landed admissions: rule counts, quarantine, per-file problems, spelling
variants, late arrivals, the change log of re-sent admissions and how they restate monthly revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import canonical_department, month_start
from wardflow.functions.money import money
from wardflow.operators.dedup import earliest_per_key
from wardflow.operators.quality import failed_rules, passes_all, rule_counts
from wardflow.operators.sequence import Scan, keyed_scan
from wardflow.plans.silver import ADMISSION_COLUMNS, admission_rules
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

# Columns of an admission that a re-sent version may correct, in ascending name order.
TRACKED_COLUMNS = ["admission_date", "admit_source", "department", "discharge_date", "patient_id",
                   "total_charges"]

LATE_AFTER_DAYS = 30


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def first_arrivals(admissions: DataFrame) -> DataFrame:
    """Per admission id, its row from the earliest-landed file (ties: smallest file name)."""
    return earliest_per_key(admissions.select(*ADMISSION_COLUMNS), ["admission_id"])


def quality_rule_counts(admissions: DataFrame, as_of: str) -> DataFrame:
    """Checked, failed and passed first-arrival admissions per rule and for ``all_rules``."""
    return rule_counts(first_arrivals(admissions), admission_rules(as_of))


def quarantine_split(admissions: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``failed_rules``) of the first-arrival admissions."""
    rules = admission_rules(as_of)
    judged = first_arrivals(admissions)
    failing = (judged.withColumn("failed_rules", failed_rules(rules))
               .filter(F.size("failed_rules") > 0))
    passing = judged.filter(passes_all(rules))
    return passing, failing


def department_text_variants(admissions: DataFrame) -> DataFrame:
    """Every stored department spelling, its canonical department and its row count."""
    return (admissions.filter(F.col("department").isNotNull())
            .groupBy(F.col("department").alias("raw_department"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_department", canonical_department("raw_department").alias("canonical_department"),
                    "rows"))


def late_arrivals_monthly(admissions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month (UTC): rows landed, rows landed late, rows landed ahead, rows without date."""
    landed = utc_date("landed_at")
    return (admissions
            .groupBy(month_start(landed).alias("landed_month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("admission_date") < F.date_sub(landed, late_after_days), 1)).alias("late"),
                 F.count(F.when(F.col("admission_date") > landed, 1)).alias("ahead"),
                 F.count(F.when(F.col("admission_date").isNull(), 1)).alias("no_date")))


def file_quality_report(admissions: DataFrame, as_of: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landed file: rows, distinct and repeated admissions, and counts of each problem.

    ``resent`` counts the file's admission ids that some earlier-landed file already carried.
    """
    landed = utc_date("landed_at")
    as_of_date = F.lit(as_of).cast("date")
    per_file = (admissions.groupBy("source_file")
                .agg(F.max("landed_at").alias("landed_at"),
                     F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("admission_id").alias("distinct_admissions"),
                     F.count(F.when(F.col("patient_id").isNull(), 1)).alias("null_patient"),
                     F.count(F.when(F.col("admission_date").isNull() | (F.col("admission_date") > as_of_date), 1))
                     .alias("null_or_future_date"),
                     F.count(F.when(F.col("discharge_date") < F.col("admission_date"), 1)).alias("negative_stay"),
                     F.count(F.when(F.col("admission_date") < F.date_sub(landed, late_after_days), 1))
                     .alias("late_rows")))
    pairs = admissions.select("admission_id", "source_file", "landed_at").distinct()
    first_seen = admissions.groupBy("admission_id").agg(F.min("landed_at").alias("__first_landed"))
    resent = (pairs.join(first_seen, "admission_id")
              .groupBy("source_file")
              .agg(F.count(F.when(F.col("__first_landed") < F.col("landed_at"), 1)).alias("resent")))
    return (per_file.join(resent, "source_file", "left")
            .select("source_file", "landed_at", "rows", "distinct_admissions",
                    (F.col("rows") - F.col("distinct_admissions")).alias("repeated_rows"),
                    "null_patient", "null_or_future_date", "negative_stay", "late_rows",
                    F.coalesce("resent", F.lit(0)).cast("long").alias("resent")))


def admission_change_log(admissions: DataFrame) -> DataFrame:
    """For each re-sent version of an admission, the tracked columns it changed.

    A version is an admission's row in one file. Versions are ordered by (landed_at,
    source_file); the comparison is NULL-safe (NULL equals NULL, NULL differs from a value).
    """
    versions = admissions.select(*ADMISSION_COLUMNS).dropDuplicates(["admission_id", "source_file"])
    scans = [Scan("prev", f"__prev_{c}", F.col(c)) for c in TRACKED_COLUMNS]
    scans.append(Scan("sum_upto", "__version", F.lit(1)))
    scanned = keyed_scan(versions, ["admission_id"], ["landed_at", "source_file"],
                         [utc_date("landed_at")], scans)
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in TRACKED_COLUMNS
    ]), lambda x: x.isNotNull())
    return (scanned.filter(F.col("__version") >= 2)
            .select("admission_id", "source_file", "landed_at",
                    F.col("__version").cast("int").alias("version"),
                    changed.alias("changed_columns")))


def revenue_restatements(admissions: DataFrame) -> DataFrame:
    """Admissions and revenue of each admission month as known at the end of that and every later month.

    A version of an admission counts from the month it landed in until the month its next version lands. Both
    events are summed per month first, so the running totals go over a few rows per admission month. Months
    without an admission are left out; revenue is NULL where no charges are known.
    """
    landed = F.trunc(utc_date("landed_at"), "month")
    arrival = Window.partitionBy("admission_id").orderBy("landed_at", "source_file")
    versions = (admissions.select("admission_id", "patient_id", "admission_date", "total_charges", "landed_at",
                                  "source_file", landed.alias("since"))
                .withColumn("until", F.lead("since").over(arrival))
                .filter(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull())
                .withColumn("admission_month", F.trunc("admission_date", "month")))
    events = F.array(*[F.struct(F.greatest(month, "admission_month").alias("known_month"), F.lit(sign).alias("sign"))
                       for month, sign in (("since", 1), ("until", -1))])
    changes = (versions.filter(~F.col("until").eqNullSafe(F.col("since")))
               .withColumn("ends", F.col("until").isNotNull())
               .select("admission_month", "total_charges", "ends", F.inline(events))
               .filter(F.col("ends") | (F.col("sign") == 1))
               .groupBy("admission_month", "known_month")
               .agg(F.sum("sign").alias("admissions"), F.sum(money("total_charges") * F.col("sign")).alias("revenue"),
                    F.sum(F.when(F.col("total_charges").isNotNull(), F.col("sign"))).alias("charged")))
    newest = admissions.agg(F.trunc(utc_date(F.max("landed_at")), "month")).scalar()
    months = (changes.select("admission_month").distinct().withColumn("newest", newest)
              .filter("admission_month <= newest")
              .select("admission_month", F.explode(F.sequence(
                  "admission_month", "newest", F.expr("INTERVAL 1 MONTH"))).alias("known_month")))
    so_far = Window.partitionBy("admission_month").orderBy("known_month")
    totals = months.join(changes, ["admission_month", "known_month"], "left").select(
        "admission_month", "known_month", *[F.sum(c).over(so_far).alias(c) for c in ("admissions", "revenue", "charged")])
    return totals.filter("admissions > 0").select(
        "admission_month", "known_month", "admissions",
        F.when(F.col("charged") > 0, F.col("revenue")).cast("decimal(18,2)").alias("revenue"))


# -- jobs ----------------------------------------------------------------------------------------

def quality_rule_counts_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return quality_rule_counts(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))


def admissions_quarantine_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                              lakehouse: Lakehouse | None = None) -> DataFrame:
    """Write failing first-arrival admissions to ``silver.admissions_quarantine`` and passing ones
    to ``silver.admissions_checked``; return the quarantine table."""
    lake = lakehouse or Lakehouse.for_run(spark, "admissions_quarantine")
    passing, failing = quarantine_split(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))
    lake.replace(passing, "silver", "admissions_checked")
    return spark.table(lake.replace(failing, "silver", "admissions_quarantine"))


def department_text_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_text_variants(read_raw(spark, data_dir, "admissions"))


def late_arrivals_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_monthly(read_raw(spark, data_dir, "admissions"))


def file_quality_report_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return file_quality_report(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))


def admission_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission_change_log(read_raw(spark, data_dir, "admissions"))


def revenue_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatements(read_raw(spark, data_dir, "admissions"))
