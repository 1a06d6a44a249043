"""Patients over time: the numbered timeline of all their events, and how soon they come back after going home."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import canonical_department
from wardflow.functions.clinical import folded
from wardflow.operators.dedup import latest_per_key
from wardflow.operators.sequence import Scan, keyed_scan
from wardflow.plans.silver import clean_admissions, clean_billing, clean_procedures
from wardflow.schemas import UNIDENTIFIED_PATIENT
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

FOLLOWED_DAYS = 90
ID_BLOCK = 1 << 16


def latest_dispositions(discharges: DataFrame) -> DataFrame:
    """Where each admission's patient went, by the latest-landed record."""
    return latest_per_key(discharges, ["admission_id"]).select("admission_id", "disposition")


def patient_timeline(silver: DataFrame, discharges: DataFrame, procedures: DataFrame, billing: DataFrame, as_of: str) -> DataFrame:
    """One row per admission, procedure, bill and discharge, numbered per patient by date.

    Events of one day are ordered as just listed, then by id. Numbers are carried over blocks of days and ids, so the
    placeholder patient's events are spread over many tasks.
    """

    def events(rows: DataFrame, rank: int, event_type: str, day: str, record: str, detail: Column, amount: Column) -> DataFrame:
        return rows.select("patient_id", F.col(day).alias("event_date"), F.lit(rank).alias("rank"), F.lit(event_type).alias("event_type"),
                           F.col(record).alias("record_id"), "department", detail.cast("string").alias("detail"),
                           amount.cast("double").alias("amount"))

    left = silver.where(F.col("discharge_date") <= F.lit(as_of).cast("date")).join(latest_dispositions(discharges), "admission_id", "left")
    none = F.lit(None)
    every = (events(silver, 0, "admission", "admission_date", "admission_id", F.col("admit_source"), F.col("total_charges"))
             .union(events(procedures, 1, "procedure", "procedure_date", "procedure_id", F.col("procedure_name"), F.col("cost")))
             .union(events(billing, 2, "bill", "billing_date", "billing_id", none, F.col("amount_billed")))
             .union(events(left, 3, "discharge", "discharge_date", "admission_id", F.col("disposition"), none)))
    numbered = keyed_scan(every, ["patient_id"], ["event_date", "rank", "record_id"],
                          [F.col("event_date"), F.col("rank"), F.floor(F.col("record_id") / ID_BLOCK)],
                          [Scan("sum_upto", "event_no", F.lit(1))])
    return numbered.select("patient_id", F.col("event_no").cast("long").alias("event_no"), "event_date", "event_type", "record_id",
                           "department", "detail", "amount")


def returns_after_discharge(silver: DataFrame, discharges: DataFrame, as_of: str) -> DataFrame:
    """Per stay that ended at home: ``department``, ``days`` followed, and whether the patient ``came_back`` on the last.

    A patient comes back with the first later admission on or after the day of discharge. Transfers, deaths and
    unidentified patients aren't followed.
    """
    known = silver.where(F.col("patient_id") != UNIDENTIFIED_PATIENT)
    day, own = F.col("admission_date"), F.col("admission_id")
    admitted = known.select("patient_id", day.alias("at"), own.alias("id"), F.lit(0).alias("leaves"), day.alias("admitted"),
                            F.lit(None).cast("string").alias("department"), F.lit(None).cast("date").alias("discharged"))
    home = (known.where(F.col("discharge_date") <= F.lit(as_of).cast("date")).join(latest_dispositions(discharges), "admission_id", "left")
            .where(~F.coalesce(folded("disposition").isin("transfer", "deceased"), F.lit(False))))
    # A discharge stands before all admissions of its day, but never before its own admission.
    overnight = F.col("discharge_date") > day
    leaving = home.select("patient_id", F.greatest("discharge_date", day), F.when(overnight, F.lit(-1 << 63)).otherwise(own), F.lit(1),
                          F.lit(None).cast("date"), canonical_department("department"), "discharge_date")
    after = Window.partitionBy("patient_id").orderBy(F.desc("at"), F.desc("id"), F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    back = admitted.union(leaving).withColumn("back", F.min("admitted").over(after)).where("leaves = 1")
    return back.select("department", F.datediff(F.coalesce("back", F.lit(as_of).cast("date")), "discharged").alias("days"),
                       F.col("back").isNotNull().alias("came_back"))


def readmission_curve(followed: DataFrame, last_day: int = FOLLOWED_DAYS) -> DataFrame:
    """Per department and day after discharge, the patients still followed, those back that day, and the share back by then.

    The share is a product-limit estimate, so stays that are too recent to be followed for long count as far as known.
    """
    # One row per department and day of leaving the count; everything after this is small.
    leaving = followed.groupBy("department", F.least("days", F.lit(last_day + 1)).alias("day")).agg(
        F.count(F.lit(1)).alias("left"), F.count_if(F.col("came_back") & (F.col("days") <= last_day)).alias("returned"))
    every_day = leaving.groupBy("department").agg(F.sum("left").alias("followed")).select(
        "department", "followed", F.explode(F.sequence(F.lit(0), F.lit(last_day))).alias("day"))
    same = leaving["department"].eqNullSafe(every_day["department"]) & (leaving["day"] == every_day["day"])
    daily = every_day.join(leaving, same, "left").select(
        every_day["department"], every_day["day"], "followed", F.coalesce("left", F.lit(0)).alias("left"),
        F.coalesce("returned", F.lit(0)).alias("returned"))
    so_far = Window.partitionBy("department").orderBy("day")
    at_risk = daily.withColumn("at_risk", F.col("followed") - F.sum("left").over(so_far) + F.col("left")).where("at_risk > 0")
    return at_risk.select("department", "day", "at_risk", "returned",
                          (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).alias("share_returned"))


def patient_timeline_job(spark: SparkSession, data_dir: str, as_of: str | None = None, lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``gold.patient_timeline`` and return it."""
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "patient_timeline")
    timeline = patient_timeline(
        clean_admissions(read_raw(spark, data_dir, "admissions"), as_of), read_raw(spark, data_dir, "discharges"),
        clean_procedures(read_raw(spark, data_dir, "procedures"), as_of), clean_billing(read_raw(spark, data_dir, "billing"), as_of), as_of)
    return spark.table(lake.replace(timeline, "gold", "patient_timeline"))


def readmission_curve_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Share of patients back in hospital by each day after going home, per department."""
    as_of = resolve_as_of(spark, as_of)
    silver = clean_admissions(read_raw(spark, data_dir, "admissions"), as_of)
    return readmission_curve(returns_after_discharge(silver, read_raw(spark, data_dir, "discharges"), as_of))
