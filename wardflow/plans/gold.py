"""Gold tier: department trends, daily revenue, patient summaries and patient metrics tables.

Joins between admissions and patients aggregate the admissions per patient *before* the join.
The placeholder patient (unidentified admissions) holds a large share of all rows; aggregating
first collapses it to one row with map-side combining, so the join stays balanced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import canonical_department, money_sum
from wardflow.plans.silver import VITALS_COLUMNS, clean_admissions, current_vitals, with_risk_level
from wardflow.schemas import DAILY_REVENUE_DDL, PATIENT_METRICS_DDL
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse


def department_metrics(silver: DataFrame) -> DataFrame:
    """Per department and calendar month: volume, mean stay, revenue, patients, running revenue
    and the previous month's admissions (previous *row*: months without admissions are skipped).

    Revenue is summed in cents (DECIMAL) and reported as a double, so it does not depend on
    row order; the running total is summed the same way.
    """
    monthly = (silver
               .groupBy("department", F.year("admission_date").alias("admission_year"),
                        F.month("admission_date").alias("admission_month"))
               .agg(F.count(F.lit(1)).alias("total_admissions"),
                    F.avg("length_of_stay").alias("avg_length_of_stay"),
                    money_sum("total_charges").alias("__revenue"),
                    F.count_distinct("patient_id").alias("unique_patients")))
    # At most one row per department and month reaches this window, so its groups stay small.
    w = Window.partitionBy("department").orderBy("admission_year", "admission_month")
    running = F.sum("__revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "department", "admission_year", "admission_month", "total_admissions",
        "avg_length_of_stay",
        F.col("__revenue").cast("double").alias("total_revenue"),
        "unique_patients",
        running.cast("double").alias("running_total_revenue"),
        F.lag("total_admissions").over(w).alias("prev_month_admissions"),
    )


def department_metrics_canonical(silver: DataFrame) -> DataFrame:
    """The monthly department metrics with raw spellings merged to their canonical department
    (spellings naming no department join the NULL department)."""
    return department_metrics(silver.withColumn("department", canonical_department("department")))


def round_half_up_mean(total: str, count: str, scale: int = 2):
    """Exact mean of integers rounded half-up (away from zero) to ``scale`` decimals, as a decimal."""
    factor = 10 ** scale
    # Integer arithmetic throughout: (|t| * 2f + n) div 2n is |t| / n in units of 1/f, rounded half-up.
    q = F.expr(f"(abs(cast({total} as long)) * {2 * factor} + cast({count} as long)) "
               f"div (cast({count} as long) * 2)")
    signed = F.when(F.col(total) < 0, -q).otherwise(q)
    return F.when(F.col(count) > 0, signed.cast("decimal(38,0)") / F.lit(factor)).cast(f"decimal(38,{scale})")


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Per admission day and department; the whole charge is booked on the admission day.

    Silver holds one row per admission id, so counting rows counts distinct admissions.
    """
    return (silver
            .groupBy(F.col("admission_date").alias("revenue_date"), "department")
            .agg(money_sum("total_charges").alias("total_revenue"),
                 F.count("admission_id").alias("total_admissions"),
                 F.sum("length_of_stay").alias("__stay_sum"),
                 F.count("length_of_stay").alias("__stay_n"),
                 F.count_distinct("patient_id").alias("unique_patients"))
            .select("revenue_date", "department", "total_revenue", "total_admissions",
                    round_half_up_mean("__stay_sum", "__stay_n").alias("avg_length_of_stay"),
                    "unique_patients", F.current_timestamp().alias("updated_at")))


def _admissions_per_patient(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("__n"),
                 money_sum("total_charges").alias("__charges"),
                 F.sum("length_of_stay").alias("__stay_sum"),
                 F.count("length_of_stay").alias("__stay_n"),
                 F.max("admission_date").alias("last_admission_date")))


def patient_summary(silver: DataFrame, vitals: DataFrame) -> DataFrame:
    """Per admitted patient and vitals record: visits, lifetime charges, mean stay, last admission.

    Every vitals row joins every admission of its patient, so a repeated vitals row multiplies the
    visit count and charges; identical (patient, name, age, band) rows form one output row.
    """
    people = (with_risk_level(vitals)
              .groupBy("patient_id", "patient_name", "age", "risk_level")
              .agg(F.count(F.lit(1)).alias("__copies")))
    per_patient = _admissions_per_patient(silver)
    return (people.join(per_patient, "patient_id", "inner")
            .select("patient_id", "patient_name", "age", "risk_level",
                    (F.col("__n") * F.col("__copies")).alias("total_admissions"),
                    (F.col("__charges") * F.col("__copies")).cast("double").alias("lifetime_charges"),
                    (F.col("__stay_sum") / F.col("__stay_n")).alias("avg_length_of_stay"),
                    "last_admission_date"))


def patient_summary_current(silver: DataFrame, vitals: DataFrame) -> DataFrame:
    """One row per admitted patient with a vitals record, using the patient's current record."""
    people = with_risk_level(current_vitals(vitals)).select("patient_id", "patient_name", "age", "risk_level")
    return (people.join(_admissions_per_patient(silver), "patient_id", "inner")
            .select("patient_id", "patient_name", "age", "risk_level",
                    F.col("__n").alias("total_admissions"),
                    F.col("__charges").alias("lifetime_charges"),
                    (F.col("__stay_sum") / F.col("__stay_n")).alias("avg_length_of_stay"),
                    "last_admission_date"))


def patient_metrics(silver: DataFrame) -> DataFrame:
    """Per patient: visits and revenue, with the patient id as text (the metrics tables' key)."""
    return (silver.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("total_visits"), money_sum("total_charges").alias("total_revenue"))
            .select(F.col("patient_id").cast("string").alias("patient_id"),
                    F.col("total_visits").cast("int").alias("total_visits"),
                    F.col("total_revenue").cast("decimal(18,2)").alias("total_revenue")))


# -- jobs ----------------------------------------------------------------------------------------

def _silver(spark: SparkSession, data_dir: str, as_of: str | None) -> DataFrame:
    return clean_admissions(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))


def department_metrics_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                           lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``silver.department_metrics`` (old version stays readable on failure) and return it."""
    lake = lakehouse or Lakehouse.for_run(spark, "department_metrics")
    df = department_metrics(_silver(spark, data_dir, as_of))
    return spark.table(lake.replace(df, "silver", "department_metrics"))


def department_metrics_canonical_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return department_metrics_canonical(_silver(spark, data_dir, as_of))


def daily_revenue_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                      lakehouse: Lakehouse | None = None) -> DataFrame:
    """Create or replace the typed ``gold.daily_revenue``; a value that overflows its type fails."""
    lake = lakehouse or Lakehouse.for_run(spark, "daily_revenue")
    df = daily_revenue(_silver(spark, data_dir, as_of))
    return spark.table(lake.insert_typed(df, "gold", "daily_revenue", DAILY_REVENUE_DDL))


def patient_summary_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                        lakehouse: Lakehouse | None = None) -> DataFrame:
    """Create or replace ``gold.patient_summary`` and return it."""
    lake = lakehouse or Lakehouse.for_run(spark, "patient_summary")
    vitals = read_raw(spark, data_dir, "vitals").select(*VITALS_COLUMNS)
    df = patient_summary(_silver(spark, data_dir, as_of), vitals)
    return spark.table(lake.replace(df, "gold", "patient_summary"))


def patient_summary_frame(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The patient summary as a DataFrame, without writing it."""
    vitals = read_raw(spark, data_dir, "vitals").select(*VITALS_COLUMNS)
    return patient_summary(_silver(spark, data_dir, as_of), vitals)


def patient_summary_current_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return patient_summary_current(_silver(spark, data_dir, as_of), read_raw(spark, data_dir, "vitals"))


def patient_metrics_tables_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                               external_location: str | None = None,
                               lakehouse: Lakehouse | None = None) -> DataFrame:
    """Fill ``patient_metrics_managed`` (managed) and ``patient_metrics_external`` (external, at
    ``external_location``) with the same rows, and return the external table read back."""
    # A managed table's files go when it is dropped, so each run gets databases of its own.
    lake = lakehouse or Lakehouse.for_run(spark, "patient_metrics", prefix=f"metrics_{uuid.uuid4().hex[:8]}_")
    location = external_location or f"{lake.root}/external/patient_metrics"
    df = patient_metrics(_silver(spark, data_dir, as_of))
    lake.create_managed(df, "gold", "patient_metrics_managed", ddl=PATIENT_METRICS_DDL)
    external = lake.create_external(df, "gold", "patient_metrics_external", location, ddl=PATIENT_METRICS_DDL)
    return spark.table(external)
