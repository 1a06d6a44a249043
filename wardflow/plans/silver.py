"""Silver tier: cleaned admissions, vitals with risk bands, billing and procedures.

The admissions rule everything downstream shares: keep **one version per admission id first**
(the latest delivery), **then** drop it if it has no patient or no admission date, or is dated
after the reporting date. Filtering first would let an older valid version survive a later
invalid correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import length_of_stay, risk_level
from wardflow.operators.dedup import any_per_key, latest_per_key
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

ADMISSION_COLUMNS = ["admission_id", "patient_id", "department", "admission_date", "discharge_date",
                     "total_charges", "admit_source", "source_file", "landed_at"]
VITALS_COLUMNS = ["patient_id", "patient_name", "age", "chronic_conditions", "blood_pressure",
                  "heart_rate", "source_file", "landed_at"]


def admission_rules(as_of: str) -> dict:
    """The two named admission quality rules."""
    return {
        "valid_patient_id": F.col("patient_id").isNotNull(),
        "valid_dates": F.col("admission_date").isNotNull() & (F.col("admission_date") <= F.lit(as_of).cast("date")),
    }


def clean_admissions(admissions: DataFrame, as_of: str) -> DataFrame:
    """Latest version per admission id, kept when it passes both rules, with ``length_of_stay``."""
    latest = latest_per_key(admissions.select(*ADMISSION_COLUMNS), ["admission_id"])
    kept = latest.filter(F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()
                         & (F.col("admission_date") <= F.lit(as_of).cast("date")))
    return kept.withColumn("length_of_stay", length_of_stay())


def silver_admissions(admissions: DataFrame, as_of: str) -> DataFrame:
    """Silver admissions with stay, calendar year and month, and the processing time."""
    return (clean_admissions(admissions, as_of)
            .withColumns({
                "admission_year": F.year("admission_date"),
                "admission_month": F.month("admission_date"),
                "processed_time": F.current_timestamp(),
            }))


def current_vitals(vitals: DataFrame) -> DataFrame:
    """Per patient, the record from the latest-landed file (ties: greatest file name)."""
    return latest_per_key(vitals, ["patient_id"])


def with_risk_level(vitals: DataFrame) -> DataFrame:
    return vitals.withColumn("risk_level", risk_level())


def clean_billing(billing: DataFrame, as_of: str) -> DataFrame:
    """One row per billing id (copies are identical), with patient and a billing date up to ``as_of``."""
    return (any_per_key(billing, ["billing_id"])
            .filter(F.col("patient_id").isNotNull() & F.col("billing_date").isNotNull()
                    & (F.col("billing_date") <= F.lit(as_of).cast("date"))))


def clean_procedures(procedures: DataFrame, as_of: str) -> DataFrame:
    """One row per procedure id, with patient and a procedure date up to ``as_of``."""
    return (any_per_key(procedures, ["procedure_id"])
            .filter(F.col("patient_id").isNotNull() & F.col("procedure_date").isNotNull()
                    & (F.col("procedure_date") <= F.lit(as_of).cast("date"))))


# -- jobs: read the raw tables of a folder, write the silver tables, return them read back --------

def silver_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``silver.patient_admissions`` (schema changes allowed) and return it."""
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "silver_admissions")
    df = silver_admissions(read_raw(spark, data_dir, "admissions"), as_of)
    return spark.table(lake.replace(df, "silver", "patient_admissions", allow_schema_change=True))


def silver_vitals_job(spark: SparkSession, data_dir: str,
                      lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``silver.patient_vitals`` (refusing a schema change) and return it.

    Every vitals row is kept, repeats included; only ``risk_level`` is added.
    """
    lake = lakehouse or Lakehouse.for_run(spark, "silver_vitals")
    df = with_risk_level(read_raw(spark, data_dir, "vitals").select(*VITALS_COLUMNS))
    return spark.table(lake.replace(df, "silver", "patient_vitals", allow_schema_change=False))


def silver_billing_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       lakehouse: Lakehouse | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "silver_billing")
    df = clean_billing(read_raw(spark, data_dir, "billing"), as_of)
    return spark.table(lake.replace(df, "silver", "patient_billing"))


def silver_procedures_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                          lakehouse: Lakehouse | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "silver_procedures")
    df = clean_procedures(read_raw(spark, data_dir, "procedures"), as_of)
    return spark.table(lake.replace(df, "silver", "medical_procedures"))


def dedup_vitals_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vitals: one row per patient from its latest-landed file, values unchanged."""
    return current_vitals(read_raw(spark, data_dir, "vitals").select(*VITALS_COLUMNS))
