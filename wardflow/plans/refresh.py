"""One rerunnable refresh from landed files to gold.

Steps run strictly one after another, each awaited before the next:

1. ingest new admissions and vitals files into bronze (incremental, checkpointed);
2. rebuild silver admissions (latest-arrived row per admission id, then the patient and date
   rules) and silver vitals (risk band added);
3. rebuild the monthly department metrics;
4. rebuild the typed gold daily revenue and the gold patient summary.

Bronze batches are idempotent and every rebuilt table is swapped in only after it has been
written, so rerunning after a failure is safe, and a rerun with no new files leaves every
business column unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.plans import gold, silver
from wardflow.plans.bronze import bronze_ingest
from wardflow.schemas import DAILY_REVENUE_DDL
from wardflow.sources.tables import Lakehouse


def bronze_as_landed(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``landed_at`` (the file's arrival time) and ``source_file`` for silver."""
    out = bronze.withColumn("landed_at", F.col("_file_modified_at"))
    if "source_file" not in out.columns:
        out = out.withColumn("source_file", F.regexp_extract("_file_path", r"[^/]+$", 0))
    return out


def refresh_tiers(spark: SparkSession, lake: Lakehouse, admissions_landing: str, vitals_landing: str,
                  as_of: str) -> dict[str, str]:
    """Run the whole refresh once; returns the names of the tables it maintains."""
    admissions_ingest = bronze_ingest(spark, lake, "patient_admissions", admissions_landing)
    vitals_ingest = bronze_ingest(spark, lake, "patient_vitals", vitals_landing)
    admissions_ingest.run()
    vitals_ingest.run()

    bronze_adm = bronze_as_landed(spark.table(admissions_ingest.table))
    if "admit_source" not in bronze_adm.columns:
        bronze_adm = bronze_adm.withColumn("admit_source", F.lit(None).cast("string"))
    silver_adm = lake.replace(silver.silver_admissions(bronze_adm, as_of), "silver", "patient_admissions")
    bronze_vit = bronze_as_landed(spark.table(vitals_ingest.table))
    silver_vit = lake.replace(silver.with_risk_level(bronze_vit.select(*silver.VITALS_COLUMNS)),
                              "silver", "patient_vitals")

    admissions = spark.table(silver_adm)
    metrics = lake.replace(gold.department_metrics(admissions), "silver", "department_metrics")
    revenue = lake.insert_typed(gold.daily_revenue(admissions), "gold", "daily_revenue", DAILY_REVENUE_DDL)
    vitals = spark.table(silver_vit).select(*silver.VITALS_COLUMNS)
    summary = lake.replace(gold.patient_summary(admissions, vitals), "gold", "patient_summary")
    return {"bronze_admissions": admissions_ingest.table, "bronze_vitals": vitals_ingest.table,
            "silver_admissions": silver_adm, "silver_vitals": silver_vit, "department_metrics": metrics,
            "daily_revenue": revenue, "patient_summary": summary}
