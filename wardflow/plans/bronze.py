"""Bronze tier: landed hospital files ingested incrementally into typed (or text) tables.

Each source is a landing folder plus its format, type hints and evolution policy:

* admissions  CSV with header; new columns are added (the feed gained ``admit_source`` mid-2024)
* vitals      JSON Lines; a new column stops the run (the patient record layout is fixed)
* billing     JSON Lines; dates arrive as text and are typed by hint
* procedures  CSV with header

``bronze_ingest`` returns a ``BronzeIngest`` whose ``run()`` is called once per delivery; each
call reads only files that landed since the previous call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.ingest import BronzeIngest, LandingSource
from wardflow.sources.tables import Lakehouse

# Column types the bronze tables promise where inference alone could pick a narrower type.
ADMISSIONS_HINTS = {"admission_id": "bigint", "patient_id": "bigint", "total_charges": "double"}
VITALS_HINTS = {"patient_id": "bigint", "age": "int", "heart_rate": "int"}
BILLING_HINTS = {"billing_id": "bigint", "patient_id": "bigint", "billing_date": "date",
                 "amount_billed": "double", "quantity": "int"}
PROCEDURES_HINTS = {"procedure_id": "bigint", "patient_id": "bigint", "cost": "double"}

BRONZE_ADMISSIONS_COLUMNS = ["admission_id", "patient_id", "department", "admission_date", "discharge_date",
                             "total_charges", "admit_source", "ingestion_time", "source_file"]
BRONZE_VITALS_COLUMNS = ["patient_id", "patient_name", "age", "chronic_conditions", "blood_pressure",
                         "heart_rate", "ingestion_time"]
BRONZE_BILLING_COLUMNS = ["billing_id", "patient_id", "department", "billing_date", "amount_billed",
                          "quantity", "ingestion_time"]
BRONZE_PROCEDURES_COLUMNS = ["procedure_id", "patient_id", "procedure_name", "department", "procedure_date",
                             "cost", "ingestion_time", "source_file"]


def admissions_source(folder: str) -> LandingSource:
    return LandingSource(folder, "csv", hints=ADMISSIONS_HINTS, evolve=True, add_file_name=True)


def vitals_source(folder: str) -> LandingSource:
    return LandingSource(folder, "json", hints=VITALS_HINTS, evolve=False)


def billing_source(folder: str) -> LandingSource:
    return LandingSource(folder, "json", hints=BILLING_HINTS, evolve=True)


def procedures_source(folder: str) -> LandingSource:
    return LandingSource(folder, "csv", hints=PROCEDURES_HINTS, evolve=True, add_file_name=True)


SOURCES = {
    "patient_admissions": admissions_source,
    "patient_vitals": vitals_source,
    "patient_billing": billing_source,
    "medical_procedures": procedures_source,
}


def bronze_ingest(spark: SparkSession, lake: Lakehouse, name: str, landing_folder: str) -> BronzeIngest:
    """The incremental ingestion of ``landing_folder`` into ``bronze.<name>``.

    The table's files, its checkpoint and its stored schema live under the lakehouse root, so
    a later run with the same lakehouse resumes where the previous one stopped.
    """
    source = SOURCES[name](landing_folder)
    table = lake.table_name("bronze", name)
    return BronzeIngest(spark, source, table, f"{lake.root}/tables/bronze/{name}",
                        f"{lake.root}/_state/bronze/{name}")


def read_bronze(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The bronze table with the given columns (missing ones read NULL), lineage columns left out."""
    df = spark.table(table)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])


def run_deliveries(ingest: BronzeIngest, deliver, deliveries: int) -> None:
    """Call ``deliver(i)`` to land delivery ``i``, then ingest it; finally rerun with nothing new."""
    for i in range(deliveries):
        deliver(i)
        ingest.run()
    ingest.run()
