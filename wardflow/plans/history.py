"""Incremental merges: latest-version silver admissions and the validity-dated vitals history.

A merge writes the delivery's rows only. Versions are told apart when the table is read, and written together now and
then (see ``wardflow.sources.changes``). Merges are idempotent: applying a delivery twice gives the same table, so a
stopped run is resumed by applying its delivery again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import length_of_stay
from wardflow.operators.dedup import latest_per_key
from wardflow.operators.quality import passes_all
from wardflow.operators.sequence import Scan, keyed_scan
from wardflow.plans.data_quality import utc_date
from wardflow.plans.silver import ADMISSION_COLUMNS, VITALS_COLUMNS, admission_rules
from wardflow.settings import resolve_as_of
from wardflow.sources.changes import ChangeTable
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

VITALS_DATA = ["patient_id", "patient_name", "age", "chronic_conditions", "blood_pressure", "heart_rate"]


class AdmissionsUpsert:
    """Silver admissions kept current by merging deliveries: per admission id the row from the
    latest-landed file (ties: greatest file name) wins; if that row fails the patient or date
    rule the admission is absent, so a later invalid version removes an earlier valid one.
    """

    def __init__(self, lake: Lakehouse, as_of: str, name: str = "patient_admissions_merged", **options):
        self.table = ChangeTable(lake, "silver", name, ["admission_id"], latest_by=["landed_at", "source_file"], **options)
        self.as_of = as_of

    def merge(self, delivery: DataFrame) -> None:
        """Write the delivery's own latest versions; the table's other rows are neither read nor written."""
        self.table.write(latest_per_key(delivery.select(*ADMISSION_COLUMNS), ["admission_id"]))

    def silver(self) -> DataFrame:
        return (self.table.rows().filter(passes_all(admission_rules(self.as_of)))
                .select(*ADMISSION_COLUMNS, length_of_stay().alias("length_of_stay")))


class VitalsHistory:
    """Validity-dated history of patient vitals: one row per patient and version (the patient's
    row in one landed file), ``valid_from`` its arrival, ``valid_to`` the next version's arrival
    (NULL for the current one). A new version closes the one before it when the history is read.
    """

    def __init__(self, lake: Lakehouse, name: str = "patient_vitals_versions", **options):
        self.table = ChangeTable(lake, "silver", name, ["patient_id", "source_file"], **options)

    def merge(self, delivery: DataFrame) -> None:
        versions = delivery.select(*VITALS_COLUMNS).dropDuplicates(["patient_id", "source_file"])
        self.table.write(versions.withColumnRenamed("landed_at", "valid_from"))

    def history(self) -> DataFrame:
        dated = keyed_scan(self.table.rows(), ["patient_id"], ["valid_from", "source_file"], [utc_date("valid_from")],
                           [Scan("next", "valid_to", F.col("valid_from"))])
        return dated.select(*VITALS_DATA, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def landed_deliveries(df: DataFrame, parts: int) -> list[DataFrame]:
    """Split landed rows into ``parts`` deliveries of whole files, in arrival order."""
    from pyspark.sql import Window
    files = df.groupBy("source_file").agg(F.max("landed_at").alias("__landed"))
    ranked = files.withColumn("__part", F.ntile(parts).over(Window.orderBy("__landed", "source_file")))
    tagged = df.join(ranked.select("source_file", "__part"), "source_file")
    return [tagged.filter(F.col("__part") == i + 1).drop("__part") for i in range(parts)]


# -- jobs ----------------------------------------------------------------------------------------

def upsert_silver_admissions_run(lake: Lakehouse, deliveries: list[DataFrame], as_of: str) -> DataFrame:
    upsert = AdmissionsUpsert(lake, as_of)
    for delivery in deliveries:
        upsert.merge(delivery)
    return upsert.silver()


def vitals_history_run(lake: Lakehouse, deliveries: list[DataFrame]) -> DataFrame:
    history = VitalsHistory(lake)
    for delivery in deliveries:
        history.merge(delivery)
    return history.history()


def upsert_silver_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                                 deliveries: int = 3) -> DataFrame:
    """Replay the landed admissions in arrival order as ``deliveries`` merges into silver."""
    lake = Lakehouse.for_run(spark, "upsert_silver_admissions")
    parts = landed_deliveries(read_raw(spark, data_dir, "admissions"), deliveries)
    return upsert_silver_admissions_run(lake, parts, resolve_as_of(spark, as_of))


def vitals_history_job(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Replay the landed vitals in arrival order as ``deliveries`` merges into the history."""
    lake = Lakehouse.for_run(spark, "vitals_history")
    parts = landed_deliveries(read_raw(spark, data_dir, "vitals"), deliveries)
    return vitals_history_run(lake, parts)
