"""Streaming readmission alerts: a patient arrives who left hospital a short while ago.

Every admission is judged once, by the first row that names its patient and day, against the discharges known before
that row landed. So files that land later never change or withdraw an alert, and any split into batches gives the same
alerts. What landed so far is kept as narrow rows beside the alerts; a batch that is repeated after a stop finds
the same rows again and replaces its own alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.changes import ChangeTable
from wardflow.sources.tables import Lakehouse

# The id that registration uses where the patient isn't known. It stands for many people, so it is never judged.
PLACEHOLDER_PATIENT = 999999999
ALERT_DAYS = 30

READMISSION_ALERTS_SQL = """
WITH judged AS (
  SELECT * FROM admissions WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY landed_at, source_file) = 1)
SELECT j.admission_id, j.patient_id, j.department, j.admission_date, p.admission_id AS previous_admission_id,
       p.discharge_date AS previous_discharge_date, CAST(j.admission_date - p.discharge_date AS INTEGER) AS days_since_discharge
FROM judged j JOIN admissions p ON p.patient_id = j.patient_id AND p.admission_id <> j.admission_id
  AND p.landed_at < j.landed_at AND j.admission_date - p.discharge_date BETWEEN 0 AND 30
WHERE j.patient_id <> 999999999
QUALIFY row_number() OVER (PARTITION BY j.admission_id ORDER BY p.discharge_date DESC, p.admission_id DESC) = 1
"""


def readmission_alerts(arrived: DataFrame, seen: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """Alerts for the rows in ``arrived``; ``seen`` holds all rows landed so far, these included.

    Of several earlier discharges the latest counts, then the one of the greatest admission id.
    """
    complete = F.col("patient_id").isNotNull() & F.col("admission_date").isNotNull()
    landed = F.struct("landed_at", "source_file")
    first = arrived.where(complete).groupBy("admission_id").agg(F.min_by(
        F.struct("patient_id", "department", "admission_date", "landed_at", "source_file"), landed).alias("row"))
    first = first.select("admission_id", "row.*").where(F.col("patient_id") != PLACEHOLDER_PATIENT)
    before = seen.where(complete).select(F.col("admission_id").alias("known"), landed.alias("known_at"))
    fresh = first.join(before, (F.col("known") == F.col("admission_id")) & (F.col("known_at") < landed), "left_anti")

    # The days asked for reach the scan, so old discharges are passed over.
    low, high = first.agg(F.date_sub(F.min("admission_date"), days), F.max("admission_date")).first()
    left = seen.where(F.col("discharge_date").between(F.lit(low), F.lit(high)) & (F.col("patient_id") != PLACEHOLDER_PATIENT))
    left = left.select(F.col("patient_id").alias("patient"), F.col("admission_id").alias("previous_admission_id"),
                       F.col("discharge_date").alias("previous_discharge_date"), F.col("landed_at").alias("left_at"))
    since = F.datediff("admission_date", "previous_discharge_date")
    pairs = fresh.join(left, (F.col("patient") == F.col("patient_id")) & (F.col("left_at") < F.col("landed_at"))
                       & (F.col("previous_admission_id") != F.col("admission_id")) & since.between(0, days))
    alerts = pairs.groupBy("admission_id", "patient_id", "department", "admission_date").agg(
        F.max(F.struct("previous_discharge_date", "previous_admission_id")).alias("previous"))
    return alerts.select("admission_id", "patient_id", "department", "admission_date", "previous.previous_admission_id",
                         "previous.previous_discharge_date",
                         F.datediff("admission_date", "previous.previous_discharge_date").alias("days_since_discharge"))


def run_readmission_alerts(spark: SparkSession, lake: Lakehouse, folder: str, schema: T.StructType,
                           name: str = "readmission_alerts", files_per_batch: int = 1) -> str:
    """Drain new admission files (Parquet, delivered in the order of ``landed_at``) and return the table of alerts."""
    alerts = ChangeTable(lake, "gold", name, ["admission_id"], comment="Patients back in hospital soon after they left")
    landed = ChangeTable(lake, "silver", f"{name}_landed", ["admission_id", "source_file"])

    def judge(batch: DataFrame, number: int) -> None:
        arrived = batch.persist()
        try:
            landed.write(arrived.select("admission_id", "patient_id", "admission_date", "discharge_date", "landed_at",
                                        "source_file").dropDuplicates(["admission_id", "source_file"]), number)
            alerts.write(readmission_alerts(arrived, spark.table(landed.table)), number)
        finally:
            arrived.unpersist()

    rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
            .option("maxFileAge", "36500d").parquet(folder))
    (rows.writeStream.foreachBatch(judge).option("checkpointLocation", f"{lake.root}/_checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())
    return alerts.view
