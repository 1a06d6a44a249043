"""How likely a discharged patient is back within 30 days.

Patients differ most in how often they come. The patient's earlier stays over the time on record give a yearly rate,
held towards the usual rate while little is known. From that rate follows the chance that the next stay starts in the
month after a discharge. A logistic regression corrects this chance for the length of stay, a recent earlier
discharge and the department.

The model learns from stays that ended before a given day, and a score uses only what is known on the day of
discharge. Later admissions, of any patient, change neither.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import canonical_department
from wardflow.operators.sequence import Scan, day_and_id_block, keyed_scan
from wardflow.plans.silver import clean_admissions
from wardflow.schemas import DEPARTMENTS
from wardflow.session import run_folder
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

RETURN_DAYS = 30
LEARN_UNTIL = "2024-06-01"
SCORE_FROM = "2024-07-01"

FEATURES = ["expected_return", "stay", "recent_discharge", *[f"in_{name.lower()}" for name in DEPARTMENTS]]


def discharge_features(silver: DataFrame, as_of: str, until: str = LEARN_UNTIL) -> DataFrame:
    """One row per discharged admission: what is known at discharge, and ``readmitted`` where that is settled.

    ``readmitted`` tells whether the patient's next admission starts 0 to 30 days after the discharge; it is NULL while
    fewer than 30 days have passed by ``as_of``. A stay that ends before it begins gets no history, since the
    admissions before it may have started after such a discharge.
    """
    record = silver.where(F.col("admission_date") < F.lit(until).cast("date")).agg(
        F.min("admission_date").alias("start"), F.count(F.lit(1)).alias("stays"),
        F.count_distinct("patient_id").alias("patients")).first()
    if not record["stays"]:
        raise ValueError(f"no admissions before {until} to learn from")
    start = F.lit(record["start"])
    usual = F.lit(365.0 * record["stays"] / record["patients"]) / F.datediff(F.lit(until).cast("date"), start)

    ordered = keyed_scan(
        silver.select("admission_id", "patient_id", "department", "admission_date", "discharge_date", "length_of_stay"),
        keys=["patient_id"], order=["admission_date", "admission_id"],
        buckets=day_and_id_block("admission_date", "admission_id"),
        scans=[Scan("next", "next_start", F.col("admission_date")), Scan("prev", "previous_end", F.col("discharge_date")),
               Scan("sum_upto", "stays", F.lit(1))])
    known = F.col("discharge_date") >= F.col("admission_date")
    earlier = F.when(known, F.col("stays") - 1).otherwise(0)
    # One more year at the usual rate stands for what is not known about the patient.
    daily = (earlier + usual) / (F.greatest(F.datediff("admission_date", start), F.lit(0)) / 365.0 + 1) / 365.0
    stay = F.greatest("length_of_stay", F.lit(0))
    none_yet, none_after = F.exp(-daily * stay), F.exp(-daily * (RETURN_DAYS + 1))
    chance = F.greatest(F.least(none_yet * (1 - none_after), F.lit(0.9999)), F.lit(0.0001))
    # An earlier stay that outlasts this one has not ended yet as far as anyone knows.
    gap = F.when(known & (F.col("previous_end") <= F.col("discharge_date")), F.datediff("admission_date", "previous_end"))
    back = F.datediff("next_start", "discharge_date").between(0, RETURN_DAYS)
    settled = F.col("discharge_date") <= F.date_sub(F.lit(as_of).cast("date"), RETURN_DAYS)
    department = canonical_department("department")
    return ordered.where("discharge_date is not null").select(
        "admission_id", "patient_id", "admission_date", "discharge_date",
        F.when(settled, F.coalesce(back, F.lit(False))).alias("readmitted"),
        F.log(chance / (1 - chance)).alias("expected_return"), F.log1p(stay).alias("stay"),
        F.coalesce(F.exp(-F.greatest(gap, F.lit(0)) / RETURN_DAYS), F.lit(0.0)).alias("recent_discharge"),
        *[F.coalesce(department == name, F.lit(False)).cast("double").alias(f"in_{name.lower()}") for name in DEPARTMENTS])


def learn_readmission(features: DataFrame, until: str = LEARN_UNTIL) -> PipelineModel:
    """Fit the model on all stays discharged before ``until``, save those that end before they begin."""
    day = F.col("discharge_date")
    rows = features.where((day < F.lit(until).cast("date")) & (day >= F.col("admission_date")) & F.col("readmitted").isNotNull())
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-3, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(
        rows.withColumn("label", F.col("readmitted").cast("double")))


def score_discharges(features: DataFrame, model: PipelineModel, since: str, as_of: str) -> DataFrame:
    """The risk of every stay discharged from ``since`` through ``as_of``."""
    recent = features.where(F.col("discharge_date").between(F.lit(since).cast("date"), F.lit(as_of).cast("date")))
    return model.transform(recent).select("admission_id", "patient_id", "discharge_date", "readmitted",
                                          vector_to_array("probability")[1].alias("risk"))


def readmission_risk_job(spark: SparkSession, data_dir: str, as_of: str | None = None, model_path: str | None = None,
                         lakehouse: Lakehouse | None = None) -> DataFrame:
    """Learn from past discharges, save the model, and score recent discharges with the saved model.

    The model goes to ``model_path`` (a new folder; by default one in the shared work folder). A later run can load it
    with ``PipelineModel.load`` and call ``score_discharges`` without learning again.
    """
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "readmission_risk")
    model_path = model_path or run_folder(spark, "readmission-model")
    silver = clean_admissions(read_raw(spark, data_dir, "admissions"), as_of)
    features = spark.table(lake.replace(discharge_features(silver, as_of), "silver", "discharge_features"))
    learn_readmission(features).save(model_path)
    return score_discharges(features, PipelineModel.load(model_path), SCORE_FROM, as_of)
