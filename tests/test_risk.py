"""Readmission risk: better than the usual share, and blind to what happens later."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wardflow.plans import risk
from wardflow.plans.silver import clean_admissions

AS_OF = "2024-12-15"


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return clean_admissions(spark.read.parquet(f"{data_root}/sf0.01/admissions.parquet"), AS_OF).cache()


@pytest.fixture(scope="module")
def scored(spark, silver, tmp_path_factory):
    features = risk.discharge_features(silver, AS_OF).cache()
    path = str(tmp_path_factory.mktemp("model") / "saved")
    risk.learn_readmission(features).save(path)
    usual = features.where("discharge_date < '2024-06-01'").agg(F.avg(F.col("readmitted").cast("double"))).first()[0]
    return risk.score_discharges(features, PipelineModel.load(path), risk.SCORE_FROM, AS_OF).cache(), usual


def test_scores_beat_the_usual_share(silver, scored):
    scores, usual = scored
    assert scores.count() == silver.where("discharge_date between '2024-07-01' and '2024-12-15'").count()
    assert scores.where("risk is null or risk < 0 or risk > 1").count() == 0
    outcome = F.col("readmitted").cast("double")
    own, base = scores.where("readmitted is not null").agg(
        F.avg((F.col("risk") - outcome) ** 2), F.avg((F.lit(usual) - outcome) ** 2)).first()
    assert own < 0.97 * base


def test_later_admissions_change_no_score(silver, scored):
    """Drop everything that starts after a day: scores of stays that ended by then stay the same."""
    day = dt.date(2024, 8, 15)
    features = risk.discharge_features(silver.where(F.col("admission_date") <= F.lit(day)), AS_OF).cache()
    again = risk.score_discharges(features, risk.learn_readmission(features), risk.SCORE_FROM, AS_OF)
    before = scored[0].where(F.col("discharge_date") <= F.lit(day)).select("admission_id", F.col("risk").alias("before"))
    # A few stays are recorded as ending before they begin; those that begin after the day are gone.
    both = before.join(again, "admission_id")
    assert both.count() > 500
    assert both.agg(F.max(F.abs(F.col("risk") - F.col("before")))).first()[0] < 1e-9


def test_outcomes_of_a_few_stays(spark):
    day = dt.date(2024, 10, 1)
    stays = [(1, 7, 0, 2), (2, 7, 32, 33), (3, 7, 64, 70), (4, 8, 0, 3), (5, 8, 2, 9), (6, 9, 60, 60)]
    silver = spark.createDataFrame(
        [(i, p, "Neurology", day + dt.timedelta(a), day + dt.timedelta(b), b - a) for i, p, a, b in stays]
        + [(0, 1, None, dt.date(2023, 1, 1), None, None)],
        "admission_id long, patient_id long, department string, admission_date date, discharge_date date, length_of_stay int")
    found = {r["admission_id"]: r["readmitted"] for r in risk.discharge_features(silver, AS_OF).collect()}
    # 1: back after exactly 30 days; 2: after 31; 4: the next stay began before this one ended; 3 and 6 are too recent.
    assert found == {1: True, 2: False, 3: None, 4: False, 5: False, 6: None}
