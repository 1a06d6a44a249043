"""The de-identified release: nobody stands out, and pseudonyms tell nothing without the key."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from wardflow.plans import release
from wardflow.plans.silver import clean_admissions

KEY = b"made up for this test"


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return clean_admissions(spark.read.parquet(f"{data_root}/sf0.01/admissions.parquet"), "2024-12-15").cache()


@pytest.fixture(scope="module")
def vitals(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/vitals.parquet")


def test_no_combination_of_traits_has_few_patients(silver, vitals):
    released = release.deidentified_admissions(silver, vitals, KEY).cache()
    fewest = released.groupBy(*release.TRAITS).agg(F.count_distinct("patient_key").alias("n")).agg(F.min("n")).first()[0]
    assert fewest >= release.FEWEST_PATIENTS
    # Something is withheld, but no more than the rare combinations hold.
    assert 0.9 * silver.count() < released.count() < silver.count()
    assert released.columns == ["patient_key", *release.TRAITS, "length_of_stay", "total_charges"]


def test_pseudonyms_follow_patients_and_need_the_key(silver, vitals):
    released = release.deidentified_admissions(silver, vitals, KEY).select("patient_key").distinct()
    keys = {row[0] for row in released.collect()}
    patients = [row[0] for row in silver.select("patient_id").distinct().collect()]
    assert 0.9 * len(patients) < len(keys) <= len(patients)
    guesses = {hashlib.sha256(str(p).encode()).hexdigest() for p in patients}
    other = {row[0] for row in release.deidentified_admissions(silver, vitals, b"another").select("patient_key").distinct().collect()}
    assert not keys & guesses and not keys & other


def test_the_key_is_not_part_of_the_plan(silver, vitals):
    plan = release.deidentified_admissions(silver, vitals, KEY)._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()


def test_a_trait_is_released_from_the_eleventh_patient_on(spark):
    day = dt.date(2024, 3, 1)
    groups = [("Neurology", 30, 10), ("Oncology", 30, 11), (" oncology", 95, 11), (None, None, 11), ("Cardiology", None, 10)]
    patients = [(100 * g + i, department, age) for g, (department, age, n) in enumerate(groups) for i in range(n)]
    # One patient with many stays is still one patient.
    silver = spark.createDataFrame([(p, d, day, 3, 1.5) for p, d, _ in patients] + [(0, "Neurology", day, 1, 2.0)] * 20,
                                   "patient_id long, department string, admission_date date, length_of_stay int, total_charges double")
    landed = dt.datetime(2024, 1, 1)
    vitals = spark.createDataFrame([(p, a, landed, "b") for p, _, a in patients] + [(p, 5, landed, "a") for p, _, _ in patients],
                                   "patient_id long, age int, landed_at timestamp, source_file string")
    found = release.deidentified_admissions(silver, vitals, KEY).groupBy(*release.TRAITS).count().collect()
    assert {tuple(row) for row in found} == {("30-39", "Oncology", 2024, 11), ("90+", "Oncology", 2024, 11), (None, None, 2024, 11)}
