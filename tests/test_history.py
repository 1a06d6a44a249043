"""Merges on small made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.plans.history import AdmissionsUpsert, VitalsHistory
from wardflow.sources.tables import Lakehouse

ADM = ("admission_id long, patient_id long, department string, admission_date date, discharge_date date, "
       "total_charges double, admit_source string, source_file string, landed_at timestamp")
VIT = ("patient_id long, patient_name string, age int, chronic_conditions array<string>, blood_pressure string, "
       "heart_rate int, source_file string, landed_at timestamp")


def _adm(i, patient, day, f, hour):
    return (i, patient, "Cardiology", dt.date(2024, 1, day), None, 10.0, None, f, dt.datetime(2024, 2, 1, hour))


def test_latest_version_wins_and_a_later_invalid_version_removes_it(spark, scratch):
    upsert = AdmissionsUpsert(Lakehouse(spark, scratch, prefix="up1_"), "2024-12-15", most_changes=2)
    upsert.merge(spark.createDataFrame([_adm(1, 10, 1, "a", 1), _adm(2, 20, 2, "a", 1)], ADM))
    upsert.merge(spark.createDataFrame([_adm(1, None, 1, "b", 2), _adm(3, 30, 3, "b", 2)], ADM))
    assert sorted(r["admission_id"] for r in upsert.silver().collect()) == [2, 3]
    # An older delivery replayed late cannot overturn the newer (invalid) version.
    upsert.merge(spark.createDataFrame([_adm(1, 10, 1, "a", 1)], ADM))
    assert sorted(r["admission_id"] for r in upsert.silver().collect()) == [2, 3]
    upsert.merge(spark.createDataFrame([_adm(1, 11, 1, "c", 3)], ADM))
    got = {r["admission_id"]: r["patient_id"] for r in upsert.silver().collect()}
    assert got == {1: 11, 2: 20, 3: 30}


def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, scratch):
    upsert = AdmissionsUpsert(Lakehouse(spark, scratch, prefix="up2_"), "2024-12-15")
    upsert.merge(spark.createDataFrame([_adm(i, 10, 1, "a", 1) for i in range(20)], ADM))
    delivery = spark.createDataFrame([_adm(i, 11, 1, "b", 2) for i in range(10, 30)], ADM)
    stops = F.when(F.col("admission_id") == 25, F.raise_error(F.lit("stopped"))).otherwise(F.col("total_charges"))
    with pytest.raises(Exception):
        upsert.merge(delivery.withColumn("total_charges", stops.cast("double")))
    assert {r["admission_id"]: r["patient_id"] for r in upsert.silver().collect()} == dict.fromkeys(range(20), 10)
    for _ in range(2):
        upsert.merge(delivery)
        got = {r["admission_id"]: r["patient_id"] for r in upsert.silver().collect()}
        assert got == dict.fromkeys(range(10), 10) | dict.fromkeys(range(10, 30), 11)


def test_vitals_history_closes_previous_versions(spark, scratch):
    history = VitalsHistory(Lakehouse(spark, scratch, prefix="up3_"))

    def v(p, age, f, day):
        return (p, "Ann", age, [], "120/80", 70, f, dt.datetime(2024, 1, day))

    history.merge(spark.createDataFrame([v(1, 40, "f1", 1), v(1, 40, "f1", 1), v(2, 50, "f1", 1)], VIT))
    history.merge(spark.createDataFrame([v(1, 41, "f2", 5), v(1, 41, "f3", 9)], VIT))
    rows = sorted((r["patient_id"], r["age"], r["valid_from"].day, r["valid_to"].day if r["valid_to"] else None,
                   r["is_current"]) for r in history.history().collect())
    assert rows == [(1, 40, 1, 5, False), (1, 41, 5, 9, False), (1, 41, 9, None, True), (2, 50, 1, None, True)]
