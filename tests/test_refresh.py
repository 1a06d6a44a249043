"""The full refresh on small made-up landed files: gold matches, and a rerun changes nothing."""

import json
import os

from wardflow.plans.refresh import refresh_tiers
from wardflow.sources.tables import Lakehouse

BUSINESS = ["revenue_date", "department", "total_revenue", "total_admissions", "avg_length_of_stay",
            "unique_patients"]


def _write(path, text, mtime):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_refresh_is_rerunnable(spark, scratch):
    adm, vit = f"{scratch}/landing/admissions", f"{scratch}/landing/vitals"
    _write(f"{adm}/a1.csv", "admission_id,patient_id,department,admission_date,discharge_date,total_charges\n"
                            "1,1,Cardiology,2024-01-01,2024-01-03,100.10\n"
                            "2,2,Cardiology,2024-01-01,,50\n3,,Neurology,2024-01-02,2024-01-03,7\n", 1_000)
    _write(f"{adm}/a2.csv", "admission_id,patient_id,department,admission_date,discharge_date,total_charges,admit_source\n"
                            "1,1,Cardiology,2024-01-01,2024-01-04,120.10,referral\n", 2_000)
    people = [{"patient_id": 1, "patient_name": "A", "age": 70, "chronic_conditions": ["x", "y", "z"],
               "blood_pressure": "120/80", "heart_rate": 70},
              {"patient_id": 2, "patient_name": "B", "age": 30, "chronic_conditions": [],
               "blood_pressure": "120/80", "heart_rate": 70}]
    _write(f"{vit}/v1.json", "\n".join(json.dumps(p) for p in people) + "\n", 1_000)
    lake = Lakehouse(spark, f"{scratch}/lake", prefix="ref_")
    tables = refresh_tiers(spark, lake, adm, vit, "2024-12-15")
    first = sorted(tuple(r) for r in spark.table(tables["daily_revenue"]).select(*BUSINESS).collect())
    assert [(str(r[0]), r[1], float(r[2]), r[3], float(r[4]) if r[4] is not None else None, r[5]) for r in first] == [
        ("2024-01-01", "Cardiology", 170.10, 2, 3.0, 2)]
    summary = {r["patient_id"]: (r["risk_level"], r["total_admissions"])
               for r in spark.table(tables["patient_summary"]).collect()}
    assert summary == {1: ("HIGH", 1), 2: ("LOW", 1)}
    tables = refresh_tiers(spark, lake, adm, vit, "2024-12-15")
    again = sorted(tuple(r) for r in spark.table(tables["daily_revenue"]).select(*BUSINESS).collect())
    assert again == first
    assert spark.table(tables["bronze_admissions"]).count() == 4
