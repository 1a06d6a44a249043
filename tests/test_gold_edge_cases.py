"""Hand-computed edge cases: year end, leap day, exact copies, open stays, missing patient,
future dates, negative stays and missing charges."""

import datetime as dt

import pytest

from wardflow.plans.gold import daily_revenue, department_metrics, patient_summary
from wardflow.plans.silver import clean_admissions

AS_OF = "2024-03-31"
LANDED = dt.datetime(2024, 4, 1, 0, 0)
ROWS = [  # admission_id, patient_id, department, admitted, discharged, charges
    (1, 1, "Cardiology", "2023-12-30", "2024-01-02", 100.10),
    (2, 1, "Cardiology", "2024-02-28", "2024-03-01", 200.20),
    (2, 1, "Cardiology", "2024-02-28", "2024-03-01", 200.20),
    (3, 1, "Cardiology", "2024-02-28", "2024-03-04", 50.00),
    (4, 2, "Neurology", "2024-03-31", None, 300.00),
    (5, None, "Neurology", "2024-03-01", "2024-03-02", 10.00),
    (6, 2, "Neurology", "2024-04-01", "2024-04-02", 10.00),
    (7, 99, "Oncology", "2024-01-10", "2024-01-09", None),
    (8, None, "Oncology", None, None, 5.00),
]


@pytest.fixture()
def admissions(spark):
    def d(x):
        return dt.date.fromisoformat(x) if x else None
    rows = [(i, p, dep, d(a), d(b), c, None, "f1.csv", LANDED) for i, p, dep, a, b, c in ROWS]
    return spark.createDataFrame(rows, "admission_id long, patient_id long, department string, admission_date date, "
                                       "discharge_date date, total_charges double, admit_source string, "
                                       "source_file string, landed_at timestamp")


@pytest.fixture()
def vitals(spark):
    rows = [(p, f"Patient {p}", 40, [], "120/80", 70, "v.json", LANDED) for p in (1, 2, 3)]
    return spark.createDataFrame(rows, "patient_id long, patient_name string, age int, chronic_conditions array<string>, "
                                       "blood_pressure string, heart_rate int, source_file string, landed_at timestamp")


def test_silver_rules(admissions):
    got = {r["admission_id"]: r["length_of_stay"] for r in clean_admissions(admissions, AS_OF).collect()}
    assert got == {1: 3, 2: 2, 3: 5, 4: None, 7: -1}


def test_department_metrics(admissions):
    rows = sorted(tuple(r) for r in department_metrics(clean_admissions(admissions, AS_OF)).collect())
    assert rows == [
        ("Cardiology", 2023, 12, 1, 3.0, 100.10, 1, 100.10, None),
        ("Cardiology", 2024, 2, 2, 3.5, 250.20, 1, 350.30, 1),
        ("Neurology", 2024, 3, 1, None, 300.00, 1, 300.00, None),
        ("Oncology", 2024, 1, 1, -1.0, None, 1, None, None),
    ]


def test_daily_revenue(admissions):
    rows = {(str(r["revenue_date"]), r["department"]): (r["total_revenue"], r["total_admissions"],
                                                        r["avg_length_of_stay"])
            for r in daily_revenue(clean_admissions(admissions, AS_OF)).collect()}
    assert {k: (float(v[0]) if v[0] is not None else None, v[1], float(v[2]) if v[2] is not None else None)
            for k, v in rows.items()} == {
        ("2023-12-30", "Cardiology"): (100.10, 1, 3.0),
        ("2024-02-28", "Cardiology"): (250.20, 2, 3.5),
        ("2024-03-31", "Neurology"): (300.00, 1, None),
        ("2024-01-10", "Oncology"): (None, 1, -1.0),
    }


def test_patient_summary_and_repeated_vitals(spark, admissions, vitals):
    silver = clean_admissions(admissions, AS_OF)
    got = {r["patient_id"]: (r["total_admissions"], r["lifetime_charges"], r["avg_length_of_stay"],
                             str(r["last_admission_date"])) for r in patient_summary(silver, vitals).collect()}
    assert got[1][0] == 3 and abs(got[1][1] - 350.30) < 1e-9 and abs(got[1][2] - 10 / 3) < 1e-9
    assert got[2] == (1, 300.0, None, "2024-03-31")
    assert set(got) == {1, 2}
    doubled = patient_summary(silver, vitals.union(vitals.filter("patient_id = 1")))
    row = doubled.filter("patient_id = 1").first()
    assert row["total_admissions"] == 6 and abs(row["lifetime_charges"] - 700.60) < 1e-9


def test_mean_rounds_half_up_exactly(spark):
    from decimal import Decimal

    from wardflow.plans.gold import round_half_up_mean

    cases = [(201, 200, "1.01"), (-201, 200, "-1.01"), (1, 3, "0.33"), (2, 3, "0.67"), (1005, 1000, "1.01"),
             (1004999, 1000000, "1.00"), (0, 0, None)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "t long, n long")
    got = [r[0] for r in df.select(round_half_up_mean("t", "n")).collect()]
    assert got == [Decimal(e) if e is not None else None for _, _, e in cases]
