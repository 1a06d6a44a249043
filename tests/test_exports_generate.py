import datetime as dt

from pyspark.sql import functions as F

from wardflow.schemas import CONDITIONS, DEPARTMENTS, PROCEDURES
from wardflow.sources import fs
from wardflow.sources.generate import generate_admissions, generate_billing, generate_procedures, generate_vitals
from wardflow.sources.landing import export_csv, export_json, read_csv, read_json

SCHEMA = ("id long, name string, charges double, day date, at timestamp, tags array<string>")
ROWS = [  # made-up records with awkward text
    (1, "  spaced  ", 0.1, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 1, 2, 3, 456789), ["a", "b"]),
    (2, "", 1e-7, None, None, []),
    (3, None, 123456789.125, dt.date(2023, 1, 1), dt.datetime(2023, 1, 1), None),
    (4, 'quote " and, comma', None, dt.date(2023, 1, 2), dt.datetime(2023, 6, 1, 12, 0, 0, 1), ["x"]),
    (5, "Ćuñalö Øri", -5.5, dt.date(2023, 1, 3), dt.datetime(2023, 6, 1), ["b", "a"]),
]


def test_csv_round_trip_and_single_file(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("tags")
    export_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    target = export_csv(df, f"{scratch}/one", filename="all.csv")
    assert [p.rsplit("/", 1)[-1] for p, _ in fs.list_files(spark, f"{scratch}/one")] == ["all.csv"]
    assert sorted(read_csv(spark, target, df.schema).collect()) == sorted(df.collect())


def test_json_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    export_json(df, f"{scratch}/json")
    assert sorted(read_json(spark, f"{scratch}/json", df.schema).collect()) == sorted(df.collect())


def test_generators_are_deterministic_and_in_range(spark):
    a = generate_admissions(spark, 500, 50, "2024-12-15").repartition(7)
    b = generate_admissions(spark, 500, 50, "2024-12-15").coalesce(1)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(generate_admissions(spark, 500, 50, "2024-12-15", seed=7).collect())
    s = a.agg(F.min("patient_id"), F.max("patient_id"), F.min("admission_date"), F.max("admission_date"),
              F.min(F.datediff("discharge_date", "admission_date")), F.max(F.datediff("discharge_date", "admission_date")),
              F.min("total_charges"), F.max("total_charges"), F.count_distinct("admission_id")).first()
    assert 1 <= s[0] <= s[1] <= 50 and str(s[2]) >= "2023-12-16" and str(s[3]) <= "2024-12-15"
    assert 1 <= s[4] <= s[5] <= 14 and 500 <= s[6] <= s[7] <= 20000 and s[8] == 500
    assert {r[0] for r in a.select("department").distinct().collect()} <= set(DEPARTMENTS)
    v = generate_vitals(spark, 300).collect()
    assert all(1 <= r["age"] <= 90 and 60 <= r["heart_rate"] <= 120 and r["patient_name"] for r in v)
    assert all(len(set(r["chronic_conditions"])) == len(r["chronic_conditions"]) <= 3 for r in v)
    assert all(set(r["chronic_conditions"]) <= set(CONDITIONS) for r in v)
    assert all(100 <= int(r["blood_pressure"].split("/")[0]) <= 140 and
               60 <= int(r["blood_pressure"].split("/")[1]) <= 90 for r in v)


def test_generated_bills_and_procedures_are_in_range(spark):
    bills = generate_billing(spark, 400, 50, "2024-12-15")
    procedures = generate_procedures(spark, 400, 50, "2024-12-15")
    assert sorted(bills.repartition(7).collect()) == sorted(generate_billing(spark, 400, 50, "2024-12-15").collect())
    rows = bills.collect()
    assert len({r["billing_id"] for r in rows}) == 400 and {r["department"] for r in rows} == set(DEPARTMENTS)
    assert all(1 <= r["patient_id"] <= 50 and 50 <= r["amount_billed"] <= 5000 for r in rows)
    assert {r["quantity"] for r in rows} == set(range(1, 11))
    rows = procedures.collect()
    assert len({r["procedure_id"] for r in rows}) == 400 and {r["procedure_name"] for r in rows} == set(PROCEDURES)
    assert all(1 <= r["patient_id"] <= 50 and 200 <= r["cost"] <= 15000 for r in rows)
    for frame, day in ((bills, "billing_date"), (procedures, "procedure_date")):
        first, last = frame.agg(F.min(day), F.max(day)).first()
        assert "2023-12-16" <= str(first) < str(last) <= "2024-12-15"
