from decimal import Decimal

from pyspark.sql import functions as F

from wardflow.functions import canonical_department, length_of_stay, money_sum, parse_pressure, risk_level


def test_risk_level_bands(spark):
    cases = [  # (age, conditions, expected)
        (66, ["a", "b", "c"], "HIGH"), (65, ["a", "b", "c"], "MEDIUM"), (66, ["a", "b"], "MEDIUM"),
        (51, [], "MEDIUM"), (50, ["a", "b"], "MEDIUM"), (50, ["a"], "LOW"), (1, [], "LOW"),
        (60, None, "MEDIUM"), (66, None, None), (50, None, None), (None, ["a", "b", "c"], None), (None, None, None),
    ]
    df = spark.createDataFrame([(a, c) for a, c, _ in cases], "age int, chronic_conditions array<string>")
    got = [r[0] for r in df.select(risk_level()).collect()]
    assert got == [e for _, _, e in cases]


def test_length_of_stay(spark):
    df = spark.createDataFrame([("2023-12-30", "2024-01-02"), ("2024-02-28", "2024-03-01"),
                                ("2024-01-10", "2024-01-09"), ("2024-03-31", None), ("2024-01-01", "2024-01-01")],
                               "a string, d string")
    got = [r[0] for r in df.select(length_of_stay(F.to_date("d"), F.to_date("a"))).collect()]
    assert got == [3, 2, -1, None, 0]


def test_canonical_department_ignores_case_and_outer_space(spark):
    texts = ["Cardiology", " cardiology", "CARDIOLOGY  ", "\tNeurology", "Oncology ", "Cardio", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(canonical_department("d")).collect()]
    assert got == ["Cardiology", "Cardiology", "Cardiology", "Neurology", "Oncology", None, None, None]


def test_parse_pressure(spark):
    texts = ["120/80", " 120/80", "120 / 80", "abc", "", None, "120/", "99999999999/1"]
    df = spark.createDataFrame([(t,) for t in texts], "bp string")
    s, d, v = parse_pressure("bp")
    got = [tuple(r) for r in df.select(s, d, v).collect()]
    assert got[0] == (120, 80, True)
    assert all(r == (None, None, False) for r in got[1:7])
    assert got[7][2] is False  # digits that do not fit an int are unreadable


def test_money_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", None)], "k string, x double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(money_sum("x")).collect()}
    assert got == {"a": Decimal("0.30"), "b": None}
