"""Synthetic hospital data at any scale, generated in parallel by Spark.

Rows are ids 1..n from ``spark.range``; every value is drawn from a hash of (seed, column, id),
so a row does not depend on how ids are split over partitions: the same parameters give the
same rows on any cluster, and a different seed gives different rows. Nothing passes through the
driver, and the row count is only limited by the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.schemas import CONDITIONS, DEPARTMENTS, PROCEDURES

# Name parts for invented patient names (syllables, not real names).
NAME_STARTS = ["Ka", "Lo", "Mi", "Ne", "Ori", "Pa", "Quo", "Ra", "Si", "Tu", "Va", "We", "Xa", "Yo", "Za", "Be"]
NAME_ENDS = ["ran", "lia", "mon", "dor", "vek", "sa", "tin", "lo", "mar", "nel", "rus", "ta"]


def draw(seed: int, tag: str, lo: int, hi: int, key: str = "id") -> Column:
    """A uniform integer in [lo, hi] from the hash of (seed, tag, key)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col(key))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("long")


def pick(seed: int, tag: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), draw(seed, tag, 1, len(values)).cast("int"))


def _name(seed: int) -> Column:
    def part(tag):
        return F.concat(pick(seed, tag + "a", NAME_STARTS), pick(seed, tag + "b", NAME_ENDS))
    return F.concat_ws(" ", F.initcap(part("first")), F.initcap(part("last")))


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name).withColumn("id", F.col(name))


def generate_vitals(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """Patients 1..n: name, age 1-90, 0-3 distinct conditions, pressure 'S/D' (100-140 / 60-90), pulse 60-120."""
    ranked = F.array_sort(F.transform(
        F.array(*[F.lit(c) for c in CONDITIONS]),
        lambda c: F.struct(F.xxhash64(F.lit(seed), F.lit("cond"), F.col("id"), c).alias("h"), c.alias("c"))))
    conditions = F.transform(F.slice(ranked, 1, draw(seed, "ncond", 0, 3).cast("int")), lambda s: s["c"])
    return _ids(spark, n, "patient_id").select(
        "patient_id",
        _name(seed).alias("patient_name"),
        draw(seed, "age", 1, 90).cast("int").alias("age"),
        conditions.alias("chronic_conditions"),
        F.concat_ws("/", draw(seed, "sys", 100, 140).cast("string"),
                    draw(seed, "dia", 60, 90).cast("string")).alias("blood_pressure"),
        draw(seed, "hr", 60, 120).cast("int").alias("heart_rate"))


def _date_back(seed: int, tag: str, as_of: str, days: int) -> Column:
    return F.date_sub(F.lit(as_of).cast("date"), draw(seed, tag, 0, days).cast("int"))


def _cents(seed: int, tag: str, lo: float, hi: float) -> Column:
    return (draw(seed, tag, int(round(lo * 100)), int(round(hi * 100))) / F.lit(100.0)).cast("double")


def generate_admissions(spark: SparkSession, n: int, patients: int, as_of: str, seed: int = 42) -> DataFrame:
    """Admissions 1..n: uniform patient, department, day in the year up to ``as_of``, stay 1-14
    days, charges 500-20,000 in cents."""
    admitted = _date_back(seed, "adm", as_of, 365)
    return _ids(spark, n, "admission_id").select(
        "admission_id",
        draw(seed, "pat", 1, patients).alias("patient_id"),
        pick(seed, "dept", DEPARTMENTS).alias("department"),
        admitted.alias("admission_date"),
        F.date_add(admitted, draw(seed, "stay", 1, 14).cast("int")).alias("discharge_date"),
        _cents(seed, "chg", 500, 20000).alias("total_charges"))


def generate_billing(spark: SparkSession, n: int, patients: int, as_of: str, seed: int = 42) -> DataFrame:
    """Billing lines 1..n: uniform patient, department, day, amount 50-5,000 and quantity 1-10."""
    return _ids(spark, n, "billing_id").select(
        "billing_id",
        draw(seed, "pat", 1, patients).alias("patient_id"),
        pick(seed, "dept", DEPARTMENTS).alias("department"),
        _date_back(seed, "bill", as_of, 365).alias("billing_date"),
        _cents(seed, "amt", 50, 5000).alias("amount_billed"),
        draw(seed, "qty", 1, 10).cast("int").alias("quantity"))


def generate_procedures(spark: SparkSession, n: int, patients: int, as_of: str, seed: int = 42) -> DataFrame:
    """Procedure records 1..n: uniform patient, procedure, department, day and cost 200-15,000."""
    return _ids(spark, n, "procedure_id").select(
        "procedure_id",
        draw(seed, "pat", 1, patients).alias("patient_id"),
        pick(seed, "proc", PROCEDURES).alias("procedure_name"),
        pick(seed, "dept", DEPARTMENTS).alias("department"),
        _date_back(seed, "pday", as_of, 365).alias("procedure_date"),
        _cents(seed, "cost", 200, 15000).alias("cost"))
