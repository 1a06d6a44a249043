"""Bills and procedures by stay, on rows made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from wardflow.plans import costs
from wardflow.plans.silver import clean_admissions, clean_billing, clean_procedures
from wardflow.sources.tables import Lakehouse

START = dt.date(2024, 1, 1)


def _day(n):
    return None if n is None else START + dt.timedelta(days=n)


def test_blocks_cover_exactly_the_days_of_a_stay(spark):
    spans = [(a, a + n) for a in (0, 3, 15, 16, 250, 19_700) for n in (-2, 0, 1, 14, 15, 16, 40, 300, 700)]
    found = spark.createDataFrame(spans, "a int, b int").select("a", "b", costs.covering_blocks(F.col("a"), F.col("b")).alias("blocks"))
    for a, b, blocks in found.collect():
        days = [day for block in blocks for day in range(block["number"] * block["days"], (block["number"] + 1) * block["days"])]
        assert sorted(days) == list(range(a, b + 1))
        assert len(blocks) <= 60 + (b - a) // 256


def test_each_line_counts_in_the_latest_stay_around_it_or_outside(spark):
    draw = random.Random(8)
    # Overlapping, open, same-day and backward stays; patient 1 stands for unidentified patients with very many.
    stays = [(i, draw.choice([1, 1, 1, 2, 3]), draw.randrange(400), draw.choice([None, -2, 0, 1, 5, 30, 300])) for i in range(300)]
    lines = [(kind, i, draw.choice([1, 1, 2, 3, 4]), draw.randrange(-5, 420), draw.choice([None, 1.25, -3.5, 10.0]))
             for kind in ("bill", "procedure") for i in range(400)]
    silver = spark.createDataFrame([(i, p, _day(a), None if n is None else _day(a + n), 1.0) for i, p, a, n in stays],
                                   "admission_id long, patient_id long, admission_date date, discharge_date date, total_charges double")
    table = spark.createDataFrame([(k, i, p, _day(d), m) for k, i, p, d, m in lines],
                                  "kind string, line_id long, patient_id long, line_date date, amount double")

    expected, outside = {i: {"bill": [], "procedure": []} for i, *_ in stays}, 0
    for kind, _, patient, day, amount in lines:
        around = [(a, i) for i, p, a, n in stays if p == patient and a <= day and (n is None or day <= a + n)]
        if around:
            expected[max(around)[1]][kind].append(amount)
        else:
            outside += 1

    def total(amounts):
        known = [a for a in amounts if a is not None]
        return sum(known) if known else None

    days = costs.days_with_admission(table, silver)
    got = {r["admission_id"]: r for r in costs.cost_statement(silver, days).collect()}
    assert len(got) == len(stays)
    for i, own in expected.items():
        row = got[i]
        assert (row["bills"], row["procedures"]) == (len(own["bill"]), len(own["procedure"]))
        assert (row["amount_billed"], row["procedure_cost"]) == (total(own["bill"]), total(own["procedure"]))
    left = days.where("admission_id is null").agg(F.sum(F.col("bills") + F.col("procedures"))).first()[0]
    assert left == outside > 0


def test_every_line_is_in_the_statement_or_in_the_side_table(spark, data_root):
    lake = Lakehouse.for_run(spark, "costs", prefix="costs_")
    folder = f"{data_root}/sf0.001"
    statement = costs.admission_cost_statement_job(spark, folder, as_of="2024-12-15", lakehouse=lake)
    counted = statement.agg(F.sum("bills"), F.sum("procedures")).first()
    outside = dict(spark.table("costs_gold.lines_outside_stays").groupBy("kind").count().collect())
    raw = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("billing", "procedures")}
    for name, key, day, inside, kind in (("billing", "billing_id", "billing_date", counted[0], "bill"),
                                         ("procedures", "procedure_id", "procedure_date", counted[1], "procedure")):
        valid = raw[name].where(f"patient_id is not null and {day} <= '2024-12-15'").select(key).distinct().count()
        assert inside + outside[kind] == valid


def test_no_join_gathers_a_side_on_the_driver(spark, data_root, scratch, capsys):
    raw = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("admissions", "billing", "procedures")}
    silver = clean_admissions(raw["admissions"], "2024-12-15")
    lines = costs.cost_lines(clean_billing(raw["billing"], "2024-12-15"), clean_procedures(raw["procedures"], "2024-12-15"))
    found = costs.days_with_admission(lines, silver)
    found.write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    for frame in (found, costs.lines_outside_stays(lines, days), costs.cost_statement(silver, days)):
        frame.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
