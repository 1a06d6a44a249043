"""What each admission cost: the bills and procedures of a patient's stay.

A line (a bill or a procedure) carries a patient and a day, but no admission. All lines of one patient on one day
belong to the same admission, so lines are summed by patient and day before anything is joined. That also folds the
lines of the placeholder patient, who holds a large share of them, into one row a day.

Finding the stay around a day is a join on a range. Each stay is cut into aligned blocks of ``BLOCK_DAYS`` days, as
few as possible, and the latest stay is kept per patient and block. A day lies in one block of each size, so a few
equality lookups find its stay, however long stays last and however many of them overlap.

Both sides of every join here grow with the hospital. Spark estimates them from the size of compressed files, finds them
small and would gather one on the driver, so the joins ask to be merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import money, money_sum
from wardflow.plans.silver import clean_admissions, clean_billing, clean_procedures
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

# Each size divides the next.
BLOCK_DAYS = (1, 16, 256)


def covering_blocks(first: Column, last: Column) -> Column:
    """The aligned blocks that make up the days ``first`` to ``last`` (numbers), as (days, number) structs."""

    def numbers(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    def whole(days: int) -> tuple[Column, Column]:
        return F.ceil(first / days).cast("long"), F.floor((last + 1) / days).cast("long")

    blocks = []
    for days, larger in zip(BLOCK_DAYS, [*BLOCK_DAYS[1:], None]):
        start, end = whole(days)
        found = numbers(start, end)
        if larger:
            inner_start, inner_end = (edge * (larger // days) for edge in whole(larger))
            found = F.when(inner_start < inner_end, F.concat(numbers(start, inner_start), numbers(inner_end, end))).otherwise(found)
        blocks.append(_of_size(days, found))
    return F.concat(*blocks)


def _of_size(days: int, numbers: Column) -> Column:
    return F.transform(numbers, lambda number: F.struct(F.lit(days).alias("days"), number.alias("number")))


def cost_lines(billing: DataFrame, procedures: DataFrame) -> DataFrame:
    """Bills and procedures as lines of one shape: ``kind``, ``line_id``, ``patient_id``, ``line_date``, ``amount``."""
    bills = billing.select(F.lit("bill").alias("kind"), F.col("billing_id").alias("line_id"), "patient_id",
                           F.col("billing_date").alias("line_date"), money("amount_billed").alias("amount"))
    return bills.union(procedures.select(F.lit("procedure"), "procedure_id", "patient_id", "procedure_date", money("cost")))


def days_with_admission(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Lines summed by patient and day, with the ``admission_id`` whose stay holds that day (NULL: none does).

    Of several stays around a day, the one that began last holds it (ties: greatest id). A stay without discharge
    goes on; one that ends before it begins holds no day.
    """
    days = lines.groupBy("patient_id", "line_date").agg(
        *[measure for kind, count, total in (("bill", "bills", "amount_billed"), ("procedure", "procedures", "procedure_cost"))
          for measure in (F.count(F.when(F.col("kind") == kind, 1)).alias(count),
                          money_sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(total))])
    # An open stay lasts as long as there are lines to hold.
    latest = lines.agg(F.max("line_date").alias("latest")).first()["latest"]
    ends = F.coalesce("discharge_date", F.greatest("admission_date", F.lit(latest).cast("date")))
    stays = silver.select(
        "patient_id", F.struct("admission_date", "admission_id").alias("stay"),
        F.explode(covering_blocks(F.unix_date("admission_date"), F.unix_date(ends))).alias("block"))
    holders = stays.groupBy("patient_id", "block").agg(F.max("stay").alias("stay"))
    number = F.unix_date("line_date")
    around = F.array(*[F.struct(F.lit(size).alias("days"), F.floor(number / size).cast("long").alias("number")) for size in BLOCK_DAYS])
    found = (days.select("patient_id", "line_date", F.explode(around).alias("block")).join(holders.hint("merge"), ["patient_id", "block"])
             .groupBy("patient_id", "line_date").agg(F.max("stay")["admission_id"].alias("admission_id")))
    return days.join(found.hint("merge"), ["patient_id", "line_date"], "left")


def lines_outside_stays(lines: DataFrame, days: DataFrame) -> DataFrame:
    """The lines of days that no stay holds."""
    outside = days.where("admission_id is null").select("patient_id", "line_date").hint("merge")
    return lines.join(outside, ["patient_id", "line_date"], "left_semi").select("kind", "line_id", "patient_id", "line_date", "amount")


def cost_statement(silver: DataFrame, days: DataFrame) -> DataFrame:
    """One row per admission with the number and amounts of its bills and procedures."""
    costs = days.where("admission_id is not null").groupBy("admission_id").agg(
        F.sum("bills").alias("bills"), money_sum("amount_billed").alias("amount_billed"),
        F.sum("procedures").alias("procedures"), money_sum("procedure_cost").alias("procedure_cost"))
    none = F.lit(0).cast("long")
    return silver.join(costs.hint("merge"), "admission_id", "left").select(
        "admission_id", "patient_id", "total_charges", F.coalesce("bills", none).alias("bills"), "amount_billed",
        F.coalesce("procedures", none).alias("procedures"), "procedure_cost")


def admission_cost_statement_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                                 lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``gold.admission_cost_statement`` and return it.

    Lines that no stay holds go to ``gold.lines_outside_stays``, one row each. Every line counts in one of the two.
    """
    as_of = resolve_as_of(spark, as_of)
    lake = lakehouse or Lakehouse.for_run(spark, "admission_cost_statement")
    silver = clean_admissions(read_raw(spark, data_dir, "admissions"), as_of)
    lines = cost_lines(clean_billing(read_raw(spark, data_dir, "billing"), as_of),
                       clean_procedures(read_raw(spark, data_dir, "procedures"), as_of))
    days = spark.table(lake.replace(days_with_admission(lines, silver), "silver", "patient_cost_days"))
    lake.replace(lines_outside_stays(lines, days), "gold", "lines_outside_stays")
    return spark.table(lake.replace(cost_statement(silver, days), "gold", "admission_cost_statement"))
