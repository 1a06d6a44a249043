"""Hospital operations: stays, census, volumes and money per department over time.

Department text is grouped exactly as stored (case and spaces matter; NULL is its own group);
``wardflow.functions.canonical_department`` maps spellings when a report needs them merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import approx_distinct, money_sum, month_start
from wardflow.operators.quantiles import nearest_rank_percentiles
from wardflow.plans.silver import clean_admissions, clean_billing, clean_procedures
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw

# First day the census report covers.
CENSUS_START = "2023-01-01"


def los_percentiles(silver: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the stay per department."""
    out = nearest_rank_percentiles(silver, ["department"], "length_of_stay",
                                   {"p50_stay": 0.5, "p90_stay": 0.9}, count_name="n_stays")
    return out.select("department", F.col("n_stays").cast("long"),
                      F.col("p50_stay").cast("int"), F.col("p90_stay").cast("int"))


def approx_los_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the stay per department and month.

    ``percentile_approx`` keeps a bounded sketch per group, merged across tasks; with the default
    accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy)
    return (silver.groupBy("department", month_start("admission_date").alias("month"))
            .agg(F.count("length_of_stay").alias("n_stays"), q.alias("__q"))
            .select("department", "month", "n_stays",
                    F.col("__q")[0].cast("int").alias("approx_p50"),
                    F.col("__q")[1].cast("int").alias("approx_p90")))


def approx_daily_unique_patients(silver: DataFrame) -> DataFrame:
    """Admissions and approximate distinct patients (HLL sketch) per department and day."""
    return (silver.groupBy("department", "admission_date")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 approx_distinct("patient_id").alias("approx_patients")))


def department_occupancy_daily(silver: DataFrame, as_of: str, start: str = CENSUS_START) -> DataFrame:
    """In-house census per department and day from ``start`` through ``as_of``.

    An admission is in house on day d when admitted on or before d and discharged after d (or not
    yet discharged). Nothing is kept per stay and day: a stay adds one on its first day and takes it
    away on the day after its last, and running sums over the days of a department give the census.
    A patient counts once, so each stay adds only the days that the patient's earlier ones leave open.
    """
    begin, end = F.lit(start).cast("date"), F.date_add(F.lit(as_of).cast("date"), 1)
    first = F.greatest("admission_date", begin)
    until = F.greatest(first, F.least(F.coalesce("discharge_date", end), end))
    # Equal stays are folded, so even the placeholder patient has few spans. Those without a night are empty.
    spans = (silver.where(F.col("admission_date") < end)
             .groupBy("department", "patient_id", first.alias("first"), until.alias("until"))
             .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("admission_date") >= begin).alias("admitted")))
    before = Window.partitionBy("department", "patient_id").orderBy("first", "until").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("open_from", F.greatest("first", F.max("until").over(before)))
    none, patient = F.lit(0).cast("long"), F.when(F.col("until") > F.col("open_from"), 1).otherwise(0).cast("long")

    def change(day: str, stays: Column, patients: Column, admitted: Column) -> Column:
        return F.struct(F.col(day).alias("day"), stays.alias("stays"), patients.alias("patients"), admitted.alias("admitted"))

    changes = spans.select("department", F.inline(F.array(
        change("first", F.col("stays"), none, F.col("admitted")), change("open_from", none, patient, none),
        change("until", -F.col("stays"), -patient, none))))
    # From here on there is at most one row per department and day.
    daily = changes.groupBy("department", "day").agg(*[F.sum(c).alias(c) for c in ("stays", "patients", "admitted")])
    by_day = Window.partitionBy("department").orderBy("day")
    levels = daily.select("department", "day", F.sum("stays").over(by_day).alias("census"), F.sum("patients").over(by_day).alias("patients"),
                          "admitted", F.lead("day").over(by_day).alias("next")).where("census > 0")
    return (levels.withColumn("census_date", F.explode(F.sequence("day", F.date_sub("next", 1))))
            .select("department", "census_date", "census", "patients",
                    F.when(F.col("census_date") == F.col("day"), F.col("admitted")).otherwise(none).alias("admitted")))


def department_revenue_yoy(silver: DataFrame) -> DataFrame:
    """Monthly revenue per department beside the same month one year earlier."""
    monthly = (silver.groupBy("department", F.year("admission_date").alias("year"),
                              F.month("admission_date").alias("month"))
               .agg(money_sum("total_charges").alias("revenue")))
    # The window sees one row per department, month and year: small whatever the data size.
    w = Window.partitionBy("department", "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("revenue").over(w)
    return monthly.select("department", "year", "month", "revenue",
                          prev.alias("prev_year_revenue"),
                          (F.col("revenue") - prev).cast("decimal(18,2)").alias("change"))


def department_financials_monthly(silver: DataFrame, billing: DataFrame, procedures: DataFrame) -> DataFrame:
    """Admission charges, billed amounts and procedure costs per department and month.

    Each source is aggregated on its own and the results are stacked and folded, so a month that
    appears in only one source still gets a row.
    """
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("decimal(18,2)")

    def monthly(df, date_col, count_name, money_col, money_name):
        cols = {"admissions": zero, "admission_charges": none, "bills": zero, "amount_billed": none,
                "procedures": zero, "procedure_cost": none}
        cols[count_name] = F.count(F.lit(1))
        cols[money_name] = money_sum(money_col)
        return (df.groupBy("department", month_start(date_col).alias("month"))
                .agg(*[v.alias(k) for k, v in cols.items()]))

    stacked = (monthly(silver, "admission_date", "admissions", "total_charges", "admission_charges")
               .unionByName(monthly(billing, "billing_date", "bills", "amount_billed", "amount_billed"))
               .unionByName(monthly(procedures, "procedure_date", "procedures", "cost", "procedure_cost")))
    return stacked.groupBy("department", "month").agg(
        F.sum("admissions").alias("admissions"), money_sum("admission_charges").alias("admission_charges"),
        F.sum("bills").alias("bills"), money_sum("amount_billed").alias("amount_billed"),
        F.sum("procedures").alias("procedures"), money_sum("procedure_cost").alias("procedure_cost"))


def procedure_mix_monthly(procedures: DataFrame) -> DataFrame:
    """Procedure volume, cost and distinct patients per department, procedure and month."""
    return (procedures.groupBy("department", "procedure_name",
                               F.year("procedure_date").alias("year"), F.month("procedure_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("procedures"), money_sum("cost").alias("total_cost"),
                 F.count_distinct("patient_id").alias("patients")))


def billing_daily_department(billing: DataFrame) -> DataFrame:
    """Billing lines, amounts, quantities and distinct patients per day and department."""
    return (billing.groupBy("billing_date", "department")
            .agg(F.count(F.lit(1)).alias("lines"), money_sum("amount_billed").alias("amount_billed"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.count_distinct("patient_id").alias("patients")))


# -- jobs ----------------------------------------------------------------------------------------

def _silver(spark: SparkSession, data_dir: str, as_of: str | None) -> DataFrame:
    return clean_admissions(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))


def los_percentiles_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return los_percentiles(_silver(spark, data_dir, as_of))


def approx_los_quantiles_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return approx_los_quantiles(_silver(spark, data_dir, as_of))


def approx_daily_unique_patients_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return approx_daily_unique_patients(_silver(spark, data_dir, as_of))


def department_occupancy_daily_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return department_occupancy_daily(_silver(spark, data_dir, as_of), as_of)


def department_revenue_yoy_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return department_revenue_yoy(_silver(spark, data_dir, as_of))


def department_financials_monthly_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return department_financials_monthly(
        _silver(spark, data_dir, as_of),
        clean_billing(read_raw(spark, data_dir, "billing"), as_of),
        clean_procedures(read_raw(spark, data_dir, "procedures"), as_of))


def procedure_mix_monthly_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return procedure_mix_monthly(clean_procedures(read_raw(spark, data_dir, "procedures"), as_of))


def billing_daily_department_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return billing_daily_department(clean_billing(read_raw(spark, data_dir, "billing"), as_of))
