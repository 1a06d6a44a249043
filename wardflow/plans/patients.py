"""Patient-level reports: risk bands, top spenders, readmissions, care episodes, orphans, 360 view.

Skew: the placeholder patient holds a large share of admissions. Every report here either
aggregates admissions per patient before joining (map-side combine collapses the hot key), or
uses the bucketed keyed scan in ``wardflow.operators.sequence`` for per-patient ordered logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import canonical_department, money_sum, month_start, parse_pressure, risk_level
from wardflow.operators.sequence import Scan, day_and_id_block, keyed_scan
from wardflow.plans.silver import (
    VITALS_COLUMNS,
    clean_admissions,
    clean_billing,
    clean_procedures,
    current_vitals,
    with_risk_level,
)
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw


def risk_level_summary(vitals: DataFrame) -> DataFrame:
    """Current patients per risk band, with mean age and mean number of conditions."""
    current = with_risk_level(current_vitals(vitals))
    return (current.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.avg("age").alias("avg_age"),
                 F.avg(F.when(F.col("chronic_conditions").isNotNull(), F.size("chronic_conditions")))
                 .alias("avg_conditions")))


def top_patients_by_charges(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` patients with the highest lifetime charges (ties: smaller patient id first).

    ``orderBy().limit()`` plans as a top-k (each task keeps only its best ``k``), not a full sort.
    """
    per_patient = (silver.groupBy("patient_id")
                   .agg(money_sum("total_charges").alias("lifetime_charges"),
                        F.count(F.lit(1)).alias("admissions"))
                   .filter(F.col("lifetime_charges").isNotNull()))
    top = per_patient.orderBy(F.col("lifetime_charges").desc(), F.col("patient_id").asc()).limit(k)
    w = Window.orderBy(F.col("lifetime_charges").desc(), F.col("patient_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "patient_id",
                      "lifetime_charges", "admissions")


def _patient_bands(vitals: DataFrame) -> DataFrame:
    return (current_vitals(vitals)
            .select("patient_id", "age", risk_level().alias("risk_level")))


def department_risk_mix(silver: DataFrame, vitals: DataFrame) -> DataFrame:
    """Admissions and distinct patients per department and the patient's current risk band."""
    per_patient_dept = (silver.groupBy("department", "patient_id")
                        .agg(F.count(F.lit(1)).alias("__n")))
    joined = per_patient_dept.join(_patient_bands(vitals).select("patient_id", "risk_level"),
                                   "patient_id", "left")
    return (joined.groupBy("department", "risk_level")
            .agg(F.sum("__n").alias("admissions"), F.count_distinct("patient_id").alias("patients")))


def high_risk_recent_admissions(silver: DataFrame, vitals: DataFrame, as_of: str,
                                days: int = 90) -> DataFrame:
    """HIGH-risk patients with admissions in the ``days`` up to ``as_of``, with counts and charges."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    recent = (silver.filter((F.col("admission_date") >= start)
                            & (F.col("admission_date") <= F.lit(as_of).cast("date")))
              .groupBy("patient_id")
              .agg(F.count(F.lit(1)).alias("recent_admissions"),
                   F.max("admission_date").alias("last_admission_date"),
                   money_sum("total_charges").alias("recent_charges")))
    high = _patient_bands(vitals).filter(F.col("risk_level") == "HIGH").select("patient_id", "age")
    return high.join(recent, "patient_id", "inner").select(
        "patient_id", "age", "recent_admissions", "last_admission_date", "recent_charges")


def orphan_admissions(silver: DataFrame, vitals: DataFrame) -> DataFrame:
    """Silver admissions whose patient has no vitals record at all.

    An anti join against all vitals rows: without an aggregate on that side, adaptive execution can split the
    partition of a patient with very many admissions.
    """
    return (silver.join(vitals.select("patient_id"), "patient_id", "left_anti")
            .select("admission_id", "patient_id", "department", "admission_date", "total_charges"))


def patients_without_admissions(silver: DataFrame, vitals: DataFrame) -> DataFrame:
    """Patients with a vitals record but no silver admission, with their latest name."""
    per_patient = (vitals.groupBy("patient_id")
                   .agg(F.max_by("patient_name", F.struct("landed_at", "source_file")).alias("patient_name"),
                        F.count(F.lit(1)).alias("vitals_rows")))
    admitted = silver.select("patient_id").distinct()
    return per_patient.join(admitted, "patient_id", "left_anti").select(
        "patient_id", "patient_name", "vitals_rows")


def admission_frequency_histogram(silver: DataFrame) -> DataFrame:
    """How many patients have exactly k admissions, and their share of all admitted patients."""
    per_patient = silver.groupBy("patient_id").agg(F.count(F.lit(1)).alias("admissions_per_patient"))
    hist = per_patient.groupBy("admissions_per_patient").agg(F.count(F.lit(1)).alias("patients"))
    # One row per distinct k reaches this window; that is small whatever the data size.
    total = F.sum("patients").over(Window.partitionBy(F.lit(1)))
    return hist.select("admissions_per_patient", "patients",
                       (F.col("patients") / total).cast("double").alias("share"))


def undischarged_admissions(silver: DataFrame, as_of: str) -> DataFrame:
    """Admissions still open on ``as_of`` with the days spent in house so far."""
    return (silver.filter(F.col("discharge_date").isNull())
            .select("admission_id", "patient_id", "department", "admission_date",
                    F.datediff(F.lit(as_of).cast("date"), F.col("admission_date")).alias("days_in_house")))


def readmissions_30d(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """Flag admissions that start within ``window_days`` of the same patient's previous discharge.

    The previous admission is the one just before in (admission_date, admission_id) order. The
    per-patient order is computed with the bucketed keyed scan, so the placeholder patient's
    admissions are spread over many tasks.
    """
    return (_flag_readmissions(silver, window_days)
            .select("admission_id", "patient_id", "prev_admission_id", "days_since_discharge", "is_readmission"))


def _flag_readmissions(silver: DataFrame, window_days: int) -> DataFrame:
    scanned = keyed_scan(
        silver.select("admission_id", "patient_id", "department", "admission_date", "discharge_date"),
        keys=["patient_id"], order=["admission_date", "admission_id"],
        buckets=day_and_id_block("admission_date", "admission_id"),
        scans=[Scan("prev", "prev_admission_id", F.col("admission_id")),
               Scan("prev", "prev_discharge_date", F.col("discharge_date"))])
    days = F.datediff(F.col("admission_date"), F.col("prev_discharge_date"))
    return scanned.withColumns({
        "days_since_discharge": days,
        "is_readmission": F.coalesce(days.between(0, window_days), F.lit(False))})


def readmission_rates_monthly(silver: DataFrame, window_days: int = 30) -> DataFrame:
    """Per canonical department and admission month: admissions, readmissions within
    ``window_days`` of the patient's previous discharge, and their share."""
    flagged = _flag_readmissions(silver, window_days)
    return (flagged.groupBy(canonical_department("department").alias("department"),
                            month_start("admission_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count(F.when(F.col("is_readmission"), 1)).alias("readmissions"))
            .withColumn("readmission_rate", (F.col("readmissions") / F.col("admissions")).cast("double")))


def care_episodes(silver: DataFrame, gap_days: int = 1, id_block: int = 1 << 16) -> DataFrame:
    """Chain each patient's admissions into care episodes.

    In (admission_date, admission_id) order, an admission continues the current episode when it
    starts at most ``gap_days`` after the latest discharge seen so far in the episode; otherwise it
    opens a new one. Episodes count from 1 per patient; two of them may start on one day. Discharges of earlier episodes all lie before the current episode's start, so
    the latest discharge over *all* earlier admissions of the patient decides the same way.

    One bucketed pass, balanced for a hot patient: buckets are (admission day, block of ids), so
    all admissions of a bucket share their day d. An admission then opens an episode exactly when
    it clears both the latest earlier discharge inside its bucket (a local window) and the latest
    discharge of all earlier buckets (a per-patient window over bucket summaries). The second test
    is the same for the whole bucket, so episode numbers are the carried count of earlier starts
    plus the running count of local passes, counted only when the bucket clears the carry.
    """
    rows = (silver.select("admission_id", "patient_id", "department", "admission_date", "discharge_date",
                          "total_charges")
            .withColumn("__block", F.floor(F.col("admission_id") / F.lit(id_block))))
    group = ["patient_id", "admission_date", "__block"]
    w = Window.partitionBy(*group).orderBy("admission_id")
    local_latest = F.max("discharge_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    day = F.col("admission_date")

    def clears(latest):
        return latest.isNull() | (day > F.date_add(latest, gap_days))

    scanned = (rows.withColumn("__rn", F.row_number().over(w))
               .withColumn("__pass", clears(local_latest).cast("int"))
               .withColumn("__cum", F.sum("__pass").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    rn = F.col("__rn")
    summary = scanned.groupBy(*group).agg(
        F.max_by("__cum", rn).alias("__passes"), F.max("discharge_date").alias("__bucket_latest"))
    wk = Window.partitionBy("patient_id").orderBy("admission_date", "__block")
    carried_latest = F.max("__bucket_latest").over(wk.rowsBetween(Window.unboundedPreceding, -1))
    bucket_clears = summary.withColumn("__clears", clears(carried_latest).cast("int"))
    carry = (bucket_clears
             .withColumn("__starts", F.col("__clears") * F.col("__passes"))
             .withColumn("__before", F.coalesce(
                 F.sum("__starts").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(*group, "__clears", "__before"))
    numbered = (scanned.join(carry, on=group, how="inner")
                .withColumn("__episode", F.col("__before") + F.col("__clears") * F.col("__cum")))
    return (numbered.groupBy("patient_id", "__episode")
            .agg(F.min("admission_date").alias("episode_start"),
                 F.max("discharge_date").alias("episode_end"),
                 F.count(F.lit(1)).alias("admissions"),
                 F.array_sort(F.collect_set("department")).alias("departments"),
                 money_sum("total_charges").alias("charges"))
            .withColumnRenamed("__episode", "episode").withColumn("episode", F.col("episode").cast("int")))


def vitals_pressure_readings(vitals: DataFrame) -> DataFrame:
    """Systolic and diastolic numbers from each current patient's blood pressure text."""
    systolic, diastolic, valid = parse_pressure("blood_pressure")
    return current_vitals(vitals).select(
        "patient_id", systolic.alias("systolic"), diastolic.alias("diastolic"),
        valid.alias("pressure_valid"), "heart_rate")


def risk_level_changes(vitals: DataFrame) -> DataFrame:
    """Patients whose risk band differs between their first and latest vitals version.

    A version is a patient's row in one file; copies within a file are collapsed first.
    """
    versions = (vitals.select(*VITALS_COLUMNS).dropDuplicates(["patient_id", "source_file"])
                .withColumn("risk_level", risk_level()))
    when = F.struct("landed_at", "source_file")
    per_patient = (versions.groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("versions"),
                        F.min_by(F.struct("risk_level", "age"), when).alias("__first"),
                        F.max_by(F.struct("risk_level", "age"), when).alias("__latest")))
    return (per_patient
            .filter((F.col("versions") >= 2)
                    & ~F.col("__first.risk_level").eqNullSafe(F.col("__latest.risk_level")))
            .select("patient_id", F.col("__first.risk_level").alias("first_risk"),
                    F.col("__latest.risk_level").alias("latest_risk"),
                    F.col("__first.age").alias("first_age"), F.col("__latest.age").alias("latest_age"),
                    "versions"))


def patient_360(silver: DataFrame, billing: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per patient in any source: admissions, bills and procedures with their money and last activity.

    Each source is aggregated per patient, the three are stacked with a union and folded with
    one more aggregation: no outer joins, one shuffle per source plus one small final one.
    """
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("decimal(18,2)")
    adm = silver.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("admissions"), money_sum("total_charges").alias("admission_charges"),
        zero.alias("bills"), none.alias("amount_billed"), zero.alias("procedures"),
        none.alias("procedure_cost"), F.max("admission_date").alias("last_activity_date"))
    bil = billing.groupBy("patient_id").agg(
        zero.alias("admissions"), none.alias("admission_charges"),
        F.count(F.lit(1)).alias("bills"), money_sum("amount_billed").alias("amount_billed"),
        zero.alias("procedures"), none.alias("procedure_cost"),
        F.max("billing_date").alias("last_activity_date"))
    pro = procedures.groupBy("patient_id").agg(
        zero.alias("admissions"), none.alias("admission_charges"), zero.alias("bills"),
        none.alias("amount_billed"), F.count(F.lit(1)).alias("procedures"),
        money_sum("cost").alias("procedure_cost"), F.max("procedure_date").alias("last_activity_date"))
    stacked = adm.unionByName(bil).unionByName(pro)
    return stacked.groupBy("patient_id").agg(
        F.sum("admissions").alias("admissions"), money_sum("admission_charges").alias("admission_charges"),
        F.sum("bills").alias("bills"), money_sum("amount_billed").alias("amount_billed"),
        F.sum("procedures").alias("procedures"), money_sum("procedure_cost").alias("procedure_cost"),
        F.max("last_activity_date").alias("last_activity_date"))


# -- jobs ----------------------------------------------------------------------------------------

def _silver(spark: SparkSession, data_dir: str, as_of: str | None) -> DataFrame:
    return clean_admissions(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))


def risk_level_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_level_summary(read_raw(spark, data_dir, "vitals"))


def top_patients_by_charges_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                                k: int = 100) -> DataFrame:
    return top_patients_by_charges(_silver(spark, data_dir, as_of), k)


def department_risk_mix_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return department_risk_mix(_silver(spark, data_dir, as_of), read_raw(spark, data_dir, "vitals"))


def high_risk_recent_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None,
                                    days: int = 90) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return high_risk_recent_admissions(_silver(spark, data_dir, as_of), read_raw(spark, data_dir, "vitals"),
                                       as_of, days)


def orphan_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return orphan_admissions(_silver(spark, data_dir, as_of), read_raw(spark, data_dir, "vitals"))


def patients_without_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return patients_without_admissions(_silver(spark, data_dir, as_of), read_raw(spark, data_dir, "vitals"))


def admission_frequency_histogram_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return admission_frequency_histogram(_silver(spark, data_dir, as_of))


def undischarged_admissions_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return undischarged_admissions(_silver(spark, data_dir, as_of), as_of)


def readmissions_30d_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return readmissions_30d(_silver(spark, data_dir, as_of))


def readmission_rates_monthly_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return readmission_rates_monthly(_silver(spark, data_dir, as_of))


def care_episodes_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return care_episodes(_silver(spark, data_dir, as_of))


def vitals_pressure_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals_pressure_readings(read_raw(spark, data_dir, "vitals"))


def risk_level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_level_changes(read_raw(spark, data_dir, "vitals"))


def patient_360_job(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    as_of = resolve_as_of(spark, as_of)
    return patient_360(_silver(spark, data_dir, as_of),
                       clean_billing(read_raw(spark, data_dir, "billing"), as_of),
                       clean_procedures(read_raw(spark, data_dir, "procedures"), as_of))
