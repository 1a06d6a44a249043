"""Release of admissions to partners outside the hospital, without telling who the patients are.

Names and dates do not leave the house: ages become bands, dates become years. Patients get keyed pseudonyms, so rows of
one patient can be linked, but nobody without the key can work out a pseudonym from a patient number. Rows whose
visible traits few patients share are withheld.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions import canonical_department
from wardflow.plans.silver import clean_admissions
from wardflow.settings import resolve_as_of
from wardflow.sources.raw import read_raw
from wardflow.sources.tables import Lakehouse

# A combination of traits is released if at least so many patients share it.
FEWEST_PATIENTS = 11
TRAITS = ["age_band", "department", "admission_year"]


def age_band(age: str) -> Column:
    """'0-9', '10-19' and so on up to '90+'; NULL for an unknown or negative age."""
    decade = F.floor(F.col(age) / 10) * 10
    return F.when(F.col(age) >= 90, "90+").when(F.col(age) >= 0, F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string")))


def pseudonym(key: bytes):
    """A function from patient numbers to keyed digests.

    It runs in Python so that the key never becomes a literal of the query plan, which logs and history pages show.
    """

    def digests(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda number: hmac.new(key, str(number).encode(), hashlib.sha256).hexdigest())

    return F.pandas_udf(digests, "string")


def deidentified_admissions(silver: DataFrame, vitals: DataFrame, key: bytes, fewest: int = FEWEST_PATIENTS) -> DataFrame:
    """Silver admissions in coarse form, as far as at least ``fewest`` patients share an age band, department and year.

    An unknown band or department is a value like any other when patients are counted. Whoever has ``key`` can link
    pseudonyms to patients; releases under different keys can't be linked to each other.
    """
    # Grouping by a hash as well leaves the join free to split the placeholder patient's many admissions.
    ages = vitals.groupBy(F.xxhash64("patient_id").alias("apart"), "patient_id").agg(
        F.max_by("age", F.struct("landed_at", "source_file")).alias("age")).drop("apart")
    coarse = silver.join(ages, "patient_id", "left").select(
        "patient_id", age_band("age").alias("age_band"), canonical_department("department").alias("department"),
        F.year("admission_date").alias("admission_year"), "length_of_stay", "total_charges")
    common = (coarse.groupBy(*TRAITS).agg(F.count_distinct("patient_id").alias("patients")).where(F.col("patients") >= fewest)
              .select(*[F.col(trait).alias(f"common_{trait}") for trait in TRAITS]))
    shared = [F.col(trait).eqNullSafe(F.col(f"common_{trait}")) for trait in TRAITS]
    return coarse.join(common, shared, "left_semi").select(
        pseudonym(key)("patient_id").alias("patient_key"), *TRAITS, "length_of_stay", "total_charges")


def deidentified_admissions_job(spark: SparkSession, data_dir: str, key: bytes | None = None, as_of: str | None = None,
                                lakehouse: Lakehouse | None = None) -> DataFrame:
    """Replace ``gold.deidentified_admissions`` and return it.

    Without a ``key`` each release draws its own and forgets it, so that nobody can undo the pseudonyms.
    """
    lake = lakehouse or Lakehouse.for_run(spark, "deidentified_admissions")
    silver = clean_admissions(read_raw(spark, data_dir, "admissions"), resolve_as_of(spark, as_of))
    release = deidentified_admissions(silver, read_raw(spark, data_dir, "vitals"), key or secrets.token_bytes(32))
    return spark.table(lake.replace(release, "gold", "deidentified_admissions"))
