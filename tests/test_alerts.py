"""Readmission alerts equal their SQL, however the files are split into batches and runs."""

import os

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import compare
from wardflow.sources.tables import Lakehouse
from wardflow.streaming.alerts import READMISSION_ALERTS_SQL, run_readmission_alerts


def _deliver(rows, folder, first, last):
    """Write months ``first`` to ``last`` of landing as one file, stamped with their place in the order."""
    part = rows.where(F.col("month").between(first, last)).drop("month").toArrow()
    path = f"{folder}/{first:02}.parquet"
    pq.write_table(part, path)
    os.utime(path, (1000 + first, 1000 + first))


def test_alerts_equal_their_sql_for_any_batches(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/admissions.parquet")
    newest = raw.agg(F.max("landed_at")).first()[0]
    age = F.floor(F.months_between(F.lit(newest), F.date_trunc("month", "landed_at")))
    rows = raw.withColumn("month", F.greatest(F.lit(0), 11 - age).cast("int")).cache()
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW admissions AS SELECT * FROM '{data_root}/sf0.001/admissions.parquet'")
    want = duck.execute(READMISSION_ALERTS_SQL).df()
    assert len(want)
    for n, runs in enumerate([[[(0, 3), (4, 9)], [(10, 11)], []], [[(0, 11)]]]):
        folder, lake = tmp_path / f"landing{n}", Lakehouse(spark, str(tmp_path / f"lake{n}"), f"alerts{n}_")
        folder.mkdir()
        for run in runs:
            for first, last in run:
                _deliver(rows, folder, first, last)
            view = run_readmission_alerts(spark, lake, str(folder), raw.schema)
        assert compare(spark.table(view).toPandas(), want) is None
