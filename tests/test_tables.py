import pytest
from pyspark.sql import functions as F

from wardflow.schemas import DAILY_REVENUE_DDL
from wardflow.sources import fs
from wardflow.sources.tables import Lakehouse, SchemaChangeError


def _lake(spark, scratch, prefix):
    return Lakehouse(spark, f"{scratch}/lake", prefix=prefix)


def test_failed_replace_keeps_old_rows(spark, scratch):
    lake = _lake(spark, scratch, "t1_")
    full = lake.replace(spark.range(5), "silver", "numbers")
    bad = spark.range(5).withColumn("id", F.when(F.col("id") == 3, F.raise_error("boom")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        lake.replace(bad, "silver", "numbers")
    assert sorted(r[0] for r in spark.table(full).collect()) == [0, 1, 2, 3, 4]


def test_replacing_rows_never_drops_the_table(spark, scratch, monkeypatch):
    lake = _lake(spark, scratch, "t5_")
    full = lake.replace(spark.range(5), "silver", "kept")
    said, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: said.append(text) or sql(self, text, *a, **k))
    lake.replace(spark.range(7), "silver", "kept")
    assert not any(text.startswith("DROP TABLE") and "`kept`" in text for text in said)
    assert spark.table(full).count() == 7


def test_schema_change_refused_or_allowed(spark, scratch):
    lake = _lake(spark, scratch, "t2_")
    full = lake.replace(spark.range(3), "silver", "t")
    with pytest.raises(SchemaChangeError):
        lake.replace(spark.range(3).withColumn("x", F.lit(1)), "silver", "t", allow_schema_change=False)
    lake.replace(spark.range(3).withColumn("x", F.lit(1)), "silver", "t", allow_schema_change=True)
    assert spark.table(full).columns == ["id", "x"]


def test_typed_insert_overflow_fails_and_keeps_old_table(spark, scratch):
    lake = _lake(spark, scratch, "t3_")
    row = "select date'2024-01-01' d, 'Cardiology' dep, 1.0 r, 1 n, {stay} s, 1 u, current_timestamp() t"
    full = lake.insert_typed(spark.sql(row.format(stay="2.5")), "gold", "daily_revenue", DAILY_REVENUE_DDL)
    with pytest.raises(Exception):
        lake.insert_typed(spark.sql(row.format(stay="1000.0")), "gold", "daily_revenue", DAILY_REVENUE_DDL)
    got = spark.table(full).collect()
    assert len(got) == 1 and float(got[0]["avg_length_of_stay"]) == 2.5
    assert spark.table(full).schema["avg_length_of_stay"].dataType.simpleString() == "decimal(5,2)"


def test_managed_and_external_drop(spark, scratch):
    lake = _lake(spark, scratch, "t4_")
    ext_path = f"{scratch}/external/metrics"
    managed = lake.create_managed(spark.range(3), "gold", "m")
    external = lake.create_external(spark.range(3), "gold", "e", ext_path)
    managed_path = lake.location(managed)
    assert lake.table_kind(managed) == "MANAGED" and lake.table_kind(external) == "EXTERNAL"
    spark.sql(f"DROP TABLE {managed}")
    spark.sql(f"DROP TABLE {external}")
    assert not fs.exists(spark, managed_path)
    assert spark.read.parquet(ext_path).count() == 3
