"""Catalog tables stored as Parquet: safe replacement, typed inserts, managed and external tables.

Replacing a table never writes over the files a reader is using. Each version is written to a new
folder; only after the write has succeeded does the catalog entry move to the new folder. A failed
write therefore leaves the old table readable, and the folder of the failed attempt is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardflow.session import run_folder
from wardflow.sources import fs


class SchemaChangeError(ValueError):
    """Raised when a replacement would change the schema of a table that does not allow it."""


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
           [(f.name, f.dataType.simpleString()) for f in b.fields]


def text_literal(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def table_location(spark: SparkSession, full: str) -> str | None:
    """The folder a catalog table reads, or None when the table does not exist."""
    if not spark.catalog.tableExists(full):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(full)}").collect():
        if r[0] == "Location":
            return r[1]
    return None


def _same_folder(a: str, b: str) -> bool:
    def norm(p):
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    return norm(a) == norm(b)


def claim_table(spark: SparkSession, full: str, location: str) -> bool:
    """True when ``full`` already is the table over ``location``. A catalog entry of the same name
    over another folder (left by an earlier run) is dropped; its files are not touched."""
    current = table_location(spark, full)
    if current is None:
        return False
    if _same_folder(current, location):
        return True
    spark.sql(f"DROP TABLE {_quote(full)}")
    return False


class Lakehouse:
    """Databases (one per tier) and versioned table folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def for_run(cls, spark: SparkSession, name: str, prefix: str = "") -> Lakehouse:
        return cls(spark, run_folder(spark, name), prefix)

    # -- names and folders -------------------------------------------------------------
    def database(self, tier: str) -> str:
        db = f"{self.prefix}{tier}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")
        return db

    def table_name(self, tier: str, name: str) -> str:
        return f"{self.database(tier)}.{name}"

    def _new_version(self, tier: str, name: str) -> str:
        return f"{self.root}/tables/{self.prefix}{tier}/{name}/v-{uuid.uuid4().hex[:12]}"

    def exists(self, full: str) -> bool:
        return self.spark.catalog.tableExists(full)

    def _point(self, full: str, location: str, ddl: str | None = None, comment: str | None = None,
               properties: dict | None = None) -> None:
        """Make ``full`` an external Parquet table over ``location`` (catalog-only operations)."""
        cols = f"({ddl}) " if ddl else ""
        extra = ""
        if comment:
            extra += " COMMENT '" + comment.replace("'", "\\'") + "'"
        if properties:
            props = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
            extra += f" TBLPROPERTIES ({props})"
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
        self.spark.sql(f"CREATE TABLE {_quote(full)} {cols}USING parquet LOCATION '{location}'{extra}")

    # -- writes --------------------------------------------------------------------------
    def replace(self, df: DataFrame, tier: str, name: str, allow_schema_change: bool = True,
                comment: str | None = None, properties: dict | None = None,
                partition_by: list[str] | None = None) -> str:
        """Replace all rows of ``tier.name`` with ``df``.

        With ``allow_schema_change=False`` a schema different from the existing table's is refused
        before anything is written.
        """
        full = self.table_name(tier, name)
        if not allow_schema_change and self.exists(full):
            current = self.spark.table(full).schema
            if not _same_schema(current, df.schema):
                raise SchemaChangeError(
                    f"{full}: schema {df.schema.simpleString()} differs from {current.simpleString()}")
        location = self._new_version(tier, name)
        staging = f"{self.database(tier)}.__staging_{name}_{uuid.uuid4().hex[:8]}"
        writer = df.write.format("parquet").option("path", location)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.saveAsTable(staging)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
            fs.delete(self.spark, location)
            raise
        self._swap(staging, full, comment, properties)
        return full

    def _swap(self, staging: str, full: str, comment: str | None, properties: dict | None) -> None:
        """Point ``full`` at the staging table's files (catalog-only; both are external tables).

        A table that keeps its columns only changes its location, so readers always find it. Partitioned tables
        and those with other columns are dropped and made anew.
        """
        if (self.exists(full) and self.table_kind(full) == "EXTERNAL"
                and _same_schema(self.spark.table(full).schema, self.spark.table(staging).schema)
                and not any(c.isPartition for t in (full, staging) for c in self.spark.catalog.listColumns(t))):
            self.spark.sql(f"ALTER TABLE {_quote(full)} SET LOCATION '{self.location(staging)}'")
            self.spark.sql(f"DROP TABLE {_quote(staging)}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
            self.spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(full)}")
        if comment:
            text = comment.replace("'", "\\'")
            self.spark.sql(f"COMMENT ON TABLE {_quote(full)} IS '{text}'")
        if properties:
            props = ", ".join(f"'{k}'='{v}'" for k, v in properties.items())
            self.spark.sql(f"ALTER TABLE {_quote(full)} SET TBLPROPERTIES ({props})")

    def insert_typed(self, df: DataFrame, tier: str, name: str, ddl: str) -> str:
        """Create or replace ``tier.name`` with the declared columns, then insert ``df`` by position.

        Values are cast to the declared types under ANSI store assignment: a value that does not
        fit (for example a mean stay of 1,000 days into DECIMAL(5,2)) fails the job, and the
        previous version of the table stays in place.
        """
        full = self.table_name(tier, name)
        location = self._new_version(tier, name)
        staging = f"{self.database(tier)}.__staging_{name}_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"CREATE TABLE {_quote(staging)} ({ddl}) USING parquet LOCATION '{location}'")
        try:
            df.write.insertInto(staging, overwrite=True)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
            fs.delete(self.spark, location)
            raise
        self._swap(staging, full, None, None)
        return full

    def create_managed(self, df: DataFrame, tier: str, name: str, ddl: str | None = None) -> str:
        """A managed table: its files live under the database folder and go when it is dropped."""
        full = self.table_name(tier, name)
        if ddl:
            self.spark.sql(f"CREATE TABLE {_quote(full)} ({ddl}) USING parquet")
            df.write.insertInto(full)
        else:
            df.write.format("parquet").saveAsTable(full)
        return full

    def create_external(self, df: DataFrame, tier: str, name: str, location: str,
                        ddl: str | None = None) -> str:
        """An external table at ``location``: dropping it leaves the files in place."""
        full = self.table_name(tier, name)
        cols = f"({ddl}) " if ddl else ""
        if ddl:
            self.spark.sql(f"CREATE TABLE {_quote(full)} {cols}USING parquet LOCATION '{location}'")
            df.write.insertInto(full)
        else:
            df.write.mode("errorifexists").parquet(location)
            self.spark.sql(f"CREATE TABLE {_quote(full)} USING parquet LOCATION '{location}'")
        return full

    def location(self, full: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(full)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(f"{full} has no location")

    def table_kind(self, full: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(full)}").collect()
        for r in rows:
            if r[0] == "Type":
                return r[1].upper()
        return "UNKNOWN"
