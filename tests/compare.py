"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd

# Columns filled from the run's clock; their values are not compared.
CLOCK_COLUMNS = {"processed_time", "updated_at", "ingestion_time"}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (decimal.Decimal, float, np.floating, int, np.integer)):
        x = float(v)
        if math.isnan(x):
            return None
        x = round(x, 4)
        return int(x) if x.is_integer() else x
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            # A date read through pandas arrives as midnight; compare it as the date.
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> str | None:
    """None when equal as multisets (floats to 4 decimals); otherwise a short description."""
    cols = [c for c in duck_pdf.columns if c not in CLOCK_COLUMNS]
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return f"missing columns {missing}"
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first difference: spark {x} vs sql {y}"
    return None


def duck_views(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("admissions", "vitals", "billing", "procedures", "audit_events", "discharges"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
