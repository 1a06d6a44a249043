"""Keyed deduplication.

``latest_per_key`` and ``earliest_per_key`` keep one row per key chosen by an ordering. They are a
``row_number() = 1`` filter, which Spark plans with a partial group limit before the shuffle, so
each map task sends at most one row per key even when one key has a huge number of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (give a complete order for a fixed survivor)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    rn = "__wardflow_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   by: Sequence[str] = ("landed_at", "source_file")) -> DataFrame:
    """One row per key from the latest delivery: greatest ``landed_at``, ties by greatest ``source_file``."""
    return first_by_order(df, keys, [F.col(c).desc_nulls_last() for c in by])


def earliest_per_key(df: DataFrame, keys: Sequence[str],
                     by: Sequence[str] = ("landed_at", "source_file")) -> DataFrame:
    """One row per key from the earliest delivery: smallest ``landed_at``, ties by smallest ``source_file``."""
    return first_by_order(df, keys, [F.col(c).asc_nulls_last() for c in by])


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies; which copy survives is open.

    Planned as an aggregate with map-side combining, so copies collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))
