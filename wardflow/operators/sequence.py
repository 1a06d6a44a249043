"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The placeholder patient
or a busy service account would then serialise a large part of the job on one executor. This
operator splits each key's ordered rows into *buckets*: caller-supplied expressions that never
decrease along the order (for example the day, then a block of ids within the day). It runs in two
levels, all with built-in window functions:

1. Within each (key, bucket) group, the usual window functions give the local answer.
2. Each group is summarised to one row (last value, first value, max, sum). A window over the
   summaries of a key (one row per bucket, so small even for a hot key) yields the carry-in
   from earlier buckets (or, for ``next``, from later ones), which is joined back on
   (key, bucket) and combined with the local answer.

The result is exact: the same as one window over the whole key.

Scan kinds (``Scan.kind``):

* ``prev``       value of ``expr`` on the previous row of the key (NULL on the first)
* ``next``       value of ``expr`` on the next row of the key (NULL on the last)
* ``max_before`` max of non-NULL ``expr`` over the key's earlier rows (NULL if none)
* ``sum_upto``   sum of ``expr`` over the key's rows up to and including this one (NULLs count 0)

Keys, order columns and buckets must be non-NULL (callers filter such rows first), and ``order``
should be a total order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scan:
    kind: str
    name: str
    expr: Column


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: Sequence[Column],
               scans: Sequence[Scan]) -> DataFrame:
    """Add one column per scan to ``df``. ``order`` names ascending columns; see the module doc."""
    kinds = {s.kind for s in scans}
    unknown = kinds - {"prev", "next", "max_before", "sum_upto"}
    if unknown:
        raise ValueError(f"unknown scan kinds: {sorted(unknown)}")
    keys = list(keys)
    bnames = [f"__b{i}" for i in range(len(buckets))]
    vnames = {s.name: f"__v_{s.name}" for s in scans}
    group = keys + bnames

    staged = df.withColumns({**dict(zip(bnames, buckets)), **{vnames[s.name]: s.expr for s in scans}})
    # Keys and buckets are non-NULL by contract; stating it here gives both branches below the
    # same filters, so Spark computes and shuffles the input once and reuses that exchange.
    not_null = F.lit(True)
    for c in group:
        not_null = not_null & F.col(c).isNotNull()
    staged = staged.filter(not_null)
    order_cols = [F.col(c).asc() for c in order]
    w = Window.partitionBy(*group).orderBy(*order_cols)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local = {"__rn": F.row_number().over(w)}
    for s in scans:
        v = F.col(vnames[s.name])
        if s.kind == "prev":
            local[f"__l_{s.name}"] = F.lag(v).over(w)
        elif s.kind == "next":
            local[f"__l_{s.name}"] = F.lead(v).over(w)
        elif s.kind == "max_before":
            local[f"__l_{s.name}"] = F.max(v).over(w_before)
        else:
            local[f"__l_{s.name}"] = F.coalesce(F.sum(v).over(w_upto), F.lit(0))
    scanned = staged.withColumns(local)

    # One summary row per (key, bucket), read off the window's output at the group's first or last
    # row. Grouping on the window's own partitioning needs no shuffle, and because the summary uses
    # window columns, both branches share one scan and one exchange of the input.
    rn = F.col("__rn")
    summary_aggs = [F.max(rn).alias("__rows")]
    for s in scans:
        v, lv = F.col(vnames[s.name]), F.col(f"__l_{s.name}")
        if s.kind == "prev":
            summary_aggs.append(F.max_by(v, rn).alias(f"__s_{s.name}"))
        elif s.kind == "next":
            summary_aggs.append(F.min_by(v, rn).alias(f"__s_{s.name}"))
        elif s.kind == "max_before":
            summary_aggs.append(F.max_by(F.greatest(lv, v), rn).alias(f"__s_{s.name}"))
        else:
            summary_aggs.append(F.max_by(lv, rn).alias(f"__s_{s.name}"))
    summary = scanned.groupBy(*group).agg(*summary_aggs)

    wk = Window.partitionBy(*keys).orderBy(*[F.col(b).asc() for b in bnames])
    carries = {}
    for s in scans:
        sv = F.col(f"__s_{s.name}")
        if s.kind == "prev":
            carries[f"__c_{s.name}"] = F.lag(sv).over(wk)
        elif s.kind == "next":
            carries[f"__c_{s.name}"] = F.lead(sv).over(wk)
        elif s.kind == "max_before":
            carries[f"__c_{s.name}"] = F.max(sv).over(wk.rowsBetween(Window.unboundedPreceding, -1))
        else:
            carries[f"__c_{s.name}"] = F.coalesce(
                F.sum(sv).over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carry = summary.select(*group, "__rows", *[v.alias(k) for k, v in carries.items()])

    joined = scanned.join(carry, on=group, how="inner")
    out = {}
    for s in scans:
        lv, cv = F.col(f"__l_{s.name}"), F.col(f"__c_{s.name}")
        if s.kind == "prev":
            out[s.name] = F.when(F.col("__rn") == 1, cv).otherwise(lv)
        elif s.kind == "next":
            out[s.name] = F.when(F.col("__rn") == F.col("__rows"), cv).otherwise(lv)
        elif s.kind == "max_before":
            out[s.name] = F.greatest(lv, cv)
        else:
            out[s.name] = lv + cv
    result = joined.withColumns(out)
    drop = (bnames + list(vnames.values()) + ["__rn", "__rows"]
            + [f"__l_{s.name}" for s in scans] + [f"__c_{s.name}" for s in scans])
    return result.drop(*[c for c in drop if c in result.columns])


def day_and_id_block(date_col: str, id_col: str, block: int = 1 << 16) -> list[Column]:
    """Buckets for an order of (date, id): the day, then blocks of ``block`` consecutive ids.

    With unique ids a bucket never holds more than ``block`` rows of one key.
    """
    return [F.col(date_col), F.floor(F.col(id_col) / F.lit(block))]


def minute_of(ts_col: str) -> list[Column]:
    """Buckets for an order starting with a timestamp: the minute it falls in."""
    return [F.date_trunc("minute", F.col(ts_col))]


def gap_sessions(df: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: Sequence[Column],
                 time_col: str, gap: Column, name: str = "session_no") -> DataFrame:
    """Number each key's rows into sessions: a row opens a new session when it is the key's first
    or comes more than ``gap`` (an interval) after the previous row. One bucketed pass.

    Within a bucket the starts of all rows but the first are known locally. The first row of each
    bucket is settled in the per-key summary, from the last time of the previous bucket, and the
    running count of starts is carried over the buckets there as well.
    """
    keys = list(keys)
    bnames = [f"__b{i}" for i in range(len(buckets))]
    group = keys + bnames
    staged = df.withColumns(dict(zip(bnames, buckets)))
    not_null = F.lit(True)
    for c in group:
        not_null = not_null & F.col(c).isNotNull()
    staged = staged.filter(not_null)

    t = F.col(time_col)
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc() for c in order])
    prev = F.lag(t).over(w)
    local_start = F.when(prev.isNotNull() & (t > prev + gap), 1).otherwise(0)
    scanned = (staged.withColumn("__rn", F.row_number().over(w))
               .withColumn("__start", local_start)
               .withColumn("__cum", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))))

    rn = F.col("__rn")
    summary = scanned.groupBy(*group).agg(
        F.min_by(t, rn).alias("__first"), F.max_by(t, rn).alias("__last"), F.max_by("__cum", rn).alias("__local"))
    wk = Window.partitionBy(*keys).orderBy(*[F.col(b).asc() for b in bnames])
    prev_last = F.lag("__last").over(wk)
    opened = summary.withColumn(
        "__first_start", F.when(prev_last.isNull() | (F.col("__first") > prev_last + gap), 1).otherwise(0))
    carry = (opened.withColumn("__total", F.col("__local") + F.col("__first_start"))
             .withColumn("__carry", F.coalesce(
                 F.sum("__total").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(*group, "__first_start", "__carry"))
    joined = scanned.join(carry, on=group, how="inner")
    return (joined.withColumn(name, F.col("__carry") + F.col("__first_start") + F.col("__cum"))
            .drop(*bnames, "__rn", "__start", "__cum", "__first_start", "__carry"))
