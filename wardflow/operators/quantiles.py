"""Exact nearest-rank percentiles per group, computed from value counts.

The rows are first reduced to (group, value, count) with a map-side-combined aggregate, so a group
holding a large share of the rows costs only as much as its number of distinct values. A running
count over the values of each group then finds, for each p, the smallest value v with at least
ceil(p * n) values <= v. This fits measures with a bounded set of values, such as whole-day stays.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             percentiles: Mapping[str, float], count_name: str = "n") -> DataFrame:
    """One row per group: ``count_name`` (non-NULL values) and one column per named percentile.

    Groups whose values are all NULL get a count of 0 and NULL percentiles.
    """
    groups = list(groups)
    counts = (df.groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias("__cnt")))
    w_cum = Window.partitionBy(*groups).orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn(
        "__cum", F.sum(F.when(F.col(value).isNotNull(), F.col("__cnt")).otherwise(0)).over(w_cum))
    per_group = ranked.withColumn(
        "__n", F.sum(F.when(F.col(value).isNotNull(), F.col("__cnt")).otherwise(0)).over(
            Window.partitionBy(*groups)))
    aggs = [F.max("__n").alias(count_name)]
    for name, p in percentiles.items():
        # ceil(p * n) in exact decimal arithmetic, so 0.9 * 10 is 9 and not 9.000000000000002.
        need = F.ceil(F.lit(Decimal(str(p))) * F.col("__n"))
        aggs.append(F.min(F.when(F.col(value).isNotNull() & (F.col("__cum") >= need), F.col(value)))
                    .alias(name))
    return per_group.groupBy(*groups).agg(*aggs)
