"""Approximate distinct counts with mergeable HyperLogLog sketches (Apache DataSketches)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 buckets: about 0.8% standard error once a group is large; small groups are counted
# exactly, because the sketch keeps the individual hashes until it fills up.
LG_CONFIG_K = 14


def approx_distinct(c: str | Column, lg_config_k: int = LG_CONFIG_K) -> Column:
    """Approximate number of distinct non-NULL values in a group.

    Each task builds a small sketch and sketches are merged across the shuffle, so the cost per
    group is bounded whatever the group's size. A sketch is exact for small groups. Sketches skip empty text,
    so values enter as text behind a constant.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_config_k)), F.lit(0)).cast("long")
