"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import checkpointed, grouped_apart


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links a-b: one from each node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    apart = root != np.arange(len(nodes))
    return nodes[apart], nodes[root[apart]]


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that isn't the smallest itself.

    ``links`` has two columns of integers. Each round ties every node's larger neighbours, then its smaller
    ones, to the smallest node next to it, until all links are such ties; the number of rounds grows with the
    logarithm of the longest path. Rounds start from reliable checkpoints.
    """
    a, b = (F.col(c) for c in links.columns)
    ties = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while True:
        now = ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = ties.union(ties.select("b", "a"))
        low = grouped_apart(both, ["a"], F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = grouped_apart(upper, ["a"], F.min("b").alias("low"))
        lower = upper.join(low, "a").where("b > low").select("b", "low").union(low)
        ties = checkpointed(lower.toDF("a", "b").distinct())
