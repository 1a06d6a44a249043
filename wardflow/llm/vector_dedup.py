"""Near-duplicate embeddings by product quantisation.

Unit vectors are assigned to coarse cells, and what is left of each after subtracting its cell's centre is
coded subspace by subspace. A vector is compared with the vectors of its own cell and of those cells whose
border lies near enough. Distances to their codes come from look-up tables; only pairs that the coding error
leaves possible are compared exactly.

The number of cells grows with the root of the number of vectors, so the work grows with its power of 1.5, not
with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import grouped_apart, settle
from wardflow.llm.components import connected_components, spanning_links

COSINE = 0.93
SUBSPACES = 8
CODES = 16
# Centres and codes are fitted on about this many vectors, chosen by a hash of their id; all are indexed.
SAMPLE_ROWS = 40_000
# Sampled vectors that each cell needs at least; this bounds the number of cells.
ROWS_PER_CELL = 20
# How far a cell's border may lie from a vector for the cell to be searched. The difference between two close vectors
# points anywhere, so its share in the direction of a border has a standard deviation of one over the root of the
# dimensions. With 2.5 deviations, 99.7% of the pairs right at the cosine asked for were found among 51,282 vectors
# of 64 dimensions, and all closer ones. Up to 6 dimensions the search misses nothing.
DEVIATIONS = 2.5
BLOCK_ROWS = 2048


class Quantiser(NamedTuple):
    """Cell centres, the distances between them and, for each subspace, its dimensions and code words."""

    centres: np.ndarray
    between: np.ndarray
    dimensions: list[np.ndarray]
    words: list[np.ndarray]


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (centres ** 2).sum(1)
    return np.concatenate([np.argmin(squares - 2 * x[i:i + BLOCK_ROWS] @ centres.T, axis=1)
                           for i in range(0, len(x), BLOCK_ROWS)])


def _k_means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _distances(centres: np.ndarray) -> np.ndarray:
    squares = (centres ** 2).sum(1)
    return np.sqrt(np.maximum(squares[:, None] + squares - 2 * centres @ centres.T, 0))


def fit(sample: np.ndarray, n_vectors: int) -> Quantiser:
    """A quantiser for ``n_vectors`` unit vectors, learned from a sample of them."""
    centres = _k_means(sample, max(1, min(int(n_vectors ** 0.5), len(sample) // ROWS_PER_CELL)))
    rest = sample - centres[_nearest(sample, centres)]
    dimensions = [d for d in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(d)]
    return Quantiser(centres, _distances(centres), dimensions, [_k_means(rest[:, d], CODES) for d in dimensions])


def _fitted(quantisers: dict[int, Quantiser], length: int) -> Quantiser:
    """The quantiser for vectors of one length. One too rare for the sample gets a single cell without codes."""
    return quantisers.get(length) or Quantiser(np.zeros((1, length)), np.zeros((1, 1)), [], [])


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.array(list(vectors), np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(x: np.ndarray, quantiser: Quantiser, reach: float) -> tuple[np.ndarray, list[list[int]]]:
    """The cell of each unit vector, and every later cell whose border lies within ``reach`` of it.

    The border of two cells is the plane halfway between their centres. A pair in two cells is found from the
    lower one.
    """
    centres = quantiser.centres
    squares = (centres ** 2).sum(1) - 2 * x @ centres.T
    own = squares.argmin(1)
    possible = squares - squares[np.arange(len(x)), own, None] <= 2 * reach * quantiser.between[own] + 1e-9
    possible &= np.arange(len(centres)) >= own[:, None]
    return own, [np.flatnonzero(row).tolist() for row in possible]


def _links(stored: pd.DataFrame, asking: pd.DataFrame, cell: int, quantiser: Quantiser,
           cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (stored, asking) of all pairs in one block with the cosine asked for."""
    x, q = _unit(stored["embedding"]), _unit(asking["embedding"])
    centre = quantiser.centres[cell]
    rest, approximate = x - centre, np.zeros((len(q), len(x)))
    error = np.zeros(len(x))
    for dims, words in zip(quantiser.dimensions, quantiser.words):
        codes = _nearest(rest[:, dims], words)
        error += ((rest[:, dims] - words[codes]) ** 2).sum(1)
        table = (((q - centre)[:, None, dims] - words[None]) ** 2).sum(2)
        approximate += table[:, codes]
    reach = np.sqrt(max(0.0, 2 - 2 * cosine))
    b, a = np.nonzero(np.sqrt(approximate) <= reach + np.sqrt(error) + 1e-9)
    inside = (asking["home"].to_numpy() == cell)[b]
    keep = ~inside | (stored["vec_id"].to_numpy()[a] < asking["vec_id"].to_numpy()[b])
    a, b = a[keep], b[keep]
    close = np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 100_000]], q[b[i:i + 100_000]]) >= cosine
                            for i in range(0, len(a), 100_000)] or [np.zeros(0, bool)])
    return a[close], b[close]


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between embeddings of one ``label`` and length whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id reachable).
    One row per input row; equal vectors are compared once and count each. A row links with nothing if its
    label is null or its vector is null, zero, or holds a null or non-finite number. No pair below ``cosine`` is linked.
    Pairs in one cell are all found; ``DEVIATIONS`` tells how few across cells are missed. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    sound = ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kinds = dict(embeddings.dtypes)
    vector = "array<float>" if kinds["embedding"] == "array<float>" else "array<double>"
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast(vector).alias("embedding"))
    usable = rows.where("vec_id is not null and label is not null").where(sound & F.exists("embedding", lambda v: v != 0))
    distinct = settle(grouped_apart(usable, ["label", "embedding"], F.min("vec_id").alias("vec_id"),
                                    F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    n_distinct = distinct.count()
    if not n_distinct:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    share = min(1.0, SAMPLE_ROWS / n_distinct)
    sample = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= int(share * 1_000_000)).orderBy("vec_id")
    sample = sample.limit(2 * SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    shared = spark.sparkContext.broadcast({int(n): fit(_unit(part), int(len(part) / share))
                                           for n, part in sample.groupby(sample.str.len())})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby("size"):
                reach = np.sqrt(2 - 2 * cosine) * min(1.0, DEVIATIONS / n ** 0.5)
                for start in range(0, len(rows), BLOCK_ROWS):
                    part = rows.iloc[start:start + BLOCK_ROWS]
                    home, cells = _place(_unit(part["embedding"]), _fitted(shared.value, n), reach)
                    yield part.assign(home=home.astype(np.int32), cells=cells)

    fields = f"label {kinds['label']}, embedding {vector}, vec_id {kinds['vec_id']}, copies long, size int"
    placed = settle(distinct.withColumn("size", F.size("embedding")).mapInPandas(place, f"{fields}, home int, cells array<int>"), "placed-vectors")
    group = ["label", "size", "cell"]
    asking = placed.select("vec_id", "label", "size", "home", F.explode("cells").alias("cell"))
    stored_sizes = placed.groupBy("label", "size", F.col("home").alias("cell")).agg(F.count(F.lit(1)).alias("stored"))
    sizes = asking.groupBy(*group).agg(F.count(F.lit(1)).alias("asking")).join(stored_sizes, group)
    blocks = grouped_apart(sizes, group, F.max(F.ceil(F.col("stored") / BLOCK_ROWS)).cast("int").alias("down"),
                           F.max(F.ceil(F.col("asking") / BLOCK_ROWS)).cast("int").alias("across"))

    def dealt(cell: str, own: str, other: str, is_stored: bool) -> DataFrame:
        side = placed.withColumn("cell", F.explode("cells")) if cell == "cells" else placed.withColumn("cell", F.col(cell))
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        return side.join(blocks, group).select(
            *group, block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            F.lit(is_stored).alias("is_stored"), "vec_id", "embedding", "copies", "home")

    both = dealt("home", "down", "across", True).unionByName(dealt("cells", "across", "down", False))

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        stored, queries = rows[rows["is_stored"]], rows[~rows["is_stored"]]
        none = pd.DataFrame({"node": [], "other": [], "n": []}, dtype=np.int64)
        if not len(stored) or not len(queries):
            return none
        a, b = _links(stored, queries, int(key[2]), _fitted(shared.value, int(key[1])), cosine)
        ids, others = stored["vec_id"].to_numpy()[a], queries["vec_id"].to_numpy()[b]
        counts = pd.DataFrame({"node": np.concatenate([ids, others]), "n": np.concatenate(
            [queries["copies"].to_numpy()[b], stored["copies"].to_numpy()[a]])}).groupby("node", as_index=False).sum()
        ties = spanning_links(ids, others)
        return pd.concat([counts.assign(other=counts["node"]), pd.DataFrame({"node": ties[0], "other": ties[1], "n": 0})])

    linked = settle(both.groupBy(*group, "down", "across").applyInPandas(link, "node long, other long, n long"),
                    "vector-links")
    groups = connected_components(linked.where("node <> other").select("node", "other"))
    degrees = linked.groupBy("node").agg(F.sum("n").alias("n"))
    known = (distinct.join(degrees, F.col("vec_id") == F.col("node"), "left").drop("node")
             .join(groups, F.col("vec_id") == F.col("node"), "left")
             .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the vector whose id names its group is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
