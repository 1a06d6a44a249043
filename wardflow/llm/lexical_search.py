"""Ranked search of many items over a corpus, turned around: documents stream past an index of the items.

The items' terms form a small inverted index that every task gets. A task counts a document's terms, adds up the
scores of all items that share one, and keeps the best documents per item in bounded heaps. The heaps of all tasks
are then merged. The corpus is read twice, for its statistics and for the scores, and never shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_documents, settle, text_slices

BEST = 10
# Saturation of repeated terms and weight of a document's length, in hundredths.
LENGTH_SHARE = 75
# An index holds about this many (item, term) entries; more items are searched for in further passes.
INDEX_ENTRIES = 1_000_000
# Scores that a task holds at once.
SCORE_CELLS = 4_000_000

# Letters and digits of ASCII and all other characters form terms; the rest separates them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or bytes([b]).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Terms of a text in UTF-8; only A-Z are lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` and how often the item holds it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(item, term, n) for item, text in zip(*(column.to_pylist() for column in batch.columns))
                    for term, n in Counter(terms(text or "")).items()]
            if rows:
                types = pa.int64(), pa.binary(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(column, type) for column, type in zip(zip(*rows), types)],
                                                 names=["item_id", "term", "n"])

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(count, "item_id long, term binary, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


class ItemIndex:
    """Inverted index: for each term the items that hold it and how often."""

    def __init__(self, rows: list):
        self.items = list({row["item_id"]: None for row in rows})
        number = {item: i for i, item in enumerate(self.items)}
        rows = sorted(rows, key=lambda row: bytes(row["term"]))
        self.terms = {term: i for i, term in enumerate(dict.fromkeys(bytes(row["term"]) for row in rows))}
        sizes = np.bincount([self.terms[bytes(row["term"])] for row in rows], minlength=len(self.terms))
        self.starts = np.append(0, np.cumsum(sizes))
        self.holders = np.array([number[row["item_id"]] for row in rows], np.int64)
        self.repeats = np.array([row["n"] for row in rows], np.int64)

    def occurrences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All terms of each text counted, and (text, term, occurrences) for those in the index."""
        sizes, found = [], []
        for i, text in enumerate(texts):
            words = Counter(terms(text))
            sizes.append(words.total())
            found += [(i, self.terms[word], words[word]) for word in words.keys() & self.terms.keys()]
        at, term, n = np.array(found, np.int64).reshape(-1, 3).T
        return np.array(sizes, np.int64), at, term, n


def corpus_statistics(documents: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents holding each term of the index."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, filled, total = shared.value, 0, 0
        holding = np.zeros(len(index.terms), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                sizes, _, term, _ = index.occurrences([text or "" for text in part.column("text").to_pylist()])
                filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
                holding += np.bincount(term, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()], pa.int64()),
                                          pa.array([filled, total, *holding[held].tolist()], pa.int64())], names=["term", "n"])

    sums = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in sums.toLocalIterator()}
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(shared.value.terms))], np.int64)


def _best_of_index(documents: DataFrame, shared, best: int) -> DataFrame:
    """Each task's ``best`` documents for every item of one index."""
    filled, total, holding = corpus_statistics(documents, shared)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        width = len(index.items)
        heaps = [[] for _ in index.items]
        least = np.ones(width, np.int64)  # the score that a document must reach to enter an item's heap
        for batch in batches:
            for part in text_slices(batch):
                ids = part.column("doc_id").to_pylist()
                sizes, at, term, n = index.occurrences([text or "" for text in part.column("text").to_pylist()])
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * filled // max(total, 1)
                gain = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * length[at]))
                for first in range(0, len(ids), step := max(1, SCORE_CELLS // width)):
                    low, high = np.searchsorted(at, [first, first + step])
                    postings = index.starts[term[low:high] + 1] - index.starts[term[low:high]]
                    entry = np.repeat(np.arange(low, high), postings)
                    place = np.arange(len(entry)) - np.repeat(np.cumsum(postings) - postings, postings) + index.starts[term[entry]]
                    scores = np.zeros((min(step, len(ids) - first), width), np.int64)
                    np.add.at(scores, (at[entry] - first, index.holders[place]), gain[entry] * index.repeats[place])
                    for row, item in zip(*(found.tolist() for found in np.nonzero(scores >= least))):
                        doc_id, heap = ids[first + row], heaps[item]
                        ranked = int(scores[row, item]), -math.inf if doc_id is None else -doc_id
                        if len(heap) < best:
                            heapq.heappush(heap, ranked)
                        else:
                            heapq.heappushpop(heap, ranked)
                        if len(heap) == best:
                            least[item] = heap[0][0]
        rows = [(index.items[i], None if doc_id == -math.inf else -doc_id, score)
                for i, heap in enumerate(heaps) for score, doc_id in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             names=["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    A document scores by the terms it shares with an item: rare terms weigh more, repeats count less and less, and
    long documents need more of them. Only scores above 0 count. Equal scores rank by ascending ``doc_id``, a null one
    last. Null and empty texts match nothing. Repeated document rows rank one by one; rows with the same ``item_id``
    form one item. Other columns are ignored. Items are searched for in blocks of bounded size.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    wanted = settle(item_terms(items), "item-terms")
    blocks = math.ceil(wanted.count() / INDEX_ENTRIES)
    found = wanted.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            shared = wanted.sparkSession.sparkContext.broadcast(ItemIndex(rows))
            found = found.union(_best_of_index(documents, shared, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def item_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by shared terms."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return best_documents(read_documents(spark, folder), items)
