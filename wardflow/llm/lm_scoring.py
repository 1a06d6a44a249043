"""Scoring of documents by a language model: how probable is each text given the corpus?

The model is a byte-context model of the whole training corpus (see ``byte_contexts``). A smoothed
word-frequency score stands beside it as a baseline.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_contexts import (BLOCK, count_windows, estimate_contexts, frequency_level, level_within,
                                        rare_prices, shared_contexts)
from wardflow.llm.common import held_out, read_documents, settle, text_slices

ORDER = 5
# The most frequent contexts, with this many following bytes in all, and the most frequent words go to every task,
# which bounds what is broadcast; all others are looked up by a join.
COMMON_FOLLOWING = 2_000_000
COMMON_WORDS = 250_000
COMMON_BYTES = 32


def _bytes(text: str) -> bytes:
    return text.encode().lower()


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs: lower-case A-Z, words end at ASCII white space."""
    arrow = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for text in batch.column("text").to_pylist():
                words.update(_bytes(text or "").split())
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.decode() for w in words], pa.string()), pa.array(words.values(), pa.int64())], schema=arrow)

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``documents`` by models of the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one word frequencies) and ``score`` (log10 probability of the
    text's bytes under the byte-context model). One row per input row, repeated ids included; a null text
    counts as empty; other columns are ignored; with no training rows all bytes are equally likely.
    """
    spark = documents.sparkSession
    counted = settle(count_windows(training.select(F.lit(0).alias("corpus"), "text"), ORDER, _bytes), "text-windows")
    contexts = estimate_contexts(counted)
    lowest = level_within(contexts, "total", F.size("following"), COMMON_FOLLOWING)
    model = shared_contexts(contexts, ORDER, 1, lowest)
    words = settle(count_words(training), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    ends = training.count()
    train_tokens, distinct = total["n"] + ends, total["distinct"] + (ends > 0)
    short = words.where(F.octet_length("word") <= COMMON_BYTES)
    common = short.where(frequency_level("n") >= level_within(short, "n", F.lit(1), COMMON_WORDS)).toPandas()
    shared = spark.sparkContext.broadcast((model, dict(zip(common["word"], common["n"].tolist()))))

    schema = ("row long, doc_id long, n_tokens long, n_common long, common_log10 double, score double, "
              "rare array<string>, unsettled array<struct<window: long, log10: double>>")
    window = pa.struct([("window", pa.int64()), ("log10", pa.float64())])
    kinds = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.list_(pa.string())]
    names = ["row", "doc_id", "n_tokens", "n_common", "common_log10", "score", "rare", "unsettled"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, frequency = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in text_slices(batch, size=4 * BLOCK):
                texts = [_bytes(t or "") for t in part.column("text").to_pylist()]
                log10, at, windows, prices = found.score(texts)
                rows = []
                for doc_id, text, price in zip(part.column("doc_id").to_pylist(), texts, log10[:, 0].tolist()):
                    own = [w.decode() for w in text.split()]
                    counts = [frequency.get(w, 0) for w in own]
                    rare = [w for w, n in zip(own, counts) if not n]
                    rows.append((row, doc_id, len(own) + 1, len(own) - len(rare) + (ends > 0),
                                 math.fsum(math.log10(n + 1) for n in counts) + math.log10(ends + 1), price, rare))
                    row += 1
                bounds = np.searchsorted(at, np.arange(len(texts) + 1)).astype(np.int32)
                left = pa.StructArray.from_arrays([pa.array(windows), pa.array(prices)], fields=list(window))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(zip(*rows), kinds)),
                                                  pa.ListArray.from_arrays(bounds, left)], names=names)

    scored = settle(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(score, schema), "scored-texts")
    unsettled = scored.select("row", F.inline("unsettled"))
    priced = unsettled.join(rare_prices(unsettled, contexts, ORDER, lowest), "window", "left").groupBy(
        F.col("row").alias("row_left")).agg(F.sum(F.coalesce("rare_log10", F.lit(0.0)) + F.when(
            F.coalesce("seen", F.lit(False)), 0.0).otherwise(F.col("log10"))).alias("left_log10"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy(F.col("row").alias("of")).agg(F.count(F.lit(1)).alias("n_rare"),
                                                   F.sum(F.log10(F.col("n") + 1)).alias("rare_log10")))
    each = math.log10(train_tokens + distinct + 1)
    joined = scored.join(rare, F.col("row") == F.col("of"), "left").join(priced, F.col("row") == F.col("row_left"), "left")
    return joined.select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_log10") + F.coalesce("rare_log10", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("left_log10", F.lit(0.0))).alias("score"))


def scored_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document by models of the six sevenths that are not held out."""
    documents = read_documents(spark, folder)
    kept_out = held_out("doc_id", 7)
    return score_documents(documents, documents.where(~kept_out)).select(
        "doc_id", kept_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
