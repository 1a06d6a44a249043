"""Language identification by code length.

For each language a byte-context model (see ``byte_contexts``) is trained on labelled texts. A text gets
the language whose frozen model gives it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.llm.byte_contexts import BLOCK, ByteContexts, count_windows, estimate_contexts, shared_contexts
from wardflow.llm.common import DOCUMENT_COLUMNS, held_out, read_documents, settle, text_slices

ORDER = 3
# Training reads about this many rows of each language, chosen by a hash of the row.
SAMPLE_ROWS = 3000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    contexts: ByteContexts


def _bytes(text: str) -> bytes:
    return text.encode().lower()


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit one model per value of ``lang`` on a bounded sample of the rows with both text and language.

    With no such row the model knows no language and answers ``und`` for every text.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    chosen, corpus = F.lit(False), F.lit(None).cast("int")
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    for i, lang in enumerate(languages):
        own = F.col("lang") == lang
        chosen |= own & (draw < int(1_000_000 * sample_rows / sizes[lang]) + 1)
        corpus = F.when(own, i).otherwise(corpus)
    sample = labelled.where(chosen).select(corpus.alias("corpus"), "text")
    counted = settle(count_windows(sample, ORDER, _bytes), "language-contexts")
    return LanguageModel(languages, shared_contexts(estimate_contexts(counted), ORDER, len(languages)))


def identify(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row, with ``lang_pred`` and ``score``.

    ``score`` is the language's share of the probability that all known languages give the whole text. A text
    that is null or has no letter gets ``und`` and score 0. Other columns are ignored; repeated rows stay.
    """
    kept = documents.select(*keep)
    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, contexts = shared.value
        for batch in batches:
            for part in text_slices(batch, "__text", BLOCK):
                texts = part.column("__text").to_pylist()
                answers, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                readable = [i for i, t in enumerate(texts) if languages and t and any(map(str.isalpha, t))]
                if readable:
                    log10 = contexts.score([_bytes(texts[i]) for i in readable])[0]
                    best = log10.argmax(1)
                    share = 1 / (10.0 ** np.maximum(log10 - log10.max(1, keepdims=True), -300)).sum(1)
                    for i, language, score in zip(readable, best.tolist(), share.tolist()):
                        answers[i], scores[i] = languages[language], score
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(answers, pa.string()), pa.array(scores)],
                                                 names=schema.names)

    return documents.select(F.col("text").cast("string").alias("__text"), *keep).mapInArrow(predict, schema)


def training_rows(documents: DataFrame) -> DataFrame:
    """Documents outside the held-out quarter."""
    return documents.where(~held_out("doc_id", 4))


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """The documents whose language one known model explains best; the rest have no letters or fit none clearly."""
    found = identify(documents, train(training_rows(documents)), DOCUMENT_COLUMNS)
    return found.where(clear_language()).select(*DOCUMENT_COLUMNS)


def clear_language() -> Column:
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)


def predicted_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them."""
    documents = read_documents(spark, folder)
    found = identify(documents, train(training_rows(documents)))
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score")
