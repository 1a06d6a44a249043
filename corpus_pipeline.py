"""Corpus preparation from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of the raw tables); all but the last
return documents again. ``run`` applies them, storing what each step returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.common import read_documents, settle
from wardflow.llm.language_id import drop_unidentified
from wardflow.llm.line_dedup import drop_repeated_lines
from wardflow.llm.packing import default_tokenizer, pack_documents, piece_report
from wardflow.llm.secret_scan import mask_secrets
from wardflow.llm.simhash import drop_near_duplicates


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    return drop_unidentified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier document or line already has."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return piece_report(pack_documents(docs, default_tokenizer()))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("secret masking", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
