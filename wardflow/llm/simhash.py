"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits, read as 8 bytes at fixed positions. Fingerprints that differ in at most ``d`` bits
agree in at least ``8 - d`` of the bytes. An inverted index over positional bytes brings candidates
together; the bytes that a pair shares are tallied, pairs under the guaranteed minimum are dropped, and the
bits of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import (DOCUMENT_COLUMNS, checkpointed, grouped_apart, read_documents, text_slices,
                                 whole_groups)
from wardflow.llm.components import connected_components, spanning_links

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Postings with more fingerprints are dealt over several tasks in blocks of about this size.
BLOCK_ROWS = 4096
PAIRS_HELD = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, lower-cased in A-Z; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-shingle_words]]
    hashes = [xxhash.xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 10_000):
        some = np.array(hashes[i:i + 10_000], "<u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed integer) of every row."""
    arrow = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = np.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], schema=arrow)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        mark, "doc_id long, fingerprint long")


def position_masks(max_bits: int) -> list[int]:
    """Sets of byte positions, as bit masks, one of which any two fingerprints so close share in full.

    Of the ``8 - max_bits`` bytes they share at least, half lie in the lower or in the upper four bytes.
    """
    shared = -(-(8 - max_bits) // 2)
    return [sum(0xFF << 8 * (half + i) for i in chosen) for half in (0, 4) for chosen in combinations(range(4), shared)]


def _close_pairs(group: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int,
                 ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among rows of equal ``group`` (sorted): each round compares rows a fixed distance apart."""
    left, step = np.arange(len(group)), 0
    while len(left):
        step += 1
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        for some in np.array_split(left, -(-len(left) // PAIRS_HELD) or 1):
            differing = prints[some] ^ prints[some + step]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            some, differing = some[shared >= 8 - max_bits], differing[shared >= 8 - max_bits]
            near = some[np.bitwise_count(differing) <= max_bits]
            if len(near):
                yield ids[near], ids[near + step]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all ids whose distinct fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds ``id`` and ``fingerprint``, each fingerprint once. Tasks return spanning links of what
    they find, so a dense group costs no more links than it has members in each posting.
    """
    postings = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64)))
                 .alias("shared")) for i, m in enumerate(position_masks(max_bits))])).alias("at"))
    postings = postings.select("id", "fingerprint", "at.slot", "at.shared")
    sizes = grouped_apart(postings, ["slot", "shared"], F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    dealt = (postings.join(sizes.withColumn("blocks", blocks), ["slot", "shared"])
             .select("id", "fingerprint", "slot", "shared", own.alias("own"), F.explode(other).alias("other"))
             .select("id", "fingerprint", F.xxhash64("slot", "shared", F.least("own", "other"),
                                                     F.greatest("own", "other")).alias("posting")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["posting"]):
            group, found, ids = (rows.column(c).to_numpy() for c in ("posting", "fingerprint", "id"))
            a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for more_a, more_b in _close_pairs(group, found, ids, max_bits):
                a, b = np.append(a, more_a), np.append(b, more_b)
                if len(a) > PAIRS_HELD:
                    a, b = spanning_links(a, b)
            a, b = spanning_links(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return dealt.repartition("posting").sortWithinPartitions("posting").mapInArrow(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed integer) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most ``max_bits`` bits.
    Texts without words, null ones included, have fingerprint zero and link like any other. A row without an
    id takes the group of its fingerprint, or null if no row with an id has that. Repeated rows and ids stay;
    other columns are ignored.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    prints = checkpointed(grouped_apart(marked.where("doc_id is not null"), ["fingerprint"],
                                        F.min("doc_id").alias("id")))
    groups = connected_components(close_links(prints, max_bits))
    labels = prints.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(labels, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each group: the one with the smallest id. Rows without an id stay."""
    groups = near_duplicate_groups(documents)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return documents.select(*DOCUMENT_COLUMNS).join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
