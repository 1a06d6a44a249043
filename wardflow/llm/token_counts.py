"""Counting of byte-pair tokens without producing their ids.

The pairs of a slice of text are merged in order of rank: a heap holds the mergeable neighbours, a linked list the
symbols that are left. A slice of n bytes with m merges has n - m tokens, so no vocabulary lookup is needed.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.byte_bpe import slice_starts
from wardflow.llm.common import read_documents, text_slices
from wardflow.llm.packing import default_tokenizer

TOKEN_LIMIT = 512
# Counts of short slices are remembered; a full memory is emptied, which bounds it.
REMEMBERED = 300_000
REMEMBERED_BYTES = 64


class SliceTokens(dict):
    """Number of tokens by slice, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[bytes, bytes], int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: bytes) -> int:
        count = len(word) - self.merges(word)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def merges(self, word: bytes) -> int:
        """How many pairs merge. Of equal ranks, the leftmost goes first."""
        size, rank_of, done = len(word), self.ranks.get, 0
        # Symbols are known by their first byte; ``after`` is where a symbol ends, 0 once it is merged away.
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of((word[i:i + 1], word[i + 1:i + 2]))) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = after[left]
            if not right or right >= size or after[right] != end:
                continue  # one of the two symbols has changed since
            after[left], after[right] = end, 0
            done += 1
            joined = word[left:end]
            if end < size:
                before[end] = left
                if (rank := rank_of((joined, word[end:after[end]]))) is not None:
                    heapq.heappush(heap, (rank, left, after[end]))
            if (start := before[left]) >= 0 and (rank := rank_of((word[start:left], joined))) is not None:
                heapq.heappush(heap, (rank, start, end))
        return done


class TokenCounter:
    """Token counts by the merges and special strings of a ``tokenizers`` JSON file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # The file spells printable Latin-1 bytes as themselves and the others as the code points from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spelled = {b: b for b in plain} | {256 + i: b for i, b in enumerate(b for b in range(256) if b not in plain)}
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"]]
        self.tokens = SliceTokens({tuple(bytes(spelled[ord(c)] for c in part) for part in pair): rank
                                   for rank, pair in enumerate(pairs)})
        strings = sorted((token["content"] for token in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, strings)) or r"(?!)")

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special string counts as one token and separates what stands around it."""
        pieces = [self.special.split(text) for text in texts]
        whole, offsets, ends = slice_starts([piece for own in pieces for piece in own])
        at, ends, first, piece, found = offsets.tolist(), ends.tolist(), 0, 0, []
        for own in pieces:
            total = len(own) - 1
            for last in ends[piece:piece + len(own)]:
                words = [whole[a:b] for a, b in zip(at[first:last], at[first + 1:last + 1])]
                total += sum(map(self.tokens.__getitem__, words))
                first = last + 1
            piece += len(own)
            found.append(total)
        return found


@functools.lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    Nothing is added, cut off or padded. One row per input row, repeated ids included; a null text counts as empty
    and has no tokens; other columns are ignored. ``tokenizer_path`` must be readable on every executor.
    """
    schema = "doc_id long, n_bytes long, n_tokens long"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_path)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text")
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                    pa.array(counter.counts([text or "" for text in texts.to_pylist()]), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def token_counts_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                     limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    counted = count_tokens(read_documents(spark, folder), tokenizer_path or default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
