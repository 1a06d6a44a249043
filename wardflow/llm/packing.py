"""Packing of tokenised documents into training sequences of one length.

A training step costs a part linear in a sequence's tokens and a part quadratic in the length of each
document piece, since attention stays within a piece. Pieces are placed in descending order of cost, each
into the sequence of lowest cost that still has room, so that all sequences cost about the same.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_documents, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 1
# Cost of a piece of n tokens: n + n * n / QUADRATIC_FROM, so both parts are equal at that length.
QUADRATIC_FROM = 1024
# A task packs its documents in windows of about this many tokens; this bounds its memory.
WINDOW_TOKENS = 2_000_000

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, run by the faster ``tiktoken`` (the ids are the same).

    The file spells each byte as a printable character: printable Latin-1 bytes stand for themselves, the
    others take the code points from 256 on.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_cost(length: int) -> float:
    return length + length * length / QUADRATIC_FROM


def room_for(tokens: int, size: int) -> list[int]:
    """Lengths of the sequences for so many tokens: full ones, then powers of two, which need no padding."""
    rest = tokens % size
    return [size] * (tokens // size) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def place(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of at most ``size`` tokens so that every sequence of ``room_for`` gets full.

    Returns (piece, start in the piece, length, sequence, offset). A piece is cut only when no sequence has
    room for all of it; its parts then go where most room is left.
    """
    free = np.array(room_for(sum(lengths), size), np.int64)
    full, cost, placed = free.copy(), np.zeros(len(free)), []

    def put(piece: int, start: int, length: int, at: int) -> None:
        placed.append((piece, start, length, at, int(full[at] - free[at])))
        free[at] -= length
        cost[at] += piece_cost(length)

    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            fits = np.flatnonzero(free >= left)
            at = int(fits[np.argmin(cost[fits])]) if len(fits) else int(np.argmax(free))
            length = min(left, int(free[at]))
            put(piece, start, length, at)
            start, left = start + length, left - length
    return placed


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts, append the end id, and pack them into sequences of ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Every token lies in one piece. Sequences are full; the last tokens of a window fill shorter ones of a
    power of two, so nothing is padded. Each task packs what it reads, so no tokens are shuffled and a lost
    task repeats with the same result. A null text counts as empty (one piece with the end id); repeated ids
    are packed row by row; other columns are ignored.
    """
    schema = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    arrow = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                       ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = load_encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        window: list[tuple[int | None, int, np.ndarray, int]] = []  # doc_id, start, ids, tokens of the document
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal first, held
            placed = place([len(ids) for _, _, ids, _ in window], size)
            rows = [(window[i][0], window[i][1] + start, window[i][2][start:start + n].tobytes(), window[i][3],
                     first + at, offset) for i, start, n, at, offset in placed]
            first += len(room_for(held, size))
            window.clear()
            held = 0
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

        for batch in batches:
            for part in text_slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encoder.encode_to_numpy(text or "", disallowed_special=()), END_ID).astype("<u4")
                    for start in range(0, len(ids), size):
                        window.append((doc_id, start, ids[start:start + size], len(ids)))
                        held += len(window[-1][2])
                        if held >= WINDOW_TOKENS:
                            yield flush()
        if window:
            yield flush()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def packed_pieces_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return piece_report(pack_documents(read_documents(spark, folder), tokenizer_path or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_report(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
