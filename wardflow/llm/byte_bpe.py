"""Byte-level BPE encoding and decoding.

Texts are cut into words without a regular expression. Every character gets a class from a lookup
table, and the splitting rule is a small automaton over these classes. A character's class is then a
function from automaton states to automaton states. Such functions compose associatively, so the state
at every position of a whole batch comes from a prefix scan over NumPy arrays. The slices go through a
cache of merged pairs.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import read_documents, text_slices

# Character classes; the last two stand for an apostrophe that opens a contraction of one or two letters.
LETTER, DIGIT, OTHER, SPACE_RUN, SPACE_LAST, BLANK_LAST, END, SHORT_FORM, LONG_FORM = range(9)
# Automaton states: the kind of slice that is open after a character.
IN_LETTERS, IN_DIGITS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT, CLOSED = range(8)
SHORT_FORMS = ("s", "t", "m", "d")
LONG_FORMS = ("re", "ve", "ll")

CACHE_ENTRIES = 200_000
CACHED_BYTES = 64
LANE = 256


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a new slice starts at this character."""
    if kind == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_BLANK)
    if kind == DIGIT:
        return IN_DIGITS, state not in (IN_DIGITS, AFTER_BLANK)
    if kind in (OTHER, SHORT_FORM, LONG_FORM):
        if kind == OTHER or state in (IN_OTHER, AFTER_BLANK):
            return IN_OTHER, state not in (IN_OTHER, AFTER_BLANK)
        return (ONE_LEFT if kind == SHORT_FORM else TWO_LEFT), True
    if kind == SPACE_RUN:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_BLANK if kind == BLANK_LAST else CLOSED), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the nine classes' transition functions.

    Returns their composition table, their effect on each state, which (state, class) starts a slice, and
    the function of each class.
    """
    functions = [tuple(_step(s, k)[0] for s in range(8)) for k in range(9)]
    found = {}
    for f in functions:
        found.setdefault(f, len(found))
    order = list(found)
    for f in order:
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                order.append(h)
    compose = np.array([[found[tuple(g[s] for s in f)] for g in order] for f in order], np.uint8)
    of_class = np.array([found[f] for f in functions], np.uint8)
    starts = np.array([[_step(s, k)[1] for k in range(9)] for s in range(8)])
    return compose, np.array(order, np.uint8), starts, of_class


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Running composition of a sequence of functions: within lanes first, then across lanes."""
    n, size = len(functions), len(compose)
    if n <= LANE:
        out, total = np.empty(n, np.uint8), None
        for i, f in enumerate(functions.tolist()):
            total = f if total is None else compose[total, f]
            out[i] = total
        return out
    lanes = -(-n // LANE)
    padded = np.full(lanes * LANE, functions[-1], np.uint8)
    padded[:n] = functions
    run = np.ascontiguousarray(padded.reshape(lanes, LANE).T)
    table = compose.ravel()
    for i in range(1, LANE):
        run[i] = table[run[i - 1].astype(np.intp) * size + run[i]]
    before = _scan(run[-1].copy(), compose)[:-1]
    run[:, 1:] = table[before.astype(np.intp) * size + run[:, 1:]]
    return run.T.ravel()[:n]


@functools.cache
def _class_table() -> np.ndarray:
    """Class of every code point, asked of the tokenizer library so that both use one Unicode version."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", DIGIT), (r"\s", SPACE_RUN)):
        probe = tiktoken.Encoding(kind_name(kind), pat_str=pattern, special_tokens={},
                                  mergeable_ranks={bytes([i]): i for i in range(256)})
        matched = bytes(probe.encode_ordinary(every)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    return table


def kind_name(kind: int) -> str:
    return {LETTER: "letters", DIGIT: "digits", SPACE_RUN: "spaces"}[kind]


def slice_starts(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Cut every text into slices.

    Returns the UTF-8 bytes of all texts, each followed by one separator byte; the byte offset of every
    slice (a separator counts as a slice); and the index of each text's separator among the slices.
    """
    compose, effect, starts, of_class = _automaton()
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = _class_table()[points]
    kinds[ends] = END
    solid = np.append((kinds[1:] != SPACE_RUN) & (kinds[1:] != END), False)
    last = (kinds == SPACE_RUN) & solid
    kinds[last] = np.where(points[last] == 32, BLANK_LAST, SPACE_LAST)
    for i in np.flatnonzero(points == 39).tolist():
        if kinds[i] == OTHER:
            if joined[i + 1] in SHORT_FORMS:
                kinds[i] = SHORT_FORM
            elif joined[i + 1:i + 3] in LONG_FORMS:
                kinds[i] = LONG_FORM
    states = effect[_scan(of_class[kinds], compose), CLOSED]
    before = np.append(np.uint8(CLOSED), states[:-1])
    at = np.flatnonzero(starts[before, kinds])
    widths = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    offsets = np.cumsum(widths, dtype=np.int64) - widths
    return joined.encode(), offsets[at], np.searchsorted(at, ends)


class ByteBpe:
    """Encoder and decoder for one file of merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.words = [b""] * (max(ranks.values()) + 1)
        for word, rank in ranks.items():
            self.words[rank] = word
        self.merged: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one slice: join the adjacent pair of lowest rank until no pair is in the vocabulary."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > CACHED_BYTES:
            return self._merge_long(word)
        parts, none, lookup = [word[i:i + 1] for i in range(len(word))], len(self.words), ranks.get
        pairs = [lookup(word[i:i + 2], none) for i in range(len(word) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            joined = parts[i] = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = lookup(parts[i - 1] + joined, none)
            if i < len(pairs):
                pairs[i] = lookup(joined + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a heap of pairs over a linked list, for slices of any length."""
        n, ranks = len(word), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(word[i:i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * n
        while heap:
            _, i, stop = heapq.heappop(heap)
            j = end[i]
            if not alive[i] or j >= n or end[j] != stop:
                continue
            alive[j], end[i] = 0, stop
            if stop < n:
                before[stop] = i
                if (r := ranks.get(word[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (k := before[i]) >= 0 and (r := ranks.get(word[k:stop])) is not None:
                heapq.heappush(heap, (r, k, stop))
        return [ranks[word[i:end[i]]] for i in range(n) if alive[i]]

    def _packed(self, word: bytes) -> bytes:
        """Ids of a slice that the young cache lacks; a full cache becomes the old one, and the old one goes."""
        ids = self.older.get(word) or array("I", self.merge(word)).tobytes()
        if len(word) <= CACHED_BYTES:
            if len(self.merged) >= CACHE_ENTRIES:
                self.older, self.merged = self.merged, {}
            self.merged[word] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, np.ndarray]]:
        """For each text its ids (little-endian unsigned 32-bit) and the byte offset of each slice."""
        whole, offsets, ends = slice_starts(texts)
        at, first = offsets.tolist(), 0
        for last in ends.tolist():
            words = [whole[a:b] for a, b in zip(at[first:last], at[first + 1:last + 1])]
            merged = self.merged
            ids = b"".join([merged.get(w) or self._packed(w) for w in words])
            yield ids, offsets[first:last] - at[first] if last > first else offsets[:0]
            first = last + 1

    def decode(self, ids: bytes) -> bytes:
        words = self.words
        return b"".join([words[i] for i in np.frombuffer(ids, "<u4").tolist()])


@functools.lru_cache(maxsize=2)
def _loaded(path: str) -> ByteBpe:
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)})


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit ids), ``slice_offsets`` (binary, the
    byte offset of each pre-token in the text, same layout) and ``decoded`` (the bytes the ids stand for).
    One row per input row, repeated ids included; a null text counts as empty; other columns are ignored.
    ``ranks_path`` must be readable on every executor.
    """
    schema = "doc_id long, ids binary, slice_offsets binary, decoded binary"
    arrow = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("slice_offsets", pa.binary()),
                       ("decoded", pa.binary())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks_path)
        for batch in batches:
            for part in text_slices(batch):
                found = list(bpe.encode([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([ids for ids, _ in found], pa.binary()),
                    pa.array([at.astype("<u4").tobytes() for _, at in found], pa.binary()),
                    pa.array([bpe.decode(ids) for ids, _ in found], pa.binary())], schema=arrow)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def token_digests_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count per document, with digests of its ids and of the text they decode to.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, folder), path)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
