"""Prediction by partial matching over bytes, with frozen statistics.

The model is a tree of byte contexts. In each context the next byte is predicted from what followed that
context in training. A byte that never did costs an escape to the next shorter context, which then decides
among the bytes not excluded yet. Since the counts are frozen, a byte's price depends only on itself and the
few bytes before it, its window. So each distinct window is priced once for a long stretch of text.

Spark keeps the statistics of every context that training saw. Python tasks get those of the most frequent
ones, which bounds what is broadcast. A window that a rarer context may price otherwise is returned open, and
``rare_prices`` looks it up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.common import settle, text_slices

# No UTF-8 text holds this byte; it stands before and after every text.
END = 0xFF
BLOCK = 1_000_000


def window_counts(texts: list[bytes], order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each context length: contexts with their next byte, packed into an integer, and their counts.

    A context may start with the byte before a text but never reaches across two texts.
    """
    end = bytes([END])
    stream = np.frombuffer(end + end.join(texts) + end * (order + 1), np.uint8).astype(np.int64)
    n = len(stream) - order - 1
    packed = np.zeros(n, np.int64)
    for k in range(order + 1):
        packed = packed << 8 | stream[k:k + n]
    codes, counts = np.unique(packed, return_counts=True)
    for length in range(order, -1, -1):
        crossing = np.zeros(len(codes), bool)
        for k in range(1, length):
            crossing |= codes >> 8 * k & 255 == END
        yield length, codes[~crossing], counts[~crossing]
        if length:
            shorter = codes >> 8
            at = np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1]))
            codes, counts = shorter[at], np.add.reduceat(counts, at)


def count_windows(texts: DataFrame, order: int, prepare: Callable[[str], bytes]) -> DataFrame:
    """Distributed counts over all rows of ``texts`` (corpus int, text): corpus, length, code, n."""
    arrow = pa.schema([("corpus", pa.int32()), ("length", pa.int32()), ("code", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=8 * BLOCK):
                by_corpus: dict[int, list[bytes]] = {}
                for corpus, text in zip(part.column("corpus").to_pylist(), part.column("text").to_pylist()):
                    by_corpus.setdefault(corpus, []).append(prepare(text or ""))
                for corpus, members in by_corpus.items():
                    for length, codes, n in window_counts(members, order):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(codes), v, np.int32)) for v in (corpus, length)]
                            + [pa.array(codes), pa.array(n.astype(np.int64))], schema=arrow)

    counted = texts.select("corpus", "text").mapInArrow(count, "corpus int, length int, code long, n long")
    return counted.groupBy("corpus", "length", "code").agg(F.sum("n").alias("n"))


def frequency_level(total: str) -> Column:
    """A coarse logarithmic measure of a count, fine enough to cut a table by."""
    return F.floor(8 * F.log2(total)).cast("int")


def level_within(counts: DataFrame, total: str, size: Column, limit: int) -> int:
    """The lowest frequency level from which on the rows of ``counts`` have a summed ``size`` of ``limit`` or less.

    It is 0 where all rows fit.
    """
    levels = counts.groupBy(frequency_level(total).alias("level")).agg(F.sum(size).alias("size"))
    lowest = 0
    for r in levels.orderBy(F.desc("level")).collect():
        limit -= r["size"]
        if limit < 0:
            return lowest or r["level"] + 1
        lowest = r["level"]
    return 0


def estimate_contexts(counted: DataFrame) -> DataFrame:
    """One row per corpus and context with the log10 price of each byte seen there and that of an escape.

    An escape is as likely as the number of distinct bytes seen over that number plus all occurrences. The next
    shorter context shares it out among the bytes not seen here, so ``escape`` includes a division by the share
    that these have there. Every byte seen in a context was also seen in the shorter one.
    """
    here = Window.partitionBy("corpus", "length", "context")
    seen = (counted.withColumn("context", F.shiftright("code", 8))
            .withColumn("total", F.sum("n").over(here)).withColumn("kinds", F.count(F.lit(1)).over(here))
            .withColumn("spread", F.col("total") + F.when(F.col("kinds") < 256, F.col("kinds")).otherwise(0)))
    seen = settle(seen.select("corpus", "length", "context", "code", "total", "kinds", "spread",
                              (F.col("n") / F.col("spread")).alias("share")), "byte-shares")
    shorter = seen.select("corpus", (F.col("length") + 1).alias("length"), F.col("code").alias("ending"),
                          F.col("share").alias("shorter_share"))
    ending = F.expr("code & (shiftleft(1L, 8 * length) - 1)")
    left = F.greatest(1 - F.sum(F.coalesce("shorter_share", F.lit(1 / 256))), F.lit(1e-30))
    contexts = seen.withColumn("ending", ending).join(shorter, ["corpus", "length", "ending"], "left").groupBy(
        "corpus", "length", "context").agg(
        F.first("total").alias("total"), F.log10(F.first("kinds") / F.first("spread") / left).alias("escape"),
        F.map_from_entries(F.collect_list(F.struct(F.col("code").bitwiseAND(255).cast("int"), F.log10("share")))).alias("following"))
    return settle(contexts, "byte-contexts")


class Prices(NamedTuple):
    """Sorted keys and their log10 prices. A key is a run of bytes behind its context's length."""

    keys: np.ndarray
    log10: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its price or 0."""
        at = np.searchsorted(self.keys, keys)
        known = self.keys[at] == keys
        return known, np.where(known, self.log10[at], 0.0)


class ByteContexts(NamedTuple):
    """The contexts that tasks share: per corpus the prices of bytes and of escapes."""

    order: int
    complete: bool
    following: list[Prices]
    escapes: list[Prices]

    def price(self, windows: np.ndarray, corpus: int) -> tuple[np.ndarray, np.ndarray]:
        """The log10 price of each window's last byte, and whether a context not held here may change it."""
        log10, unsure = np.zeros(len(windows)), np.zeros(len(windows), bool)
        longest = np.full(len(windows), self.order)
        for k in range(self.order, 0, -1):
            longest[windows >> 8 * k & 255 == END] = k
        left = np.arange(len(windows))
        for length in range(self.order, -1, -1):
            within = left[longest[left] >= length]
            code = windows[within] & (1 << 8 * (length + 1)) - 1
            seen, price = self.following[corpus].find(length << 48 | code)
            known, escape = self.escapes[corpus].find(length << 48 | code >> 8)
            log10[within] += np.where(seen, price, escape)
            unsure[within] |= ~known
            done = np.zeros(len(windows), bool)
            done[within[seen]] = True
            left = left[~done[left]]
        log10[left] -= np.log10(256)
        return log10, unsure & (not self.complete)

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of each text, its end included, under each corpus: (texts, corpora).

        Bytes whose price under the first corpus is open are left out. They follow as three arrays: the text, the
        window, and the price if no rarer context knows better.
        """
        end, warm_up, corpora = bytes([END]), max(self.order, 1), len(self.following)
        stream = np.frombuffer(end * warm_up + end.join(texts) + end, np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        out, unsettled = np.zeros((len(texts), corpora)), []
        for begin in range(0, len(stream) - warm_up, BLOCK):
            block = stream[begin:begin + BLOCK + warm_up].astype(np.int64)
            n = len(block) - warm_up
            packed = np.zeros(n, np.int64)
            for k in range(warm_up - self.order, warm_up + 1):
                packed = packed << 8 | block[k:k + n]
            windows, at = np.unique(packed, return_inverse=True)
            first, last = np.searchsorted(ends, [begin, begin + n - 1])
            bounds = np.concatenate([[0], ends[first:last] + 1 - begin])
            for corpus in range(corpora):
                log10, unsure = self.price(windows, corpus)
                if unsure.any():
                    places = np.flatnonzero(unsure[at])
                    unsettled.append((np.searchsorted(ends, places + begin), packed[places], log10[at[places]]))
                    log10 = np.where(unsure, 0.0, log10)
                out[first:last + 1, corpus] += np.add.reduceat(log10[at], bounds)
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return out, *(np.concatenate(parts) for parts in zip(none, *unsettled))


def shared_contexts(contexts: DataFrame, order: int, corpora: int, lowest: int = 0) -> ByteContexts:
    """The contexts from frequency level ``lowest`` on, for tasks to share.

    A context is never rarer than a longer one that it ends, so what is held has no gaps. ``order`` is 5 at most.
    """
    held = contexts.where(frequency_level("total") >= lowest)
    context = F.shiftleft(F.col("length").cast("long"), 48).bitwiseOR(F.col("context")).alias("key")
    escapes = held.select("corpus", context, F.col("escape").alias("log10")).toArrow()
    bytes_seen = held.select("corpus", "length", "context", F.explode("following").alias("byte", "log10"))
    window = F.shiftleft(F.col("length").cast("long"), 48).bitwiseOR(F.shiftleft("context", 8)).bitwiseOR(F.col("byte"))
    following = bytes_seen.select("corpus", window.alias("key"), "log10").toArrow()

    def by_corpus(found: pa.Table) -> list[Prices]:
        corpus, keys, log10 = (found.column(c).to_numpy() for c in ("corpus", "key", "log10"))
        order = np.lexsort((keys, corpus))
        bounds = np.searchsorted(corpus[order], np.arange(corpora + 1))
        # The last key is larger than any that is looked up.
        return [Prices(np.append(keys[order[a:b]], 1 << 62), np.append(log10[order[a:b]], 0.0))
                for a, b in zip(bounds[:-1], bounds[1:])]

    return ByteContexts(order, lowest == 0, by_corpus(following), by_corpus(escapes))


def rare_prices(unsettled: DataFrame, contexts: DataFrame, order: int, lowest: int) -> DataFrame:
    """What contexts below frequency level ``lowest`` say about the windows (column ``window``) left open.

    Returns ``window``, ``rare_log10`` and ``seen``: where a rare context has seen the byte, that is its whole price,
    otherwise it is added to the price from the frequent contexts. Windows that no rare context matches are left out.
    """
    rare = contexts.where(frequency_level("total") < lowest).select("length", "context", "escape", "following")
    asked = unsettled.select("window").distinct().select("window", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("length"))
    asked = asked.withColumn("context", F.expr("shiftright(window, 8) & (shiftleft(1L, 8 * length) - 1)"))
    byte = F.col("window").bitwiseAND(255).cast("int")
    steps = asked.join(rare, ["length", "context"]).groupBy("window").agg(F.sort_array(F.collect_list(F.struct(
        "length", F.try_element_at("following", byte).alias("log10"), "escape")), asc=False).alias("steps"))
    start = F.struct(F.lit(0.0).alias("log10"), F.lit(False).alias("seen"))
    walked = F.aggregate("steps", start, lambda so_far, step: F.when(so_far["seen"], so_far).otherwise(F.struct(
        (so_far["log10"] + F.coalesce(step["log10"], step["escape"])).alias("log10"), step["log10"].isNotNull().alias("seen"))))
    return steps.select("window", walked.alias("walked")).select(
        "window", F.col("walked.log10").alias("rare_log10"), F.col("walked.seen").alias("seen"))
