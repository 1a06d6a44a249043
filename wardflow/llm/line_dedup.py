"""Removal of repeated lines across a corpus, lines with a typing difference included.

A line goes when an earlier line of the corpus is equal or lies within ``MAX_EDITS`` edits. Two lines that
close share a piece: cut the shorter one into ``MAX_EDITS + 1`` segments, and one of them stands unchanged in
the other, near the same place. An index over length and segments therefore finds every candidate, and a
bit-parallel edit distance over the few diagonals that matter decides.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import DOCUMENT_COLUMNS, grouped_apart, read_documents, settle

MAX_EDITS = 1
# Shorter lines say too little to count as copied; they always stay.
MIN_CHARS = 20
# Up to so many lines that share a segment are compared pair by pair; larger groups are split further first.
FEW = 4
# Characters that the edit distance reads before it looks whether to go on.
STRETCH = 64


def _segments(text: Column, size: Column, edits: int, shorter: int) -> list[tuple[int, int, Column, Column, Column]]:
    """Substrings of ``text`` that may equal a segment of a text ``shorter`` characters shorter.

    A segment can only have shifted by as many characters as edits lie before it, and the rest of the edits must
    make up for the difference in length after it. Yields segment number, shift, the substring, and what remains
    of the text without it, with its size.
    """
    parts, found = edits + 1, []
    for part in range(parts):
        base, longer = F.floor((size - shorter) / parts), (size - shorter) % parts
        length = (base + F.when(longer >= parts - part, 1).otherwise(0)).cast("int")
        for shift in range(max(-part, shorter - edits + part), min(part, shorter + edits - part) + 1):
            start = (part * base + F.greatest(F.lit(0), part - parts + longer) + shift).cast("int")
            rest = F.concat(text.substr(F.lit(1), start), text.substr(start + length + 1, size))
            found.append((part, shift, text.substr(start + 1, length), rest, size - length))
    return found


def segment_keys(text: Column, size: Column, edits: int) -> tuple[Column, Column]:
    """Keys of a line's own segments, and further keys to look up among lines no longer than it.

    Whatever stands outside the shared segment holds all the edits, so it shares a segment in turn. A key joins
    both, which keeps lines apart that have one half in common.
    """
    own, looked_up = [], []
    for shorter in range(edits + 1):
        for part, shift, segment, rest, left in _segments(text, size, edits, shorter):
            for inner, inner_shift, second, _, _ in _segments(rest, left, edits, shorter):
                key = F.xxhash64(size - shorter, F.lit(part), F.lit(inner), segment, second)
                (looked_up if shorter or shift or inner_shift else own).append(key)
    return F.array(*own), F.array(*looked_up)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two texts differ by at most ``edits`` insertions, deletions and substitutions.

    Bit ``k`` of state ``e`` tells that, after the characters of ``b`` read so far, ``e`` edits suffice to stand
    ``k - edits`` characters further in ``a``. One step per character updates all these diagonals at once. The
    texts are read in stretches, and nothing more is read once no state is left.
    """
    width = 2 * edits + 1
    everywhere = (1 << width) - 1
    names = [f"e{e}" for e in range(edits + 1)]
    start, reach = [], 1 << edits
    for name in names:
        start.append(F.lit(reach).alias(name))
        reach |= reach << 1 & everywhere

    def step(state: Column, letter: Column) -> Column:
        at, letters = state["at"], state["letters"]
        equal = sum((F.when(F.get(letters, at + k) == letter, 1 << k).otherwise(0) for k in range(1, width)),
                    F.when(F.get(letters, at) == letter, 1).otherwise(0))
        new = [state["e0"].bitwiseAND(equal)]
        for e in range(1, edits + 1):
            fewer = state[names[e - 1]]
            moved = fewer.bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(F.shiftleft(new[-1], 1))
            new.append(state[names[e]].bitwiseAND(equal).bitwiseOR(moved).bitwiseAND(F.lit(everywhere)))
        return F.struct(letters.alias("letters"), (at + 1).alias("at"), *[c.alias(n) for c, n in zip(new, names)])

    def stretch(state: Column, first: Column) -> Column:
        around = F.concat(F.lit("\0" * edits), a).substr(first + 1, F.lit(STRETCH + 2 * edits))
        begin = F.struct(F.split(around, "").alias("letters"), F.lit(0).alias("at"), *[state[n].alias(n) for n in names])
        read = F.aggregate(F.split(b.substr(first + 1, F.lit(STRETCH)), ""), begin, step,
                           lambda s: F.struct(*[s[n].alias(n) for n in names]))
        return F.when(state[names[-1]] == 0, state).otherwise(read)

    firsts = F.sequence(F.lit(0), F.greatest(F.length(b) - 1, F.lit(0)), F.lit(STRETCH))
    reached = F.aggregate(firsts, F.struct(*start), stretch, lambda s: s[names[-1]])
    apart = F.length(a) - F.length(b)
    diagonal = F.greatest(F.lit(0), F.least(F.lit(width - 1), apart + edits))
    return F.when(F.abs(apart) > edits, False).otherwise(F.getbit(reached, diagonal) == 1)


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines long enough to compare, with their place: (document id, hash of its text, line number)."""
    split = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
                             F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return split.where(F.length("line") >= min_chars).select(
        F.struct("document", "number").alias("place"), F.xxhash64("line").alias("hash"), "line")


def _narrowed(entries: DataFrame, edits: int) -> DataFrame:
    """Give every entry the keys of one more shared segment, and take that segment out of its ``rest``."""
    cases = F.lit(None)
    for shorter in range(edits + 1):
        pieces = [F.struct(F.xxhash64("key", F.lit(part), segment).alias("key"), rest.alias("rest"),
                           (F.col("own") & F.lit(not shift)).alias("own"))
                  for part, shift, segment, rest, _ in _segments(F.col("rest"), F.length("rest"), edits, shorter)]
        cases = F.when(F.col("shorter") == shorter, F.array(*pieces)).otherwise(cases)
    return entries.select("hash", "place", "shorter", F.explode(cases).alias("piece")).select("hash", "place", "shorter", "piece.*")


def _settle_crowds(texts: DataFrame, edits: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Near copies among lines of which many share segments, without pairing all of them.

    As long as more than ``FEW`` lines share a key, the rest of each line is cut into segments again. A group so either
    falls apart, or ends with lines that differ in a character or two. Those are all near each other, so the earliest
    settles the others. With one edit each line keeps about one crowded key, however often it is cut.

    Returns places of lines that an earlier one settles, and pairs of lines still to compare.
    """
    lengths = F.explode(F.array(*[F.lit(shorter) for shorter in range(edits + 1)])).alias("shorter")
    entries = texts.select("hash", "place", F.col("line").alias("rest"), lengths).select(
        "*", F.xxhash64(F.length("rest") - F.col("shorter")).alias("key"), (F.col("shorter") == 0).alias("own"))
    near, pairs = [], []
    left, short = F.length("rest"), F.length("rest") <= edits
    while not entries.isEmpty():
        entries = _narrowed(entries, edits)
        groups = entries.groupBy("key").agg(
            F.count(F.lit(1)).alias("lines"), F.min(F.when(F.col("own"), left)).alias("least"),
            F.min(F.when(F.col("own"), F.col("place"))).alias("first_own"), F.min(F.when(short, F.col("place"))).alias("first_short"),
            F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high and least is not null")
        grouped = settle(entries.join(groups.drop("low", "high"), "key"), "line-crowds")
        alike = grouped.where((F.col("lines") > FEW) & (F.col("least") <= edits))
        earliest = F.when(F.col("own"), F.col("first_short")).otherwise(F.col("first_own"))
        near.append(alike.where(short & (earliest < F.col("place"))).select("place"))
        for members, others in ((grouped.where(F.col("lines") <= FEW), F.lit(True)), (alike, ~short)):
            pairs.append(members.where("own").select("key", F.col("hash").alias("shorter")).join(
                members.where(others).select("key", F.col("hash").alias("longer")), "key").where("shorter <> longer")
                .select("shorter", "longer"))
        entries = grouped.where((F.col("lines") > FEW) & (F.col("least") > edits)).select("hash", "place", "shorter", "key", "rest", "own")
    return near, pairs


def first_lines(documents: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``document`` and ``number`` of every compared line that no earlier equal or nearly equal line precedes.

    Lines are ordered by document id, hash of the text, and line number.
    """
    own, looked_up = segment_keys(F.col("line"), F.col("size"), edits)
    distinct = settle(_lines(documents, min_chars).withColumn("size", F.length("line")).groupBy("hash", F.hash("line").alias("check")).agg(
        F.min("place").alias("place"), F.first(own).alias("own"), F.first(looked_up).alias("looked_up")), "lines")
    keys = distinct.select("hash", F.size("own").alias("n_own"), F.posexplode(F.concat("own", "looked_up")).alias("at", "key"))
    groups = settle(keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"), F.max(F.col("at") < F.col("n_own")).alias("indexed"),
        F.min("hash").alias("shorter"), F.max("hash").alias("longer")).where("indexed and shorter <> longer"), "line-groups")
    couples = groups.where("lines = 2").select("shorter", "longer")
    crowded = keys.join(groups.where("lines > 2").select("key"), "key").select("hash").distinct()
    wanted = couples.select(F.explode(F.array("shorter", "longer")).alias("hash")).withColumn("crowded", F.lit(False)).union(
        crowded.withColumn("crowded", F.lit(True))).groupBy("hash").agg(F.max("crowded").alias("crowded"))
    places = distinct.join(wanted, "hash").select("place", "crowded")
    texts = settle(_lines(documents, min_chars).join(places, "place").select("hash", "place", "line", "crowded"), "line-texts")
    settled, pairs = _settle_crowds(texts.where("crowded").select("hash", "place", "line"), edits)
    sides = [texts.select(F.col("hash").alias(side), F.col("place").alias(f"{side}_place"),
                          F.col("line").alias(f"{side}_line")) for side in ("shorter", "longer")]
    near = (functools.reduce(DataFrame.union, pairs, couples).distinct().join(sides[0], "shorter").join(sides[1], "longer")
            .where(within_edits(F.col("shorter_line"), F.col("longer_line"), edits))
            .select(F.greatest("shorter_place", "longer_place").alias("place")))
    near = functools.reduce(DataFrame.union, settled, near).distinct()
    return distinct.join(near, "place", "left_anti").select("place.document", "place.number")


def without_repeats(documents: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every document with its repeated lines taken out.

    Returns the columns of documents, ``n_chars`` counted anew where lines went, and ``n_lines`` and
    ``n_removed``. Only the first of several equal or nearly equal lines stays; lines under ``min_chars``
    characters always stay. A null text stays null. Rows equal in id and text are one document to this
    operator and keep the same lines. No row is dropped, even if no line is left; other columns are ignored.
    """
    first = first_lines(documents, edits, min_chars)
    words = first.groupBy("document", F.floor(F.col("number") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % 64)).alias("bits"))
    kept = words.groupBy("document").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("kept"))

    def stays(line: Column, number: Column) -> Column:
        bits = F.coalesce(F.element_at("kept", F.floor(number / 64).cast("int")), F.lit(0).cast("long"))
        return (F.length(line) < min_chars) | (F.getbit(bits, number % 64) == 1)

    joined = documents.select(*DOCUMENT_COLUMNS).withColumn(
        "document", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(kept, "document", "left")
    lines = joined.withColumn("lines", F.split("text", "\n")).withColumn("left", F.filter("lines", stays))
    removed = F.size("lines") - F.size("left")
    text = F.when(removed > 0, F.array_join("left", "\n")).otherwise(F.col("text"))
    return lines.select(
        "doc_id", text.alias("text"), "lang", "source",
        F.when(removed > 0, F.length(text).cast("long")).otherwise(F.col("n_chars")).alias("n_chars"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without repeated lines. Null texts, repeated rows and documents left empty are all kept."""
    return without_repeats(documents).select(*DOCUMENT_COLUMNS)


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines, with its number of lines before and of lines removed."""
    return without_repeats(read_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")
