"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their counts. For each word and each position of the fingerprint,
random numbers drawn from a hash of both (two gamma, one uniform) decide how soon the word is sampled at its
weight. The word sampled first fills the position. Two documents agree at a position with a probability equal
to their generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.common import read_documents

SLOTS = 128
LOWEST = -(1 << 63)
# The smallest sample of a text of n words exceeds x / n with probability exp(-x). Larger samples can't win in
# practice (once in 10^14 positions at this value), so they are dropped before the winners are looked for.
REACH = 32
# A text and its edited text, whose words are counted side by side.
ROLES = ("own", "edited")


def _uniform(bits: Column, shift: int) -> Column:
    """A number in (0, 1) from 21 bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / (1 << 21)


def weighted_samples(words: DataFrame) -> DataFrame:
    """Samples of every word at every position for two weights: the smallest sample of a text wins the position.

    With r and c from Gamma(2, 1) and b uniform, the weight is lowered to the grid point
    ``exp(r * (t - b))`` with ``t = floor(ln(weight) / r + b)``, and the word is sampled at
    ``c / exp(r * (t - b + 1))``. The upper bits of the result hold the logarithm of that, the lower ones
    stand for the word and its ``t``. Equal weights and, mostly, close ones give the same ``t``. A weight of
    zero has no sample (null).

    A sample is at least ``c * exp(-r)`` over the weight. As ``exp(-r)`` is a product of uniform numbers and
    ``-ln(x) >= 2 * (1 - x) / (1 + x)``, samples beyond ``limit`` over the weight are dropped without a logarithm.
    """
    word, slot = F.col("word"), F.col("slot")
    one, two = F.xxhash64(word, slot), F.xxhash64(slot, word)
    grid, height = _uniform(one, 0) * _uniform(one, 21), _uniform(two, 0) * _uniform(two, 21)
    spread = words.withColumns({"log_own": F.log("own"), "log_edited": F.log("edited")}).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    near = spread.where(2 * (1 - height) * grid <= F.col("limit") * (1 + height))
    # One step per level, so that no number is computed anew for each of its uses.
    steps = near.withColumns({"r": -F.log(grid), "log_c": F.log(-F.log(height)), "b": _uniform(two, 42)})
    steps = steps.withColumns({f"t_{role}": F.floor(F.col(f"log_{role}") / F.col("r") + F.col("b")) for role in ROLES})

    def sample(role: str) -> Column:
        log = F.col("log_c") - F.col("r") * (F.col(f"t_{role}") - F.col("b") + 1)
        rank = F.greatest(F.lit(0), F.least(F.lit((1 << 30) - 1), (log + 192) * (1 << 22))).cast("long")
        mark = F.xxhash64(word, slot, f"t_{role}").bitwiseAND(F.lit((1 << 32) - 1))
        return F.when(F.col(role) > 0, F.shiftleft(rank, 32).bitwiseOR(mark)).alias(role)

    return steps.select("stretch", "place", "slot", *map(sample, ROLES))


def in_order(documents: DataFrame) -> DataFrame:
    """Each text with the text of the next document by id, the first one following the last.

    Documents are dealt into stretches of the id order; each stretch also gets the first document of the next
    one (``extra``), so one shuffle brings neighbours together without a global sort in one task. The
    stretches begin at ids that a quantile sketch names.
    """
    id = F.coalesce("doc_id", F.lit(LOWEST))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("copy", F.xxhash64("text"))
    n = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = rows.agg(F.min(id).alias("first"), F.percentile_approx(
        id, [i / n for i in range(n)], max(10_000, 10 * n)).alias("marks")).first()
    starts = sorted({marks["first"], *(marks["marks"] or [])} - {None})
    bounds = F.array(*[F.lit(s).cast("long") for s in starts or [0]])
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(max(len(starts), 1).bit_length()))])
    # Never null, or a join would filter one of its sides and the shuffled texts could not be shared.
    stretch = F.coalesce(F.aggregate(halves, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step) <= id, at + step).otherwise(at)), F.lit(0))
    before = F.coalesce(F.pmod(F.col("own") - 1, F.lit(max(len(starts), 1))), F.lit(0))
    copies = F.when(F.get(bounds, F.col("own")) == id, F.array(
        F.struct(F.col("own").alias("stretch"), F.lit(False).alias("extra")),
        F.struct(before.alias("stretch"), F.lit(True).alias("extra")))).otherwise(
        F.array(F.struct(F.col("own").alias("stretch"), F.lit(False).alias("extra"))))
    dealt = rows.withColumn("own", stretch).select("doc_id", "copy", "text", F.inline(copies))
    order = Window.partitionBy("stretch").orderBy("extra", "doc_id", "copy")
    return dealt.withColumn("place", F.row_number().over(order)).withColumn(
        "next_text", F.coalesce(F.lead("text").over(order), F.lit("")))


def fingerprint_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of its edited text, and their likeness.

    The edited text has its last quarter replaced by the start of the next document's text. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (sorted integers, position
    times 65,536 plus sample), ``near_edited`` and ``near_next``. One row per input row; a null text counts as
    empty; a text without words has an empty fingerprint, and two such texts are alike; rows without an id come
    first in the order, repeated ids follow one another by text; other columns are ignored.
    """
    ordered = in_order(documents)
    kept = F.length("text") - F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), kept),
                      F.substring("next_text", F.lit(1), F.length("text") - kept))
    # Words before the cut are the same in both texts, so they are split and counted once.
    shared = F.length(F.regexp_extract(F.substring("text", F.lit(1), kept), r"(?s)^.*\s", 0))
    texts = ordered.select("stretch", "place", "text", edited.alias("edited"), shared.alias("shared"))
    rest = F.lit((1 << 31) - 1)
    pieces = {"both": F.substring("text", F.lit(1), F.col("shared")), "old": F.substring("text", F.col("shared") + 1, rest),
              "new": F.substring("edited", F.col("shared") + 1, rest)}
    split = texts.select("stretch", "place", *[F.split(piece, r"\s+").alias(name) for name, piece in pieces.items()])

    def least_words(name: str) -> Column:
        """The number of words of a text, or up to four less: empty ones may begin and end both of its pieces."""
        return F.greatest(F.size("both") + F.size(name) - 4, F.lit(1))

    # Sizes are taken before the rows multiply, or every word would carry the lists of its text along.
    sized = split.select("stretch", "place", least_words("old").alias("own_size"), least_words("new").alias("edited_size"),
                         F.array(_part("both", 1, 1), _part("old", 1, 0), _part("new", 0, 1)).alias("parts"))
    words = (sized.select("stretch", "place", "own_size", "edited_size", F.inline("parts"))
             .select("stretch", "place", "own_size", "edited_size", "own", "edited", F.explode("part").alias("word"))
             .where("word != ''").withColumn("word", F.xxhash64("word"))
             .groupBy("stretch", "place", "word", "own_size", "edited_size")
             .agg(F.sum("own").alias("own"), F.sum("edited").alias("edited")))
    limit = REACH * F.greatest(F.col("own") / F.col("own_size"), F.col("edited") / F.col("edited_size"))
    won = (weighted_samples(words.select("stretch", "place", "word", *ROLES, limit.alias("limit")))
           .groupBy("stretch", "place", "slot").agg(*[F.min(role).alias(role) for role in ROLES]))
    prints = won.groupBy("stretch", "place").agg(*[
        F.array_sort(F.collect_list(F.shiftleft("slot", 16).bitwiseOR(
            F.col(role).bitwiseAND(F.lit(0xFFFF)).cast("int")))).alias(role) for role in ROLES])
    about = ordered.select("stretch", "place", "extra", "doc_id", F.length("text").cast("long").alias("n_chars"),
                           F.sha2(edited, 256).alias("edited_sha256"))
    none = F.array().cast("array<int>")
    found = about.join(prints, ["stretch", "place"], "left").withColumns(
        {role: F.coalesce(role, none) for role in ROLES})
    following = F.lead("own").over(Window.partitionBy("stretch").orderBy("place"))
    return found.withColumn("following", F.coalesce(following, none)).where("not extra").select(
        "doc_id", "n_chars", "edited_sha256", F.col("own").alias("fingerprint"),
        F.col("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"),
        likeness("own", "following").alias("near_next"))


def _part(words: str, own: int, edited: int) -> Column:
    return F.struct(F.col(words).alias("part"), F.lit(own).alias("own"), F.lit(edited).alias("edited"))


def likeness(a: str, b: str) -> Column:
    """Share of equal positions among those filled in either of two fingerprints."""
    def filled(name: str) -> Column:
        return F.transform(name, lambda x: F.shiftright(x, 16))

    either = F.size(F.array_union(filled(a), filled(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: Column) -> Column:
    """Six hexadecimal digits per filled position: two for the position, four for its sample."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), ""))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and how it compares with its edited text and the next document."""
    found = fingerprint_neighbours(read_documents(spark, folder))
    return found.withColumns({c: as_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})
