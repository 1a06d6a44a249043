"""Secret scan with ownership frequency over the whole corpus.

Patterns find candidates in every text. The hash of each value is counted over the distinct repositories and
owners that hold it. A value that many of either hold was copied around, like an example key from some
documentation. A value that looks random and is held by few is probably a live credential, even where no name
such as ``token`` stands before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import DOCUMENT_COLUMNS, grouped_apart, read_documents, settle

# Kinds in the order in which spans that start together are listed. Each has a pattern, the group that holds
# the value, and the value's least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Further tokens, reported only when few hold them: 20 or more characters of the alphabet used for
# keys, among them a digit, a lower-case and an upper-case letter.
OWNED = "owned"
OWNED_PATTERN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                 r"[A-Za-z0-9+/_-]{20,}")
ANY_PATTERN = "|".join([*(pattern for pattern, _, _ in KINDS.values()), OWNED_PATTERN])
# A token in more repositories or with more owners than this was copied around. A live one may well stand in several
# files and reach another owner or two; masking an example costs less than letting a credential through.
FEW_REPOSITORIES = 20
FEW_OWNERS = 3
MASK = "[SECRET]"

# Arrays are walked in runs of this many elements: each step of a walk copies what it has gathered so far.
RUN = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _runs(values: Column) -> Column:
    """A non-empty array cut into runs."""
    return _with(values, lambda whole: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(whole) - 1) / RUN).cast("int")), lambda i: F.slice(whole, i * RUN + 1, RUN)))


def running(values: Column, merge: Callable[[Column, Column], Column], first: int) -> Column:
    """For each element of a non-empty array of integers, ``first`` merged with all elements before it."""
    def walk(run: Column, start: Column) -> Column:
        return F.aggregate(F.slice(run, 1, F.size(run) - 1), F.array(start), lambda done, value: F.array_append(
            done, merge(F.element_at(done, -1), value)))

    def joined(runs: Column) -> Column:
        totals = F.transform(runs, lambda run: F.aggregate(
            F.slice(run, 2, RUN), F.element_at(run, 1), lambda a, b: merge(a, b)))
        return F.flatten(F.zip_with(runs, walk(totals, F.lit(first)), walk))

    return _with(_runs(values), joined)


def pattern_spans(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more, as an array of spans.

    Positions count characters: running sums of the lengths of the matches and of the text between them.
    """
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def placed(matches: Column) -> Column:
        sizes = F.transform(matches, lambda m: F.length(m["before"]) + F.coalesce(F.length(m["whole"]), F.lit(0)))
        spans = F.zip_with(matches, running(sizes, lambda a, b: a + b, 0), lambda m, at: F.struct(
            (at + F.length(m["before"])).alias("start"), F.lit(kind).alias("kind"),
            (at + F.length(m["before"]) + F.length(m["whole"])).alias("end"), F.xxhash64(m["value"]).alias("value"),
            F.length(m["value"]).alias("size")))
        kept = F.filter(spans, lambda s: s["size"] >= least)
        return F.transform(kept, lambda s: F.struct(*[s[k].alias(k) for k in ("start", "kind", "end", "value")]))

    return F.when(text.rlike(pattern), _with(matches, placed)).otherwise(F.array())


def _apart(spans: Column) -> Column:
    """Spans in order, without the owned candidates that overlap a span of a named kind."""
    last = 2 ** 31 - 1
    ends = F.transform(spans, lambda s: F.when(s["kind"] < len(KINDS), s["end"]).otherwise(0))
    starts = F.transform(F.reverse(spans), lambda s: F.when(s["kind"] < len(KINDS), s["start"]).otherwise(last))
    sides = F.arrays_zip(spans.alias("span"), running(ends, F.greatest, 0).alias("ended"),
                         F.reverse(running(starts, F.least, last)).alias("next"))
    kept = F.filter(sides, lambda s: (s["span"]["kind"] < len(KINDS)) | (s["ended"] <= s["span"]["start"])
                    & (s["next"] >= s["span"]["end"]))
    return F.transform(kept, lambda s: s["span"])


def candidates(text: Column) -> Column:
    """All spans in a text by start, then kind. Owned candidates that overlap a span of a named kind are left out."""
    text = F.coalesce(text, F.lit(""))
    named = F.concat(*[pattern_spans(text, pattern, group, least, i)
                       for i, (pattern, group, least) in enumerate(KINDS.values())])
    further = pattern_spans(text, OWNED_PATTERN, 0, 20, len(KINDS))
    return _with(F.struct(named.alias("named"), further.alias("further")), lambda found: F.when(
        (F.size(found["named"]) == 0) | (F.size(found["further"]) == 0),
        F.array_sort(F.concat(found["named"], found["further"]))).otherwise(
        _with(F.array_sort(F.concat(found["named"], found["further"])), _apart)))


def scan(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secrets in every text, told apart by who holds them.

    Returns ``doc_id``, ``text_hash`` and ``spans``: an array of (start, kind, end, value, owners, repositories), where
    ``kind`` indexes ``KINDS`` and then ``owned``, ``value`` is a hash, and the last two are the numbers of distinct
    owners and repositories that hold that value. Equal texts count once, with the first repository that has them.
    Spans of the named kinds are always kept, ``owned`` ones only with at most ``FEW_REPOSITORIES`` and ``FEW_OWNERS``.
    ``repository`` and ``owner`` name the columns that tell where a document comes from; a null counts as one unknown
    owner. One row per input row, repeated ids included; a null text counts as empty; other columns are ignored.
    """
    found = settle(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), candidates(F.col("text")).alias("spans")),
        "secret-candidates")
    each = found.select("row", "text_hash", "repository", "owner", F.explode("spans").alias("span")).withColumn(
        "value", F.col("span.value"))
    texts = each.groupBy("value", "text_hash").agg(F.min(F.struct("repository", "owner")).alias("holder"))
    holders = grouped_apart(texts, ["value"], F.countDistinct("holder.repository").alias("repositories"),
                            F.countDistinct("holder.owner").alias("owners"))
    few = (F.col("repositories") <= FEW_REPOSITORIES) & (F.col("owners") <= FEW_OWNERS)
    judged = each.join(holders, "value").where((F.col("span.kind") < len(KINDS)) | few)
    spans = judged.groupBy(F.col("row").alias("of")).agg(F.array_sort(F.collect_list(F.struct(
        "span.start", "span.kind", "span.end", "value", "owners", "repositories"))).alias("judged"))
    return found.join(spans, F.col("row") == F.col("of"), "left").select(
        "doc_id", "text_hash", F.coalesce("judged", F.array()).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in (*KINDS, OWNED)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number_of(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with ``MASK`` for every span; a span that begins inside an earlier one goes with it."""
    before = running(F.transform(spans, lambda s: s["end"]), F.greatest, 0)
    cuts = F.zip_with(spans, before, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["end"].alias("end")))

    def stretch(run: Column) -> Column:
        """The text up to the last mask of one run of cuts. It is taken out once: finding a place takes a walk to it."""
        begin = F.element_at(run, 1)["at"]
        return _with(text.substr(begin + 1, F.element_at(run, -1)["start"] - begin), lambda part: F.array_join(F.transform(
            run, lambda cut: F.when(cut["start"] >= cut["at"], F.concat(part.substr(
                cut["at"] - begin + 1, cut["start"] - cut["at"]), F.lit(MASK))).otherwise("")), ""))

    end = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.concat(F.array_join(F.transform(_runs(cuts), stretch), ""), text.substr(end + 1, F.length(text)))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret found by ``[SECRET]``; texts without one stay as they are, and no document goes.

    Returns the columns of documents, one row per input row, repeated ids and null texts included.
    """
    found = scan(documents).where(F.size("spans") > 0)
    spans = found.groupBy(F.col("doc_id").alias("of"), "text_hash").agg(F.first("spans").alias("spans"))
    documents = documents.select(*DOCUMENT_COLUMNS)
    # Only texts that may hold a secret are shuffled. One quick pass tells; the spans come from the scan.
    possible = F.coalesce(F.col("text").rlike(ANY_PATTERN), F.lit(False))
    touched = documents.where(possible).withColumn("hash", F.xxhash64("text")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash")), "left")
    masked = touched.withColumn("masked", F.when(F.col("spans").isNotNull(), _masked(F.col("text"), F.col("spans"))))
    touched = masked.select("doc_id", F.coalesce("masked", "text").alias("text"), "lang", "source", F.coalesce(
        F.length("masked").cast("long"), "n_chars").alias("n_chars"))
    return documents.where(~possible).unionByName(touched)


def secret_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the named kinds, a digest of their spans, all spans, and how many have one owner."""
    named = F.filter("spans", lambda s: s["kind"] < len(KINDS))
    counts = [_number_of(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    alone = F.size(F.filter("spans", lambda s: s["owners"] == 1)).cast("long")
    return scan(read_documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(_listed(named), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        alone.alias("n_one_owner"))
