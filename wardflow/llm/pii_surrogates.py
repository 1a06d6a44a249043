"""Replacement of personal data by surrogates of the same type.

E-mail addresses, IP addresses, phone, card and social-security numbers, given names and surnames are
detected by patterns. Each distinct entity of the corpus gets one surrogate drawn from a keyed hash, so all
its mentions stay linked, in their own format. A table of all entities is checked until no two share a
surrogate and none equals an entity that really occurs.
"""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import grouped_apart, read_documents, settle

# Given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    "latin-f": "Alice Barbara Catherine Deborah Elizabeth Frances Jennifer Margaret Patricia Rebecca Susanne Victoria",
    "latin-m": "Andrew Benjamin Charles Edward Frederick George Jonathan Michael Nicholas Richard Stephen William",
    "cyrillic-f": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана",
    "cyrillic-m": "Александр Алексей Дмитрий Иван Михаил Николай Сергей Юрий",
}
TITLES = "Mr. Mrs. Ms. Dr."
_NAMES = "|".join(" ".join(GIVEN_NAMES.values()).split())
_BEFORE_SURNAME = "|".join([*_NAMES.split("|"), *(t.replace(".", r"\.") for t in TITLES.split())])

# The host is one run of characters: a repeated group would use up the stack on a host name of thousands of parts.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
NUMBERS = (r"(?<!\w)\d{4}(?:[ -]?\d{4}){3}(?!\w)",
           r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)",
           r"(?<!\w)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\w)", r"(?<!\w)\d{3}-\d{2}-\d{4}(?!\w)")
GIVEN = rf"(?<!\p{{L}})(?:{_NAMES})(?!\p{{L}})"
SURNAME = rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:{_BEFORE_SURNAME}) )\p{{Lu}}\p{{L}}+(?!\p{{L}})"
# No entity starts behind a lower-case letter; asking that first passes over most of a text quickly.
PATTERN = (rf"(?<![a-z])(?:{EMAIL}|(?=[\d+(])(?:{'|'.join([ADDRESS, *NUMBERS])})"
           rf"|(?=\p{{Lu}})(?:{GIVEN}|{SURNAME}))")

SYLLABLES = {"latin": "ba de fi go hu ka le mi no pu ra se ti vo wa zu",
             "cyrillic": "ба де фи го ху ка ле ми но пу ра се ти во ва зу"}
# After so many clashes an IP address may take longer parts than the original has.
ROOMY_AFTER = 8


def entity(mention: Column) -> Column:
    """Type and normal form of a mention; mentions that differ in format only are one entity."""
    kind = (F.when(mention.contains("@"), "email").when(mention.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "address")
            .when(mention.rlike(r"\d"), "number").when(mention.rlike(rf"^(?:{_NAMES})$"), "given").otherwise("surname"))
    form = (F.when(kind == "email", F.lower(mention)).when(kind == "number", F.regexp_replace(mention, r"\D", ""))
            .otherwise(mention))
    return F.struct(kind.alias("kind"), form.alias("form"))


def surrogate(kind: Column, form: Column, attempt: Column, key: str) -> Column:
    """The ``attempt``-th surrogate of an entity under a secret key."""
    drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, attempt, form), 256)
    # As the variable of a lambda the hash is computed once, not once per character.
    return F.get(F.transform(F.array(drawn), lambda noise: _drawn_from(noise, kind, form, attempt)), F.lit(0))


def _drawn_from(noise: Column, kind: Column, form: Column, attempt: Column) -> Column:
    letters = F.translate(noise, "0123456789abcdef", "etaoinshrdlucmfp")
    digits = F.translate(noise, "abcdef", "172839")

    def like(text: Column) -> Column:
        """Letters for letters and digits for digits."""
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
            c.rlike("[a-z]"), letters.substr(i % 64 + 1, F.lit(1))).when(
            c.rlike(r"\d"), digits.substr(i % 64 + 1, F.lit(1))).otherwise(c)), "")

    def part(text: Column, i: Column) -> Column:
        drawn = F.conv(noise.substr(i * 8 + 1, F.lit(7)), 16, 10).cast("long")
        size = F.when(attempt > ROOMY_AFTER, 3).otherwise(F.length(text))
        return (F.when(size == 1, drawn % 9 + 1).when(size == 2, drawn % 90 + 10).otherwise(drawn % 155 + 100)).cast("string")

    def surname(script: str, ending: Column) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script].split()))
        return F.concat(F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), F.least(attempt + 3, F.lit(64))), lambda i: F.get(
            parts, F.conv(noise.substr(i, F.lit(1)), 16, 10).cast("int"))), "")), ending)

    cyrillic = surname("cyrillic", F.when(form.endswith("а"), "лова").otherwise("лов"))
    return (F.when(kind == "email", F.concat(like(F.regexp_replace(form, r"[^.]+$", "")), F.lit("example")))
            .when(kind == "address", F.array_join(F.transform(F.split(form, r"\."), part), "."))
            .when(kind == "number", F.concat(F.substring(form, 1, 1), digits.substr(F.lit(1), F.length(form) - 1)))
            .otherwise(F.when(form.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(surname("latin", F.lit("n")))))


def given_name_swaps(key: str) -> dict[str, str]:
    """Each given name's stand-in: the next of its list in an order that depends on the key."""
    swaps = {}
    for names in GIVEN_NAMES.values():
        ring = sorted(names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), hashlib.sha256))
        swaps |= dict(zip(ring, ring[1:] + ring[:1]))
    return swaps


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``form`` and ``stand_in`` for all distinct entities, without clashes.

    Entities whose surrogate is taken by a smaller entity, or is itself an entity, draw again.
    """
    entities = settle(entities.distinct(), "entities")
    drawn = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("form").alias("stand_in"), F.lit(True).alias("is_real"))
    while True:
        drawn = settle(drawn.withColumn("stand_in", surrogate(F.col("kind"), F.col("form"), F.col("attempt"), key)),
                       "surrogates")
        owners = grouped_apart(drawn, ["kind", "stand_in"], F.min("form").alias("owner"))
        clash = (F.col("owner") != F.col("form")) | F.col("is_real").isNotNull()
        judged = drawn.join(owners, ["kind", "stand_in"]).join(real, ["kind", "stand_in"], "left").withColumn("clash", clash)
        if judged.where("clash").isEmpty():
            return drawn.select("kind", "form", "stand_in")
        drawn = judged.select("kind", "form", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with every detected entity replaced, and ``n_replaced``.

    One row per input row, repeated ids included; texts without personal data, null ones too, stay as they are;
    other columns are ignored. The same key and corpus give the same surrogates.
    """
    text = F.col("text").cast("string")
    mentions = F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)),
                           lambda m: F.struct(m.alias("written"), entity(m).alias("entity")))
    found = settle(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"),
                                    F.coalesce(mentions, F.array()).alias("mentions")), "mentions")
    each = found.select("row", F.explode(F.array_distinct("mentions.entity")).alias("entity")).select(
        "row", "entity.kind", "entity.form").where("kind <> 'given'")
    table = surrogate_table(each.select("kind", "form"), key)
    known = each.join(table, ["kind", "form"]).groupBy(F.col("row").alias("of")).agg(F.map_from_entries(F.collect_list(
        F.struct(F.struct("kind", "form"), "stand_in"))).alias("known"))
    swaps = F.create_map(*[F.lit(x) for pair in given_name_swaps(key).items() for x in pair])

    def stand_in(mention: Column) -> Column:
        kind = mention["entity"]["kind"]
        other = F.when(kind == "given", F.element_at(swaps, mention["written"])).otherwise(
            F.element_at("known", mention["entity"]))
        return F.struct(mention["written"].alias("written"), kind.alias("kind"), other.alias("other"))

    def formatted(mention: Column) -> Column:
        """The stand-in in the format of this mention."""
        written, kind, other = mention["written"], mention["kind"], mention["other"]
        filled = F.array_join(F.transform(F.split(written, ""), lambda c, i: F.when(c.rlike(r"\d"), other.substr(
            F.length(F.regexp_replace(written.substr(F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
        return (F.when(kind == "number", filled)
                .when(kind.isin("email", "surname") & (written == F.upper(written)), F.upper(other)).otherwise(other))

    between = F.split("text", PATTERN, -1)
    rebuilt = F.array_join(F.zip_with(between, F.transform(F.transform("mentions", stand_in), formatted),
                                      lambda text, name: F.concat(text, F.coalesce(name, F.lit("")))), "")
    n_replaced = F.size("mentions").cast("long").alias("n_replaced")
    replaced = found.where(F.size("mentions") > 0).join(known, F.col("row") == F.col("of"), "left").select(
        "doc_id", rebuilt.alias("text"), n_replaced)
    return found.where(F.size("mentions") == 0).select("doc_id", "text", n_replaced).unionByName(replaced)


def surrogate_texts_job(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    The key comes from the argument or the setting ``wardflow.surrogate.key``. Without either it is ``unkeyed``:
    such surrogates can be recomputed by anyone who guesses the original.
    """
    key = key or spark.conf.get("wardflow.surrogate.key", "unkeyed")
    return replace_personal_data(read_documents(spark, folder), key)
