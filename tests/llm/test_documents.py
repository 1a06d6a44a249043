"""Operators on documents against brute-force versions, on small rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import (byte_bpe, language_id, line_dedup, lm_scoring, packing, pii_surrogates, secret_scan, simhash,
                          weighted_fingerprint)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids long, row long, spans string, place int"
WORDS = "the sea of an old town lies under grey stone and slow rain while boats return with little fish".split()


def _text(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    """Ordinary texts, copies, a repeated row, nulls, empty and very long texts; more columns clash by name."""
    texts = [_text(i) for i in range(30)] + [_text(3), _text(4, 59) + " x", "", None, " \n\t", "one", "é" * 30_000,
                                             _text(99, 20_000), "日本 'll don't 12½  　x", "a\n\nb\n" * 40]
    out = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return out + [out[2], (None, "no id here at all", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 0, 0, "", 0) for r in rows], SCHEMA)


def _texts(rows):
    return {r[0]: r[1] or "" for r in rows}


def test_tokens_equal_the_library_and_decode_back(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=byte_bpe._loaded(path).ranks,
                                special_tokens={})
    found = byte_bpe.encode_documents(documents, path).collect()
    assert len(found) == len(rows)
    for r in found:
        text = _texts(rows)[r["doc_id"]]
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text


def test_odd_texts_are_cut_like_the_library_does():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe, draw = byte_bpe._loaded(path), random.Random(1)
    library = tiktoken.Encoding("t", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    letters = [*"ab's t'12é日 \n\t!?-\x00\x1c\x85　😀", "'re", "'ll", " '", "  "]
    texts = ["".join(draw.choices(letters, k=draw.choice([0, 1, 2, 9, 300]))) for _ in range(1500)] + ["ab" * 5000]
    for text, (ids, offsets) in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert offsets.tolist() == sorted({*offsets.tolist()}) and (not text or offsets[0] == 0)


def test_pieces_hold_every_token_once_and_fill_their_sequences(documents, rows):
    path = packing.default_tokenizer()
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(documents.where("doc_id <> 2"), path).collect()
    for doc_id, text in _texts(rows).items():
        if doc_id not in (None, 2):
            own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
            ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
            assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            assert all(p["doc_tokens"] == len(ids) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert all(n <= 2048 and n & n - 1 == 0 for n in sequences.values())


def test_groups_equal_a_comparison_of_all_fingerprints(documents, rows):
    def mark(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0

    marks = {i: mark(t) for i, t in _texts(rows).items()}
    group = {i: i for i in marks if i is not None}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (marks[a] ^ marks[b]).bit_count() <= 3)
    found = simhash.near_duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r["fingerprint"] % (1 << 64) == marks[r["doc_id"]]
        assert r["doc_id"] is None or r["component_id"] == group[r["doc_id"]]


def test_a_hot_posting_is_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    prints = [(i, i << 1 | 1 << 40) for i in range(100)]
    links = simhash.close_links(spark.createDataFrame(prints, "id long, fingerprint long"))
    groups = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert groups == {i: 0 for i in range(1, 100)}


def test_secrets_equal_a_search_by_regular_expressions(spark):
    key = "Zk4" + "q9TfW2" * 4  # all keys here are made up
    texts = ['é token = "abcdefgh12" and PASSWORD:short', "AKIA" + "Q7" * 8 + " " + "0f" * 20, f"x {key} y", None, "",
             f"secret={'0a' * 16}", f"x {'Shared1' * 4} y", f"z {'Shared1' * 4}"]
    texts += [f"{i} {'Shared1' * 4}" for i in range(8, 8 + secret_scan.FEW_OWNERS)]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", 0) for i, t in enumerate(texts)], SCHEMA.split(", ids")[0])
    listed = {r["doc_id"]: r["found"] for r in secret_scan.scan(docs).select(
        "doc_id", secret_scan._listed(F.col("spans")).alias("found")).collect()}
    assert listed == {0: "assign:2:21", 1: "access:0:20,hex:21:61", 2: f"owned:2:{2 + len(key)}", 3: "", 4: "",
                      5: "assign:0:39,hex:7:39", **dict.fromkeys(range(6, len(texts)), "")}
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[0] == 'é [SECRET]" and PASSWORD:short' and masked[2] == "x [SECRET] y" and masked[6] == texts[6]
    assert masked[1] == "[SECRET] [SECRET]" and masked[5] == "[SECRET]" and len(masked) == len(texts)


def test_many_secrets_of_one_text_are_found_and_masked(spark, monkeypatch):
    """Made-up tokens, dense enough that spans of all kinds touch and overlap, against a search in Python."""
    monkeypatch.setattr(secret_scan, "RUN", 3)
    draw = random.Random(4)
    parts = ["é ", "\n", " x ", "token=", "secret: '", "AKIA" + "Q7" * 8, "0a" * 16, "Ab1" * 7, "Zz9/" * 6, "password=short ", "="]
    texts = ["".join(draw.choice(parts) for _ in range(n)) for n in [0, 1, 2, 5, 9, 40, 80, 300] * 3] + [None]
    docs = spark.createDataFrame([(i, t, None, "s", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = {r["doc_id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in docs.select(
        "doc_id", secret_scan.candidates(F.col("text")).alias("spans")).collect()}
    kinds = [*secret_scan.KINDS.values(), (secret_scan.OWNED_PATTERN, 0, 20)]
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(kinds)
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        named = [s for s in spans if s[1] < 3]
        assert found[i] == sorted(s for s in spans if s[1] < 3 or not any(a < s[2] and s[0] < b for a, _, b in named))
    kept = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.scan(docs).collect()}
    for row in secret_scan.mask_secrets(docs).collect():
        text, at, masked = texts[row["doc_id"]], 0, ""
        for start, end in kept[row["doc_id"]]:
            masked, at = masked + (text[at:start] + "[SECRET]" if start >= at else ""), max(at, end)
        assert row["text"] == (None if text is None else masked + text[at:])
        assert row["n_chars"] == (len(row["text"]) if at else 7)


def test_tokens_behind_an_equals_sign_are_secrets(spark):
    token = "Zk4" + "q9TfW2" * 4  # made up
    texts = [f"AWS_SECRET_ACCESS_KEY={token}", f"DB_PASS={token[1:]}", f"see https://x.org/?sig={token[2:]}&page=1"]
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", 0) for i, t in enumerate(texts)], SCHEMA.split(", ids")[0])
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs).collect()}
    assert masked == {0: "AWS_SECRET_ACCESS_KEY=[SECRET]", 1: "DB_PASS=[SECRET]", 2: "see https://x.org/?sig=[SECRET]&page=1"}


def test_tokens_held_by_few_are_secrets_and_widely_copied_ones_are_not(spark):
    live, moved, example = ("Zk4" + part * 4 for part in ("q9TfW2", "m3RbX8", "d5HcL7"))  # all made up
    many = secret_scan.FEW_REPOSITORIES + 1
    texts = [(f"a {live}", f"s{i}") for i in range(many)] + [(f"b {moved}", "s1"), (f"c {moved}", "s2")]
    texts += [(f"{i} {example}", "s1") for i in range(many)]
    docs = spark.createDataFrame([(i, t, "en", s, 0) for i, (t, s) in enumerate(texts)], SCHEMA.split(", ids")[0])
    masked = [r["text"] for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == ["a [SECRET]"] * many + ["b [SECRET]", "c [SECRET]"] + [t for t, _ in texts[-many:]]


def test_fingerprints_estimate_weighted_similarity(documents, rows):
    found = weighted_fingerprint.fingerprint_neighbours(documents).collect()
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    errors = []
    for r in found:
        if r["doc_id"] not in (None, 2):
            at = next(i for i, x in enumerate(order) if x[0] == r["doc_id"])
            text, following = order[at][1] or "", order[(at + 1) % len(order)][1] or ""
            edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
            assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            a, b = Counter(re.split(r"\s+", text)), Counter(re.split(r"\s+", edited))
            errors.append(r["near_edited"] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.1
    same = {r["doc_id"]: r["fingerprint"] for r in found}
    assert same[3] == same[30] and same[32] == same[33] and same[1] != same[5]


def test_frequent_words_count_by_their_weight_at_every_position(spark):
    shared = " ".join(f"w{i}" for i in range(100))
    texts = [shared + " x" * 900, shared + " x" * 100, "x " * 900 + " ".join(f"a{i}" for i in range(100)),
             "x " * 900 + " ".join(f"b{i}" for i in range(100))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in weighted_fingerprint.fingerprint_neighbours(docs).collect()}
    assert all(len(r["fingerprint"]) == weighted_fingerprint.SLOTS for r in found.values())
    assert found[0]["near_next"] == pytest.approx(200 / 1000, abs=0.12)
    assert found[2]["near_next"] == pytest.approx(900 / 1100, abs=0.12)


def test_languages_are_told_apart_and_unreadable_text_is_not(spark):
    german = "der die das und alte Stadt liegt unter grauem Stein mit langsamem Regen während Boote".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=12)), "de" if i % 2 else "en")
            for i in range(120)] + [(500, None, "en"), (501, "12 ?!", "en"), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.train(docs.where("doc_id < 80"))).collect()
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: r["doc_id"])] == [r[2] for r in rows[:120]] + ["und"] * 3
    untrained = language_id.identify(docs, language_id.train(docs.where("false")))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_word_scores_are_exact_and_byte_scores_are_probabilities(documents, rows, monkeypatch):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 5)
    training = documents.where("doc_id < 20")
    texts = [r[1] for r in rows if r[0] is not None and r[0] < 20]
    counts = Counter(w for t in texts for w in t.lower().split())
    total, distinct = sum(counts.values()) + len(texts), len(counts) + 1
    found = lm_scoring.score_documents(documents, training).collect()
    assert len(found) == len(rows)
    for r in found:
        own = re.findall(r"[^\x20\x09-\x0D]+", _texts(rows)[r["doc_id"]])
        seen = [counts[w] for w in own] + [len(texts)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(seen), sum(n > 0 for n in seen), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((n + 1) / (total + distinct + 1)) for n in seen))
        assert r["score"] < 0
    assert lm_scoring.score_documents(documents.limit(3), documents.where("false")).count() == 3


@pytest.mark.parametrize("common", [0, 300, 10**6])
def test_byte_scores_equal_a_plain_model_whatever_tasks_share(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_FOLLOWING", common)
    training = [_text(i, 12) for i in range(12)] + ["", None, "é\n" * 9, "A"]
    asked = [*training, _text(50, 20), "zebra crossing the old sea", "日本", "the the"]
    seen = {}
    for text in training:
        stream = b"\xff" + (text or "").encode().lower() + b"\xff"
        for at in range(1, len(stream)):
            for length in range(min(lm_scoring.ORDER, at) + 1):
                seen.setdefault(stream[at - length:at], Counter())[stream[at]] += 1

    def table(context):
        lower = table(context[1:]) if context else np.full(256, 1 / 256)
        if context not in seen:
            return lower
        counts = np.array([seen[context][b] for b in range(256)])
        kinds = (counts > 0).sum()
        return np.where(counts > 0, counts, kinds * lower / lower[counts == 0].sum()) / (counts.sum() + kinds)

    def score(text):
        stream = b"\xff" + (text or "").encode().lower() + b"\xff"
        return sum(np.log10(table(stream[max(0, at - lm_scoring.ORDER):at])[stream[at]]) for at in range(1, len(stream)))

    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in lm_scoring.score_documents(docs, docs.where(f"doc_id < {len(training)}")).collect()}
    assert found == pytest.approx({i: score(t) for i, t in enumerate(asked)})


def test_edit_distance_and_segment_keys_miss_nothing(spark):
    draw, pairs = random.Random(7), []
    for _ in range(600):
        a = draw.choices("abé", k=draw.choice([20, 21, 64, 65, 130]))
        b = a.copy()
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(b))
            b[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
        pairs.append(("".join(a), "".join(b)))
    frame = spark.createDataFrame(pairs, "a string, b string")
    a, b = F.col("a"), F.col("b")
    for edits in (1, 2):
        near = F.levenshtein(a, b) <= edits
        (own_a, more_a), (own_b, more_b) = (line_dedup.segment_keys(c, F.length(c), edits) for c in (a, b))
        met = F.when(F.length(a) >= F.length(b), F.arrays_overlap(F.concat(own_a, more_a), own_b)).otherwise(
            F.arrays_overlap(F.concat(own_b, more_b), own_a))
        assert frame.where((line_dedup.within_edits(a, b, edits) != near) | near & ~met).isEmpty()


def test_only_the_first_of_nearly_equal_lines_stays(spark):
    line = "A line that several documents share, word for word."
    docs = spark.createDataFrame([(1, f"{line}\nshort\nshort", "", "", 0), (2, f"own text of two, long enough\n{line}", "", "", 0),
                                  (3, line.replace("share", "shares") + "\n", "", "", 0), (4, None, "", "", 0), (5, "", "", "", 0)],
                                 SCHEMA.split(", ids")[0])
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeats(docs).collect()}
    assert kept == {1: (f"{line}\nshort\nshort", 0), 2: ("own text of two, long enough", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


@pytest.mark.parametrize("edits", [1, 2])
def test_kept_lines_equal_a_comparison_of_all_lines(spark, edits):
    """Large groups of variants of one line: some differ in a character, some in a whole word, some in their length."""
    draw, base = random.Random(edits), "The committee met on 12 May 2019 in the old town hall."
    lines = [base]
    for i in range(160):
        line = draw.choice([base, base, "aaaa" * 6, lines[-1]])
        at = draw.randrange(len(line))
        lines.append(draw.choice([line[:at] + draw.choice("xyz ") + line[at + 1:], line[:at] + line[at + 1:], line[:at] + "é" + line[at:],
                                  line[:at] + _text(i, 1) + line[at + 5:], _text(i, 9)]))
    draw.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 7:i * 7 + 7]), "", "", 0) for i in range(-(-len(lines) // 7))]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    stay = [len(line) < 20 or all(len(other) < 20 or distance(line, other) > edits for other in lines[:i]) for i, line in enumerate(lines)]
    expected = {i: "\n".join(line for line, kept in zip(lines[i * 7:i * 7 + 7], stay[i * 7:i * 7 + 7]) if kept) for i in range(len(docs))}
    found = line_dedup.without_repeats(spark.createDataFrame(docs, SCHEMA.split(", ids")[0]), edits)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected
    assert 20 < sum(stay) < 120


def test_surrogates_keep_type_format_and_identity(spark):
    # The people, numbers and addresses are made up.
    text = ("Alice Walker met Mr. Walker and Иван Петров. Call (743) 555-3824 or 743-555-3824, card 4111 1111 1111 1111, "
            "from 10.20.30.40. a.b@x.org A.B@X.ORG")
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing personal"), (3, "c.d@x.org")], "doc_id long, text string")
    found = sorted(pii_surrogates.replace_personal_data(docs, "key").collect(), key=lambda r: (r["doc_id"], r["n_replaced"]))
    assert [r["text"] for r in found[1:3]] == [None, "nothing personal"]
    new = found[0]["text"]
    assert not re.search(r"Alice|Walker|Иван|Петров|743|10\.20\.30\.40|x\.org", new)
    m = re.fullmatch(r"(\w+) (\w+) met Mr\. (\w+) and ([А-я]+) ([А-я]+)\. Call \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}), "
                     r"card 4\d{3} \d{4} \d{4} \d{4}, from \d\d\.\d\d\.\d\d\.\d\d\. (\S+@\S+) (\S+)", new)
    assert m and m[2] == m[3] and m.group(6, 7, 8) == m.group(9, 10, 11) and m[12].upper() == m[13]
    assert m[1] in pii_surrogates.GIVEN_NAMES["latin-f"] and m[4] in pii_surrogates.GIVEN_NAMES["cyrillic-m"]
    assert found[3]["text"] != m[12]


def test_a_host_name_of_thousands_of_parts_is_replaced(spark):
    # Made-up addresses; a full stop behind one belongs to the sentence.
    docs = spark.createDataFrame([(1, f"write to a@{'x1.' * 5000}com or b@y-z.org. Bye")], "doc_id long, text string")
    text = pii_surrogates.replace_personal_data(docs, "key").first()["text"]
    assert re.fullmatch(r"write to \S+@\S+ or \S+@\S+[a-z]\. Bye", text) and "x1.x1" not in text and "y-z" not in text


def test_clashing_surrogates_are_drawn_again(spark):
    entities = spark.createDataFrame([("address", f"{a}.{b}.1.1") for a in range(1, 10) for b in range(1, 10)],
                                     "kind string, form string")
    table = pii_surrogates.surrogate_table(entities, "key").collect()
    new = {r["stand_in"] for r in table}
    assert len(new) == 81 and not new & {r["form"] for r in table}


@pytest.mark.parametrize("operator", [
    simhash.near_duplicate_groups, weighted_fingerprint.fingerprint_neighbours, secret_scan.scan, secret_scan.mask_secrets,
    line_dedup.without_repeats, language_id.drop_unidentified, simhash.drop_near_duplicates,
    lambda d: packing.pack_documents(d, packing.default_tokenizer()), lambda d: lm_scoring.score_documents(d, d),
    lambda d: pii_surrogates.replace_personal_data(d, "key")])
def test_an_empty_table_gives_an_empty_result(documents, operator):
    assert operator(documents.where("false")).collect() == []


def test_folds_follow_the_checksum_of_the_id(spark):
    from wardflow.llm.common import held_out
    found = spark.range(50).select("id", held_out("id", 7).alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 7 == 2) for r in found)
