"""Token counts against the tokenizer library and ranked search against brute force, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest
import tokenizers

from wardflow.llm import lexical_search, packing, token_counts

SCHEMA = "doc_id long, text string, n_tokens long, score long, rank int, item_id string"
WORDS = "The sea OF an old town lies under grey stone and slow rain while boats return with little fish né 日本 x1 42".split()


def _rows(texts):
    return [(i, text, 0, 0, 0, "") for i, text in texts]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    odd = [*"ab's t'12é日 \n\t!?-\x00\x1c\x85　😀", "'re", "'ll", " '", "  ", "<|endoftext|>", "<|endoftext", "town"]
    out = [" ".join(draw.choices(WORDS, k=draw.choice([1, 5, 40, 300]))) for _ in range(120)]
    out += ["".join(draw.choices(odd, k=draw.choice([0, 1, 9, 200]))) for _ in range(300)]
    out += [None, "", "<|endoftext|>" * 3, "ab" * 20_000, "é" * 30_000, " ".join(draw.choices(WORDS, k=30_000)), out[0], out[0]]
    return [*enumerate(out), (5, out[5]), (None, out[3])]


def test_token_counts_equal_the_library(spark, texts):
    path = packing.default_tokenizer()
    library = tokenizers.Tokenizer.from_file(path)
    found = token_counts.count_tokens(spark.createDataFrame(_rows(texts), SCHEMA), path).collect()
    expected = Counter((i, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
                       for i, text in texts)
    assert Counter(tuple(row) for row in found) == expected


def test_a_full_memory_of_counts_changes_nothing(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    path = packing.default_tokenizer()
    library = tokenizers.Tokenizer.from_file(path)
    text = " ".join(WORDS * 3)
    assert token_counts.TokenCounter(path).counts([text]) == [len(library.encode(text).ids)]


def _brute_force(documents, items, best):
    """Score every document for every item by the formula, without an index."""
    cut = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(cut.findall("".join(c.lower() if c.isascii() else c for c in text or "")))

    counted = [(i, terms(text)) for i, text in documents]
    filled, total = sum(1 for _, t in counted if t), sum(sum(t.values()) for _, t in counted)
    holding = Counter(term for _, t in counted for term in t)
    out = []
    for item in {i for i, _ in items}:
        wanted, scored = sum((terms(text) for i, text in items if i == item), Counter()), []
        for doc_id, t in counted:
            m = 25 + 75 * sum(t.values()) * filled // max(total, 1)
            score = sum(n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * t[term] // (1000 * t[term] + 8 * m)) for term, n in wanted.items() if t[term])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if lost else doc_id, -score)
                for rank, (score, lost, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("entries,cells", [(1_000_000, 4_000_000), (25, 40)])
def test_best_documents_equal_brute_force(spark, texts, monkeypatch, entries, cells):
    monkeypatch.setattr(lexical_search, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", cells)
    draw = random.Random(4)
    items = [(i, " ".join(draw.choices(WORDS, k=8))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "nowhere"), (3, "sea SEA sea"), (None, "old town"), (24, "né 日本")]
    documents = spark.createDataFrame(_rows(texts), SCHEMA).repartition(5)
    table = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    found = lexical_search.best_documents(documents, table)
    assert sorted((tuple(row) for row in found.collect()), key=repr) == _brute_force(texts, items, 10)


def test_empty_tables_give_empty_results(spark, texts):
    documents, none = spark.createDataFrame(_rows(texts), SCHEMA), spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "old town")], "item_id long, text string")
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(documents, items.where("item_id > 1")).count() == 0
    assert token_counts.count_tokens(none, packing.default_tokenizer()).count() == 0
