"""Ranked search against a plain score of every document for every item, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from ledgerspark.llm import lexical_search

DOCS = "doc_id long, text string, rank int, item_id int"
ITEMS = "item_id string, text string, score int"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, top):
    counts = [(doc, Counter(_terms(text))) for doc, text, *_ in docs]
    filled, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held_by = Counter(term for _, c in counts for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * filled + 2) / (2 * held_by[term] + 1)))
    out = []
    for item in {i for i, *_ in items}:
        wanted = Counter(t for text in {text for i, text, _ in items if i == item} for t in _terms(text))
        ranked = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * filled // length
            score = sum(n * weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t, n in wanted.items() if c[t])
            if score > 0:
                ranked.append((-score, doc is None, doc))
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(ranked)[:top])]
    return sorted(out, key=str)


def _tables():
    rnd = random.Random(2)
    words = ["the", "The", "Été", "été", "ÉTÉ", "x_y", "it's", *(f"w{k}" for k in range(60))]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    docs = [(k, prose(rnd.randint(1, 80)), 0, 0) for k in range(150)]
    # Repeated texts tie; one document has no id.
    docs += [(200 + k, docs[7][1], 0, 0) for k in range(9)] + [(300, None, 0, 0), (301, " .,", 0, 0), (None, docs[7][1], 0, 0), (302, "w1 " * 30_000, 0, 0), docs[3]]
    items = [(f"i{k}", prose(rnd.randint(1, 30)), 0) for k in range(12)]
    items += [("copy", docs[7][1], 0), ("two", "w1 w2", 0), ("two", "w2 w3", 0), items[0], (None, "w5", 0), ("empty", None, 0), ("none", "unheard", 0)]
    return docs, items


def test_equals_a_plain_ranking(spark, monkeypatch):
    docs, items = _tables()
    tables = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    assert sorted(map(tuple, lexical_search.best_documents(*tables, 5).collect()), key=str) == _expected(docs, items, 5)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
    assert sorted(map(tuple, lexical_search.best_documents(*tables, 40).collect()), key=str) == _expected(docs, items, 40)


def test_empty_tables(spark):
    docs, items = _tables()
    docs, items = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    for pair in ((docs.limit(0), items), (docs, items.limit(0))):
        found = lexical_search.best_documents(*pair)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
