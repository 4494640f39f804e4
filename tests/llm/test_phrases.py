"""Phrases against a plain count of all of them, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from ledgerspark.llm import phrases

SCHEMA = "lang string, text string, words int"


def _expected(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[k : k + n] for p, a in found.items() for n in range(2, len(p)) for k in range(len(p) - n + 1) if a >= f[p[k : k + n]]}
        ranked = []
        for p in found.keys() - inner:
            score, _, left, right = min((1000 * f[p] * sizes[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, sizes[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def _texts():
    rnd = random.Random(11)
    words = ["the", "The", "of", "été", "a\x1cb", "--", *(f"w{k}" for k in range(12))]
    prose = lambda n: "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ", ", ".", "\r\n"]) for _ in range(n))
    shared = " ".join(rnd.choice(words) for _ in range(150))
    rows = [(rnd.choice(["en", "de", None]), prose(rnd.randint(1, 200)), 0) for _ in range(60)]
    rows += [("en", f"{prose(9)}{shared} {prose(9)}", 1) for _ in range(30)]
    return [*rows, ("en", None, 1), ("en", "", 1), ("xx", "once", 1), ("yy", "so so so so so so so so so so so so so so so", 1), (None, "x" * 100_000, 1)]


def test_equals_a_plain_count(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for least, top in ((8, 10_000), (20, 7)):
        assert sorted(map(tuple, phrases.collocations(docs, top, least).collect())) == _expected(rows, least, top)


def test_small_runs_and_full_bitmaps_change_nothing(spark, monkeypatch):
    rows = _texts()
    monkeypatch.setattr(phrases, "COUNTED_BYTES", 2000)
    monkeypatch.setattr(phrases, "_bitmap", lambda keys: phrases.np.full(phrases.BITMAP_BITS // 8, 255, phrases.np.uint8))
    assert sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, SCHEMA), 50, 8).collect())) == _expected(rows, 8, 50)


def test_equal_passages_share_chunks():
    rnd = random.Random(3)
    passage = " ".join(f"p{rnd.randrange(10**6)}" for _ in range(400))
    chunks = [set(phrases.parse_chunks(pa.array([f"{own} {passage} {own}"]))[1].to_pylist()) for own in ("a b c", "d e f g h")]
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2 > 8


def test_no_frequent_phrase(spark):
    docs = spark.createDataFrame([("en", "a b c", 1)], SCHEMA)
    assert phrases.collocations(docs).collect() == [] and phrases.collocations(docs.limit(0)).collect() == []
