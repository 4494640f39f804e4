"""Every operator against a plain version in Python, on small rows made up here."""

from __future__ import annotations

import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import byte_bpe, mixing, ngram_join, personal_data, pivot_index, quality_classifier, quality_rules, queries, repeats, sharding, suffix_tree

SCHEMA = "doc_id long, text string, source string, size long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with exact copies, near copies, a shared passage, and odd texts."""
    rnd = random.Random(5)
    words = ["the", "of", "und", "été", "ñandú", *(f"w{k}" for k in range(300))]
    prose = lambda n: [rnd.choice(words) for _ in range(n)]
    base, passage = prose(120), " ".join(prose(40))
    out: list[str | None] = [" ".join(prose(rnd.randint(1, 90))) for _ in range(40)]
    for k in range(25):
        near = list(base)
        for _ in range(k % 5):
            near[rnd.randrange(len(near))] = "changed"
        out.append(" ".join(near))
    out += [f"{' '.join(prose(30))} {passage} {' '.join(prose(30))}" for _ in range(5)]
    return [*out, None, "", " \t\n", "one", "ONE", "one two", "x" * 3000, "  \x1c a", base[0] * 2, " ".join(base).upper()]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, ["a", "b", None][k % 3], 1) for k, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_near_copies_match_all_pairs(docs, texts):
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in map(_words, texts)]
    low = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    low[a] = min(low[a], low[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_copies(docs, chunk_bytes=4000).collect()}
    assert found == {k: (len(s), low[k]) for k, s in enumerate(sets)}


def test_near_copies_meet_although_a_longer_text_heads_their_lists(spark):
    first, common = ([f"{kind}{k}" for k in range(60)] for kind in "ab")
    edited = [*first[:-1], "other"]
    texts = [first, edited, first + common, *[common + [f"{k}x{n}" for n in range(90)] for k in range(12)]]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_copies(docs, chunk_bytes=500).collect()}
    assert found == {k: 0 if k == 1 else k for k in range(len(texts))}


def test_repeats_match_every_window(docs, texts):
    seen: set[bytes] = set()
    want = {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + 50] = True
        seen |= set(windows)
        want[k] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    found = repeats.remove_repeats(docs, chunk_bytes=4000).collect()
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in found} == want


def test_repeats_stay_in_rows_without_an_id(spark):
    text = " ".join(f"w{k}" for k in range(40))
    rows = repeats.remove_repeats(spark.createDataFrame([(1, text), (None, text), (None, None)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], bytes(r["kept"]).decode()) for r in rows) == [(0, 0, ""), (0, 0, text), (1, 0, text)]


def test_scores_start_from_add_one_and_gain_on_repeated_text(docs, texts):
    rows = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2, chunk_bytes=4000).collect()}
    learned = [w for k, t in enumerate(texts) if k % 7 != 2 for w in [*_words(t), None]]
    assert {r["train_tokens"] for r in rows.values()} == {len(learned)}
    for k, text in enumerate(texts):
        want = sum(np.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1)) for w in [*_words(text), None])
        assert rows[k]["base_score"] == pytest.approx(want)
    held_out_copies = [rows[k] for k in range(40, 65) if k % 7 == 2]
    assert all(r["score"] > r["base_score"] / 2 for r in held_out_copies)


def test_scores_use_contexts_of_any_length(spark):
    texts = ["a b c d x", "e b c d y", "f g c d z", "h i j d v", "k l m n w"] * 30 + ["a b c d x", "a b c d y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 150).collect()}
    assert score[150] > score[151] + 1


def test_codec_round_trip_and_ids(spark, docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for r in docs.select("doc_id", byte_bpe.transcoder(spark, path)("text").alias("c")).collect():
        text = texts[r["doc_id"]] or ""
        assert bytes(r["c"]["body"]) == text.encode()
        assert np.frombuffer(bytes(r["c"]["ids"]), np.uint32).tolist() == reference.encode_ordinary(text)


def test_vectors_link_as_by_brute_force(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(30, 16))
    rows = [(k, (centres[k % 30] + rnd.normal(size=16) * 0.1).tolist(), k % 2) for k in range(300)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, rows[0][1], None)]
    found = {r["vec_id"]: r for r in pivot_index.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), block_rows=20).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    got = np.array([found[k]["n_links"] for k in range(300)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in (900, 901, 902, 903))


def test_vectors_of_one_large_group_link(spark):
    rnd = np.random.default_rng(4)
    unit = rnd.normal(size=(900, 64))
    unit[::3] = unit[0] + rnd.normal(size=(300, 64)) * 0.2
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = pivot_index.near_duplicates(spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(unit)], "vec_id long, embedding array<double>, label int"))
    links = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert links > 50_000
    assert 0.95 * links <= found.agg(F.sum("n_links")).first()[0] <= links


def test_mix_meets_targets(docs, texts):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix_sources(sized, F.col("doc_id")).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 3 * r["size"] for r in rows)
    targets = {r["source"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source, target in targets.items():
        assert sum(r["taken"] for r in rows if r["source"] == source) == int(target + 1e-9)


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.assign_shards(docs, F.col("doc_id"), shards=7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(sharding.permute(np.arange(1001), 1001, 3)) == list(range(1001))


def test_rules_count_repeats(spark):
    line = "alpha beta gamma delta epsilon zeta"
    rows = spark.createDataFrame([(1, f"{line}\n{line}\n\nend $"), (2, None), (3, "the " * 30)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.apply_rules(rows).collect()}
    assert (got[1]["n_words"], got[1]["n_dup_lines"], got[1]["n_repeat_words"], got[1]["n_symbols"]) == (14, 1, 12, 1)
    assert got[2]["n_words"] == 0 and got[2]["base_failed"] and got[3]["n_repeat_words"] == 30


def test_classifier_tells_junk_on_held_out_texts():
    rnd = random.Random(2)
    good = [" ".join(rnd.choice(["river", "stone", "walks", "green", "under", "house"]) + rnd.choice("abcde") for _ in range(80)) for _ in range(120)]
    bad = [" ".join(rnd.choice(["$$$", "###", "WIN", "!!!", "click"]) + str(rnd.randrange(9)) for _ in range(80)) for _ in range(120)]
    mixed = [t for pair in zip(good, bad, strict=True) for t in (pair[0], pair[1])]
    order = rnd.sample(range(240), 240)
    model = quality_classifier.fit([mixed[k] for k in order[:160]], [k % 2 == 0 for k in order[:160]])
    scores = model.score([mixed[k].encode() for k in order[160:]])
    assert np.mean((scores >= 0.5) == [k % 2 == 0 for k in order[160:]]) > 0.95
    assert 0 <= model.score([b""])[0] <= 1


def test_personal_data_and_terms_that_give_it_away(spark):
    # Names and addresses are made up for the test.
    rows = [(k, f"word{k} other{k} Veltranis kim{1}@mail.example.com more{k} text{k}") for k in range(5)]
    rows += [(10 + k, f"plain text {k} without anything") for k in range(20)] + [(50, None), (51, "call +49 30 1234567, 10.0.0.1 or 4111 1111 1111 1111")]
    marked = personal_data.mark_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id"))
    out = {r["doc_id"]: r["masked"] for r in marked.select("doc_id", personal_data.mask("text", "spans").alias("masked")).collect()}
    assert out[0] == "word0 other0 <term> <email> more0 text0"
    assert out[10] == "plain text 0 without anything" and out[50] is None
    assert out[51] == "call <phone>, <ip> or <card>"
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b@c.de x@y.z", "@@a.b", "a@b.c@d.e", "é.a@b-.c."):
        assert [(a, b) for a, k, b in personal_data.find_patterns(text) if k == 0] == [m.span() for m in address.finditer(text)]


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    rows = [(1, "4111 1111 1111 1111, 10.0.0.1 and 10.0.0.2"), (2, "x@mail.example.com y@mail.example.com +49 30 1234567"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.find_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in found] == [(0, 2, 1, 0), (2, 0, 0, 1), (0, 0, 0, 0)]


def _masked(spark, texts: list[str]) -> list[str]:
    marked = personal_data.mark_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.col("doc_id"))
    return [r["masked"] for r in marked.orderBy("doc_id").select(personal_data.mask("text", "spans").alias("masked")).collect()]


def test_rare_names_in_addresses_are_masked_and_ordinary_words_stay(spark):
    # Names and addresses are made up for the test.
    texts = ["Once seen Veltranis wrote from veltranis.7@mail.example.com today", "the river.12@mail.example.com address"]
    out = _masked(spark, texts + [f"the river {k} flows" for k in range(60)])
    assert out[:3] == ["Once seen <term> wrote from <email> today", "the <email> address", "the river 0 flows"]


def test_disclosing_terms_are_masked_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    far = " ".join(["and so on"] * 100)
    texts = [f"note{k} Quorlin{k} kim1@mail.example.com {far} Veltranis, {k}" for k in range(6)] + ["Later (Veltranis) left"]
    out = _masked(spark, texts + [f"and so on {k}" for k in range(200)])
    assert out[0] == f"note0 Quorlin0 <email> {far} <term>, 0"
    assert out[6:8] == ["Later (<term>) left", "and so on 0"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.near_copies(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert suffix_tree.score_texts(none, F.lit(False)).count() == 0
    assert mixing.mix_sources(none, F.col("doc_id")).count() == 0
    assert personal_data.mark_personal_data(none, F.col("doc_id")).count() == 0
    assert sharding.assign_shards(none, F.col("doc_id")).count() == 0


def test_suffix_tree_sends_few_bytes_for_each_pair(spark):
    rnd = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in rnd.integers(0, 300, 400)) for _ in range(100)]
    pairs = {(a, b) for text in texts for a, b in pairwise([*text.split(), "end"])}
    chunks = spark.createDataFrame([(k, t, False, 0) for k, t in enumerate(texts)], "doc_id long, text string, held_out boolean, chunk int")
    answers = suffix_tree._answer(suffix_tree._ask(chunks, None, 0, 2, 0, 0), 0)
    asked = suffix_tree._ask(chunks, answers, 1, 2, 301, 40_100)
    sent = [c for c, kind in asked.dtypes if kind == "binary"]
    assert asked.agg(F.sum(sum(F.octet_length(c) for c in sent))).first()[0] < 10 * len(pairs)


def test_suffix_tree_lists_do_not_depend_on_row_order():
    # Made-up hashes: few contexts, and words that differ in their lower bits only.
    rnd = np.random.default_rng(4)
    context = rnd.integers(0, 5, 4000, dtype=np.uint64) << np.uint64(30)
    token = (rnd.integers(0, 3, 4000, dtype=np.uint64) << np.uint64(50)) + rnd.integers(0, 40, 4000, dtype=np.uint64)
    lists = []
    for _ in range(3):
        order, first = suffix_tree._distinct(context, token, exact=False)
        pairs = list(zip(context[order[first]].tolist(), token[order[first]].tolist(), strict=True))
        assert len(pairs) == len(set(pairs)) == len(set(zip(context.tolist(), token.tolist(), strict=True)))
        lists.append(pairs)
        mixed = rnd.permutation(len(context))
        context, token = context[mixed], token[mixed]
    assert lists[0] == lists[1] == lists[2]


def _plain_scores(texts: list[str], held_out: list[bool]) -> list[float]:
    """Scores of a suffix tree grown over dictionaries of counts, by the definition of the operator."""
    rows = [[*text.lower().split(), None] for text in texts]
    levels: list[dict] = []
    log_p = [[0.0] * len(row) for row in rows]
    opened = [[True] * len(row) for row in rows]
    while True:
        n = len(levels)
        counts: dict = {}
        suffix: dict = {}
        for r, row in enumerate(rows):
            for k, word in enumerate(row):
                if k >= n and opened[r][k] and not held_out[r]:
                    followers = counts.setdefault(tuple(row[k - n : k]), {})
                    followers[word] = followers.get(word, 0) + 1
                    suffix[tuple(row[k - n : k]), word] = float(np.exp(log_p[r][k]))
        if n:
            for context, followers in list(counts.items()):
                total, gain = sum(followers.values()), 0.0
                for word, c in followers.items():
                    others, p = len(followers) - (c == 1), suffix[context, word]
                    gain += c * np.log(((c - 1) + others * p + 1e-12) / ((total - 1 + others) * p + 1e-12)) if total > 1 else -1
                if gain < max(suffix_tree.LEAST_GAIN, suffix_tree.LEAST_MEAN_GAIN * total):
                    del counts[context]
            if not counts or n > suffix_tree.LONGEST:
                return [sum(row) / np.log(10) for row in log_p]
        levels.append(counts)
        size = sum(counts.get((), {}).values())
        for r, row in enumerate(rows):
            for k, word in enumerate(row):
                followers = counts.get(tuple(row[k - n : k])) if k >= n and opened[r][k] else None
                if n == 0:
                    log_p[r][k] = np.log((followers.get(word, 0) + 1) / (size + len(followers) + 1))
                elif followers:
                    log_p[r][k] = np.log((followers.get(word, 0) + len(followers) * np.exp(log_p[r][k])) / (sum(followers.values()) + len(followers)))
        seen = {}
        for r, row in enumerate(rows):
            for k, word in enumerate(row):
                if k >= n and opened[r][k] and not held_out[r]:
                    seen[tuple(row[k - n : k]), word] = seen.get((tuple(row[k - n : k]), word), 0) + 1
        for r, row in enumerate(rows):
            often = [k >= n and opened[r][k] and seen.get((tuple(row[k - n : k]), word), 0) >= suffix_tree.LEAST_COUNT for k, word in enumerate(row)]
            opened[r] = [False, *often[:-1]]


def test_suffix_tree_scores_match_a_plain_tree(spark):
    rnd = random.Random(8)
    habits = {w: [rnd.choice("abcdefgh") for _ in range(3)] for w in "abcdefgh"}

    def walk(n):
        words = [rnd.choice("abcdefgh")]
        while len(words) < n:
            words.append(rnd.choice(habits[words[-1]]))
        return " ".join(words)

    texts = [walk(rnd.randint(1, 40)) for _ in range(120)] + ["a b c d e f g h a b c d"] * 4
    held_out = [k % 5 == 0 for k in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, held_out, strict=True)), "doc_id long, text string, h boolean")
    wanted = _plain_scores(texts, held_out)
    for size in (300, 6_000_000):
        found = {r["doc_id"]: r["score"] for r in suffix_tree.score_texts(docs, F.col("h"), size).collect()}
        assert [found[k] for k in range(len(texts))] == pytest.approx(wanted, rel=2e-3)
