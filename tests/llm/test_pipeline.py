"""Stages of the corpus pipeline on odd rows made up here."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_repeated_ids_lose_no_text(spark):
    words = {c: " ".join(f"{c}{k}" for k in range(30)) for c in "abcd"}
    near = words["d"].replace("d29", "other")
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d"), (None, "d")]
    table = [(k, words[c], "en", "s", 1) for k, c in rows] + [(9, near, "en", "s", 1), (4, "", None, None, 0), (5, None, None, None, None)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(table, DOCS).repartition(3), "").collect()
    texts = [r["text"] for r in kept]
    assert sorted(t for t in texts if t and t[0] != "d") == [words[c] for c in "abc"]
    assert len([t for t in texts if t and t[0] == "d"]) == 1
    assert sorted(r["doc_id"] for r in kept if not r["text"]) == [4, 5]
