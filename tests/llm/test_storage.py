"""Saved tables and how they are read again."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.llm import suffix_tree
from ledgerspark.llm.storage import save_grouped


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_saved_by_group_are_grouped_without_a_shuffle(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "b"), (None, None), (7, "")]
    saved = save_grouped(spark.createDataFrame(rows, "key int, text string"), "key", 3, "groups")
    counts = saved.groupBy("key").agg(F.count(F.lit(1)), F.count("text"))
    assert "Exchange" not in plan(counts)
    assert sorted(map(tuple, saved.collect()), key=str) == sorted(rows, key=str)
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 2), (2, 1, 0), (None, 2, 1), (7, 1, 1)}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("groups")]


def test_scoring_shuffles_texts_once(spark):
    rows = [(k // 2, None if k % 9 == 0 else "" if k % 9 == 1 else f"one two three {k % 5}") for k in range(60)] + [(None, "one two")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = suffix_tree.score_texts(docs, F.col("doc_id") % 7 == 2, chunk_bytes=200)
    assert plan(scored).count("Exchange") == 1  # the answers; texts stay where they are
    found = scored.groupBy("doc_id").count().collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["count"]) for r in found) == [(False, k, 2) for k in range(30)] + [(True, 0, 2)]
