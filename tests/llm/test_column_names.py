"""Operators that add columns, on tables that already have columns of such names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import mixing, personal_data, quality_rules, sharding

TAKEN = ("source_size", "target", "taken", "row_number", "row_count", "shard", "slot", "spans", "n_words", "kept", "__row", "__start")


@pytest.fixture(scope="module")
def rows(spark):
    rows = spark.createDataFrame([(1, "a b c", "s", 3), (2, "write to ann@example.org", "s", 3), (3, None, None, 0)], "doc_id long, text string, source string, size long")
    return rows.withColumns({name: F.lit("given") for name in TAKEN})


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (lambda df: mixing.mix_sources(df, F.col("doc_id")), {"source_size", "target", "taken"}),
        (lambda df: sharding.assign_shards(df, F.col("doc_id")), {"shard", "slot"}),
        (lambda df: personal_data.mark_personal_data(df, F.col("doc_id")), {"spans"}),
        (quality_rules.apply_rules, {"n_words", "kept"}),
    ],
)
def test_added_columns_replace_their_names_and_others_stay(rows, operator, added):
    found = operator(rows)
    plain = operator(rows.drop(*TAKEN))
    assert sorted(found.select(*plain.columns).collect(), key=str) == sorted(plain.collect(), key=str)
    for name in set(TAKEN) - added:
        if name.startswith("__"):
            assert name not in found.columns
        else:
            assert [r[0] for r in found.select(name).collect()] == ["given"] * 3
