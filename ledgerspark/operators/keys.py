"""Matching pre-aggregated rows against a key table.

``without_key`` keeps the rows of ``df`` whose key has no match in ``keys``;
``with_key`` keeps those that have one (``keys`` must hold each key once).

They are written as a left (or inner) join on the key rather than an anti
(or semi) join: Spark moves anti and semi joins below an aggregation whose
grouping key they test, which would join every raw row before the
aggregation had collapsed them, and a hot key would then reach one task
whole. A left or inner join stays where it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``key`` does not occur in ``keys``; NULL keys are kept."""
    marker = "__key_matched"
    right = keys.select(F.col(key).alias("__key"), F.lit(True).alias(marker)).distinct()
    joined = df.join(right, df[key] == right["__key"], "left")
    return joined.where(F.col(marker).isNull()).drop("__key", marker)


def with_key(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (each key at most once there)."""
    right = keys.select(F.col(key).alias("__key"))
    return df.join(right, df[key] == right["__key"], "inner").drop("__key")
