"""Joining many rows to one row per key when a few keys hold most of the rows.

A shuffled join sends all rows of a key to one task. Here the largest keys
are found first; their rows stay where they are and meet a broadcast copy of
the few matching rows, and all other rows are shuffled by key. After the
``most`` largest keys are taken out, no other key can hold more than one in
``most`` of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.topk import top_k

MOST_HOT_KEYS = 200


def largest_keys(counts: DataFrame, key: str, size: str, most: int = MOST_HOT_KEYS) -> list:
    """The ``most`` keys of the largest ``size``, from a table of one row per key. NULL is never one."""
    largest = top_k(counts.where(F.col(key).isNotNull()).select(key, size), [F.col(size).desc(), F.col(key)], most)
    return [row[0] for row in largest.collect()]


def join_hot(rows: DataFrame, per_key: DataFrame, key: str, hot: list, how: str = "inner", also: Sequence[str] = ()) -> DataFrame:
    """Join ``rows`` to ``per_key`` (each key once) on ``key``; ``how`` is inner or left.

    ``hot`` lists the keys whose rows must not meet in one task. Rows with a
    NULL key match nothing. With ``also``, rows must agree in these columns too,
    and ``per_key`` may hold a key once for each of their values.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join {how!r}; joins are inner and left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    on = [key, *also]
    spread = rows.where(is_hot).join(F.broadcast(per_key.where(is_hot)), on, how)
    return spread.unionByName(rows.where(~is_hot).join(per_key.where(~is_hot), on, how))
