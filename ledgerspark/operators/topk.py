"""Top-k selection.

``top_k`` keeps a sort and a limit adjacent so Spark plans a
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
reach the final merge, whatever the table size.

``top_k_per_group`` ranks with ``row_number`` inside each group and keeps
ranks 1..k. Spark turns the rank filter into a ``WindowGroupLimit`` on both
sides of the shuffle, so a group holding a third of all rows still sends at
most k rows per map task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, in that order."""
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Rows ranked 1..k within each group under ``order``, with their rank.

    ``order`` must end in a unique tie-breaker for the ranking to be
    deterministic.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
