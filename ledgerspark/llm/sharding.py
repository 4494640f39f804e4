"""Reproducible shuffle and shard layout from a permutation of row numbers.

Every row gets a global row number (rows are hashed into buckets, numbered
inside each bucket and offset by the rows of the buckets before it), and a
keyed Feistel network permutes ``0 .. rows-1``. Shard and slot are then
arithmetic on the permuted number, so any reader can compute where a row went
without looking at the data.

The network works on pairs ``(number // side, number % side)`` with ``side``
the ceiling of the square root of the row count. That square holds slightly
more numbers than there are rows; a number that leaves the range is permuted
again until it falls inside (cycle walking), which keeps the mapping one to one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import make_room

BUCKETS = 4096
ROUNDS = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """One-to-one shuffle of ``0 .. rows-1``, applied to ``numbers`` from that range."""
    out = np.asarray(numbers, dtype=np.uint64).copy()
    side = np.uint64(max(1, int(np.ceil(np.sqrt(rows)))))
    while int(side) * int(side) < rows:
        side += np.uint64(1)
    keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003 % 2**63))
    left_to_do = np.arange(len(out))
    while len(left_to_do):
        high, low = np.divmod(out[left_to_do], side)
        for k, key in enumerate(keys):
            if k % 2:
                high = (high + _mix(low ^ key) % side) % side
            else:
                low = (low + _mix(high ^ key) % side) % side
        out[left_to_do] = high * side + low
        left_to_do = left_to_do[out[left_to_do] >= np.uint64(rows)]
    return out.astype(np.int64)


def number_rows(df: DataFrame, *keys: Column, buckets: int = BUCKETS, number: str = "row_number", count: str = "row_count") -> DataFrame:
    """Add each row's ``number`` (0-based, gapless) and the ``count`` of all rows, replacing columns of these names.

    The numbering depends only on the values of ``keys``. Rows equal in all of
    them are interchangeable and get neighbouring numbers in any order.
    """
    df = make_room(df, number, count).withColumn("__bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    # One row per bucket, so this window sees at most `buckets` rows.
    sizes = df.groupBy("__bucket").count()
    up_to = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(
        F.col("__bucket"),
        (F.sum("count").over(up_to) - F.col("count")).alias("__offset"),
        F.sum("count").over(Window.partitionBy(F.lit(0))).alias(count),
    )
    inside = F.row_number().over(Window.partitionBy("__bucket").orderBy(*keys)).cast("long") - 1
    return (
        df.withColumn("__inside", inside)
        .join(F.broadcast(offsets), "__bucket")
        .withColumn(number, F.col("__offset") + F.col("__inside"))
        .drop("__bucket", "__inside", "__offset")
    )


def assign_shards(df: DataFrame, *keys: Column, shards: int = 16, seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0-based within the shard) to every row.

    Shard row counts differ by one at most and slots have no gaps. The layout
    is the same on every run over the same rows, whatever their order or
    partitioning. Rows with NULL keys and repeated rows are placed like any
    other; an empty table gives an empty result. ``keys`` should identify a row.
    Both columns replace any of their names; names that start with two underscores are left out.
    """

    @F.pandas_udf("long")
    def shuffled(number: pd.Series, rows: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), int(rows.iloc[0]) if len(rows) else 1, seed))

    return (
        number_rows(df, *keys, number="__number", count="__count")
        .withColumn("__place", shuffled("__number", "__count"))
        .withColumn("shard", F.pmod(F.col("__place"), F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
        .drop("__place", "__number", "__count")
    )
