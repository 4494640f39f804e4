"""Near-duplicate vectors through an index of nearest reference points.

Reference points (pivots) are a small random sample of the vectors, kept apart
from each other: a large group of similar vectors would otherwise supply many
pivots, and its members differ in which of those are nearest. Each vector is
described by its nearest pivots in order. Similar vectors have most of them in
common, so inverted lists from pivot to vectors bring candidates together;
those that share enough pivots are verified by their exact cosine.

A list is compared in blocks of bounded size, each pair of blocks in a task of
its own. A pair of vectors that meets in several lists counts in the first
pivot's list only. Tasks return each vector's number of links and one link to
the smallest vector it is connected with there, never all pairs, so a group of
thousands of copies stays linear in the output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from .components import connected_components
from .storage import save

PIVOTS = 128
NEAREST = 10
SHARED = 3
BLOCK_ROWS = 1500
APART = 0.8
SAMPLE = 4


def usable(vector: str):
    """True for vectors without NULL, NaN or infinite components that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _describe(pivots: np.ndarray, nearest: int):
    @F.pandas_udf(ArrayType(IntegerType()))
    def describe(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list(np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int32)), dtype=object)

    return describe


def _far_from(pivots: np.ndarray):
    @F.pandas_udf(BooleanType())
    def far(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=bool)
        return pd.Series((_unit(vectors) @ pivots.T).max(1) < APART)

    return far


def _choose_pivots(good: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` sampled unit vectors, no two with a cosine of ``APART`` or more.

    Samples are drawn from the vectors that no pivot is close to yet, so fewer
    are returned only if every vector is close to one.
    """
    chosen: list[np.ndarray] = []
    while len(chosen) < count:
        left = good.where(_far_from(np.array(chosen))("embedding")) if chosen else good
        sample = left.orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id").limit(SAMPLE * count).select("embedding").collect()
        if not sample:
            break
        before = len(chosen)
        for point in _unit([r["embedding"] for r in sample]):
            # The first of a sample always counts, so that every pass adds one.
            if len(chosen) < count and (len(chosen) == before or (np.array(chosen) @ point).max() < APART):
                chosen.append(point)
        if len(sample) < SAMPLE * count:
            break
    return np.array(chosen)


def _smallest_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the smallest id connected with it."""
    low = ids.copy()
    while True:
        seen = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(1))
        if (seen == low).all():
            return low
        low = seen


def _verify(pivot_count: int, shared: int, threshold: float):
    def compare(block: pa.Table) -> pa.Table:
        pivot, first, second = (block[c][0].as_py() for c in ("pivot", "low", "high"))
        ids = block["vec_id"].to_numpy()
        side = block["block"].to_numpy()
        vectors = _unit(block["embedding"].to_pylist())
        near = np.zeros((len(ids), pivot_count), np.float32)
        np.put_along_axis(near, np.array(block["near"].to_pylist()), 1, axis=1)
        left, right = np.flatnonzero(side == first), np.flatnonzero(side == second)
        common = near[left] @ near[right].T >= shared
        # The pair belongs to this list if the two share no pivot of a smaller number.
        common &= near[left][:, :pivot] @ near[right][:, :pivot].T == 0
        common &= vectors[left] @ vectors[right].T >= threshold
        if first == second:
            np.fill_diagonal(common, False)
        linked = np.zeros(len(ids), np.int64)
        linked[left] += common.sum(1)
        if first != second:
            linked[right] += common.sum(0)
        some = np.flatnonzero(linked)
        matrix = np.zeros((len(ids), len(ids)), bool)
        matrix[np.ix_(left, right)] = common
        matrix = matrix[np.ix_(some, some)]
        low = _smallest_connected(matrix | matrix.T, ids[some]) if len(some) else ids[some]
        return pa.table({"vec_id": ids[some], "n_links": linked[some], "low": low})

    return compare


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, pivots: int = PIVOTS, nearest: int = NEAREST, shared: int = SHARED, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) of equal labels whose cosine reaches ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (smallest ``vec_id``
    reachable) and ``kept`` (true for that one) for every row. No link below
    the threshold is reported; a few near it may be missed, as the index only
    compares vectors that have ``shared`` of their ``nearest`` pivots in
    common. NULL labels, and vectors that are NULL, zero or hold NULL or
    non-finite components, link with nothing.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    good = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("embedding"))
    points = _choose_pivots(good, pivots)
    if not len(points):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    nearest = min(nearest, len(points))
    listed = good.withColumn("near", _describe(points, nearest)("embedding")).withColumn("pivot", F.explode("near"))
    # Lists are cut into as many blocks as their length asks for; every pair of blocks meets once.
    lengths = listed.groupBy("label", "pivot").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = listed.join(lengths, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "embedding", "near"
    )
    links = save(
        met.groupBy("label", "pivot", "low", "high").applyInArrow(
            _verify(len(points), min(shared, nearest), threshold), "vec_id long, n_links long, low long"
        )
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
