"""Mixing sources to target weights.

Each row gets a random but reproducible key from a hash. Within its source,
rows are ordered by that key and a running total of sizes says where a row
lies; the source's budget cuts that line at an exact word. A budget above the
source's size starts the line again (a further epoch).

The running total is computed in two levels so that a source of any size is
spread over the cluster: the key's range is divided into slices, slice totals
are summed first, and rows are then summed inside their slice only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import make_room

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources take ``weights`` in turn, in code point order, NULL last. The sum
    of all sizes is shared out by weight. A source never gets more than
    ``max_epochs`` times its size; what it can't take is shared among the
    others by weight. That is the level at which filling every source to
    ``level * weight``, or to its limit if lower, uses up the whole sum: sorted
    by limit per weight, the sources before some point are full and the rest
    share what remains.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    full = F.col("source_size") * max_epochs
    ranked = totals.withColumn("__weight", weight).withColumn("__full", full.cast("double"))
    by_limit = Window.orderBy(F.col("__full") / F.col("__weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("__full").over(before), F.lit(0.0))) / F.sum("__weight").over(onwards)
    shared = ranked.withColumn("__level", level).withColumn(
        "__level", F.max(F.when(F.col("__level") * F.col("__weight") <= F.col("__full"), F.col("__level"))).over(everything)
    )
    target = F.least(F.col("__full"), F.coalesce(F.col("__level") * F.col("__weight"), F.col("__full")))
    return shared.withColumn("target", target).drop("__weight", "__full", "__level")


def mix_sources(
    df: DataFrame,
    *keys: Column,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = MAX_EPOCHS,
    whole_rows: bool = False,
    seed: int = 11,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with ``source`` and ``size``.

    ``taken`` is how much of the row's size the mix uses, repeats counted: a row
    lying inside the budget of two epochs gives twice its size. The row at the
    cut gives the part that fills the budget exactly; with ``whole_rows`` it is
    taken whole if at least half of it fits, else not.

    ``keys`` decide the random order and should identify a row; rows equal in
    all of them follow each other. Rows of size 0 give 0. A NULL source is a
    source of its own. An empty table gives an empty result. The three columns
    replace any of their names; names that start with two underscores are left out.
    """
    df = make_room(df, "source_size", "target", "taken")
    random_key = F.xxhash64(F.lit(seed), *keys)
    df = (
        df.withColumn("__source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("__key", random_key)
        .withColumn("__slice", F.shiftright(F.col("__key"), 64 - (SLICES.bit_length() - 1)))
    )
    slices = df.groupBy("__source", "__slice").agg(F.sum("size").alias("__in_slice"), F.first("source").alias("source"))
    by_source = slices.groupBy("__source").agg(F.sum("__in_slice").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(by_source, weights, max_epochs).drop("source")
    earlier = Window.partitionBy("__source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("__start", F.coalesce(F.sum("__in_slice").over(earlier), F.lit(0)))
        .join(targets, "__source")
        .select("__source", "__slice", "__start", "source_size", "target")
    )
    in_slice = Window.partitionBy("__source", "__slice").orderBy("__key", *keys).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.floor(F.col("target")).cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    fits = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), rest - F.col("__before")))
    if whole_rows:
        fits = F.when(fits * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return (
        df.withColumn("__before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .join(starts, ["__source", "__slice"])
        .withColumn("__before", F.col("__start") + F.col("__before"))
        .withColumn("taken", epochs * F.col("size") + fits)
        .drop("__source", "__key", "__slice", "__before", "__start")
    )


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``taken`` holds its size; rows not taken go."""
    copies = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    return mixed.where(F.col("taken") > 0).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).drop("__copy")
