"""Values at given ranks of a column, without sorting all of it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.sources.workdir import shared_dir


def values_at_shares(df: DataFrame, column: str, parts: int) -> list:
    """The values that cut ``column`` into ``parts`` equal parts, in ascending order.

    Of ``n`` values in ascending order, the cuts are those at the ranks
    ``ceil(k * n / parts)`` for k = 1 to ``parts - 1``; NULLs don't count, and without any
    value all cuts are None.

    Equal values are first counted, then ranges of values are dealt to tasks. Only the
    size of each range is summed up in one place; the running count within a
    range is one task's work.
    """
    shared_dir(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
    # Saved, so that both uses below see the same ranges.
    ranges = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = ranges.groupBy("range").agg(F.sum("rows").alias("size")).select("range", F.sum("size").over(so_far).alias("up_to"), "size")
    total = sizes.agg(F.max("up_to")).first()[0]
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.join(F.broadcast(sizes), "range").select("value", (F.col("up_to") - F.col("size") + F.sum("rows").over(within)).alias("rank"))
    at = [F.min(F.when(parts * F.col("rank") >= k * F.lit(total), F.col("value"))) for k in range(1, parts)]
    return list(ranked.agg(*at).first())
