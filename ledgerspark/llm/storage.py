"""Saving intermediate tables where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ..sources.workdir import run_dir, shared_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run inside free their shuffle files when they end."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def save(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's shared folder and free the shuffle files that made it.

    The saved copy survives lost executors, so nothing needs those files again.
    """
    shared_dir(df.sparkSession)
    with freeing_shuffles(df.sparkSession):
        # A new query, as a query keeps the setting under which it was made.
        return df.select("*").checkpoint()


def save_compressed(df: DataFrame, label: str) -> DataFrame:
    """Like ``save``, as a compressed table: slower to write, but much smaller where texts are saved."""
    path = run_dir(df.sparkSession, label)
    with freeing_shuffles(df.sparkSession):
        df.select("*").write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_grouped(df: DataFrame, key: str, parts: int, label: str) -> DataFrame:
    """Like ``save_compressed``, dealt into ``parts`` by ``key``, so that grouping the saved rows by it moves none.

    Spark keeps this layout for tables of its catalog only, so the files have a table's name while they are written.
    """
    spark, name = df.sparkSession, f"{label}_{uuid4().hex}"
    path = run_dir(spark, label)
    with freeing_shuffles(spark):
        df.repartition(parts, key).write.bucketBy(parts, key).options(compression="zstd", path=path).saveAsTable(name, format="parquet")
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # takes away the name; the files stay
    return saved
