"""Results that readers see whole or not at all.

A run writes its tables to a new folder under a store and publishes the folder
as its last step, by adding one row to the store's log. Readers follow the
log's newest row. A run that stops before leaves the earlier result in place,
and its own folder is never read. Old folders are left to the storage's
retention rules. One run at a time may publish to a store.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_LOG = StructType([StructField("number", LongType()), StructField("folder", StringType())])


def _log_path(store: str) -> str:
    return f"{store.rstrip('/')}/published"


def _newest(spark: SparkSession, store: str):
    try:
        return spark.read.schema(_LOG).parquet(_log_path(store)).orderBy(F.desc("number"), F.desc("folder")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_folder() -> str:
    """The name, within a store, of a folder that no other run uses."""
    return f"run-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, store: str, folder: str) -> None:
    """Make ``folder``, a name within ``store``, the one that readers see from now on."""
    newest = _newest(spark, store)
    row = (newest["number"] + 1 if newest else 0, folder)
    spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").parquet(_log_path(store))


def published(spark: SparkSession, store: str) -> str | None:
    """Path of the newest published folder, or None if nothing was published yet."""
    newest = _newest(spark, store)
    return f"{store.rstrip('/')}/{newest['folder']}" if newest else None
