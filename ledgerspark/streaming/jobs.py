"""Structured Streaming jobs over landed transaction lines.

Every job keeps its progress and state in a checkpoint folder and writes its
output so that replaying a micro-batch after a failure cannot duplicate it:

* appends (accepted rows, quarantine, alerts) go through ``foreachBatch``
  into a partition per micro-batch, written with dynamic partition
  overwrite, so a replayed batch replaces exactly its own output; or through
  the Parquet file sink, whose commit log is exactly-once;
* running aggregates with few keys (per account type, per landing day) are
  published whole after each batch (complete mode), each time as a new version;
* running aggregates keyed by account (balances) emit only the rows a batch
  changed (update mode) into a per-batch log; readers take the newest row
  per key, so a batch costs what it touched, not the size of the table.

``start_*`` functions return the running ``StreamingQuery``; ``read_*``
functions read the published result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.sources.landed import IGNORED, accepted_transactions, parse_landed_lines, rejected_lines

BATCH_COLUMN = "batch_id"
SECONDS_PER_DAY = 86_400
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Every task of a stateful stream reports on all partitions of the state, so reports grow with the square of their number.
MOST_STATE_PARTITIONS = 200

_TOTAL = DecimalType(28, 2)
BALANCES = StructType([StructField("id", LongType()), StructField("latest_date", DateType()), StructField("balance", _TOTAL)])
TYPE_COUNTS = StructType([StructField("account_type", StringType()), StructField("cnt", LongType())])
DAILY_TOTALS = StructType(
    [
        StructField("landing_day", DateType()),
        StructField("accepted", LongType()),
        StructField("rejected", LongType()),
        StructField("total_amount", DecimalType(20, 2)),
    ]
)
BOOKING_DAYS = StructType([StructField("booking_day", DateType()), StructField("transactions", LongType()), StructField("total_amount", _TOTAL)])
ALERTS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("account_id", LongType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("transaction_date", DateType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)


@contextmanager
def _bounded_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started inside spread their state over ``MOST_STATE_PARTITIONS`` partitions at most."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), MOST_STATE_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _start(spark: SparkSession, stream_writer, checkpoint: str, available_now: bool, processing_time: str | None, name: str | None) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with _bounded_state(spark):
        return writer.start()


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replayed batch."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows with their batch; a declared schema lets a log without any row read as an empty table."""
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows appended by a ``foreachBatch`` job, without the batch column.

    ``schema`` is ``LANDED_TRANSACTIONS``, ``QUARANTINE`` or ``ALERTS``.
    """
    return _read_log(spark, path, schema).drop(BATCH_COLUMN)


# --- Ingestion -------------------------------------------------------------------


def start_csv_ingest(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Continuously parse landed lines into a typed transactions table and a quarantine.

    Each micro-batch is parsed once; accepted rows and rejected lines are
    appended to their Parquet tables in a partition per batch.
    """
    parsed = parse_landed_lines(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch_partition(accepted_transactions(batch), table_path, batch_id)
            _write_batch_partition(rejected_lines(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    return _start(lines.sparkSession, parsed.writeStream.foreachBatch(write), checkpoint, available_now, processing_time, name)


def accepted_stream(lines: DataFrame) -> DataFrame:
    """The accepted transactions of a stream of landed lines."""
    return accepted_transactions(parse_landed_lines(lines))


# --- Running balances (update mode, per-batch log) ----------------------------


def start_account_balances(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
    snapshots: str | None = None,
) -> StreamingQuery:
    """Maintain each id's balance and latest booking date as files land.

    The state holds one exact decimal sum and one date per id; each batch
    appends the ids it changed to a log at ``path``. With ``snapshots``, each
    batch also publishes the complete table there, made from the one before it
    and the batch's changes.
    """
    totals = accepted_stream(lines).groupBy("id").agg(
        F.max("transaction_date").alias("latest_date"),
        F.sum("amount").alias("balance"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, path, batch_id)
        if snapshots:
            # Not the batch's own session: that one plans without adaptive execution, so with a file for each part of the state.
            compact_account_balances(lines.sparkSession, path, snapshots)

    return _start(
        lines.sparkSession,
        totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, processing_time, name
    )


SNAPSHOT_BATCH_COLUMN = "through_batch"


def _newest_balances(log: DataFrame) -> DataFrame:
    """The newest row per id of a balance log (columns id, latest_date, balance, batch_id)."""
    # Columns apart, as a struct would have Spark sort the rows instead of hashing them.
    newest = [F.max_by(name, BATCH_COLUMN).alias(name) for name in ("latest_date", "balance")]
    return log.groupBy("id").agg(*newest, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def _latest_snapshot(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot under ``snapshots`` and the last batch it covers (-1 if none)."""
    if snapshots is None:
        return None, -1
    try:
        stored = spark.read.parquet(snapshots)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None, -1
        raise
    last = stored.agg(F.max(SNAPSHOT_BATCH_COLUMN)).first()[0]
    if last is None:
        return None, -1
    snapshot = stored.where(F.col(SNAPSHOT_BATCH_COLUMN) == last).drop(SNAPSHOT_BATCH_COLUMN)
    return snapshot, int(last)


def _log_since_snapshot(spark: SparkSession, path: str, snapshots: str | None) -> tuple[DataFrame | None, DataFrame, int]:
    """The newest snapshot, the log batches written after it, and the last batch it covers."""
    snapshot, through = _latest_snapshot(spark, snapshots)
    # Partition pruning: only the log batches after the snapshot are read.
    return snapshot, _read_log(spark, path, BALANCES).where(F.col(BATCH_COLUMN) > through), through


def _current_balances(snapshot: DataFrame | None, log: DataFrame) -> DataFrame:
    return _newest_balances(log if snapshot is None else snapshot.unionByName(log))


def read_account_balances(spark: SparkSession, path: str, snapshots: str | None = None) -> DataFrame:
    """The current balance table: the newest logged row per id.

    With ``snapshots`` (the folder ``compact_account_balances`` writes to),
    the newest snapshot is read with only the log batches written after it,
    so reading costs the table's size plus the recent changes, not the whole
    log.
    """
    snapshot, log, _ = _log_since_snapshot(spark, path, snapshots)
    return _current_balances(snapshot, log).select("id", "latest_date", F.col("balance").cast("double").alias("balance"))


def compact_account_balances(spark: SparkSession, path: str, snapshots: str) -> int:
    """Write the current balance table as a snapshot covering every logged batch.

    The snapshot goes to a new partition of ``snapshots`` named for the last
    batch it covers, so a reader never sees a half-written snapshot: until
    the write commits, readers keep using the previous one. Log batches up to
    that number are no longer read and can be expired by the storage's
    retention rules. Returns the last covered batch (-1 when the log is
    empty). Safe to run while the stream writes: batches committed later are
    picked up by the next compaction and by readers.
    """
    snapshot, log, through = _log_since_snapshot(spark, path, snapshots)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return through
    (
        _current_balances(snapshot, log.where(F.col(BATCH_COLUMN) <= last))
        .withColumn(SNAPSHOT_BATCH_COLUMN, F.lit(int(last)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_BATCH_COLUMN)
        .parquet(snapshots)
    )
    return int(last)


# --- Small running aggregates (complete mode) ----------------------------------


def _publish_whole(path: str):
    """Write the whole table as a version of its own, so readers always find a complete one."""
    return lambda batch, batch_id: _write_batch_partition(batch, path, batch_id)


def start_account_type_counts(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Maintain distinct accounts per account type as files land.

    Each (type, id) pair is kept once in the deduplication state, however
    often it arrives; the per-type counts are republished after each batch.
    """
    pairs = accepted_stream(lines).select("account_type", "id").dropDuplicates(["account_type", "id"])
    counts = pairs.groupBy("account_type").agg(F.count("id").alias("cnt"))
    return _start(
        lines.sparkSession,
        counts.writeStream.outputMode("complete").foreachBatch(_publish_whole(path)),
        checkpoint,
        available_now,
        processing_time,
        name,
    )


def start_daily_landed_totals(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Maintain per UTC landing day the accepted and rejected lines and the accepted money.

    Lines are grouped into one-day windows of landing time; header and
    empty lines count in neither column, but give their day a row.
    """
    parsed = parse_landed_lines(lines, keep_ignored=True)
    accepted = F.col("reason").isNull()
    daily = parsed.groupBy(F.window("landed_at", "1 day").alias("day")).agg(
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("reason") != IGNORED).alias("rejected"),
        F.sum(F.when(accepted, F.col("amount"))).alias("total"),
    )
    published = daily.select(
        F.to_date(F.col("day.start")).alias("landing_day"),
        "accepted",
        "rejected",
        F.coalesce(F.col("total"), F.lit(0).cast(MONEY_TYPE)).cast("decimal(20,2)").alias("total_amount"),
    )
    return _start(
        lines.sparkSession,
        published.writeStream.outputMode("complete").foreachBatch(_publish_whole(path)),
        checkpoint,
        available_now,
        processing_time,
        name,
    )


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest version of a published table; ``schema`` is ``TYPE_COUNTS`` or ``DAILY_TOTALS``."""
    versions = _read_log(spark, path, schema)
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


# --- Alerts (join with the accounts table, per-batch partitions) ----------------


def invalid_transaction_alerts(accepted: DataFrame, accounts: DataFrame, account_type: str = "Professional", min_age: int = 26) -> DataFrame:
    """Alert rows: accepted ``account_type`` transactions of holders under ``min_age``."""
    tx = accepted.where(F.col("account_type") == F.lit(account_type)).alias("t")
    young = accounts.where(F.col("age") < min_age).select(
        F.col("id").alias("account_id"), "age", F.col("country").alias("holder_country")
    )
    return tx.join(young, F.col("t.id") == F.col("account_id")).select(
        "file_name",
        "line_no",
        "account_id",
        "age",
        F.col("holder_country").alias("country"),
        "amount",
        "transaction_date",
        "landed_at",
    )


def start_invalid_transaction_alerts(
    lines: DataFrame,
    accounts: DataFrame,
    path: str,
    checkpoint: str,
    account_type: str = "Professional",
    min_age: int = 26,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append an alert for every landed ``account_type`` transaction of a holder under ``min_age``.

    Each micro-batch's accepted rows are persisted once and joined with the
    accounts table (no streaming state); alerts go to a partition per batch,
    so a replayed batch replaces its own alerts.
    """
    accepted = accepted_stream(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch_partition(invalid_transaction_alerts(batch, accounts, account_type, min_age), path, batch_id)
        finally:
            batch.unpersist()

    return _start(lines.sparkSession, accepted.writeStream.foreachBatch(write), checkpoint, available_now, processing_time, name)


# --- Booking-day totals with a watermark -----------------------------------------


def start_booking_day_totals(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = "7 days",
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Maintain per booking day the transactions and money of landed lines.

    Event time is the booking date. Rows booked more than ``delay`` before
    the latest booking date seen so far (the watermark) are discarded, and
    a day's state is dropped once the watermark passes it, so state stays
    bounded. Each batch logs the days it changed; readers take the newest
    row per day.
    """
    booked = accepted_stream(lines).where(F.col("transaction_date").isNotNull())
    # Midnight UTC of the booking date, as an instant: independent of the session time zone.
    booked = booked.withColumn("booked_at", F.timestamp_seconds(F.unix_date("transaction_date").cast("long") * SECONDS_PER_DAY))
    totals = (
        booked.withWatermark("booked_at", delay)
        .groupBy(F.window("booked_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("day.start")) / SECONDS_PER_DAY).cast("int")).alias("booking_day"),
            "transactions",
            "total_amount",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, path, batch_id)

    return _start(
        lines.sparkSession,
        totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now, processing_time, name
    )


def read_booking_day_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current per-day totals: the newest logged row per booking day."""
    log = _read_log(spark, path, BOOKING_DAYS)
    newest = log.groupBy("booking_day").agg(
        F.max_by(F.struct("transactions", "total_amount"), BATCH_COLUMN).alias("row")
    )
    return newest.select(
        "booking_day",
        F.col("row.transactions").alias("transactions"),
        F.col("row.total_amount").cast("double").alias("total_amount"),
    )
