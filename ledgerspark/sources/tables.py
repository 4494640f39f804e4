"""Loading the ledger tables under their declared schemas.

Tables are read from a folder given as a URI (``file:``, ``hdfs:``, ``s3a:``
...), one Parquet dataset per table, and cast to the declared schemas. Casting
is a projection Catalyst folds into the scan, so column pruning and filter
pushdown on untouched columns still reach Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.functions.dates import as_booking_date
from ledgerspark.functions.money import MONEY_TYPE
from ledgerspark.sources import schemas

# The lookup is expected to stay small; above this many rows it is joined
# like any other table instead of being broadcast.
LOOKUP_BROADCAST_MAX_ROWS = 100_000

TABLE_FILE_SUFFIX = ".parquet"


def table_path(root: str, name: str, suffix: str = TABLE_FILE_SUFFIX) -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    suffix: str = TABLE_FILE_SUFFIX,
    partitions: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one stored table (a Parquet file or folder) from ``root``.

    With ``schema`` the files are read under it (no schema inference from
    file footers; a stored column of another type fails the scan). Without
    it, the schema is taken from the files.

    ``partitions`` spreads the rows over that many partitions after the scan
    (a round-robin shuffle); leave it unset for large tables, whose scan is
    already split by file and row group.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name, suffix))
    return df.repartition(partitions) if partitions else df


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def typed_transactions(raw: DataFrame) -> DataFrame:
    """The transactions feed under the declared schema.

    One row per input row, nothing dropped: ``amount`` becomes
    ``DECIMAL(18,2)`` rounded half away from zero, ``transaction_date`` a
    DATE (NULL when the text is not a real ``yyyy-MM-dd`` date after trimming
    spaces); the other columns are kept unchanged.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("account_type").cast("string").alias("account_type"),
        F.col("amount").cast(MONEY_TYPE).alias("amount"),
        F.col("country").cast("string").alias("country"),
        as_booking_date(F.col("transaction_date"), types["transaction_date"]).alias("transaction_date"),
    )


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so joins fall back to shuffled joins (and AQE may still
    broadcast it if it turns out small at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


class Ledger:
    """The three ledger tables, typed, plus the transactions as delivered.

    Built from the stored (untyped) tables; each typed table is derived on
    first use, so a job pays only for the tables it reads. Any of them can be
    replaced (persisted, broadcast) by assigning to it.
    """

    def __init__(self, accounts: DataFrame, transactions: DataFrame, countries: DataFrame):
        self._stored_accounts = accounts
        self._stored_transactions = transactions
        self._stored_countries = countries

    @property
    def spark(self) -> SparkSession:
        return self._stored_accounts.sparkSession

    @cached_property
    def accounts(self) -> DataFrame:
        return conform(self._stored_accounts, schemas.ACCOUNTS)

    @cached_property
    def transactions(self) -> DataFrame:
        return typed_transactions(self._stored_transactions)

    @cached_property
    def countries(self) -> DataFrame:
        return conform(self._stored_countries, schemas.COUNTRY_ABBREVIATION)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        """The transactions feed as delivered (stored types), in the declared column order."""
        return self._stored_transactions.select(*schemas.TRANSACTION_COLUMNS)

    @cached_property
    def country_lookup(self) -> DataFrame:
        """The country lookup, broadcast when its size is within the bound."""
        return bounded_broadcast(self.countries, LOOKUP_BROADCAST_MAX_ROWS)

    def register_views(self) -> None:
        """Expose the typed tables to SQL as accounts, transactions, country_abbreviation."""
        self.accounts.createOrReplaceTempView("accounts")
        self.transactions.createOrReplaceTempView("transactions")
        self.countries.createOrReplaceTempView("country_abbreviation")


def ledger_from_frames(accounts: DataFrame, transactions: DataFrame, countries: DataFrame) -> Ledger:
    """Build a Ledger from DataFrames holding the stored (untyped) tables."""
    return Ledger(accounts, transactions, countries)


# How the ledger tables are stored: the schemas Parquet files are read with.
STORED_SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "account_txns": schemas.RAW_TRANSACTIONS,
    "txn_redelivery": schemas.RAW_TRANSACTIONS,
    "country_abbreviation": schemas.COUNTRY_ABBREVIATION,
}


def load_ledger(
    spark: SparkSession,
    root: str,
    transactions_table: str = "account_txns",
    register_views: bool = True,
    partitions: int | None = None,
    cache: bool = False,
    broadcast_accounts_max_rows: int | None = None,
    declared: bool = True,
) -> Ledger:
    """Load accounts, transactions and the country lookup from ``root``.

    ``transactions_table`` names the stored transactions feed. The typed
    tables are registered as temporary views for SQL unless told otherwise.

    Options for running many reports over one load: ``partitions`` spreads
    each table after the scan; ``cache`` keeps the typed accounts and
    transactions (memory, spilling to executor disk) so each is read once;
    ``broadcast_accounts_max_rows`` broadcasts the accounts table to joins
    when it holds at most that many rows.

    ``declared`` reads the files under the stored schemas (``STORED_SCHEMAS``):
    no footer is read to plan the job, and a file whose types differ fails
    the scan instead of being silently reinterpreted. Set it to False for
    tables stored with other types (DECIMAL money, a DATE booking date); they
    are then read as they are and cast to the declared types.
    """

    def stored(name: str, parts: int | None) -> DataFrame:
        schema = STORED_SCHEMAS.get(name) if declared else None
        return read_table(spark, root, name, partitions=parts, schema=schema)

    ledger = ledger_from_frames(
        stored("accounts", partitions),
        stored(transactions_table, partitions),
        stored("country_abbreviation", None),
    )
    if cache:
        ledger.accounts = ledger.accounts.persist(StorageLevel.MEMORY_AND_DISK)
        ledger.transactions = ledger.transactions.persist(StorageLevel.MEMORY_AND_DISK)
    if broadcast_accounts_max_rows is not None:
        ledger.accounts = bounded_broadcast(ledger.accounts, broadcast_accounts_max_rows)
    if register_views:
        ledger.register_views()
    return ledger
