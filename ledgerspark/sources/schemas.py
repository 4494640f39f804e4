"""Declared schemas of the ledger tables.

``accounts`` -> ``country_abbreviation`` is the holder's country; the
transactions table has no key of its own and refers to ``accounts.id``.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ACCOUNTS = StructType(
    [
        StructField("id", LongType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
    ]
)

COUNTRY_ABBREVIATION = StructType(
    [
        StructField("abbreviation", StringType()),
        StructField("country_full_name", StringType()),
    ]
)

# The transactions as reports use them: money as exact cents, dates as dates.
TRANSACTIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("account_type", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("country", StringType()),
        StructField("transaction_date", DateType()),
    ]
)

# The transactions feed as delivered.
RAW_TRANSACTIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("account_type", StringType()),
        StructField("amount", DoubleType()),
        StructField("country", StringType()),
        StructField("transaction_date", StringType()),
    ]
)

# One physical line of a landed transaction file.
LANDED_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

# A transaction parsed from a landed line.
LANDED_TRANSACTIONS = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("id", LongType()),
        StructField("account_type", StringType()),
        StructField("amount", DecimalType(18, 2)),
        StructField("country", StringType()),
        StructField("transaction_date", DateType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

TRANSACTION_COLUMNS = ["id", "account_type", "amount", "country", "transaction_date"]
