"""Booking dates.

Transactions carry their booking date as text. A date is valid only when the
text, after removing surrounding spaces, is a real calendar date written
exactly as ``yyyy-MM-dd``; anything else (``2021-02-30``, ``2019/07/14``,
``20200611``, empty text) is treated as missing rather than failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# Exactly four, two and two digits; the cast then rejects impossible dates.
BOOKING_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def booking_date(text: Column | str) -> Column:
    """Parse booking-date text strictly; NULL for anything that is not a real date.

    The layout is checked with a pattern and the calendar with a cast (both
    built in and cheaper than a formatter-based parse).
    """
    col = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(col.rlike(BOOKING_DATE_PATTERN), col.try_cast("date"))


def as_booking_date(col: Column, source_type: DataType) -> Column:
    """Bring a booking-date column of any supported type to DATE."""
    if isinstance(source_type, DateType):
        return col
    if isinstance(source_type, (TimestampType, TimestampNTZType)):
        return F.to_date(col)
    if isinstance(source_type, StringType):
        return booking_date(col)
    return booking_date(col.cast("string"))


def booking_year(date_col: Column | str) -> Column:
    """Calendar year of a parsed booking date, as INT."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(col).cast("int")


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Half-open date range ``[Jan 1 of year, Jan 1 of year + 1)``.

    Filtering a DATE column on a range (rather than ``year(d) = y``) keeps the
    predicate pushable into Parquet scans of typed tables.
    """
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def utc_day(ts: Column | str, source_type: DataType) -> Column:
    """UTC calendar day of a timestamp column.

    ``TIMESTAMP_NTZ`` values are wall-clock UTC already; ``TIMESTAMP`` values
    are instants, so their day is taken from the epoch offset and does not
    depend on the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(source_type, TimestampNTZType):
        return F.to_date(col)
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / micros_per_day).cast("int"))


def utc_wall_clock(instant: Column | str) -> Column:
    """A ``TIMESTAMP`` instant as ``TIMESTAMP_NTZ`` wall-clock time in UTC, whatever the session time zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
