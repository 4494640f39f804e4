"""Checks on landed transaction files: files landed twice, late arrivals and the delay per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.dates import utc_day
from ledgerspark.operators.keys import without_key
from ledgerspark.sources.landed import parse_landed_lines


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier-landed file line for line.

    A file's content is its sequence of line texts by line number, compared
    exactly. Files are grouped by a content fingerprint (line count plus two
    independent 64-bit hashes of every (line_no, line), combined with XOR so
    the per-file aggregation is order-free and partial). Within a group the
    original is the earliest-landed file, ties by name; every later file is
    then compared with that original line by line, so a fingerprint
    collision can never report a false copy. Only the candidate files and
    their originals are read a second time.

    Returns ``file_name, original_file_name, lines``.
    """
    # Both are always given; said once here, every later use of the fingerprints is the same plan and runs once.
    lines = lines.where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("landed_at"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("content"), "line", "line_no")).alias("h2"),
    )
    firsts = per_file.groupBy("lines", "h1", "h2").agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    candidates = (
        per_file.join(firsts, ["lines", "h1", "h2"])
        .where(F.col("landed_at") > F.col("first.landed_at"))
        .select("file_name", F.col("first.file_name").alias("original_file_name"), "lines")
    )
    candidate_lines = lines.join(candidates.select("file_name", "original_file_name"), "file_name")
    original_lines = lines.join(
        candidates.select(F.col("original_file_name").alias("file_name")).distinct(), "file_name", "left_semi"
    ).select(F.col("file_name").alias("original_file_name"), "line_no", F.col("line").alias("original_line"))
    mismatched = (
        candidate_lines.join(original_lines, ["original_file_name", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("original_line")))
        .select("file_name")
        .distinct()
    )
    return without_key(candidates, mismatched, "file_name").select(
        "file_name", "original_file_name", F.col("lines").cast("bigint")
    )


def late_landed_transactions(accepted: DataFrame, days: int = 7) -> DataFrame:
    """Imported transactions that landed more than ``days`` days after their booking date.

    ``days_late`` counts calendar days from the booking date to the UTC date
    of landing.
    """
    landed_type = accepted.schema["landed_at"].dataType
    days_late = F.datediff(utc_day("landed_at", landed_type), F.col("transaction_date"))
    return (
        accepted.where(F.col("transaction_date").isNotNull())
        .withColumn("days_late", days_late.cast("int"))
        .where(F.col("days_late") > days)
        .select("file_name", "line_no", "id", "transaction_date", "landed_at", "days_late")
    )


def landing_delay_profile(lines: DataFrame) -> DataFrame:
    """Accepted lines and the spread of their delay, per UTC day of landing.

    A delay is the number of days from a line's booking date to its landing
    day, negative for later bookings. ``median_days`` and ``p90_days`` are the
    delays at ranks ``ceil(0.5 * n)`` and ``ceil(0.9 * n)`` of the day's ``n``
    delays in ascending order; both are NULL on a day without any. Days whose
    files hold no accepted line count 0.

    Lines are first counted per day and delay, so the ranking sees a day's
    distinct delays, not its lines.
    """
    parsed = parse_landed_lines(lines, keep_ignored=True)
    day = utc_day("landed_at", parsed.schema["landed_at"].dataType)
    per_delay = (
        parsed.select(day.alias("landing_day"), F.datediff(day, "transaction_date").alias("delay"), F.col("reason").isNull().alias("accepted"))
        .groupBy("landing_day", "delay")
        .agg(F.count_if("accepted").alias("accepted"))
    )
    dated = F.when(F.col("delay").isNotNull(), F.col("accepted"))
    of_day = Window.partitionBy("landing_day")
    ranked = per_delay.select(
        "*",
        F.sum(dated).over(of_day).alias("delays"),
        F.sum(dated).over(of_day.orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("up_to"),
    )
    at_rank = lambda percent: F.min(F.when(100 * F.col("up_to") >= percent * F.col("delays"), F.col("delay")))
    return ranked.groupBy("landing_day").agg(
        F.sum("accepted").alias("accepted"), at_rank(50).alias("median_days"), at_rank(90).alias("p90_days")
    )
