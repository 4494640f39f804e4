"""The nightly run: from landed transaction files to published reports, all or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.hot_keys import join_hot, largest_keys
from ledgerspark.plans.export import report_export, report_folder
from ledgerspark.plans.landing import relanded_files
from ledgerspark.sources.landed import IGNORED, parse_landed_lines
from ledgerspark.sources.published import new_folder, publish, published
from ledgerspark.sources.schemas import LANDED_LINES, QUARANTINE, TRANSACTIONS
from ledgerspark.sources.tables import Ledger, ledger_from_frames

OVERVIEW = (4, "4.3_account_overview")


class LinesUnaccountedError(RuntimeError):
    """Raised when the lines of a run's tables do not add up to the landed lines."""


def sort_lines(lines: DataFrame, folder: str) -> None:
    """Write every landed line to one of four tables under ``<folder>/lines``, and the files left out.

    The tables are the subfolders ``table=ledger`` (accepted transactions),
    ``table=quarantine`` (rejected lines with their reason), ``table=ignored`` (headers
    and empty lines) and ``table=skipped`` (all lines of files that repeat an earlier
    one). ``<folder>/skipped_files`` names those files and the file each repeats.
    """
    relanded_files(lines).write.parquet(f"{folder}/skipped_files")
    skipped = lines.sparkSession.read.parquet(f"{folder}/skipped_files").select("file_name", F.lit(True).alias("_skipped"))
    largest = largest_keys(lines.groupBy("file_name").agg(F.count("*").alias("rows")), "file_name", "rows")
    parsed = join_hot(parse_landed_lines(lines, keep_ignored=True), skipped, "file_name", largest, "left")
    table = (
        F.when(F.col("_skipped"), "skipped").when(F.col("reason") == IGNORED, "ignored").when(F.col("reason").isNotNull(), "quarantine").otherwise("ledger")
    )
    parsed.withColumn("table", table).drop("_skipped").write.partitionBy("table").parquet(f"{folder}/lines")


def _table(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    fields = {f.name: f for schema in (LANDED_LINES, TRANSACTIONS, QUARANTINE) for f in schema.fields}
    stored = ", ".join(f"`{c}` {fields[c].dataType.simpleString()}" for c in columns)
    return spark.read.schema(f"{stored}, `table` string").parquet(f"{folder}/lines").where(F.col("table") == name).select(*columns)


def ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions of a run's ledger."""
    return _table(spark, folder, "ledger", TRANSACTIONS.names)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines of a run, as landed, with the reason."""
    return _table(spark, folder, "quarantine", QUARANTINE.names)


def check_lines(lines: DataFrame, folder: str) -> None:
    """Fail unless the four tables under ``folder`` hold as many lines as have landed."""
    stored = lines.sparkSession.read.schema("`table` string").parquet(f"{folder}/lines").groupBy("table").count().collect()
    landed, found = lines.count(), {row["table"]: row["count"] for row in stored}
    if sum(found.values()) != landed:
        raise LinesUnaccountedError(f"{landed} lines have landed, but the run's tables hold {found}")


def nightly_report_run(lines: DataFrame, accounts: DataFrame, countries: DataFrame, store: str) -> str:
    """Build the ledger from all landed lines, publish the numbered reports in ``store`` and return their folder.

    Files landed again are left out, so landing a file twice changes no report. The reports
    appear together and only if every line is accounted for; if
    the run fails or stops, readers keep the earlier reports (see ``sources.published``).
    """
    spark, name = lines.sparkSession, new_folder()
    folder = f"{store.rstrip('/')}/{name}"
    sort_lines(lines, folder)
    check_lines(lines, folder)
    ledger: Ledger = ledger_from_frames(accounts, ledger_rows(spark, folder), countries)
    report_export(ledger, f"{folder}/reports", fmt="parquet")
    publish(spark, store, name)
    return f"{folder}/reports"


def published_overview(spark: SparkSession, store: str) -> DataFrame:
    """The account overview among the reports last published in ``store``."""
    return spark.read.parquet(report_folder(f"{published(spark, store)}/reports", "df", *OVERVIEW))
