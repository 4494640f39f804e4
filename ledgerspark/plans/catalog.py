"""The numbered ledger reports and their two forms.

Reports are numbered ``group.task`` (1.1 to 5.1). Each has a DataFrame form
(``plans.reports``) and a Spark SQL form (a ``.sql`` file under
``plans/sql/task<group>/``). Report 2.5 differs between forms: the DataFrame
form discovers its year columns, the SQL form lists 2011 to 2021.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame

from ledgerspark.plans import reports as r
from ledgerspark.sources.tables import Ledger

FORMS = ("df", "sql")

# Values bound to the named parameter markers of the SQL report texts.
DEFAULT_SQL_ARGS = {
    "low": 18,
    "high": 30,
    "account_type": "Professional",
    "min_age": 26,
    "year": 2021,
    "top_names": 5,
    "top_accounts": 10,
}


@dataclass(frozen=True)
class Report:
    group: int
    task: int
    df_name: str
    sql_name: str
    build: Callable[[Ledger], DataFrame]
    # Whether ``reports.merged_transactions`` give the same result.
    merges: bool = False

    @property
    def task_id(self) -> str:
        return f"{self.group}.{self.task}"

    def name(self, form: str) -> str:
        return self.df_name if form == "df" else self.sql_name

    def folder_name(self, form: str) -> str:
        return f"{self.task_id}_{self.name(form)}"

    @property
    def sql_file(self) -> str:
        return f"task{self.group}/{self.task_id}_{self.sql_name}.sql"


def _same(name: str, build: Callable[[Ledger], DataFrame]) -> tuple[str, str, Callable[[Ledger], DataFrame]]:
    return name, name, build


REPORTS: tuple[Report, ...] = (
    Report(1, 1, *_same("account_type_counts", lambda l: r.account_type_counts(l.transactions)), merges=True),
    Report(1, 2, *_same("account_balances", lambda l: r.account_balances(l.transactions)), merges=True),
    Report(2, 1, *_same("accounts_in_age_range", lambda l: r.accounts_in_age_range(l.accounts))),
    Report(2, 2, *_same("transaction_counts_excluding_type", lambda l: r.transaction_counts_excluding_type(l.transactions, l.accounts))),
    Report(2, 3, *_same("top_first_names", lambda l: r.top_first_names(l.accounts))),
    Report(2, 4, *_same("expenses_and_earnings", lambda l: r.expenses_and_earnings(l.transactions, l.accounts)), merges=True),
    Report(2, 5, "earnings_pivot_dynamic", "earnings_pivot_fixed", lambda l: r.earnings_pivot_dynamic(l.transactions, r.booking_years_of_feed(l.raw_transactions))),
    Report(3, 1, *_same("distinct_full_names", lambda l: r.distinct_full_names(l.accounts))),
    Report(3, 2, *_same("avg_amount_in_year", lambda l: r.avg_amount_in_year(l.transactions))),
    Report(3, 3, *_same("account_type_counts", lambda l: r.account_type_counts(l.transactions)), merges=True),
    Report(3, 4, *_same("top_earners", lambda l: r.top_earners(l.transactions)), merges=True),
    Report(3, 5, *_same("distinct_clients_sorted", lambda l: r.distinct_clients_sorted(l.accounts))),
    Report(4, 1, *_same("richest_per_country", lambda l: r.richest_per_country(l.transactions, l.accounts, l.country_lookup)), merges=True),
    Report(4, 2, *_same("invalid_account_transactions", lambda l: r.invalid_account_transactions(l.transactions, l.accounts))),
    Report(4, 3, *_same("account_overview", lambda l: r.account_overview(l.transactions, l.accounts, l.country_lookup)), merges=True),
    Report(5, 1, *_same("transaction_type_counts", lambda l: r.transaction_type_counts(l.transactions))),
)

GROUPS = tuple(sorted({rep.group for rep in REPORTS}))


def select_reports(group: int | None = None, task: int | None = None) -> list[Report]:
    """The reports selected by group and task; both None selects all.

    A task without a group, or an unknown group or task, raises ``ValueError``.
    """
    if group is None:
        if task is not None:
            raise ValueError("a task was given without its group")
        return list(REPORTS)
    in_group = [rep for rep in REPORTS if rep.group == group]
    if not in_group:
        raise ValueError(f"unknown report group {group}; groups are {list(GROUPS)}")
    if task is None:
        return in_group
    chosen = [rep for rep in in_group if rep.task == task]
    if not chosen:
        raise ValueError(f"unknown task {task} in group {group}; tasks are {[rep.task for rep in in_group]}")
    return chosen


def sql_text(relative_path: str) -> str:
    """Text of a SQL report file shipped with the library."""
    return resources.files("ledgerspark.plans").joinpath("sql", relative_path).read_text(encoding="utf-8")


def sql_folder(group: int) -> str:
    """Local path of the folder holding a group's SQL report texts."""
    return str(resources.files("ledgerspark.plans").joinpath("sql", f"task{group}"))


def merging_texts() -> set[str]:
    """The SQL report texts that give the same result over merged transactions."""
    return {sql_text(report.sql_file) for report in REPORTS if report.merges}


def run_sql(ledger: Ledger, text: str, args: dict | None = None, transactions: DataFrame | None = None) -> DataFrame:
    """Run a SQL text over the ledger's tables, bound to its named parameters.

    Parameters the text does not use are ignored. The text reads ``transactions``,
    if given, in place of the ledger's; later texts of the session do not.
    """
    ledger.register_views()
    bound = dict(DEFAULT_SQL_ARGS)
    if args:
        bound.update(args)
    if transactions is None:
        return ledger.spark.sql(text, args=bound)
    transactions.createOrReplaceTempView("transactions")
    try:
        return ledger.spark.sql(text, args=bound)
    finally:
        ledger.register_views()


def build_report(ledger: Ledger, report: Report, form: str = "df") -> DataFrame:
    """The report's DataFrame in the chosen form."""
    if form not in FORMS:
        raise ValueError(f"unknown form {form!r}; forms are {FORMS}")
    if form == "df":
        return report.build(ledger)
    return run_sql(ledger, sql_text(report.sql_file))


def report_by_name(name: str, form: str = "df") -> Report:
    for rep in REPORTS:
        if rep.name(form) == name:
            return rep
    raise KeyError(name)


def _row_counts_sql(label: str, texts: dict[str, str]) -> str:
    """DuckDB SQL giving the row count of each of ``texts`` by its name."""
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, (SELECT count(*) FROM (\n{text}\n)) AS rows" for name, text in texts.items())


def duckdb_check_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over the stored tables.

    Used as an independent check of the Spark plans; the texts live in
    ``plans/duckdb`` and read the stored tables by their names. Exports return
    the row counts of the reports they write, so theirs is put together from
    the reports' texts. A text may use another query's rows as a table by
    writing its name in double braces.
    """
    if name in ("report_export_csv", "report_export_parquet"):
        return _row_counts_sql("task", {f"{rep.group}.{rep.task}": duckdb_check_sql(rep.name("df")) for rep in REPORTS})
    if name == "sql_folder_export":
        in_folders = [rep for rep in REPORTS if rep.group <= 4]
        return _row_counts_sql("file", {rep.sql_file.rpartition("/")[2]: duckdb_check_sql(rep.name("sql")) for rep in in_folders})
    text = resources.files("ledgerspark.plans").joinpath("duckdb", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda used: f"(\n{duckdb_check_sql(used[1])}\n)", text)
