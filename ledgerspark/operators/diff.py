"""Multiset difference of two tables.

``table_diff`` compares an actual and an expected table as multisets of rows:
row order is ignored, repeated rows count, NULL equals NULL, and only the
expected table's columns are compared (matched by name). The result holds
each distinct row whose number of copies differs, with both counts.

Both sides are tagged and unioned, then grouped on all compared columns: one
shuffle, with partial aggregation collapsing repeated rows before it, so a
row repeated millions of times costs one shuffled record per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TablesDifferError(AssertionError):
    """Raised when two tables that must match do not."""


def _fresh_name(base: str, taken: set[str]) -> str:
    name = base
    while name in taken:
        name = f"_{name}"
    return name


def table_diff(
    actual: DataFrame,
    expected: DataFrame,
    where: Column | str | None = None,
    actual_count: str = "total_actual",
    expected_count: str = "total_expected",
) -> DataFrame:
    """Rows whose number of copies differs between ``actual`` and ``expected``.

    ``where`` filters the actual side only (for comparing a slice of a large
    table with a small expected sample). Values are compared after the union
    widens each column pair to a common type, so ``7253`` equals ``7253.0``.
    """
    columns = list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    if missing:
        raise ValueError(f"actual table lacks expected columns: {missing}")
    if where is not None:
        actual = actual.where(where)
    taken = set(columns) | {actual_count, expected_count}
    a_tag = _fresh_name("__in_actual", taken)
    e_tag = _fresh_name("__in_expected", taken | {a_tag})
    left = actual.select(*[F.col(f"`{c}`") for c in columns], F.lit(1).alias(a_tag), F.lit(0).alias(e_tag))
    right = expected.select(*[F.col(f"`{c}`") for c in columns], F.lit(0).alias(a_tag), F.lit(1).alias(e_tag))
    both = left.unionByName(right)
    counted = both.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(
        F.sum(a_tag).cast("bigint").alias(actual_count),
        F.sum(e_tag).cast("bigint").alias(expected_count),
    )
    return counted.where(F.col(actual_count) != F.col(expected_count))


def assert_tables_match(actual: DataFrame, expected: DataFrame, name: str, where: Column | str | None = None, show: int = 20) -> None:
    """Fail with the first ``show`` differing rows, sorted by all columns, if the tables differ."""
    diff = table_diff(actual, expected, where=where)
    if diff.isEmpty():
        return
    rows = diff.orderBy(*[F.col(f"`{c}`") for c in diff.columns]).limit(show).collect()
    lines = "\n".join(str(tuple(r)) for r in rows)
    raise TablesDifferError(f"'{name}' differs from its expected rows; first {len(rows)} differing rows:\n{lines}")
