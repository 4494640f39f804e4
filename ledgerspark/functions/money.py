"""Money.

Amounts are held as ``DECIMAL(18,2)``: a double amount is rounded half away
from zero to cents once, on load, and every sum after that is exact. Results
are handed out as ``DOUBLE``; a cast of an exact two-place decimal gives the
nearest double, so no further rounding is needed.

Means are the one place where rounding matters: the mean of whole cents can
land exactly on half a cent. ``rounded_mean`` rounds it half away from zero
with integer arithmetic only, so the answer is exact however many rows a
group has (a decimal ``avg`` is rounded to a few places first and can round
twice).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount: Column | str) -> Column:
    """An amount as ``DECIMAL(18,2)``, rounded half away from zero."""
    return _col(amount).cast(MONEY_TYPE)


def to_double(value: Column | str) -> Column:
    return _col(value).cast("double")


def money_total(amount: Column | str) -> Column:
    """Exact sum of two-place amounts as DOUBLE; NULL if every amount is NULL."""
    return F.sum(_col(amount)).cast("double")


def rounded_mean(amount: str) -> Column:
    """Mean of a two-place amount column, rounded half away from zero, as DOUBLE.

    With ``s`` the sum in cents and ``n`` the number of non-NULL amounts, the
    rounded mean in cents is ``sign(s) * ((2|s| + n) div 2n)``, computed on
    BIGINT. NULL when every amount is NULL; adding 0.0 turns ``-0.0`` into ``0.0``.
    ``amount`` is a column name.
    """
    return F.expr(rounded_mean_sql(f"`{amount}`"))


def rounded_mean_sql(amount: str) -> str:
    """SQL text of ``rounded_mean`` over the SQL expression ``amount``."""
    cents = f"sum(CAST({amount} * 100 AS BIGINT))"
    n = f"count({amount})"
    return (
        f"CAST(CASE WHEN {n} > 0 THEN signum({cents}) * ((2 * abs({cents}) + {n}) div (2 * {n})) / 100 + 0.0D END AS DOUBLE)"
    )


def cents(amount: Column | str) -> Column:
    """A ``DECIMAL(18,2)`` amount as a BIGINT number of cents (exact).

    Sums of cents keep fixed-width aggregation buffers, which is markedly
    faster than wide decimal buffers when one aggregation carries many
    conditional sums (pivots).
    """
    return (_col(amount) * 100).cast("long")


def cents_to_money(total_cents: Column | str) -> Column:
    """A sum of cents as DOUBLE money; the same value as the exact decimal sum cast to DOUBLE."""
    return (_col(total_cents) / 100).cast("double")


def sum_cents_where(condition: Column, amount: Column | str = "amount") -> Column:
    """Exact sum of the amounts of rows meeting ``condition``, as DOUBLE; 0 when none."""
    return cents_to_money(F.coalesce(F.sum(F.when(condition, cents(amount))), F.lit(0)))
