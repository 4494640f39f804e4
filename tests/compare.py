"""Exact comparison of Spark results with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_rows(spark_df, expected: list[tuple], ordered: bool = False) -> None:
    got = spark_rows(spark_df)
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    if got != want:
        missing = [r for r in want if r not in got][:10]
        extra = [r for r in got if r not in want][:10]
        raise AssertionError(
            f"rows differ: {len(got)} got vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
