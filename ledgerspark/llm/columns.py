"""Names of the columns that operators add to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def make_room(df: DataFrame, *added: str) -> DataFrame:
    """``df`` without columns named like those ``added`` to it, or starting with two underscores, which operators use inside."""
    return df.drop(*added, *[name for name in df.columns if name.startswith("__")])
