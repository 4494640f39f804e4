"""Reusable table operators built from DataFrame primitives."""

from ledgerspark.operators.diff import TablesDifferError, assert_tables_match, table_diff
from ledgerspark.operators.keys import with_key, without_key
from ledgerspark.operators.topk import top_k, top_k_per_group

__all__ = ["TablesDifferError", "assert_tables_match", "table_diff", "top_k", "top_k_per_group", "with_key", "without_key"]
