"""Table sources and sinks: schemas, typed loading, CSV and Parquet I/O, landed files."""

from ledgerspark.sources.tables import Ledger, load_ledger, ledger_from_frames, read_table, typed_transactions

__all__ = ["Ledger", "ledger_from_frames", "load_ledger", "read_table", "typed_transactions"]
