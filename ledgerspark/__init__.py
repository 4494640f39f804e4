"""Batch and streaming analytics for a retail-banking ledger, on Spark.

The library works on three tables: account holders (``accounts``), their
transactions (``transactions``, delivered as ``account_txns``) and a country
lookup (``country_abbreviation``). It provides:

* ``sources``: declared schemas, typed loading, CSV and Parquet import/export,
  and parsing of landed ``;``-separated transaction files;
* ``functions``: column expressions for dates, money and holder-name keys;
* ``operators``: reusable table operators (multiset difference, top-k);
* ``plans``: the ledger reports (DataFrame and SQL forms), data-quality
  checks, reconciliation, estimates, exports and runnable jobs;
* ``streaming``: Structured Streaming ingestion and running aggregates.

Every function takes DataFrames or a ``SparkSession`` plus paths and returns
a lazy ``DataFrame``; only exports and checks that must report a result run a
job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
