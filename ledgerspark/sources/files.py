"""CSV and Parquet import and export.

CSV is ``;``-separated with a header line. Values are written byte for byte
(values holding the separator or a quote are quoted); ``keep_spaces=False``
applies Spark's trimming of surrounding white space instead. On read,
an explicit schema is enforced with ``FAILFAST`` (a value that does not fit is
an error, never a silent NULL); without a schema types are inferred.

Paths are URIs handed to Spark unchanged, so the same calls work on a local
folder, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_SEPARATOR = ";"
FORMATS = ("csv", "parquet")
MODES = ("overwrite", "append", "ignore", "error")


def no_blank_rows(df: DataFrame) -> DataFrame:
    """Keep a one-column NULL row from becoming a blank line, which readers skip.

    A NULL in a one-column table is written as a quoted empty value instead;
    Spark's CSV reader gives NULL for it again.
    """
    if len(df.columns) != 1:
        return df
    name = df.columns[0]
    return df.select(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", keep_spaces: bool = True) -> None:
    """Write ``df`` as ``;``-separated CSV with a header line."""
    writer = no_blank_rows(df).write.mode(mode).option("sep", CSV_SEPARATOR).option("header", True)
    if keep_spaces:
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read ``;``-separated CSV with a header, under ``schema`` (FAILFAST) or inferring types.

    Values are read as written (Spark's reader does not trim by default).
    ``multi_line`` reads quoted values that hold line feeds; each file is then
    read by one task.
    """
    reader = spark.read.option("sep", CSV_SEPARATOR).option("header", True).option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "overwrite") -> int:
    """Write ``df`` as CSV (``;``, header) or Parquet and return the number of rows written.

    The count is observed while the rows are written (no second pass); it is 0
    when ``mode`` is ignore and the folder exists. Any format other than csv or
    parquet is an error.
    """
    if mode == "ignore":
        try:
            return write_table(df, path, fmt, "error")
        except AnalysisException as refused:
            if refused.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            return 0
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; formats are {FORMATS}")
    written = Observation("written")
    observed = df.observe(written, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path, mode=mode)
    else:
        write_parquet(observed, path, mode=mode)
    return int(written.get["rows"])


def read_written(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read back a folder written by ``write_table``."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unknown output format {fmt!r}; formats are {FORMATS}")
