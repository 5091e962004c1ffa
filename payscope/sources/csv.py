"""Bulk loading of delivered payroll CSV into the all-text landing table.

Every field is read as text with a fixed set of column names, so malformed
values ("$1,250.00", "N/A", "12.3.4") survive the load and are judged later by
staging. Header names are matched by name: the header of the delivery fixes
the column order, every file's header is checked against it, and the
required columns are then selected by name. A file whose header lacks a
required column, or differs from the others, fails the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.schemas import RAW_COLUMNS
from payscope.sources.tables import MissingColumnsError

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',          # inner quotes are doubled
    "mode": "PERMISSIVE",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",   # padding is data
    "ignoreTrailingWhiteSpace": "false",
}


def delivered_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the delivery's header line (reads one line)."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of the delivery may contain a line break.

    Inner quotes are doubled, so a record that ends with its line has an even
    number of quotes. Lines are counted in splits, however large a file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_csv(spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS,
             multiline: bool | None = None) -> DataFrame:
    """Read delivered CSV files as text columns, selected by header name.

    Empty fields (quoted or not) come back as NULL. Quoted fields may span
    lines. A delivery with such fields is read by one task per file; all others
    are read in splits. ``multiline`` says which it is, and is found out if not given.
    """
    header = delivered_header(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise MissingColumnsError(f"CSV delivery lacks required columns: {', '.join(missing)}")
    if multiline is None:
        multiline = spans_lines(spark, path)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    df = (spark.read.schema(schema).options(**CSV_OPTIONS)
          .option("enforceSchema", "false")   # check every file's header names
          .option("multiLine", str(multiline).lower())
          .csv(path))
    return df.select(*[F.col(c) for c in columns])


def land_csv(spark: SparkSession, path: str, landing_path: str,
             columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Load a CSV delivery and store it as the Parquet landing table (replacing it)."""
    df = load_csv(spark, path, columns)
    df.write.mode("overwrite").parquet(landing_path)
    return spark.read.parquet(landing_path).select(*columns)
