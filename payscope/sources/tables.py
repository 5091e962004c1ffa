"""Readers for the Parquet tables a deployment lands under one root folder.

``root`` holds one ``<name>.parquet`` dataset per table. Readers check that the
columns an operator needs are present and leave the rest to Catalyst: filters
and projections applied later are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscope.schemas import RAW_COLUMNS


class MissingColumnsError(ValueError):
    """A table lacks columns an operator requires."""


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def ensure_utc(spark: SparkSession) -> None:
    """Compute in UTC: days and hours in every report are UTC calendar units.

    A session in another time zone is switched to UTC (the only session
    setting payscope changes on its own).
    """
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_location(root, name))


def scan_raw(spark: SparkSession, root: str, name: str = "pay_records") -> DataFrame:
    """The all-text payroll landing table, its 26 columns in delivery order.

    Columns are kept as text whatever the file says, so malformed values survive.
    """
    df = require_columns(read_table(spark, root, name), RAW_COLUMNS, name)
    return df.select(*[F.col(c).cast(T.StringType()).alias(c) for c in RAW_COLUMNS])


def scan_query_history(spark: SparkSession, root: str) -> DataFrame:
    """The per-statement log; ``start_time`` as a UTC instant."""
    df = read_table(spark, root, "query_history")
    require_columns(df, ("query_id", "user_name", "role_name", "query_type", "start_time"),
                    "query_history")
    return df.withColumn("start_time", F.col("start_time").cast("timestamp"))


def scan_access_history(spark: SparkSession, root: str) -> DataFrame:
    """The object-access log with its nested ``direct_objects_accessed`` array."""
    df = read_table(spark, root, "access_history")
    require_columns(df, ("query_id", "user_name", "role_name", "start_time",
                         "direct_objects_accessed"), "access_history")
    return df.withColumn("start_time", F.col("start_time").cast("timestamp"))


def read_access_log_json(spark: SparkSession, path: str) -> DataFrame:
    """An access log exported as JSON lines, read with the fixed nested schema.

    The schema is given, not inferred, so ``direct_objects_accessed`` arrives
    as an array of (objectName, columns) structs and nested fields prune.
    """
    from payscope.schemas import ACCESS_HISTORY_SCHEMA
    ensure_utc(spark)
    return spark.read.schema(ACCESS_HISTORY_SCHEMA).json(path)


def scan_credit_monitors(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "credit_monitors"),
                           ("scope", "quota", "percent", "action"), "credit_monitors")


def scan_role_limits(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "role_limits"),
                           ("role_name", "timeout_s"), "role_limits")


def scan_role_grants(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "role_grants"),
                           ("role_name", "privilege", "object_name"), "role_grants")
