"""Appending deliveries to the raw landing table, each exactly once.

The landing table is partitioned by (source_name, load_version). A small
ledger records each delivery after its rows are written. Loading a delivery:

1. skip it if the ledger already lists it;
2. otherwise write its rows, replacing only its own partition (so a retry
   after a failure mid-write leaves no partial copy);
3. then record it in the ledger.

Duplicates inside or across deliveries are kept; removing them is staging's
job.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.config import UTC, table_path
from payscope.schemas import RAW_COLUMNS
from payscope.sources.files import overwrite_partitions, read_parquet_if_exists
from payscope.sources.tables import read_table, require_columns

LANDING_COLUMNS = (*RAW_COLUMNS, "source_name", "load_version")


def stamp_source_version(df: DataFrame, source_name: str, version: int) -> DataFrame:
    """Tag every row with the delivery it came from."""
    return df.select(*RAW_COLUMNS, F.lit(source_name).alias("source_name"),
                     F.lit(version).cast("int").alias("load_version"))


def is_loaded(spark: SparkSession, ledger_path: str, source_name: str, version: int) -> bool:
    ledger = read_parquet_if_exists(spark, ledger_path)
    if ledger is None:
        return False
    hit = ledger.filter((F.col("source_name") == source_name) & (F.col("load_version") == version))
    return hit.limit(1).count() > 0


def land_delivery(spark: SparkSession, rows: DataFrame, source_name: str, version: int,
                  landing_path: str, ledger_path: str) -> bool:
    """Append one delivery unless the ledger already lists it; True when loaded now."""
    if is_loaded(spark, ledger_path, source_name, version):
        return False
    overwrite_partitions(stamp_source_version(rows, source_name, version), landing_path,
                         ["source_name", "load_version"])
    entry = spark.createDataFrame(
        [(source_name, version, _dt.datetime.now(UTC))],
        "source_name string, load_version int, loaded_at timestamp")
    entry.write.mode("append").parquet(ledger_path)
    return True


def land_deliveries(spark: SparkSession, deliveries: Iterable[tuple[str, int, DataFrame]],
                    landing_path: str, ledger_path: str) -> DataFrame:
    """Load deliveries in arrival order, each once; returns the landing table."""
    for source_name, version, rows in deliveries:
        land_delivery(spark, rows, source_name, version, landing_path, ledger_path)
    stored = spark.read.parquet(landing_path)
    return stored.select(*RAW_COLUMNS, "source_name", F.col("load_version").cast("int"))


def landing_location(spark: SparkSession, root: str) -> tuple[str, str]:
    """Landing table and ledger for the deliveries found under ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    base = table_path(spark, f"raw_landing/{tag}")
    return f"{base}/rows", f"{base}/ledger"


def land_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the payroll delivery, then its amendments, each once, with their versions."""
    landing, ledger = landing_location(spark, root)
    deliveries = [(name, version, require_columns(read_table(spark, root, name), RAW_COLUMNS, name))
                  for name, version in (("pay_records", 1), ("pay_amendments", 2))]
    return land_deliveries(spark, deliveries, landing, ledger)
