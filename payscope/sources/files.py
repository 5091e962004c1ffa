"""File helpers: existence checks and optional reads through Hadoop's FileSystem."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def fingerprint(spark: SparkSession, path: str, extra: str = "") -> str:
    """A digest of the data files under ``path``: names, sizes and modification times.

    Only file metadata is listed (no data is read), so a stored result can be
    reused while its input is unchanged.
    """
    fs, hpath = _fs(spark, path)
    entries = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(entries) + [extra]).encode())
    return digest.hexdigest()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (Spark readers skip names starting with '_')."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while nothing was written there; unreadable data raises."""
    if all(name.startswith(("_", ".")) for name in list_names(spark, path)):
        return None
    return spark.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (a keyed, idempotent update)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when none was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
