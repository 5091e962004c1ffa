"""Stored tables that can be rebuilt while others read them.

A table's folder holds one folder per version. A build writes a new version
and marks it as published in the last step. Readers take the newest published
version when they start and keep it, so a rebuild never changes or breaks a
result in use, parallel builds do not meet, and a failed build leaves no trace
in what is read. Versions no longer wanted can be deleted by the storage's own
retention rule for ``<table>/version=*`` folders.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payscope.sources.files import list_names, path_exists, touch

PUBLISHED = "_published"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query; it is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def published_version(spark: SparkSession, path: str, tag: str | None = None) -> str | None:
    """Folder of the newest published version of the table at ``path``.

    With a ``tag``, None unless that version was published under it.
    """
    versions = sorted((n for n in list_names(spark, path) if n.startswith("version=")), reverse=True)
    newest = next((n for n in versions if path_exists(spark, f"{path}/{n}/{PUBLISHED}")), None)
    if newest is None or tag is not None and newest.rpartition("-")[2] != tag:
        return None
    return f"{path}/{newest}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version of the table at ``path``."""
    version = published_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing is published at {path}")
    return spark.read.option("basePath", version).parquet(version)


def publish_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  tag: str = "", move: bool = True) -> DataFrame:
    """Store ``df`` as a new version of the table at ``path`` and return a reader of that version.

    ``tag`` (letters and digits) says what the version was built from. Without
    ``move`` each task writes its own rows of every partition value.
    """
    columns, types = df.columns, {f.name: f.dataType for f in df.schema.fields}
    version = f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{tag}"
    if partition_by and move:
        # Adaptive execution sizes the files: a large partition value is split
        # over several tasks and small ones are merged, instead of one file per
        # (task, value) or one task per value.
        df = df.hint("rebalance", *partition_by)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    touch(df.sparkSession, f"{version}/{PUBLISHED}")
    # Partition columns come back last and with inferred types; restore the
    # producer's column order and the partition columns' types.
    stored = df.sparkSession.read.option("basePath", version).parquet(version)
    return stored.select(*[stored[c].cast(types[c]).alias(c) if c in partition_by else stored[c]
                           for c in columns])
