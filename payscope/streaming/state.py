"""State shared by the log streams: statements seen so far, each once.

The statement log can deliver a copy of a statement long after the first
(copies share a ``query_id`` and are identical), and statements arrive late.
A stream therefore keeps every statement it has counted in a Parquet store
partitioned by (day of ``start_time``, micro-batch id). A micro-batch:

1. drops copies within itself;
2. anti-joins against the store's partitions for the days it touches (copies
   fall on the same day, so only those partitions are read), ignoring its own
   batch id so a replay after a failure sees the same store as the first try;
3. writes its new statements to its own (day, batch id) partitions, replacing
   them on replay.

The result tables are then recomputed for the affected keys only and written
with dynamic partition overwrite, so every micro-batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.files import overwrite_partitions, read_parquet_if_exists


def distinct_values(df: DataFrame, col: str) -> list:
    """The distinct values of a low-cardinality column of a micro-batch (its days)."""
    return [r[0] for r in df.select(col).distinct().collect()]


class StatementStore:
    """Deduplicated statements partitioned by (day, batch_id)."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str],
                 key: str = "query_id", time_col: str = "start_time"):
        self.spark = spark
        self.path = path
        self.columns = list(columns)
        self.key = key
        self.time_col = time_col

    def read(self, days: Sequence | None = None) -> DataFrame | None:
        stored = read_parquet_if_exists(self.spark, self.path)
        if stored is None:
            return None
        if days is not None:
            stored = stored.filter(F.col("day").isin(list(days)))
        return stored

    def add(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list]:
        """Store the batch's statements not seen before; returns them and their days."""
        rows = (batch.select(*self.columns).dropDuplicates([self.key])
                .withColumn("day", F.to_date(self.time_col)))
        days = distinct_values(rows, "day")
        if not days:
            return rows.limit(0), []
        seen = self.read(days)
        if seen is not None:
            seen = seen.filter(F.col("batch_id") != F.lit(batch_id)).select(self.key, "day")
            rows = rows.join(seen, [self.key, "day"], "left_anti")
        fresh = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(fresh, self.path, ["day", "batch_id"])
        stored = self.read(days).filter(F.col("batch_id") == F.lit(batch_id))
        new_days = distinct_values(stored, "day")
        return stored.select(*self.columns, "day"), new_days
