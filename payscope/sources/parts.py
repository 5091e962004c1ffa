"""Tables that change part by part and are published together.

A part is all rows of one year. A change writes only the parts that it
replaces, to a new folder, and then publishes a list that says where each part
of each table lies. Readers take the newest list when they start, so they see
all tables as of the same change, and a change that fails is never seen.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.sources.publish import publish_table, published_version

PLACES = "table string, part int, folder string"


class PartedTables:
    """The tables under ``path``, as last published plus what this object has written since."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str], key: str = "fiscal_year"):
        self.spark, self.path, self.schemas, self.key = spark, path, schemas, key
        version = published_version(spark, f"{path}/places")
        # One entry per table and year.
        self.places = {} if version is None else {
            (r.table, r.part): r.folder for r in spark.read.schema(PLACES).parquet(version).collect()}

    def _in(self, parts: Iterable[int | None]):
        known = [p for p in parts if p is not None]
        has_null = F.col(self.key).isNull() if None in parts else F.lit(False)
        return has_null | F.coalesce(F.col(self.key).isin(known), F.lit(False))

    def read(self, table: str, parts: Iterable[int | None] | None = None) -> DataFrame:
        """Rows of ``table``, of all parts or only of ``parts``."""
        folders: dict[str, list] = {}
        for (name, part), folder in self.places.items():
            if name == table and (parts is None or part in parts):
                folders.setdefault(folder, []).append(part)
        empty = self.spark.createDataFrame([], self.schemas[table])
        return reduce(DataFrame.unionByName, [
            self.spark.read.schema(empty.schema).parquet(folder).where(self._in(own)).select(*empty.columns)
            for folder, own in folders.items()], empty)

    def replace(self, table: str, parts: Iterable[int | None], rows: DataFrame) -> None:
        """Put ``rows`` in place of the given ``parts`` of ``table``; seen by others once published.

        Each task writes its own rows, a file for each part, so no row is moved
        to be stored. Parts are few, so the files of large tables are large too.
        """
        folder = f"{self.path}/parts/{table}-{uuid.uuid4().hex}"
        schema = self.spark.createDataFrame([], self.schemas[table]).schema
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]) \
            .write.partitionBy(self.key).parquet(folder)
        self.places |= {(table, part): folder for part in parts}

    def publish(self) -> None:
        """Make all replaced parts of all tables visible at once."""
        rows = [(table, part, folder) for (table, part), folder in self.places.items()]
        publish_table(self.spark.createDataFrame(rows, PLACES).coalesce(1), f"{self.path}/places")
