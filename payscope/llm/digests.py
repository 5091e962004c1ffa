"""Exact copies, found through a stored index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest, so a delivery of new documents is compared with it by a merge join in
which only the delivery's digests are moved. What the index lacks is appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.common import shared_folder, stored

#: What ``deduplicate`` returns for a table ``documents`` and a new index.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(column: str = "text") -> Column:
    """SHA-256 of a text whose letters A to Z are made lower case; null counts as empty."""
    text = F.coalesce(F.col(column), F.lit(""))
    # On pure ASCII, lower() changes the same letters and is faster.
    same = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(same.cast("binary"), 256)


class DigestIndex:
    """The digests of all texts delivered so far, with the id of the document that stays.

    ``path`` is the index's folder on shared storage; a new session opens an
    index again by its path and ``buckets``, the number it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.name = "digest_index_" + uuid.uuid4().hex
        spark.sql(f"CREATE TABLE {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        """Add ``text_sha256, keep_id`` rows, one file for each bucket."""
        entries.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256").write.mode("append") \
            .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256").format("parquet").saveAsTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Judge a delivery of ``docs`` against ``index`` and add its new texts to it.

    Texts are equal when they are identical after lower-casing A to Z. Of
    equal texts in the delivery the row with the largest id stays, unless the
    index already has the text from an earlier delivery. Returns a row per
    input row: ``doc_id, keep_id`` (the document that stays), ``group_size``
    (equal rows in this delivery), ``kept`` and ``text_sha256``.

    A delivery that failed half-way can be given again with the same result,
    since a document is not displaced by its own entry. Null texts are empty.
    Rows without an id displace no others and stay only where no equal row has
    one; repeated rows share one decision. An empty table gives no rows.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("text_sha256")),
                  "digests")
    groups = stored(rows.groupBy("text_sha256").agg(F.max("doc_id").alias("own_id"),
                                                    F.count("*").alias("group_size")), "digest-groups")
    new = groups.join(index.read().hint("merge"), "text_sha256", "left_anti")
    index.append(new.withColumnRenamed("own_id", "keep_id"))
    known = groups.join(index.read().hint("merge"), "text_sha256").select("text_sha256", "keep_id", "group_size")
    return rows.join(stored(known, "digest-keepers"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the session's shared folder, a bucket for each shuffle partition."""
    return DigestIndex(spark, f"{shared_folder(spark)}/digest-index-{uuid.uuid4().hex}",
                       int(spark.conf.get("spark.sql.shuffle.partitions")))
