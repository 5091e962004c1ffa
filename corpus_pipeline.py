"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the documents that the one before has kept, whole, and
returns those to go on with; the last returns the pieces of the packed
sequences. ``run`` applies them to a folder's ``documents`` table. Null and
repeated ids, repeated rows, null and empty texts and empty tables are all
allowed: stages decide on texts or rows, not on ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import contamination, identifiers, packing, similarity, toxicity
from payscope.llm.common import stored, table, text_bytes
from payscope.llm.queries import tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def text_key() -> Column:
    """Tells texts apart, so that decisions about a text reach every row that has it, whatever its id."""
    return F.md5(text_bytes())


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not scored as toxic."""
    return toxicity.score_documents(docs, table(spark, root, "labels"), keep=COLUMNS) \
        .where("predicted = 0").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.

    Of repeated rows one stays; one without an id stays only where no other has one.
    """
    # Links need unique ids, so rows are numbered in a stored copy: numbers of a repeated scan could differ.
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    groups = similarity.link_documents(rows.select(F.col("row").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row"), "component_id"), "groups")
    several = groups.where("component_id < row").select("component_id").distinct()
    members = groups.join(several, "component_id").join(rows.select("row", "doc_id"), "row")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    dropped = stored(members.join(first, "component_id").where("row <> first").select("row").sort("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = contamination.find_contamination(
        docs.select(text_key().alias("doc_id"), "text"), table(spark, root, "benchmark"))
    dropped = stored(found.where("contaminated").select(F.col("doc_id").alias("key")).distinct().sort("key"), "dropped")
    return docs.join(dropped, text_key() == F.col("key"), "left_anti").select(*COLUMNS)


def redact_identifiers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with the kind of each identifier in place of it."""
    found = identifiers.find_identifiers(docs.select(text_key().alias("doc_id"), "text")) \
        .where(F.size("found") > 0).select(F.col("doc_id").alias("key"), "found").dropDuplicates(["key"])
    text = identifiers.redact(F.col("text"), F.col("found"))
    return docs.select(*COLUMNS).join(found, text_key() == F.col("key"), "left") \
        .withColumn("text", F.when(F.col("found").isNull(), F.col("text")).otherwise(text)) \
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", drop_contaminated),
    ("personal_data", redact_identifiers),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``root``, storing what each returns."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
