"""Exact token counts of a corpus for every context limit, from its length histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import stored, text_columns
from payscope.llm.tokens import encoder

#: Lengths whose sums are taken together before the sums over all such blocks.
BLOCK = 1024


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every whole text (null or empty: 0)."""

    def make():
        encode = encoder(tokenizer_path)
        return lambda texts: [[len(ids) // 4 for ids in encode(texts)]]

    return text_columns(docs, ["doc_id"], "n_tokens long", make)


def context_limits(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    For a limit of ``max_tokens``: ``n_docs`` have exactly that length,
    ``n_whole`` fit in whole, ``kept_tokens`` is the sum of all lengths cut to
    the limit, ``lost_tokens`` the rest, and ``quantile`` the share of
    documents that fit. All values are exact; an empty table gives no rows.
    Limits between two rows keep ``kept_tokens`` of the lower one plus, for
    each document above it, the difference.

    Documents are counted per length before anything else, so later steps
    see at most one row per distinct length. That histogram is stored, so
    ``lengths`` is computed once. Suffix sums run in blocks of
    lengths and then over the blocks.
    """
    at = F.col("max_tokens")
    counts = stored(lengths.groupBy(F.coalesce(F.col(column), F.lit(0)).cast("long").alias("max_tokens"))
                    .agg(F.count("*").alias("n_docs")), "length-histogram").withColumn("__block", F.floor(at / BLOCK))
    blocks = counts.groupBy("__block").agg(F.sum("n_docs").alias("__docs"),
                                           F.sum(at * F.col("n_docs")).alias("__tokens"))
    above = Window.orderBy(F.desc("__block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    blocks = blocks.select(
        "__block",
        F.coalesce(F.sum("__docs").over(above), F.lit(0)).alias("__docs_above"),
        F.coalesce(F.sum("__tokens").over(above), F.lit(0)).alias("__tokens_above"),
        F.sum("__docs").over(every).alias("__all_docs"),
        F.sum("__tokens").over(every).alias("__all_tokens"))
    rest = Window.partitionBy("__block").orderBy(F.desc("max_tokens")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(rest), F.lit(0)) + F.col("__docs_above")
    tokens = F.coalesce(F.sum(at * F.col("n_docs")).over(rest), F.lit(0)) + F.col("__tokens_above")
    joined = counts.join(blocks, "__block").withColumn("__longer", longer) \
        .withColumn("lost_tokens", tokens - at * F.col("__longer"))
    return joined.select(
        "max_tokens", "n_docs", (F.col("__all_docs") - F.col("__longer")).alias("n_whole"),
        (F.col("__all_tokens") - F.col("lost_tokens")).alias("kept_tokens"), "lost_tokens",
        ((F.col("__all_docs") - F.col("__longer")) / F.col("__all_docs")).alias("quantile"))
