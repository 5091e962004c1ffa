"""The corpus jobs on stored tables: each reads a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import (
    alignment, contamination, digests, identifiers, lengths, licenses, packing, quality, repeats, similarity, toxicity, warc)
from payscope.llm.common import table


def tokenizer_path() -> str:
    """The vocabulary used for token counts, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and symbol counts of every document, and whether to keep it."""
    return quality.judge_documents(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and whole notices in every document."""
    return licenses.find_licenses(table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.link_documents(table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as read back from the archives written for it."""
    return warc.archive_pages(table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_path())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document, and counts by kind."""
    found = identifiers.find_identifiers(table(spark, root, "documents"))

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(identifiers.KINDS)],
        F.sha2(identifiers.spans_text(F.col("base")), 256).alias("base_sha256"),
        identifiers.spans_text(F.col("found")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens that every possible context limit keeps whole, cuts or loses."""
    return lengths.context_limits(lengths.token_lengths(table(spark, root, "documents"), tokenizer_path()))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a passage of the benchmark."""
    return contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones have."""
    return repeats.remove_repeats(table(spark, root, "documents")).drop("kept")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of all equal documents stays, found through a new digest index."""
    return digests.deduplicate(table(spark, root, "documents"), digests.new_index(spark))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                  os.path.join(folder, "piece_bpe_32k.model"))
