"""Quality rules: fixed limits, then robust outliers among documents of their own kind.

Each language and source gets its own centre and spread from the documents
closest to the bulk (a minimum-covariance-determinant estimate), so that junk
does not widen the limits that should catch it. Small groups are held against
their whole language, and small languages against all documents.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import stored, text_columns

SYMBOLS = re.compile(rb"[#*$%&|<>]")
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_distinct long, n_digits long")
DIGITS = re.compile(rb"[0-9]")
GROUP = ["__lang", "__source"]
#: In place of a language or source: all of them together.
ALL = "\1"


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one text; words are split at ASCII white space."""
    words = text.split()
    chars = sum(map(len, words))
    if not text.isascii():
        chars -= sum(1 for b in text if 128 <= b < 192) if len(text) < 64 else int(
            np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        end = 0  # words before this place are counted
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (len(words), chars, len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated,
            len(set(words)), len(DIGITS.findall(text)))


def document_counts(docs: DataFrame) -> DataFrame:
    def make():
        return lambda texts: list(zip(*map(text_counts, texts), strict=True))

    return text_columns(docs, ["doc_id", "lang", "source"], COUNTS, make)


#: Statistics on scales where documents of one kind lie close to a normal distribution.
#: The second value is the least spread taken as real, for statistics that are mostly constant.
STATISTICS = [
    ("ln(word_chars / n_words)", 0.03),
    ("ln(n_distinct) / ln(n_words + 1)", 0.02),
    ("sqrt(n_symbols / n_words)", 0.05),
    ("sqrt(n_digits / word_chars)", 0.15),
    ("sqrt(n_repeat_words / n_words)", 0.10),
]
P = len(STATISTICS)


def chi_square(z: float, p: int = P) -> float:
    """The chi-square value with ``p`` degrees at ``z`` normal deviations (Wilson-Hilferty)."""
    return p * (1 - 2 / (9 * p) + z * (2 / (9 * p)) ** 0.5) ** 3


def distance(x: list, centre, inverse):
    """Squared Mahalanobis distance as a plain column expression."""
    off = [v - centre[i] for i, v in enumerate(x)]
    return sum((off[i] * off[j] * inverse[i * P + j] for i in range(P) for j in range(P)), F.lit(0.0))


def robust_outliers(stats: DataFrame, steps: int = 4, core: float = 0.75,
                    deviations: float = 6.0, least: int = 100) -> DataFrame:
    """Add ``outlier`` to documents with the counts of ``document_counts``.

    Starting from medians, each step takes the ``core`` share of a group's
    documents nearest to its centre and recomputes centre and covariance from
    them. Only sums per group and distance class (eighths of a doubling) are
    gathered, at most a few hundred rows per group of any size. A document is
    an outlier beyond the chi-square limit at ``deviations``, on distances
    scaled by the group's own core. Documents of a language and source with
    under ``least`` of them are judged by the estimate for their language, and
    if that is as small, by the one for all documents, however few these are.
    Null languages and sources form groups of their own.
    """
    x = [F.col(f"__x{i}") for i in range(P)]
    data = stats.withColumns({f"__x{i}": F.expr(s) for i, (s, _) in enumerate(STATISTICS)}) \
        .withColumns({g: F.coalesce(F.col(g[2:]), F.lit("\0")) for g in GROUP})
    floors = [floor for _, floor in STATISTICS]
    levels = [[F.col(g) for g in GROUP], [F.col("__lang"), F.lit(ALL)], [F.lit(ALL), F.lit(ALL)]]
    pooled = data.select(*x, F.explode(F.array(*[
        F.struct(lang.alias("__lang"), source.alias("__source")) for lang, source in levels])).alias("group")) \
        .select(*x, "group.*")

    start = pooled.groupBy(*GROUP).agg(
        F.count("*").alias("size"),
        F.array(*[F.percentile_approx(v, 0.5, 1000) for v in x]).alias("centre"),
        F.array(*[F.percentile_approx(v, 0.9, 1000) - F.percentile_approx(v, 0.1, 1000)
                  for v in x]).alias("range")).where((F.col("size") >= least) | (F.col("__lang") == ALL))
    spread = [F.greatest(F.col("range")[i] / 2.56, F.lit(floors[i])) for i in range(P)]
    limits = start.select(*GROUP, "centre", F.array(*[
        1 / (spread[i] * spread[i]) if i == j else F.lit(0.0)
        for i in range(P) for j in range(P)]).alias("inverse"), F.lit(1.0).alias("scale"))

    pairs = [(i, j) for i in range(P) for j in range(i, P)]

    def refit(classes: pd.DataFrame) -> pd.DataFrame:
        classes = classes.sort_values("__class")
        seen = classes["n"].cumsum().to_numpy()
        upto = int(np.searchsorted(seen, core * seen[-1])) + 1
        inner = classes.iloc[:upto]
        n = inner["n"].sum()
        centre = np.array([inner[f"s{i}"].sum() for i in range(P)]) / n
        cov = np.zeros((P, P))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = inner[f"s{i}_{j}"].sum() / n - centre[i] * centre[j]
        inverse = np.linalg.inv(cov + np.diag(np.square(floors)))
        edge = 2.0 ** ((float(inner["__class"].iloc[-1]) + 1) / 8)
        return pd.DataFrame({
            **{g: [classes[g].iloc[0]] for g in GROUP}, "centre": [centre.tolist()],
            "inverse": [inverse.ravel().tolist()],
            "scale": [edge]})

    for _ in range(steps):
        # The stored limits hold one row per group, so the planner sees their size.
        near = pooled.join(stored(limits, "centres"), GROUP)
        near = near.withColumn("__class", F.floor(8 * F.log2(
            distance(x, F.col("centre"), F.col("inverse")) + 1e-6)))
        sums = near.groupBy(*GROUP, "__class").agg(
            F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
            *[F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i, j in pairs])
        limits = sums.groupBy(*GROUP).applyInPandas(
            refit, "__lang string, __source string, centre array<double>, "
                   "inverse array<double>, scale double")
    limits = stored(limits, "centres").select(*GROUP, F.struct("centre", "inverse", "scale").alias("fit"))
    judged = data
    for i, (lang, source) in enumerate(levels):
        fits = limits.select(F.col("__lang").alias("lang_"), F.col("__source").alias("source_"),
                             F.col("fit").alias(f"__fit{i}"))
        judged = judged.join(fits, (lang == F.col("lang_")) & (source == F.col("source_")), "left") \
            .drop("lang_", "source_")
    judged = judged.withColumn("__fit", F.coalesce(*[f"__fit{i}" for i in range(len(levels))]))
    # `scale` is the core's edge under the last but one estimate, near its value under the last.
    at_core = {0.75: 0.6745}.get(core, 0.6745)
    far = distance(x, F.col("__fit.centre"), F.col("__fit.inverse")) / F.greatest(
        F.col("__fit.scale") / chi_square(at_core), F.lit(1.0))
    return judged.withColumn("distance", far).withColumn(
        "outlier", F.col("distance") > chi_square(deviations)).select(*stats.columns, "distance", "outlier")


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                    **outlier_options) -> DataFrame:
    """Counts and verdict of every document, one row each.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated three-word windows;
    null and empty texts fail it. The others are ``kept`` unless they are
    robust outliers of their language and source. Repeated rows are judged
    each; an empty table gives no rows.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = stored(document_counts(docs).withColumn("base_failed", failed), "document-counts")
    judged = robust_outliers(counts.where("not base_failed"), **outlier_options)
    rest = counts.where("base_failed").withColumn("distance", F.lit(None).cast("double")) \
        .withColumn("outlier", F.lit(False))
    return judged.unionByName(rest).withColumn("kept", ~F.col("base_failed") & ~F.col("outlier"))
