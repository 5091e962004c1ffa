"""Near copies: documents whose sets of word shingles overlap by Jaccard similarity.

Shingles are hashed into groups, and a document becomes the point of its counts
per group. Two documents share at most the sum of the smaller counts, which
bounds their overlap without comparing sets. Points lie in R-trees: a node's
largest counts bound the overlap with everything below it. Pairs that survive
are verified on the shingles themselves.

Which points share a tree follows from the rarest shingles: linked documents
have some of them in common (a prefix filter), so trees stay small and no link
is lost between them.

Tables with a row per document, copy or family are never broadcast: a broadcast
is built in the driver, whose memory would then have to grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import ASCII_LOWER, stored, text_bytes, text_columns
from payscope.llm.graph import components

WIDTH = 5
PERCENT = 80
GROUPS = 64
LEAF = 32
#: The most frequent shingles that are told to all tasks, 16 bytes each.
FREQUENT = 500_000
#: Documents with one rare shingle that are paired with each other; more are tied to the first of them.
PAIRED = 1000
#: Of all hash values, those below this are counted: more than the prefix filter needs of a document.
COUNTED = np.uint64(int(0.4 * 2 ** 64))
#: How many of their rarest shingles linked documents must share.
SHARED = 3
#: Documents compared in one tree; larger families are dealt to several.
TREE_DOCS = 1500


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of the whole text if it has fewer."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(width, len(words))
    found = codes[:len(codes) - span + 1].copy()
    for i in range(1, span):
        found *= np.uint64(0xD6E8FEB86659FD93)
        found += codes[i:len(codes) - span + 1 + i]
    return np.unique(mixed(found + np.uint64(span)))


def fingerprint(found: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a shingle set as two signed numbers."""
    code = xxhash.xxh3_128_digest(found.tobytes())
    return tuple(int.from_bytes(code[i:i + 8], "little", signed=True) for i in (0, 8))


def count_frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent shingles with their counts, and the count that all others stay within."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, size = set(), [], 0
        for batch in batches:
            for text in batch.column(0):
                found = shingles(text.as_py())
                if (key := fingerprint(found)) not in seen:  # equal sets of a task count once
                    seen.add(key)
                    parts.append(found[:np.searchsorted(found, COUNTED)])
                    size += len(parts[-1])
                if size > 500_000:
                    yield total(parts)
                    parts, size = [], 0
        if parts:
            yield total(parts)

    def total(parts: list[np.ndarray]) -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n.astype(np.int32))],
                                          names=["code", "n"])

    counts = stored(docs.select(text_bytes()).mapInArrow(run, "code long, n int").groupBy("code")
                    .agg(F.sum("n").alias("n")).where("n > 2"), "shingle-counts")
    steps = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    within = steps["count"].cumsum() > FREQUENT
    limit = int(steps["n"][within].max()) if within.any() else 2
    table = counts.where(F.col("n") > limit).toPandas()
    codes = table["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table["n"].to_numpy(np.int64)[order], limit


def rarest(found: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> tuple[list, list]:
    """A document's first shingles in an order from rare to frequent: rare ones, and the others.

    The order is the same everywhere: uncommon ones by hash, frequent ones by
    count, and last those that are not counted.
    """
    n = len(found)
    take = n - (PERCENT * n + 99) // 100 + SHARED
    if n < SHARED + 1:
        return [], []  # so few can only be linked if they are equal
    known = int(np.searchsorted(found, COUNTED))
    rank = np.full(n, np.iinfo(np.int64).max)
    rank[:known] = 0
    if len(codes) and known:
        at = np.minimum(np.searchsorted(codes, found[:known]), len(codes) - 1)
        rank[:known] = np.where(codes[at] == found[:known], counts[at], 0)
    first = np.argsort(rank, kind="stable")[:take]
    rare = rank[first] == 0
    signed = found.view(np.int64)
    return signed[first[rare]], signed[first[~rare]]


def overlap_needed(a, b):
    """The least intersection of two linked sets of these sizes, as a lower bound."""
    return PERCENT * (a + b) / (100 + PERCENT)


class CountTree:
    """An R-tree over count vectors, packed from points in order of size.

    Levels hold each node's largest counts and sizes, from the leaves up.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            top, low, high = self.levels[-1]
            starts = np.arange(0, len(top), LEAF)
            self.levels.append((np.maximum.reduceat(top, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts)))

    def near(self, point: np.ndarray, size: int, before: int) -> np.ndarray:
        """Points stored before the place ``before`` that may be linked to ``point``."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, low, high = self.levels[depth]
            nodes = nodes[nodes * LEAF ** depth < before]
            nodes = nodes[(100 * high[nodes] >= PERCENT * size) & (PERCENT * low[nodes] <= 100 * size)]
            bound = np.minimum(top[nodes], point).sum(axis=1)
            nodes = nodes[bound >= overlap_needed(size, low[nodes])]
            if depth:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        return nodes


def tree_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Verified links that connect all linked ``sets``; a pair already connected is not tested."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    points = np.array([np.bincount((sets[i] >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                       for i in order], np.int32)
    tree, parent, links = CountTree(points, sizes), list(range(len(sets))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(1, len(sets)):
        own = sets[order[i]]
        for j in tree.near(points[i], int(sizes[i]), i).tolist():
            if (a := root(i)) == (b := root(j)):
                continue
            other = sets[order[j]]
            at = np.minimum(np.searchsorted(own, other), len(own) - 1)
            both = int((own[at] == other).sum())
            if 100 * both >= PERCENT * (len(own) + len(other) - both):
                parent[a] = b
                links.append((order[i], order[j]))
    return links


def candidate_families(points: DataFrame) -> DataFrame:
    """``node`` and ``component``: documents that share their rarest shingles, directly or in steps."""
    rows = points.select("doc_id", "n_shingles", F.explode("rare").alias("code"))
    members = rows.withColumn("n", F.count("*").over(Window.partitionBy("code"))).where("n > 1")
    few = members.where(F.col("n") <= PAIRED)
    a, b = few.alias("a"), few.alias("b")
    pairs = a.join(b.hint("merge"), F.col("a.code") == F.col("b.code")).where(
        (F.col("a.doc_id") < F.col("b.doc_id"))
        & (100 * F.least("a.n_shingles", "b.n_shingles") >= PERCENT * F.greatest("a.n_shingles", "b.n_shingles"))) \
        .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).count() \
        .where(F.col("count") >= SHARED).select("a", "b")
    # Whoever shares a common shingle joins one family. That adds no pairs, and trees compare its members.
    common = points.select("doc_id", F.explode("common").alias("code")).unionByName(
        members.where(F.col("n") > PAIRED).select("doc_id", "code"))
    stars = common.join(common.groupBy("code").agg(F.min("doc_id").alias("first")).hint("merge"), "code") \
        .where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    return components(pairs.unionByName(stars))


def verified_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a, b`` between documents of one family, enough to connect all that are linked."""
    sizes = families.groupBy("component").count()
    total = families.count()
    # Small families share trees; a large one is dealt to parts, and each pair of parts has a tree.
    families = families.join(sizes.hint("merge"), "component").withColumn("parts", F.ceil(F.col("count") / TREE_DOCS)) \
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    tree = F.when(F.col("parts") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("component"), F.lit(max(1, total // TREE_DOCS * 4))).alias("family"),
        F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))).otherwise(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(
            F.col("component").alias("family"), F.least("part", p).alias("i"), F.greatest("part", p).alias("j"))))
    dealt = stored(families.select(F.col("node").alias("doc_id"), tree.alias("trees")), "families")
    texts = docs.select("doc_id", text_bytes().alias("text"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].tolist()
        found = tree_links([shingles(t) for t in rows["text"]])
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    # Texts are moved but not sorted: each task looks them up in its part of the families.
    return texts.join(dealt.hint("shuffle_hash"), "doc_id").select("doc_id", "text", F.explode("trees").alias("tree")) \
        .groupBy("tree").applyInPandas(link, "a long, b long")


def link_documents(docs: DataFrame) -> DataFrame:
    """Group all ``docs`` by links of at least 80 % Jaccard similarity on five-word shingles.

    Returns ``doc_id, n_shingles, component_id``, the smallest id reachable by
    links, the document itself included. Texts without words, null ones
    included, have no shingles and no links. Ids must be unique integers; rows
    without an id are returned with no component. An empty table gives no rows.
    """
    codes, counts, _ = count_frequent(docs)
    told = docs.sparkSession.sparkContext.broadcast((codes, counts))

    def make():
        seen = set()

        def one(text: bytes):
            found = shingles(text)
            key = fingerprint(found)
            if not len(found) or key in seen:  # equal to a document that is already in the index
                return len(found), *key, [], []
            seen.add(key)
            return len(found), *key, *rarest(found, *told.value)

        return lambda texts: list(zip(*map(one, texts), strict=True))

    points = stored(text_columns(docs, ["doc_id"], (
        "n_shingles long, key1 long, key2 long, rare array<long>, common array<long>"), make), "points")
    told.destroy()
    some = points.where("n_shingles > 0 and doc_id is not null")
    equal = some.groupBy("key1", "key2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1")
    copies = stored(some.select("doc_id", "key1", "key2").join(equal.hint("merge"), ["key1", "key2"])
                    .where("first < doc_id").select("doc_id", "first"), "copies")
    # Of equal sets only the first stays in the index; if a task has left that out, the next does.
    indexed = some.where("size(rare) + size(common) > 0")
    spare = indexed.select("doc_id", "key1", "key2").join(
        indexed.groupBy("key1", "key2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").hint("merge"), ["key1", "key2"]).where("first < doc_id").select("doc_id")
    indexed = indexed.join(stored(spare, "spare").hint("merge"), "doc_id", "left_anti")
    links = verified_links(docs, candidate_families(indexed))
    groups = components(links.unionByName(copies.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return points.select("doc_id", "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
