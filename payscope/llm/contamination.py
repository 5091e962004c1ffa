"""Benchmark passages in training texts, found through a positional inverted index.

The index is stored in segments: one row holds, for a run of documents, where
each test word stands. A passage is looked up by its rarest word; the places of
the next rarest words, shifted by their distance, then narrow the list down.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import stored, text_bytes
from payscope.llm.licenses import to_words

#: Words gathered in one segment before the next begins.
SEGMENT_WORDS = 1_000_000
#: Test items searched for at once; a larger benchmark is searched in blocks.
BLOCK_ITEMS = 20_000

SEGMENT = ("segment long, n_words array<long>, starts array<long>, terms array<int>, ends array<long>, "
           "places array<int>")


def item_windows(items: list[tuple[str, str]], width: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every run of ``width`` words of an item, or all its words if it has fewer, with the items."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        words = to_words((text or "").encode())
        for at in range(max(1, len(words) - width + 1) if words else 0):
            found.setdefault(tuple(words[at:at + width]), set()).add(item)
    return found


def benchmark_terms(benchmark: DataFrame) -> list[bytes]:
    """All distinct words of the benchmark, sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = {w for text in batch.column(0).to_pylist() for w in to_words(text)}
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary())], names=["word"])

    return sorted(bytes(r.word) for r in benchmark.select(text_bytes().alias("text"))
                  .mapInArrow(run, "word binary").distinct().toLocalIterator())


def positional_index(docs: DataFrame, terms: list[bytes], gap: int) -> DataFrame:
    """Postings of ``terms`` in all ``docs``, one row per segment of about a million words.

    ``doc_ids``, ``n_words`` and ``starts`` describe the documents of a ``segment``;
    the places of term ``terms[i]`` are ``places[ends[i - 1]:ends[i]]``.
    Documents are ``gap`` places apart, so no passage reaches across two.
    """
    source = docs.select("doc_id", text_bytes().alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(terms, 1)}
        ids, sizes, starts, parts, at = [], [], [], [], 0
        numbers = count(TaskContext.get().partitionId() << 32)

        def segment() -> pa.RecordBatch:
            codes = np.concatenate(parts) if parts else np.zeros(0, np.int32)
            places = np.flatnonzero(codes).astype(np.int32)
            codes = codes[places]
            order = np.argsort(codes, kind="stable")
            found, first = np.unique(codes[order], return_index=True)
            ends = np.append(first[1:], len(order)) if len(found) else first
            values = [ids, sizes, starts, found - 1, ends, places[order]]
            lists = [pa.array([v], pa.list_(t)) for v, t in zip(values, (
                doc_type, pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()), strict=True)]
            return pa.RecordBatch.from_arrays(
                [lists[0], pa.array([next(numbers)], pa.int64()), *lists[1:]],
                names=["doc_ids", "segment", "n_words", "starts", "terms", "ends", "places"])

        for batch in batches:
            doc_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = to_words(text.as_py())
                codes = np.zeros(len(words) + gap, np.int32)
                codes[:len(words)] = [number.get(w, 0) for w in words]
                ids.append(doc)
                sizes.append(len(words))
                starts.append(at)
                parts.append(codes)
                at += len(codes)
                if at >= SEGMENT_WORDS:
                    yield segment()
                    ids, sizes, starts, parts, at = [], [], [], [], 0
        if ids:
            yield segment()

    return source.mapInArrow(run, f"doc_ids array<{kind}>, {SEGMENT}")


def near_places(lists: list[np.ndarray], offsets: list[int], slop: int = 0) -> np.ndarray:
    """Starts at which every list has a place at its offset, or within ``slop`` words of it.

    The shortest list, that of the rarest term, proposes the starts.
    """
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[order[0]] - offsets[order[0]]
    for i in order[1:]:
        if not len(starts):
            break
        at = np.searchsorted(lists[i], starts + (offsets[i] - slop))
        there = at < len(lists[i])
        there[there] = lists[i][at[there]] <= starts[there] + (offsets[i] + slop)
        starts = starts[there]
    return starts


def search_index(index: DataFrame, number: dict[bytes, int], windows: dict[tuple[bytes, ...], set[str]],
                 slop: int) -> DataFrame:
    """Per document: ``n_words``, the word ``runs`` hit, and the items matched exactly and nearly.

    ``segment`` and ``nth`` tell the documents apart, whatever their ids.
    ``number`` gives each word's number in the index.
    """
    passages = [([number[w] for w in words], sorted(items)) for words, items in windows.items()]
    width, n_terms = max((len(codes) for codes, _ in passages), default=1), len(number) + 1
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = np.array([codes + codes[:1] * (width - len(codes)) for codes, _ in passages],
                        np.int64).reshape(-1, width)
        for batch in batches:
            segments, batch = batch.column(1), batch.drop_columns(["segment"])
            for row in range(batch.num_rows):
                doc_ids, sizes, starts, found, ends, places = (
                    batch.column(i)[row].values for i in range(6))
                starts, found, ends, places = (
                    v.to_numpy(zero_copy_only=False) for v in (starts, found, ends, places))
                lists = dict(zip(found.tolist(), np.split(places, ends[:-1]), strict=False))
                present = np.zeros(n_terms, bool)
                present[found] = True
                n = len(doc_ids)
                runs, items, near = ([[] for _ in range(n)], [set() for _ in range(n)],
                                     [set() for _ in range(n)])
                for p in np.flatnonzero(present[grid].all(axis=1)):
                    codes, names = passages[p]
                    own, offsets = [lists[c] for c in codes], list(range(len(codes)))
                    close = near_places(own, offsets, slop)
                    if not len(close):
                        continue
                    for doc in np.unique(np.searchsorted(starts, close, "right") - 1).tolist():
                        near[max(doc, 0)].update(names)
                    exact = near_places(own, offsets)
                    for start, doc in zip(exact.tolist(),
                                          (np.searchsorted(starts, exact, "right") - 1).tolist(),
                                          strict=True):
                        first = start - int(starts[doc])
                        runs[doc].append((first, first + len(codes)))
                        items[doc].update(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segments[row].as_py()] * n, pa.int64()), pa.array(range(n), pa.int64()), doc_ids, sizes,
                     pa.array([[{"start": a, "end": b} for a, b in sorted(r)] for r in runs],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     *[pa.array([sorted(s) for s in v], pa.list_(pa.string())) for v in (items, near)]],
                    names=["segment", "nth", "doc_id", "n_words", "runs", "items", "near_items"])

    return index.mapInArrow(run, (
        f"segment long, nth long, doc_id {kind}, n_words long, runs array<struct<start: long, end: long>>, "
        "items array<string>, near_items array<string>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, slop: int = 2,
                       min_percent: int = 5) -> DataFrame:
    """Which words of each document stand in a passage of ``benchmark``, one row per document.

    A passage is ``width`` consecutive words of an item, or a shorter item as a
    whole. Returns ``doc_id, n_words, n_hit`` (words inside any passage),
    ``n_items``, ``items_sha256`` (of the item ids as strings, sorted and
    comma-joined), ``near_items`` (items with a passage whose words all stand
    within ``slop`` words of their place) and ``contaminated`` (hits are at
    least ``min_percent`` percent of the words). Null and empty texts have no
    words and are clean; without items, all documents are. Repeated document
    rows and null ids give a row each.

    All texts are read once, into one index of the benchmark's words. The
    items are then searched for in blocks of ``BLOCK_ITEMS``, so the driver
    holds one block and the vocabulary of the benchmark.
    """
    number = {term: i for i, term in enumerate(benchmark_terms(benchmark))}
    index = stored(positional_index(docs, list(number), width + 2 * slop), "positional-index")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator()
    parts = []
    while (block := list(islice(rows, BLOCK_ITEMS))) or not parts:
        part = search_index(index, number, item_windows(block, width), slop)
        parts.append(stored(part, "found-passages") if len(block) == BLOCK_ITEMS else part)
    found = parts[0]
    if len(parts) > 1:
        found = reduce(DataFrame.unionByName, parts).groupBy("segment", "nth").agg(
            F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
            *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
              for c in ("items", "near_items")])
    # Runs are sorted by start: count what each adds beyond the furthest end so far.
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(r["end"] - F.greatest(r["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], r["end"]).alias("end")), lambda a: a["n"])
    return found.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "near_items",
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
        .alias("contaminated"))
