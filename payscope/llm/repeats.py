"""Long passages that repeat between documents, kept only where they occur first.

Every window of ``length`` bytes is assigned to one anchor, the byte string
with the smallest hash inside it, so equal windows have equal anchors. Where an
anchor has the same bytes around it in an earlier document, its windows are
known to repeat. Anchors with several surroundings are looked at further: the
bytes around them are sorted as suffixes. Two suffixes are compared by hashes
of their prefixes, with a binary search for their common extension, and equal
ones are verified byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.common import discard, stored, text_bytes, text_columns

LENGTH = 50
#: Bytes of an anchor, at least 24. Longer ones are shared by chance less often but lie closer.
ANCHOR = 24
#: Distinct surroundings of one anchor that are sorted in one task.
SORTED_TOGETHER = 20_000
#: Anchors that a task gathers before it passes them on.
GATHERED = 400_000
#: Bytes of text whose anchors are compared in one task, about.
TEXT_TOGETHER = 8_000_000
#: Bytes of surroundings that are sorted at once, about, each taking up to 120 bytes of memory. All those of one
#: anchor are sorted at once, as long as they are no more than ``SORTED_TOGETHER``.
SORTED_BYTES = 1_000_000
PLACE = np.uint64((1 << 24) - 1)
CODE = np.uint64((1 << 48) - 1)
BASE = 0x9E3779B97F4A7C15
#: What is known of an anchor's place and how many bytes of it are moved. ``key`` is a hash of the bytes around it.
PLACE_BYTES = {"code": 6, "key": 8, "doc": 8, "at": 4, "anchor": 1, "windows": 1}
RUN_BYTES = {"doc": 8, "start": 4, "end": 4}
Columns = dict[str, np.ndarray]


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """A text's anchors: codes, places, the first and last window that each stands for, and a hash of those bytes."""
    n = len(text) - ANCHOR + 1
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 5
    if len(text) > int(PLACE):  # places are packed in 24 bits: take long texts in overlapping parts
        step = int(PLACE) - length
        parts = [(at, anchors(text[at:at + step + length - 1], length)) for at in range(0, len(text), step)]
        return tuple(np.concatenate([p[i] + (at if i in (1, 2, 3) else 0) for at, p in parts]) for i in range(5))
    eights = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).astype(np.uint64)
    code = eights[:n] * np.uint64(BASE)
    for at, factor in ((8, 0xD6E8FEB86659FD93), (16, 0xA0761D6478BD642F), (ANCHOR - 8, 0xE7037ED1A0B428DB)):
        code ^= code >> np.uint64(32)
        code += eights[at:at + n]
        code *= np.uint64(factor)
    code ^= code >> np.uint64(29)
    code *= np.uint64(BASE)
    least = (code & ~PLACE) | np.arange(n, dtype=np.uint64)
    width, have = length - ANCHOR + 1, 1
    while have < width:  # the least of `have` codes from each place on, until a window is covered
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    at = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    place = at[first]
    end = last + length - ANCHOR
    key = ((place - first) * length + last - first).astype(np.uint64)
    for part in (first, *(np.minimum(first + step, end) for step in range(ANCHOR, 2 * (length - ANCHOR), ANCHOR)), end):
        key = (key ^ (key >> np.uint64(31)) ^ code[part]) * np.uint64(0xD6E8FEB86659FD93)
    return ((code[place] >> np.uint64(16)) & CODE).astype(np.int64), place, first, last, key.view(np.int64)


def packed(columns: Columns, sizes: dict[str, int]) -> bytes:
    """The low bytes of all columns, equal places together so that they compress well."""
    return b"".join(columns[name].view(np.uint8).reshape(-1, columns[name].itemsize)[:, :size].T.tobytes()
                    for name, size in sizes.items())


def unpacked(rows: pd.Series, sizes: dict[str, int]) -> Columns:
    """The columns of several packed rows, one after another."""
    width = sum(sizes.values())
    ends = np.cumsum([0, *(len(row) // width for row in rows)])
    columns = {name: np.zeros((ends[-1], 8), np.uint8) for name in sizes}
    for row, start, end in zip(rows, ends[:-1], ends[1:], strict=True):
        data, at = np.frombuffer(row, np.uint8).reshape(width, -1) if end > start else np.zeros((width, 0)), 0
        for name, size in sizes.items():
            columns[name][start:end, :size] = data[at:at + size].T
            at += size
    return {name: column.view("<i8").ravel() for name, column in columns.items()}


def picked(columns: Columns, which: np.ndarray) -> Columns:
    return {name: column[which] for name, column in columns.items()}


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column; the first row does."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def known_repeats(places: Columns) -> tuple[Columns, Columns]:
    """Runs of bytes whose surroundings an earlier document has too, and all other places, by code and key."""
    places = picked(places, np.lexsort((places["doc"], places["key"], places["code"])))
    new = changes(places["code"], places["key"])
    later = places["doc"] > places["doc"][new][np.cumsum(new) - 1]
    found = picked(places, later)
    found = picked(found, np.lexsort((found["at"], found["doc"])))
    end = found["at"] + found["windows"] - 1 + LENGTH
    new = changes(found["doc"])
    new[1:] |= found["at"][1:] > end[:-1]
    first = np.flatnonzero(new)
    runs = {"doc": found["doc"][first], "start": found["at"][first], "end": end[np.append(first[1:], len(end))[
        :len(first)] - 1]}
    return runs, picked(places, ~later)


def settled_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Runs that an earlier document is known to have, and anchors with several surroundings.

    A run has ``doc_id, start, end``. An anchor has ``doc_id``, the first
    document with these bytes around it, ``code``, how many surroundings
    (``several``) the code has, the places ``ats`` where they begin, and where
    in them the ``anchor`` stands for how many ``windows``.

    Anchors travel packed, a row for each range of codes, so there are few
    rows however many anchors there are. Of equal surroundings that a task
    meets together only those of the first document travel, so a passage that
    very many documents share does not pile up where its code is settled.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, total = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                code, place, first, last, key = anchors(text.as_py())
                parts.append({"code": code, "key": key, "doc": np.full(len(code), doc, np.int64), "at": first,
                              "anchor": place - first, "windows": last - first + 1})
                total += len(code)
                if total > GATHERED:
                    yield dealt(parts)
                    parts, total = [], 0
        if total:
            yield dealt(parts)

    def dealt(parts: list[Columns]) -> pa.RecordBatch:
        runs, places = known_repeats({name: np.concatenate([p[name] for p in parts]) for name in PLACE_BYTES})
        bucket = places["code"] % buckets
        order = np.argsort(bucket, kind="stable")
        places, bucket = picked(places, order), bucket[order]
        starts = np.flatnonzero(changes(bucket))
        rows = [(int(bucket[a]), packed(picked(places, slice(a, b)), PLACE_BYTES), b"")
                for a, b in zip(starts, np.append(starts[1:], len(bucket)), strict=True)]
        if len(runs["doc"]):
            rows.append((int(runs["doc"][0] % buckets), b"", packed(runs, RUN_BYTES)))
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(
            zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
            names=["bucket", "places", "runs"])

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        runs, places = known_repeats(unpacked(rows["places"], PLACE_BYTES))
        runs = pd.concat([pd.DataFrame(runs), pd.DataFrame(unpacked(rows["runs"], RUN_BYTES))])
        new = changes(places["code"], places["key"])
        code = np.cumsum(changes(places["code"])) - 1
        several = np.bincount(code[new], minlength=1)[code]
        several, new, places = several[several > 1], new[several > 1], picked(places, several > 1)
        first = np.flatnonzero(new)
        own = picked(places, first)
        return pd.concat([runs.rename(columns={"doc": "doc_id"}).assign(ats=None), pd.DataFrame({
            "doc_id": own["doc"], "code": own["code"], "several": several[first],
            "ats": pd.Series(np.split(places["at"], first[1:]) if len(first) else [], dtype=object),
            "anchor": own["anchor"], "windows": own["windows"]})]).astype(
                dict.fromkeys(("start", "end", "code", "several", "anchor", "windows"), "Int64"))

    return docs.select("doc_id", text_bytes().alias("text")) \
        .mapInArrow(gather, "bucket int, places binary, runs binary").groupBy("bucket").applyInPandas(settle, (
            "doc_id long, start long, end long, code long, several long, ats array<long>, anchor long, windows long"))


class HashedText:
    """Bytes with prefix hashes, so that any two substrings can be compared at once."""

    def __init__(self, data: bytes):
        self.bytes = np.frombuffer(data, np.uint8)
        n = len(data) + 1
        power = np.full(n, BASE, np.uint64)
        power[0] = 1
        self.prefix = np.zeros(n, np.uint64)
        self.back = np.full(n, pow(BASE, -1, 2 ** 64), np.uint64)
        self.back[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.back, out=self.back)
        np.cumsum((self.bytes.astype(np.uint64) + np.uint64(1)) * power[:-1], out=self.prefix[1:])

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """The length of the common prefix of the suffixes at ``a`` and ``b``, up to ``most``."""
        def equal(n: np.ndarray | int) -> np.ndarray:
            return (self.prefix[a + n] - at_a) * back_a == (self.prefix[b + n] - at_b) * back_b

        at_a, at_b, back_a, back_b = self.prefix[a], self.prefix[b], self.back[a], self.back[b]
        common = np.where(equal(most), most, 0)
        rest = np.flatnonzero(common == 0)
        a, b, at_a, at_b, back_a, back_b = (v[rest] for v in (a, b, at_a, at_b, back_a, back_b))
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most - 1)
        for _ in range(int(most).bit_length()):
            middle = (low + high + 1) // 2
            same = equal(middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        common[rest] = low
        return common

    def before(self, a: np.ndarray, b: np.ndarray, most: int, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` where they are equal."""
        common = self.common(a, b, most)
        at = np.minimum(common, most - 1)
        return np.where(common == most, ties, self.bytes[a + at] < self.bytes[b + at])


def sort_suffixes(text: HashedText, suffixes: np.ndarray, groups: np.ndarray, most: int) -> np.ndarray:
    """Mergesort of ``suffixes`` by their first ``most`` bytes, within each of the sorted ``groups``.

    All groups are merged at the same time. In each pass a suffix finds its
    place in the neighbouring run by binary search.
    """
    suffixes = suffixes.copy()
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    size = np.diff(np.append(first, len(groups)))
    start, end = np.repeat(first, size), np.repeat(first + size, size)
    run = 1
    while run < size.max(initial=0):
        at = np.flatnonzero(end - start > run)  # other groups are sorted
        own = (at - start[at]) // run
        other = start[at] + (own ^ 1) * run
        low, high = np.minimum(other, end[at]), np.minimum(other + run, end[at])
        begin, right = low.copy(), own % 2 == 1
        while (open_ := low < high).any():
            middle = (low + high) // 2
            there = np.zeros(len(at), bool)
            # Of equal suffixes, those of the left run come first.
            there[open_] = text.before(suffixes[middle[open_]], suffixes[at[open_]], most, right[open_])
            low, high = np.where(open_ & there, middle + 1, low), np.where(open_ & ~there, middle, high)
        place = start[at] + own // 2 * 2 * run + (at - start[at]) % run + low - begin
        merged = suffixes[at]
        suffixes[place] = merged
        run *= 2
    return suffixes


def earlier_runs(rows: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """For each surrounding of an anchor: the runs of its windows that an earlier document has.

    ``rows`` has ``doc_id, code, ats, anchor, windows, around``: the bytes
    ``around`` an anchor, how many windows start there, where the anchor
    stands, and the first document with exactly these bytes.
    """
    rows = rows.reset_index(drop=True)
    text = HashedText(b"".join(rows["around"]))
    n = rows["windows"].to_numpy(np.int64)
    begin = np.concatenate([[0], np.cumsum(rows["around"].map(len).to_numpy(np.int64))[:-1]])
    row = np.repeat(np.arange(len(rows)), n)
    window = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    # Equal windows have their anchor at the same distance.
    group = np.unique(rows["code"].to_numpy(np.int64), return_inverse=True)[1][row] * (length + 1) \
        + rows["anchor"].to_numpy(np.int64)[row] - window
    order = np.argsort(group, kind="stable")
    start = (begin[row] + window)[order]
    group = group[order]
    owner = np.zeros(len(text.bytes), np.int64)  # which of the windows starts at a byte
    owner[start] = order
    start = sort_suffixes(text, start, group, length)
    same = np.zeros(len(start), bool)
    near = np.flatnonzero(group[1:] == group[:-1]) + 1
    near = near[text.common(start[near - 1], start[near], length) == length]
    for at in range(0, len(near), 100_000):  # verify what the hashes call equal
        part = near[at:at + 100_000]
        same[part] = (text.bytes[start[part][:, None] + np.arange(length)]
                      == text.bytes[start[part - 1][:, None] + np.arange(length)]).all(axis=1)
    classes = np.flatnonzero(~same)
    docs = rows["doc_id"].to_numpy(np.int64)[row]
    least = np.minimum.reduceat(docs[owner[start]], classes) if len(classes) else docs
    first = np.empty(len(row), np.int64)
    first[owner[start]] = np.repeat(least, np.diff(np.append(classes, len(start))))
    earlier = first < docs
    edge = np.flatnonzero(changes(row, earlier))
    last = np.append(edge[1:], len(row))[:len(edge)] - 1
    edge, last = edge[earlier[edge]], last[earlier[edge]]
    return pd.DataFrame({"doc_id": docs[edge], "ats": rows["ats"].to_numpy()[row[edge]],
                         "start": window[edge], "end": window[last]})


def earlier_runs_in_turn(rows: pd.DataFrame) -> pd.DataFrame:
    """:func:`earlier_runs` of a few anchors after another, so that memory does not grow with ``rows``."""
    rows = rows.sort_values("code", kind="stable")
    size = np.cumsum(rows["around"].map(len).to_numpy(np.int64))
    part = pd.Series(size // SORTED_BYTES, rows.index).groupby(rows["code"]).transform("min")
    return pd.concat([earlier_runs(own) for _, own in rows.groupby(part)])


def compressed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, each compressed by itself: moved texts then take a third less than in blocks."""
    def make():
        pack = zstandard.ZstdCompressor(level=1).compress
        return lambda texts: [list(map(pack, texts))]

    return text_columns(docs, ["doc_id"], "text binary", make)


def sorted_runs(docs: DataFrame, places: DataFrame, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """``doc_id, start, end`` of what earlier documents have around anchors with several surroundings."""
    # The list of ids alone is small enough to be broadcast more often, which spares moving other texts.
    ids = stored(places.select("doc_id").distinct().sort("doc_id"), "anchored-ids")
    wanted = places.groupBy("doc_id").agg(F.collect_list(
        F.struct("code", "several", "ats", "anchor", "windows")).alias("places"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            every, rows = batch.column(2), batch.column(2).flatten()
            row = np.repeat(np.arange(batch.num_rows), every.value_lengths().to_numpy())
            columns = [rows.field(name) for name in ("code", "several", "ats", "anchor", "windows")]
            texts = list(map(unpack, batch.column(1).to_pylist()))
            around = [texts[i][at[0]:at[0] + n - 1 + LENGTH] for i, at, n in zip(
                row.tolist(), columns[2].to_pylist(), columns[4].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns, pa.array(
                around, pa.binary())], names=["doc_id", "code", "several", "ats", "anchor", "windows", "around"])

    around = stored(compressed(docs.join(ids, "doc_id", "left_semi")).join(wanted, "doc_id").mapInArrow(cut_out, (
        "doc_id long, code long, several long, ats array<long>, anchor long, windows long, around binary")),
        "around-anchors")
    size = around.agg(F.sum(F.length("around"))).first()[0] or 0
    together = around.where(F.col("several") <= sorted_together).drop("several") \
        .groupBy(F.pmod(F.xxhash64("code"), F.lit(size // SORTED_BYTES + 1)).alias("bucket")) \
        .applyInPandas(earlier_runs_in_turn, "doc_id long, ats array<long>, start long, end long")
    # An anchor with too many surroundings for one task: its windows are compared as rows.
    windows = around.where(F.col("several") > sorted_together).select("doc_id", "code", "ats", "around", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("start")) \
        .withColumn("window", F.expr(f"substring(around, cast(start + 1 AS INT), {LENGTH})"))
    firsts = windows.groupBy("code", "window").agg(F.min("doc_id").alias("found"))
    single = windows.join(firsts, ["code", "window"]).where("found < doc_id").select(
        "doc_id", "ats", "start", F.col("start").alias("end"))
    runs = stored(together.unionByName(single).select("doc_id", "start", "end", F.explode("ats").alias("at")).select(
        "doc_id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end") + LENGTH).alias("end")),
        "sorted-runs")
    discard(around, ids)
    return runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 50-byte string that also starts in an earlier document.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs),
    ``kept_sha256`` and the ``kept`` bytes. Earlier means a smaller id; strings
    are judged on the texts as given, as UTF-8 bytes, and never reach across
    two documents. Null texts are empty, and nothing is removed from texts
    under 50 bytes. Ids must be unique integers; rows without one are kept
    whole. An empty table gives no rows.
    """
    source = docs.select("doc_id", "text")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Whole copies are removed entirely, and what they hold is found in the first of them.
    whole = source.where("doc_id is not null and octet_length(text) >= 50") \
        .select("doc_id", F.md5(text_bytes()).alias("__key"))
    first = whole.groupBy("__key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(whole.join(first, "__key").where("first < doc_id").select("doc_id").sort("doc_id"), "copies")
    others = source.where("doc_id is not null").join(copies, "doc_id", "left_anti")
    settled = stored(settled_anchors(others, size // TEXT_TOGETHER + 1), "settled-anchors")
    found = sorted_runs(others, settled.where("code is not null").drop("start", "end"))
    runs = stored(settled.where("code is null").select("doc_id", "start", "end").unionByName(found)
                  .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")),
                  "repeated-runs")
    discard(settled, found)
    # Texts without repeats need not be moved, as long as the list of the others can be broadcast.
    ids = stored(runs.select("doc_id").sort("doc_id"), "repeating-ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = []
                for data, found in zip(part.column(1), part.column(2).to_pylist(), strict=True):
                    text, kept, end, spans = data.as_py(), [], 0, 0
                    text = text if found is None else unpack(text)
                    for run in found or ():
                        if run["start"] > end or not spans:
                            kept.append(text[end:run["start"]])
                            spans += 1
                        end = max(end, min(run["end"], len(text)))
                    rest = b"".join([*kept, text[end:]])
                    made.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
                yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(v, t) for v, t in zip(
                    zip(*made, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()),
                    strict=True)]], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    none = F.lit(None).cast(runs.schema["runs"].dataType).alias("runs")
    rest = source.join(copies, "doc_id", "left_anti")
    texts = compressed(source.join(ids, "doc_id", "left_semi")).join(runs, "doc_id").unionByName(
        rest.join(ids, "doc_id", "left_anti").select("doc_id", text_bytes().alias("text"), none))
    size = F.octet_length("text").cast("long")
    return texts.mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").unionByName(
        source.join(copies, "doc_id", "left_semi").select(
            "doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
            F.sha2(F.lit(""), 256).alias("kept_sha256"), F.lit("").cast("binary").alias("kept")))
