"""How the tokens of two vocabularies correspond on the same texts.

Both tokenizers cut a text before each single space, so a worker encodes each
distinct piece between such places once. Most links join tokens of the same
bytes. Those are known from the vocabularies alone and are counted in one
vector as long as the vocabulary; only the others are moved as pairs.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from payscope.llm.common import stored, text_bytes

#: UTF-8 bytes of the texts that are aligned together, unless one is longer.
BLOCK_BYTES = 2_000_000
#: Pieces remembered by a worker process before it starts afresh.
REMEMBERED_PIECES = 300_000
#: Links of one group that are listed singly; in larger groups equal ones are counted first.
LINKS_AT_ONCE = 1000
#: Places where both vocabularies end a token: before a space between two other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")


def byte_symbols() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Aligns texts between a byte-level vocabulary A and a sentence-piece vocabulary B."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=path_b)
        symbols = byte_symbols()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, code in self.a.get_vocab().items():
            self.bytes_a[code] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) \
                else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        # With a space inside a token of B, texts could not be cut.
        self.cut = not any("▁" in p.lstrip("▁") for p in pieces)
        # For each token of A, that of B with the same bytes; pieces are used before single bytes.
        same = {data: i for i, data in reversed(list(enumerate(self.bytes_b))) if self.b.is_byte(i)}
        same |= {data: i for i, data in reversed(list(enumerate(self.bytes_b)))
                 if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_unused(i))}
        self.same = np.array([same.get(data, -1) for data in self.bytes_a])
        self.length_a, self.length_b = (np.array(list(map(len, b))) for b in (self.bytes_a, self.bytes_b))
        # Tokens as they are written in a list of groups, with the mark that follows.
        self.written = [f"{i}{mark}" for n, marks in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                        for mark in marks for i in range(n)]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, texts: list[str]) -> list[list[tuple[bytes, bytes] | None]]:
        """The ids of A and B for each piece of each text, None where a vocabulary changes its bytes."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        cut = [(CUT.split(t) if self.cut else [t]) if t else [] for t in texts]
        self.learn([p for p in {p for pieces in cut for p in pieces} if p not in self.known])
        return [list(map(self.known.__getitem__, pieces)) for pieces in cut]

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces``, each of which follows a space."""
        for at in range(0, len(pieces), 10_000):
            part = pieces[at:at + 10_000]
            codes = self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False)
            for piece, code, ids_b in zip(part, codes, self.b.encode(part, num_threads=1), strict=True):
                ids_a = code.ids
                data = b"".join([self.bytes_a[i] for i in ids_a])
                same = data == b"".join([self.bytes_b[i] for i in ids_b]) == b" " + piece.encode()
                self.known[piece] = (array("I", ids_a).tobytes(), array("I", ids_b).tobytes()) if same else None


@functools.cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One per worker process, so what a task has aligned helps the next."""
    return Aligner(path_a, path_b)


def packed(values, kind: str) -> bytes:
    return np.asarray(values, kind).tobytes()


def ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place in ranges of ``sizes``: the range, and the place within it."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, pair of ids and number of occurrences of all links; groups have ``n_a`` and ``n_b`` tokens in a row."""
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    small = np.flatnonzero(n_a * n_b <= LINKS_AT_ONCE)
    group, at = ranges((n_a * n_b)[small])
    group = small[group]
    pair = ids_a[first_a[group] + at // n_b[group]] << 32 | ids_b[first_b[group] + at % n_b[group]]
    found = [(group, pair, np.ones(len(group), np.int64))]
    for g in np.flatnonzero(n_a * n_b > LINKS_AT_ONCE).tolist():  # long runs of few different tokens
        (a, times_a), (b, times_b) = (np.unique(ids[first[g]:first[g] + n[g]], return_counts=True) for ids, first, n in (
            (ids_a, first_a, n_a), (ids_b, first_b, n_b)))
        pair = (a[:, None] << 32 | b).ravel()
        found.append((np.full(len(pair), g), pair, np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def align_block(own: Aligner, texts: list[str | None]) -> tuple[list[tuple], dict, np.ndarray, np.ndarray]:
    """Align ``texts`` together.

    Returns a row per text (counts and hash of its groups), how often each text
    has each link (as arrays ``text, link, n``), the links as pairs of ids, and
    how many texts have each.
    """
    codes = [[] if None in c else c for c in own.encode(texts)]
    rows = [(0, 0, 0, 0, "")] * len(texts)
    data = [[b"".join([x[side] for x in c]) for c in codes] for side in (0, 1)]
    ids_a, ids_b = (np.frombuffer(b"".join(d), "<u4").astype(np.int64) for d in data)
    size_a, size_b = (np.array([len(x) // 4 for x in d], np.int64) for d in data)
    # Both cover the same bytes, so tokens that end together end a group.
    end_a, end_b = np.cumsum(own.length_a[ids_a]), np.cumsum(own.length_b[ids_b])
    at = np.searchsorted(end_b, end_a)
    last_a = np.flatnonzero(end_b[at] == end_a)
    last_b = at[last_a]
    n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text = np.repeat(np.arange(len(texts)), size_a)[last_a]

    # All tokens in the order in which the groups are written.
    place_a = np.arange(len(ids_a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
    place_b = np.arange(len(ids_b)) + np.repeat(np.cumsum(n_a), n_b)
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[place_a], written[place_b] = ids_a, ids_b + 2 * len(own.length_a)
    written[place_a[last_a]] += len(own.length_a)
    written[place_b[last_b]] += len(own.length_b)

    group, pair, n = group_links(ids_a, ids_b, n_a, n_b)
    pairs, link = np.unique(pair, return_inverse=True)
    key = text[group] * max(len(pairs), 1) + link
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.diff(key[order], prepend=-1))
    n = np.add.reduceat(n[order], heads) if len(heads) else n
    owner, link = np.divmod(key[order][heads], max(len(pairs), 1))
    n_groups = np.bincount(text, minlength=len(texts)).tolist()
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, owner, n)
    end = np.cumsum(size_a + size_b).tolist()
    for i, (a, b) in enumerate(zip(size_a.tolist(), size_b.tolist(), strict=True)):
        if a:
            groups = "".join([own.written[w] for w in written[end[i] - a - b:end[i]].tolist()])[:-1]
            rows[i] = a, b, n_groups[i], int(n_links[i]), hashlib.sha256(groups.encode()).hexdigest()
    return rows, {"text": owner, "link": link, "n": n}, np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1), \
        np.bincount(link, minlength=len(pairs))


BLOCKS = ("block long, docs array<struct<doc_id: {}, n_a: long, n_b: long, n_groups: long, n_links: long, "
          "groups_sha256: string>>, text binary, link binary, n binary, same binary, pairs array<long>, "
          "texts array<long>, vector array<long>")


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align the tokens of each whole text between two vocabularies.

    ``path_a`` is a byte-level vocabulary for ``tokenizers``, ``path_b`` a
    model for ``sentencepiece``; both encode the text after a space. Tokens are
    cut into groups wherever both end at the same byte, and all tokens of A in
    a group are linked with all of B. Returns for each row ``doc_id, n_a, n_b``
    (tokens), ``n_groups, n_links``, ``n_best`` (links that are the most common
    of their A token, by texts that have them), ``count_sum`` (over all links,
    the number of texts that have the same one) and ``groups_sha256`` of the
    groups as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a
    vocabulary does not give back unchanged, have no tokens: zeros and an empty
    string. Repeated rows and rows without an id count as texts of their own.
    """
    size_a = len(aligner(path_a, path_b).bytes_a)
    kind = docs.schema["doc_id"].dataType
    schema = BLOCKS.format(kind.simpleString())
    names = [c.split()[0] for c in ("block", "docs", "text", "link", "n", "same", "pairs", "texts", "vector")]
    doc_type = pa.struct([("doc_id", to_arrow_type(kind)), *[(c, pa.int64()) for c in (
        "n_a", "n_b", "n_groups", "n_links")], ("groups_sha256", pa.string())])
    types = [pa.int64(), pa.list_(doc_type), *[pa.binary()] * 4, *[pa.list_(pa.int64())] * 3]

    def made(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(path_a, path_b)
        vector = np.zeros(size_a, np.int64)  # texts that link a token of A with that of the same bytes
        block = TaskContext.get().partitionId() << 32
        for ids, texts in blocks(batches):
            rows, uses, pairs, n_texts = align_block(own, texts)
            equal = own.same[pairs[:, 0]] == pairs[:, 1]
            vector[pairs[equal, 0]] += n_texts[equal]
            # Links are numbered by id of A if of equal bytes, and after those in the order of ``pairs``.
            number = np.where(equal, pairs[:, 0], size_a + np.cumsum(~equal) - 1)
            yield made(block, [{"doc_id": i, **dict(zip(doc_type.names[1:], r, strict=True))}
                               for i, r in zip(ids, rows, strict=True)],
                       packed(uses["text"], "<u4"), packed(number[uses["link"]], "<u4"), packed(uses["n"], "<u4"),
                       packed(pairs[~equal, 0], "<u4"), (pairs[~equal, 0] << 32) | pairs[~equal, 1],
                       n_texts[~equal], None)
            block += 1
        yield made(block, None, None, None, None, None, None, None, vector)

    aligned = stored(docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, schema), "aligned")
    # Both vectors have one number for each id of A, whatever the size of the corpus.
    equal = vector_of(aligned.where("vector is not null").select(F.posexplode("vector").alias("a", "n"))
                      .where("n > 0").groupBy("a").agg(F.sum("n").alias("n")), size_a)
    pairs = stored(aligned.where("size(pairs) > 0").select(
        "block", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "p"))
        .select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.texts").alias("n")), "irregular-pairs")
    counts = stored(pairs.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    best = np.maximum(equal, vector_of(counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(
        F.max("n").alias("n")), size_a))
    known = pairs.drop("n").join(counts, "pair").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("at", "n"))).alias("counts"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text, link, n, own_a = (np.frombuffer(batch.column(c)[i].as_py(), "<u4").astype(np.int64)
                                        for c in ("text", "link", "n", "same"))
                others = np.array(batch.column("counts")[i].as_py() or [], np.int64)
                count = np.concatenate([equal, others])[link]
                most = np.concatenate([best, best[own_a]])[link]
                docs = batch.column("docs")[i].values
                sums = [np.zeros(len(docs), np.int64) for _ in range(2)]
                np.add.at(sums[0], text, np.where(count == most, n, 0))
                np.add.at(sums[1], text, n * count)
                *known, groups = docs.flatten()
                yield pa.RecordBatch.from_arrays([*known, *map(pa.array, sums), groups], names=[
                    "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.where("docs is not null").select("block", "docs", "text", "link", "n", "same").join(
        known.select("block", F.col("counts.n").alias("counts")), "block", "left").drop("block").mapInArrow(
        finish, f"doc_id {kind.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                "count_sum long, groups_sha256 string")


def vector_of(rows: DataFrame, size: int) -> np.ndarray:
    """A vector of ``size`` from rows ``a, n``, one at most for each place."""
    found = rows.toPandas()
    vector = np.zeros(size, np.int64)
    vector[found["a"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return vector


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a task, in lists of about ``BLOCK_BYTES``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_py()
            if size and size + len(data) > BLOCK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc)
            texts.append(data.decode())
            size += len(data)
    if ids:
        yield ids, texts
