"""Packing documents into fixed-length token sequences by their length histogram."""

from __future__ import annotations

import bisect
import zlib
from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import stored, text_columns
from payscope.llm.tokens import encoder

PIECE = "start: long, length: long, ids_crc32: long"


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Every document's ids, closed by ``end_id`` and cut every ``size`` ids.

    One row per piece, with the checksum of its ids (unsigned, over
    little-endian 32-bit ids). An empty or null text is one piece of one id.
    """
    end = end_id.to_bytes(4, "little")

    def make():
        encode = encoder(tokenizer_path)

        def pieces(texts):
            ids = [code + end for code in encode(texts)]
            return [[len(code) // 4 for code in ids],
                    [[{"start": at // 4, "length": len(code[at:at + 4 * size]) // 4,
                       "ids_crc32": zlib.crc32(code[at:at + 4 * size])}
                      for at in range(0, len(code), 4 * size)] for code in ids]]

        return pieces

    cut = text_columns(docs, ["doc_id"], f"doc_tokens long, piece array<struct<{PIECE}>>", make)
    return cut.select("doc_id", "doc_tokens", F.inline("piece"))


def shortest_pack_first(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Packing patterns for a histogram of lengths: ``(sequences, lengths in order)``.

    Lengths are placed longest first, each into the sequences that are
    shortest so far, or into new ones where none has room. All sequences of
    one pattern are handled at once, so the work follows the number of
    distinct lengths, not of pieces.
    """
    packs, rooms = {}, []  # patterns by the room left in them; those rooms in ascending order
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if rooms and rooms[-1] >= length:
                room = rooms[-1]
                n, pattern = packs[room].pop()
                if n > left:
                    packs[room].append((n - left, pattern))
                if not packs[room]:
                    del packs[room]
                    rooms.pop()
            else:  # as many new sequences as this length can fill up
                room, pattern, n = size, [], -(-left // (size // length))
            n = min(n, left)
            left -= n
            if room - length not in packs:
                packs[room - length] = []
                bisect.insort(rooms, room - length)
            packs[room - length].append((n, [*pattern, length]))
    return [entry for entries in packs.values() for entry in entries]


def pack(pieces: DataFrame, size: int, ranked_together: int = 100_000) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``, gapless from 0.

    Only the histogram of lengths (at most ``size`` rows) reaches the driver.
    Pieces are joined to the patterns by their rank among pieces of equal
    length. Ranks are counted within hashed buckets of about
    ``ranked_together`` pieces first, so no length is sorted in one task.

    A slot takes a range of ranks. Ranks are cut into as many blocks as their
    length has slots, and slots are joined by block: whatever the ranges, a
    length with n pieces then meets under 3 n slots.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, used, base = [], dict.fromkeys(counts, 0), 0
    for n, pattern in shortest_pack_first(counts, size):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], used[length] + n, base - used[length], offset))
            used[length] += n
            offset += length
        base += n
    per_length = Counter(slot[0] for slot in slots)
    lengths = spark.createDataFrame(
        [(length, n // ranked_together + 1, -(-n // per_length[length])) for length, n in counts.items()],
        "length long, __buckets long, __width long")
    slots = spark.createDataFrame(slots, "length long, __from long, __to long, __shift long, offset long") \
        .join(F.broadcast(lengths), "length").withColumn("__block", F.explode(F.sequence(
            F.expr("__from div __width"), F.expr("(__to - 1) div __width")))).drop("__buckets", "__width")
    order = ["doc_id", "start", "ids_crc32"]
    keyed = pieces.join(F.broadcast(lengths), "length") \
        .withColumn("__bucket", F.pmod(F.xxhash64(*order), F.col("__buckets")))
    before = Window.partitionBy("length").orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("length", "__bucket").agg(F.count("*").alias("__n")).select(
        "length", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("length", "__bucket").orderBy(*order)
    ranked = keyed.withColumn("__row", F.row_number().over(within)) \
        .join(starts, ["length", "__bucket"]) \
        .withColumn("__rank", F.col("__before") + F.col("__row") - 1) \
        .withColumn("__block", F.expr("__rank div __width"))
    # At most a few slots per length and `size` lengths: bounded, so it is broadcast.
    return ranked.join(F.broadcast(slots), ["length", "__block"]) \
        .where((F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                (F.col("__shift") + F.col("__rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``. Repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, size, end_id), "token-pieces")
    return pack(pieces, size)
