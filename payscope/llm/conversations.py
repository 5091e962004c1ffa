"""The prefix tree of a corpus of conversations, with counts for each shared beginning.

Conversations are dealt to shards in the order of their turns, so those that
begin alike meet in one shard however many they are. Each shard packs its
part of the tree into a double array and walks its conversations through it.
Only nodes on the edge of a shard can also lie in the next one; those are
merged in a last step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.common import stored

#: Distinct turns of distinct conversations in one shard, about.
SHARD_TURNS = 500_000
#: Ids written to one piece of a list that is hashed.
PIECE_IDS = 50_000
NOTHING = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """A tree in two arrays: the child of node ``s`` for label ``t`` is at ``base[s] + t``.

    ``check`` names the parent of each used place, so a step is one addition
    and one comparison. Node 0 is the root, and labels are dense numbers.
    """

    def __init__(self, parent: np.ndarray, label: np.ndarray):
        """Pack the nodes 1, 2, ... given by their ``parent`` (a smaller number) and ``label``."""
        n, labels = len(parent) + 1, int(label.max(initial=-1)) + 1
        self.base = np.zeros(n + labels + 1, np.int64)
        self.check = np.full(n + labels + 1, -1, np.int64)
        self.place = np.zeros(n, np.int64)  # where a node was packed
        self.check[0] = 0
        order = np.lexsort((label, parent))
        heads = np.flatnonzero(np.concatenate([[True], parent[order][1:] != parent[order][:-1]])) if len(parent) \
            else np.zeros(0, int)
        sizes = np.diff(np.append(heads, len(parent)))
        where = np.zeros(n, np.int64)  # each node's base, by node number
        # Large families first, by first fit; single children fill the gaps.
        for family in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")].tolist():
            children = order[heads[family]:heads[family] + sizes[family]]
            own = label[children]
            start = self._fit(own)
            where[parent[children[0]]] = start
            self.place[children + 1] = start + own
            self.check[start + own] = parent[children[0]]  # by node number until all are packed
        single = order[heads[sizes == 1]]
        free = self._free(len(single))
        where[parent[single]] = free - label[single]
        self.place[single + 1] = free
        self.check[free] = parent[single]
        used = np.flatnonzero(self.check >= 0)
        self.check[used] = self.place[self.check[used]]
        self.base[self.place] = where

    def _free(self, n: int) -> np.ndarray:
        free = np.flatnonzero(self.check < 0)
        if len(free) < n:
            self._grow(n)
            free = np.flatnonzero(self.check < 0)
        return free[:n]

    def _grow(self, n: int) -> None:
        self.base = np.append(self.base, np.zeros(n, np.int64))
        self.check = np.append(self.check, np.full(n, -1, np.int64))

    def _fit(self, own: np.ndarray) -> int:
        """The first base at which all labels ``own`` (in order) find a free place."""
        at = 0
        while True:
            free = self._free(at + 64)[at:] - own[0]
            for start in free.tolist():
                if start + own[-1] >= len(self.check):
                    self._grow(int(start + own[-1]) + len(self.check) // 2)
                if (self.check[start + own] < 0).all():
                    return start
            at += 64

    def step(self, node: np.ndarray, label: np.ndarray) -> np.ndarray:
        """The children of many nodes at once, -1 where a node has no such child."""
        child = self.base[node] + label
        inside = (child > 0) & (child < len(self.check))
        return np.where(inside & (self.check[np.where(inside, child, 0)] == node), child, -1)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id``, digests of its ``turns`` in order, the UTF-8 ``sizes`` of their texts, and a digest of all."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    listed = turns.select("conv_id", F.struct(F.col("turn"), digest.alias("digest"),
                                              F.octet_length(text).cast("long").alias("size")).alias("t")) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.size").alias("sizes"))


def hashed_ids(members: DataFrame) -> DataFrame:
    """For each ``end``: SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Ids are joined in pieces by many tasks, however many belong to one ``end``;
    what remains for one task is to hash the pieces in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, ids = None, []
        for batch in batches:
            rows = []
            for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != end or len(ids) == PIECE_IDS:
                    if ids:
                        rows.append((end, ids[0], ",".join(map(str, ids))))
                    end, ids = own, []
                ids.append(conv)
            yield made(rows, "end", "first", "piece")
        if ids:
            yield made([(end, ids[0], ",".join(map(str, ids)))], "end", "first", "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, code = None, None
        for batch in batches:
            rows = []
            for own, piece in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                if own == end:
                    code.update(b",")
                else:
                    if code:
                        rows.append((end, code.hexdigest()))
                    end, code = own, hashlib.sha256()
                code.update(piece.as_py().encode())
            yield made(rows, "end", "ends_sha256")
        if code:
            yield made([(end, code.hexdigest())], "end", "ends_sha256")

    def made(rows: list[tuple], *names: str) -> pa.RecordBatch:
        kinds = [pa.int64() if name == "first" else pa.string() for name in names]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))],
                                          names=list(names))

    pieces = members.select("end", "conv_id").repartitionByRange("end", "conv_id") \
        .sortWithinPartitions("end", "conv_id").mapInArrow(join, "end string, first long, piece string")
    return pieces.repartition("end").sortWithinPartitions("end", "first") \
        .mapInArrow(digest, "end string, ends_sha256 string")


NODES = ("key string, parent_key string, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def common_turns(a: list | None, b: list | None) -> int:
    """How many first turns two conversations share; -1 if one of them does not exist."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def shard_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """All nodes of one shard, with what its own conversations add to their counts.

    ``rows`` has distinct conversations (``turns, sizes, first, n, ends_sha256``),
    ``edges`` the last one of the shard before and the first of the one after.
    Nodes that also lie in one of those get a ``key``. A count that belongs to a
    node as such, not to its members, is left to the first shard that has it.
    """
    rows = rows.combine_chunks()
    turns = rows["turns"].combine_chunks()
    codes = turns.flatten().dictionary_encode()
    order = pc.array_sort_indices(codes.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    flat = rank[codes.indices.to_numpy()] if len(order) else np.zeros(0, np.int64)
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    length = pc.list_value_length(turns).to_numpy().astype(np.int64)
    start = np.cumsum(length) - length
    listed = flat.tolist()
    line = sorted(range(len(length)), key=lambda i: listed[start[i]:start[i] + length[i]])
    start, length = start[line], length[line]

    # In this order, a conversation adds a node for each turn after those it shares with the one before.
    shared = np.zeros(len(line), np.int64)
    open_ = np.arange(1, len(line))
    depth = 0
    while len(open_):
        open_ = open_[(length[open_] > depth) & (length[open_ - 1] > depth)]
        open_ = open_[flat[start[open_] + depth] == flat[start[open_ - 1] + depth]]
        depth += 1
        shared[open_] = depth
    added = length - shared
    first = np.cumsum(added) - added + 1  # number of the first node added; the root is 0
    total = int(added.sum()) + 1
    owner = np.repeat(np.arange(len(line)), added)
    at = np.arange(1, total) - first[owner] + shared[owner]  # which turn of its conversation a node is
    depths = np.append(0, at + 1)
    label = flat[start[owner] + at]
    weight = np.append(0, sizes[start[owner] + at])
    parent = np.arange(total - 1)
    heads = np.flatnonzero(added)
    by_depth = np.sort(depths * total + np.arange(total))
    before = by_depth[np.searchsorted(by_depth, shared[heads] * total + first[heads]) - 1] % total
    parent[first[heads] - 1] = before

    tree = DoubleArray(parent, label)
    number = np.zeros(len(tree.check), np.int64)
    number[tree.place] = np.arange(total)
    least = rows["first"].to_numpy()[line]
    members = rows["n"].to_numpy()[line]
    conv, count = np.full(total, np.iinfo(np.int64).max), np.zeros(total, np.int64)
    conv[0], count[0] = least.min(), members.sum()
    node, walking, depth = np.zeros(len(line), np.int64), np.arange(len(line)), 0
    while len(walking := walking[length[walking] > depth]):
        node[walking] = tree.step(node[walking], flat[start[walking] + depth])
        np.minimum.at(conv, number[node[walking]], least[walking])
        np.add.at(count, number[node[walking]], members[walking])
        depth += 1
    node = number[node]
    ends = np.full(total, None, object)
    ends[node] = rows["ends_sha256"].to_numpy(zero_copy_only=False)[line]

    # Nodes on the first and last path that lie in a neighbouring shard too.
    edge = edges.to_pylist()[0]
    texts = rows["turns"]
    ahead, behind = texts[line[0]].as_py(), texts[line[-1]].as_py()
    keys, owned, goes_on = np.full(total, None, object), np.ones(total, bool), np.zeros(total, bool)
    for path, last, marks, mark in ((ahead, common_turns(edge["before"], ahead), owned, False),
                                    (behind, common_turns(behind, edge["after"]), goes_on, True)):
        digest, place = hashlib.md5(), np.zeros(1, np.int64)
        labels = flat[start[0 if path is ahead else -1]:][:len(path)]
        for depth in range(last + 1):
            if depth:
                digest.update(path[depth - 1].encode())
                place = tree.step(place, labels[depth - 1:depth])
            keys[number[place]] = digest.hexdigest()
            marks[number[place]] = mark

    childless = np.ones(total, bool)
    childless[parent] = False
    leaves = (childless & ~goes_on).astype(np.int64)
    saved = (count - owned) * weight
    children = np.zeros(total, np.int64)
    np.add.at(children, parent, owned[1:].astype(np.int64))
    levels = np.argsort(depths, kind="stable")
    bounds = np.flatnonzero(np.diff(depths[levels])) + 1
    for level in np.split(levels, bounds)[:0:-1]:  # from the deepest up
        np.add.at(leaves, parent[level - 1], leaves[level])
        np.add.at(saved, parent[level - 1], saved[level])
    above = np.append(0, parent)
    parent_keys, parent_conv = keys[above], conv[above].astype(object)
    parent_keys[0] = parent_conv[0] = None
    return pa.table({"key": pa.array(keys, pa.string()), "parent_key": pa.array(parent_keys, pa.string()),
                     "depth": depths, "conv_id": conv, "parent_conv_id": pa.array(parent_conv, pa.int64()),
                     "n_convs": count, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
                     "ends_sha256": pa.array(ends, pa.string())})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, one row per node of their tree.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn`` (null
    first; equal ones in a fixed order). Null roles and texts are empty. Ids in
    ``conversations`` that have no turns are members of the root only, and null
    ids are left out. Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    below or at the node, ``saved_tokens`` (bytes that the subtree spares by
    storing each text once) and ``ends_sha256`` over the members that end at
    the node. No conversations give no rows.
    """
    sequences = turn_sequences(turns.where("conv_id is not null"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        sequences = ids.join(sequences, "conv_id", "left").select("conv_id", *[
            F.coalesce(c, F.array().cast(sequences.schema[c].dataType)).alias(c) for c in ("turns", "sizes")])
    sequences = stored(sequences.withColumn("end", F.md5(F.array_join("turns", "").cast("binary"))), "sequences")
    # Equal conversations go through the tree once.
    groups = sequences.groupBy("end").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    groups = groups.join(hashed_ids(sequences), "end").drop("end")
    distinct = stored(sequences.join(groups, F.col("conv_id") == F.col("first")).select(
        "turns", "sizes", "first", "n", "ends_sha256"), "distinct-sequences")
    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0]
    if total is None:
        return distinct.sparkSession.createDataFrame([], NODES).drop("key", "parent_key")
    shards = stored(distinct.repartitionByRange(-(-total // SHARD_TURNS), "turns")
                    .withColumn("shard", F.spark_partition_id()), "conversation-shards")
    line = Window.orderBy("shard")  # one row for each shard
    edges = shards.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high")).select(
        "shard", F.lag("high").over(line).alias("before"), F.lead("low").over(line).alias("after"))
    nodes = stored(shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(shard_nodes, NODES), "nodes")
    merged = stored(nodes.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in (
            "n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")),
        "merged-nodes")
    every = nodes.where("key is null").unionByName(merged)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")]
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return every.where("parent_key is null").select(*columns).unionByName(
        every.where("parent_key is not null").drop("parent_conv_id").join(above, "parent_key").select(*columns))
