"""Trie of conversations that begin alike: what they share, and what sharing saves.

Turns are encoded by a dictionary, so that a conversation is a list of numbers.
Distinct conversations are sorted and cut into range shards; each task builds a
ternary search tree of its shard and adds up members, leaves and savings from the
bottom.  Only nodes on a shard's outer paths can lie in other shards as well.
Their sums are merged by key, less what two neighbouring shards both counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.lookup import look_up
from quarry.staging import stage

#: Turns of distinct conversations in one shard, which one task holds as Python values.
SHARD_TURNS = 200_000
NOBODY = hashlib.sha256(b"").hexdigest()
PATH = "array<struct<edge binary, size long>>"
COUNTS = "depth int, lowest long, members long, children long, leaves long, saved long, ends string"


def encode_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, turns``, each turn with ``turn_id`` and ``size``.

    ``turns`` has ``conv_id, turn, role, text``; further columns play no part.
    Equal pairs of role and text get equal numbers; ``size`` is the text's UTF-8
    bytes.  A conversation is ordered by ``turn``, null first, then by role and
    text.  Null roles and texts count as empty, rows without ``conv_id`` are left
    out, and repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    named = F.concat(F.octet_length("role").cast("string"), F.lit(" "), "role", "text")
    placed = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        F.substring(F.unhex(F.sha2(named, 256)), 1, 16).alias("digest"),
        F.octet_length("text").cast("long").alias("size"),
    )
    placed = stage(placed, "placed-turns")
    dictionary = placed.groupBy("digest").agg(F.count("*").alias("copies"))
    # Staged, so that a number stays with its turn whatever is computed again.
    dictionary = stage(dictionary.select("digest", "copies", F.monotonically_increasing_id().alias("turn_id")), "turn-ids")
    encoded = look_up(placed, dictionary, "digest")
    in_order = F.array_sort(F.collect_list(F.struct("position", "turn_id", "size")))
    return encoded.groupBy("conv_id").agg(in_order.alias("turns"))


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest id, number and digest of all ids of each run of equal conversations.

    Rows come sorted by conversation and id; only a digest is kept of those read.
    """
    key, first, members, digest = None, 0, 0, hashlib.sha256()

    def row() -> pa.RecordBatch:
        values = [[first], [members], [digest.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["first", "members", "ends"])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, a, b = (batch.column(c).to_numpy() for c in ("conv_id", "a", "b"))
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        done = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True):
            own = ids[start:end].tolist()
            if key != (a[start], b[start]):
                if members:
                    done.append(row())
                key, first, members, digest = (a[start], b[start]), own[0], 0, hashlib.sha256()
            digest.update((("," if members else "") + ",".join(map(str, own))).encode())
            members += len(own)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if members:
        yield row()


def _medians(size: int) -> Iterator[int]:
    """All positions of a sorted list, the middle of every part before its halves."""
    parts = [(0, size)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


class SearchTree:
    """Ternary search tree: the next turns after a node form a binary search tree of their own."""

    def __init__(self) -> None:
        self.turns, self.sizes, self.parents, self.depths = [-1], [0], [-1], [0]
        self.below, self.lower, self.higher = [-1], [-1], [-1]
        self.members, self.lowest, self.ends = [0], [None], [None]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for values, value in (
            (self.turns, turn), (self.sizes, size), (self.parents, parent), (self.depths, self.depths[parent] + 1),
            (self.below, -1), (self.lower, -1), (self.higher, -1), (self.members, 0), (self.lowest, None), (self.ends, None),
        ):
            values.append(value)
        return len(self.turns) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a conversation, made if it is new."""
        node = 0
        for turn, size in zip(turns, sizes, strict=True):
            links, owner = self.below, node
            while (at := links[owner]) >= 0 and self.turns[at] != turn:
                links, owner = (self.lower if turn < self.turns[at] else self.higher), at
            if at < 0:
                at = links[owner] = self._add(turn, size, node)
            node = at
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        found = [node]
        while (node := self.parents[node]) >= 0:
            found.append(node)
        return found[::-1]

    def add_up(self) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and savings of every node; members and smallest ids rise to the parents too.

        A node is made after its parent, so going backwards meets children first.
        """
        children, leaves, saved = ([0] * len(self.turns) for _ in range(3))
        for node in range(len(self.turns) - 1, -1, -1):
            leaves[node] = leaves[node] or 1
            saved[node] += (self.members[node] - 1) * self.sizes[node]
            parent = self.parents[node]
            if parent >= 0:
                children[parent] += 1
                leaves[parent] += leaves[node]
                saved[parent] += saved[node]
                self.members[parent] += self.members[node]
                if self.lowest[parent] is None or self.lowest[node] < self.lowest[parent]:
                    self.lowest[parent] = self.lowest[node]
        return children, leaves, saved


def _grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard; those on its outer paths have a key in ``edge``, the root both paths."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if not rows:
        return
    tree, outer = SearchTree(), {}
    for at in _medians(len(rows)):
        row = rows[at]
        node = tree.insert(row["ids"], row["sizes"])
        tree.members[node], tree.lowest[node], tree.ends[node] = row["members"], row["first"], row["ends"]
        if at in (0, len(rows) - 1):
            outer[at] = node
    children, leaves, saved = tree.add_up()
    edges: list[bytes | None] = [None] * len(tree.turns)
    paths = []
    for at in (0, len(rows) - 1):
        prefix, path = xxhash.xxh3_128(), tree.path(outer[at])
        for node in path:
            if node:
                prefix.update(tree.turns[node].to_bytes(8, "little"))
            edges[node] = prefix.digest()
        paths.append([[{"edge": edges[n], "size": tree.sizes[n]} for n in path]] + [None] * (len(edges) - 1))
    above = [edges[p] if p >= 0 else None for p in tree.parents]
    parents = [tree.lowest[p] if p >= 0 else None for p in tree.parents]
    path_type = pa.list_(pa.struct([("edge", pa.binary()), ("size", pa.int64())]))
    columns = {
        "depth": pa.array(tree.depths, pa.int32()), "lowest": pa.array(tree.lowest, pa.int64()),
        "members": pa.array(tree.members, pa.int64()), "children": pa.array(children, pa.int64()),
        "leaves": pa.array(leaves, pa.int64()), "saved": pa.array(saved, pa.int64()), "ends": pa.array(tree.ends, pa.string()),
        "parent": pa.array(parents, pa.int64()), "edge": pa.array(edges, pa.binary()), "parent_edge": pa.array(above, pa.binary()),
        "shard": pa.array([TaskContext.get().partitionId()] * len(edges), pa.int32()),
        "first_path": pa.array(paths[0], path_type), "last_path": pa.array(paths[1], path_type),
    }
    yield from pa.table(columns).to_batches(max_chunksize=50_000)


def _counted_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that a shard's first conversation shares with the last one of the shard before."""
    for batch in batches:
        for row in batch.to_pylist():
            before, first = row["before"], row["first_path"]
            shared = next((i for i, (a, b) in enumerate(zip(before, first)) if a["edge"] != b["edge"]), min(len(before), len(first)))
            sizes = np.array([node["size"] for node in first[:shared]], dtype=np.int64)
            # The last conversation of the shard before, if it goes on in this one, is no leaf.
            gone = -1 if shared == len(before) else 0
            yield pa.RecordBatch.from_pydict(
                {
                    "edge": pa.array([node["edge"] for node in first[:shared]], pa.binary()),
                    "children": pa.array([-1] * (shared - 1) + [0], pa.int64()),
                    "leaves": pa.array([gone] * shared, pa.int64()),
                    "saved": pa.array(np.cumsum(sizes[::-1])[::-1]),
                }
            )


def build_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns`` as ``encode_turns`` gives
    them; ids must be unique and not null, and ``turns`` may be empty.  Columns:

    * ``conv_id``: the smallest id of the node's members, which begin with it;
    * ``depth``: its number of turns; ``parent_conv_id``: the parent's ``conv_id``;
    * ``n_convs``, ``n_children``: its members and its next nodes;
    * ``n_leaves``: nodes without children in its subtree, itself included;
    * ``saved_tokens``: over its subtree, the bytes of each node's last text for
      every member but one;
    * ``ends_sha256``: digest of the decimal ids, ascending and joined by commas,
      of the members that end here.

    Without any conversation there is no node.
    """
    ids = F.transform("turns", lambda t: t["turn_id"])
    rows = stage(
        conversations.select("conv_id", ids.alias("ids"), F.transform("turns", lambda t: t["size"]).alias("sizes")),
        "turn-lists",
    )
    keys = rows.select("conv_id", F.xxhash64("ids").alias("a"), F.xxhash64(F.lit(1), "ids").alias("b"))
    ends = keys.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = ends.mapInArrow(_digest_ends, "first long, members long, ends string")
    distinct = stage(rows.join(ends, F.col("conv_id") == F.col("first")).drop("conv_id"), "distinct-conversations")
    turns = distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0

    shards = distinct.repartitionByRange(-(-turns // shard_turns) or 1, "ids").sortWithinPartitions("ids")
    schema = f"{COUNTS}, parent long, edge binary, parent_edge binary, shard int, first_path {PATH}, last_path {PATH}"
    nodes = stage(shards.mapInArrow(_grow, schema), "trie-nodes")

    before = F.lag("last_path").over(Window.orderBy("shard"))
    meetings = nodes.where("depth = 0").select("first_path", before.alias("before")).where("before IS NOT NULL")
    twice = meetings.mapInArrow(_counted_twice, "edge binary, children long, leaves long, saved long")
    outer = nodes.where("edge IS NOT NULL").unionByName(twice, allowMissingColumns=True)
    merged = outer.groupBy("edge").agg(
        *[F.max(c).alias(c) for c in ("depth", "ends", "parent_edge")], F.min("lowest").alias("lowest"),
        *[F.sum(c).alias(c) for c in ("members", "children", "leaves", "saved")],
    )
    merged = stage(merged, "outer-nodes")

    own = ["depth", "lowest", "members", "children", "leaves", "saved", "ends"]
    inner = nodes.where("edge IS NULL")
    known = inner.where("parent_edge IS NULL").select(*own, "parent")
    root = merged.where("parent_edge IS NULL").select(*own, F.lit(None).cast("long").alias("parent"))
    below = inner.select(*own, "parent_edge").unionByName(merged.select(*own, "parent_edge")).where("parent_edge IS NOT NULL")
    parents = merged.select(F.col("edge").alias("parent_edge"), F.col("lowest").alias("parent"), F.col("children").alias("copies"))
    found = known.unionByName(root).unionByName(look_up(below, parents, "parent_edge").select(*own, "parent"))
    return found.select(
        F.col("lowest").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"),
    )
