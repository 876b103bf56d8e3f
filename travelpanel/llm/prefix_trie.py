"""The trie of all conversations by their first turns, for sharing what they have in common.

Conversations are sorted and dealt into ranges, the shards. All members of a node then stand in
a row, so only a node on the path to a border between two shards can have members in several.
These nodes are the skeleton: every task gets it, finishes all other nodes of its own shard,
and hands in what it knows about the skeleton's. Their parts are added up by node, then from the
deepest to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from travelpanel.session import materialize

#: Bytes by which a turn is known.
WIDTH = 16
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PARTS = (
    "skeleton int, above int, shard int, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, bytes long, ends array<long>"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the fingerprints of its turns) and ``sizes`` (the UTF-8 bytes of their texts).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null first, then by role
    and fingerprint; every row is a turn, repeated ones too. A null role or text is empty; rows without
    ``conv_id`` are left out. Ids that only ``conversations`` has get an empty path.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.left(F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), F.concat(role, text)), 256), F.lit(2 * WIDTH))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), mark.alias("mark"), F.octet_length(text).cast("long").alias("size")).alias("said")
    )
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    if conversations is not None:
        said = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(said, "conv_id", "left")
        said = said.withColumn("said", F.coalesce("said", F.array().cast(said.schema["said"].dataType)))
    return said.select("conv_id", F.unhex(F.array_join("said.mark", "")).alias("path"), F.col("said.size").alias("sizes"))


def skeleton_of(borders: list[tuple[bytes, bytes]]) -> dict[tuple[int, bytes], int]:
    """Number of each node that may have members in several shards, by parent and turn; the root is 0.

    ``borders`` has the first and last path of each shard, in order.
    """
    found: dict[tuple[int, bytes], int] = {}
    for (_, last), (first, _) in zip(borders, borders[1:], strict=False):
        node, shared = 0, len(commonprefix([last, first])) // WIDTH
        for at in range(0, WIDTH * shared, WIDTH):
            node = found.setdefault((node, first[at : at + WIDTH]), len(found) + 1)
    return found


class _Node:
    __slots__ = ("skeleton", "depth", "bytes", "low", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, depth: int, size: int):
        self.skeleton, self.depth, self.bytes = skeleton, depth, size
        self.low, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting = [], []

    def add(self, low: int, n: int) -> None:
        self.low, self.n = low if self.low is None else min(self.low, low), self.n + n


def _shard_nodes(rows: Iterator[tuple], skeleton: dict[tuple[int, bytes], int]) -> Iterator[tuple]:
    """The rows of ``PARTS`` of one shard, of sorted rows of shard, conv_id, path and sizes.

    A node waits for its parent to end, since the parent's smallest member is not known before;
    children of skeleton nodes don't wait.
    """
    open_nodes, before, shard = [_Node(0, 0, 0)], b"", None

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        if node.skeleton is not None:
            if shard is not None:
                yield node.skeleton, None, shard, node.low, node.depth, None, node.n, node.children, node.leaves, node.saved, node.bytes, node.ends
            return
        node.leaves = node.leaves or 1
        node.saved += (node.n - 1) * node.bytes
        for child in node.waiting:
            yield *child[:5], node.low, *child[6:]
        parent = open_nodes[-1]
        own = (None, parent.skeleton, shard, node.low, node.depth, None, node.n, node.children, node.leaves, node.saved, node.bytes, node.ends)
        parent.add(node.low, node.n)
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + node.leaves, parent.saved + node.saved
        if parent.skeleton is None:
            parent.waiting.append(own)
        else:
            yield own

    for shard, conv, path, sizes in rows:
        shared = len(commonprefix([before, path])) // WIDTH
        while len(open_nodes) > shared + 1:
            yield from close()
        for depth in range(shared, len(sizes)):
            above, mark = open_nodes[-1].skeleton, path[WIDTH * depth : WIDTH * (depth + 1)]
            open_nodes.append(_Node(None if above is None else skeleton.get((above, mark)), depth + 1, sizes[depth]))
        open_nodes[-1].add(conv, 1)
        open_nodes[-1].ends.append(conv)
        before = path
    while open_nodes:
        yield from close()


def _combined(parts: list, skeleton: dict[tuple[int, bytes], int]) -> list[tuple]:
    """Number, conv_id, depth, parent_conv_id and ``COUNTS`` of the skeleton's nodes, of the sums of their parts."""
    total = {r["skeleton"]: r.asDict() for r in parts}
    above = {node: parent for (parent, _), node in skeleton.items()}
    for node in sorted(total, reverse=True):  # a node has a larger number than its parent
        own = total[node]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["bytes"]
        if node:
            parent = total[above[node]]
            parent["conv_id"] = own["conv_id"] if parent["conv_id"] is None else min(own["conv_id"], parent["conv_id"])
            parent["n_children"] += 1
            for count in ("n_convs", "n_leaves", "saved_tokens"):
                parent[count] += own[count]
    return [(k, own["conv_id"], own["depth"], total[above[k]]["conv_id"] if k else None, *(own[c] for c in COUNTS)) for k, own in total.items()]


def prefix_trie(paths: DataFrame, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    ``paths`` is what ``conversation_paths`` gives. A node stands for a sequence of first turns that
    conversations share, and is known by its smallest member ``conv_id`` and its ``depth``, the number of
    turns. Nodes have ``parent_conv_id`` (null for the root), ``n_convs`` members, ``n_children``,
    ``n_leaves`` childless nodes from the node down, itself included, and ``saved_tokens``: the bytes of text
    that need not be kept or computed again if members share their turns, added up from the
    node down. Ends have ``conv_id`` and ``depth`` of the node, and ascending ``ids`` in pieces that follow one another
    by ``piece``. No conversation gives no node.

    A task keeps the nodes of its shard that are not finished. The skeleton, which the driver and all tasks
    hold, has at most as many nodes as there are shards, times the turns of the longest conversation.
    """
    key = ["path", "conv_id"]  # equal conversations may fall into several shards
    dealt = paths.repartitionByRange(shards, *key) if shards else paths.repartitionByRange(*key)
    dealt = materialize(dealt.sortWithinPartitions(*key).select(F.spark_partition_id().alias("shard"), "conv_id", "path", "sizes"))
    borders = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()
    skeleton = skeleton_of([(bytes(r["first"]), bytes(r["last"])) for r in sorted(borders, key=lambda r: r["shard"])])
    schema = to_arrow_schema(_parse_datatype_string(PARTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)), []
        for part in _shard_nodes(rows, skeleton):
            held.append(part)
            if len(held) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    parts = materialize(dealt.mapInArrow(run, PARTS))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    shared = parts.where("skeleton is not null").groupBy("skeleton").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"), *sums)
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS]
    known = paths.sparkSession.createDataFrame(
        _combined(shared.collect(), skeleton), "skeleton int, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    )
    top = known.select(F.col("skeleton").alias("above"), F.col("conv_id").alias("top"))
    local = parts.where("skeleton is null").join(top, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top"))
    ends = parts.where(F.size("ends") > 0).join(known.select("skeleton", F.col("conv_id").alias("top")), "skeleton", "left")
    ends = ends.select(F.coalesce("top", "conv_id").alias("conv_id"), "depth", F.col("shard").alias("piece"), F.col("ends").alias("ids"))
    return local.select(columns).union(known.select(columns)), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each node, as ``ends_sha256``. The pieces of a node are read one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out():
            return pa.RecordBatch.from_pydict({"conv_id": [c for c, _, _ in done], "depth": [d for _, d, _ in done], "ends_sha256": [h for _, _, h in done]})

        node, digest, done = None, None, []
        for batch in batches:
            for conv, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (conv, depth) != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            if done:
                yield out()
                done = []
        if node:
            done.append((*node, digest.hexdigest()))
            yield out()

    key = ["conv_id", "depth"]
    return ends.select(*key, "piece", "ids").repartition(*key).sortWithinPartitions(*key, "piece").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
