"""Conversations from trees of replies, formatted for training on the answers.

Joins of the replies with themselves, each reaching twice as far up as the last,
list every path from the root of a tree to a leaf. The best-scored branches of each tree
are formatted as conversations, with the spans of the answers as a loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelpanel.llm.tasks import map_batches
from travelpanel.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
SPANS = "array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where there are some already."""
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [t.removeprefix(TURN).split(TEXT) for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def branches(nodes: DataFrame, keep: int = 1) -> DataFrame:
    """The nodes of each tree's ``keep`` best-scored root-to-leaf paths.

    ``nodes`` has ``tree_id``, ``node_id``, ``parent_id`` and ``score``. Returns
    ``tree_id``, ``leaf_id``, ``node_id`` and ``up``, the steps from the leaf to the node. A
    branch's score is the mean of its nodes', null counting as 0; ties go to
    the smaller leaf. A node whose parent is null or missing is a root. Of rows that
    repeat a node the one with the smallest parent counts. Nodes without an id, and
    nodes whose parents form a circle, are on no path.
    """
    key = ["tree_id", "node_id"]
    own = materialize(
        nodes.where("tree_id is not null and node_id is not null")
        .groupBy(*key)
        .agg(F.min("parent_id").alias("parent_id"), F.max(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("score"))
    )
    ids = own.select("tree_id", F.col("node_id").alias("above"))
    jump = materialize(own.select(*key, F.col("parent_id").alias("above")).join(ids, ["tree_id", "above"], "left_semi").select(*key, "above"))
    jumps, count = [], jump.count()
    parents = jump.select("tree_id", F.col("above").alias("node_id")).distinct()
    while count:
        jumps.append(jump)
        further = jump.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("further"))
        jump = materialize(jump.join(further, ["tree_id", "above"]).select(*key, F.col("further").alias("above")))
        before, count = count, jump.count()
        if count == before:  # whoever is left climbs for ever
            break
    leaves = own.join(parents, key, "left_anti")
    if count:
        leaves = leaves.join(jump, key, "left_anti")
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        here = F.struct(F.col("node_id").alias("node_id"), F.col("up").alias("up"))
        there = F.struct(F.col("above").alias("node_id"), (F.col("up") + (1 << k)).alias("up"))
        both = F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(jumps[k], key, "left").select("tree_id", "leaf_id", F.explode(both).alias("at")).select("tree_id", "leaf_id", "at.*")
    paths = materialize(paths)
    scores = paths.join(own, key).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= keep).select("tree_id", "leaf_id")
    return paths.join(best, ["tree_id", "leaf_id"], "left_semi")


def format_branches(nodes: DataFrame, keep: int = 1) -> DataFrame:
    """One conversation for each of the best branches of each tree.

    ``nodes`` has the columns of ``branches`` and ``role`` and ``text``, where null
    counts as empty. Returns ``tree_id``, ``leaf_id``, ``formatted`` and
    ``loss``, the character spans of the texts of role ``assistant``. A task holds one
    conversation at a time.
    """
    said = nodes.groupBy("tree_id", "node_id").agg(
        F.min(F.struct(F.col("parent_id").isNull().alias("top"), "parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("said")
    )
    turns = (
        branches(nodes, keep)
        .join(said, ["tree_id", "node_id"])
        .select("tree_id", "leaf_id", "up", "said.role", "said.text")
        .repartition("tree_id", "leaf_id")
        .sortWithinPartitions("tree_id", "leaf_id", F.desc("up"))
    )
    return turns.mapInArrow(_conversations, f"tree_id long, leaf_id long, formatted string, loss {SPANS}")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def out(key, parts, loss):
        columns = [pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int64()), pa.array(["".join(parts)]), pa.array([loss], spans)]
        return pa.RecordBatch.from_arrays(columns, ["tree_id", "leaf_id", "formatted", "loss"])

    current, parts, loss, length = None, [], [], 0
    for batch in batches:
        for tree, leaf, _, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (tree, leaf) != current:
                if current:
                    yield out(current, parts, loss)
                current, parts, loss, length = (tree, leaf), [], [], 0
            head, body = TURN + escape(role) + TEXT, escape(text)
            if role == "assistant":
                loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
            parts += [head, body, END]
            length += len(head) + len(body) + len(END)
    if current:
        yield out(current, parts, loss)


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: turns, and the text under the loss mask."""

    def start():
        def run(trees, _, formatted, masks):
            out: dict[str, list] = {c: [] for c in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
            for tree, text, spans in zip(trees, formatted, masks, strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                row = (
                    tree, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    len(loss), sha256(loss.encode()).hexdigest(), len(text),
                )
                for column, value in zip(out.values(), row, strict=True):
                    column.append(value)
            return out

        return run

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_batches(conversations, start, schema)


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch.

    Every row is a turn, repeated ones too; a null turn comes last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    rows = conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("node_id"), "role", "text", F.lit(0.0).alias("score")
    )
    return rows.withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1))
