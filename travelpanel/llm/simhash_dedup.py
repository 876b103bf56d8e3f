"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set if over half of the document's shingle hashes have
it set. Two documents link if their fingerprints differ in at most ``radius``
bits; documents connected by links form one component.

The 64 bits are cut into blocks. Fingerprints within the radius agree in at
least ``blocks - radius`` blocks, so each choice of that many blocks, with their
bits, names a shard, and every link falls within a shard. Each shard's BK-tree is
built and searched in the task that holds the shard: trees over all fingerprints
grow with the corpus, so they are shuffled and never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from travelpanel.llm.components import connected_components
from travelpanel.llm.tasks import map_batches
from travelpanel.session import materialize

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    pieces = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), ">u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        bits = np.unpackbits(hashes[at : at + 50_000].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row of ``docs`` (``doc_id``, ``text``)."""

    def start():
        return lambda ids, texts: {"doc_id": ids, "fingerprint": [fingerprint(t, shingle) for t in texts]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, fingerprint long")


def tree_links(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions whose fingerprints differ in at most ``radius`` bits.

    A BK-tree of the fingerprints, descended by all of them at once: the members
    of a subtree are grouped by their distance to its root, each group being the
    child under that edge, and a fingerprint at distance d follows only the edges
    from d - radius to d + radius.
    """
    everyone = np.arange(len(prints))
    pending = [(everyone, everyone)]
    while pending:
        members, seekers = pending.pop()
        root, members = members[0], members[1:]
        away = np.bitwise_count(prints[seekers] ^ prints[root])
        found = seekers[(away <= radius) & (seekers != root)]
        if len(found):
            yield np.full(len(found), root), found
        if len(members):
            edge = np.bitwise_count(prints[members] ^ prints[root]).astype(int)
            for d in np.unique(edge):
                near = seekers[np.abs(away.astype(int) - d) <= radius]
                if len(near):
                    pending.append((members[edge == d], near))


def _spanning(prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect what all links of a shard connect: one less than members at most."""
    parent = list(range(len(prints)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    a, b = [], []
    for roots, others in tree_links(prints.view(np.uint64), radius):
        for x, y in zip(roots.tolist(), others.tolist(), strict=True):
            p, q = top(x), top(y)
            if p != q:
                parent[p] = q
                a.append(int(prints[x]))
                b.append(int(prints[y]))
    return a, b


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each shard; rows come sorted by shard."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns, strict=True)]
        if not len(rest[0]):
            continue
        last = np.flatnonzero((rest[0] != rest[0][-1]) | (rest[1] != rest[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        yield _shards([c[:cut] for c in rest], radius)
        rest = [c[cut:] for c in rest]
    if rest is not None:
        yield _shards(rest, radius)


def _shards(columns: list[np.ndarray], radius: int) -> pa.RecordBatch:
    choice, bits, prints = columns
    a: list[int] = []
    b: list[int] = []
    if len(prints):
        starts = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])])
        ends = np.r_[starts[1:], len(prints)]
        for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            x, y = _spanning(prints[s:e], radius)
            a += x
            b += y
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def shard_masks(radius: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``blocks - radius`` blocks."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(c) for c in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _classes(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Each distinct fingerprint as ``print``, its smallest doc_id, and the smallest fingerprint it is linked to."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    shards = F.explode(
        F.array(
            *(
                F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                for k, m in enumerate(shard_masks(radius, blocks))
            )
        )
    )
    sharded = (
        distinct.where("first_id is not null")
        .select(shards.alias("s"), "fingerprint")
        .select("s.choice", "s.bits", "fingerprint")
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits")
    )
    found = connected_components(sharded.mapInArrow(partial(_search, radius), "a long, b long"))
    return distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), "first_id", F.coalesce("component", "fingerprint").alias("class")
    )


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int = 5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest doc_id reachable by links, the row's own
    included. Null and empty texts have fingerprint zero and link like any other.
    Equal fingerprints are joined first, so a group of copies of any size takes
    part in the search once. A row without doc_id gets the component of its
    fingerprint. More ``blocks`` make more but smaller shards.
    """
    prints = materialize(fingerprints(docs, shingle))
    found = _classes(prints, radius, blocks)
    classes = found.join(found.groupBy("class").agg(F.min("first_id").alias("component_id")), "class").select("print", "component_id")
    return prints.join(classes, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _with_fingerprints(docs: DataFrame, name: str, shingle: int) -> DataFrame:
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t, shingle) for t in batch.column(at).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(name, LongType())]))


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, blocks: int = 5) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id.

    Different texts that share a doc_id are told apart by their fingerprints. Rows
    without doc_id stay.
    """
    classes = _classes(materialize(fingerprints(docs, shingle)), radius, blocks).where("first_id is not null")
    kept = classes.groupBy("class").agg(F.min(F.struct("first_id", "print")).alias("kept")).select("kept.*")
    name = "_".join(["print", *docs.columns])  # longer than any column's name, so not one of them
    known = _with_fingerprints(docs.where("doc_id is not null"), name, shingle)
    known = known.join(kept, (F.col("doc_id") == F.col("first_id")) & (F.col(name) == F.col("print")), "left_semi")
    return known.dropDuplicates(["doc_id", name]).select(*docs.columns).union(docs.where("doc_id is null"))
