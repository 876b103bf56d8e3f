"""Near-duplicate embeddings by product quantisation.

Unit vectors are dealt to the inverted list of their nearest coarse centre; what is left after
taking off the centre is stored as one code for each subspace. A query looks into every
list that may hold a link, adds up table entries for the codes there, and compares
exactly where that distance, less the vector's own coding error, is in reach. Both
bounds follow from the triangle inequality, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.llm.components import connected_components
from travelpanel.llm.tasks import bounded_sample
from travelpanel.session import materialize


class Codebook:
    """Coarse centres (lists x dimensions) and, for each subspace, the codes' centres."""

    def __init__(self, sample: np.ndarray, lists: int, parts: int, codes: int):
        draw = np.random.default_rng(0)
        self.coarse = _means(sample, lists, draw)
        rest = sample - self.coarse[self.nearest(sample)]
        self.cuts = np.linspace(0, sample.shape[1], parts + 1).astype(int)
        self.codes = [_means(rest[:, a:b], codes, draw) for a, b in zip(self.cuts, self.cuts[1:], strict=False)]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest(vectors, self.coarse)

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors' residuals, and how far each coded vector is from the true one."""
        rest = vectors - self.coarse[lists]
        codes = np.empty((len(vectors), len(self.codes)), np.uint8)
        error = np.zeros(len(vectors))
        for k, (a, b) in enumerate(zip(self.cuts, self.cuts[1:], strict=False)):
            away = _distances(rest[:, a:b], self.codes[k])
            codes[:, k] = away.argmin(axis=1)
            error += ((rest[:, a:b] - self.codes[k][codes[:, k]]) ** 2).sum(axis=1)
        return codes, np.sqrt(error)

    def to_coded(self, queries: np.ndarray, of: int, codes: np.ndarray) -> np.ndarray:
        """Distances from plain queries to coded vectors of list ``of``, by table look-up."""
        rest = queries - self.coarse[of]
        total = np.zeros((len(queries), len(codes)))
        for k, (a, b) in enumerate(zip(self.cuts, self.cuts[1:], strict=False)):
            total += _distances(rest[:, a:b], self.codes[k])[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``."""
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each point's nearest centre, the first of several; a thousand points at a time."""
    parts = [_distances(points[at : at + 1000], centres).argmin(axis=1) for at in range(0, len(points), 1000)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _means(points: np.ndarray, count: int, draw: np.random.Generator, steps: int = 8) -> np.ndarray:
    centres = points[draw.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(steps):
        own = _nearest(points, centres)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the ``unit`` vector of each row that may link.

    Left out are null, empty and zero vectors, those with null or non-finite parts, and null labels.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    return (
        rows.select(F.col("vec_id").cast("long"), "label", parts.alias("v"))
        .where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
        .withColumn("norm", F.sqrt(size))
        .where("norm > 0")
        .select("vec_id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def lists_in_reach(units: np.ndarray, coarse: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own list, and which lists (vectors x lists) may hold another within ``reach``.

    All members of a list lie on its centre's side of the plane halfway to any other centre, so
    a list is out of reach if the plane between its centre and the vector's own one is.
    """
    away = _distances(units, coarse)
    own = away.argmin(axis=1)
    apart = np.sqrt(_distances(coarse, coarse))
    # The plane is (away - least) / (2 apart) from the vector.
    return own, away - away.min(axis=1, keepdims=True) <= 2 * reach * apart[own] + 1e-9


def _deal(book: Codebook, reach: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for its own list, and once as a query for every list in reach."""
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
        units = _matrix(batch.column("unit"))
        own, near = lists_in_reach(units, book.coarse, reach)
        row, to = np.nonzero(near)
        rows, lists = np.r_[np.arange(len(units)), row], np.r_[own, to]
        query = np.r_[np.zeros(len(units), bool), np.ones(len(row), bool)]
        taken = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists, pa.int32()), pa.array(query)], [*taken.schema.names, "list", "query"])


def _comparison(book: Codebook, reach: float, least: float):
    return lambda block: _compare(book, reach, least, block)


def _compare(book: Codebook, reach: float, least: float, block: pa.Table) -> pa.Table:
    """Links between the queries and the members of one block of a list.

    Returns for each query the copies that it links with, and enough links to connect whatever the block connects.
    """
    query = block["query"].to_numpy()
    ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
    units = _matrix(block["unit"].combine_chunks())
    members, seekers = np.flatnonzero(~query), np.flatnonzero(query)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(members) and len(seekers):
        of = block["list"][0].as_py()
        codes, error = book.encode(units[members], np.full(len(members), of))
        for at in range(0, len(seekers), 1000):
            part = seekers[at : at + 1000]
            near = book.to_coded(units[part], of, codes) <= reach + error + 1e-9
            s, m = np.nonzero(near)
            cosine = np.einsum("ij,ij->i", units[part[s]], units[members[m]])
            s, m = s[cosine >= least], m[cosine >= least]
            links = np.bincount(s, copies[members[m]], len(part)).astype(np.int64)
            out.append((ids[part], links, np.full(len(part), -1)))
            out.append(_forest(ids[part], ids[members], s, m))
    a, n, b = (np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 3
    return pa.table({"vec_id": pa.array(a, pa.int64()), "links": pa.array(n, pa.int64()), "other": pa.array(b, pa.int64())})


def _forest(seekers: np.ndarray, members: np.ndarray, s: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links from every vector to the smallest one that the given links connect it with."""
    low_s, low_m = seekers.copy(), members.copy()
    while True:
        before = low_s.sum(dtype=float) + low_m.sum(dtype=float)
        np.minimum.at(low_s, s, low_m[m])
        np.minimum.at(low_m, m, low_s[s])
        if low_s.sum(dtype=float) + low_m.sum(dtype=float) == before:
            break
    nodes, lows = np.r_[seekers, members], np.r_[low_s, low_m]
    moved = nodes != lows
    return nodes[moved], np.zeros(int(moved.sum()), np.int64), lows[moved]


def link_embeddings(
    rows: DataFrame, least: float = 0.98, lists: int = 64, parts: int = 8, codes: int = 64, bound: int = 20_000, block: int = 4_000, size: int = 200
) -> DataFrame:
    """One row per row of ``rows`` (``vec_id``, ``embedding``, ``label``): links and component.

    Vectors of one label link at a cosine of ``least`` or more. Returns ``vec_id``,
    ``n_links``, ``component_id`` (the smallest vec_id reachable) and ``kept`` (whether that is
    the row itself). Vectors that can't link have none. Equal vectors are
    compared once. The codebook is fitted on about ``bound`` vectors; every vector is
    indexed. There is a list for every ``size`` vectors, but at least ``lists`` and at most one for
    every 20 vectors of the sample. Lists are compared in blocks of about ``block`` members.
    """
    units = unit_vectors(rows)
    same = units.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = materialize(same.select("vec_id", "label", "unit", "copies"))
    found = None
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))
    for width in [r[0] for r in distinct.select(F.size("unit")).distinct().collect()]:  # one index for each dimension
        own = distinct.where(F.size("unit") == width)
        sample = bounded_sample(own.select("vec_id", "unit"), "vec_id", bound).toArrow()
        if not len(sample):
            continue
        wanted = max(lists, min(own.count() // size, bound // 20))
        book = Codebook(_matrix(sample["unit"].combine_chunks()), wanted, parts, codes)
        dealt = own.mapInArrow(partial(_deal, book, reach), "vec_id long, label int, unit array<double>, copies long, list int, query boolean")
        sizes = own.mapInArrow(partial(_own_list, book), "label int, list int").groupBy("label", "list").count()
        blocks = sizes.select("label", "list", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
        spread = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        # Members are dealt over the blocks and meet the queries of every block.
        pairs = (
            dealt.join(blocks, ["label", "list"])
            .withColumn("member_block", F.explode(F.when(F.col("query"), every).otherwise(F.array(spread))))
            .withColumn("query_block", F.explode(F.when(F.col("query"), F.array(spread)).otherwise(every)))
        )
        links = pairs.groupBy("label", "list", "member_block", "query_block").applyInArrow(
            _comparison(book, reach, least), "vec_id long, links long, other long"
        )
        found = links if found is None else found.union(links)
    keys = rows.select(F.col("vec_id").cast("long"))
    if found is None:
        return keys.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found)
    counts = found.where("other = -1 and links > 0").groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other != -1").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    classes = distinct.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    classes = classes.select("label", "unit", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    linked = units.join(classes, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    return (
        keys.join(linked.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _own_list(book: Codebook, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = pa.array(book.nearest(_matrix(batch.column("unit"))), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "list"])
