"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from travelpanel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node.

    ``edges`` has the long columns ``a`` and ``b``; nulls and self-links are
    ignored. Returns ``node`` and ``component`` for every node with a link to
    another one. Alternates two rewirings of all edges towards the smallest
    neighbour until nothing moves, which takes a number of steps that grows with
    the logarithm of the node count. Minima are taken by aggregation and joined
    back, so a node with very many links is combined before the exchange and
    split by skew handling after it.
    """
    a, b = F.col("a"), F.col("b")
    links = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    state = _state(links)
    while True:
        both = links.union(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(b.alias("a"), F.col("low").alias("b")))).alias("e")
        )
        links = materialize(smaller.select("e.*").where(a != b).distinct())
        previous, state = state, _state(links)
        if state == previous:
            break
    nodes = links.groupBy("a").agg(F.min("b").alias("b"))
    roots = links.select("b").distinct()
    return nodes.select(a.alias("node"), b.alias("component")).union(roots.select(b, b))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
