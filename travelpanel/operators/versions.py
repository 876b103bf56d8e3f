"""Current-version selection for republished records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_col: str = "published_at",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row with the latest ``order_col``.

    Exact repeats collapse to one row. Rows tied on ``order_col`` are ordered
    by ``tie_break`` (default: every other column), greatest first, so reruns
    pick the same row. Naming a short tie-break that identifies a version
    (such as a record id) lets the optimizer drop columns a caller does not
    use before the exchange. The plan is one hash exchange on the key, with a
    per-partition top-1 before it, and a sort inside each partition.
    """
    others = [c for c in df.columns if c != order_col] if tie_break is None else list(tie_break)
    w = Window.partitionBy(*keys).orderBy(
        F.col(order_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others]
    )
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def distinct_when(df: DataFrame, cond: Column) -> Column:
    """A key part that splits rows matching ``cond`` by their whole content.

    Added to a version key, rows that match ``cond`` are kept as distinct
    rows rather than reduced to one current version. A hot key value (such
    as an unplaced-county code) is thereby spread over many partitions.
    """
    return F.when(cond, F.struct(*[F.col(c) for c in df.columns]))
