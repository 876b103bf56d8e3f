"""Vaccination records: current versions and first-of-month landing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelpanel.operators.versions import distinct_when, latest_per_key

UNPLACED = "UNK"


def is_month_start(date_text: str | Column = "date") -> Column:
    """True when a ``yyyy-MM-dd...`` text falls on the first day of a month."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.substring(c, 9, 2) == "01"


def current_vaccination(raw: DataFrame) -> DataFrame:
    """Current vaccination records.

    For a placed county the latest publication per day and county wins; rows
    of doses not placed in a county (``UNK``, many per state and day) are all
    kept, exact repeats once. Both rules are one window: unplaced rows are
    keyed by their whole content, which also spreads that hot code over the
    cluster instead of sending it to one task.
    """
    spread = distinct_when(raw, F.col("fips") == UNPLACED)
    return latest_per_key(raw, ["date", "fips", spread])


def current_vaccination_columns(
    raw: DataFrame, columns: Sequence[str], unplaced: bool = True
) -> DataFrame:
    """Current vaccination records reduced to ``columns``, for reports.

    Placed counties keep their latest publication per day, ties broken by the
    requested columns, so only those columns travel through the exchange.
    Unplaced rows are kept distinct over the whole record (two different
    records are two rows even when the requested columns agree), then
    reduced; ``unplaced=False`` leaves them out.
    """
    keys = ["date", "fips"]
    values = [c for c in columns if c not in (*keys, "published_at")]
    wanted = [*keys, "published_at", *values]
    placed = raw.where(F.col("fips") != UNPLACED).select(*wanted)
    current = latest_per_key(placed, keys, tie_break=values)
    if not unplaced:
        return current.select(*columns)
    distinct_unplaced = raw.where(F.col("fips") == UNPLACED).dropDuplicates().select(*wanted)
    return current.unionByName(distinct_unplaced).select(*columns)


def land_vaccination(raw: DataFrame) -> DataFrame:
    """Landed vaccination table: current records of the first day of each month.

    The day filter runs in the scan's stage, before any exchange.
    """
    return current_vaccination(raw.where(is_month_start("date")))


def whole_number(c: str | Column) -> Column:
    """A count delivered as text, as a long; non-numbers give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint")


def rate(c: str | Column) -> Column:
    """A percentage delivered as text, as a double; non-numbers give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double")
