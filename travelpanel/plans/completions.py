"""Daily new completions from cumulative vaccination counts that are sometimes corrected downwards."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key
from travelpanel.operators.vaccination import whole_number
from travelpanel.plans.vaccination import current_frame


def never_falling(counts: list[int]) -> list[int]:
    """The series that never falls with the least total distance from ``counts``; the highest if several are as near.

    Goes from the last day to the first. The heap holds the counts at which the cost of the days seen so far
    changes its slope, and its least one is the highest value at which that cost is lowest; a later day's
    value may not be below an earlier one's, which the second loop sees to.
    """
    slopes: list[int] = []
    best = []
    for count in reversed(counts):
        heappush(slopes, count)
        if slopes[0] < count:
            heappushpop(slopes, count)
        best.append(slopes[0])
    out: list[int] = []
    for value in reversed(best):
        out.append(max(value, out[-1]) if out else value)
    return out


def repaired_counts(counts: DataFrame) -> DataFrame:
    """``fips``, ``date``, ``recorded`` and ``repaired`` of cumulative counts (``fips``, ``date``, ``recorded``).

    A county has at most a row a day, so its series is small; counties are repaired in parallel.
    """
    series = counts.groupBy("fips").agg(F.sort_array(F.collect_list(F.struct("date", "recorded"))).alias("days"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fips, days in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                recorded = [d["recorded"] for d in days]
                columns = [pa.array([fips] * len(days), pa.string()), pa.array([d["date"] for d in days], pa.string()), pa.array(recorded, pa.int64()), pa.array(never_falling(recorded), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["fips", "date", "recorded", "repaired"])

    return series.mapInArrow(repair, "fips string, date string, recorded long, repaired long")


def vaccination_daily_completions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """New completed vaccinations of each county since its last recorded day, never negative."""
    current = current_frame(spark, raw_dir, ["date", "fips", "series_complete_yes"], unplaced=False)
    counts = current.select("fips", date_key("date").alias("date"), whole_number("series_complete_yes").alias("recorded")).where("recorded is not null")
    before = Window.partitionBy("fips").orderBy("date")
    return repaired_counts(counts).select(
        "*",
        (F.col("repaired") - F.lag("repaired").over(before)).alias("completions"),
        F.datediff(F.to_date("date"), F.to_date(F.lag("date").over(before))).alias("days"),
    )
