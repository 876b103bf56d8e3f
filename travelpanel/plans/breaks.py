"""Lasting changes of pace in each county's vaccination campaign."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.plans.vaccination import vaccination_monthly_change

BREAK_COST = 40.0


def cut_series(values: np.ndarray, cost: float = BREAK_COST) -> list[int]:
    """Starts of the stretches that describe a series best: squared distances to their means, plus ``cost`` for each further stretch.

    The best way to cut the first rows only depends on where their last stretch starts, so it is
    found for one row more at a time, from all shorter ones.
    """
    values = values - values.mean() if len(values) else values
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values * values))
    best, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -cost
    for end in range(1, len(values) + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = best[:end] + spread + cost
        last[end] = total.argmin()
        best[end] = total[last[end]]
    starts, end = [], len(values)
    while end:
        end = int(last[end])
        starts.append(end)
    return starts[::-1]


def pace_stretches(changes: DataFrame, cost: float = BREAK_COST) -> DataFrame:
    """Stretches of even pace in each county's series of ``fips``, ``date`` and ``change``; null changes are left out.

    A county has a row a month, so its series is small; counties are cut in parallel.
    """
    series = changes.where("change is not null").groupBy("fips").agg(F.sort_array(F.collect_list(F.struct("date", "change"))).alias("rows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for fips, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.array([r["change"] for r in rows])
                starts = cut_series(values, cost)
                for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
                    found.append((fips, rows[a]["date"], rows[b - 1]["date"], b - a, float(values[a:b].mean())))
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["fips", "start_date", "end_date", "months", "pace"])

    return series.mapInArrow(cut, "fips string, start_date string, end_date string, months int, pace double")


def vaccination_pace_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stretches of months in which each county's vaccination went on at an even pace."""
    return pace_stretches(vaccination_monthly_change(spark, raw_dir))
