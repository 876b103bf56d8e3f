"""Quantile summaries within their error, and the cheapest way to cut a series."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from travelpanel.plans import breaks, reports, sketches, vaccination


def test_quarters_from_monthly_summaries(spark, sf001, scratch_dir):
    groups = defaultdict(list)
    for r in reports.baseline_rows(spark, sf001).where("ratio is not null").collect():
        quarter = f"{r['date'][:4]}-{(int(r['date'][5:7]) - 1) // 3 * 3 + 1:02d}-01"
        groups[quarter, False, r["state_code"]].append(r["ratio"])
        groups[quarter, True, None].append(r["ratio"])
    found = sketches.recovery_sketches(spark, sf001, scratch_dir).collect()
    assert {(r["quarter"], r["national"], r["state_code"]) for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        ratios = np.sort(groups[r["quarter"], r["national"], r["state_code"]])
        assert r["n"] == len(ratios)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            low, high = np.searchsorted(ratios, r[name]) + 1, np.searchsorted(ratios, r[name], "right")
            wanted = math.ceil(p * len(ratios))
            assert low <= high and low - 0.02 * len(ratios) <= wanted <= high + 0.02 * len(ratios)


def test_a_new_month_leaves_other_summaries(spark, scratch_dir):
    rows = [("2021-01-01", "AL", 1.0), ("2021-01-01", None, 3.0), ("2021-02-01", "AL", 2.0)]

    def store(part):
        sketches.store_summaries(spark.createDataFrame(part, "date string, state_code string, ratio double"), scratch_dir)

    def read():
        return {(str(r["date"]), r["state_code"]): bytes(r["summary"]) for r in spark.read.parquet(scratch_dir).collect()}

    store(rows[:2])
    before = read()
    store(rows[2:])
    assert len(read()) == 3 and before.items() <= read().items()


def cost_of(values, starts):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
    return sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 40 * (len(parts) - 1)


def test_cuts_are_the_cheapest():
    assert breaks.cut_series(np.array([1.0, 1, 12, 12, 12, 0, 0])) == [0, 2, 5]
    rng = random.Random(2)
    for _ in range(60):
        values = [rng.choice([0, 5, 12]) + rng.gauss(0, 2) for _ in range(rng.randrange(1, 10))]
        ways = [[0, *cuts] for n in range(len(values)) for cuts in combinations(range(1, len(values)), n)]
        found = cost_of(values, breaks.cut_series(np.array(values)))
        assert found == pytest.approx(min(cost_of(values, way) for way in ways))


def test_every_month_lies_in_one_stretch(spark, odd_dir):
    months = defaultdict(list)
    for r in vaccination.vaccination_monthly_change(spark, odd_dir).where("change is not null").collect():
        months[r["fips"]].append((r["date"], r["change"]))
    covered = defaultdict(int)
    for r in breaks.vaccination_pace_breaks(spark, odd_dir).collect():
        own = [c for d, c in months[r["fips"]] if r["start_date"] <= d <= r["end_date"]]
        assert r["months"] == len(own) and r["pace"] == pytest.approx(sum(own) / len(own))
        covered[r["fips"]] += len(own)
    assert covered == {fips: len(own) for fips, own in months.items()}
