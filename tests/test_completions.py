"""Repaired vaccination counts and the filter table of the dashboard."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement

from travelpanel.plans import completions, vaccination


def test_series_are_the_nearest_and_highest():
    assert completions.never_falling([10, 20, 14, 30]) == [10, 20, 20, 30]
    assert completions.never_falling([10, 90, 20, 30, 40]) == [10, 30, 30, 30, 40]
    assert completions.never_falling([]) == []
    rng = random.Random(1)
    for _ in range(300):
        counts = [rng.randrange(6) for _ in range(rng.randrange(1, 7))]
        costs = {way: sum(abs(a - b) for a, b in zip(way, counts, strict=True)) for way in combinations_with_replacement(range(6), len(counts))}
        nearest = [way for way, cost in costs.items() if cost == min(costs.values())]
        assert completions.never_falling(counts) == [max(way[k] for way in nearest) for k in range(len(counts))], counts


def test_completions_of_whole_tables(spark, odd_dir):
    found = completions.vaccination_daily_completions(spark, odd_dir)
    current = vaccination.current_frame(spark, odd_dir, ["date", "fips", "series_complete_yes"], unplaced=False)
    assert found.count() == current.where("try_cast(series_complete_yes as bigint) is not null").count()
    assert found.where("completions < 0 or (completions is null) <> (days is null)").count() == 0
