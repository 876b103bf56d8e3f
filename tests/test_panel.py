"""The panel regression against a dense fit with one dummy variable for each county and date."""

from __future__ import annotations

import numpy as np
import pytest

from travelpanel.plans import panel

TERMS = ("a", "b", "c")
SCHEMA = "unit string, period string, y double, a double, b double, c double"


def made_up_panel(seed: int = 3) -> list[tuple]:
    """An unbalanced panel: each county lacks some dates, and one has a single date."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(30):
        for t in range(12):
            if rng.random() < 0.6 or i == t == 0:
                a, b, c = rng.normal(50, 20), rng.normal(60, 5) + t, rng.exponential(3)
                rows.append((f"u{i}", f"p{t:02d}", 0.01 * a - 0.2 * b + c + i + t * t + rng.normal(), a, b, c))
    return [r for r in rows if r[0] != "u1" or r[1] == "p05"]


def dense_fit(rows: list[tuple]) -> np.ndarray:
    units, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = [[*(r[0] == u for u in units), *(r[1] == p for p in periods), *r[3:]] for r in rows]
    return np.linalg.lstsq(np.array(x, float), np.array([r[2] for r in rows]), rcond=None)[0][-3:]


def fit(spark, rows):
    found = panel.fixed_effects(spark.createDataFrame(rows, SCHEMA), "unit", "period", "y", TERMS).collect()
    assert [r["term"] for r in found] == list(TERMS)
    return [r["coefficient"] for r in found], found[0]["n"]


def test_equals_a_dense_fit(spark):
    rows = made_up_panel()
    found, n = fit(spark, [*rows, ("u3", None, 1.0, 1.0, 1.0, 1.0), ("u3", "p01", None, 1.0, 1.0, 1.0)])
    assert n == len(rows) and found == pytest.approx(dense_fit(rows), rel=1e-7)


def test_constants_of_a_county_or_date_change_nothing(spark):
    rows = made_up_panel()
    moved = [(u, p, y + 7 * (u == "u4") - 3 * (p == "p02"), *x) for u, p, y, *x in rows]
    assert fit(spark, moved)[0] == pytest.approx(fit(spark, rows)[0], rel=1e-7)


def test_terms_that_the_rows_leave_open(spark):
    rows = [(u, p, y, a, float(u[1:]) + float(p[1:]), c) for u, p, y, a, _, c in made_up_panel()]
    found, _ = fit(spark, rows)
    assert found[1] is None and found[0] is not None and found[2] is not None
    assert fit(spark, rows[:1]) == ([None] * 3, 1)
    assert fit(spark, []) == ([None] * 3, 0)
