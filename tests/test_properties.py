"""Generated inputs: current-version selection and recovery against plain Python.

The generated records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from travelpanel.operators.recovery import recovery
from travelpanel.operators.versions import latest_per_key

KEYS = st.sampled_from(["01001", "01003", None])
DAYS = st.integers(min_value=0, max_value=3)
VALUES = st.one_of(st.none(), st.integers(min_value=0, max_value=9).map(str))

records = st.lists(st.tuples(KEYS, st.sampled_from(["2021-01", "2021-02"]), DAYS, VALUES), max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_latest_version_matches_python(spark, rows):
    base = dt.datetime(2021, 3, 1)
    data = [(k, m, base + dt.timedelta(days=d), v) for k, m, d, v in rows]
    df = spark.createDataFrame(data, "county string, month string, published_at timestamp, value string")
    result = latest_per_key(df, ["county", "month"]).collect()
    got = {(r.county, r.month): (r.published_at, r.value) for r in result}
    assert len(got) == len(result)
    best: dict = {}
    for k, m, p, v in data:
        cur = best.get((k, m))
        cand = (p, v)
        # Latest publication wins; among ties the greatest row (NULL lowest).
        if cur is None or (cand[0], cand[1] is not None, cand[1] or "") > (cur[0], cur[1] is not None, cur[1] or ""):
            best[(k, m)] = cand
    assert got == best


ratios = st.lists(
    st.tuples(
        st.sampled_from(["2020-01-01", "2020-02-01"]),
        st.sampled_from(["AA", "BB", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(float)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=50).map(float)),
    ),
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ratios)
def test_recovery_divides_sums(spark, rows):
    df = spark.createDataFrame(rows, "date string, state_code string, trips double, baseline double")
    got = {(r.date, r.state_code): (r.recovery, r.counties) for r in recovery(df, ["state_code"]).collect()}
    sums: dict = {}
    for d, s, t, b in rows:
        if t is None or b is None:
            continue
        acc = sums.setdefault((d, s), [0.0, 0.0, 0])
        acc[0] += t
        acc[1] += b
        acc[2] += 1
    assert set(got) == set(sums)
    for key, (t, b, n) in sums.items():
        value, count = got[key]
        assert count == n
        assert (value is None) if b == 0 else math.isclose(value, t / b, rel_tol=1e-12)
