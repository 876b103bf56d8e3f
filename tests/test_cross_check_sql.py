"""Every query that has a cross-check statement matches it, on two data sets."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from travelpanel.plans import extracts, loads, mart, quality, reports, revisions, vaccination, weather
from travelpanel.plans import cross_check_sql, cross_check_names

JOB_MODULES = (mart, loads, reports, quality, vaccination, weather, extracts, revisions)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", cross_check_names())
def test_matches_cross_check_at_sf001(spark, sf001, name):
    assert_matches_sql(job(name)(spark, sf001), sf001, cross_check_sql(name))


@pytest.mark.parametrize("name", cross_check_names())
def test_matches_cross_check_on_odd_rows(spark, odd_dir, name):
    assert_matches_sql(job(name)(spark, odd_dir), odd_dir, cross_check_sql(name))
