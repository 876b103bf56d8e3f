"""Approximate and sampled queries stay within their stated error bounds,
and the least-squares fit equals a brute-force solution."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from travelpanel.plans import mart, models, reports
from travelpanel.sources.raw import read_raw


def test_percentiles_are_near_their_ranks(spark, sf001):
    got = {r.date: r for r in reports.recovery_percentiles_approx(spark, sf001).collect()}
    rows = reports.baseline_rows(spark, sf001).where(F.col("ratio").isNotNull())
    exact = rows.groupBy("date").agg(F.sort_array(F.collect_list("ratio")).alias("v")).collect()
    for r in exact:
        values = r.v
        n = len(values)
        assert got[r.date].n == n
        for p, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            reported = getattr(got[r.date], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == reported]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_distinct_counties_within_five_percent(spark, sf001):
    got = reports.reporting_counties_approx(spark, sf001)
    vax = read_raw(spark, sf001, "vaccination_records").where(F.col("fips") != "UNK")
    exact = vax.groupBy("recip_state", F.substring("date", 1, 7).alias("month")).agg(
        F.count_distinct("fips").alias("exact"), F.count(F.lit(1)).alias("exact_rows")
    )
    for r in got.join(exact, ["recip_state", "month"]).collect():
        assert abs(r.counties - r.exact) <= 0.05 * r.exact
        assert r.rows == r.exact_rows


def test_stratified_sample_keeps_whole_counties(spark, sf001):
    landed = mart.landed_trips_frame(spark, sf001)
    sample = reports.stratified_county_sample(spark, sf001)
    chosen = {r.county_fips for r in sample.select("county_fips").distinct().collect()}
    per_county = {r.county_fips: r.n for r in landed.groupBy("county_fips").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.county_fips: r.n for r in sample.groupBy("county_fips").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(got[c] == per_county[c] for c in chosen)
    n = len(per_county)
    assert abs(len(chosen) / n - 0.1) <= 4 * math.sqrt(0.09 / n)


def test_national_estimate_within_bound(spark, sf001):
    q = 0.05
    got = {r.date: r for r in reports.national_trips_sample_estimate(spark, sf001).collect()}
    clean = mart.clean_trips_frame(spark, sf001).where(F.col("trips").isNotNull())
    exact = clean.groupBy(F.substring("date", 1, 10).alias("date")).agg(
        F.sum("trips").alias("t"), F.sum(F.col("trips") * F.col("trips")).alias("s"), F.count(F.lit(1)).alias("n")
    )
    for r in exact.collect():
        assert got[r.date].exact_rows == r.n
        assert abs(got[r.date].estimate - r.t) <= 4 * math.sqrt((1 - q) / q * r.s)


def test_regression_matches_brute_force(spark, sf001):
    got = {r.term: r for r in models.recovery_driver_regression(spark, sf001).collect()}
    y = models.county_recovery(spark, sf001, "2021-01-01", "2021-12-31", "y")
    data = y.join(models.county_features(spark, sf001, "2021-07-01", "2021"), "county_fips").dropna().collect()
    terms = list(models.REGRESSION_TERMS[1:])
    x = np.array([[1.0] + [float(r[t]) for t in terms] for r in data])
    target = np.array([float(r.y) for r in data])
    assert got["intercept"].n == len(data)
    if len(data) > len(terms) + 1 and np.linalg.matrix_rank(x) == x.shape[1]:
        beta = np.linalg.lstsq(x, target, rcond=None)[0]
        for term, b in zip(models.REGRESSION_TERMS, beta):
            assert math.isclose(got[term].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
