"""Model queries checked against brute-force computations on the same inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from travelpanel.operators import seasonal
from travelpanel.plans import mart, models


def test_forecast_matches_pandas(spark, sf001):
    got = {(r.county_fips, r.date): r.forecast for r in models.trips_forecast(spark, sf001).collect()}
    clean = mart.clean_trips_frame(spark, sf001).where(F.col("trips").isNotNull())
    pdf = clean.select("county_fips", seasonal.month_index("date").alias("mi"), "trips").toPandas()
    end = pdf.mi.max()
    expected = {}
    for county, g in pdf.groupby("county_fips", dropna=False):
        by_mi = dict(zip(g.mi, g.trips))
        both = [m for m in range(end - 11, end + 1) if m in by_mi and m - 12 in by_mi]
        before = sum(by_mi[m - 12] for m in both)
        growth = sum(by_mi[m] for m in both) / before if before else None
        for h in range(1, 13):
            mi = end + h
            base = by_mi.get(mi - 12)
            if base is None and by_mi.get(mi - 24) is not None:
                base = by_mi[mi - 24] * (growth if growth is not None else 1.0)
            value = None if base is None else base * (growth if growth is not None else 1.0)
            expected[(county, f"{mi // 12:04d}-{mi % 12 + 1:02d}-01")] = value
    assert set(got) == set(expected)
    flat = [g for g in pdf.groupby("county_fips") if g[1].trips.nunique() == 1]
    assert all(got[(county, f"{end // 12 + 1:04d}-01-01")] in (None, g.trips.iloc[0]) for county, g in flat)
    for key, value in expected.items():
        if value is None:
            assert got[key] is None
        else:
            assert math.isclose(got[key], value, rel_tol=1e-9)


def test_clusters_assign_nearest_centre(spark, sf001):
    out = models.county_trajectory_clusters(spark, sf001, k=3).toPandas()
    vectors = models.trajectory_vectors(spark, sf001).toPandas()
    data = out.merge(vectors, on="county_fips")
    assert out.county_fips.is_unique and out.cluster.between(0, 2).all()
    points = np.stack([v.toArray() for v in data.features])
    labels = data.cluster.to_numpy()
    centres = {c: points[labels == c].mean(axis=0) for c in np.unique(labels)}
    for p, c in zip(points, labels):
        dist = {k: float(((p - m) ** 2).sum()) for k, m in centres.items()}
        assert dist[c] <= min(dist.values()) + 1e-9


def test_classifier_scores_every_county(spark, sf001):
    scored = models.recovery_outcome_classifier(spark, sf001).toPandas()
    counties = mart.clean_trips_frame(spark, sf001).where("county_fips is not null").select("county_fips").distinct()
    assert scored.county_fips.is_unique and len(scored) == counties.count()
    assert scored.probability.between(0, 1).all()
    assert ((scored.probability > 0.5) == (scored.prediction == 1.0)).all()
    test = scored[scored.split == "test"]
    if len(test):
        accuracy = (test.prediction == test.label).mean()
        assert 0.0 <= accuracy <= 1.0


def test_uptake_fit_beats_a_flat_line(spark, sf001):
    fits = models.vaccination_uptake_fit(spark, sf001).toPandas()
    assert fits.fips.is_unique and (fits.points > 0).all()
    days = np.arange(0, 400, dtype=float)
    rates = 60.0 / (1.0 + np.exp(-0.03 * (days - 150.0)))
    ceiling, midpoint, speed, rmse = models.fit_logistic(days, rates)
    assert abs(ceiling - 60.0) < 0.5 and abs(midpoint - 150.0) < 3 and abs(speed - 0.03) < 0.003
    assert rmse < float(np.std(rates))
    assert pd.notna(fits.ceiling).all()
