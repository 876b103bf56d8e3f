"""Models over county features: regression, classification, clustering,
forecasting and uptake-curve fitting.

Features are assembled per county by Spark aggregations and joins. Fits use
Spark ML where a library estimator exists (logistic regression, k-means);
least squares is solved from sufficient statistics aggregated by Spark, and
the per-county curve fit runs as a grouped pandas function, one county per
group, so no step gathers more than one county's rows in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelpanel.functions.columns import date_key, as_date, ratio_of_sums
from travelpanel.operators import dimensions as dims
from travelpanel.operators import seasonal
from travelpanel.operators.recovery import recovery_rows
from travelpanel.operators.vaccination import rate
from travelpanel.plans import loads
from travelpanel.plans.mart import clean_trips_frame
from travelpanel.plans.reports import baseline_rows, county_ruca, placed_vaccination
from travelpanel.plans.vaccination import current_frame
from travelpanel.session import materialize
from travelpanel.sources.raw import read_raw

REGRESSION_TERMS = ("intercept", "metro", "dem", "age", "vax", "temp")


# ---------------------------------------------------------------- county features


def county_recovery(spark: SparkSession, raw_dir: str, start: str, end: str, name: str) -> DataFrame:
    """Per county, summed trips over summed baseline for dates in [start, end]."""
    rows = recovery_rows(baseline_rows(spark, raw_dir)).where(F.col("date").between(start, end))
    return rows.groupBy("county_fips").agg(ratio_of_sums(F.col("trips"), F.col("baseline")).alias(name))


def county_features(spark: SparkSession, raw_dir: str, vax_date: str, weather_year: str) -> DataFrame:
    """Metro flag, Democratic share, median age, vaccination rate and mean temperature per county."""
    metro = county_ruca(spark, raw_dir).select(
        "county_fips",
        F.when(F.col("ruca") == "Metro", 1.0).when(F.col("ruca") == "Not Metro", 0.0).alias("metro"),
    )
    elections = dims.clean_elections(read_raw(spark, raw_dir, "election_returns"))
    first = F.min(F.struct(F.col("top_party").isNull().alias("_none"), "top_party", "percent_democrat"))
    dem = elections.groupBy("county_fips").agg(first.alias("_w")).select(
        "county_fips", F.col("_w.percent_democrat").alias("dem")
    )
    age = dims.latest_census_rows(read_raw(spark, raw_dir, "census_estimates")).select(
        "county_fips", F.col("MEDIAN_AGE_TOT").alias("age")
    )
    vax = (
        placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"])
        .where(date_key("date") == vax_date)
        .select(F.col("fips").alias("county_fips"), rate("series_complete_pop_pct").alias("vax"))
    )
    temp = (
        loads.weather_table(spark, raw_dir)[0]
        .where(F.col("date").startswith(weather_year))
        .groupBy(F.col("fips").alias("county_fips"))
        .agg(F.avg("tmpc").alias("temp"))
    )
    out = metro
    for part in (dem, age, vax, temp):
        out = out.join(part, "county_fips", "full")
    return out


# ---------------------------------------------------------------- least squares


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[np.ndarray, int]:
    """Ordinary least-squares coefficients (intercept first) and the row count.

    Spark aggregates the centred cross-products in two passes (means, then
    products); only the (k+1) x (k+1) system reaches the driver.
    """
    means = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in [y, *xs]]).first()
    n = int(means["n"])
    if n == 0:
        return np.full(len(xs) + 1, np.nan), 0
    centred = [(F.col(c) - F.lit(means[c])) for c in [y, *xs]]
    k = len(xs)
    prods = []
    for i in range(k):
        for j in range(i, k):
            prods.append(F.sum(centred[i + 1] * centred[j + 1]).alias(f"xx_{i}_{j}"))
        prods.append(F.sum(centred[i + 1] * centred[0]).alias(f"xy_{i}"))
    sums = df.agg(*prods).first()
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = sums[f"xy_{i}"]
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    if n <= k or np.linalg.matrix_rank(xtx) < k:
        return np.full(k + 1, np.nan), n
    beta = np.linalg.solve(xtx, xty)
    intercept = means[y] - float(np.dot(beta, [means[c] for c in xs]))
    return np.concatenate([[intercept], beta]), n


def recovery_driver_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Least-squares fit of 2021 county recovery on metro status, Democratic share,
    median age, the 2021-07-01 vaccination rate and the 2021 mean temperature."""
    y = county_recovery(spark, raw_dir, "2021-01-01", "2021-12-31", "y")
    data = materialize(
        y.join(county_features(spark, raw_dir, "2021-07-01", "2021"), "county_fips").dropna()
    )
    coef, n = least_squares(data, "y", list(REGRESSION_TERMS[1:]))
    rows = [(t, float(c) if np.isfinite(c) else None, n) for t, c in zip(REGRESSION_TERMS, coef)]
    schema = "term string, coefficient double, n bigint"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- classification


def split_of(key: str, test_share: float = 0.2, seed: int = 7) -> Column:
    """``train`` or ``test``, fixed by a hash of the key."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000)) / 1000.0
    return F.when(u < test_share, "test").otherwise("train")


def recovery_outcome_classifier(spark: SparkSession, raw_dir: str, threshold: float = 1.0) -> DataFrame:
    """Logistic model of whether a county's travel had recovered by mid-2022.

    The label is 1 when the county's April to June 2022 recovery reached
    ``threshold``; features are metro status, Democratic share, median age,
    the 2022-01-01 vaccination rate and the 2021 mean temperature. Counties
    are split into training and test sets by a hash of their key. Every
    county gets a probability and a prediction: a missing feature takes the
    mean, with a flag that it was missing. Counties without a recovery value
    are scored but not learnt from.
    """
    y = county_recovery(spark, raw_dir, "2022-04-01", "2022-06-30", "recovery")
    features = ["metro", "dem", "age", "vax", "temp"]
    data = materialize(
        clean_trips_frame(spark, raw_dir).select("county_fips").where("county_fips is not null").distinct()
        .join(y, "county_fips", "left")
        .join(county_features(spark, raw_dir, "2022-01-01", "2021"), "county_fips", "left")
        .withColumn("label", (F.col("recovery") >= threshold).cast("double"))
        .withColumn("split", split_of("county_fips"))
    )
    means = data.agg(*[F.avg(c).alias(c) for c in features]).first()
    data = data.select(
        "*", *[F.coalesce(c, F.lit(means[c] or 0.0)).alias(f"{c}_filled") for c in features],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in features],
    )
    inputs = [f"{c}_{kind}" for c in features for kind in ("filled", "missing")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where((F.col("split") == "train") & F.col("label").isNotNull()))
    scored = model.transform(data)
    return scored.select(
        "county_fips",
        "split",
        "recovery",
        "label",
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    )


# ---------------------------------------------------------------- clustering


def trajectory_vectors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each county's 2020-2023 monthly recovery shape as a 48-value vector.

    Monthly ratios to the 2019 level come from one aggregation per county; a
    missing month takes the county's mean, and the vector is divided by that
    mean so clusters follow shape, not level.
    """
    rows = baseline_rows(spark, raw_dir).where(
        F.col("ratio").isNotNull() & F.col("date").between("2020-01-01", "2023-12-31")
    )
    idx = seasonal.month_index("date") - (2020 * 12)
    per_county = rows.groupBy("county_fips").agg(
        F.avg("ratio").alias("mean_ratio"),
        F.count(F.lit(1)).alias("months_used"),
        *[F.max(F.when(idx == m, F.col("ratio"))).alias(f"m{m}") for m in range(48)],
    )
    level = F.when(F.col("mean_ratio") > 0, F.col("mean_ratio")).otherwise(1.0)
    shaped = per_county.select(
        "county_fips",
        "months_used",
        "mean_ratio",
        *[(F.coalesce(F.col(f"m{m}"), F.col("mean_ratio")) / level).alias(f"m{m}") for m in range(48)],
    )
    return VectorAssembler(inputCols=[f"m{m}" for m in range(48)], outputCol="features").transform(
        shaped
    ).select("county_fips", "months_used", "mean_ratio", "features")


def county_trajectory_clusters(
    spark: SparkSession, raw_dir: str, k: int = 4, seed: int = 11
) -> DataFrame:
    """K-means clusters of counties by the shape of their 2020-2023 recovery.

    A county whose ratios are all 0 has no shape and a NULL cluster.
    """
    vectors = materialize(trajectory_vectors(spark, raw_dir))
    shaped = vectors.where(F.col("mean_ratio") > 0)
    columns = ["county_fips", "cluster", F.col("months_used").cast("int")]
    model = KMeans(k=k, seed=seed, solver="row", featuresCol="features", predictionCol="cluster").fit(shaped)
    flat = vectors.where(~(F.col("mean_ratio") > 0)).withColumn("cluster", F.lit(None).cast("int"))
    return model.transform(shaped).select(*columns).union(flat.select(*columns))


# ---------------------------------------------------------------- forecasting


def trips_forecast(spark: SparkSession, raw_dir: str, horizon: int = 12) -> DataFrame:
    """Seasonal forecast of each county's monthly trips for ``horizon`` months after the data ends.

    A month's forecast is the county's trips in the same month one year
    earlier (two when that is beyond the data too, scaled once more), scaled
    by the growth of its latest 12 months over the 12 before, summed over the
    months of the year that both have. The data end is
    the last month present in the landed trips. One aggregation per county
    carries its last 24 months as columns, and the forecasts are computed
    from them, so the history is shuffled once and never joined back.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must be between 1 and 12 months")
    clean = clean_trips_frame(spark, raw_dir).where(F.col("trips").isNotNull())
    rows = clean.select("county_fips", seasonal.month_index("date").alias("mi"), "trips")
    last = rows.agg(F.max("mi")).first()[0]
    if last is None:
        return spark.createDataFrame([], "county_fips string, date string, forecast double, growth double")
    back = F.lit(last) - F.col("mi")
    per_county = rows.groupBy("county_fips").agg(
        *[F.max(F.when(back == k, F.col("trips"))).alias(f"v{k}") for k in range(24)],
    )

    def shared_sum(first: int) -> Column:
        pairs = [(F.col(f"v{k}").isNotNull() & F.col(f"v{k + 12}").isNotNull(), F.col(f"v{k + first}")) for k in range(12)]
        return sum((F.when(both, value).otherwise(0.0) for both, value in pairs), F.lit(0.0))

    growth = F.when(shared_sum(12) > 0, shared_sum(0) / shared_sum(12))
    per_county = per_county.withColumn("growth", growth)
    g = F.coalesce(F.col("growth"), F.lit(1.0))
    steps = []
    for h in range(1, horizon + 1):
        target = last + h
        base = F.coalesce(F.col(f"v{12 - h}"), F.col(f"v{24 - h}") * g)
        steps.append(
            F.struct(
                F.lit(f"{target // 12:04d}-{target % 12 + 1:02d}-01").alias("date"),
                (base * g).alias("forecast"),
            )
        )
    return per_county.select("county_fips", "growth", F.inline(F.array(*steps))).select(
        "county_fips", "date", "forecast", "growth"
    )


# ---------------------------------------------------------------- uptake curves

UPTAKE_SCHEMA = T.StructType(
    [
        T.StructField("fips", T.StringType()),
        T.StructField("ceiling", T.DoubleType()),
        T.StructField("midpoint", T.StringType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("points", T.LongType()),
    ]
)

UPTAKE_ORIGIN = pd.Timestamp("2020-12-14")


def fit_logistic(days: np.ndarray, rates: np.ndarray) -> tuple[float, float, float, float]:
    """Least-squares fit of ``L / (1 + exp(-k (t - t0)))``: returns L, t0, k and the RMSE.

    For a fixed midpoint and speed the best ceiling is linear, so a grid over
    midpoint and speed with the ceiling solved in closed form, refined once on
    a finer grid around the best cell, finds the global fit without a solver.
    """
    best = (np.nan, np.nan, np.nan, np.inf)

    def search(t0s: np.ndarray, ks: np.ndarray) -> None:
        nonlocal best
        for k in ks:
            s = 1.0 / (1.0 + np.exp(-k * (days[None, :] - t0s[:, None])))
            denom = (s * s).sum(axis=1)
            ceil = np.where(denom > 0, (s * rates[None, :]).sum(axis=1) / np.where(denom > 0, denom, 1), 0)
            sse = ((ceil[:, None] * s - rates[None, :]) ** 2).sum(axis=1)
            i = int(np.argmin(sse))
            if sse[i] < best[3]:
                best = (float(ceil[i]), float(t0s[i]), float(k), float(sse[i]))

    span = max(float(days.max() - days.min()), 1.0)
    search(np.linspace(days.min() - span / 2, days.max() + span / 2, 121), np.geomspace(1e-3, 1.0, 60))
    _, t0, k, _ = best
    search(np.linspace(t0 - span / 60, t0 + span / 60, 41), np.linspace(k * 0.8, k * 1.2, 41))
    ceil, t0, k, sse = best
    return ceil, t0, k, float(np.sqrt(sse / len(days)))


def _fit_county(pdf: pd.DataFrame) -> pd.DataFrame:
    days = pdf["day"].to_numpy(dtype=float)
    rates = pdf["rate"].to_numpy(dtype=float)
    ceil, t0, k, rmse = fit_logistic(days, rates)
    midpoint = (UPTAKE_ORIGIN + pd.Timedelta(days=round(t0))).strftime("%Y-%m-%d")
    return pd.DataFrame(
        [{"fips": pdf["fips"].iloc[0], "ceiling": ceil, "midpoint": midpoint, "speed": k, "rmse": rmse, "points": len(pdf)}]
    )


def vaccination_uptake_fit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """S-shaped uptake curve per county: ceiling rate, midpoint date and speed per day.

    Fitted to the county's current completed-series rate by day; one county
    (at most a few hundred days) per grouped pandas call.
    """
    current = current_frame(spark, raw_dir, ["date", "fips", "series_complete_pop_pct"], unplaced=False)
    points = current.select(
        "fips",
        F.datediff(as_date("date"), F.lit(UPTAKE_ORIGIN.strftime("%Y-%m-%d")).cast("date")).alias("day"),
        rate("series_complete_pop_pct").alias("rate"),
    ).where(F.col("rate").isNotNull())
    return points.groupBy("fips").applyInPandas(_fit_county, UPTAKE_SCHEMA)
