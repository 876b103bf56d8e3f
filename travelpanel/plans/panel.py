"""How travel recovery moves with vaccination and weather within counties."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key
from travelpanel.operators.vaccination import rate
from travelpanel.plans import loads
from travelpanel.plans.reports import baseline_rows, placed_vaccination

PANEL_TERMS = ("vax", "tmpc", "pcpn")


def within_products(observations: DataFrame, unit: str, period: str, outcome: str, terms: Sequence[str]) -> tuple[np.ndarray, int, int]:
    """Cross products of period indicators, terms and outcome after taking away each unit's means.

    Returns the matrix, in that order, the number of periods and of observations. A unit's rows, at most a few for
    each period, are brought together; a task adds up the matrices of all its units, and the driver gets the
    sums, whose size depends on the number of periods only.
    """
    periods = sorted(r[0] for r in observations.select(period).distinct().collect())
    number = {p: k for k, p in enumerate(periods)}
    width = len(periods) + len(terms) + 1
    values = [F.col(c).cast("double").alias(c) for c in (*terms, outcome)]
    units = observations.groupBy(unit).agg(F.collect_list(F.struct(F.col(period).alias("period"), F.array(*values).alias("values"))).alias("rows"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            for rows in batch.column(0).to_pylist():
                own = np.zeros((len(rows), width))
                own[np.arange(len(rows)), [number[r["period"]] for r in rows]] = 1
                own[:, len(periods) :] = [r["values"] for r in rows]
                own -= own.mean(axis=0)
                total, n = total + own.T @ own, n + len(rows)
        if n:
            at = np.arange(width * width)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()), pa.array(np.where(at, 0, n))], ["cell", "value", "n"])

    sums = units.select("rows").mapInArrow(add_up, "cell long, value double, n long").groupBy("cell").agg(F.sum("value"), F.sum("n")).collect()
    products, n = np.zeros(width * width), 0
    for cell, value, count in sums:
        products[cell], n = value, n + count
    return products.reshape(width, width), len(periods), n


def solve_terms(products: np.ndarray, periods: int, tolerance: float = 1e-9) -> list[float | None]:
    """Least-squares coefficients of the terms, period effects taken out; None where the data leave one open."""
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    scaled = products / np.outer(scale, scale)
    effects, cross = scaled[:periods, :periods], scaled[:periods, periods:]
    rest = scaled[periods:, periods:] - cross.T @ np.linalg.pinv(effects, rcond=tolerance, hermitian=True) @ cross
    own, target = rest[:-1, :-1], rest[:-1, -1]
    size, direction = np.linalg.eigh(own)
    clear = size > tolerance
    solved = direction[:, clear] @ ((direction[:, clear].T @ target) / size[clear])
    open_terms = (np.abs(direction[:, ~clear]) > 1e-6).any(axis=1)
    factors = scale[-1] / scale[periods:-1]
    return [None if unclear else float(b) for b, unclear in zip(solved * factors, open_terms, strict=True)]


def fixed_effects(observations: DataFrame, unit: str, period: str, outcome: str, terms: Sequence[str]) -> DataFrame:
    """Least squares with an effect of each unit and of each period, for panels that lack some rows.

    ``term``, ``coefficient`` and ``n`` per term. Rows with a null are left out.
    """
    known = observations.dropna(subset=[unit, period, outcome, *terms])
    products, periods, n = within_products(known, unit, period, outcome, terms)
    found = solve_terms(products, periods)
    return observations.sparkSession.createDataFrame([(t, b, n) for t, b in zip(terms, found, strict=True)], "term string, coefficient double, n long")


def panel_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County-months with a recovery ratio, the completed-vaccination rate, mean temperature and precipitation.

    Vaccination covers the fewest months, and joining it first keeps the other ones out of the second exchange.
    """
    vax = placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"]).select(
        F.col("fips").alias("county_fips"), date_key("date").alias("date"), rate("series_complete_pop_pct").alias("vax")
    )
    weather = loads.weather_table(spark, raw_dir)[0].select(F.col("fips").alias("county_fips"), "date", "tmpc", "pcpn")
    rows = baseline_rows(spark, raw_dir).where("ratio is not null").select("county_fips", "date", "ratio")
    return rows.join(vax.where("vax is not null"), ["county_fips", "date"]).join(weather, ["county_fips", "date"])


def recovery_panel_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How travel recovery moves with vaccination, temperature and rain within counties.

    Lasting differences between counties and swings that all counties share in a month are taken out.
    """
    return fixed_effects(panel_observations(spark, raw_dir), "county_fips", "date", "ratio", PANEL_TERMS)
