"""Same-month comparisons across years: positional lags, fixed baselines, calendar offsets.

Every comparison is a window over one county: partitioned by county (and
month of year where the comparison is seasonal), so the exchange is a hash
on the county and each window partition holds one county's few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key, as_date, safe_ratio

# Measures compared with the same month two recorded years earlier.
LAGGED_MEASURES = (
    "pop_not_stay_at_home",
    "trips",
    "trips_1",
    "trips_1_3",
    "trips_3_5",
    "trips_5_10",
    "trips_10_25",
    "trips_25_50",
    "trips_50_100",
)

BASELINE_YEAR = 2019


def seasonal_window(entity: str = "county_fips") -> Window:
    return Window.partitionBy(entity, "month").orderBy("year")


def month_index(d: str | Column) -> Column:
    """Months since year 0 of a date text; consecutive calendar months differ by 1."""
    m = as_date(d)
    return F.year(m) * 12 + F.month(m) - 1


def with_seasonal_comparisons(
    df: DataFrame,
    measures: Sequence[str] = LAGGED_MEASURES,
    as_written: Sequence[str] = (),
    offset: int = 2,
    entity: str = "county_fips",
) -> DataFrame:
    """Add ``<x>_2yr_diff`` and ``<x>_2yr_diff_pct`` for each measure.

    ``prev(x)`` is ``x`` of the row ``offset`` rows earlier among the entity's
    rows of the same month of year, ordered by year: it counts rows, so a
    missing year reaches further back. The ratio is ``x / prev`` when prev is
    present and non-zero. For measures in ``as_written`` the ratio is instead
    ``x - prev / prev`` (that is ``x - 1``), a miswritten formula kept for
    compatibility with tables built by it. Each lag is evaluated once.
    """
    w = seasonal_window(entity)
    with_prev = df.select("*", *[F.lag(m, offset).over(w).alias(f"_prev_{m}") for m in measures])
    diffs = [(F.col(m) - F.col(f"_prev_{m}")).alias(f"{m}_2yr_diff") for m in measures]
    pcts = []
    for m in measures:
        prev = F.col(f"_prev_{m}")
        if m in as_written:
            pct = F.when(prev.isNotNull() & (prev != 0), F.col(m) - prev / prev)
        else:
            pct = safe_ratio(m, prev)
        pcts.append(pct.alias(f"{m}_2yr_diff_pct"))
    return with_prev.select(*df.columns, *diffs, *pcts)


def with_baseline(
    df: DataFrame,
    measure: str = "trips",
    baseline_year: int = BASELINE_YEAR,
    entity: str = "county_fips",
    name: str = "baseline",
) -> DataFrame:
    """Add the measure's value in the same month of the baseline year."""
    w = Window.partitionBy(entity, "month")
    return df.withColumn(
        name, F.max(F.when(F.col("year") == baseline_year, F.col(measure))).over(w)
    )


def baseline_ratio(clean: DataFrame, baseline_year: int = BASELINE_YEAR) -> DataFrame:
    """Each county-month's trips against the same month of the baseline year."""
    return with_baseline(clean, baseline_year=baseline_year).select(
        "county_fips",
        date_key("date").alias("date"),
        "state_code",
        "trips",
        "baseline",
        safe_ratio("trips", "baseline").alias("ratio"),
    )


def with_calendar_offset(
    df: DataFrame,
    measure: str,
    months_back: int,
    name: str,
    entity: str = "county_fips",
) -> DataFrame:
    """Add the measure's value exactly ``months_back`` calendar months earlier.

    A range frame over the month index finds the row by value, so a missing
    month gives NULL instead of reaching further back.
    """
    w = (
        Window.partitionBy(entity)
        .orderBy(month_index("date"))
        .rangeBetween(-months_back, -months_back)
    )
    return df.withColumn(name, F.max(measure).over(w))
