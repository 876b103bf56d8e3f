"""The recovery mart: one row per county and month with two-year comparisons,
vaccination, demographics, election, urban class and weather.

Also the cleaning jobs it is built from and the comparison views over trips.
The ``*_frame`` functions take DataFrames and return plans; the job functions
take ``(spark, raw_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key, safe_ratio, share_of_total
from travelpanel.operators import dimensions as dims
from travelpanel.operators import seasonal
from travelpanel.operators import trips as trip_ops
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators.versions import latest_per_key
from travelpanel.plans import loads
from travelpanel.session import job_storage
from travelpanel.sources.raw import overwrite_table, read_raw

VAX_COLUMNS = (
    "series_complete_18plus",
    "series_complete_18pluspop_pct",
    "series_complete_65plus",
    "series_complete_65pluspop_pct",
    "series_complete_yes",
    "series_complete_pop_pct",
)
CENSUS_COLUMNS = ("AGE18PLUS_TOT", "AGE18PLUS_FEM", "AGE18PLUS_MALE", "AGE18PLUS_PCT_FEM")
WEATHER_MEASURES = ("cddc", "hddc", "pcpn", "tmax", "tmin", "tmpc")

MART_COLUMNS = (
    ["date", "state_code", "county_fips", "county"]
    + ["pop_stay_at_home", "pop_not_stay_at_home", "pct_pop_stay_at_home"]
    + [
        "trips",
        "trips_1",
        "trips_1_3",
        "trips_3_5",
        "trips_5_10",
        "trips_10_25",
        "trips_25_50",
        "trips_50_100",
    ]
    + [f"{m}_2yr_diff" for m in seasonal.LAGGED_MEASURES]
    + [f"{m}_2yr_diff_pct" for m in seasonal.LAGGED_MEASURES]
    + list(VAX_COLUMNS)
    + list(CENSUS_COLUMNS)
    + ["percent_democrat", "top_party", "ruca", "ruca_det"]
    + list(WEATHER_MEASURES)
)


# ---------------------------------------------------------------- plans over frames


def landed_trips_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed trips as a plan over the raw extract (nothing stored)."""
    return trip_ops.land_trips(read_raw(spark, raw_dir, "trip_records"))[0]


def clean_trips_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    return trip_ops.clean_trips(landed_trips_frame(spark, raw_dir))


def landed_vaccination_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vax_ops.land_vaccination(read_raw(spark, raw_dir, "vaccination_records"))


def build_mart(
    clean: DataFrame,
    vaccination: DataFrame,
    census: DataFrame,
    elections: DataFrame,
    urban: DataFrame,
    weather: DataFrame,
    as_written: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Join the five sources to each clean trips row and add the comparisons.

    The lags run over the joined rows, so a county with a tied election has
    one row per winner and year and its lag reaches back one year. Joins that
    can multiply rows (the county dimensions) therefore come before the
    window; vaccination and weather are unique per county and day, so they
    are joined after it without changing any lag.

    The order also keeps exchanges few: the county dimensions are keyed by
    county alone, so when they are too large to broadcast the trips are
    hashed by county once for all three and the window (county and month of
    year) reuses that partitioning; the day-keyed joins then share one more
    exchange on county and day. Small dimensions are broadcast by the
    planner from their measured size. ``as_written`` keeps the miswritten
    trips ratio (trips - 1) that tables built by the original formula carry;
    ``strict=False`` turns a zero population total into a NULL share instead
    of a failure.
    """
    trips = clean.withColumn("date", date_key("date"))
    cen = census.select(F.col("fips").alias("county_fips"), *CENSUS_COLUMNS)
    ele = elections.select("county_fips", "percent_democrat", "top_party")
    county_joined = (
        trips.join(cen, "county_fips", "left")
        .join(ele, "county_fips", "left")
        .join(urban, "county_fips", "left")
    )
    compared = seasonal.with_seasonal_comparisons(
        county_joined, as_written=("trips",) if as_written else ()
    )
    # Rows of doses not placed in a county never name a county; dropping them
    # before the exchange keeps that hot code out of the join.
    vax = vaccination.where(F.col("fips") != vax_ops.UNPLACED).select(
        date_key("date").alias("date"), F.col("fips").alias("county_fips"), *VAX_COLUMNS
    )
    wea = weather.select("date", F.col("fips").alias("county_fips"), *WEATHER_MEASURES)
    joined = (
        compared.join(vax, ["county_fips", "date"], "left")
        .join(wea, ["county_fips", "date"], "left")
        .withColumn(
            "pct_pop_stay_at_home",
            share_of_total("pop_stay_at_home", "pop_not_stay_at_home", strict=strict),
        )
    )
    return joined.select(*MART_COLUMNS)


# ---------------------------------------------------------------- jobs


def clean_trips(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Landed trips typed: thirteen measures as doubles, year and month of year added."""
    return clean_trips_frame(spark, raw_dir)


def clean_census(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County key, state name, adult counts and female share of the latest estimate."""
    return dims.clean_census(read_raw(spark, raw_dir, "census_estimates"))


def clean_elections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Democratic share and winning parties of each county in the 2020 returns."""
    return dims.clean_elections(read_raw(spark, raw_dir, "election_returns"))


def election_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Party slices with their county's largest summed vote in 2020; ties kept."""
    return dims.election_winners(read_raw(spark, raw_dir, "election_returns"))


def seasonal_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nine travel measures against the same month two recorded years earlier."""
    clean = clean_trips_frame(spark, raw_dir)
    out = seasonal.with_seasonal_comparisons(clean)
    return out.select(
        "county_fips",
        date_key("date").alias("date"),
        *[f"{m}_2yr_diff" for m in seasonal.LAGGED_MEASURES],
        *[f"{m}_2yr_diff_pct" for m in seasonal.LAGGED_MEASURES],
    )


def seasonal_ratio_as_written(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The miswritten trips ratio (trips - prev / prev) beside the true ratio."""
    clean = clean_trips_frame(spark, raw_dir)
    w = seasonal.seasonal_window()
    prev = F.lag("trips", 2).over(w)
    with_prev = clean.select("county_fips", "date", "trips", prev.alias("_prev"))
    p = F.col("_prev")
    ok = p.isNotNull() & (p != 0)
    return with_prev.select(
        "county_fips",
        date_key("date").alias("date"),
        "trips",
        F.when(ok, F.col("trips") - p / p).alias("as_written"),
        F.when(ok, F.col("trips") / p).alias("ratio"),
    )


def seasonal_comparison_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trips against the same calendar month exactly two years earlier (by year value)."""
    clean = clean_trips_frame(spark, raw_dir)
    out = seasonal.with_calendar_offset(clean, "trips", 24, "prior_trips")
    return out.select(
        "county_fips",
        date_key("date").alias("date"),
        "trips",
        "prior_trips",
        (F.col("trips") - F.col("prior_trips")).alias("diff"),
        safe_ratio("trips", "prior_trips").alias("ratio"),
    )


def baseline_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each county-month's trips against the same month of 2019."""
    return seasonal.baseline_ratio(clean_trips_frame(spark, raw_dir)).drop("state_code")


def mart_inputs(spark: SparkSession, raw_dir: str, storage: str) -> dict[str, DataFrame]:
    """Land trips, vaccination and weather as their load jobs do; plan the dimensions."""
    trips_path = loads.land_trip_records(spark, raw_dir, storage)
    vax_path = loads.land_vaccination_records(spark, raw_dir, storage)
    weather_path = loads.land_weather(spark, raw_dir, storage)
    return {
        "clean": trip_ops.clean_trips(spark.read.parquet(trips_path)),
        "vaccination": spark.read.parquet(vax_path),
        "census": dims.clean_census(read_raw(spark, raw_dir, "census_estimates")),
        "elections": dims.clean_elections(read_raw(spark, raw_dir, "election_returns")),
        "urban": dims.urban_labels(read_raw(spark, raw_dir, "urban_rural_codes")),
        "weather": spark.read.parquet(weather_path),
    }


def recovery_mart(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """Build and store the 53-column county-by-month recovery mart from the raw inputs.

    Lands trips, vaccination and weather, joins them with the county
    dimensions, and replaces ``mart/recovery`` whole. Returns the stored mart.
    """
    root = storage or job_storage(spark, raw_dir, "recovery_mart")
    mart = build_mart(**mart_inputs(spark, raw_dir, root))
    overwrite_table(mart, f"{root}/mart/recovery")
    return spark.read.parquet(f"{root}/mart/recovery")


def one_row_per_key(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Mart inputs with at most one row to join to each trips row.

    Of tied election winners the alphabetically first stays.
    """
    first = Window.partitionBy("county_fips").orderBy(F.col("top_party").asc_nulls_last(), "state")
    placed = inputs["vaccination"].where(F.col("fips") != vax_ops.UNPLACED)
    return inputs | {
        "elections": inputs["elections"].withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n"),
        "census": latest_per_key(inputs["census"], ["fips"], "AGE18PLUS_TOT"),
        "urban": latest_per_key(inputs["urban"], ["county_fips"], "ruca"),
        "vaccination": latest_per_key(placed, ["fips", date_key("date")]),
    }


def county_month_mart(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """The recovery mart with exactly one row per county and month, so that it can be summed.

    Replaces ``mart/county_month`` whole and returns the stored table.
    """
    root = storage or job_storage(spark, raw_dir, "county_month_mart")
    overwrite_table(build_mart(**one_row_per_key(mart_inputs(spark, raw_dir, root))), f"{root}/mart/county_month")
    return spark.read.parquet(f"{root}/mart/county_month")


def quarterly(mart: DataFrame) -> DataFrame:
    """County-quarters of a mart with one row per county and month.

    Trips are summed, rates and weather averaged over the months that have
    them; ``months`` counts those with trips. Labels are the latest month's.
    """
    first_month = F.floor((F.substring("date", 6, 2).cast("int") - 1) / 3) * 3 + 1
    quarter = F.concat(F.substring("date", 1, 4), F.lit("-"), F.lpad(first_month.cast("string"), 2, "0"), F.lit("-01"))
    labels = ["state_code", "county", "ruca", "top_party"]
    trips = [c for c in MART_COLUMNS if c.startswith("trips") and "2yr" not in c]
    rates = ["series_complete_pop_pct", "series_complete_18pluspop_pct", "series_complete_65pluspop_pct"]
    rolled = mart.groupBy("county_fips", quarter.alias("quarter")).agg(
        F.max(F.struct("date", *labels)).alias("_last"),
        F.count("trips").cast("int").alias("months"),
        *[F.sum(c).alias(c) for c in trips],
        *[F.avg(vax_ops.rate(c)).alias(c) for c in rates],
        *[F.avg(c).alias(c) for c in WEATHER_MEASURES],
    )
    return rolled.select(
        "county_fips", "quarter", *[f"_last.{c}" for c in labels], "months", *trips, *rates, *WEATHER_MEASURES
    )


def mart_quarterly_rollup(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """Build the county-month mart and store its quarters, replacing ``mart/quarterly`` whole."""
    root = storage or job_storage(spark, raw_dir, "mart_quarterly_rollup")
    overwrite_table(quarterly(county_month_mart(spark, raw_dir, root)), f"{root}/mart/quarterly")
    return spark.read.parquet(f"{root}/mart/quarterly")
