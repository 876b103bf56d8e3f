"""Travel reports over the landed trips: recovery by segment, rankings, runs, trends.

Every report is a plan over the raw folder; nothing is stored. Recovery is
``sum(trips) / sum(baseline)`` over county-months where both are present,
with the baseline the same county's same month of 2019.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import (
    as_date,
    band,
    date_key,
    as_date,
    months_between_starts,
    ratio_of_sums,
    safe_ratio,
    urban_class,
    zero_pad,
)
from travelpanel.operators import dimensions as dims
from travelpanel.operators import seasonal
from travelpanel.operators.recovery import recovery, recovery_rows
from travelpanel.operators.vaccination import current_vaccination_columns, is_month_start, rate
from travelpanel.plans import loads
from travelpanel.plans.mart import clean_trips_frame, landed_trips_frame
from travelpanel.plans.weather import weather_anomaly
from travelpanel.sources.raw import read_raw
from travelpanel.sources.schemas import TRIP_BANDS

LAGGING_THRESHOLD = 0.8
LAGGING_MIN_MONTHS = 6


def baseline_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County-months with trips, 2019 baseline, ratio and state code."""
    return seasonal.baseline_ratio(clean_trips_frame(spark, raw_dir))


def placed_vaccination(spark: SparkSession, raw_dir: str, columns: list[str]) -> DataFrame:
    """Landed first-of-month vaccination rows of placed counties, reduced to
    ``date``, ``fips`` and ``columns``.

    Rows of doses not placed in a county never match a county key; they are
    left out before any exchange, so that hot code stays out of joins. Only
    the requested columns travel through the version choice.
    """
    raw = read_raw(spark, raw_dir, "vaccination_records").where(is_month_start("date"))
    return current_vaccination_columns(raw, ["date", "fips", *columns], unplaced=False)


def county_ruca(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``(county_fips, ruca)`` from the urban-rural codes; one row per county."""
    codes = read_raw(spark, raw_dir, "urban_rural_codes")
    return codes.select(zero_pad("FIPS_code", 5).alias("county_fips"), urban_class("_2013_code").alias("ruca"))


def county_party(spark: SparkSession, raw_dir: str) -> DataFrame:
    """``(county_fips, top_party)``: each county's alphabetically first 2020 winner."""
    return dims.first_winner_per_county(
        dims.clean_elections(read_raw(spark, raw_dir, "election_returns"))
    )


# ---------------------------------------------------------------- recovery by segment


def recovery_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National travel recovery per month."""
    return recovery(baseline_rows(spark, raw_dir)).select("date", "recovery", "counties")


def recovery_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel recovery per month and state."""
    return recovery(baseline_rows(spark, raw_dir), ["state_code"]).select(
        "date", "state_code", "recovery", "counties"
    )


def recovery_by_metro(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel recovery per month of metro against non-metro counties."""
    rows = baseline_rows(spark, raw_dir).join(county_ruca(spark, raw_dir), "county_fips", "left")
    return recovery(rows, ["ruca"]).select("date", "ruca", "recovery", "counties")


def recovery_by_party(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel recovery per month of counties grouped by their 2020 winning party."""
    rows = baseline_rows(spark, raw_dir).join(county_party(spark, raw_dir), "county_fips", "left")
    return recovery(rows, ["top_party"]).select("date", "top_party", "recovery", "counties")


def recovery_by_vax_band(spark: SparkSession, raw_dir: str, width: float = 10) -> DataFrame:
    """Travel recovery per month by band of the completed-vaccination rate on the month's first day."""
    vax = placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"]).select(
        date_key("date").alias("date"),
        F.col("fips").alias("county_fips"),
        band(rate("series_complete_pop_pct"), width).alias("band"),
    )
    rows = baseline_rows(spark, raw_dir).join(vax, ["county_fips", "date"], "left")
    return recovery(rows, ["band"]).select("date", "band", "recovery", "counties")


def recovery_by_age_band(spark: SparkSession, raw_dir: str, width: float = 5) -> DataFrame:
    """Travel recovery per month by band of the county's median age (latest estimate)."""
    ages = dims.latest_census_rows(read_raw(spark, raw_dir, "census_estimates")).select(
        "county_fips", band("MEDIAN_AGE_TOT", width).alias("band")
    )
    rows = baseline_rows(spark, raw_dir).join(ages, "county_fips", "left")
    return recovery(rows, ["band"]).select("date", "band", "recovery", "counties")


def recovery_by_weather_band(spark: SparkSession, raw_dir: str, width: float = 10) -> DataFrame:
    """Travel recovery per month by band of the county's mean temperature that month."""
    weather = loads.weather_table(spark, raw_dir)[0].select(
        "date", F.col("fips").alias("county_fips"), band("tmpc", width).alias("band")
    )
    rows = baseline_rows(spark, raw_dir).join(weather, ["county_fips", "date"], "left")
    return recovery(rows, ["band"]).select("date", "band", "recovery", "counties")


def recovery_by_distance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recovery per month of each trip-distance band against its own 2019 level.

    The ten baselines come from one window over county and month of year;
    the bands are then stacked into rows and aggregated per date and band.
    """
    clean = clean_trips_frame(spark, raw_dir)
    w = Window.partitionBy("county_fips", "month")
    bases = [
        F.max(F.when(F.col("year") == seasonal.BASELINE_YEAR, F.col(b))).over(w).alias(f"_base_{b}")
        for b in TRIP_BANDS
    ]
    wide = clean.select(date_key("date").alias("date"), *TRIP_BANDS, *bases)
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(b).alias("band"), F.col(b).alias("value"), F.col(f"_base_{b}").alias("base"))
                for b in TRIP_BANDS
            ]
        )
    )
    long = wide.select("date", stacked).where(F.col("value").isNotNull() & F.col("base").isNotNull())
    return long.groupBy("date", "band").agg(
        ratio_of_sums(F.col("value"), F.col("base")).alias("recovery"),
        F.count(F.lit(1)).alias("counties"),
    )


def stay_at_home_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of the population staying at home per month across all counties."""
    clean = clean_trips_frame(spark, raw_dir).where(
        F.col("pop_stay_at_home").isNotNull() & F.col("pop_not_stay_at_home").isNotNull()
    )
    stay, out = F.sum("pop_stay_at_home"), F.sum("pop_not_stay_at_home")
    return clean.groupBy(date_key("date").alias("date")).agg(
        safe_ratio(stay, stay + out).alias("share"), F.count(F.lit(1)).alias("counties")
    )


def long_distance_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of trips of 50 miles or more per month, for metro and non-metro counties."""
    long_bands = ["trips_50_100", "trips_100_250", "trips_250_500", "trips_500"]
    clean = clean_trips_frame(spark, raw_dir)
    present = F.col("trips").isNotNull()
    for b in long_bands:
        present = present & F.col(b).isNotNull()
    rows = clean.where(present).join(county_ruca(spark, raw_dir), "county_fips", "left")
    long_sum = sum((F.col(b) for b in long_bands[1:]), F.col(long_bands[0]))
    return rows.groupBy(date_key("date").alias("date"), "ruca").agg(
        ratio_of_sums(long_sum, F.col("trips")).alias("share"),
        F.count(F.lit(1)).alias("counties"),
    )


# ---------------------------------------------------------------- rankings and extremes


def county_recovery_top_k(
    spark: SparkSession, raw_dir: str, month: str = "2021-06-01", k: int = 5
) -> DataFrame:
    """The ``k`` counties of each state with the highest recovery ratio in one month."""
    rows = baseline_rows(spark, raw_dir).where(
        (F.col("date") == month) & F.col("ratio").isNotNull()
    )
    w = Window.partitionBy("state_code").orderBy(F.col("ratio").desc(), F.col("county_fips").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("state_code", "rank", "county_fips", "ratio")


def state_recovery_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """States ranked by travel recovery within each month (dense rank)."""
    states = recovery_by_state(spark, raw_dir).where(
        F.col("recovery").isNotNull() & F.col("state_code").isNotNull()
    )
    w = Window.partitionBy("date").orderBy(F.col("recovery").desc())
    return states.select(
        "date", "state_code", "recovery", F.dense_rank().over(w).cast("int").alias("rank")
    )


def _troughs(rows: DataFrame) -> DataFrame:
    lowest = F.min(F.struct("ratio", "date"))
    return (
        rows.where(F.col("date").startswith("2020") & F.col("ratio").isNotNull())
        .groupBy("county_fips")
        .agg(lowest.alias("_t"))
        .select("county_fips", F.col("_t.date").alias("trough_date"), F.col("_t.ratio").alias("trough_ratio"))
    )


def pandemic_trough(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each county's 2020 month with the lowest travel relative to 2019."""
    return _troughs(baseline_rows(spark, raw_dir))


def recovery_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each county's first month after its 2020 trough with travel back at the 2019 level.

    One window over the county finds the trough on every row, and one
    aggregation on the same partitioning takes the first recovered month:
    the county's rows are exchanged once and never joined back.
    """
    rows = baseline_rows(spark, raw_dir).select("county_fips", "date", "ratio")
    in_2020 = F.col("date").startswith("2020") & F.col("ratio").isNotNull()
    trough = F.min(F.when(in_2020, F.struct("ratio", "date"))).over(Window.partitionBy("county_fips"))
    marked = rows.withColumn("_t", trough).where(F.col("_t").isNotNull())
    after = (F.col("date") > F.col("_t.date")) & (F.col("ratio") >= 1.0)
    out = marked.groupBy("county_fips").agg(
        F.first("_t.date").alias("trough_date"),
        F.min(F.when(after, F.col("date"))).alias("recovered_date"),
    )
    return out.select(
        "county_fips",
        "trough_date",
        "recovered_date",
        F.when(
            F.col("recovered_date").isNotNull(),
            months_between_starts("recovered_date", "trough_date"),
        ).alias("months"),
    )


def lagging_county_streaks(
    spark: SparkSession,
    raw_dir: str,
    threshold: float = LAGGING_THRESHOLD,
    min_months: int = LAGGING_MIN_MONTHS,
) -> DataFrame:
    """Counties whose travel stayed below ``threshold`` of baseline for ``min_months`` or more.

    Runs are islands of consecutive calendar months: among a county's lagging
    months, the month index minus the row number is constant within a run.
    """
    rows = baseline_rows(spark, raw_dir).where(
        F.col("ratio").isNotNull() & (F.col("ratio") < threshold)
    )
    idx = seasonal.month_index("date")
    w = Window.partitionBy("county_fips").orderBy(idx)
    islands = rows.select("county_fips", "date", (idx - F.row_number().over(w)).alias("_run"))
    runs = islands.groupBy("county_fips", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )
    longest = runs.groupBy("county_fips").agg(
        F.min(F.struct((-F.col("months")).alias("neg"), "start_date", "end_date", "months")).alias("_r")
    )
    return longest.select(
        "county_fips", "_r.start_date", "_r.end_date", "_r.months"
    ).where(F.col("months") >= min_months)


# ---------------------------------------------------------------- county trends


def trips_rolling_average(spark: SparkSession, raw_dir: str, months: int = 3) -> DataFrame:
    """Moving average of each county's trips over ``months`` calendar months."""
    clean = clean_trips_frame(spark, raw_dir)
    w = (
        Window.partitionBy("county_fips")
        .orderBy(seasonal.month_index("date"))
        .rangeBetween(-(months - 1), 0)
    )
    return clean.select(
        "county_fips",
        date_key("date").alias("date"),
        F.avg("trips").over(w).alias("avg_trips"),
        F.count("trips").over(w).cast("int").alias("months_used"),
    )


def trips_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change of each county's trips from the preceding calendar month."""
    clean = seasonal.with_calendar_offset(clean_trips_frame(spark, raw_dir), "trips", 1, "prev_trips")
    return clean.select(
        "county_fips",
        date_key("date").alias("date"),
        "trips",
        "prev_trips",
        (F.col("trips") - F.col("prev_trips")).alias("change"),
        safe_ratio("trips", "prev_trips").alias("ratio"),
    )


def trips_per_capita(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly trips per resident, using the latest population estimate."""
    pop = dims.latest_census_rows(read_raw(spark, raw_dir, "census_estimates")).select(
        "county_fips", F.col("POPESTIMATE").alias("population")
    )
    rows = clean_trips_frame(spark, raw_dir).join(pop, "county_fips", "left")
    return rows.select(
        "county_fips",
        date_key("date").alias("date"),
        "population",
        safe_ratio("trips", "population").alias("per_capita"),
    )


def month_text(index: Column) -> Column:
    """``yyyy-MM-01`` of a month index (months since year 0)."""
    return F.format_string(
        "%04d-%02d-01", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int")
    )


def _with_following_months(rows: DataFrame) -> DataFrame:
    """Each row with the months up to its county's next present month, exploded.

    ``_k`` is 0 for the present row and 1, 2, ... for the missing months that
    follow it; months after the county's last row are not generated.
    """
    w = Window.partitionBy("county_fips").orderBy("_i")
    nxt = F.lead("_i").over(w)
    spans = rows.withColumn("_next", nxt)
    gap = F.coalesce(F.col("_next") - F.col("_i") - 1, F.lit(0))
    return spans.select("*", F.explode(F.sequence(F.lit(0), gap)).alias("_k"))


def county_month_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months missing inside each county's run of landed travel records.

    One window over each county pairs every present month with the next;
    the months strictly between them are the gaps.
    """
    landed = landed_trips_frame(spark, raw_dir).select(
        "county_fips", seasonal.month_index("date").alias("_i")
    )
    months = _with_following_months(landed)
    return months.where(F.col("_k") > 0).select(
        "county_fips", month_text(F.col("_i") + F.col("_k")).alias("missing_date")
    )


def missing_month_imputation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill missing or empty monthly trips by straight-line interpolation.

    Every month from a county's first to last landed month is generated from
    its present months (one window), and the nearest known months before and
    after come from two running windows on the same partitioning, so the
    county's rows are exchanged once.
    """
    clean = clean_trips_frame(spark, raw_dir).select(
        "county_fips", seasonal.month_index("date").alias("_i"), "trips"
    )
    months = _with_following_months(clean).select(
        "county_fips",
        (F.col("_i") + F.col("_k")).alias("_m"),
        F.when(F.col("_k") == 0, F.col("trips")).alias("trips"),
    )
    point = F.when(F.col("trips").isNotNull(), F.struct(F.col("_m").alias("i"), F.col("trips").alias("v")))
    before = Window.partitionBy("county_fips").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("county_fips").orderBy("_m").rowsBetween(0, Window.unboundedFollowing)
    filled = months.select(
        "*",
        F.last(point, ignorenulls=True).over(before).alias("_a"),
        F.first(point, ignorenulls=True).over(after).alias("_b"),
    )
    a, b = F.col("_a"), F.col("_b")
    interp = a["v"] + (b["v"] - a["v"]) * (F.col("_m") - a["i"]) / (b["i"] - a["i"])
    return filled.select(
        "county_fips",
        month_text(F.col("_m")).alias("date"),
        F.when(F.col("trips").isNotNull(), F.col("trips"))
        .when(a.isNotNull() & b.isNotNull(), interp)
        .alias("trips"),
        F.col("trips").isNull().alias("imputed"),
    )


# ---------------------------------------------------------------- approximate and sampled


def recovery_percentiles_approx(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of county recovery ratios per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    no month's ratios are gathered in one place.
    """
    rows = baseline_rows(spark, raw_dir).where(F.col("ratio").isNotNull())
    q = F.percentile_approx("ratio", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "date", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def reporting_counties_approx(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counties reporting vaccination data per state and month."""
    vax = read_raw(spark, raw_dir, "vaccination_records").where(F.col("fips") != "UNK")
    return vax.groupBy("recip_state", F.substring("date", 1, 7).alias("month")).agg(
        F.approx_count_distinct("fips", rsd).alias("counties"),
        F.count(F.lit(1)).alias("rows"),
    )


def hash_fraction(*cols: str, seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the values of ``cols`` and ``seed``.

    Unlike ``rand``, it does not depend on partitioning, so a recomputed
    partition (after a lost executor) draws the same sample.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 30)) / float(1 << 30)


def stratified_county_sample(
    spark: SparkSession, raw_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """About ``fraction`` of the counties of each state with all their monthly rows.

    Each county is drawn independently by a hash of its key, so the draw is a
    map-side filter with no shuffle and a county comes whole or not at all.
    """
    landed = landed_trips_frame(spark, raw_dir)
    chosen = landed.where(hash_fraction("county_fips", seed=seed) < fraction)
    return chosen.select("county_fips", "date", "state_code", "trips")


def national_trips_sample_estimate(
    spark: SparkSession, raw_dir: str, q: float = 0.05, seed: int = 29
) -> DataFrame:
    """Each month's national trips total estimated from a ``q`` sample of county rows."""
    clean = clean_trips_frame(spark, raw_dir).where(F.col("trips").isNotNull())
    kept = hash_fraction("county_fips", "date", seed=seed) < q
    return clean.groupBy(date_key("date").alias("date")).agg(
        (F.coalesce(F.sum(F.when(kept, F.col("trips"))), F.lit(0.0)) / q).alias("estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def recovery_vax_correlation(spark: SparkSession, raw_dir: str, min_pairs: int = 3) -> DataFrame:
    """Per month, the Pearson correlation across counties of recovery ratio and vaccination rate."""
    vax = placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"]).select(
        date_key("date").alias("date"),
        F.col("fips").alias("county_fips"),
        rate("series_complete_pop_pct").alias("rate"),
    )
    pairs = (
        baseline_rows(spark, raw_dir)
        .where(F.col("ratio").isNotNull())
        .join(vax, ["county_fips", "date"])
        .where(F.col("rate").isNotNull())
    )
    out = pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("ratio", "rate").alias("_r"),
        F.var_pop("ratio").alias("_vx"),
        F.var_pop("rate").alias("_vy"),
    )
    return out.where(F.col("pairs") >= min_pairs).select(
        "date", "pairs", F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_r")).alias("correlation")
    )


# ---------------------------------------------------------------- further segment views


def recovery_by_state_metro(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel recovery per month by state and metro status together.

    Separates a state's own recovery from its urban mix: a state whose metro
    and non-metro counties both lag differs from one that only has more rural
    counties.
    """
    rows = baseline_rows(spark, raw_dir).join(county_ruca(spark, raw_dir), "county_fips", "left")
    return recovery(rows, ["state_code", "ruca"]).select(
        "date", "state_code", "ruca", "recovery", "counties"
    )


def trips_distance_mix_shift(
    spark: SparkSession, raw_dir: str, base_year: int = 2019, later_year: int = 2022
) -> DataFrame:
    """Per county and distance band, the band's share of trips in a base and a later year.

    Only months of year with the band and the total present in both years
    count, so a missing month does not tilt one side. One window-free pass:
    bands are stacked, each county-month-of-year folds its two years, and a
    second aggregation per county and band sums them.
    """
    clean = clean_trips_frame(spark, raw_dir).where(F.col("year").isin(base_year, later_year))
    stacked = F.inline(
        F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in TRIP_BANDS])
    )
    long = clean.select("county_fips", "month", "year", "trips", stacked).where(
        F.col("value").isNotNull() & F.col("trips").isNotNull()
    )

    def in_year(y: int, c: str) -> Column:
        return F.max(F.when(F.col("year") == y, F.col(c)))

    paired = long.groupBy("county_fips", "band", "month").agg(
        in_year(base_year, "value").alias("bv"),
        in_year(base_year, "trips").alias("bt"),
        in_year(later_year, "value").alias("lv"),
        in_year(later_year, "trips").alias("lt"),
    ).where(F.col("bv").isNotNull() & F.col("lv").isNotNull())
    shares = paired.groupBy("county_fips", "band").agg(
        ratio_of_sums(F.col("bv"), F.col("bt")).alias("base_share"),
        ratio_of_sums(F.col("lv"), F.col("lt")).alias("later_share"),
        F.count(F.lit(1)).cast("int").alias("months"),
    )
    return shares.withColumn("change", F.col("later_share") - F.col("base_share"))


def recovery_by_vax_band_lagged(
    spark: SparkSession, raw_dir: str, lag_months: int = 2, width: float = 10
) -> DataFrame:
    """Travel recovery per month by the vaccination band of ``lag_months`` earlier.

    Uptake and travel move with a delay, so each county-month is banded by
    its completed-series rate on the first day of an earlier month.
    """
    vax = placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"]).select(
        date_key("date").alias("rate_date"),
        F.col("fips").alias("county_fips"),
        band(rate("series_complete_pop_pct"), width).alias("band"),
    )
    rows = baseline_rows(spark, raw_dir).withColumn(
        "rate_date", F.date_format(F.add_months(as_date("date"), -lag_months), "yyyy-MM-dd")
    )
    joined = rows.join(vax, ["county_fips", "rate_date"], "left")
    return recovery(joined, ["band"]).select("date", "band", "recovery", "counties")


def weather_extremes_recovery(spark: SparkSession, raw_dir: str, threshold: float = 5.0) -> DataFrame:
    """Travel recovery per month in counties unusually warm, cold or normal for the month.

    The class comes from the mean-temperature anomaly against the county's
    1991-2020 normal for that calendar month: ``warm`` at ``threshold``
    degrees or more above, ``cold`` at as much below, ``normal`` between,
    NULL without a reading or a normal.
    """
    anomaly = weather_anomaly(spark, raw_dir).select(
        "date",
        F.col("fips").alias("county_fips"),
        F.when(F.col("anomaly") >= threshold, "warm")
        .when(F.col("anomaly") <= -threshold, "cold")
        .when(F.col("anomaly").isNotNull(), "normal")
        .alias("weather"),
    )
    rows = baseline_rows(spark, raw_dir).join(anomaly, ["county_fips", "date"], "left")
    return recovery(rows, ["weather"]).select("date", "weather", "recovery", "counties")


def recovery_by_svi(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel recovery per month by the county's social-vulnerability category (A-D).

    The category is the one on the county's latest first-of-month vaccination
    record; a county without one forms the NULL group.
    """
    latest = F.max(F.struct(F.col("date"), F.col("svi_ctgy")))
    svi = (
        placed_vaccination(spark, raw_dir, ["svi_ctgy"])
        .groupBy(F.col("fips").alias("county_fips"))
        .agg(latest.alias("_l"))
        .select("county_fips", F.col("_l.svi_ctgy").alias("svi_ctgy"))
    )
    rows = baseline_rows(spark, raw_dir).join(svi, "county_fips", "left")
    return recovery(rows, ["svi_ctgy"]).select("date", "svi_ctgy", "recovery", "counties")


def county_recovery_persistence(spark: SparkSession, raw_dir: str, min_pairs: int = 3) -> DataFrame:
    """Per county, the correlation of its recovery ratio with the previous calendar month's.

    High values mark steady recoveries, low ones erratic series. Pairs need
    both months present with a ratio. Every county has a row; fewer than
    ``min_pairs`` pairs, or zero variance on either side, give NULL.
    """
    rows = baseline_rows(spark, raw_dir)
    w = Window.partitionBy("county_fips").orderBy(seasonal.month_index("date")).rangeBetween(-1, -1)
    both = rows.select("county_fips", "ratio", F.max("ratio").over(w).alias("prev")).select(
        "county_fips", F.when(F.col("prev").isNotNull(), F.col("ratio")).alias("x"), F.when(F.col("ratio").isNotNull(), F.col("prev")).alias("y")
    )
    out = both.groupBy("county_fips").agg(
        F.count("x").alias("pairs"), F.corr("x", "y").alias("_r"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy")
    )
    enough = (F.col("pairs") >= min_pairs) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return out.select("county_fips", "pairs", F.when(enough, F.col("_r")).alias("persistence"))


def recovery_by_completeness(spark: SparkSession, raw_dir: str, width: float = 10) -> DataFrame:
    """Travel recovery per month by band of the state's vaccination-record completeness.

    Each vaccination record carries the share of its state's records that name
    a county; the county's first-of-month record gives the band, so counties
    of poorly reporting states can be compared with the rest.
    """
    vax = placed_vaccination(spark, raw_dir, ["completeness_pct"]).select(
        date_key("date").alias("date"),
        F.col("fips").alias("county_fips"),
        band(rate("completeness_pct"), width).alias("band"),
    )
    rows = baseline_rows(spark, raw_dir).join(vax, ["county_fips", "date"], "left")
    return recovery(rows, ["band"]).select("date", "band", "recovery", "counties")


def nearest_counterparts(counties: DataFrame) -> DataFrame:
    """Each DEMOCRAT county with the REPUBLICAN county of its class nearest in population.

    ``counties`` has ``county_fips``, ``ruca``, ``population``, ``recovery`` and
    ``top_party``. Of equally near counties the one with the smallest key is
    taken; without any, the match is NULL. The nearest below and above come
    from two running windows over the counties of a class, not from pairs.
    """
    own = F.when(F.col("top_party") == "REPUBLICAN", F.struct("county_fips", "population", "recovery"))
    same_size = counties.withColumn("_own", F.min(own).over(Window.partitionBy("ruca", "population")))

    def last_seen(order: Column) -> Column:
        return F.last("_own", ignorenulls=True).over(Window.partitionBy("ruca").orderBy(order))

    size = F.col("population")
    near = same_size.select("*", last_seen(size.asc()).alias("_lo"), last_seen(size.desc()).alias("_hi"))
    below, above = size - F.col("_lo.population"), F.col("_hi.population") - size
    take_low = F.col("_hi").isNull() | (below < above) | ((below == above) & (F.col("_lo.county_fips") < F.col("_hi.county_fips")))
    matched = near.where("top_party = 'DEMOCRAT'").withColumn("_m", F.when(take_low, F.col("_lo")).otherwise(F.col("_hi")))
    return matched.select(
        "county_fips",
        "ruca",
        "population",
        "recovery",
        F.col("_m.county_fips").alias("match_fips"),
        F.col("_m.population").alias("match_population"),
        F.col("_m.recovery").alias("match_recovery"),
        (F.col("recovery") - F.col("_m.recovery")).alias("difference"),
    )


def matched_party_comparison(spark: SparkSession, raw_dir: str, year: int = 2021) -> DataFrame:
    """Recovery of each Democratic-won county beside a Republican-won one of like size and metro status."""
    rows = recovery_rows(baseline_rows(spark, raw_dir)).where(F.substring("date", 1, 4) == str(year))
    population = dims.latest_census_rows(read_raw(spark, raw_dir, "census_estimates")).select(
        "county_fips", F.col("POPESTIMATE").alias("population")
    )
    counties = (
        rows.groupBy("county_fips")
        .agg(ratio_of_sums(F.col("trips"), F.col("baseline")).alias("recovery"))
        .join(county_party(spark, raw_dir), "county_fips")
        .join(county_ruca(spark, raw_dir), "county_fips")
        .join(population, "county_fips")
    )
    return nearest_counterparts(counties.dropna(subset=["recovery", "ruca", "population"]))
