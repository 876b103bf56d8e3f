"""Data-quality and conformance reports over the raw feeds and the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.functions.columns import (
    date_key,
    is_plain_decimal,
    strip_space,
    urban_class,
    zero_pad,
)
from travelpanel.operators import dimensions as dims
from travelpanel.operators import weather as weather_ops
from travelpanel.plans import mart as mart_plans
from travelpanel.plans.reports import placed_vaccination
from travelpanel.session import job_storage
from travelpanel.sources.raw import overwrite_table, read_raw
from travelpanel.sources.schemas import TRIP_BANDS, TRIP_MEASURES

RAW_FEEDS = ("trip_records", "vaccination_records", "climate_lines")


def _nonzero(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def _as_number(c: Column) -> Column:
    return F.when(is_plain_decimal(c), c.cast("double"))


def _pick(source: str, value: str = "value") -> Column:
    """Any one (the least) value a source gives for the group."""
    return F.min(F.when(F.col("source") == source, F.col(value)))


def _seen(source: str) -> Column:
    return F.max(F.col("source") == source)


def _folded(c: str) -> Column:
    return F.lower(strip_space(c))


def trip_band_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County-months whose ten distance bands do not add up to the total trips."""
    clean = mart_plans.clean_trips_frame(spark, raw_dir)
    complete = F.col("trips").isNotNull()
    for b in TRIP_BANDS:
        complete = complete & F.col(b).isNotNull()
    band_sum = sum((F.col(b) for b in TRIP_BANDS[1:]), F.col(TRIP_BANDS[0]))
    rows = clean.where(complete).select(
        "county_fips", date_key("date").alias("date"), "trips", band_sum.alias("band_sum")
    )
    return rows.where(F.col("band_sum") != F.col("trips")).withColumn(
        "difference", F.col("band_sum") - F.col("trips")
    )


def census_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Population estimate rows whose male and female counts miss the total."""
    census = read_raw(spark, raw_dir, "census_estimates")
    adult = F.col("AGE18PLUS_TOT") - (F.col("AGE18PLUS_MALE") + F.col("AGE18PLUS_FEM"))
    pop = F.col("POPESTIMATE") - (F.col("POPEST_MALE") + F.col("POPEST_FEM"))
    gaps = census.select("STATE", "COUNTY", "YEAR", adult.alias("adult_gap"), pop.alias("pop_gap"))
    return gaps.where(_nonzero("adult_gap") | _nonzero("pop_gap"))


def trip_revision_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Travel records republished with changes: first and last published trips."""
    raw = read_raw(spark, raw_dir, "trip_records").where(F.col("level") == "County")
    version = F.struct("published_at", strip_space("trips").alias("trips"))
    per_id = raw.groupBy("row_id").agg(
        F.count_distinct("published_at").cast("int").alias("versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_last"),
    )
    first, last = F.col("_first.trips"), F.col("_last.trips")
    return per_id.where(F.col("versions") >= 2).select(
        "row_id",
        "versions",
        F.col("_first.published_at").alias("first_published"),
        F.col("_last.published_at").alias("last_published"),
        first.alias("first_trips"),
        last.alias("last_trips"),
        (_as_number(last) - _as_number(first)).alias("change"),
    )


def trip_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, empty, padded and malformed values of each raw travel measure.

    All thirteen measures are counted in one aggregation pass and then
    stacked into one row per measure.
    """
    raw = read_raw(spark, raw_dir, "trip_records").where(F.col("level") == "County")
    aggs = []
    for m in TRIP_MEASURES:
        c, s = F.col(m), strip_space(m)
        aggs += [
            F.count_if(c.isNull()).alias(f"{m}__nulls"),
            F.count_if(s == "").alias(f"{m}__empty"),
            F.count_if((s != "") & (s != c)).alias(f"{m}__padded"),
            F.count_if(c.isNotNull() & ~is_plain_decimal(c)).alias(f"{m}__invalid"),
        ]
    counts = raw.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    *[F.col(f"{m}__{k}").alias(k) for k in ("nulls", "empty", "padded", "invalid")],
                )
                for m in TRIP_MEASURES
            ]
        )
    )
    return counts.select(stacked)


def duplicate_record_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each raw feed.

    Grouping by every column counts each distinct row once (NULLs equal);
    one more aggregation sums the group sizes.
    """
    reports = []
    for table in RAW_FEEDS:
        df = read_raw(spark, raw_dir, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        reports.append(
            groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(table).alias("table"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def climate_line_validation(
    spark: SparkSession, raw_dir: str, storage: str | None = None
) -> DataFrame:
    """Weather file lines that cannot be read as a code and twelve values.

    The reason is the first that applies of ``blank``, ``field_count``,
    ``bad_code`` and ``bad_value``. Invalid lines are written to a quarantine
    table, which is returned.
    """
    root = storage or job_storage(spark, raw_dir, "climate_line_validation")
    parsed = weather_ops.parse_lines(read_raw(spark, raw_dir, "climate_lines"))
    invalid = parsed.where(F.col("problem").isNotNull()).select(
        "file_name", "line", F.col("n_fields").alias("fields"), F.col("problem").alias("reason")
    )
    overwrite_table(invalid, f"{root}/quarantine/climate_lines")
    return spark.read.parquet(f"{root}/quarantine/climate_lines")


def state_name_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each state's names and letter codes across the sources, and whether they agree.

    The sources are stacked as ``(state, source, value)`` rows and folded by
    one aggregation per state, instead of a chain of outer joins.
    """
    census = read_raw(spark, raw_dir, "census_estimates").select(
        zero_pad("STATE", 2).alias("state"), F.lit("census").alias("source"), F.col("STNAME").alias("value")
    )
    trips = mart_plans.landed_trips_frame(spark, raw_dir).select(
        F.substring("county_fips", 1, 2).alias("state"), F.lit("trips").alias("source"), F.col("state_code").alias("value")
    )
    elections = (
        read_raw(spark, raw_dir, "election_returns")
        .where((F.col("year") == dims.ELECTION_YEAR) & F.col("county_fips").isNotNull())
        .select(
            F.substring(zero_pad("county_fips", 5), 1, 2).alias("state"),
            F.lit("elections").alias("source"),
            F.col("state").alias("value"),
        )
    )
    vax = placed_vaccination(spark, raw_dir, ["recip_state"]).select(
        F.substring("fips", 1, 2).alias("state"), F.lit("vax").alias("source"), F.col("recip_state").alias("value")
    )
    rows = census.unionByName(trips).unionByName(elections).unionByName(vax).where(
        F.col("state").isNotNull()
    )
    folded = rows.groupBy("state").agg(
        _pick("census").alias("census_name"),
        _pick("elections").alias("election_name"),
        _pick("trips").alias("trips_code"),
        _pick("vax").alias("vax_code"),
        F.max(F.col("source") != "vax").alias("_anchored"),
    )
    return folded.where("_anchored").select(
        "state",
        "census_name",
        "election_name",
        "trips_code",
        "vax_code",
        (_folded("census_name") == _folded("election_name")).alias("names_match"),
        (F.col("trips_code") == F.col("vax_code")).alias("codes_match"),
    )


def county_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One conformed row per county key found in any source, with names and presence flags."""
    trips = mart_plans.landed_trips_frame(spark, raw_dir).select(
        "county_fips",
        F.lit("trips").alias("source"),
        F.col("county").alias("name"),
        date_key("date").alias("at"),
        F.lit(None).cast("string").alias("ruca"),
    )
    census = dims.latest_census_rows(read_raw(spark, raw_dir, "census_estimates")).select(
        "county_fips", F.lit("census").alias("source"), F.col("CTYNAME").alias("name"),
        F.lit(None).cast("string").alias("at"), F.lit(None).cast("string").alias("ruca"),
    )
    urban = read_raw(spark, raw_dir, "urban_rural_codes").select(
        zero_pad("FIPS_code", 5).alias("county_fips"), F.lit("urban").alias("source"),
        F.col("County_name").alias("name"), F.lit(None).cast("string").alias("at"),
        urban_class("_2013_code").alias("ruca"),
    )
    elections = (
        read_raw(spark, raw_dir, "election_returns")
        .where((F.col("year") == dims.ELECTION_YEAR) & F.col("county_fips").isNotNull())
        .select(
            zero_pad("county_fips", 5).alias("county_fips"), F.lit("elections").alias("source"),
            F.col("county_name").alias("name"), F.lit(None).cast("string").alias("at"),
            F.lit(None).cast("string").alias("ruca"),
        )
    )
    rows = trips.unionByName(census).unionByName(urban).unionByName(elections).where(
        F.col("county_fips").isNotNull()
    )
    src = F.col("source")
    latest_trip = F.max(F.when(src == "trips", F.struct("at", "name")))
    return rows.groupBy("county_fips").agg(
        latest_trip["name"].alias("trips_name"),
        _pick("census", "name").alias("census_name"),
        _pick("urban", "name").alias("urban_name"),
        _pick("elections", "name").alias("election_name"),
        _pick("urban", "ruca").alias("ruca"),
        _seen("trips").alias("in_trips"),
        _seen("census").alias("in_census"),
        _seen("urban").alias("in_urban"),
        _seen("elections").alias("in_elections"),
    )


def mart_coverage_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, how many mart rows received each joined source."""
    mart = mart_plans.recovery_mart(spark, raw_dir, job_storage(spark, raw_dir, "mart_coverage_report"))
    return mart.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("series_complete_yes").alias("with_vax"),
        F.count("AGE18PLUS_TOT").alias("with_census"),
        F.count("percent_democrat").alias("with_election"),
        F.count("ruca").alias("with_urban"),
        F.count("tmpc").alias("with_weather"),
    )


def county_party_swing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Change in each county's Democratic share of the presidential vote, 2016 to 2020."""
    returns = read_raw(spark, raw_dir, "election_returns").where(
        F.col("county_fips").isNotNull() & F.col("year").isin(2016, 2020)
    )

    def share(year: int) -> Column:
        in_year = F.col("year") == year
        dem = F.sum(F.when(in_year & (F.col("party") == dims.FOCUS_PARTY), F.col("candidatevotes")))
        total = F.sum(F.when(in_year, F.col("candidatevotes")))
        return F.when(
            F.max(in_year) & (total != 0), F.coalesce(dem, F.lit(0)) / total
        )

    per_county = returns.groupBy("county_fips", "state").agg(
        share(2016).alias("share_2016"), share(2020).alias("share_2020")
    )
    return per_county.select(
        zero_pad("county_fips", 5).alias("county_fips"),
        "state",
        "share_2016",
        "share_2020",
        (F.col("share_2020") - F.col("share_2016")).alias("swing"),
    )
