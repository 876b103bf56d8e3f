"""Vaccination reports over current and landed vaccination records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key
from travelpanel.operators import seasonal
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators.vaccination import UNPLACED, rate, whole_number
from travelpanel.plans.reports import county_party, placed_vaccination
from travelpanel.sources.raw import read_raw

MILESTONE_RATE = 50.0


def current_frame(
    spark: SparkSession, raw_dir: str, columns: list[str] | None = None, unplaced: bool = True
) -> DataFrame:
    """Current vaccination records of every day, whole or reduced to ``columns``."""
    raw = read_raw(spark, raw_dir, "vaccination_records")
    if columns is None:
        return vax_ops.current_vaccination(raw)
    return vax_ops.current_vaccination_columns(raw, columns, unplaced)


def state_daily_totals(current: DataFrame) -> DataFrame:
    """Completed-series totals per state and day, with the unplaced share apart."""
    yes = whole_number("series_complete_yes")
    unplaced = F.col("fips") == UNPLACED
    return current.groupBy("recip_state", date_key("date").alias("date")).agg(
        F.sum(yes).alias("series_total"),
        F.coalesce(F.sum(F.when(unplaced, yes)), F.lit(0)).alias("series_unknown"),
        F.count_if(~unplaced).alias("counties"),
    )


def vaccination_state_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily completed-vaccination totals per state, including doses not placed in a county."""
    return state_daily_totals(
        current_frame(spark, raw_dir, ["date", "fips", "recip_state", "series_complete_yes"])
    )


def vaccination_monthly_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month change of each county's completed-vaccination rate."""
    landed = placed_vaccination(spark, raw_dir, ["series_complete_pop_pct"])
    rows = landed.select("fips", date_key("date").alias("date"), rate("series_complete_pop_pct").alias("rate"))
    w = Window.partitionBy("fips").orderBy(seasonal.month_index("date")).rangeBetween(-1, -1)
    return rows.select(
        "fips", "date", "rate", F.max("rate").over(w).alias("prev_rate")
    ).withColumn("change", F.col("rate") - F.col("prev_rate"))


def vaccination_milestones(spark: SparkSession, raw_dir: str, level: float = MILESTONE_RATE) -> DataFrame:
    """The first day each county reached ``level`` percent with a completed series."""
    current = current_frame(spark, raw_dir, ["date", "fips", "series_complete_pop_pct"], unplaced=False)
    day = date_key("date")
    per_county = current.groupBy("fips").agg(
        F.min(F.when(rate("series_complete_pop_pct") >= level, day)).alias("first_date"),
        F.min(day).alias("_start"),
    )
    return per_county.select(
        "fips",
        "first_date",
        F.when(
            F.col("first_date").isNotNull(), F.datediff(F.to_date("first_date"), F.to_date("_start"))
        ).cast("int").alias("days"),
    )


def _population_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    landed = placed_vaccination(spark, raw_dir, ["metro_status", "series_complete_yes", "census2019"])
    return landed.select(
        F.col("fips").alias("county_fips"),
        date_key("date").alias("date"),
        "metro_status",
        whole_number("series_complete_yes").alias("_yes"),
        whole_number("census2019").alias("_pop"),
    ).where(F.col("_yes").isNotNull() & (F.col("_pop") > 0))


def _population_rate(rows: DataFrame, by: str) -> DataFrame:
    return rows.groupBy("date", by).agg(
        (100 * F.sum("_yes") / F.sum("_pop")).alias("rate"),
        F.count(F.lit(1)).alias("counties"),
    )


def vaccination_by_party(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed-vaccination rate per month of counties grouped by their 2020 winner."""
    rows = _population_rows(spark, raw_dir).join(county_party(spark, raw_dir), "county_fips", "left")
    return _population_rate(rows, "top_party").select("date", "top_party", "rate", "counties")


def vaccination_by_metro(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed-vaccination rate per month for metro and non-metro counties."""
    return _population_rate(_population_rows(spark, raw_dir), "metro_status").select(
        "date", "metro_status", "rate", "counties"
    )


def vaccination_decreases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days on which a county's cumulative completed count fell below its previous report."""
    current = current_frame(spark, raw_dir, ["date", "fips", "series_complete_yes"], unplaced=False)
    rows = current.select(
        "fips", date_key("date").alias("date"), whole_number("series_complete_yes").alias("value")
    ).where(F.col("value").isNotNull())
    w = Window.partitionBy("fips").orderBy("date")
    with_prev = rows.select(
        "*",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("value").over(w).alias("prev_value"),
    )
    return with_prev.where(F.col("value") < F.col("prev_value")).select(
        "fips", "date", "prev_date", "prev_value", "value"
    )


def booster_uptake_by_party(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Booster doses per completed series per month, by the county's 2020 winning party."""
    landed = placed_vaccination(spark, raw_dir, ["booster_doses", "series_complete_yes"])
    rows = landed.select(
        F.col("fips").alias("county_fips"),
        date_key("date").alias("date"),
        whole_number("booster_doses").alias("_boost"),
        whole_number("series_complete_yes").alias("_yes"),
    ).where(F.col("_boost").isNotNull() & (F.col("_yes") > 0))
    joined = rows.join(county_party(spark, raw_dir), "county_fips", "left")
    return joined.groupBy("date", "top_party").agg(
        (F.sum("_boost") / F.sum("_yes")).alias("boosters_per_series"),
        F.count(F.lit(1)).alias("counties"),
    )


def allocate_unplaced(landed: DataFrame) -> DataFrame:
    """County vaccinations with the county's part of those its state could not place.

    A state's unplaced vaccinations of a day are spread over its counties that
    report that day, in proportion to their population. The parts are
    fractions and add up to the unplaced total.
    """
    rows = landed.select(
        "fips",
        date_key("date").alias("date"),
        "recip_state",
        whole_number("series_complete_yes").alias("series_complete_yes"),
        whole_number("census2019").alias("_people"),
    )
    placed = F.col("fips") != UNPLACED
    reporting = placed & F.col("series_complete_yes").isNotNull() & (F.col("_people") > 0)
    totals = rows.groupBy("recip_state", "date").agg(
        F.coalesce(F.sum(F.when(~placed, F.col("series_complete_yes"))), F.lit(0)).alias("_unplaced"),
        F.sum(F.when(reporting, F.col("_people"))).alias("_all_people"),
    )
    done, people = F.col("series_complete_yes"), F.col("_people")
    allocated = F.col("_unplaced") * people / F.col("_all_people")
    return rows.where(reporting).join(totals, ["recip_state", "date"]).select(
        "fips",
        "date",
        "recip_state",
        "series_complete_yes",
        allocated.alias("allocated"),
        (100 * done / people).alias("rate"),
        (100 * (done + allocated) / people).alias("adjusted_rate"),
    )


def vaccination_unplaced_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completed-vaccination rates per county and month start, unplaced vaccinations included."""
    raw = read_raw(spark, raw_dir, "vaccination_records").where(vax_ops.is_month_start("date"))
    columns = ["fips", "date", "recip_state", "series_complete_yes", "census2019"]
    return allocate_unplaced(vax_ops.current_vaccination_columns(raw, columns))
