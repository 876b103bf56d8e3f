"""Revised travel records: what was known when, and replacing the landed table with care."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import date_key, month_of, safe_ratio, strip_space, year_of
from travelpanel.operators import trips as trip_ops
from travelpanel.operators.seasonal import BASELINE_YEAR
from travelpanel.session import materialize
from travelpanel.sources.raw import overwrite_table, read_raw
from travelpanel.sources.schemas import TRIP_MEASURES
from travelpanel.sources.versioned import current_version, publish, version_folder

# ---------------------------------------------------------------- vintages


def next_month_start(moment: str | Column) -> Column:
    """The first month start after a moment, as months since year 0, in UTC."""
    seconds = F.unix_seconds(F.col(moment) if isinstance(moment, str) else moment)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day)


def month_start_text(months: str) -> Column:
    return F.format_string("%04d-%02d-01", F.floor(F.col(months) / 12), F.col(months) % 12 + 1)


def figures_in_force(raw: DataFrame) -> DataFrame:
    """Trips of each county-month with their 2019 baseline, and from when until when both were the latest.

    Returns ``date``, ``trips``, ``baseline``, ``since`` and ``until`` (null while in force), in months as
    ``next_month_start`` gives them. A version counts from the first month start after its publication until
    that of the next version, so of several in one month only the last counts; they are reduced to it before the
    exchange. A county's same months of all years then meet in one place, where each row is cut up at the
    moments at which its baseline was revised.
    """
    valid, _ = trip_ops.split_valid_trips(raw)
    key = ["county_fips", "month", "date"]
    versions = (
        valid.select("county_fips", month_of("date").alias("month"), "date", next_month_start("published_at").alias("since"), "published_at", "row_id", "trips")
        .groupBy(*key, "since")
        .agg(F.max(F.struct("published_at", "row_id", "trips")).alias("last"))
        .repartition("county_fips", "month")
        .select(*key, "since", F.lead("since").over(Window.partitionBy(*key).orderBy("since")).alias("until"), strip_space("last.trips").cast("double").alias("trips"))
    )
    bases = F.collect_list(F.when(year_of("date") == BASELINE_YEAR, F.struct("since", "until", "trips"))).over(Window.partitionBy("county_fips", "month"))

    def within(moment: Column, since: Column, until: Column) -> Column:
        return (moment >= since) & (until.isNull() | (moment < until))

    moments = F.flatten(F.transform("bases", lambda b: F.array(b["since"], b["until"])))
    cuts = F.array_sort(F.array_distinct(F.concat(F.array("since"), F.filter(moments, lambda m: within(m, F.col("since"), F.col("until"))))))
    pieces = versions.withColumn("bases", bases).withColumn("cuts", cuts).select("date", "trips", "until", "bases", "cuts", F.posexplode("cuts").alias("at", "from"))
    in_force = F.filter("bases", lambda b: within(F.col("from"), b["since"], b["until"]))
    return pieces.select(
        "date",
        "trips",
        F.array_max(F.transform(in_force, lambda b: b["trips"])).alias("baseline"),
        F.col("from").alias("since"),
        F.coalesce(F.get("cuts", F.col("at") + 1), "until").alias("until"),
    )


def recovery_vintages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National travel recovery per month as it was known at every later month start.

    A vintage rests on the records published before it alone. ``revision`` is the change since the first
    vintage that has the month. Trips are summed by the stretch of vintages in which they count; only those sums, a
    number that doesn't grow with the counties, are then repeated for each vintage.
    """
    raw = read_raw(spark, raw_dir, "trip_records")
    last = raw.agg(F.max(next_month_start("published_at"))).first()[0] or 0
    known = figures_in_force(raw).where("trips is not null and baseline is not null")
    stretches = known.groupBy(date_key("date").alias("date"), "since", F.coalesce("until", F.lit(last + 1)).alias("until")).agg(
        F.sum("trips").alias("trips"), F.sum("baseline").alias("baseline"), F.count(F.lit(1)).alias("counties")
    )
    figures = (
        stretches.select("*", F.explode(F.sequence("since", F.col("until") - 1)).alias("at"))
        .groupBy("at", "date")
        .agg(safe_ratio(F.sum("trips"), F.sum("baseline")).alias("recovery"), F.sum("counties").alias("counties"))
    )
    first = F.first("recovery").over(Window.partitionBy("date").orderBy("at"))
    return figures.select(month_start_text("at").alias("vintage"), "date", "recovery", "counties", (F.col("recovery") - first).alias("revision"))


# ---------------------------------------------------------------- guarded reload


def compare_trips(delivery: DataFrame, table: DataFrame) -> DataFrame:
    """How landed trips differ from those in a table: counts per state of rows added, removed, changed and unchanged.

    Rows are matched by county and date, null equal to null, and changed if a measure differs as text. A row's state
    is the delivery's, or the table's where the delivery lacks the row.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        measures = F.struct(*TRIP_MEASURES).alias(f"{name}_measures")
        return df.select(F.struct("county_fips", "date").alias(f"{name}_key"), F.col("state_code").alias(f"{name}_state"), measures)

    both = side(delivery, "new").join(side(table, "old"), F.col("new_key").eqNullSafe(F.col("old_key")), "full")
    new, old = F.col("new_key").isNotNull(), F.col("old_key").isNotNull()
    same = F.col("new_measures").eqNullSafe(F.col("old_measures"))
    return both.groupBy(F.when(new, F.col("new_state")).otherwise(F.col("old_state")).alias("state_code")).agg(
        F.count_if(~old).alias("added"), F.count_if(~new).alias("removed"), F.count_if(new & old & ~same).alias("changed"), F.count_if(new & old & same).alias("unchanged")
    )


def reload_trips(raw: DataFrame, storage: str) -> DataFrame | None:
    """Replace the landed trips under ``storage`` by a full delivery, unless it lost county-months.

    The delivery is prepared by the rules of the load job in a folder of its own and compared with the table. Only
    then does one new marker file make it the table, so readers see the old table or the new one, also
    after a stop at any point. Returns the comparison with ``accepted``, the verdict on the whole delivery; the first
    delivery has nothing to compare with and gives None. One delivery is loaded at a time.
    """
    spark, number = raw.sparkSession, (current_version(raw.sparkSession, storage) or 0) + 1
    landed, quarantine = trip_ops.land_trips(raw)
    target = version_folder(storage, number)
    overwrite_table(quarantine, f"{target}/quarantine")
    overwrite_table(landed, f"{target}/trips")
    if number == 1:
        publish(spark, storage, number)
        return None
    report = materialize(compare_trips(spark.read.parquet(f"{target}/trips"), landed_trips(spark, storage)))
    accepted = not report.agg(F.sum("removed")).first()[0]
    if accepted:
        publish(spark, storage, number)
    return report.withColumn("accepted", F.lit(accepted))


def landed_trips(spark: SparkSession, storage: str) -> DataFrame:
    """The landed trips as the last accepted delivery left them."""
    return spark.read.parquet(f"{version_folder(storage, current_version(spark, storage))}/trips")


def guarded_trip_reload(deliveries: Sequence[DataFrame], storage: str) -> DataFrame:
    """Load full deliveries of travel records one after another; the comparisons of all but the first."""
    reports = [reload_trips(raw, storage) for raw in deliveries]
    columns = ["state_code", "added", "removed", "changed", "unchanged", "accepted"]
    numbered = [r.select(F.lit(k).alias("delivery"), *columns) for k, r in enumerate(reports, 1) if r is not None]
    out = numbered[0]
    for report in numbered[1:]:
        out = out.union(report)
    return out
