"""Continuous jobs over keyed streaming state: alerts for counties that fall silent, and pairs of records.

Their results are appended to Parquet folders by the file sink, which commits each
micro-batch once; after a stop, a job goes on from its checkpoint and neither loses nor repeats a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import _parse_datatype_string

from travelpanel.functions.columns import date_key, strip_space
from travelpanel.operators import trips as trip_ops
from travelpanel.operators.vaccination import UNPLACED, is_month_start, rate
from travelpanel.sources.schemas import TRIP_RECORDS, VACCINATION_RECORDS
from travelpanel.streaming.jobs import file_stream
from travelpanel.streaming.merge import read_or_empty

DAY = 86_400_000_000
SILENCE_DAYS = 60
PAIRING_DAYS = 90

ALERTS = "county_fips string, last_published timestamp, overdue_since timestamp, latest_date string"
PAIRS = "county_fips string, date string, trips_published timestamp, vax_published timestamp, trips double, series_complete_pop_pct double"


def append_until_caught_up(rows: DataFrame, storage: str, name: str, schema: str) -> DataFrame:
    """Append the rows of a stream to a table until nothing is waiting; the whole table."""
    table = f"{storage}/reports/{name}"
    query = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", f"{storage}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_or_empty(rows.sparkSession, table, _parse_datatype_string(schema))


# ---------------------------------------------------------------- silent counties


def silences(stream: DataFrame, days: int = SILENCE_DAYS, lateness_ms: int = 1000) -> DataFrame:
    """One row for each time that a county published nothing for more than ``days`` days.

    ``stream`` has trip records in the order of ``published_at``, within ``lateness_ms``. All records move the clock, whatever their
    level. A county's state is its last publication, its latest date and whether an alert was raised;
    a timer raises it as soon as the clock has passed the allowed time, while the county is still silent.
    """
    allowed = days * DAY

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, latest, alerted = state.get if state.exists else (None, None, False)
        alerts = []
        if state.hasTimedOut:
            alerts.append((last, latest))
            alerted = True
        else:
            for micros, date in sorted(row for batch in batches for row in zip(batch["micros"].tolist(), batch["date"].fillna("").tolist(), strict=True)):
                if last is not None and micros - last > allowed and not alerted:
                    alerts.append((last, latest))
                if last is None or micros > last:
                    last, alerted = micros, False
                latest = max(latest or "", date)
        state.update((last, latest, alerted))
        if not alerted:
            state.setTimeoutTimestamp((last + allowed) // 1000 - lateness_ms)
        yield pd.DataFrame({"county_fips": key[0], "last": [a[0] for a in alerts], "latest_date": [a[1] or None for a in alerts]}).astype({"last": "int64"})

    # The condition names the time column as a whole, so that Spark doesn't apply it before the clock has seen the record.
    publishes = F.when(F.col("published_at").isNotNull(), (F.col("level") == "County") & F.col("county_fips").isNotNull())
    counties = (
        stream.select("level", "county_fips", date_key("date").alias("date"), "published_at", F.unix_micros("published_at").alias("micros"))
        .withWatermark("published_at", f"{lateness_ms} milliseconds")
        .where(publishes)
    )
    found = counties.groupBy("county_fips").applyInPandasWithState(
        watch, "county_fips string, last long, latest_date string", "last long, latest string, alerted boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        "county_fips", F.timestamp_micros("last").alias("last_published"), F.timestamp_micros(F.col("last") + allowed).alias("overdue_since"), "latest_date"
    )


def overdue_county_alerts(spark: SparkSession, source: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Alert once for each time that a county stops publishing travel records."""
    return append_until_caught_up(silences(file_stream(spark, source, TRIP_RECORDS, max_files)), storage, "overdue_county_alerts", ALERTS)


# ---------------------------------------------------------------- pairs of records


def paired_records(trips: DataFrame, vaccination: DataFrame, days: int = PAIRING_DAYS, lateness: str = "1 day") -> DataFrame:
    """Travel and vaccination records of the same county and date, published at most ``days`` days apart.

    Either may come first. Both streams are in the order of ``published_at``, within ``lateness``, so Spark forgets a
    record once all that could still pair with it have passed. Copies are dropped before the join, where
    their state is as short-lived. Works on tables as well.
    """
    valid, _ = trip_ops.split_valid_trips(trips)
    travel = (
        valid.select("county_fips", date_key("date").alias("date"), F.col("published_at").alias("trips_published"), strip_space("trips").cast("double").alias("trips"))
        .where("county_fips is not null")
        .withWatermark("trips_published", lateness)
        .dropDuplicates()
    )
    rates = (
        vaccination.where(is_month_start("date") & (F.col("fips") != UNPLACED))
        .select("fips", date_key("date").alias("vax_date"), F.col("published_at").alias("vax_published"), rate("series_complete_pop_pct").alias("series_complete_pop_pct"))
        .withWatermark("vax_published", lateness)
        .dropDuplicates()
    )
    near = F.expr(f"vax_published between trips_published - interval {days} days and trips_published + interval {days} days")
    same = (F.col("county_fips") == F.col("fips")) & (F.col("date") == F.col("vax_date"))
    return travel.join(rates, same & near).select("county_fips", "date", "trips_published", "vax_published", "trips", "series_complete_pop_pct")


def trip_vaccination_pairing(spark: SparkSession, trips: str, vaccination: str, storage: str, max_files: int | None = None) -> DataFrame:
    """Pair each county-month's travel with its vaccination rate as soon as both are published."""
    pairs = paired_records(file_stream(spark, trips, TRIP_RECORDS, max_files), file_stream(spark, vaccination, VACCINATION_RECORDS, max_files))
    return append_until_caught_up(pairs, storage, "trip_vaccination_pairs", PAIRS)
