"""Streams with keyed state: small deliveries, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from travelpanel.sources.raw import read_raw
from travelpanel.sources.schemas import TRIP_RECORDS
from travelpanel.streaming import events


def deliver(spark, folder, number, records):
    """Write made-up records: (county, level, date, day of publication)."""
    start = dt.datetime(2021, 1, 1, tzinfo=dt.UTC)
    values = {"county_fips": 0, "level": 1, "date": 2}
    rows = [tuple(r[values[f.name]] if f.name in values else start + dt.timedelta(days=r[3]) if f.name == "published_at" else None for f in TRIP_RECORDS) for r in records]
    spark.createDataFrame(rows, TRIP_RECORDS).write.parquet(f"{folder}/{number}")


def test_a_silent_county_is_reported_once_and_while_it_is_silent(spark, scratch_dir):
    landing, storage = f"{scratch_dir}/landing", f"{scratch_dir}/storage"

    def alerts():
        found = events.overdue_county_alerts(spark, f"{landing}/*", storage).collect()
        start = dt.datetime(2021, 1, 1)
        return sorted((r["county_fips"], (r["last_published"] - start).days, (r["overdue_since"] - start).days, r["latest_date"]) for r in found)

    deliver(spark, landing, 1, [("01001", "County", "2020-12-01T00", 0), ("01001", "County", "2020-11-01T00", 5), ("01003", "County", "2020-12-01T00", 5)])
    assert alerts() == []
    deliver(spark, landing, 2, [("01003", "County", "2021-01-01T00", 30), (None, "National", "2021-01-01T00", 65)])
    assert alerts() == []  # 60 days to the second are not more than 60 days
    deliver(spark, landing, 3, [(None, "State", "2021-01-01T00", 66)])
    assert alerts() == [("01001", 5, 65, "2020-12-01")]
    deliver(spark, landing, 4, [("01001", "County", None, 70), ("01001", "County", "2021-01-01T00", 140), ("01001", "County", "2021-01-01T00", 140)])
    expected = [("01001", 5, 65, "2020-12-01"), ("01001", 70, 130, "2020-12-01"), ("01003", 30, 90, "2021-01-01")]
    assert alerts() == expected
    assert alerts() == expected


def test_streamed_pairs_equal_the_join_of_the_tables(spark, odd_dir, scratch_dir):
    tables = [read_raw(spark, odd_dir, t) for t in ("trip_records", "vaccination_records")]
    for k, df in enumerate(tables):
        df.write.parquet(f"{scratch_dir}/{k}")
    found = events.trip_vaccination_pairing(spark, f"{scratch_dir}/0", f"{scratch_dir}/1", f"{scratch_dir}/storage")
    batch = events.paired_records(*tables)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_records_that_can_no_longer_pair_leave_the_state(spark, scratch_dir):
    def streamed(records):
        folder = f"{scratch_dir}/{len(records)}-{records[0][3]}"
        for k, record in enumerate(records):
            deliver(spark, folder, k, [record])
        return events.file_stream(spark, f"{folder}/*", TRIP_RECORDS, 1)

    days = [0, 1, 2, 300, 500]
    trips = streamed([(f"{d:05d}", "County", "2021-01-01T00", d) for d in days])
    rates = streamed([(f"{d:05d}", "County", "2021-02-01T00", d + 1) for d in days])
    rates = rates.select("date", "published_at", F.col("county_fips").alias("fips"), F.lit("1.5").alias("series_complete_pop_pct"))
    query = events.paired_records(trips, rates).writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/check").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]) <= 4  # the last two records, for copies and for pairs
