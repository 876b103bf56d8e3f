"""Later batches change only the mart rows of the counties they change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from travelpanel.plans import incremental, loads, mart
from travelpanel.sources.raw import read_raw


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture()
def batches(spark, odd_dir):
    """All but one county's last revisions, then those with records that are too old to matter."""
    trips, vax = (read_raw(spark, odd_dir, t) for t in ("trip_records", "vaccination_records"))
    county = trips.where("level = 'County' and county_fips is not null").agg(F.min("county_fips")).first()[0]
    late = (F.col("county_fips") == county) & F.col("date").startswith("2022")
    return county, (trips.where(~F.coalesce(late, F.lit(False))), vax), (trips.where(late), vax.limit(0))


def batch_rows(spark, storage, batch):
    return spark.read.parquet(f"{incremental.paths(storage)['mart']}/batch={batch}")


def test_one_changed_county_is_the_only_one_written(spark, odd_dir, scratch_dir, batches):
    county, *parts = batches
    old = (read_raw(spark, odd_dir, "trip_records").withColumn("published_at", F.timestamp_seconds(F.lit(0))), parts[1][1])
    found = incremental.recovery_mart_incremental(spark, odd_dir, [*parts, old], scratch_dir)
    assert {r[0] for r in batch_rows(spark, scratch_dir, 1).select("county_fips").distinct().collect()} == {county}
    assert batch_rows(spark, scratch_dir, 2).count() == 0
    whole = mart.recovery_mart(spark, odd_dir, f"{scratch_dir}/whole")
    assert rows(found, whole.columns) == rows(whole, whole.columns)


def test_a_stop_between_merge_and_refresh_loses_nothing(spark, odd_dir, scratch_dir, batches):
    _, first, second = batches
    incremental.recovery_mart_incremental(spark, odd_dir, [first], scratch_dir)
    incremental.merge_batch(spark, *second, scratch_dir, 1)  # stopped here
    incremental.refresh_counties(spark, odd_dir, scratch_dir, incremental.merge_batch(spark, *second, scratch_dir, 1), 1)
    whole = mart.recovery_mart(spark, odd_dir, f"{scratch_dir}/whole")
    assert rows(incremental.stored_mart(spark, scratch_dir), whole.columns) == rows(whole, whole.columns)


def test_raw_extracts_are_scanned_once(spark, odd_dir, scratch_dir):
    with loads.read_once(read_raw(spark, odd_dir, "trip_records")) as raw:
        plan = raw.where("level = 'County'")._jdf.queryExecution().executedPlan().toString()
        assert "InMemoryTableScan" in plan
    assert loads.load_trip_records(spark, odd_dir, scratch_dir).count() > 0
