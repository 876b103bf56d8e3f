"""Merge rules of the streaming jobs: order-free, replay-safe, exact at boundaries.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid


from travelpanel.sources.schemas import TRIP_RECORDS, VACCINATION_RECORDS
from travelpanel.streaming import jobs


def trip(county, date, published, trips, row_id=None):
    values = {c: None for c in TRIP_RECORDS.fieldNames()}
    values.update(
        row_id=row_id or f"C{county}-{date[:7].replace('-', '')}", level="County",
        date=f"{date}T00:00:00.000", county_fips=county, state_code="AA", trips=trips,
        published_at=published,
    )
    return tuple(values[c] for c in TRIP_RECORDS.fieldNames())


def batches(spark):
    t = [dt.datetime(2021, 1, d) for d in (5, 10, 20)]
    return [
        spark.createDataFrame([trip("01001", "2020-12-01", t[0], "100"), trip("01003", "2020-12-01", t[0], "50")], TRIP_RECORDS),
        spark.createDataFrame([trip("01001", "2020-12-01", t[2], "110"), trip("01001", "2021-01-01", t[1], "bad")], TRIP_RECORDS),
        spark.createDataFrame([trip("01001", "2020-12-01", t[1], "105"), trip("01003", "2020-12-01", t[0], "50")], TRIP_RECORDS),
    ]


def landed_after(spark, tmp_root, order):
    storage = f"{tmp_root}/{uuid.uuid4().hex}"
    parts = batches(spark)
    for batch_id, i in enumerate(order):
        jobs._merge_trips(parts[i], batch_id, storage)
    return sorted((r.county_fips, r.date, r.trips) for r in jobs.landed_trip_stream_table(spark, storage).collect())


def test_trip_merge_is_order_free_and_replay_safe(spark, scratch_dir):
    expected = [("01001", "2020-12-01T00:00:00.000", "110"), ("01003", "2020-12-01T00:00:00.000", "50")]
    for order in itertools.permutations(range(3)):
        assert landed_after(spark, scratch_dir, order) == expected
    assert landed_after(spark, scratch_dir, (0, 1, 1, 2, 0)) == expected


def test_malformed_records_go_to_batch_quarantine(spark, scratch_dir):
    storage = f"{scratch_dir}/q"
    jobs._merge_trips(batches(spark)[1], 7, storage)
    bad = spark.read.parquet(f"{storage}/quarantine/trip_records/batch=7").collect()
    assert [(r.county_fips, r.trips) for r in bad] == [("01001", "bad")]


def vax(date, published, fips="01001"):
    values = {c: None for c in VACCINATION_RECORDS.fieldNames()}
    values.update(date=f"{date}T00:00:00.000", fips=fips, recip_state="AA", published_at=published, series_complete_yes="1")
    return tuple(values[c] for c in VACCINATION_RECORDS.fieldNames())


def test_timely_boundary_is_fourteen_days_after_midnight_utc(spark):
    rows = spark.createDataFrame(
        [
            vax("2021-03-01", dt.datetime(2021, 3, 15, 0, 0, 0)),
            vax("2021-03-02", dt.datetime(2021, 3, 16, 0, 0, 1)),
        ],
        VACCINATION_RECORDS,
    )
    got = [r.t for r in rows.orderBy("date").select(jobs.is_timely().alias("t")).collect()]
    assert got == [True, False]


def test_alerts_follow_publication_order_not_arrival(spark):
    t = [dt.datetime(2021, 2, d) for d in (1, 2, 3)]
    versions = spark.createDataFrame(
        [
            ("01001", "2021-01-01", t[2], 104.0, "2021-01", None),
            ("01001", "2021-01-01", t[0], 100.0, "2021-01", None),
            ("01001", "2021-01-01", t[1], 101.0, "2021-01", None),
        ],
        jobs.VERSION_SCHEMA,
    )
    got = [(r.old_trips, r.new_trips) for r in jobs.revision_alerts(versions).collect()]
    assert got == [(101.0, 104.0)]


def test_alerts_keep_records_without_county_apart(spark):
    t = [dt.datetime(2021, 2, d) for d in (1, 2)]
    versions = spark.createDataFrame(
        [
            (None, "2021-01-01", t[0], 100.0, "2021-01", "a"),
            (None, "2021-01-01", t[1], 500.0, "2021-01", "b"),
            (None, "2021-01-01", t[1], 110.0, "2021-01", "a"),
        ],
        jobs.VERSION_SCHEMA,
    )
    got = [(r.old_trips, r.new_trips) for r in jobs.revision_alerts(versions).collect()]
    assert got == [(100.0, 110.0)]


def test_replay_after_a_stop_while_partitions_are_replaced(spark, scratch_dir):
    from travelpanel.streaming import merge

    def rows(*values):
        return spark.createDataFrame([(v, "2021-01") for v in values], "v int, month string")

    def table():
        return sorted(r["v"] for r in spark.read.parquet(path).collect())

    path = f"{scratch_dir}/landed"
    keep = lambda df: df.distinct()
    merge.merge_partitions(spark, path, rows(1, 2), "month", keep, 0)
    # The next batch stops after its rows are staged, with the old partition already gone.
    staging = f"{path}/_staging/latest"
    merge._stage(spark, path, rows(3), "month", keep, staging)
    merge._mark(spark, f"{staging}/_complete-1")
    merge.replace_partitions(rows(99), path, "month")
    merge.merge_partitions(spark, path, rows(3), "month", keep, 1)
    assert table() == [1, 2, 3]
    merge.merge_partitions(spark, path, rows(3), "month", keep, 1)
    assert table() == [1, 2, 3]
