"""Vintages of the national figure, and full deliveries that replace the landed trips."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from travelpanel.operators import trips as trip_ops
from travelpanel.plans import loads, reports, revisions
from travelpanel.sources.raw import read_raw
from travelpanel.sources.schemas import TRIP_MEASURES


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_last_vintage_is_the_current_figure(spark, odd_dir):
    found = revisions.recovery_vintages(spark, odd_dir)
    last = found.where(F.col("vintage") == found.agg(F.max("vintage")).first()[0])
    figures = {r["date"]: r for r in last.collect()}
    now = reports.recovery_over_time(spark, odd_dir).collect()
    assert figures.keys() == {r["date"] for r in now}
    for r in now:
        assert figures[r["date"]]["counties"] == r["counties"]
        assert figures[r["date"]]["recovery"] == pytest.approx(r["recovery"], rel=1e-12)


def landed(spark, storage):
    return {(r["county_fips"], r["date"]): r for r in revisions.landed_trips(spark, storage).collect()}


def test_deliveries_replace_or_leave_the_table(spark, odd_dir, scratch_dir):
    raw = read_raw(spark, odd_dir, "trip_records")
    early = raw.where(F.col("published_at") < F.timestamp_seconds(F.lit(1656633600)))
    assert revisions.reload_trips(early, scratch_dir) is None
    before = landed(spark, scratch_dir)

    report = revisions.reload_trips(raw, scratch_dir)
    after = landed(spark, scratch_dir)
    assert rows(revisions.landed_trips(spark, scratch_dir)) == rows(loads.load_trip_records(spark, odd_dir), trip_ops.LANDED_TRIP_COLUMNS)
    counts = Counter()
    for key in before.keys() | after.keys():
        new, old = after.get(key), before.get(key)
        kind = "removed" if not new else "added" if not old else "changed" if any(new[m] != old[m] for m in TRIP_MEASURES) else "unchanged"
        counts[(new or old)["state_code"], kind] += 1
    found = {(r["state_code"], kind): r[kind] for r in report.collect() for kind in ("added", "removed", "changed", "unchanged") if r[kind]}
    assert found == counts and {r["accepted"] for r in report.collect()} == {True}

    report = revisions.reload_trips(raw.where(~F.col("date").startswith("2019")), scratch_dir)
    assert {r["accepted"] for r in report.collect()} == {False}
    assert landed(spark, scratch_dir) == after


def test_a_stop_before_the_switch_leaves_the_table(spark, odd_dir, scratch_dir, monkeypatch):
    raw = read_raw(spark, odd_dir, "trip_records")
    revisions.reload_trips(raw.where("state_code = 'AL'"), scratch_dir)
    before = landed(spark, scratch_dir)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(revisions, "publish", stop)
        revisions.reload_trips(raw, scratch_dir)
    assert landed(spark, scratch_dir) == before
    revisions.reload_trips(raw, scratch_dir)
    assert len(landed(spark, scratch_dir)) > len(before)
