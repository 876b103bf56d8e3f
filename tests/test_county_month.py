"""The summable mart, its quarters, the dashboard, and comparisons built on single counties.

All small rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from travelpanel.plans import extracts, mart, reports, vaccination, weather
from travelpanel.sources.schemas import CLIMATE_LINES
from travelpanel.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def single(spark, sf0001):
    return mart.county_month_mart(spark, sf0001).persist()


def test_one_row_per_county_month_keeps_the_sum_of_trips(spark, sf0001, single):
    clean = mart.clean_trips(spark, sf0001)
    assert single.columns == mart.MART_COLUMNS
    assert single.count() == clean.count() == single.select("county_fips", "date").distinct().count()
    assert single.agg(F.sum("trips")).first()[0] == pytest.approx(clean.agg(F.sum("trips")).first()[0])


def test_untied_counties_are_as_in_the_full_mart(spark, sf0001, single):
    full = mart.recovery_mart(spark, sf0001)
    tied = full.groupBy("county_fips", "date").count().where("count > 1").select("county_fips").distinct()
    assert rows(single.join(tied, "county_fips", "left_anti")) == rows(full.join(tied, "county_fips", "left_anti"))


def test_quarters_add_up(spark, single):
    got = mart.quarterly(single)
    assert got.agg(F.sum("trips")).first()[0] == pytest.approx(single.agg(F.sum("trips")).first()[0])
    assert got.agg(F.sum("months")).first()[0] == single.where("trips is not null").count()
    assert {r[0][5:] for r in got.select("quarter").distinct().collect()} == {"01-01", "04-01", "07-01", "10-01"}


def test_nearest_counterpart_equals_trying_every_pair(spark):
    counties = [
        (f"{k:05d}", "Metro" if k % 3 else "Not Metro", (k * 37) % 50, k / 10, ("DEMOCRAT", "REPUBLICAN", "OTHER")[k * k % 7 % 3])
        for k in range(60)
    ] + [("90000", "Alone", 5, 1.0, "DEMOCRAT")]
    df = spark.createDataFrame(counties, "county_fips string, ruca string, population long, recovery double, top_party string")
    expected = {}
    for fips, ruca, size, _, party in counties:
        if party == "DEMOCRAT":
            near = min(((abs(p - size), f) for f, r, p, _, q in counties if r == ruca and q == "REPUBLICAN"), default=(0, None))
            expected[fips] = near[1]
    assert {r.county_fips: r.match_fips for r in reports.nearest_counterparts(df).collect()} == expected


def test_unplaced_vaccinations_are_spread_by_population(spark):
    day = "2021-03-01T00:00:00.000"
    landed = spark.createDataFrame(
        [
            ("01001", day, "AA", "10", "100"), ("01003", day, "AA", "30", "300"), ("01005", day, "AA", None, "50"),
            ("UNK", day, "AA", "8", None), ("UNK", day, "AA", None, None), ("UNK", day, "BB", "5", None), ("02001", day, "CC", "1", "10"),
        ],
        "fips string, date string, recip_state string, series_complete_yes string, census2019 string",
    )
    got = {r.fips: (r.allocated, r.rate, r.adjusted_rate) for r in vaccination.allocate_unplaced(landed).collect()}
    assert got == {"01001": (2.0, 10.0, 12.0), "01003": (6.0, 10.0, 12.0), "02001": (0.0, 10.0, 10.0)}


def test_weather_reports_share_one_rule_for_lines(spark, scratch_dir):
    months = " ".join(["50.0"] * 12)
    lines = [f"01001022019 {months}", f"1003022020 {months}", f"01005022020 x {months[5:]}", "CODE Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec", "short line", ""]
    spark.createDataFrame([(weather.TIDY_FILE, x) for x in lines], CLIMATE_LINES).write.parquet(f"{scratch_dir}/climate_lines.parquet")
    tidy = weather.tidy_measure_file(spark, scratch_dir)
    assert tidy.count() == 36
    assert rows(weather.weather_anomaly(spark, scratch_dir).select("date", "fips", "tmpc")) == rows(tidy)
    assert rows(weather.weather_sentinel_audit(spark, scratch_dir).select("year", "lines")) == [(2019, 1), (2020, 2)]


def test_partitions_of_an_earlier_delivery_are_not_counted(spark, scratch_dir):
    old = spark.createDataFrame([("2020-01-01", "AA"), ("2021-01-01", None)], "date string, state_code string")
    new = old.where("date < '2021'")
    extracts.store_partitioned(old, f"{scratch_dir}/m")
    extracts.store_partitioned(new, f"{scratch_dir}/m")
    stored = extracts.read_partitioned(spark, f"{scratch_dir}/m", old.schema)
    assert extracts.written_partitions(stored, old).count() == 2
    assert [r.date for r in extracts.written_partitions(stored, new).collect()] == ["2020-01-01"]


def test_an_alert_lapses_when_a_late_version_explains_the_change(spark, scratch_dir):
    from tests.test_streaming import trip
    from travelpanel.sources.schemas import TRIP_RECORDS

    def batch(*versions):
        return spark.createDataFrame([trip("01001", "2021-01-01", dt.datetime(2021, 2, d), t) for d, t in versions], TRIP_RECORDS)

    def alerts():
        return jobs.read_rows(spark, jobs.alert_tables(scratch_dir)["alerts"], jobs.revision_alerts(known).schema).count()

    known = spark.createDataFrame([], jobs.VERSION_SCHEMA)
    jobs._refresh_alerts(batch((1, "100"), (3, "103")), 0, scratch_dir)
    assert alerts() == 1
    jobs._refresh_alerts(batch((2, "101.5")), 1, scratch_dir)
    assert alerts() == 0
