"""Hand-worked cases for the operators, on small rows built here.

All county codes, names and counts below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from travelpanel.functions import columns as C
from travelpanel.operators import dimensions as dims
from travelpanel.operators import seasonal
from travelpanel.operators import trips as trip_ops
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators import weather as weather_ops
from travelpanel.sources.schemas import ELECTION_RETURNS, TRIP_RECORDS, VACCINATION_RECORDS


def seasonal_rows(spark):
    # Made-up January trips: 01003 lacks 2020, 01005 starts at zero.
    data = [
        ("01001", 2019, 100.0), ("01001", 2020, 40.0), ("01001", 2021, 80.0), ("01001", 2022, 120.0),
        ("01003", 2019, 10.0), ("01003", 2021, 20.0), ("01003", 2022, 30.0),
        ("01005", 2019, 0.0), ("01005", 2020, 5.0), ("01005", 2021, 7.0),
    ]
    return spark.createDataFrame(
        [Row(county_fips=c, year=float(y), month="01", date=f"{y}-01-01", state_code="AA", trips=t) for c, y, t in data]
    )


def by_key(df, *cols):
    return {tuple(r[c] for c in ("county_fips", "year")): tuple(r[c] for c in cols) for r in df.collect()}


def test_seasonal_lag_counts_rows_not_years(spark):
    out = seasonal.with_seasonal_comparisons(seasonal_rows(spark), measures=["trips"])
    got = by_key(out, "trips_2yr_diff", "trips_2yr_diff_pct")
    assert got[("01001", 2019.0)] == (None, None)
    assert got[("01001", 2021.0)] == (-20.0, 0.8)
    assert got[("01001", 2022.0)] == (80.0, 3.0)
    assert got[("01003", 2021.0)] == (None, None)
    assert got[("01003", 2022.0)] == (20.0, 3.0)
    assert got[("01005", 2021.0)] == (7.0, None)


def test_seasonal_ratio_as_written_is_trips_minus_one(spark):
    out = seasonal.with_seasonal_comparisons(seasonal_rows(spark), measures=["trips"], as_written=["trips"])
    got = by_key(out, "trips_2yr_diff_pct")
    assert got[("01001", 2021.0)] == (79.0,)
    assert got[("01001", 2022.0)] == (119.0,)
    assert got[("01003", 2022.0)] == (29.0,)
    assert got[("01005", 2021.0)] == (None,)


def test_baseline_ratio_against_2019(spark):
    out = seasonal.with_baseline(seasonal_rows(spark)).withColumn("ratio", C.safe_ratio("trips", "baseline"))
    got = by_key(out, "ratio")
    assert [got[("01001", float(y))][0] for y in (2019, 2020, 2021, 2022)] == [1.0, 0.4, 0.8, 1.2]
    assert got[("01003", 2021.0)] == (2.0,)
    assert got[("01005", 2020.0)] == (None,)


def test_calendar_offset_does_not_reach_further_back(spark):
    out = seasonal.with_calendar_offset(seasonal_rows(spark), "trips", 24, "prior")
    got = by_key(out, "prior")
    assert got[("01003", 2021.0)] == (10.0,)
    assert got[("01003", 2022.0)] == (None,)
    assert got[("01001", 2022.0)] == (40.0,)


def election_rows(spark):
    # Made-up 2020 returns: D is DEMOCRAT and R is REPUBLICAN.
    d, r = "DEMOCRAT", "REPUBLICAN"
    rows = [
        (1001, d, 30, 100, "ABSENTEE"), (1001, d, 10, 100, "ELECTION DAY"), (1001, r, 60, 100, "TOTAL"),
        (1003, d, 50, 100, "TOTAL"), (1003, r, 50, 100, "TOTAL"),
        (1005, r, 10, 10, "TOTAL"),
        (1007, d, 30, 50, "A"), (1007, r, 20, 50, "A"), (1007, d, 28, 60, "B"), (1007, r, 32, 60, "B"),
        (None, d, 7, 10, "TOTAL"), (None, r, 3, 10, "TOTAL"),
        (2938000, d, 6, 10, "TOTAL"), (2938000, r, 4, 10, "TOTAL"),
    ]
    return spark.createDataFrame(
        [(2020, "STATE ONE", "S1", "X", cf, "PRESIDENT", "C", p, v, t, 1, m) for cf, p, v, t, m in rows],
        ELECTION_RETURNS,
    )


def test_clean_elections_cases(spark):
    got = sorted(
        (r.county_fips or "", r.percent_democrat, r.top_party or "")
        for r in dims.clean_elections(election_rows(spark)).collect()
    )
    assert got == sorted(
        [
            ("01001", 0.4, "REPUBLICAN"),
            ("01003", 0.5, "DEMOCRAT"),
            ("01003", 0.5, "REPUBLICAN"),
            ("01007", 0.5273, "REPUBLICAN"),
            ("", 0.7, ""),
            ("2938000", 0.6, "DEMOCRAT"),
        ]
    )


def test_election_winners_keep_ties_and_drop_null_keys(spark):
    got = sorted(tuple(r) for r in dims.election_winners(election_rows(spark)).collect())
    assert (1003, "STATE ONE", "DEMOCRAT", 50) in got and (1003, "STATE ONE", "REPUBLICAN", 50) in got
    assert all(r[0] is not None for r in got)
    assert (1007, "STATE ONE", "REPUBLICAN", 32) in got


def test_scalar_columns(spark):
    df = spark.createDataFrame(
        [(1, 1, "01001022019", 1.0, 31.0, 1234496, 10000000), (48, 201, "1001022019", None, 5.0, 1, 3), (None, 1, " 2938000022019 ", 0.0, 1.0, 0, 7)],
        "s long, c long, code string, a double, b double, fem long, tot long",
    )
    rows = df.select(
        C.county_key("s", "c").alias("key"),
        C.packed_code_key("code").alias("fips"),
        C.packed_code_year("code").alias("year"),
        C.share_of_total("a", "b").alias("share"),
    ).collect()
    assert [r.key for r in rows] == ["01001", "48201", None]
    assert [r.fips for r in rows] == ["01001", "01001", "2938000"]
    assert [r.year for r in rows] == [2019, 2019, 2019]
    assert [r.share for r in rows] == [0.0313, None, 0.0]


def test_female_share_is_exact_before_rounding(spark):
    census = spark.createDataFrame(
        [("050", 1, 1, "State", "County", 14, 1, 1, 1, 10000000, 8765504, 1234496, 1, 40.0)],
        "SUMLEV string, STATE long, COUNTY long, STNAME string, CTYNAME string, YEAR long, POPESTIMATE long, "
        "POPEST_MALE long, POPEST_FEM long, AGE18PLUS_TOT long, AGE18PLUS_MALE long, AGE18PLUS_FEM long, "
        "AGE65PLUS_TOT long, MEDIAN_AGE_TOT double",
    )
    row = dims.clean_census(census).first()
    assert row.AGE18PLUS_PCT_FEM == Decimal("0.1234")
    assert row.fips == "01001"


def test_zero_adult_total_fails(spark):
    census = spark.createDataFrame(
        [(1, 1, "S", 14, 0, 0, 0)],
        "STATE long, COUNTY long, STNAME string, YEAR long, AGE18PLUS_TOT long, AGE18PLUS_MALE long, AGE18PLUS_FEM long",
    )
    with pytest.raises(Exception, match="AGE18PLUS_TOT is 0"):
        dims.clean_census(census).collect()


def test_urban_labels(spark):
    codes = spark.createDataFrame([(1001, c) for c in (0, 4, 5, 7, None)], "FIPS_code long, _2013_code long")
    rows = codes.select(C.urban_class("_2013_code").alias("a"), C.urban_detail("_2013_code").alias("b")).collect()
    assert [r.a for r in rows] == ["Metro", "Metro", "Not Metro", "Not Metro", None]
    assert [r.b for r in rows] == [None, "Small metro", "Micropolitan", None, None]


def weather_lines(spark):
    # A made-up county temperature file with sentinels, a blank line and a short line.
    lines = [
        "01001022018  1.0    2.0   3.0    4.0    5.0  6.0  7.0  8.0  9.0 10.0 11.0 12.0",
        "01001022019 46.1 -99.90 -9.99 -9999. -99.99 78.0 81.0 80.5 79.0 66.0 52.0 49.0",
        "01001022019 46.1 -99.90 -9.99 -9999. -99.99 78.0 81.0 80.5 79.0 66.0 52.0 49.0",
        "   ",
        "01003022019 1.0 2.0",
    ]
    return spark.createDataFrame([("climdiv-tmpccy-v1", line) for line in lines], "file_name string, line string")


def test_tidy_measure_drops_sentinels_and_old_years(spark):
    rows, rejected = weather_ops.tidy_measure(weather_lines(spark), "tmpc")
    got = sorted((r.date, r.fips, r.tmpc) for r in rows.collect())
    assert [d for d, _, _ in got] == ["2019-01-01"] + [f"2019-{m:02d}-01" for m in range(5, 13)]
    assert got[0][2] == 46.1 and got[1][2] == -99.99
    assert [(r.file_name, r.fields) for r in rejected.collect()] == [("climdiv-tmpccy-v1", 3)]


def test_anchor_decides_which_months_exist(spark):
    anchor = weather_lines(spark)
    other = spark.createDataFrame(
        [("climdiv-pcpncy-v1", "01001042019 " + " ".join(["1.5"] * 12))], "file_name string, line string"
    )
    files = {"climdiv-tmpccy-v1": "tmpc", "climdiv-pcpncy-v1": "pcpn"}
    wide, _ = weather_ops.widen_measures(anchor.unionByName(other), files, ["tmpc", "pcpn"])
    assert sorted(r.date for r in wide.collect())[:2] == ["2019-01-01", "2019-05-01"]
    flipped, _ = weather_ops.widen_measures(anchor.unionByName(other), files, ["pcpn", "tmpc"])
    got = {r.date: r.tmpc for r in flipped.collect()}
    assert len(got) == 12 and got["2019-02-01"] is None and got["2019-01-01"] == 46.1


def test_measure_file_links(spark):
    # A made-up directory page: a comment, an anchor without href, an upper-case tag.
    html = (
        '<a name="top"></a><a href="climdiv-tmpccy-v1">t</a> <A HREF="climdiv-norm-tmpccy-v1">n</A>'
        '<a href="climdiv-tmpcst-v1">s</a><!-- <a href="climdiv-hddccy-v1">old</a> -->'
        "<a href='climdiv-pcpncy-v1'>p</a>"
    )
    page = spark.createDataFrame([("https://example.invalid/dir/", html)], "url string, html string")
    got = [(r.position, r.file_name, r.measure, r.file_url) for r in weather_ops.measure_files(page).collect()]
    assert got == [
        (1, "climdiv-tmpccy-v1", "tmpc", "https://example.invalid/dir/climdiv-tmpccy-v1"),
        (2, "climdiv-pcpncy-v1", "pcpn", "https://example.invalid/dir/climdiv-pcpncy-v1"),
    ]


def trip_record(row_id, county, date, published, trips, **extra):
    values = {c: None for c in TRIP_RECORDS.fieldNames()}
    values.update(
        row_id=row_id, level="County", date=date, county_fips=county, state_code="AA", trips=trips,
        published_at=published, **extra,
    )
    return tuple(values[c] for c in TRIP_RECORDS.fieldNames())


def test_trip_landing_keeps_latest_valid_version(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2021, 4, 1), dt.datetime(2021, 6, 1)
    # Made-up records: a repeat, a later revision, padded and malformed measures.
    raw = spark.createDataFrame(
        [
            trip_record("C01001-202103", "01001", "2021-03-01T00:00:00.000", t0, "100"),
            trip_record("C01001-202103", "01001", "2021-03-01T00:00:00.000", t0, "100"),
            trip_record("C01001-202103", "01001", "2021-03-01T00:00:00.000", t1, " 104 "),
            trip_record("C01003-202103", "01003", "2021-03-01T00:00:00.000", t0, ""),
            trip_record("C01005-202103", "01005", "2021-03-01T00:00:00.000", t0, "12a"),
            trip_record("C01007-202103", "01007", "2021-03-01T00:00:00.000", t0, None, trips_1="7"),
        ],
        TRIP_RECORDS,
    )
    landed, quarantine = trip_ops.land_trips(raw)
    got = {r.county_fips: r.trips for r in landed.collect()}
    assert got == {"01001": "104", "01007": None}
    assert sorted(r.county_fips for r in quarantine.collect()) == ["01003", "01005"]
    assert all("trips" in r.reason for r in quarantine.collect())


def vax_record(date, fips, published, series, state="AA"):
    values = {c: None for c in VACCINATION_RECORDS.fieldNames()}
    values.update(date=date, fips=fips, recip_state=state, published_at=published, series_complete_yes=series)
    return tuple(values[c] for c in VACCINATION_RECORDS.fieldNames())


def test_vaccination_landing_keeps_unplaced_rows_distinct(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2021, 3, 2), dt.datetime(2021, 3, 9)
    # Made-up records for one first-of-month day and one other day.
    raw = spark.createDataFrame(
        [
            vax_record("2021-03-01T00:00:00.000", "01001", t0, "10"),
            vax_record("2021-03-01T00:00:00.000", "01001", t1, "12"),
            vax_record("2021-03-01T00:00:00.000", "UNK", t0, "5"),
            vax_record("2021-03-01T00:00:00.000", "UNK", t0, "5"),
            vax_record("2021-03-01T00:00:00.000", "UNK", t0, "6"),
            vax_record("2021-03-02T00:00:00.000", "01001", t0, "13"),
        ],
        VACCINATION_RECORDS,
    )
    got = sorted((r.fips, r.series_complete_yes) for r in vax_ops.land_vaccination(raw).collect())
    assert got == [("01001", "12"), ("UNK", "5"), ("UNK", "6")]


def test_repartitioning_changes_no_result(spark):
    rows = seasonal_rows(spark)
    a = seasonal.with_seasonal_comparisons(rows, measures=["trips"])
    b = seasonal.with_seasonal_comparisons(rows.repartition(7, "trips"), measures=["trips"])
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_unpivot_gives_twelve_rows_per_line(spark):
    lines = spark.createDataFrame(
        [("f", "01001022020 " + " ".join(str(i) for i in range(12)))], "file_name string, line string"
    )
    parsed = weather_ops.parse_lines(lines)
    assert weather_ops.monthly_rows(parsed, "v").count() == 12
    assert parsed.where(F.col("problem").isNull()).count() == 1


def test_delimited_extract_reads_under_declared_schema(spark, scratch_dir):
    import os

    from travelpanel.sources.raw import read_delimited
    from travelpanel.sources.schemas import URBAN_RURAL_CODES

    # A made-up urban-rural extract as delimited text.
    path = os.path.join(scratch_dir, "codes.csv")
    with open(path, "w") as f:
        f.write(",".join(URBAN_RURAL_CODES.fieldNames()) + "\n")
        f.write("1001,AA,Made-up County,,,1000,2,2,2\n")
    got = read_delimited(spark, path, URBAN_RURAL_CODES).collect()
    assert got[0].FIPS_code == 1001 and got[0]._2013_code == 2 and got[0].CBSA_title is None


def test_lenient_share_gives_null_on_zero_total(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 3.0)], "a double, b double")
    got = [r.s for r in df.select(C.share_of_total("a", "b", strict=False).alias("s")).collect()]
    assert got == [None, 0.25]


def test_static_landing_rejects_a_mistyped_column(spark, scratch_dir):
    from travelpanel.plans import loads

    # A made-up census extract whose STATE column arrives as text.
    spark.createDataFrame(
        [("050", "01", 1, "S", "C", 14)], "SUMLEV string, STATE string, COUNTY long, STNAME string, CTYNAME string, YEAR long"
    ).write.parquet(f"{scratch_dir}/census_estimates.parquet")
    with pytest.raises(ValueError, match="STATE is string, declared bigint"):
        loads.load_static_extracts(spark, scratch_dir, f"{scratch_dir}/out")


def test_static_landing_rejects_a_missing_column(spark, scratch_dir):
    from travelpanel.plans import loads

    # A made-up census extract without its estimate columns.
    spark.createDataFrame([("050", 1, 1)], "SUMLEV string, STATE long, COUNTY long").write.parquet(
        f"{scratch_dir}/census_estimates.parquet"
    )
    with pytest.raises(ValueError, match="missing column"):
        loads.load_static_extracts(spark, scratch_dir, f"{scratch_dir}/out")


def test_text_weather_files_read_as_named_lines(spark, scratch_dir):
    import os

    from travelpanel.sources.raw import read_text_files

    # Two made-up weather files as plain text.
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "climdiv-tmpccy-v1"), "w") as f:
        f.write("01001022019 " + " ".join(["1.0"] * 12) + "\n\n")
    with open(os.path.join(folder, "climdiv-pcpncy-v1"), "w") as f:
        f.write("01001042019 " + " ".join(["2.0"] * 12) + "\n")
    lines = read_text_files(spark, folder)
    got = sorted((r.file_name, len(r.line.split())) for r in lines.collect())
    assert got == [("climdiv-pcpncy-v1", 13), ("climdiv-tmpccy-v1", 0), ("climdiv-tmpccy-v1", 13)]
    wide, rejected = weather_ops.widen_measures(
        lines, {"climdiv-tmpccy-v1": "tmpc", "climdiv-pcpncy-v1": "pcpn"}, ["tmpc", "pcpn"]
    )
    assert wide.count() == 12 and rejected.count() == 0


def test_static_csv_landing_round_trips(spark, sf001, scratch_dir):
    from travelpanel.plans import loads
    from travelpanel.sources.raw import read_raw

    csv_dir = f"{scratch_dir}/csv"
    for table in loads.STATIC_EXTRACTS:
        read_raw(spark, sf001, table).coalesce(1).write.option("header", True).csv(f"{csv_dir}/{table}.csv")
    report = {r.table: (r.rows, r.columns) for r in loads.load_static_csv(spark, csv_dir, f"{scratch_dir}/out").collect()}
    for table in loads.STATIC_EXTRACTS:
        original = read_raw(spark, sf001, table)
        landed = spark.read.parquet(f"{scratch_dir}/out/landed/{table}")
        assert report[table] == (original.count(), len(original.columns))
        assert sorted(map(tuple, landed.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)
