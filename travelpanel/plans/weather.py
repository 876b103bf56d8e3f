"""Weather jobs and reports over the landed weather file lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import is_sentinel
from travelpanel.operators import weather as weather_ops
from travelpanel.session import job_storage
from travelpanel.sources.raw import overwrite_table, read_raw

TIDY_FILE = "climdiv-tmpccy-v2.1.0-20261204"
NORMAL_YEARS = (1991, 2020)


def list_measure_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """County weather files on the download page with the measure each holds, in page order."""
    return weather_ops.measure_files(read_raw(spark, raw_dir, "climate_index"))


def tidy_measure_file(
    spark: SparkSession,
    raw_dir: str,
    file_name: str = TIDY_FILE,
    measure: str = "tmpc",
    storage: str | None = None,
) -> DataFrame:
    """Long ``(date, fips, <measure>)`` rows of one weather file from 2019 on.

    Rejected lines (without 13 fields) are written with their file name and
    field count to ``quarantine/<file_name>``.
    """
    root = storage or job_storage(spark, raw_dir, "tidy_measure_file")
    lines = read_raw(spark, raw_dir, "climate_lines").where(F.col("file_name") == file_name)
    rows, rejected = weather_ops.tidy_measure(lines, measure)
    overwrite_table(rejected, f"{root}/quarantine/{file_name}")
    return rows


def county_file_lines(
    spark: SparkSession, raw_dir: str, measure: str | None = None, first_year: int | None = None
) -> DataFrame:
    """Parsed, de-duplicated lines of county files (not normals), optionally of one
    measure and from ``first_year`` on (filtered before the full parse). Lines
    without 13 fields or without a year in their code are skipped."""
    pattern = f"{measure}cy-" if measure else "cy-"
    lines = read_raw(spark, raw_dir, "climate_lines").where(
        F.col("file_name").contains(pattern) & ~F.col("file_name").contains(weather_ops.NORMALS_MARKER)
    )
    if first_year is not None:
        lines = lines.where(weather_ops.code_year() >= first_year)
    parsed = weather_ops.parse_lines(lines.dropDuplicates(["file_name", "line"]))
    return parsed.where((F.col("n_fields") == 13) & F.col("year").isNotNull())


def weather_anomaly(spark: SparkSession, raw_dir: str, first_year: int = 2019) -> DataFrame:
    """Monthly mean temperature since 2019 against the county's 1991-2020 normal for the month."""
    lo, hi = NORMAL_YEARS
    parsed = county_file_lines(spark, raw_dir, "tmpc", min(lo, first_year))
    rows = weather_ops.monthly_rows(parsed, "tmpc").where(~is_sentinel("tmpc"))
    rows = rows.withColumn("month", F.substring("date", 6, 2))
    w = Window.partitionBy("fips", "month")
    normal = F.avg(F.when(F.col("year").between(lo, hi), F.col("tmpc"))).over(w)
    out = rows.select("date", "fips", "year", "tmpc", normal.alias("normal"))
    return out.where(F.col("year") >= first_year).select(
        "date", "fips", "tmpc", "normal", (F.col("tmpc") - F.col("normal")).alias("anomaly")
    )


def _line_sum(values: str = "values") -> tuple[Column, Column]:
    """Sum and count of a line's values that are present and not sentinels."""
    kept = F.filter(values, lambda v: v.isNotNull() & ~is_sentinel(v))
    return F.aggregate(kept, F.lit(0.0), lambda acc, v: acc + v), F.size(kept)


def weather_state_annual(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Heating and cooling degree days per state and year over the whole record.

    Each line is summed over its months before the grouping, so the exchange
    carries one row per line rather than one per month.
    """
    parsed = county_file_lines(spark, raw_dir).where(
        F.col("file_name").contains("hddccy-") | F.col("file_name").contains("cddccy-")
    )
    total, count = _line_sum()
    lines = parsed.select(
        F.substring("fips", 1, 2).alias("state"),
        "year",
        F.col("file_name").contains("hddccy-").alias("_heat"),
        total.alias("_sum"),
        count.alias("_n"),
    )
    heat, cool = F.col("_heat"), ~F.col("_heat")
    out = lines.groupBy("state", "year").agg(
        F.sum(F.when(heat & (F.col("_n") > 0), F.col("_sum"))).alias("hddc_sum"),
        F.sum(F.when(cool & (F.col("_n") > 0), F.col("_sum"))).alias("cddc_sum"),
        F.coalesce(F.sum(F.when(heat, F.col("_n"))), F.lit(0)).cast("bigint").alias("hddc_values"),
        F.sum("_n").alias("_values"),
    )
    return out.where(F.col("_values") > 0).drop("_values")


def weather_sentinel_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing-value sentinels per county weather file and year."""
    parsed = county_file_lines(spark, raw_dir)
    per_line = parsed.select(
        "file_name",
        "year",
        F.size(F.filter("values", lambda v: is_sentinel(v))).alias("_s"),
    )
    return per_line.groupBy("file_name", "year").agg(
        F.sum("_s").cast("bigint").alias("sentinels"), F.count(F.lit(1)).alias("lines")
    )


def weather_normals_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly normals published in the normals files against normals computed
    from the county files over 1991-2020, per county, measure and month.

    Both sides are reduced per county, measure and month before they are
    joined, so the join carries one row per key on each side.
    """
    lines = read_raw(spark, raw_dir, "climate_lines")
    measure = F.regexp_extract("file_name", weather_ops.MEASURE_FILE_PATTERN, 1)
    is_norm = F.col("file_name").contains(weather_ops.NORMALS_MARKER)
    norm_measure = F.regexp_extract("file_name", r"climdiv-norm-(.*)cy-", 1)
    parsed = weather_ops.parse_lines(
        lines.where(F.col("file_name").contains("cy-")).dropDuplicates(["file_name", "line"])
    ).where((F.col("n_fields") == 13) & F.col("year").isNotNull())
    labelled = parsed.select(
        "fips",
        "year",
        "values",
        is_norm.alias("_norm"),
        F.when(is_norm, norm_measure).otherwise(measure).alias("measure"),
    )
    monthly = weather_ops.monthly_rows(labelled, "value", keep=["measure", "_norm"]).withColumn(
        "month", F.substring("date", 6, 2)
    ).where(~is_sentinel("value"))
    lo, hi = NORMAL_YEARS
    computed = (
        monthly.where(~F.col("_norm") & F.col("year").between(lo, hi))
        .groupBy("fips", "measure", "month")
        .agg(F.avg("value").alias("computed_normal"), F.count("value").alias("years"))
    )
    published = monthly.where(F.col("_norm")).groupBy("fips", "measure", "month").agg(
        F.max("value").alias("published_normal")
    )
    return published.join(computed, ["fips", "measure", "month"], "left").withColumn(
        "difference", F.col("published_normal") - F.col("computed_normal")
    )
