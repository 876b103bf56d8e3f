"""Load jobs: land the raw extracts as clean stored tables, replacing them whole.

Each job takes ``(spark, raw_dir)`` and an optional ``storage`` folder; by
default tables go under the session's shared checkpoint folder. Each job
returns the stored table read back, so later stages start from files rather
than from the lineage that built them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelpanel.operators import trips as trip_ops
from travelpanel.operators import vaccination as vax_ops
from travelpanel.operators import weather as weather_ops
from travelpanel.session import job_storage
from travelpanel.sources.raw import (
    overwrite_table,
    raw_path,
    read_declared,
    read_delimited,
    read_raw,
)
from travelpanel.sources.schemas import RAW_SCHEMAS

STATIC_EXTRACTS = ("census_estimates", "election_returns", "urban_rural_codes")


def _storage(spark: SparkSession, raw_dir: str, storage: str | None, job: str) -> str:
    return storage or job_storage(spark, raw_dir, job)


@contextmanager
def read_once(raw: DataFrame) -> Iterator[DataFrame]:
    """Keep a raw extract on the executors' disks while several tables are written from it, so that it is scanned once.

    What a lost executor kept is read again.
    """
    raw.persist(StorageLevel.DISK_ONLY)
    try:
        yield raw
    finally:
        raw.unpersist()


def land_trip_records(spark: SparkSession, raw_dir: str, storage: str) -> str:
    """Write landed trips and quarantined trip records under ``storage``; return the table path."""
    with read_once(read_raw(spark, raw_dir, "trip_records").where("level = 'County'")) as raw:
        landed, quarantine = trip_ops.land_trips(raw)
        overwrite_table(quarantine, f"{storage}/quarantine/trip_records")
        overwrite_table(landed, f"{storage}/landed/trips")
    return f"{storage}/landed/trips"


def land_vaccination_records(spark: SparkSession, raw_dir: str, storage: str) -> str:
    """Write the landed first-of-month vaccination table; return its path."""
    landed = vax_ops.land_vaccination(read_raw(spark, raw_dir, "vaccination_records"))
    overwrite_table(landed, f"{storage}/landed/vaccination")
    return f"{storage}/landed/vaccination"


def discover_measure_files(spark: SparkSession, raw_dir: str) -> list[tuple[str, str]]:
    """``(file_name, measure)`` of the kept weather files, in page order.

    The index is one directory page, so its link list is small and bounded;
    it is brought to the driver to fix the wide table's columns. Fails when no
    file matches or two different files give one measure.
    """
    files = (
        weather_ops.measure_files(read_raw(spark, raw_dir, "climate_index"))
        .select(F.regexp_extract("file_name", "[^/]*$", 0).alias("file_name"), "measure", "position")
        .collect()
    )
    if not files:
        raise ValueError("no county weather file found on the index page")
    chosen: dict[str, str] = {}
    for row in sorted(files, key=lambda r: r["position"]):
        other = chosen.get(row["measure"])
        if other is not None and other != row["file_name"]:
            raise ValueError(
                f"measure {row['measure']!r} is given by two files: {other}, {row['file_name']}"
            )
        chosen[row["measure"]] = row["file_name"]
    return [(name, measure) for measure, name in chosen.items()]


def measure_lines(spark: SparkSession, raw_dir: str, files: list[tuple[str, str]]) -> DataFrame:
    """The lines of the given files, read in one parallel scan.

    The file-name filter is a literal list, so it reaches the Parquet scan as a pushed filter.
    """
    return read_raw(spark, raw_dir, "climate_lines").where(F.col("file_name").isin([name for name, _ in files]))


def weather_table(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    """The wide county-month weather table and rejected lines, as plans."""
    files = discover_measure_files(spark, raw_dir)
    return weather_ops.widen_measures(measure_lines(spark, raw_dir, files), dict(files), [m for _, m in files])


def land_weather(spark: SparkSession, raw_dir: str, storage: str) -> str:
    """Write the landed wide weather table and rejected lines; return the table path."""
    files = discover_measure_files(spark, raw_dir)
    with read_once(measure_lines(spark, raw_dir, files)) as lines:
        wide, rejected = weather_ops.widen_measures(lines, dict(files), [m for _, m in files])
        overwrite_table(rejected, f"{storage}/quarantine/climate_lines")
        overwrite_table(wide, f"{storage}/landed/weather")
    return f"{storage}/landed/weather"


def load_trip_records(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """Land County-level travel records: one current version per county and month.

    Records with a malformed measure go to ``quarantine/trip_records`` with
    their reason; the landed table is replaced whole.
    """
    root = _storage(spark, raw_dir, storage, "load_trip_records")
    return spark.read.parquet(land_trip_records(spark, raw_dir, root))


def load_vaccination_records(
    spark: SparkSession, raw_dir: str, storage: str | None = None
) -> DataFrame:
    """Land first-of-month vaccination records: one current version per county and day."""
    root = _storage(spark, raw_dir, storage, "load_vaccination_records")
    return spark.read.parquet(land_vaccination_records(spark, raw_dir, root))


def load_weather(spark: SparkSession, raw_dir: str, storage: str | None = None) -> DataFrame:
    """Discover the county weather files and land one wide table of their measures."""
    root = _storage(spark, raw_dir, storage, "load_weather")
    return spark.read.parquet(land_weather(spark, raw_dir, root))


def _landing_report(spark: SparkSession, table: str, target: str) -> DataFrame:
    stored = spark.read.parquet(target)
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("table"), "rows", F.lit(len(stored.columns)).alias("columns")
    )


def load_static_csv(spark: SparkSession, csv_dir: str, storage: str) -> DataFrame:
    """Land the static extracts delivered as delimited text (``<table>.csv`` with a header).

    Each file is read under its declared schema: a header that does not name
    the declared columns in order, or a value that does not parse as its
    type, fails the job. Returns the same landing report as the Parquet path.
    """
    reports = []
    for table in STATIC_EXTRACTS:
        df = read_delimited(spark, f"{csv_dir.rstrip('/')}/{table}.csv", RAW_SCHEMAS[table])
        target = f"{storage}/landed/{table}"
        overwrite_table(df, target)
        reports.append(_landing_report(spark, table, target))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def load_static_extracts(
    spark: SparkSession, raw_dir: str, storage: str | None = None
) -> DataFrame:
    """Land the census, election and urban-rural extracts under declared schemas.

    Each extract is checked against its declared schema (a missing or
    mistyped column fails the job) and landed whole. Returns one row per
    landed table with its row and column counts, counted from the stored files.
    """
    root = _storage(spark, raw_dir, storage, "load_static_extracts")
    reports = []
    for table in STATIC_EXTRACTS:
        declared = RAW_SCHEMAS[table]
        df = read_declared(spark, raw_path(raw_dir, table), declared, table)
        target = f"{root}/landed/{table}"
        overwrite_table(df, target)
        reports.append(_landing_report(spark, table, target))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
