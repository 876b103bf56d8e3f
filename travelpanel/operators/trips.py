"""Travel records: validation, current versions and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelpanel.functions.columns import (
    is_plain_decimal,
    month_of,
    strip_space,
    year_of,
)
from travelpanel.operators.versions import latest_per_key
from travelpanel.sources.schemas import TRIP_MEASURES, TRIP_TEXT_COLUMNS

LANDED_TRIP_COLUMNS = (
    [c for c in TRIP_TEXT_COLUMNS if c != "level"] + list(TRIP_MEASURES) + ["published_at"]
)


def measure_ok(m: str) -> Column:
    return F.col(m).isNull() | is_plain_decimal(m)


def all_measures_ok() -> Column:
    """True when every measure is NULL or a plain decimal number."""
    ok = measure_ok(TRIP_MEASURES[0])
    for m in TRIP_MEASURES[1:]:
        ok = ok & measure_ok(m)
    return ok


def invalid_measures() -> Column:
    """Comma-separated names of measures that are neither NULL nor a plain number."""
    return F.concat_ws(",", *[F.when(~measure_ok(m), F.lit(m)) for m in TRIP_MEASURES])


def split_valid_trips(raw: DataFrame, level: str = "County") -> tuple[DataFrame, DataFrame]:
    """County-level records split into valid ones and quarantined ones.

    A record is quarantined when any measure is not NULL and not a plain
    decimal number once stripped of white space (an empty text is invalid).
    The quarantine keeps the record as received plus a ``reason``.
    """
    county = raw.where(F.col("level") == level)
    valid = county.where(all_measures_ok())
    quarantine = county.where(~all_measures_ok()).withColumn(
        "reason", F.concat(F.lit("invalid measure: "), invalid_measures())
    )
    return valid, quarantine


def current_trips(valid: DataFrame) -> DataFrame:
    """One current version per county and month, measures stripped of white space.

    Records equal in publication time and record id are copies of one
    version, so the record id breaks ties on publication time exactly; the
    other columns need not travel through the exchange when a report does
    not use them. The exchange is keyed by county and month, so Spark keeps
    a per-partition top-1 before it and a large group of copies of one
    record collapses map-side instead of landing in one task. The version is
    chosen before the stripping, which keeps each generated stage small.
    """
    current = latest_per_key(
        valid.select(*LANDED_TRIP_COLUMNS), ["county_fips", "date"], tie_break=["row_id"]
    )
    return current.select(
        *[strip_space(c).alias(c) if c in TRIP_MEASURES else F.col(c) for c in LANDED_TRIP_COLUMNS]
    )


def land_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed trips and the quarantined records, from raw trip records."""
    valid, quarantine = split_valid_trips(raw)
    return current_trips(valid), quarantine


def clean_trips(landed: DataFrame, strict: bool = True) -> DataFrame:
    """Typed trips: the thirteen measures as doubles plus year and month of year.

    With ``strict`` a malformed number fails the job (landed measures are
    validated, so it does not happen on landed input); otherwise it gives NULL.
    """
    def typed(m: str) -> Column:
        return F.col(m).cast("double") if strict else F.col(m).try_cast("double")

    return landed.select(
        "date",
        "state_code",
        "county_fips",
        "county",
        year_of("date").alias("year"),
        month_of("date").alias("month"),
        *[typed(m).alias(m) for m in TRIP_MEASURES],
    )
