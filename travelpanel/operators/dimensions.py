"""County dimensions: census estimates, election returns and urban-rural codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelpanel.functions.columns import county_key, urban_class, urban_detail, zero_pad

LATEST_ESTIMATE = 14
ELECTION_YEAR = 2020
FOCUS_PARTY = "DEMOCRAT"

_COUNT = "decimal(18,0)"


def clean_census(census: DataFrame, estimate: int = LATEST_ESTIMATE) -> DataFrame:
    """Key, state name, adult counts and female share of the latest estimate.

    Counts are exact whole decimals; the share is their exact quotient rounded
    half away from zero to four places. A zero total fails the job.
    """
    tot = F.col("AGE18PLUS_TOT").cast(_COUNT)
    fem = F.col("AGE18PLUS_FEM").cast(_COUNT)
    share = F.when(
        tot == 0, F.raise_error(F.lit("AGE18PLUS_TOT is 0: female share undefined"))
    ).otherwise(F.round(fem / tot, 4))
    return census.where(F.col("YEAR") == estimate).select(
        county_key("STATE", "COUNTY").alias("fips"),
        "STNAME",
        tot.alias("AGE18PLUS_TOT"),
        fem.alias("AGE18PLUS_FEM"),
        F.col("AGE18PLUS_MALE").cast(_COUNT).alias("AGE18PLUS_MALE"),
        share.cast("decimal(23,4)").alias("AGE18PLUS_PCT_FEM"),
    )


def latest_census_rows(census: DataFrame, estimate: int = LATEST_ESTIMATE) -> DataFrame:
    """Latest-estimate census rows with their five-character county key."""
    return census.where(F.col("YEAR") == estimate).withColumn(
        "county_fips", county_key("STATE", "COUNTY")
    )


def party_totals(returns: DataFrame, year: int = ELECTION_YEAR) -> DataFrame:
    """Votes summed across submission modes per county, state, party and total.

    The county total is part of the key, so a county whose modes report
    different totals keeps one slice per total.
    """
    return (
        returns.where(F.col("year") == year)
        .groupBy("county_fips", "state", "party", "totalvotes")
        .agg(F.sum("candidatevotes").alias("candidatevotes"))
    )


def _with_county_max(totals: DataFrame) -> DataFrame:
    w = Window.partitionBy("county_fips", "state")
    return totals.withColumn("_max", F.max("candidatevotes").over(w))


def election_winners(returns: DataFrame, year: int = ELECTION_YEAR) -> DataFrame:
    """Party slices whose summed votes equal their county's maximum; ties all kept."""
    ranked = _with_county_max(party_totals(returns, year))
    return ranked.where(
        F.col("county_fips").isNotNull()
        & F.col("state").isNotNull()
        & (F.col("candidatevotes") == F.col("_max"))
    ).select("county_fips", "state", "party", "candidatevotes")


def clean_elections(
    returns: DataFrame, year: int = ELECTION_YEAR, party: str = FOCUS_PARTY
) -> DataFrame:
    """Per county: the focus party's vote share and each winning party.

    The share divides the party's summed votes by the sum of its slices'
    totals. One row per winner (ties give several); a county without a
    winner (NULL key or no votes) gets one row with a NULL winner; a county
    without any slice of the focus party gets no row. One window over the
    party slices of a county does the work of the county maximum, the
    winner test and the share, so the slices are shuffled once more only.
    """
    totals = party_totals(returns, year)
    w = Window.partitionBy("county_fips", "state")
    is_focus = F.col("party") == party
    scored = totals.select(
        "*",
        F.max("candidatevotes").over(w).alias("_max"),
        F.sum(F.when(is_focus, F.col("candidatevotes"))).over(w).alias("_votes"),
        F.sum(F.when(is_focus, F.col("totalvotes"))).over(w).alias("_total"),
        F.max(is_focus).over(w).alias("_has_focus"),
    )
    has_winner = (
        F.col("county_fips").isNotNull() & F.col("state").isNotNull() & F.col("_max").isNotNull()
    )
    rows = scored.where(
        F.col("_has_focus") & ((F.col("candidatevotes") == F.col("_max")) | ~has_winner)
    ).select(
        "county_fips",
        "state",
        F.round(F.col("_votes") / F.col("_total"), 4).alias("percent_democrat"),
        F.when(has_winner, F.col("party")).alias("top_party"),
    )
    return rows.dropDuplicates(["county_fips", "state", "top_party"]).select(
        zero_pad("county_fips", 5).alias("county_fips"),
        "state",
        "percent_democrat",
        "top_party",
    )


def first_winner_per_county(elections_clean: DataFrame) -> DataFrame:
    """One winner per county key: the alphabetically first, so each county counts once."""
    return elections_clean.groupBy("county_fips").agg(F.min("top_party").alias("top_party"))


def urban_labels(codes: DataFrame) -> DataFrame:
    """Padded county key with the two urban-rural labels."""
    return codes.select(
        zero_pad("FIPS_code", 5).alias("county_fips"),
        urban_class("_2013_code").alias("ruca"),
        urban_detail("_2013_code").alias("ruca_det"),
    )
