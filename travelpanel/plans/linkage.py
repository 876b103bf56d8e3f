"""Counties linked by name, for feeds that carry no county codes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from travelpanel.functions.columns import zero_pad
from travelpanel.operators.vaccination import UNPLACED
from travelpanel.sources.raw import read_raw

NAME_EDITS = 2


def plain_name(name: str) -> str:
    """A county's name in upper case, without accents, outer and repeated white space and a last ``County`` or ``Parish``."""
    letters = unicodedata.normalize("NFD", name.upper())
    words = "".join(c for c in letters if not unicodedata.category(c).startswith("M")).split()
    if len(words) > 1 and words[-1] in ("COUNTY", "PARISH"):
        words.pop()
    return " ".join(words)


@F.pandas_udf(StringType())
def _plain_names(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in names:
        yield part.map(plain_name, na_action="ignore")


def _piece(name: Column, length: Column, number: Column, edits: int, shift: Column) -> Column:
    """Length, number and text of one of the ``edits + 1`` parts of names of ``length``, read ``shift`` characters off."""
    start, end = (F.floor(length * k / (edits + 1)) for k in (number, number + 1))
    return F.struct(length.alias("length"), number.alias("number"), F.substr(name, (start + shift + 1).cast("int"), (end - start).cast("int")).alias("text"))


def similar_names(left: DataFrame, right: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """Pairs of names in the same group that at most ``edits`` characters turn into each other.

    Both tables have the columns ``group`` and ``name``. Cut a name into one part more than edits allowed, and a
    similar name holds one of the parts unchanged, not more than ``edits`` places off. So names are joined on
    parts, and the distance is computed for those that share one, not for all pairs of a group. Returns the distinct
    ``group``, ``name``, ``other`` and ``distance``.
    """
    numbers, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    size = F.char_length("name")
    own = F.transform(numbers, lambda k: _piece(F.col("name"), size, k, edits, F.lit(0)))
    lengths = F.filter(F.transform(shifts, lambda d: size + d), lambda n: n >= 0)

    def read(length: Column) -> Column:
        def starts_inside(number: Column, shift: Column) -> Column:
            return F.floor(length * number / (edits + 1)) + shift >= 0

        return F.flatten(F.transform(numbers, lambda k: F.transform(F.filter(shifts, lambda d: starts_inside(k, d)), lambda d: _piece(F.col("name"), length, k, edits, d))))

    probes = left.where("name is not null").distinct().select("group", "name", F.explode(F.array_distinct(F.flatten(F.transform(lengths, read)))).alias("part"))
    parts = right.where("name is not null").distinct().select("group", F.col("name").alias("other"), F.explode(own).alias("part"))
    pairs = probes.join(parts, ["group", "part"]).select("group", "name", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("name", "other", edits)).where(F.col("distance") >= 0)


def county_name_linkage(spark: SparkSession, raw_dir: str, edits: int = NAME_EDITS) -> DataFrame:
    """Each vaccination county with the county of the 2020 returns whose name is nearest within its state.

    There is no link if the nearest name is more than ``edits`` characters away, or if several counties
    are equally near. Codes only tell afterwards whether a link is ``correct``.
    """
    counties = read_raw(spark, raw_dir, "vaccination_records").where(F.col("fips") != UNPLACED).select("fips", "recip_county", "recip_state").distinct()
    counties = counties.withColumn("name", _plain_names("recip_county"))
    returns = read_raw(spark, raw_dir, "election_returns").where("year = 2020 and county_fips is not null")
    returns = returns.select("county_fips", "county_name", "state_po").distinct().withColumn("other", _plain_names("county_name"))
    near = similar_names(
        counties.select(F.col("recip_state").alias("group"), "name"), returns.select(F.col("state_po").alias("group"), F.col("other").alias("name")), edits
    )
    by_distance = (
        near.join(returns.withColumnRenamed("state_po", "group"), ["group", "other"])
        .groupBy("group", "name", "distance")
        .agg(F.min("county_fips").alias("first"), F.max("county_fips").alias("last"))
    )
    nearest = by_distance.groupBy("group", "name").agg(F.min(F.struct("distance", "first", "last")).alias("best")).where("best.first = best.last")
    links = nearest.select(F.col("group").alias("recip_state"), "name", zero_pad("best.first", 5).alias("linked_fips"), F.col("best.distance").cast("int").alias("distance"))
    return counties.join(links, ["recip_state", "name"], "left").select(
        "fips", "recip_county", "recip_state", "linked_fips", "distance", (F.col("linked_fips") == F.col("fips")).alias("correct")
    )
