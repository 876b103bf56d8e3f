"""Weather files: discovery on the index page, line parsing, tidying and widening.

A weather file is a wide yearly table: an 11-character code (county key,
element, year) and twelve monthly values separated by white space. Files are
landed as one row per line with the file's name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelpanel.functions.columns import (
    PLAIN_DECIMAL,
    is_sentinel,
    packed_code_key,
    packed_code_year,
    strip_space,
)

# Pattern naming the measure of a county weather file, and the marker of normals files.
MEASURE_FILE_PATTERN = "climdiv-(.*)cy-"
NORMALS_MARKER = "norm"
FIRST_KEPT_YEAR = 2019
MONTHS = [f"{m:02d}" for m in range(1, 13)]

# href of an anchor element; tag and attribute names case-insensitive.
# A value in quotes may hold white space; a bare one ends at it.
ANCHOR_HREF = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*'|[^"'\s>]+)"""
HTML_COMMENT = r"(?s)<!--.*?-->"


def link_text(value: Column) -> Column:
    """An attribute value without its quotes and with the basic entities decoded."""
    out = F.regexp_replace(value, r"^[\"']|[\"']$", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def measure_files(
    index: DataFrame,
    include: str = MEASURE_FILE_PATTERN,
    exclude: str = NORMALS_MARKER,
) -> DataFrame:
    """Links of each index page that name a county measure file, in page order.

    Comments are removed before links are read, anchors without ``href`` are
    skipped. The link list of a page is filtered as an array, so positions
    are ranks among kept links of that page without any window or shuffle.
    """
    links = F.regexp_extract_all(
        F.regexp_replace("html", HTML_COMMENT, ""), F.lit(ANCHOR_HREF), 1
    )
    links = F.transform(F.filter(links, lambda h: ~h.isin("''", '""')), link_text)
    kept = F.filter(links, lambda h: h.rlike(include) & ~h.contains(exclude))
    return index.select("url", F.posexplode(kept).alias("pos", "file_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"),
        "file_name",
        F.concat("url", "file_name").alias("file_url"),
        F.regexp_extract("file_name", include, 1).alias("measure"),
    )


def split_fields(line: str | Column = "line") -> Column:
    """Fields of a line split on runs of white space; a blank line has none."""
    stripped = strip_space(line)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s+")
    )


def line_problem(fields: Column) -> Column:
    """Why a line cannot be read as a code and twelve values, or NULL if it can."""
    bad_value = F.lit(False)
    for i in range(2, 14):
        bad_value = bad_value | ~F.try_element_at(fields, F.lit(i)).rlike(PLAIN_DECIMAL)
    return (
        F.when(F.size(fields) == 0, "blank")
        .when(F.size(fields) != 13, "field_count")
        .when(~F.try_element_at(fields, F.lit(1)).rlike(r"^[0-9]{11}$"), "bad_code")
        .when(bad_value, "bad_value")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields, field count, problem, and for 13-field lines
    the county key, year and twelve values."""
    fields = split_fields("line")
    parsed = lines.withColumn("_fields", fields)
    f = F.col("_fields")
    return parsed.select(
        "*",
        F.size(f).cast("int").alias("n_fields"),
        line_problem(f).alias("problem"),
        packed_code_key(F.try_element_at(f, F.lit(1))).alias("fips"),
        packed_code_year(F.try_element_at(f, F.lit(1))).alias("year"),
        F.array(*[F.try_element_at(f, F.lit(i)).try_cast("double") for i in range(2, 14)]).alias("values"),
    ).drop("_fields")


def code_year(line: str | Column = "line") -> Column:
    """Year in the first field of a line, read without splitting the whole line.

    Equals the parsed year of any line that has a code; used to drop years a
    job does not keep before the full parse.
    """
    line = F.col(line) if isinstance(line, str) else line
    first = F.regexp_extract(line, r"^\s*(\S+)", 1)
    return F.right(first, F.lit(4)).try_cast("int")


# A line of exactly 13 white-space separated fields.
THIRTEEN_FIELDS = r"^\s*\S+(\s+\S+){12}\s*$"


def readable_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed lines with exactly 13 fields, and the rejected non-blank ones.

    Lines are matched against one 13-field pattern first; only the lines
    that fail it are split to report their field count.
    """
    kept = parse_lines(lines).where(F.col("n_fields") == 13)
    odd = lines.where(~F.col("line").rlike(THIRTEEN_FIELDS) & (strip_space("line") != ""))
    rejected = odd.select("file_name", "line", F.size(split_fields("line")).cast("int").alias("fields"))
    return kept, rejected


def monthly_rows(parsed: DataFrame, value_name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Twelve rows per parsed line: ``date`` (``yyyy-MM-01``), ``fips`` and the value."""
    months = F.posexplode("values").alias("_m", value_name)
    return parsed.select("fips", "year", *keep, months).select(
        F.concat(
            F.col("year").cast("string"), F.lit("-"), F.lpad((F.col("_m") + 1).cast("string"), 2, "0"), F.lit("-01")
        ).alias("date"),
        "fips",
        "year",
        *keep,
        value_name,
    )


def tidy_measure(
    lines: DataFrame, measure: str, first_year: int = FIRST_KEPT_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Long rows ``(date, fips, <measure>)`` of one file's lines, and its rejected lines.

    Identical lines count once, blank lines are skipped, lines without 13
    fields are rejected. Years before ``first_year`` and sentinel values are
    dropped; a missing (non-numeric) value stays as NULL.
    """
    distinct = lines.dropDuplicates(["file_name", "line"])
    _, rejected = readable_lines(distinct)
    kept, _ = readable_lines(distinct.where(code_year() >= first_year))
    recent = kept.where(F.col("year") >= first_year)
    rows = monthly_rows(recent, measure).where(~is_sentinel(measure))
    return rows.select("date", "fips", measure), rejected


def label_lines(lines: DataFrame, file_measures: dict[str, str], first_year: int = FIRST_KEPT_YEAR) -> tuple[DataFrame, DataFrame]:
    """Readable lines from ``first_year`` on, labelled with their file's measure,
    as ``(measure, fips, year, values)``; and the rejected lines."""
    _, rejected = readable_lines(lines)
    kept, _ = readable_lines(lines.where(code_year() >= first_year))
    measure_of = None
    for name, m in file_measures.items():
        measure_of = (F.when if measure_of is None else measure_of.when)(
            F.col("file_name") == name, m
        )
    labelled = kept.where(F.col("year") >= first_year).select(
        measure_of.alias("measure"), "fips", "year", "values"
    )
    return labelled, rejected


def widen_labelled(labelled: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One wide row per county-month of the anchor measure (the first one).

    Lines are grouped by county and year before they are unpivoted, so the
    exchange moves one row per line rather than one per month. A county-month
    exists when the anchor has a non-sentinel value there; every other measure
    holds its value or NULL (no line, or a sentinel). Repeated identical lines
    collapse in the grouping.
    """
    anchor = measures[0]
    per_line = labelled.groupBy("fips", "year").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("values"))).alias(m) for m in measures]
    )
    months = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(mm).alias("month"),
                    *[F.col(m)[i].alias(m) for m in measures],
                    F.col(anchor).isNotNull().alias("_anchored"),
                )
                for i, mm in enumerate(MONTHS)
            ]
        )
    )
    long = per_line.select("fips", "year", months)
    return long.where(F.col("_anchored") & ~is_sentinel(anchor)).select(
        F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month"), F.lit("-01")).alias("date"),
        "fips",
        *[
            (F.col(m) if m == anchor else F.when(~is_sentinel(m), F.col(m))).alias(m)
            for m in measures
        ],
    )


def widen_measures(
    lines: DataFrame,
    file_measures: dict[str, str],
    measures: Sequence[str],
    first_year: int = FIRST_KEPT_YEAR,
) -> tuple[DataFrame, DataFrame]:
    """The wide county-month table of the given measure files, and rejected lines."""
    labelled, rejected = label_lines(lines, file_measures, first_year)
    return widen_labelled(labelled, measures), rejected
