"""Column expressions shared by the jobs: keys, dates, shares, labels, text checks.

All are built-in Spark expressions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the weather files use for a missing monthly reading: precipitation,
# temperature and degree days respectively. Compared exactly, as doubles.
WEATHER_SENTINELS = (-9.99, -99.9, -9999.0)

# Labels of the 2013 urban-rural classification codes 1 to 6, most urban first.
URBAN_DETAIL_LABELS = {
    1: "Large central metro",
    2: "Large fringe metro",
    3: "Medium metro",
    4: "Small metro",
    5: "Micropolitan",
    6: "Noncore",
}

# A plain decimal number: optional sign, digits with an optional point, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The same, allowing white space around it.
PADDED_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"

# White space removed from both ends of a text: blank, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, not only blanks."""
    return F.btrim(as_col(c), F.lit(WHITE_SPACE))


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text, once stripped, is a plain decimal number; NULL stays NULL.

    One pattern that tolerates surrounding white space, so validating a
    record costs a single regular-expression match per value.
    """
    return as_col(c).rlike(PADDED_DECIMAL)


def zero_pad(n: str | Column, width: int) -> Column:
    """Format an integer with at least ``width`` digits; never cuts, NULL stays NULL."""
    n = as_col(n)
    return F.when(n.isNotNull(), F.format_string(f"%0{width}d", n))


def county_key(state: str | Column, county: str | Column) -> Column:
    """Five-character county code from state and county numbers; NULL if either is."""
    return F.concat(zero_pad(state, 2), zero_pad(county, 3))


def date_key(d: str | Column) -> Column:
    """The ``yyyy-MM-dd`` part of a date or timestamp text."""
    return F.substring(as_col(d).cast("string"), 1, 10)


def year_of(d: str | Column) -> Column:
    """The year of a date text, as a double."""
    return F.substring(as_col(d), 1, 4).cast("double")


def month_of(d: str | Column) -> Column:
    """The two-character month of year of a date text, such as ``03``."""
    return F.substring(as_col(d), 6, 2)


def as_date(d: str | Column) -> Column:
    """The calendar date of a ``yyyy-MM-dd...`` text (its first 10 characters)."""
    return F.to_date(date_key(d))


def packed_code_year(code: str | Column) -> Column:
    """Year held in the last four characters of a packed weather code; NULL if they are no number."""
    return F.right(F.trim(as_col(code)), F.lit(4)).try_cast("int")


def packed_code_key(code: str | Column) -> Column:
    """County key of a packed weather code: drop the element and year, refill to 5."""
    c = F.trim(as_col(code))
    prefix = F.left(c, F.length(c) - 6)
    return F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(prefix)


def share_of_total(
    a: str | Column, b: str | Column, places: int = 4, strict: bool = True
) -> Column:
    """``a / (a + b)`` rounded half away from zero.

    A zero total fails the job under ANSI evaluation; with ``strict=False``
    it gives NULL instead.
    """
    a, b = as_col(a), as_col(b)
    share = a / (a + b) if strict else F.try_divide(a, a + b)
    return F.round(share, places)


def safe_ratio(x: str | Column, base: str | Column) -> Column:
    """``x / base`` when base is present and non-zero, else NULL."""
    x, base = as_col(x), as_col(base)
    return F.when(base.isNotNull() & (base != 0), x / base)


def ratio_of_sums(num: Column, den: Column) -> Column:
    """Aggregate ``sum(num) / sum(den)``, NULL when the denominator sums to 0."""
    return safe_ratio(F.sum(num), F.sum(den))


def urban_class(code: str | Column) -> Column:
    """``Metro`` for codes up to 4, ``Not Metro`` above, NULL for NULL."""
    code = as_col(code)
    return F.when(code <= 4, "Metro").when(code > 4, "Not Metro")


def urban_detail(code: str | Column) -> Column:
    """Detailed urban-rural label for codes 1 to 6; NULL otherwise."""
    code = as_col(code)
    out = None
    for k, label in URBAN_DETAIL_LABELS.items():
        out = (F.when if out is None else out.when)(code == k, label)
    return out


def is_sentinel(v: str | Column) -> Column:
    """True for a missing-value sentinel, False otherwise, including for NULL."""
    v = as_col(v)
    return F.coalesce(v.isin(*WEATHER_SENTINELS), F.lit(False))


def band(v: str | Column, width: float) -> Column:
    """Lower edge of the band of width ``width`` holding ``v``, as an integer."""
    return (F.floor(as_col(v) / width) * width).cast("int")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month-start date to another."""
    later, earlier = as_date(later), as_date(earlier)
    return (
        (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    ).cast("int")
