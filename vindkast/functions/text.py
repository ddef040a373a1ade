"""Column expressions for taking apart raw text records."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Timestamp layouts the feeds use, as Spark datetime patterns with the regex that
# recognises each one. The regex fixes the layout strictly; the value then comes from a
# cast to TIMESTAMP_NTZ, which rejects impossible dates and never involves a time zone.
_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd'T'HH:mm:ss": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd_HH:mm:ss": r"^\d{4}-\d{2}-\d{2}_\d{2}:\d{2}:\d{2}$",
}


def parse_timestamp(c: Column, layout: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in exactly ``layout`` as TIMESTAMP_NTZ; anything else, or an impossible
    date such as 30 February, gives NULL."""
    return F.when(c.rlike(_LAYOUTS[layout]), F.translate(c, "T_", "  ").try_cast("timestamp_ntz"))


def parse_timestamp_any(c: Column, layouts: list[str]) -> Column:
    """First layout that parses wins; NULL when none does."""
    return F.coalesce(*[parse_timestamp(c, fmt) for fmt in layouts])


def finite_double(c: Column) -> Column:
    """Text as a double, NULL when it is empty, not a number, NaN or infinite."""
    d = F.trim(c).try_cast("double")
    # NaN compares above every number and infinities exceed the largest double.
    return F.when(F.abs(d) <= F.lit(sys.float_info.max), d)


def strip_leading(c: Column, chars: str) -> Column:
    """Remove any leading run of the characters in ``chars``."""
    return F.ltrim(c, F.lit(chars))


def split_signed(c: Column) -> Column:
    """Split a payload such as ``+4.12+213.0-1.30`` before every sign, keeping the signs."""
    return F.split(c, "(?=[+-])")


def leading_digits(c: Column) -> Column:
    """The leading run of digits, or NULL when the text does not start with one."""
    d = F.regexp_extract(c, r"^\s*(\d+)", 1)
    return F.when(d != "", d)


def parse_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """``keep`` columns plus one column per parse expression, each evaluated once per row.

    The parsed fields come out of a generator, so later filters on them (which kind a line
    is, whether it was rejected) stay above it: Catalyst cannot push them down into the
    scan, where they would repeat the whole parse and run before the lines are spread.
    """
    record = F.struct(*[e.alias(n) for n, e in parsed.items()])
    return df.select(*keep, F.inline(F.array(record)))
