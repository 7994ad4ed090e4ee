"""Lenient parsing of source text into typed values, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundwise.schemas import MONEY, NULL_SENTINELS

# ISO 8601 calendar date with an optional time and an optional UTC offset (at most 18 h).
ISO_8601 = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(Z|[+-](?:0\d|1[0-8])(?::?[0-5]\d)?)?)?$"

# Plain decimal text, optionally signed, with an optional exponent.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INFINITE_TEXT = r"^\s*[+-]?(?i)(inf|infinity)\s*$"



def null_sentinel(c: Column) -> Column:
    """Null for the exact sentinel strings ('NaT', 'nan', 'None', ''), else the value."""
    return F.when(c.isin(*NULL_SENTINELS), F.lit(None).cast("string")).otherwise(c)


def truncate_text(c: Column, width: int) -> Column:
    """First `width` characters (code points)."""
    return F.substring(c, 1, width)


def iso_timestamp(c: Column) -> Column:
    """ISO 8601 text to UTC wall time (timestamp_ntz); anything else is null.

    A value without an offset is taken as UTC; an offset is converted to UTC.
    Impossible dates such as 2021-02-30 become null. One regular expression checks
    the form; the offset is found by its position (a valid time part never has a
    sign there), the text is completed to an instant and cast, and the instant is
    turned into UTC wall time whatever the session time zone.
    """
    sign = F.array(F.lit("+"), F.lit("-"))
    has_zone = (
        c.endswith("Z")
        | F.array_contains(sign, F.substring(c, -6, 1))
        | F.array_contains(sign, F.substring(c, -5, 1))
        | F.array_contains(sign, F.substring(c, -3, 1))
    )
    # A time without seconds gets them: the cast needs all three parts.
    c, given = F.regexp_replace(c, r"(T\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00"), c
    instant_text = (
        F.when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z")))
        .when(has_zone, c)
        .otherwise(F.concat(c, F.lit("Z")))
    )
    instant = instant_text.try_cast("timestamp")
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))
    return F.when(given.rlike(ISO_8601), utc)


def parse_amount(c: Column) -> Column:
    """Numeric text to decimal(18,2), rounding half away from zero; null when not numeric."""
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast(MONEY))


def amount_out_of_range(c: Column) -> Column:
    """True when the text is a number that decimal(18,2) cannot hold (magnitude 10^16
    or more, also after rounding to cents), or an infinity."""
    numeric_overflow = c.rlike(NUMERIC_TEXT) & F.trim(c).try_cast(MONEY).isNull()
    return F.coalesce(numeric_overflow | c.rlike(INFINITE_TEXT), F.lit(False))
