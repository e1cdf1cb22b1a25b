"""Parse raw string cells into numbers, dates and promo flags.

Spark's casts are too permissive for raw input: they accept ``64d`` as a number and
``2024-05-06 junk`` as a date. Each parser therefore validates against a regex first. Unparseable
values return null and never raise, regardless of ANSI mode.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Case-insensitive tokens that represent a missing value in source data.
NULL_TOKENS = ("nan", "na", "n/a", "null", "none")


def _build_padded_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


# Possessive quantifiers keep matching linear on very long malformed values.
_NUMBER = _build_padded_pattern(
    r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
_PLAIN_NUMBER = r"\A[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_INTEGER = _build_padded_pattern(r"[+-]?[0-9]++")
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_BLANK = _build_padded_pattern("")
_MISSING = _build_padded_pattern(f"(?i:{'|'.join(NULL_TOKENS)})?")
_YES = _build_padded_pattern("(?i:yes)")

_EXACT_DOUBLE_LIMIT = 2.0**53


def trim_whitespace(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def is_blank(cell: Column) -> Column:
    """Check whether the cell is empty or contains only whitespace."""
    return cell.rlike(_BLANK)


def is_missing(cell: Column) -> Column:
    """Check whether the cell is null, blank or a null token. Never returns null."""
    return cell.isNull() | cell.rlike(_MISSING)


def is_yes(cell: Column) -> Column:
    """Check whether the promo flag is the case-insensitive string "yes". Never returns null."""
    return cell.isNotNull() & ~cell.isin("0", "1") & cell.rlike(_YES)


def as_number(cell: Column) -> Column:
    """Parse a decimal string as a finite double. Plain numbers, the common case, skip trimming."""
    value = trim_whitespace(cell).try_cast("double")
    # Adding zero normalises "-0" to 0, so equal numbers have the same hash.
    return F.when(cell.rlike(_PLAIN_NUMBER), cell.try_cast("double")).when(
        cell.rlike(_NUMBER) & (F.abs(value) < math.inf), value + 0.0
    )


def as_long(cell: Column, number: Column) -> Column:
    """Cast the cell's parsed ``number`` to a long, or null if it is fractional or out of range.

    Doubles lose precision beyond 2**53, so such values are reparsed from the original string.
    """
    decimal_value = trim_whitespace(cell).try_cast("decimal(38, 18)")
    return F.when(
        F.abs(number) < _EXACT_DOUBLE_LIMIT,
        F.when(is_whole(number), number.try_cast("long")),
    ).when(
        number.isNotNull() & (decimal_value % 1 == 0), decimal_value.try_cast("long")
    )


def is_whole(number: Column) -> Column:
    """Check whether a number has no fractional part."""
    return number == F.rint(number)


def as_day(cell: Column) -> Column:
    """Parse a valid year-month-day date with no leading or trailing characters."""
    return F.when(cell.rlike(_DATE), cell.try_cast("date"))


def as_promo_flag(cell: Column) -> Column:
    """Parse ``0``, ``1`` or ``yes`` as a 0/1 promo flag."""
    return (
        F.when(cell == "0", 0)
        .when((cell == "1") | cell.rlike(_build_padded_pattern("1|(?i:yes)")), 1)
        .when(cell.rlike(_build_padded_pattern("0")), 0)
    )


def as_promo_code(cell: Column) -> Column:
    """Parse a promo value for lenient cleaning: accept any 32-bit integer and map ``yes`` to 1."""
    return F.when(cell.rlike(_INTEGER), trim_whitespace(cell).try_cast("int")).when(
        cell.rlike(_YES), 1
    )
