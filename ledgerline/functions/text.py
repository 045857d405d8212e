"""Text parsing expressions: trimming, amounts, whole numbers and sentinels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written plainly, with decimals, or in exponent form, optional sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional minus followed by digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# The text that marks a missing value in landed records.
MISSING_SENTINEL = "NULL"
# Texts that look like a missing-value marker in some other spelling.
NULL_LIKE_PATTERN = r"(?i)^\s*(null|none)\s*$"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_ws(column: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(column), r"^\s+|\s+$", "")


def is_number_text(column: Column | str) -> Column:
    """True when the trimmed text is a plain, decimal or exponent number."""
    return strip_ws(column).rlike(NUMBER_PATTERN)


def parse_number(column: Column | str, dtype: str = "float") -> Column:
    """The number a text denotes, cast to ``dtype``; null for any other text.

    Thousands separators, units and empty text give null rather than an error.
    """
    t = strip_ws(column)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_whole_number(column: Column | str, dtype: str = "int") -> Column:
    """Trimmed text read as a whole number; null when it is not one."""
    t = strip_ws(column)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def is_sentinel(column: Column | str, sentinel: str = MISSING_SENTINEL) -> Column:
    """True when the value is exactly the sentinel text (case and spaces matter)."""
    return _col(column).cast("string") == F.lit(sentinel)


def is_missing(column: Column | str, sentinel: str = MISSING_SENTINEL) -> Column:
    """True when the value is null or exactly the sentinel text."""
    c = _col(column)
    return c.isNull() | is_sentinel(c, sentinel)


def is_padded(column: Column | str) -> Column:
    """Non-empty text with white space at either end."""
    return _col(column).rlike(r"^\s|\s$")
