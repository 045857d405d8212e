"""Column expressions that decode the coded credit columns.

A coded value is a letter followed by two characters: the letter names a
month (A is January ... L is December) and the next two characters are a day
or a version. All expressions are built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month letter dictionary: code letters A-L and the month names they stand for.
MONTH_NAMES = {
    "A": "January",
    "B": "February",
    "C": "March",
    "D": "April",
    "E": "May",
    "F": "June",
    "G": "July",
    "H": "August",
    "I": "September",
    "J": "October",
    "K": "November",
    "L": "December",
}
MONTH_ORDER = tuple(MONTH_NAMES.values())


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def char_at(column: Column | str, index: int) -> Column:
    """Character ``index`` (0-based, code points) of a string; null past the end."""
    c = _col(column)
    return F.when(F.length(c) > index, F.substring(c, index + 1, 1))


def concat_parts(*columns: Column | str) -> Column:
    """Concatenate strings; null as soon as any part is null."""
    return F.concat(*[_col(c) for c in columns])


def recode(column: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    c = _col(column)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == key, value) if expr is None else expr.when(c == key, value)
    return c if expr is None else expr.otherwise(c)


def code_month(column: Column | str, mapping: Mapping[str, str] = MONTH_NAMES) -> Column:
    """First character of a code, replaced by its month name when it is A-L.

    Empty text gives empty text and null gives null.
    """
    c = _col(column)
    return recode(F.substring(c, 1, 1), mapping)


def code_suffix(column: Column | str) -> Column:
    """Second and third characters of a code; null when it has fewer than three.

    Characters past the third are ignored.
    """
    return concat_parts(char_at(column, 1), char_at(column, 2))


def decode_columns(
    column: Column | str, month_name: str, suffix_name: str
) -> dict[str, Column]:
    """The month and suffix fields decoded from one coded column."""
    return {month_name: code_month(column), suffix_name: code_suffix(column)}
