"""The credit-record cleanse as composable DataFrame transforms.

Every step is a projection or a filter, so the whole cleanse runs as one
narrow stage: no shuffle, filters pushed into the scan, and one fused
code-generated projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import decode_columns
from ..functions.text import MISSING_SENTINEL, is_missing, parse_number
from ..schema import CODED_COLUMNS, REQUIRED_COLUMNS


def kept_condition(
    columns: Iterable[str] = REQUIRED_COLUMNS, sentinel: str = MISSING_SENTINEL
) -> Column:
    """True for rows where every required column is present.

    A column is missing when it is null or exactly the sentinel text; the
    comparison is on the text, so a numeric column is compared as text too.
    """
    return reduce(lambda a, b: a & b, [~is_missing(c, sentinel) for c in columns])


def drop_missing(
    df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS, sentinel: str = MISSING_SENTINEL
) -> DataFrame:
    """Keep rows where none of ``columns`` is null or the sentinel text."""
    return df.where(kept_condition(columns, sentinel))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse text columns as numbers in place; text that is no number gives null."""
    return df.withColumns({c: parse_number(c, t) for c, t in types.items()})


def decode_account(df: DataFrame) -> DataFrame:
    """Add ``Month`` and ``Days`` decoded from ``Existing_account``."""
    return df.withColumns(decode_columns("Existing_account", "Month", "Days"))


def decode_purpose(df: DataFrame) -> DataFrame:
    """Add ``File_month`` and ``Version`` decoded from ``Purpose``."""
    return df.withColumns(decode_columns("Purpose", "File_month", "Version"))


def drop_columns(df: DataFrame, columns: Iterable[str] = CODED_COLUMNS) -> DataFrame:
    """Remove columns that the cleansed layout does not carry."""
    return df.drop(*columns)


def decode_credit(df: DataFrame, amount_type: str = "float") -> DataFrame:
    """Records in the cleansed layout: amount parsed, coded columns decoded and removed.

    Keeps every row. Other columns pass through in their input order.
    """
    return (
        df.transform(cast_columns, {"Credit_amount": amount_type})
        .transform(decode_account)
        .transform(decode_purpose)
        .transform(drop_columns)
    )


def cleanse_credit(df: DataFrame, amount_type: str = "float") -> DataFrame:
    """Cleanse raw credit records.

    Drops rows missing a required field, parses ``Credit_amount`` as a 32-bit
    float (null when its text is no number; the row stays), decodes the two
    coded columns into ``Month``/``Days`` and ``File_month``/``Version`` and
    removes them. Unknown columns pass through in their input order.
    """
    return df.transform(drop_missing).transform(decode_credit, amount_type)


def missing_fields(
    columns: Iterable[str] = REQUIRED_COLUMNS, sentinel: str = MISSING_SENTINEL
) -> Column:
    """Names of the required columns that are null or the sentinel, in order."""
    flagged = F.array(*[F.when(is_missing(c, sentinel), F.lit(c)) for c in columns])
    return F.filter(flagged, lambda x: x.isNotNull())


def quarantine_dropped(
    df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS, sentinel: str = MISSING_SENTINEL
) -> DataFrame:
    """The rows the cleanse drops, with the names of their missing fields."""
    cols = list(columns)
    return df.where(~kept_condition(cols, sentinel)).withColumn(
        "missing_fields", missing_fields(cols, sentinel)
    )
