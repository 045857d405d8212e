"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is one cheap aggregate job. Beyond the bound the side is
    returned unmarked and Spark falls back to a shuffled join.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a lookup table, broadcasting it only behind a size check."""
    return big.join(broadcast_if_small(small, max_rows), on, how)
