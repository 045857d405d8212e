"""A reproducible shuffle of all rows into shards of equal row counts.

A Feistel network permutes the global row numbers; numbers that leave the range
walk on along their cycle until they are back in it. The permuted number alone
gives the shard and the slot, so where any row went, and which row fills any
slot, can be computed without looking at the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import stored
from ledgerline.llm.words import mix

ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random order of the numbers 0 to ``size`` - 1, fixed by ``seed``."""

    size: int
    seed: int = 0

    def _half(self) -> int:
        return max((max(self.size - 1, 1).bit_length() + 1) // 2, 1)

    def _network(self, x: np.ndarray, keys: range) -> np.ndarray:
        half = np.uint64(self._half())
        mask = np.uint64((1 << self._half()) - 1)
        left, right = x >> half, x & mask
        for key in keys:
            code = np.uint64((self.seed * ROUNDS + key) % (1 << 64))
            left, right = right, left ^ (mix(right ^ mix(np.full(1, code))) & mask)
        return (right << half) | left

    def _walk(self, x: np.ndarray, keys: range) -> np.ndarray:
        x = self._network(np.asarray(x, dtype=np.uint64), keys)
        while len(outside := np.flatnonzero(x >= self.size)):
            x[outside] = self._network(x[outside], keys)
        return x.astype(np.int64)

    def place(self, row: np.ndarray) -> np.ndarray:
        """Where each row number goes."""
        return self._walk(row, range(ROUNDS))

    def row(self, place: np.ndarray) -> np.ndarray:
        """The row number that went to each place."""
        return self._walk(place, range(ROUNDS)[::-1])


def numbered(rows: DataFrame, order: list[str], column: str = "row_number") -> DataFrame:
    """``rows`` numbered from 0 without gaps in the given order, which may have ties.

    Sorted ranges are spread over the cluster and numbered side by side; the
    driver sees one count per range. Rows equal in ``order`` are spread over
    ranges too, in the order of the input's partitions.
    """
    tie = "__arrival"
    ranges = stored(
        rows.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*order, tie)
        .sortWithinPartitions(*order, tie)
        .drop(tie)
    ).withColumn("__at", F.monotonically_increasing_id())
    part = F.shiftright("__at", 33)
    counts = sorted(ranges.groupBy(part.alias("part")).count().collect())
    ends = np.cumsum([0, *(row["count"] for row in counts)])
    starts = rows.sparkSession.createDataFrame(
        [(row["part"], int(start)) for row, start in zip(counts, ends, strict=False)], "__part long, __start long"
    )
    within = F.col("__at").bitwiseAND((1 << 33) - 1)
    return (
        ranges.join(F.broadcast(starts), part == F.col("__part"))
        .withColumn(column, F.col("__start") + within)
        .drop("__at", "__part", "__start")
    )


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Row counts of any two shards differ by one at most, whatever the rows hold:
    nulls, repeated rows and ties are numbered like any others. An empty table
    gives an empty one. The same rows, order and seed give the same result
    whatever files the rows come in; rows equal in ``order`` may swap places.
    Columns named ``shard`` and ``slot`` are replaced.
    """
    placed = numbered(rows.drop("shard", "slot"), order, "__row")
    size = placed.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(Permutation(size, seed).place(row.to_numpy()))

    return (
        placed.withColumn("__place", place("__row"))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
        .drop("__row", "__place")
    )
