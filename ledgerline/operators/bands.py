"""Bands of a number whose rate of marked rows only rises.

The best such rates, in least squares, come from pooling neighbours that fall or
tie until none does. Pooling may begin anywhere, so every range of values is pooled
on its own first, and only what is left meets in one sorted pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOL_SCHEMA = "band long, low float, high float, rows long, marked long"


def pool_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pools of ascending ``low``, ``high``, ``rows``, ``marked``, numbered, with strictly rising rates.

    Held are only the pools found so far.
    """
    pools: list[list] = []
    for batch in batches:
        for low, high, rows, marked in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
            while pools and pools[-1][3] * rows >= marked * pools[-1][2]:
                low, _, more, more_marked = pools.pop()
                rows, marked = rows + more, marked + more_marked
            pools.append([low, high, rows, marked])
    for at in range(0, len(pools), 10_000):
        part = pools[at : at + 10_000]
        columns = [pa.array(range(at + 1, at + 1 + len(part)), pa.int64())]
        columns += [pa.array(x, kind) for x, kind in zip(zip(*part, strict=True), (pa.float32(), pa.float32(), pa.int64(), pa.int64()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["band", "low", "high", "rows", "marked"])


def rising_bands(rows: DataFrame, value: str, marked: str) -> DataFrame:
    """Bands of the float column ``value`` with strictly rising shares of rows whose boolean ``marked`` is true.

    Returns ``band`` (from 1, lowest values first), ``low``, ``high``, ``rows`` and
    ``marked``. The shares are the non-decreasing ones nearest to the marks in least
    squares. Every row is in one band, and equal values share theirs; rows without a
    value or a mark are left out.
    """
    counts = (
        rows.where(F.col(value).isNotNull() & F.col(marked).isNotNull())
        .groupBy(F.col(value).alias("low"))
        .agg(F.count("*").alias("rows"), F.count_if(marked).alias("marked"))
        .select(F.lit(0).cast("long").alias("band"), "low", F.col("low").alias("high"), "rows", "marked")
    )
    ranges = counts.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(pool_neighbours, POOL_SCHEMA)
    return ranges.repartition(1).sortWithinPartitions("low").mapInArrow(pool_neighbours, POOL_SCHEMA)
