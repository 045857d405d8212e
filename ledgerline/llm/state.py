"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.tables import shared_dir

# Bits at most that ``marked`` sends to all tasks, 64 in a row.
MARK_BITS = 1 << 24


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later readers see the same rows in the same partitions, even if the
    executors that computed them are gone.
    """
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, which names the same row in every read, however the files are split.

    Rows of Parquet files are named by file and place in it. Others, and rows made
    of one stored row, are numbered once and stored.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    try:
        rows = docs.withColumn("__row", place)
    except AnalysisException:
        rows = None
    if rows is None or not rows.groupBy("__row").count().where("count > 1").isEmpty():
        rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    return rows


def marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``__marked``: true for all whose ``__row`` is in ``wanted`` and for some others.

    So a join with ``wanted`` need not shuffle most of the other rows. The marks come
    from one bit for each hashed ``__row``, sent to all tasks: a few MB at most, whatever the
    size of ``wanted``.
    """
    bits = min(max(16 * wanted.count(), 64), MARK_BITS)
    place = F.pmod(F.xxhash64("__row"), F.lit(bits))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    known = wanted.select(word.alias("__word"), bit.alias("bit")).distinct()
    known = known.groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("__bits"))
    found = rows.withColumn("__word", word).join(F.broadcast(known), "__word", "left")
    return found.withColumn("__marked", F.coalesce(F.bit_get("__bits", bit) == 1, F.lit(False))).select(*rows.columns, "__marked")


def widened(schema: StructType, added: dict[str, str]) -> StructType:
    """``schema`` followed by the ``added`` columns, given as name and type."""
    return StructType([*schema.fields, *StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in added.items())).fields])
