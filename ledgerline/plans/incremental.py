"""Incremental cleanse with a bookmark of processed landed files.

Each run cleanses the rows of landed files (``Source_file``) that no earlier
successful run processed and appends them under ``<output>/run_id=<id>``.
Only then does it append its files, tagged with its run id, to the bookmark.
A run that fails before that commit leaves no bookmark rows, so its files are
processed again by the next run; the output it may have written stays in its
own ``run_id`` folder and is ignored by :func:`read_committed`, which reads
only runs present in the bookmark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleanse import cleanse_credit
from ..operators.joins import broadcast_if_small
from ..schema import CLEANSED_SCHEMA
from ..sources.files import read_or_empty

BOOKMARK_SCHEMA = T.StructType(
    [T.StructField("Source_file", T.StringType()), T.StructField("run_id", T.StringType())]
)


def read_bookmark(spark: SparkSession, bookmark: str) -> DataFrame:
    """Processed files and the run that committed each."""
    return read_or_empty(spark, bookmark, BOOKMARK_SCHEMA)


def run_incremental_cleanse(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    bookmark: str,
    before_commit: Callable[[str], None] | None = None,
) -> str | None:
    """One run: cleanse the rows of new files and commit them to the bookmark.

    Returns the run id, or None when there were no new files (nothing is
    appended then).
    """
    done = read_bookmark(spark, bookmark).select("Source_file")
    new_files = (
        records.select("Source_file").distinct().join(done, "Source_file", "left_anti")
    ).checkpoint(eager=True)
    if new_files.isEmpty():
        return None
    run_id = uuid.uuid4().hex
    rows = records.join(broadcast_if_small(new_files), "Source_file", "left_semi")
    cleanse_credit(rows).withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy(
        "run_id"
    ).parquet(output)
    if before_commit is not None:
        before_commit(run_id)
    new_files.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(bookmark)
    return run_id


def read_committed(
    spark: SparkSession, output: str, bookmark: str, schema: T.StructType = CLEANSED_SCHEMA
) -> DataFrame:
    """All cleansed rows of committed runs."""
    full = T.StructType(schema.fields + [T.StructField("run_id", T.StringType())])
    runs = read_bookmark(spark, bookmark).select("run_id").distinct()
    rows = read_or_empty(spark, output, full)
    return rows.join(runs, "run_id", "left_semi").select(*schema.fieldNames())
