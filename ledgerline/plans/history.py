"""Stored histories of the ledger and of the records.

A history only grows. Each run writes its new versions to a folder of its own and
then lists the run; readers take listed runs only. So a run that was stopped
leaves nothing behind that counts, and running it again adds each version once.
One writer at a time is assumed.

Layout under a history's root::

    <root>/versions/run_id=R/   versions that run R added
    <root>/current/run_id=R/    the ledger as run R left it (ledger history only)
    <root>/runs/                finished runs, numbered in order
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import CONTENT_COLUMNS, COUNTS, entry_versions, record_states, version_starts, with_version_ends
from ..operators.joins import broadcast_if_small
from ..operators.records import latest_per_key
from ..schema import RECORD_FIELDS
from ..sources.files import read_or_empty
from ..sources.tables import read_table, scratch_dir

CURRENT_SCHEMA = "loadid bigint, version bigint, raw_count bigint, stage_count bigint, final_count bigint"
ENTRY_VERSION_SCHEMA = (
    "Change_id bigint, loadid bigint, version bigint, Action string, Changed_at timestamp_ntz, Changed_by string, "
    "raw_count bigint, stage_count bigint, final_count bigint"
)
RECORD_VERSION_SCHEMA = T.StructType(
    [*(T.StructField(name, kind) for name, kind in RECORD_FIELDS), T.StructField("valid_from", T.LongType())]
)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/runs", "run_id string, number bigint")


def _finish_run(spark: SparkSession, root: str, run_id: str) -> None:
    number = (_runs(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(run_id, number)], "run_id string, number bigint").write.mode("append").parquet(f"{root}/runs")


def _versions(spark: SparkSession, root: str, schema: str | T.StructType) -> DataFrame:
    """The versions of all finished runs."""
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = read_or_empty(spark, f"{root}/versions", T.StructType([*fields, T.StructField("run_id", T.StringType())]))
    return stored.join(broadcast_if_small(_runs(spark, root)), "run_id", "left_semi").select(*fields.names)


def read_ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every load's ledger entry, one per change."""
    return _versions(spark, root, ENTRY_VERSION_SCHEMA)


def read_current_entries(spark: SparkSession, root: str) -> DataFrame:
    """Each load's counts after its last change."""
    last = _runs(spark, root).orderBy(F.desc("number")).first()
    if last is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(f"{root}/current/run_id={last['run_id']}")


def log_ledger_changes(spark: SparkSession, changes: DataFrame, root: str) -> None:
    """Add a version for each of the ``changes`` that the history doesn't have yet."""
    current = read_current_entries(spark, root)
    new = changes.join(read_ledger_history(spark, root).select("Change_id"), "Change_id", "left_anti")
    run_id = uuid.uuid4().hex
    added = f"{root}/versions/run_id={run_id}"
    entry_versions(new, current).write.parquet(added)
    latest = spark.read.schema(ENTRY_VERSION_SCHEMA).parquet(added).select("loadid", "version", *COUNTS)
    latest_per_key(latest.unionByName(current), "loadid", [F.col("version")]).write.parquet(
        f"{root}/current/run_id={run_id}"
    )
    _finish_run(spark, root, run_id)


def read_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every record, with the loads from and up to which it was valid."""
    return with_version_ends(_versions(spark, root, RECORD_VERSION_SCHEMA))


def add_record_versions(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Add the versions that start in the loads of ``records``, later loads than those added before.

    A version's end is where the next one starts, so a correction adds one row
    and rewrites none. Loads that were added before change nothing.
    """
    stored = _versions(spark, root, RECORD_VERSION_SCHEMA).withColumnRenamed("valid_from", "Load_id")
    states = record_states(records).join(stored.select("Record_id", "Load_id"), ["Record_id", "Load_id"], "left_anti")
    touched = stored.join(records.select("Record_id").distinct(), "Record_id", "left_semi")
    both = states.withColumn("_new", F.lit(True)).unionByName(touched.withColumn("_new", F.lit(False)))
    run_id = uuid.uuid4().hex
    version_starts(both).where("_new").select(
        "Record_id", *CONTENT_COLUMNS, F.col("Load_id").alias("valid_from")
    ).write.parquet(f"{root}/versions/run_id={run_id}")
    _finish_run(spark, root, run_id)


def ledger_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log all ledger changes of a tables folder; returns every entry version."""
    root = scratch_dir(spark, "ledger_history")
    log_ledger_changes(spark, read_table(spark, tables_dir, "ledger_changes"), root)
    return read_ledger_history(spark, root)


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the history of all landed records; returns every record version."""
    root = scratch_dir(spark, "record_history")
    add_record_versions(spark, read_table(spark, tables_dir, "applications"), root)
    return read_record_history(spark, root)
