"""Versions over time: of ledger entries as they change, and of records as corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import RECORD_COLUMNS
from .records import latest_per_key

COUNTS = ("raw_count", "stage_count", "final_count")
# What a correction can change: all that the sender states of a record.
CONTENT_COLUMNS = RECORD_COLUMNS[1:]
# Changes are put into ranges of so many ids, so that a load with very many is split over tasks.
CHANGE_RANGE = 1 << 20


def entry_versions(changes: DataFrame, current: DataFrame, ids_per_range: int = CHANGE_RANGE) -> DataFrame:
    """One row per change: the load's counts after it, and its ``version`` number.

    A load's changes apply in ``Change_id`` order, on top of its row in
    ``current`` (``loadid``, ``version`` and counts) or, without one, on counts
    of 0. ``reset`` sets all counts to 0, ``opened`` the final count unless it
    states one; a null count is kept as it was. A change sent repeatedly counts
    once.

    Counts are carried forward within ranges of ids, then from range to range.
    """
    stated = {name: F.when(F.col("Action") == "reset", 0).otherwise(F.col(name)) for name in COUNTS}
    reopened = F.when(F.col("Action") == "opened", 0)
    stated["final_count"] = F.coalesce(stated["final_count"], reopened)
    rows = (
        changes.dropDuplicates(["Change_id"])
        .withColumns(stated)
        .withColumn("_range", F.floor(F.col("Change_id") / ids_per_range))
    )
    within = Window.partitionBy("loadid", "_range").orderBy("Change_id")
    numbered = rows.withColumn("_place", F.row_number().over(within)).withColumns(
        {name: F.last(name, ignorenulls=True).over(within) for name in COUNTS}
    )
    ranges = rows.groupBy("loadid", "_range").agg(
        F.count("*").alias("_rows"),
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("Change_id"))).alias(name) for name in COUNTS),
    )
    earlier = Window.partitionBy("loadid").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(
        "loadid",
        "_range",
        F.sum("_rows").over(earlier).alias("_earlier"),
        *(F.last(name, ignorenulls=True).over(earlier).alias(f"_{name}") for name in COUNTS),
    )
    before = current.select("loadid", *(F.col(name).alias(f"_current_{name}") for name in ("version", *COUNTS)))
    zero = F.lit(0)
    version = F.coalesce("_current_version", zero) + F.coalesce("_earlier", zero) + F.col("_place")
    return (
        numbered.join(carried, ["loadid", "_range"])
        .join(before, "loadid", "left")
        .select(
            "Change_id",
            "loadid",
            version.cast("bigint").alias("version"),
            "Action",
            "Changed_at",
            "Changed_by",
            *(
                F.coalesce(name, f"_{name}", f"_current_{name}", zero).cast("bigint").alias(name)
                for name in COUNTS
            ),
        )
    )


def record_states(records: DataFrame) -> DataFrame:
    """Each record's content after each of its loads: the row received last, then the greatest."""
    rows = records.select("Record_id", "Load_id", *CONTENT_COLUMNS, "Received_at")
    return latest_per_key(rows, ["Record_id", "Load_id"], [F.col("Received_at")]).drop("Received_at")


def version_starts(states: DataFrame) -> DataFrame:
    """Those ``states`` (one row per record and load) that differ from the record's state before."""
    content = F.struct(*CONTENT_COLUMNS)
    by_load = Window.partitionBy("Record_id").orderBy("Load_id")
    before = F.lag(content).over(by_load)
    return states.withColumn("_starts", ~content.eqNullSafe(before)).where("_starts").drop("_starts")


def with_version_ends(versions: DataFrame) -> DataFrame:
    """Record versions with ``valid_to``: where the record's next one starts, null for the current one."""
    by_start = Window.partitionBy("Record_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(by_start))
