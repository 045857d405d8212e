"""Load-ledger operators: allocate ids, pick current entries, audit and merge.

The ledger holds one entry per load: ``loadid, loaddate (dd-MM-yyyy),
raw_count, stage_count, final_count`` plus ``dt``, the ``yyyyMMdd`` folder
the entry was written to. ``final_count = 0`` marks an open (or empty) load;
a load is complete when ``final_count = stage_count``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import folder_from_ledger_date, ledger_date_value
from ..schema import LEDGER_COLUMNS
from .cleanse import kept_condition
from .records import latest_per_key

STORED_COLUMNS = LEDGER_COLUMNS + ("dt",)


def next_load_id(ledger: DataFrame) -> DataFrame:
    """One row: the largest load id plus one, or 1 for an empty ledger.

    Gaps below the maximum are never reused. A missing ledger is read as an
    empty one (see ``plans.ledger_store.read_ledger``).
    """
    return ledger.agg(
        (F.coalesce(F.max("loadid"), F.lit(0)) + 1).cast("bigint").alias("next_loadid")
    )


def stage_counts(
    raw: DataFrame, stage: DataFrame, final: DataFrame | None = None, by: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Row counts at the raw, stage and final points of a load: one row, or one for each value of ``by``.

    The inputs are tagged and unioned, so one aggregate (partial counts per task,
    one small merge) gives all counts. Without ``final`` its count is 0, as in the
    entry of an open load.
    """
    parts = [raw, stage] if final is None else [raw, stage, final]
    tagged = reduce(DataFrame.unionByName, [part.select(*by, F.lit(i).alias("_p")) for i, part in enumerate(parts)])
    names = ("raw_count", "stage_count", "final_count")
    return tagged.groupBy(*by).agg(*[F.count_if(F.col("_p") == i).alias(n) for i, n in enumerate(names)])


def ledger_entry(
    ledger: DataFrame, day: str | None = None, loadid: int | None = None
) -> DataFrame:
    """The current entry of one load (``loadid``) or of one day folder (``day``).

    Loads are ordered by id, never by the ``dd-MM-yyyy`` text.
    """
    if loadid is not None:
        rows = ledger.where(F.col("loadid") == loadid)
        return latest_per_key(rows.select(*STORED_COLUMNS), "loadid", ledger_state_order())
    rows = ledger if day is None else ledger.where(F.col("dt") == day)
    order = [F.col("loadid"), F.col("final_count"), F.col("raw_count")]
    return rows.select(*STORED_COLUMNS).orderBy(*[o.desc() for o in order]).limit(1)


def ledger_state_order() -> list[Column]:
    """Preference among a load's entries: closed over open, then larger counts,
    then the later ledger date, then the later folder."""
    return [
        F.col("final_count"),
        F.col("raw_count"),
        ledger_date_value("loaddate"),
        F.col("dt"),
    ]


def ledger_current_state(ledger: DataFrame) -> DataFrame:
    """One authoritative entry per load, with how many rows the load had."""
    counts = ledger.groupBy("loadid").agg(F.count(F.lit(1)).alias("entries"))
    chosen = latest_per_key(ledger.select(*STORED_COLUMNS), "loadid", ledger_state_order())
    return chosen.join(counts, "loadid").select(*STORED_COLUMNS, "entries")


def current_ledger_entry(ledger: DataFrame) -> DataFrame:
    """Per day folder: the entry of the greatest load id written there.

    Among that load's rows, the largest final count, then raw count.
    """
    order = [F.col("loadid"), F.col("final_count"), F.col("raw_count")]
    picked = latest_per_key(ledger.select(*STORED_COLUMNS), "dt", order)
    return picked.select("dt", *LEDGER_COLUMNS)


def reset_ledger_entry(ledger: DataFrame, loadid: int | Column) -> DataFrame:
    """Set all three counts of one load's entries to zero; other rows unchanged."""
    target = F.col("loadid") == (loadid if isinstance(loadid, Column) else F.lit(loadid))
    zeroed = {
        c: F.when(target, F.lit(0).cast("bigint")).otherwise(F.col(c))
        for c in ("raw_count", "stage_count", "final_count")
    }
    return ledger.withColumns(zeroed)


def ledger_anomalies(ledger: DataFrame) -> DataFrame:
    """Per load, flags for each kind of ledger problem; loads with none are left out."""
    rows = ledger.select(*STORED_COLUMNS)
    per_row = rows.groupBy(*STORED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    late = F.coalesce(F.col("dt") != folder_from_ledger_date("loaddate"), F.lit(True))
    flags = per_row.groupBy("loadid").agg(
        F.max(F.col("_n") > 1).alias("repeated_rows"),
        (F.max(F.col("final_count") == 0) & F.max(F.col("final_count") > 0)).alias("stale_open"),
        F.max(
            (F.col("final_count") == 2 * F.col("stage_count")) & (F.col("final_count") > 0)
        ).alias("doubled_final"),
        F.max(
            (F.col("final_count") > 0) & (F.col("final_count") < F.col("stage_count"))
        ).alias("short_final"),
        F.max(late).alias("late_folder"),
        F.max(
            (F.col("raw_count") == 0) & (F.col("stage_count") == 0) & (F.col("final_count") == 0)
        ).alias("empty_entry"),
        (
            (F.count_distinct("loaddate") > 1)
            | (F.min("raw_count") != F.max("raw_count"))
            | (F.min("stage_count") != F.max("stage_count"))
        ).alias("conflicting"),
    )
    names = [
        "repeated_rows",
        "stale_open",
        "doubled_final",
        "short_final",
        "late_folder",
        "empty_entry",
        "conflicting",
    ]
    any_flag = F.greatest(*[F.col(n) for n in names])
    return flags.where(any_flag).select("loadid", *names)


def load_counts(records: DataFrame) -> DataFrame:
    """Per landed load: ``actual_raw`` rows and ``actual_kept`` rows the cleanse keeps."""
    return records.groupBy(F.col("Load_id").alias("loadid")).agg(
        F.count(F.lit(1)).alias("actual_raw"),
        F.count_if(kept_condition()).alias("actual_kept"),
    )


def ledger_reconciliation(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Recorded ledger counts against the rows landed, for loads on either side."""
    state = ledger_current_state(ledger).select(
        "loadid",
        F.col("raw_count").alias("recorded_raw"),
        F.col("stage_count").alias("recorded_stage"),
        F.col("final_count").alias("recorded_final"),
    )
    actual = load_counts(records)
    joined = state.join(actual, "loadid", "full_outer")
    return joined.select(
        "loadid",
        "recorded_raw",
        "recorded_stage",
        "recorded_final",
        F.coalesce("actual_raw", F.lit(0)).cast("bigint").alias("actual_raw"),
        F.coalesce("actual_kept", F.lit(0)).cast("bigint").alias("actual_kept"),
        F.coalesce(
            F.col("recorded_raw") == F.coalesce("actual_raw", F.lit(0)), F.lit(False)
        ).alias("raw_matches"),
    )


def incomplete_loads(ledger: DataFrame) -> DataFrame:
    """Loads whose current entry has a final count other than its stage count."""
    state = ledger_current_state(ledger)
    return state.where(F.col("final_count") != F.col("stage_count")).select(
        *LEDGER_COLUMNS, (F.col("final_count") == 0).alias("open")
    )


def unlogged_loads(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed loads with no ledger entry at all, with their rows."""
    landed = records.groupBy("Load_id").agg(
        F.max("Load_day").alias("Load_day"), F.count(F.lit(1)).alias("rows")
    )
    logged = ledger.select(F.col("loadid").alias("Load_id")).distinct()
    return landed.join(logged, "Load_id", "left_anti")


# Load ids are split into ranges of this size to find gaps without a global sort.
GAP_BUCKET = 1 << 20


def loadid_gaps(ledger: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of unused ids strictly between the smallest and largest id.

    Ids are grouped into ranges; the next id after each one is found within
    its range, and for the last id of a range from the first id of the next
    non-empty range (a table with one row per range).
    """
    ids = ledger.select("loadid").where(F.col("loadid").isNotNull()).distinct()
    ids = ids.withColumn("_b", F.floor(F.col("loadid") / bucket))
    in_range = Window.partitionBy("_b").orderBy("loadid")
    with_next = ids.withColumn("_next", F.lead("loadid").over(in_range))
    firsts = ids.groupBy("_b").agg(F.min("loadid").alias("_first"))
    following = firsts.select(
        "_b", F.lead("_first").over(Window.orderBy("_b")).alias("_next_range_first")
    )
    nexts = with_next.join(following, "_b", "left").select(
        "loadid", F.coalesce("_next", "_next_range_first").alias("_next")
    )
    gaps = nexts.where(F.col("_next") > F.col("loadid") + 1)
    return gaps.select(
        (F.col("loadid") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("loadid") - 1).alias("missing"),
    )


def merge_ledger(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert entries: every row of a batch load replaces all its old rows.

    Rows of other loads stay as they are, repeats included. Merging the same
    batch again gives the same rows.
    """
    kept = ledger.select(*STORED_COLUMNS).join(
        batch.select("loadid").distinct(), "loadid", "left_anti"
    )
    return kept.unionByName(batch.select(*STORED_COLUMNS))
