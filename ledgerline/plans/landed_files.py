"""Audited loads of landed CSV files: all files of a day are one load.

A file may be delivered again, after a broken upload or to correct it; then only its
latest delivery counts, and its day is loaded again under the same load id. Malformed
lines are set aside with the file's path, the line number and a reason.

``<root>/files/dt=yyyyMMdd/loadid=N/`` lists the deliveries that load N consists of.
It is written before the load, after resetting the ledger entry of a load that was there. So a load is up to
date if its deliveries are the latest and its entry is complete, and a run that was
stopped at any point is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleanse import decode_credit
from ..operators.joins import broadcast_if_small
from ..operators.landing import classify_body, clean_line, header_positions
from ..operators.ledger import ledger_current_state, reset_ledger_entry
from ..operators.records import latest_per_key
from ..schema import LEDGER_COLUMNS, RECORD_COLUMNS
from ..sources.files import read_or_empty
from ..sources.text import path_below
from .ledger_store import overwrite_partitions, read_ledger, write_entries
from .loads import (
    FINAL_PARTITIONS,
    Step,
    _noop,
    cleanse_outcome,
    complete_loads,
    finalize_load,
    read_set_aside,
    stage_load,
    staged_schema,
)

MALFORMED = "malformed"
FILES_SCHEMA = (
    T.StructType().add("Path", "string").add("Delivery_id", "long").add("dt", "string").add("loadid", "long")
)
# Lines that are parsed by one task at most, if a file has more.
LINES_TOGETHER = 1 << 16


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files below ``folder``, each as one delivery; ``Path`` begins with the folder's own name."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return files.load(folder).select(
        F.concat(F.lit(f"{name}/"), path_below(spark, folder, F.replace("path", F.lit("%"), F.lit("%25")))).alias("Path"),
        F.col("modificationTime").alias("Delivered_at"),
        F.unix_micros("modificationTime").alias("Delivery_id"),
        F.col("content").alias("Content"),
    )


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Per path, its latest delivery and the day it belongs to (``dt``, the second part of the path)."""
    latest = latest_per_key(files.select("Path", "Delivered_at", "Delivery_id"), "Path", [F.col("Delivered_at"), F.col("Delivery_id")])
    return latest.select("Path", "Delivery_id", F.split("Path", "/")[1].alias("dt"))


def file_lines(files: DataFrame) -> DataFrame:
    """The lines after each file's header, which they carry along in parsed form.

    A line ends at a line feed or the end of the file. No join is needed, since a
    file's header and lines come from the same row.
    """
    parts = F.split(F.col("Content").cast("string"), "\n")
    lines = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    kept = [c for c in files.columns if c != "Content"]
    whole = files.select(*kept, lines.alias("_lines")).where(F.size("_lines") > 1)
    whole = whole.withColumn("Line", F.col("_lines")[0]).withColumn("_header", clean_line())
    body = whole.select(*kept, "_header", F.posexplode(F.slice("_lines", 2, F.size("_lines"))).alias("_at", "Line"))
    body = body.withColumn("Line_no", (F.col("_at") + 2).cast("long")).drop("_at")
    # Large files are parsed by several tasks.
    return header_positions(body.repartition("Path", F.floor(F.col("Line_no") / LINES_TOGETHER)))


def landed_records(files: DataFrame) -> DataFrame:
    """Typed records of the files' lines, and malformed lines with their ``reason``; others are skipped."""
    kept = [c for c in files.columns if c != "Content"]
    read = classify_body(file_lines(files)).where(F.col("_outcome") != "skipped")
    values = [F.col(f"_v_{c}").alias(c) for c in RECORD_COLUMNS]
    return read.select(*values, *kept, "Line_no", F.when(F.col("reason").isNotNull(), F.col("Line")).alias("Line"), "reason")


def _outcome() -> Column:
    return F.when(F.col("reason").isNotNull(), MALFORMED).otherwise(cleanse_outcome())


def _cleansed(records: DataFrame) -> DataFrame:
    return decode_credit(records).drop("Line", "reason")


def _loads_due(spark: SparkSession, latest: DataFrame, root: str, loadid: int | None) -> DataFrame:
    """Deliveries of the days that aren't up to date, with the id of their load.

    New days get the ids after the largest one known, in the order of their dates.
    """
    known = read_or_empty(spark, f"{root.rstrip('/')}/files", FILES_SCHEMA)
    ledger = read_ledger(spark, root)
    content = F.sum(F.xxhash64("Path", "Delivery_id").cast("decimal(20,0)"))
    before = known.groupBy("dt", "loadid").agg(content.alias("_before"))
    days = latest.groupBy("dt").agg(content.alias("_now")).join(before, "dt", "left")
    done = complete_loads(ledger).withColumn("_done", F.lit(True))
    due = days.join(done, "loadid", "left").where(~F.coalesce(F.col("_done") & (F.col("_now") == F.col("_before")), F.lit(False)))
    if loadid is None:
        loadid = max(ids.agg(F.coalesce(F.max("loadid"), F.lit(0))).first()[0] for ids in (ledger, known)) + 1
    # One row per day, so one task can number them.
    place = F.row_number().over(Window.partitionBy(F.col("loadid").isNull()).orderBy("dt"))
    due = due.withColumn("loadid", F.coalesce("loadid", place + F.lit(loadid - 1)).cast("long"))
    return latest.join(broadcast_if_small(due.select("dt", "loadid").checkpoint()), "dt").checkpoint()


def load_files(
    spark: SparkSession,
    files: DataFrame,
    root: str,
    day: str | None = None,
    loadid: int | None = None,
    on_step: Step = _noop,
) -> DataFrame:
    """Load all days of ``files`` that are new or changed; returns the ledger entries of all their loads.

    ``files`` holds deliveries: ``Path``, ``Delivered_at``, ``Delivery_id`` and
    ``Content``, the bytes of a CSV file. With ``day`` (``yyyyMMdd``) only that day is
    loaded; ``loadid`` is then its id, if the day is new. ``quarantined`` counts the
    malformed lines, which :func:`read_malformed` returns. A day without records gets
    an entry with all counts 0.
    """
    latest = latest_deliveries(files)
    if day is not None:
        latest = latest.where(F.col("dt") == day)
    elif loadid is not None:
        raise ValueError("a load id needs a day")
    latest = latest.checkpoint()
    due = _loads_due(spark, latest, root, loadid)
    loads = due.select(*FINAL_PARTITIONS).distinct().checkpoint()
    if not loads.isEmpty():
        before = ledger_current_state(read_ledger(spark, root).join(loads, "loadid", "left_semi"))
        write_entries(reset_ledger_entry(before, F.col("loadid")), root)
        on_step("reset")
        overwrite_partitions(due.select(*FILES_SCHEMA.fieldNames()), f"{root.rstrip('/')}/files", list(FINAL_PARTITIONS))
        on_step("listed")
        wanted = due.select("Path", "Delivery_id", F.col("loadid").alias("Load_id"), F.col("dt").alias("Load_day"))
        current = files.drop("Delivered_at").join(broadcast_if_small(wanted), ["Path", "Delivery_id"]).drop("Delivery_id")
        records = landed_records(current)
        stage_load(spark, records, root, _cleansed, _outcome, on_step, replaced=loads)
        finalize_load(spark, root, staged_schema(records, _cleansed), loads, on_step)
    known = read_or_empty(spark, f"{root.rstrip('/')}/files", FILES_SCHEMA).join(latest.select("dt").distinct(), "dt", "left_semi")
    malformed = read_malformed(spark, root).groupBy("loadid").agg(F.count(F.lit(1)).alias("quarantined"))
    return (
        read_ledger(spark, root)
        .join(known, "loadid", "left_semi")
        .join(malformed, "loadid", "left")
        .select(*LEDGER_COLUMNS, F.coalesce("quarantined", F.lit(0)).alias("quarantined"))
    )


def read_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of all loads: ``Path, Line_no, Line, reason``, with ``dt`` and ``loadid``."""
    line = T.StructType().add("Path", "string").add("Line_no", "long").add("Line", "string").add("reason", "string")
    return read_set_aside(spark, root, line, MALFORMED)
