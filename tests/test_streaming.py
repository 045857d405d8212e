"""Streaming jobs against their batch equivalents, across a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import normalize
from ledgerline.operators.cleanse import cleanse_credit, kept_condition
from ledgerline.operators.records import dedupe_records
from ledgerline.schema import APPLICATION_SCHEMA, CLEANSED_SCHEMA
from ledgerline.streaming.jobs import (
    read_daily_totals,
    read_first_arrivals,
    read_latest,
    start_daily_totals,
    start_load_monitor,
    start_stream_cleanse,
    start_stream_dedupe,
)


def land(df, landing, loads):
    """Write each load as one file; modification times follow load ids."""
    df.where(F.col("Load_id").isin(loads)).repartition("Load_id").write.mode("append").partitionBy(
        "Load_id"
    ).parquet(landing)
    for load in loads:
        folder = os.path.join(landing, f"Load_id={load}")
        if not os.path.isdir(folder):
            continue
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (1_600_000_000 + load, 1_600_000_000 + load))


def run_in_two_waves(df, workdir, start):
    loads = sorted(r[0] for r in df.select("Load_id").distinct().collect())
    half = len(loads) // 2
    paths = (f"{workdir}/landing", f"{workdir}/out", f"{workdir}/cp")
    for wave in (loads[:half], loads[half:]):
        land(df, paths[0], wave)
        start(df.sparkSession, *paths).awaitTermination()
    return paths[1]


@pytest.fixture(scope="module")
def records(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/applications.parquet")


def test_stream_cleanse_equals_batch(spark, records, workdir):
    out = run_in_two_waves(records, workdir, start_stream_cleanse)
    got = spark.read.schema(CLEANSED_SCHEMA).parquet(out)
    assert normalize(got.collect()) == normalize(cleanse_credit(records).collect())


def test_load_monitor_equals_batch(spark, records, workdir):
    out = run_in_two_waves(records, workdir, start_load_monitor)
    got = read_latest(spark, out, "Load_id").select("Load_id", "raw_rows", "kept_rows", "kept_amount")
    amount = cleanse_credit(records).groupBy("Load_id").agg(
        F.sum(F.col("Credit_amount").cast("double")).alias("kept_amount")
    )
    expected = (
        records.groupBy("Load_id")
        .agg(F.count("*").alias("raw_rows"), F.count_if(kept_condition()).alias("kept_rows"))
        .join(amount, "Load_id", "left")
    )
    assert normalize(got.collect()) == normalize(expected.collect())


def test_stream_dedupe_keeps_first_arrival(spark, records, workdir):
    out = run_in_two_waves(records, workdir, start_stream_dedupe)
    got = read_first_arrivals(spark, out)
    assert got.count() == records.select("Record_id").distinct().count()
    firsts = records.groupBy("Record_id").agg(F.min("Load_id").alias("first"))
    wrong = got.join(firsts, "Record_id").where(F.col("Load_id") != F.col("first"))
    assert wrong.count() == 0


def test_stream_dedupe_writes_state_without_looking_it_up_again(spark, records, workdir):
    records.write.parquet(f"{workdir}/lookups/landing")
    query = start_stream_dedupe(spark, *(f"{workdir}/lookups/{name}" for name in ("landing", "out", "cp")))
    query.awaitTermination()
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert metrics["rocksdbPutCount"] == records.select("Record_id").distinct().count()
    assert metrics["rocksdbGetCount"] == 0


def test_first_arrival_does_not_depend_on_batches(spark, records, workdir):
    loads = [row[0] for row in records.select("Load_id").distinct().collect()]
    land(records.repartition(3), f"{workdir}/many/landing", loads)
    found = []
    for files in (None, 7):
        out = f"{workdir}/many/out-{files}"
        start_stream_dedupe(
            spark, f"{workdir}/many/landing", out, f"{workdir}/many/cp-{files}", files_per_batch=files
        ).awaitTermination()
        found.append(normalize(read_first_arrivals(spark, out).collect()))
    assert found[0] == found[1]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_watermark_drops_rows_older_than_seven_days(spark, workdir, files_per_batch):
    """The same counts whether a batch holds all loads or a part of one."""
    def row(rid, load, ts):
        return (rid, 1, "A11", "1", "CH1", "B43", "5", None, None, 1, "PS1", None, 1, "PR1",
                "30", "IP1", None, 1, None, 1, None, None, 1, None, load, "20240101", ts, "f")

    t = dt.datetime
    rows = [
        row(1, 1, t(2024, 1, 10, 12)),
        row(2, 1, None),
        row(3, 2, t(2024, 1, 2, 23)),   # older than 10 Jan 12:00 minus 7 days: dropped
        row(4, 2, t(2024, 1, 3, 13)),   # inside the watermark: counted
        row(5, 3, t(2024, 1, 3, 8)),    # watermark still 3 Jan 12:00: dropped
        row(6, 3, t(2024, 1, 4, 8)),    # counted
    ]
    df = spark.createDataFrame(rows, APPLICATION_SCHEMA)
    work = f"{workdir}/watermark-{files_per_batch}"
    for record in (1, 2, 3, 4, 5, 6):  # loads 1 to 3 have two files each
        land(df.where(F.col("Record_id") == record), f"{work}/landing", [(record + 1) // 2])
    start_daily_totals(
        spark, f"{work}/landing", f"{work}/out", f"{work}/cp", files_per_batch=files_per_batch
    ).awaitTermination()
    got = {r["day"]: (r["rows"], r["kept_rows"]) for r in read_daily_totals(spark, f"{work}/out").collect()}
    assert got == {dt.date(2024, 1, 10): (1, 1), dt.date(2024, 1, 3): (1, 1), dt.date(2024, 1, 4): (1, 1)}


def test_dedupe_then_cleanse_is_one_row_per_record(spark, records):
    current = dedupe_records(records)
    assert current.count() == records.select("Record_id").distinct().count()
