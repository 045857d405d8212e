"""Histories of the ledger and the records: expected versions, several runs, and reruns."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import normalize
from ledgerline.operators.history import entry_versions
from ledgerline.plans import history

CHANGES = "Change_id long, loadid long, Action string, raw_count long, stage_count long, final_count long"


def _changes(spark, rows):
    unknown = {"Changed_at": F.lit(None).cast("timestamp_ntz"), "Changed_by": F.lit(None).cast("string")}
    return spark.createDataFrame(rows, CHANGES).withColumns(unknown)


def test_entry_versions(spark):
    changes = _changes(
        spark,
        [  # made up for the test
            (5, 1, "closed", None, None, 9),
            (2, 1, "opened", 10, 9, None),
            (2, 1, "opened", 10, 9, None),
            (11, 1, "opened", None, 8, None),
            (9, 1, "reset", 4, None, 4),
            (10, 1, "closed", None, None, None),
            (3, 2, "closed", None, None, 7),
        ],
    )
    current = spark.createDataFrame([(2, 4, 7, 7, 0)], history.CURRENT_SCHEMA)
    for ids_per_range in (1, 4, 100):
        found = entry_versions(changes, current, ids_per_range).orderBy("Change_id").collect()
        assert [(r["Change_id"], r["version"], r["raw_count"], r["stage_count"], r["final_count"]) for r in found] == [
            (2, 1, 10, 9, 0),
            (3, 5, 7, 7, 7),
            (5, 2, 10, 9, 9),
            (9, 3, 0, 0, 0),
            (10, 4, 0, 0, 0),
            (11, 5, 0, 8, 0),
        ]


def test_ledger_history_in_several_runs(spark, data_dir, workdir):
    changes = spark.read.parquet(f"{data_dir}/odd/ledger_changes.parquet")
    middle = changes.approxQuantile("Change_id", [0.5], 0.0)[0]
    history.log_ledger_changes(spark, changes.where(F.col("Change_id") <= middle), workdir)
    first = normalize(history.read_ledger_history(spark, workdir).collect())
    history.log_ledger_changes(spark, changes, workdir)
    history.log_ledger_changes(spark, changes, workdir)
    found = history.read_ledger_history(spark, workdir)
    rows = normalize(found.collect())
    assert set(first) < set(rows)
    history.log_ledger_changes(spark, changes, f"{workdir}/once")
    assert rows == normalize(history.read_ledger_history(spark, f"{workdir}/once").collect())
    last = found.groupBy("loadid").agg(F.max("version").alias("version"))
    current = history.read_current_entries(spark, workdir)
    expected = found.join(last, ["loadid", "version"]).select(*current.columns)
    assert normalize(current.collect()) == normalize(expected.collect())


def test_record_history_in_several_runs(spark, data_dir, workdir):
    records = spark.read.parquet(f"{data_dir}/odd/applications.parquet")
    history.add_record_versions(spark, records, f"{workdir}/once")
    whole = normalize(history.read_record_history(spark, f"{workdir}/once").collect())
    cuts = records.approxQuantile("Load_id", [0.3, 0.7], 0.0)
    for low, high in ((-1, cuts[0]), (cuts[0], cuts[1]), (-1, cuts[1]), (cuts[1], 1e18)):
        wave = records.where((F.col("Load_id") > low) & (F.col("Load_id") <= high))
        history.add_record_versions(spark, wave, f"{workdir}/waves")
    assert normalize(history.read_record_history(spark, f"{workdir}/waves").collect()) == whole


def test_content_that_returns_starts_a_version(spark, data_dir, workdir):
    record = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet").limit(1)
    amounts = ["1", "1", None, "1"]  # made up for the test
    loads = [
        record.withColumns({"Load_id": F.lit(i).cast("long"), "Credit_amount": F.lit(x).cast("string")})
        for i, x in enumerate(amounts, 1)
    ]
    for load in loads:
        history.add_record_versions(spark, load, workdir)
    found = history.read_record_history(spark, workdir).orderBy("valid_from").collect()
    assert [(r["Credit_amount"], r["valid_from"], r["valid_to"]) for r in found] == [("1", 1, 3), (None, 3, 4), ("1", 4, None)]
