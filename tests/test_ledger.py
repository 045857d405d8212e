"""Ledger operators on a small hand-built ledger."""

from __future__ import annotations

from ledgerline.operators import ledger as L
from ledgerline.schema import STORED_LEDGER_SCHEMA

ROWS = [
    (1, "31-01-2024", 10, 9, 9, "20240131"),
    (2, "01-02-2024", 20, 18, 18, "20240201"),
    (5, "01-02-2024", 11, 8, 0, "20240201"),
]


def _ledger(spark, rows=ROWS):
    return spark.createDataFrame(rows, STORED_LEDGER_SCHEMA)


def test_next_load_id(spark):
    assert L.next_load_id(_ledger(spark)).first()[0] == 6
    assert L.next_load_id(_ledger(spark, [])).first()[0] == 1


def test_current_entry_orders_by_id_not_date_text(spark):
    got = {r["dt"]: r["loadid"] for r in L.current_ledger_entry(_ledger(spark)).collect()}
    assert got == {"20240131": 1, "20240201": 5}


def test_reset_is_idempotent_and_local(spark):
    once = L.reset_ledger_entry(_ledger(spark), 2)
    twice = L.reset_ledger_entry(once, 2)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["loadid"]: tuple(r)[1:5] for r in once.collect()}
    assert got[2] == ("01-02-2024", 0, 0, 0)
    assert got[1] == ("31-01-2024", 10, 9, 9)
    unchanged = L.reset_ledger_entry(_ledger(spark), 99)
    assert sorted(unchanged.collect()) == sorted(_ledger(spark).collect())


def test_current_state_prefers_closed_entries(spark):
    rows = ROWS + [(5, "01-02-2024", 11, 8, 8, "20240202"), (5, "01-02-2024", 11, 8, 0, "20240201")]
    state = {r["loadid"]: r for r in L.ledger_current_state(_ledger(spark, rows)).collect()}
    assert state[5]["final_count"] == 8 and state[5]["dt"] == "20240202" and state[5]["entries"] == 3
    flags = {r["loadid"]: r for r in L.ledger_anomalies(_ledger(spark, rows)).collect()}
    assert flags[5]["repeated_rows"] and flags[5]["stale_open"] and flags[5]["late_folder"]
    assert 1 not in flags


def test_incomplete_loads(spark):
    got = [(r["loadid"], r["open"]) for r in L.incomplete_loads(_ledger(spark)).collect()]
    assert got == [(5, True)]


def test_gaps_across_ranges(spark):
    rows = [(i, "01-01-2024", 1, 1, 1, "20240101") for i in (1, 2, 5, 9, 10, 14)]
    gaps = sorted(tuple(r) for r in L.loadid_gaps(_ledger(spark, rows), bucket=4).collect())
    assert gaps == [(3, 4, 2), (6, 8, 3), (11, 13, 3)]
    assert L.loadid_gaps(_ledger(spark, rows[:2])).count() == 0


def test_merge_replaces_only_batch_loads(spark):
    rows = ROWS + [(5, "01-02-2024", 11, 8, 0, "20240201")]
    batch = _ledger(spark, [(5, "01-02-2024", 11, 8, 8, "20240201"), (7, "02-02-2024", 3, 3, 3, "20240202")])
    merged = L.merge_ledger(_ledger(spark, rows), batch)
    again = L.merge_ledger(merged, batch)
    assert sorted(merged.collect()) == sorted(again.collect())
    by_id = {}
    for r in merged.collect():
        by_id.setdefault(r["loadid"], []).append(tuple(r))
    assert by_id[5] == [(5, "01-02-2024", 11, 8, 8, "20240201")]
    assert len(by_id[1]) == 1 and len(by_id[7]) == 1


def test_ledger_entry_and_stage_counts(spark):
    ledger = _ledger(spark)
    assert L.ledger_entry(ledger, day="20240201").first()["loadid"] == 5
    assert L.ledger_entry(ledger, loadid=2).first()["raw_count"] == 20
    raw = spark.range(10)
    counts = L.stage_counts(raw, raw.where("id < 7"), raw.where("id < 3")).first()
    assert tuple(counts) == (10, 7, 3)
