"""Cleanse rules on hand-built edge rows, and the shape of the cleanse plan."""

from __future__ import annotations

import pytest

from helpers import explain_text
from ledgerline.operators.cleanse import cleanse_credit, quarantine_dropped
from ledgerline.schema import REQUIRED_COLUMNS

COLUMNS = ["id", "Existing_account", "Purpose", "Credit_amount", "Property", "Personal_status", "Installment_plans"]

# id, account, purpose, amount -> expected (amount, Month, Days, File_month, Version)
KEPT = [
    (1, "A11", "B43", "1200", (1200.0, "January", "11", "February", "43")),
    (2, "L07", "C00", "12.5", (12.5, "December", "07", "March", "00")),
    (3, "A14", "A410", "1e3", (1000.0, "January", "14", "January", "41")),
    (4, "A1", "D", "5", (5.0, "January", None, "April", None)),
    (5, "M12", "a43", "5", (5.0, "M", "12", "a", "43")),
    (6, "B99", "EXY", "abc", (None, "February", "99", "May", "XY")),
    (7, "null", "A40", "5", (5.0, "n", "ul", "January", "40")),
    (8, "A11", "A40", "16777217", (16777216.0, "January", "11", "January", "40")),
    (9, "", "A40", " 2.5e3 ", (2500.0, "", None, "January", "40")),
    (10, "A11", "A40", "1,234", (None, "January", "11", "January", "40")),
    (11, "A11", "A40", "-578", (-578.0, "January", "11", "January", "40")),
    (12, " NULL", "A40", "1567 EUR", (None, " ", "NU", "January", "40")),
    (13, "A11", "A40", "", (None, "January", "11", "January", "40")),
]
DROPPED = [
    (20, "NULL", "A40", "5"),
    (21, "A11", None, "5"),
    (22, "A11", "A40", "NULL"),
]


def _frame(spark, rows):
    full = [(r[0], r[1], r[2], r[3], "x", "x", "x") for r in rows]
    return spark.createDataFrame(full, "id long, Existing_account string, Purpose string, "
                                 "Credit_amount string, Property string, Personal_status string, "
                                 "Installment_plans string")


def test_kept_rows_decode_as_expected(spark):
    df = _frame(spark, [r[:4] for r in KEPT] + DROPPED)
    out = {r["id"]: r for r in cleanse_credit(df).collect()}
    assert set(out) == {r[0] for r in KEPT}
    for rid, *_, expected in KEPT:
        row = out[rid]
        assert (row["Credit_amount"], row["Month"], row["Days"], row["File_month"], row["Version"]) == expected


def test_output_layout(spark):
    out = cleanse_credit(_frame(spark, [r[:4] for r in KEPT]))
    assert out.columns == ["id", "Credit_amount", "Property", "Personal_status", "Installment_plans",
                           "Month", "Days", "File_month", "Version"]
    assert dict(out.dtypes)["Credit_amount"] == "float"


@pytest.mark.parametrize("column", REQUIRED_COLUMNS)
@pytest.mark.parametrize("value", ["NULL", None])
def test_each_required_column_drops(spark, column, value):
    base = {"id": 1, "Existing_account": "A11", "Purpose": "A40", "Credit_amount": "5",
            "Property": "x", "Personal_status": "x", "Installment_plans": "x"}
    base[column] = value
    df = spark.createDataFrame([tuple(base[c] for c in COLUMNS)], ", ".join(
        [f"{c} {'long' if c == 'id' else 'string'}" for c in COLUMNS]))
    assert cleanse_credit(df).count() == 0
    assert quarantine_dropped(df).first()["missing_fields"] == [column]


def test_numeric_amount_column_is_compared_as_text(spark):
    df = spark.createDataFrame([(1, "A11", "B43", 1200.0, "x", "x", "x")],
                               "id long, Existing_account string, Purpose string, Credit_amount double, "
                               "Property string, Personal_status string, Installment_plans string")
    assert cleanse_credit(df).first()["Credit_amount"] == 1200.0


def test_quarantine_and_cleanse_partition_the_input(spark):
    df = _frame(spark, [r[:4] for r in KEPT] + DROPPED)
    assert cleanse_credit(df).count() + quarantine_dropped(df).count() == df.count()
    missing = {r["id"]: r["missing_fields"] for r in quarantine_dropped(df).collect()}
    assert missing == {20: ["Existing_account"], 21: ["Purpose"], 22: ["Credit_amount"]}


def test_cleanse_plan_has_no_shuffle_and_pushes_filters(spark, data_dir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet")
    plan = explain_text(cleanse_credit(apps))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(Purpose)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleanse_of_numbers_matches_python_float32(spark):
    import numpy as np

    texts = ["0.1", "473274.17", "3738.43", "2.5e3", "-0.001", "+7", ".5", "1."]
    df = spark.createDataFrame([(i, "A11", "A40", t, "x", "x", "x") for i, t in enumerate(texts)],
                               ", ".join([f"{c} {'long' if c == 'id' else 'string'}" for c in COLUMNS]))
    got = {r["id"]: r["Credit_amount"] for r in cleanse_credit(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == float(np.float32(float(t))), t
