"""Published tables: previews, SQL typed by users, and tables that follow the ledger."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, normalize
from ledgerline.operators.cleanse import cleanse_credit
from ledgerline.plans import cleanse_jobs
from ledgerline.plans import report_sql as sql


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_preview_shows_the_first_records(spark, odd):
    order = [F.col("Record_id"), F.col("Load_id"), F.col("Received_at").asc_nulls_last()]
    cleansed = cleanse_credit(spark.read.parquet(f"{odd}/applications.parquet"))
    shown = cleanse_jobs.preview_cleansed_table(spark, odd)
    keys = [tuple(r) for r in cleansed.orderBy(*order).select("Record_id", "Load_id", "Received_at").limit(10).collect()]
    assert [tuple(r) for r in shown.select("Record_id", "Load_id", "Received_at").collect()] == keys
    assert shown.columns == cleansed.columns
    assert set(normalize(shown.collect())) <= set(normalize(cleansed.collect()))


def test_sql_on_the_published_table(spark, odd):
    typed = "SELECT Days, Version, count(*) AS n FROM {table} WHERE Load_day < '20230701' GROUP BY ALL"
    with duck(odd) as con:
        expected = con.execute(typed.format(table=f"({sql.CLEANSE_CREDIT_SQL})")).fetchall()
        totals = con.execute(f"SELECT Month, rows, total_amount FROM ({sql.MONTHLY_CREDIT_TOTALS_SQL})").fetchall()
    assert_same_rows(cleanse_jobs.ad_hoc_sql_on_published_table(spark, odd, typed).collect(), expected)
    assert_same_rows(cleanse_jobs.ad_hoc_sql_on_published_table(spark, odd).collect(), totals)
