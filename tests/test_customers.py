"""Distinct customers of periods against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.plans.customers import customers_between, customers_in_any_period, store_day_summaries


def test_all_periods_of_months(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.01/applications.parquet")
    rows = records.select(F.substring("Load_day", 1, 6), "Customer_id").distinct().collect()
    seen: dict[str, set] = {}
    for month, customer in rows:
        seen.setdefault(month, set()).add(customer)
    found = {(r[0], r[1]): r[2] for r in customers_in_any_period(spark, f"{data_dir}/sf0.01").collect()}
    assert set(found) == {(a, b) for a in seen for b in seen if a <= b}
    for (first, last), n in found.items():
        exact = len(set().union(*(seen[m] for m in seen if first <= m <= last)) - {None})
        assert abs(n - exact) <= 0.05 * exact


def test_days_are_added_and_replaced(spark, workdir):
    def day(name: str, customers: range):
        return spark.createDataFrame([(name, c) for c in customers] + [(name, None)], "Load_day string, Customer_id long")

    store_day_summaries(day("20240101", range(100)), workdir)
    store_day_summaries(day("20240102", range(50, 150)).union(day("20240103", range(0))), workdir)
    assert customers_between(spark, workdir, "20240101", "20240103") == 150
    assert customers_between(spark, workdir, "20240103", "20240109") == 0
    store_day_summaries(day("20240101", range(10)), workdir)
    assert customers_between(spark, workdir, "20240101", "20240102") == 110
    assert customers_between(spark, workdir, "20250101", "20250102") == 0
