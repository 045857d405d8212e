"""Approximate and sampled reports against exact brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.operators import model
from ledgerline.operators import reports as Q
from ledgerline.operators.cleanse import cleanse_credit
from ledgerline.operators.records import dedupe_records
from ledgerline.plans import reports
from ledgerline.sources.tables import read_placed


@pytest.fixture(scope="module")
def apps(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/applications.parquet")


def test_quantiles_lie_within_rank_tolerance(spark, apps):
    cleansed = cleanse_credit(apps)
    got = {r["Month"]: r for r in Q.amount_quantiles_by_month(cleansed).collect()}
    values = {}
    for r in cleansed.where(F.col("Credit_amount").isNotNull()).select("Month", "Credit_amount").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(values)
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[month]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[month][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (month, name)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (month, name)


def test_distinct_customers_within_five_percent(spark, apps):
    got = {r["Load_day"]: r["customers"] for r in Q.distinct_customers_per_day(apps).collect()}
    exact = {
        r[0]: r[1]
        for r in apps.groupBy("Load_day").agg(F.count_distinct("Customer_id")).collect()
    }
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_small_days_are_exact(spark):
    rows = [("20240101", i % 37) for i in range(500)] + [("20240102", None)]
    df = spark.createDataFrame(rows, "Load_day string, Customer_id long")
    got = {r[0]: r[1] for r in Q.distinct_customers_per_day(df).collect()}
    assert got == {"20240101": 37, "20240102": 0}


def test_sample_laws(spark, apps):
    cleansed = cleanse_credit(apps)
    a = Q.sample_by_month(cleansed, 0.01, seed=7)
    b = Q.sample_by_month(cleansed, 0.01, seed=7)
    rows_a = sorted(map(repr, a.collect()))
    assert rows_a == sorted(map(repr, b.collect()))
    pool = {}
    for r in cleansed.collect():
        pool[repr(r)] = pool.get(repr(r), 0) + 1
    for key in rows_a:
        assert pool.get(key, 0) > 0
        pool[key] -= 1
    sizes = {r[0]: r[1] for r in cleansed.groupBy("Month").count().collect()}
    drawn = {r[0]: r[1] for r in a.groupBy("Month").count().collect()}
    for month, n in sizes.items():
        k = drawn.get(month, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, month


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    drawn = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("64k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        records = spark.read.parquet(f"{data_dir}/sf0.01/applications.parquet")
        drawn.append(sorted(map(repr, Q.sample_by_month(cleanse_credit(records), 0.01, seed=7).collect())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0] == drawn[1] and drawn[0]


def test_equal_rows_are_sampled_one_by_one(spark, workdir):
    n = 200_000
    spark.range(n).selectExpr("'May' AS Month", "id % 20 AS x").write.parquet(f"{workdir}/rows")
    drawn = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        sample = Q.sample_by_month(read_placed(spark, f"{workdir}/rows", "place"), 0.01, place="place")
        assert sample.columns == ["Month", "x"]
        drawn.append({r["x"]: r["count"] for r in sample.groupBy("x").count().collect()})
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert drawn[0] == drawn[1] and len(drawn[0]) == 20
    assert abs(sum(drawn[0].values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_top_customers_match_brute_force(spark, apps):
    exposure = Q.customer_exposure(cleanse_credit(dedupe_records(apps)))
    rows = [r for r in exposure.collect() if r["Customer_id"] is not None]
    rows.sort(key=lambda r: (r["total_amount"] is None, -(r["total_amount"] or 0), r["Customer_id"]))
    got = Q.top_customers(exposure).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    assert [r["Customer_id"] for r in got] == [r["Customer_id"] for r in rows[:20]]


def test_training_tasks_hold_few_rows_whatever_the_files(spark, monkeypatch):
    monkeypatch.setattr(model, "ROWS_PER_TASK", 50)
    parts = model.in_even_parts(spark.range(5000).coalesce(1), 5000)
    held = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 5000 and max(held) <= 60


def test_risk_model_beats_the_quality_bar(spark, data_dir, apps):
    scored = reports.risk_model(spark, f"{data_dir}/sf0.01")
    current = dedupe_records(apps).select("Record_id", "Risk")
    labelled = scored.join(current, "Record_id").where(F.col("Risk").isNotNull())
    assert scored.where((F.col("p_bad") < 0) | (F.col("p_bad") > 1)).count() == 0
    assert scored.count() == scored.select("Record_id").distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_bad", labelCol="label").evaluate(
        labelled.withColumn("label", (F.col("Risk") == 2).cast("double"))
    )
    assert auc >= 0.70
    train_ids = current.where(F.col("Risk").isNotNull() & (F.col("Record_id") % 10 < 8))
    assert scored.join(train_ids, "Record_id", "left_semi").count() == 0


def test_load_amount_drift_matches_brute_force(spark, apps):
    import datetime as dt

    cleansed = cleanse_credit(apps)
    got = {r["Load_id"]: r for r in Q.load_amount_drift(cleansed).collect()}
    rows = [
        (r["Load_id"], r["Load_day"], float(r["Credit_amount"]))
        for r in cleansed.where(F.col("Credit_amount").isNotNull()).collect()
    ]
    day = {d: dt.datetime.strptime(d, "%Y%m%d").date() for _, d, _ in rows}
    for load in {r[0] for r in rows}:
        mine = [a for lid, _, a in rows if lid == load]
        load_day = day[next(d for lid, d, _ in rows if lid == load)]
        trailing = [a for _, d, a in rows if 1 <= (load_day - day[d]).days <= 7]
        r = got[load]
        assert r["rows"] == len(mine)
        assert abs(r["mean_amount"] - sum(mine) / len(mine)) <= 1e-6 * abs(sum(mine) / len(mine))
        assert r["trailing_rows"] == len(trailing)
        if trailing:
            mean = sum(trailing) / len(trailing)
            assert abs(r["trailing_mean"] - mean) <= 1e-6 * abs(mean)
            assert r["drifted"] == (abs(r["mean_amount"] / mean - 1) > 0.25)
        else:
            assert r["trailing_mean"] is None and r["drifted"] is None
