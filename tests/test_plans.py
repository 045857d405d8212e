"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import explain_text
from ledgerline.operators import joins
from ledgerline.operators.cleanse import cleanse_credit
from ledgerline.operators.records import dedupe_records, latest_per_key
from ledgerline.operators.reports import customer_exposure, decode_with_code_labels


def _apps(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet")


def test_latest_row_per_key_combines_before_the_shuffle(spark, data_dir):
    plan = explain_text(dedupe_records(_apps(spark, data_dir)))
    # explain() prints the root first: the partial step comes after the exchange.
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(Record_id")


def test_hot_customer_is_pre_aggregated(spark, data_dir):
    plan = explain_text(customer_exposure(cleanse_credit(_apps(spark, data_dir))))
    assert "partial_count" in plan and "partial_sum" in plan


def test_dictionary_lookups_are_broadcast(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.001/code_labels.parquet")
    plan = explain_text(decode_with_code_labels(cleanse_credit(_apps(spark, data_dir)), labels))
    assert plan.count("BroadcastHashJoin") == 9
    assert "SortMergeJoin" not in plan


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in explain_text(joins.lookup_join(big, small, "k", max_rows=10))
        assert "BroadcastHashJoin" not in explain_text(joins.lookup_join(big, small, "k", max_rows=9))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_latest_per_key_breaks_ties_deterministically(spark):
    df = spark.createDataFrame(
        [(1, 5, "b"), (1, 5, "a"), (1, 4, "z"), (2, 1, None), (2, 1, "x")], "k int, o int, v string"
    )
    got = {r["k"]: (r["o"], r["v"]) for r in latest_per_key(df, "k", [F.col("o")]).collect()}
    assert got == {1: (5, "b"), 2: (1, "x")}
