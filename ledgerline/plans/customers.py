"""Distinct customers of any period, from a small stored summary for each landing day.

Customers return, so daily numbers can't be added up. A summary is a sketch of the
day's customers of at most 16 KB. Sketches of several days merge into one that
counts each customer once, so a period is answered without its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_or_empty
from ..sources.tables import read_table, scratch_dir
from .ledger_store import overwrite_partitions

SUMMARY_SCHEMA = "customers binary, Load_day string"
# Two to this power are the cells of a sketch; the standard error is about 0.8 %.
SKETCH_SIZE = 14


def store_day_summaries(records: DataFrame, path: str) -> None:
    """Summarise the customers of each landing day in ``records``.

    ``records`` holds all rows of its days. Each day's summary is written or replaced;
    those of other days stay. Rows without a customer count for none.
    """
    days = records.groupBy("Load_day").agg(F.hll_sketch_agg("Customer_id", F.lit(SKETCH_SIZE)).alias("customers"))
    overwrite_partitions(days, path, ["Load_day"])


def customers_between(spark: SparkSession, path: str, first: str, last: str) -> int:
    """About how many distinct customers had records from landing day ``first`` to ``last`` (``yyyyMMdd``)."""
    days = read_or_empty(spark, path, SUMMARY_SCHEMA).where(F.col("Load_day").between(first, last))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def customers_by_months(spark: SparkSession, path: str) -> DataFrame:
    """The distinct customers of all periods of whole months that begin and end in a month with records.

    Returns ``from_month``, ``to_month`` (``yyyyMM``) and ``customers``. Days are merged
    into months first, and each month into the periods that it is part of.
    """
    days = read_or_empty(spark, path, SUMMARY_SCHEMA).withColumn("month", F.substring("Load_day", 1, 6))
    months = days.groupBy("month").agg(F.hll_union_agg("customers").alias("customers"))
    known = F.lit(sorted(row[0] for row in days.select("month").distinct().collect())).cast("array<string>")
    return (
        months.withColumn("from_month", F.explode(F.filter(known, lambda m: m <= F.col("month"))))
        .withColumn("to_month", F.explode(F.filter(known, lambda m: m >= F.col("month"))))
        .groupBy("from_month", "to_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    )


def customers_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise all landing days, then count the customers of every period of whole months."""
    path = scratch_dir(spark, "customer_days")
    store_day_summaries(read_table(spark, tables_dir, "applications"), path)
    return customers_by_months(spark, path)
