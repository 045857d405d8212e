"""Record-level quality operators: current versions, repeats, lateness and audits.

Picking one row per key uses ``max`` over a struct that leads with the
ordering fields. That is an ordinary aggregate, so it combines partially
inside each task before the shuffle and a key with very many rows never has
to be gathered into one group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import (
    MISSING_SENTINEL,
    NULL_LIKE_PATTERN,
    is_number_text,
    is_padded,
    parse_number,
    strip_ws,
)
from ..schema import REQUIRED_COLUMNS
from .cleanse import kept_condition


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[F.Column]
) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``.

    Ties beyond ``order`` are broken by the remaining columns, so the choice
    is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in payload],
    )
    picked = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One current version per ``Record_id``: latest load, then latest receipt.

    A null ``Received_at`` counts as the earliest.
    """
    order = [
        F.col("Load_id"),
        F.col("Received_at").isNotNull(),
        F.col("Received_at"),
    ]
    return latest_per_key(records, "Record_id", order)


def row_versions(df: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal) with how often each occurs, as ``_n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Record ids with more than one row: rows, distinct versions and load span."""
    versions = row_versions(records)
    return (
        versions.groupBy("Record_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("Load_id").alias("loads"),
            F.min("Load_id").alias("first_load"),
            F.max("Load_id").alias("last_load"),
        )
        .where(F.col("rows") > 1)
        .withColumn("exact_only", F.col("versions") == 1)
    )


def repeated_rows_per_load(records: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows and the exact repeats between them."""
    versions = row_versions(records)
    return (
        versions.groupBy("Load_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def late_arrivals(records: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per load: rows produced more than ``late_after_days`` before the load day."""
    lag = F.datediff(F.to_date("Load_day", "yyyyMMdd"), F.to_date("Received_at"))
    return (
        records.withColumn("_lag", lag)
        .groupBy("Load_id")
        .agg(
            F.max("Load_day").alias("Load_day"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_lag") > late_after_days).alias("late_rows"),
            F.max("_lag").cast("int").alias("max_lag_days"),
            F.count_if(F.col("Received_at").isNull()).alias("missing_received"),
        )
    )


def drop_reasons_per_load(
    records: DataFrame,
    columns: Iterable[str] = REQUIRED_COLUMNS,
    sentinel: str = MISSING_SENTINEL,
) -> DataFrame:
    """Per load and required column: rows with the sentinel text and real nulls.

    Counts are aggregated per load first; the unpivot runs over that small
    result.
    """
    cols = list(columns)
    aggs = []
    for c in cols:
        aggs.append(F.count_if(F.col(c).cast("string") == sentinel).alias(f"s_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    per_load = records.groupBy("Load_id").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"s_{c}").alias("sentinel_rows"),
                F.col(f"n_{c}").alias("null_rows"),
            )
            for c in cols
        ]
    )
    return (
        per_load.select("Load_id", F.explode(entries).alias("e"))
        .select("Load_id", "e.*")
        .where((F.col("sentinel_rows") > 0) | (F.col("null_rows") > 0))
    )


def sentinel_profile(records: DataFrame, sentinel: str = MISSING_SENTINEL) -> DataFrame:
    """Missing-value markers, empty and padded text for every string column.

    One pass computes all counts for all columns; the unpivot runs over the
    one-row result.
    """
    cols = [f.name for f in records.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"n{i}"),
            F.count_if(v == sentinel).alias(f"s{i}"),
            F.count_if(v.rlike(NULL_LIKE_PATTERN) & (v != sentinel)).alias(f"o{i}"),
            F.count_if(v == "").alias(f"e{i}"),
            F.count_if((v != "") & is_padded(v)).alias(f"p{i}"),
        ]
    totals = records.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"s{i}").alias("sentinels"),
                F.col(f"o{i}").alias("other_null_text"),
                F.col(f"e{i}").alias("empty"),
                F.col(f"p{i}").alias("padded"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return totals.select(F.explode(entries).alias("e")).select("e.*")


def amount_parse_audit(records: DataFrame) -> DataFrame:
    """Among kept rows, each amount text that is no number, with its rows."""
    return (
        records.where(kept_condition() & ~is_number_text("Credit_amount"))
        .groupBy(F.col("Credit_amount").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def float_precision_loss(records: DataFrame) -> DataFrame:
    """Kept rows whose 32-bit float amount differs from the exact decimal text."""
    exact = strip_ws("Credit_amount").try_cast(T.DecimalType(24, 6))
    amount = parse_number("Credit_amount", "float")
    rows = records.where(kept_condition() & is_number_text("Credit_amount")).select(
        "Record_id",
        "Load_id",
        "Credit_amount",
        amount.alias("amount_float"),
        exact.alias("exact"),
    )
    return rows.where(
        F.col("amount_float").cast("double") != F.col("exact").cast("double")
    ).withColumn(
        "difference", F.col("amount_float").cast("double") - F.col("exact").cast("double")
    )


def code_shape(column: str) -> F.Column:
    """The first shape class that applies to a coded value."""
    v = F.col(column)
    return (
        F.when(v.isNull(), "null")
        .when(v == MISSING_SENTINEL, "sentinel")
        .when(v == "", "empty")
        .when(is_padded(v), "padded")
        .when(v.rlike(r"^\p{Ll}"), "lower")
        .when(v.rlike(r"^[M-Z]"), "unmapped")
        .when(F.length(v) < 3, "short")
        .when(F.length(v) > 3, "long")
        .when(v.rlike(r"^[A-L][0-9]{2}$"), "valid")
        .otherwise("other")
    )


def code_shape_audit(records: DataFrame, columns=("Existing_account", "Purpose")) -> DataFrame:
    """Rows per coded column and shape class."""
    shapes = F.array(
        *[F.struct(F.lit(c).alias("column_name"), code_shape(c).alias("shape")) for c in columns]
    )
    return (
        records.select(F.explode(shapes).alias("s"))
        .groupBy("s.column_name", "s.shape")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def invalid_day_codes(cleansed: DataFrame) -> DataFrame:
    """Decoded day texts that are not a calendar day 01-31, with their rows."""
    return (
        cleansed.where(
            F.col("Days").isNotNull() & ~F.col("Days").rlike(r"^(0[1-9]|[12][0-9]|3[01])$")
        )
        .groupBy("Days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
