"""Reports over cleansed and landed credit records.

All reports are declarative aggregates. Spark aggregates partially on the map
side before each shuffle, so a customer or day that holds a large share of
the rows is pre-combined inside every task; distinct counts shuffle on the
pair (key, value), which spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import MONTH_ORDER
from ..functions.text import MISSING_SENTINEL, parse_whole_number
from ..schema import LABELLED_ATTRIBUTES
from .cleanse import kept_condition
from .joins import broadcast_if_small


def _amount() -> F.Column:
    return F.col("Credit_amount").cast("double")


def monthly_credit_totals(cleansed: DataFrame) -> DataFrame:
    """Rows and amount totals per decoded account month."""
    return cleansed.groupBy("Month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Credit_amount").alias("amount_rows"),
        F.sum(_amount()).alias("total_amount"),
    ).withColumn(
        "avg_amount",
        F.when(F.col("amount_rows") > 0, F.col("total_amount") / F.col("amount_rows")),
    )


def purpose_version_summary(cleansed: DataFrame) -> DataFrame:
    """Rows and amount totals per file month and version."""
    return cleansed.groupBy("File_month", "Version").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_amount()).alias("total_amount")
    )


def month_by_file_month_pivot(cleansed: DataFrame) -> DataFrame:
    """Account month against file month, one count column per month name.

    The pivot values are given, so Spark plans a single aggregation.
    """
    months = list(MONTH_ORDER)
    counts = (
        cleansed.where(F.col("Month").isin(months))
        .groupBy("Month")
        .pivot("File_month", months)
        .count()
    )
    return counts.select(
        "Month", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in months]
    )


def bad_rate_by_segment(cleansed: DataFrame) -> DataFrame:
    """Share of bad labels per file month and credit history, labelled rows only."""
    return (
        cleansed.where(F.col("Risk").isNotNull())
        .groupBy("File_month", "Credit_history")
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if(F.col("Risk") == 2).alias("bad"),
        )
        .withColumn("bad_rate", F.col("bad") / F.col("labelled"))
    )


# Applicant age bands: label and inclusive lower and upper age.
AGE_BANDS = (("18-25", 18, 25), ("26-35", 26, 35), ("36-50", 36, 50), ("51-65", 51, 65), ("66+", 66, 120))


def age_band(column: str = "Age") -> F.Column:
    """Age band of an age text; ``invalid`` when it is no whole number in 18-120."""
    age = parse_whole_number(column, "int")
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("invalid")


def age_band_summary(cleansed: DataFrame) -> DataFrame:
    """Rows, amounts and bad rate per applicant age band."""
    return (
        cleansed.groupBy(age_band().alias("age_band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(_amount()).alias("total_amount"),
            F.count_if(F.col("Risk") == 2).alias("_bad"),
            F.count("Risk").alias("_labelled"),
        )
        .select(
            "age_band",
            "rows",
            "total_amount",
            F.when(F.col("_labelled") > 0, F.col("_bad") / F.col("_labelled")).alias("bad_rate"),
        )
    )


def customer_exposure(current_kept: DataFrame) -> DataFrame:
    """Per customer: records, total amount, bad and labelled records, receipt span.

    ``current_kept`` holds cleansed current versions (one per record id).
    """
    return current_kept.groupBy("Customer_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(_amount()).alias("total_amount"),
        F.count_if(F.col("Risk") == 2).alias("bad_records"),
        F.count("Risk").alias("labelled_records"),
        F.min("Received_at").alias("first_received"),
        F.max("Received_at").alias("last_received"),
    )


def top_customers(exposure: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the largest total amount, ranked 1..n.

    Sort and limit plan as a per-task top-n followed by one small merge.
    """
    order = [F.col("total_amount").desc_nulls_last(), F.col("Customer_id").asc()]
    top = exposure.where(F.col("Customer_id").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Customer_id",
        "records",
        "total_amount",
    )


def daily_load_summary(records: DataFrame) -> DataFrame:
    """Per landing day: loads, raw rows, rows kept and dropped, distinct records."""
    return (
        records.groupBy("Load_day")
        .agg(
            F.count_distinct("Load_id").alias("loads"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(kept_condition()).alias("kept_rows"),
            F.count_distinct("Record_id").alias("distinct_records"),
        )
        .select(
            "Load_day",
            "loads",
            "raw_rows",
            "kept_rows",
            (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
            "distinct_records",
        )
    )


def cumulative_rows_by_day(records: DataFrame) -> DataFrame:
    """Landed and kept rows per day with running totals in day order.

    The running sum runs over the per-day aggregate, one row per calendar day.
    """
    daily = records.groupBy("Load_day").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept_condition()).alias("kept_rows")
    )
    running = Window.orderBy("Load_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "Load_day",
        "raw_rows",
        "kept_rows",
        F.sum("raw_rows").over(running).alias("cumulative_raw"),
        F.sum("kept_rows").over(running).alias("cumulative_kept"),
    )


def customer_first_last_seen(records: DataFrame) -> DataFrame:
    """Per customer: rows, records, loads and the first and last receipt and day."""
    return (
        records.where(F.col("Customer_id").isNotNull())
        .groupBy("Customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("Record_id").alias("records"),
            F.count_distinct("Load_id").alias("loads"),
            F.min("Received_at").alias("first_received"),
            F.max("Received_at").alias("last_received"),
            F.min("Load_day").alias("first_load_day"),
            F.max("Load_day").alias("last_load_day"),
        )
    )


def amount_quantiles_by_month(cleansed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per month.

    ``percentile_approx`` merges mergeable sketches, so a hot month is
    summarised inside each task; rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx(_amount(), [0.5, 0.9, 0.99], accuracy)
    return (
        cleansed.where(F.col("Credit_amount").isNotNull())
        .groupBy("Month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "Month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_customers_per_day(
    records: DataFrame, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Estimated distinct customers per landing day.

    A HyperLogLog++ sketch per day gives the estimate; days whose estimate is
    at most ``exact_below`` are recounted exactly, which costs only the rows
    of those small days.
    """
    approx = records.groupBy("Load_day").agg(
        F.approx_count_distinct("Customer_id", rsd).alias("approx")
    )
    small_days = approx.where(F.col("approx") <= exact_below).select("Load_day")
    exact = (
        records.join(small_days, "Load_day", "left_semi")
        .groupBy("Load_day")
        .agg(F.count_distinct("Customer_id").alias("exact"))
    )
    return approx.join(exact, "Load_day", "left").select(
        "Load_day", F.coalesce("exact", "approx").cast("bigint").alias("customers")
    )


def sample_by_month(
    cleansed: DataFrame, fraction: float | Mapping[str, float] = 0.01, seed: int = 42, place: str | None = None
) -> DataFrame:
    """Keep each row independently with its month's probability.

    ``fraction`` is one probability for every month or a map from month to
    probability (months not in the map are not sampled). A row's values and the
    seed alone decide, so the same seed returns the same rows however tasks read the
    input. Rows equal in every column are kept or left out together, unless the
    column ``place`` tells them apart (see ``sources.tables.read_placed``); it isn't returned.
    """
    if isinstance(fraction, Mapping):
        p = None
        for month, f in fraction.items():
            cond = F.col("Month") == month
            p = F.when(cond, f) if p is None else p.when(cond, f)
        p = F.lit(0.0) if p is None else p.otherwise(0.0)
    else:
        p = F.lit(float(fraction))
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in cleansed.columns)), 11)
    sample = cleansed.where(drawn / float(1 << 53) < p)
    return sample.drop(place) if place else sample


def decode_with_code_labels(
    cleansed: DataFrame, code_labels: DataFrame, attributes=LABELLED_ATTRIBUTES
) -> DataFrame:
    """Attach the dictionary label of each coded attribute as ``<name>_label``.

    Matching is exact (case and spaces matter). The dictionary is checked for
    size once and then broadcast, so the nine lookups are map-side joins in a
    single stage with no shuffle of the records.
    """
    labels = code_labels.groupBy("Attribute", "Code").agg(F.min("Label").alias("Label"))
    labels = broadcast_if_small(labels)
    out = cleansed.select("Record_id", "Load_id", *attributes)
    for a in attributes:
        side = labels.where(F.col("Attribute") == a).select(
            F.col("Code").alias(f"_code_{a}"), F.col("Label").alias(f"{a}_label")
        )
        out = out.join(side, out[a] == side[f"_code_{a}"], "left").drop(f"_code_{a}")
    return out.select("Record_id", "Load_id", *[f"{a}_label" for a in attributes])


def code_label_coverage(
    records: DataFrame, code_labels: DataFrame, attributes=LABELLED_ATTRIBUTES
) -> DataFrame:
    """Codes in the records that the dictionary does not know, with occurrences.

    The month letter of both coded columns is checked as attribute
    ``month_letter``. Nulls, empty text and the sentinel are not checked.
    Occurrences are counted before the anti join, so only distinct codes meet
    the dictionary.
    """
    pairs = [F.struct(F.lit(a).alias("attribute"), F.col(a).alias("code"), F.col(a).alias("v")) for a in attributes]
    pairs += [
        F.struct(
            F.lit("month_letter").alias("attribute"),
            F.substring(F.col(c), 1, 1).alias("code"),
            F.col(c).alias("v"),
        )
        for c in ("Existing_account", "Purpose")
    ]
    values = records.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    checked = values.where(
        F.col("v").isNotNull() & (F.col("v") != "") & (F.col("v") != MISSING_SENTINEL)
    )
    counts = checked.groupBy("attribute", "code").agg(F.count(F.lit(1)).alias("rows"))
    known = code_labels.select(F.col("Attribute").alias("attribute"), F.col("Code").alias("code"))
    return counts.join(broadcast_if_small(known), ["attribute", "code"], "left_anti")


def load_amount_drift(
    cleansed: DataFrame, trailing_days: int = 7, tolerance: float = 0.25
) -> DataFrame:
    """Per load: its mean cleansed amount against the trailing landing days.

    The trailing mean covers rows landed in the ``trailing_days`` days before
    the load's day (not the day itself). Daily sums and counts are computed
    first, so the range window runs over one row per day. ``drifted`` marks
    loads whose mean differs from the trailing mean by more than
    ``tolerance`` (relative); it is null when there is no trailing data.
    """
    amounts = cleansed.where(F.col("Credit_amount").isNotNull()).withColumns(
        {"_amount": _amount(), "_day": F.unix_date(F.to_date("Load_day", "yyyyMMdd"))}
    )
    per_load = amounts.groupBy("Load_id", "Load_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_amount").alias("mean_amount"),
        F.percentile_approx("_amount", 0.5, 10_000).alias("p50_amount"),
    )
    daily = amounts.groupBy("Load_day", "_day").agg(
        F.sum("_amount").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("_day").rangeBetween(-trailing_days, -1)
    trailing = daily.select(
        "Load_day",
        F.sum("_sum").over(before).alias("_tsum"),
        F.sum("_n").over(before).alias("trailing_rows"),
    )
    joined = per_load.join(trailing, "Load_day", "left")
    trailing_mean = F.col("_tsum") / F.col("trailing_rows")
    return joined.select(
        "Load_id",
        "Load_day",
        "rows",
        "mean_amount",
        "p50_amount",
        trailing_mean.alias("trailing_mean"),
        F.coalesce("trailing_rows", F.lit(0)).cast("bigint").alias("trailing_rows"),
        (F.abs(F.col("mean_amount") / trailing_mean - 1) > tolerance).alias("drifted"),
    )
