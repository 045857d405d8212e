"""Operators over a storage listing: one row per listed object.

A listing has ``Bucket, Object_key, Size_bytes, Last_modified`` (and more).
Keys start with a day folder ``yyyyMMdd/``; an older layout used
``dtyyyyMMdd/``. Listings may repeat an object; repeats count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .records import latest_per_key

# Bucket of landed CSV files; other buckets hold Parquet data files.
LANDING_BUCKET = "credit-landing-in"
# Bucket of ledger files.
LEDGER_BUCKET = "credit-load-log"


def objects(listing: DataFrame) -> DataFrame:
    """One row per object (``Bucket``, ``Object_key``); listing repeats collapse."""
    return listing.dropDuplicates(["Bucket", "Object_key"])


def first_segment(key: str = "Object_key") -> Column:
    """Text before the first slash of a key."""
    return F.substring_index(F.col(key), "/", 1)


def folder_day(key: str = "Object_key", require_date: bool = True) -> Column:
    """Day of an object: its first path segment without a leading ``dt``.

    With ``require_date`` the result is null unless that is eight digits.
    """
    day = F.regexp_replace(first_segment(key), r"^dt", "")
    return F.when(day.rlike(r"^[0-9]{8}$"), day) if require_date else day


def is_data_file(landing_bucket: str = LANDING_BUCKET) -> Column:
    """Data files: ``.csv`` keys in the landing bucket, ``.parquet`` elsewhere."""
    key = F.col("Object_key")
    return F.when(F.col("Bucket") == landing_bucket, key.endswith(".csv")).otherwise(
        key.endswith(".parquet")
    )


def file_manifest(listing: DataFrame, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """Per bucket and day: data files, their bytes and latest change, and strays."""
    objs = objects(listing).withColumn("day", folder_day()).where(F.col("day").isNotNull())
    data = is_data_file(landing_bucket)
    return objs.groupBy("Bucket", "day").agg(
        F.count_if(data).alias("files"),
        F.coalesce(F.sum(F.when(data, F.col("Size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~data).alias("strays"),
        F.max(F.when(data, F.col("Last_modified"))).alias("last_modified"),
    )


def ledger_files(listing: DataFrame, ledger_bucket: str = LEDGER_BUCKET) -> DataFrame:
    """The ledger's Parquet files, one row per object."""
    return objects(listing).where(
        (F.col("Bucket") == ledger_bucket) & F.col("Object_key").endswith(".parquet")
    )


def latest_ledger_file(listing: DataFrame, ledger_bucket: str = LEDGER_BUCKET) -> DataFrame:
    """Per ledger day folder: the last file in name order, and its file name."""
    files = ledger_files(listing, ledger_bucket).select(
        folder_day(require_date=False).alias("day"), "Object_key", "Size_bytes", "Last_modified"
    )
    last = latest_per_key(files, "day", [F.col("Object_key")])
    return last.select(
        "day",
        "Object_key",
        F.substring_index("Object_key", "/", -1).alias("file_name"),
        "Size_bytes",
        "Last_modified",
    )


def stray_objects(listing: DataFrame, landing_bucket: str = LANDING_BUCKET) -> DataFrame:
    """Objects that are no data file of their bucket, or sit in a ``dtyyyyMMdd`` folder."""
    kind = F.when(~is_data_file(landing_bucket), "wrong_type").when(
        first_segment().rlike(r"^dt[0-9]{8}$"), "old_folder"
    )
    return (
        objects(listing)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("Bucket", "Object_key", "kind", "Size_bytes", "Last_modified")
    )


def ledger_files_vs_rows(
    listing: DataFrame, ledger: DataFrame, ledger_bucket: str = LEDGER_BUCKET
) -> DataFrame:
    """Per day folder: ledger files in storage against ledger rows recorded there."""
    files = (
        ledger_files(listing, ledger_bucket)
        .select(folder_day(require_date=False).alias("dt"))
        .groupBy("dt")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    rows = ledger.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loadid").alias("loads")
    )
    joined = files.join(rows, "dt", "full_outer")
    return joined.select(
        "dt",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("files", "rows", "loads")],
    )


def last_file(manifest: DataFrame, group: str = "dt", path: str = "path") -> DataFrame:
    """Per ``group``: the manifest row with the greatest ``path`` (name order, not
    age), with ``file_name`` split off after the last slash."""
    last = latest_per_key(manifest, group, [F.col(path)])
    return last.withColumn("file_name", F.substring_index(F.col(path), "/", -1))
