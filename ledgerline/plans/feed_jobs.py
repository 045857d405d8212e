"""Partner-feed jobs: read CSV files by their own headers, quarantine bad lines,
cleanse the records, and profile the files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import landing
from ..operators.cleanse import cleanse_credit
from ..sources.files import csv_append
from ..sources.tables import read_table
from ..sources.text import read_lines


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of every CSV file under ``root`` (``File_key, Line_no``, record columns)."""
    return landing.read_records(read_lines(spark, root))


def quarantine_feed(spark: SparkSession, root: str) -> DataFrame:
    """Malformed lines of the CSV files under ``root``, with their reason."""
    return landing.quarantine_lines(read_lines(spark, root))


def run_feed_cleanse(
    spark: SparkSession, root: str, output: str, quarantine: str
) -> DataFrame:
    """Whole file-to-file job for the partner feed.

    Reads the CSV files under ``root`` with the declared record schema (no
    inference), appends malformed lines with file key, line number and reason
    to ``quarantine`` (Parquet), cleanses the records and appends them as CSV
    to ``output``. Returns the cleansed records as a lazy DataFrame.

    Lines are read and parsed once; the parsed lines stay on the executors'
    disks for both outputs and the returned records.
    """
    parsed = landing.classify_lines(read_lines(spark, root)).drop("_clean", "_header", "_fields")
    parsed = parsed.where(F.col("_outcome") != "skipped").persist(StorageLevel.DISK_ONLY)
    landing.quarantined_of(parsed).write.mode("append").parquet(quarantine)
    cleansed = cleanse_credit(landing.records_of(parsed))
    csv_append(cleansed, output)
    return cleansed


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines stored as a table; rows repeating a (file, line number) are one line."""
    return read_table(spark, tables_dir, "landing_lines").dropDuplicates(["File_key", "Line_no"])


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.quarantine_lines(landing_lines(spark, tables_dir))


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.file_profile(landing_lines(spark, tables_dir))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.header_drift(landing_lines(spark, tables_dir))
