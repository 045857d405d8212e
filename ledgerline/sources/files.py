"""CSV and Parquet datasets: scans, appends and day-partitioned layouts.

Paths are any Hadoop filesystem URI. Writes never coalesce a data table into
one file; every task writes its own part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..schema import APPLICATION_SCHEMA

# CSV options used on both sides of a round trip: RFC 4180 quoting (a quote
# inside a quoted field is doubled) and timestamps to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Extra options for reading: a header that does not match the declared schema
# fails the read instead of silently assigning columns by position.
CSV_READ_OPTIONS = {"enforceSchema": "false", "mode": "FAILFAST"}


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet files under ``path`` read with ``schema``; no rows when it is missing."""
    try:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    With ``schema`` no inference pass runs and the header is checked against
    it; without it types are inferred, which costs an extra pass. Files are
    split across tasks unless ``multiline`` is set, which is needed only when
    quoted fields hold line breaks (each file is then read by one task).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        return reader.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


# Extra options for writing: keep white space at the ends of values, so text
# such as " NULL" reads back exactly and the cleanse treats it the same way. A file
# with line breaks in its values is read by one task, so files hold only so many rows.
CSV_WRITE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "200000",
}


def csv_append(df: DataFrame, path: str) -> None:
    """Append ``df`` as CSV part files with a header; a rerun adds the rows again."""
    df.write.mode("append").options(**CSV_OPTIONS).options(**CSV_WRITE_OPTIONS).csv(path)


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each partition brought together, to be written in that layout.

    A writing task sorts its rows by partition. Here tasks get about equal shares, large
    partitions being split, so what one sorts doesn't grow with the input files, and a
    partition gets as few files as its size needs.
    """
    return df.hint("rebalance", *partition_by)


def parquet_append_partitioned(
    df: DataFrame, root: str, partition_by: str | list[str] = "dt"
) -> None:
    """Append ``df`` to a Parquet dataset partitioned by ``partition_by``.

    Existing files are never replaced, so earlier appends stay.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    by_partition(df, cols).write.mode("append").partitionBy(*cols).parquet(root)


def parquet_dated_append(df: DataFrame, root: str, day, column: str = "dt") -> None:
    """Append ``df`` under the day folder ``<root>/<column>=yyyyMMdd``.

    ``day`` is a ``yyyyMMdd`` text, a date, or the name of a column holding
    ``yyyyMMdd`` texts (then each row goes to its own day).
    """
    from ..functions.dates import folder_day

    if isinstance(day, str) and day in df.columns:
        out = df.withColumn(column, F.col(day))
    else:
        out = df.withColumn(column, F.lit(folder_day(day)))
    parquet_append_partitioned(out, root, column)


def parquet_dated_scan(
    spark: SparkSession,
    root: str,
    day: str,
    prefix: str = "dt=",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one day's Parquet files from ``<root>/<prefix><day>/``.

    ``prefix`` is ``dt=`` for partitioned datasets, ``""`` for plain
    ``yyyyMMdd`` folders and ``dt`` for the older ``dtyyyyMMdd`` folders.

    Only that folder is listed and read, so the cost does not grow with the
    number of days kept. Files that are not ``*.parquet`` are skipped and left
    in place.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{prefix}{day}")


def parquet_dataset_scan(
    spark: SparkSession, root: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a partitioned Parquet dataset; ``schema`` fixes partition column types."""
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    root: str,
    day,
    schema: T.StructType,
    column: str = "dt",
) -> DataFrame:
    """Convert a CSV table to Parquet under the day folder ``<column>=yyyyMMdd``.

    The CSV is read with the declared ``schema``, so texts such as
    ``01-02-2024`` keep their zeros. Returns the written day read back.
    """
    from ..functions.dates import folder_day

    df = csv_scan(spark, src, schema)
    parquet_dated_append(df, root, day, column)
    full = T.StructType(schema.fields + [T.StructField(column, T.StringType(), True)])
    return parquet_dataset_scan(spark, root, full).where(F.col(column) == folder_day(day))


def file_listing(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Per data file of a Parquet dataset: path, name, size and row count.

    Built from the file metadata column, so it runs on the executors and
    lists files that hold at least one row.
    """
    df = parquet_dataset_scan(spark, root, schema)
    return df.groupBy(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_size").alias("size"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def file_manifest(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    day: str | None = None,
    column: str = "dt",
) -> DataFrame:
    """Per data file of a day-partitioned Parquet dataset: day, path, name, size, rows.

    ``schema`` includes the day column ``column``; with ``day`` only that
    day's folder is read (partition pruning). Files without rows are not
    listed, since the listing comes from the rows' file metadata.
    """
    df = parquet_dataset_scan(spark, root, schema)
    if day is not None:
        df = df.where(F.col(column) == day)
    return df.groupBy(
        F.col(column).alias("day"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_size").alias("size"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def read_source(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Records at ``source``: Parquet (or another file format) or CSV with a header."""
    if source_format == "csv":
        return csv_scan(spark, source, schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.format(source_format).load(source)


def read_records(spark: SparkSession, source: str, source_format: str = "parquet") -> DataFrame:
    """Credit records at ``source``, with the declared types whatever a CSV file's values look like.

    Columns are matched by their header names. Text that is no number of the
    declared type becomes null; undeclared columns stay text.
    """
    if source_format != "csv":
        return read_source(spark, source, source_format)
    rows = spark.read.options(**CSV_OPTIONS).csv(source)
    types = {field.name: field.dataType for field in APPLICATION_SCHEMA.fields}
    return rows.withColumns({c: F.col(c).try_cast(types[c]) for c in rows.columns if c in types})
