"""Publishing datasets as named catalog tables and querying them with SQL."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .files import by_partition

# Partitions changed by one statement.
PARTITIONS_AT_ONCE = 1000


def batched(items: Iterable[str], size: int) -> Iterator[list[str]]:
    """Lists of up to ``size`` items."""
    items = iter(items)
    while batch := list(islice(items, size)):
        yield batch


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` when it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: tuple[str, ...] | list[str] = (),
    fmt: str = "parquet",
    database_location: str | None = None,
) -> None:
    """Register an external table ``db.table`` over the files at ``path``.

    Give the schema explicitly so texts such as ``07`` are not turned into
    numbers by partition inference; without it the files' own schema is used.
    Partitions present under ``path`` are made visible; call
    :func:`refresh_partitions` after each later load.
    """
    create_table(spark, name, path, schema, partition_by, fmt, database_location)
    refresh_partitions(spark, name, bool(partition_by))


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType | None = None,
    partition_by: tuple[str, ...] | list[str] = (),
    fmt: str = "parquet",
    database_location: str | None = None,
) -> None:
    """Create the external table of :func:`register_table` if it is missing; its partitions are not visible yet."""
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    if "." in name:
        ensure_database(spark, name.split(".")[0], database_location)
    parts = list(partition_by)
    if not spark.catalog.tableExists(name):
        fields = [f for f in schema.fields if f.name not in parts] + [
            schema[p] for p in parts
        ]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        spark.sql(
            f"CREATE TABLE {_quote(name)} ({cols}) USING {fmt}{partitioned} LOCATION '{path}'"
        )


def refresh_partitions(spark: SparkSession, name: str, partitioned: bool = True) -> None:
    """Make partitions added under a table's folder visible to queries."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def show_partitions(spark: SparkSession, name: str, path: str, wanted: Iterable[dict[str, str | int]]) -> None:
    """Make exactly the ``wanted`` partitions of an external table visible.

    Each is given by its partition columns' values and lies in the usual folder below
    ``path``. Only the catalog changes; no file is read, written or removed.
    """
    there = {row[0] for row in spark.sql(f"SHOW PARTITIONS {_quote(name)}").collect()}
    wanted = {"/".join(f"{key}={value}" for key, value in part.items()): part for part in wanted}

    def specs(folders: Iterable[str], parts: dict[str, dict]) -> Iterator[str]:
        for folder in sorted(folders):
            yield "PARTITION (" + ", ".join(f"`{key}` = '{value}'" for key, value in parts[folder].items()) + ")"

    gone = {folder: dict(item.split("=", 1) for item in folder.split("/")) for folder in there - set(wanted)}
    for batch in batched(specs(gone, gone), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {_quote(name)} DROP IF EXISTS {', '.join(batch)}")
    for batch in batched(specs(set(wanted) - there, wanted), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {' '.join(batch)}")
    spark.catalog.refreshTable(name)


def publish(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    name: str,
    partition_by: tuple[str, ...] | list[str] = (),
    database_location: str | None = None,
) -> DataFrame:
    """Append ``df`` to the dataset at ``path`` and (re)register it as ``name``.

    Returns the table read by name, with columns in ``df``'s order.
    """
    rows = by_partition(df, partition_by) if partition_by else df
    rows.write.mode("append").format("parquet").partitionBy(*partition_by).save(path)
    register_table(spark, name, path, df.schema, partition_by, "parquet", database_location)
    return spark.table(name).select(*df.columns)


def query_table(
    spark: SparkSession, name: str, sql: str | None = None, limit: int = 10
) -> DataFrame:
    """Preview ``limit`` rows of a table, or run ad hoc SQL typed by a user."""
    if sql is None:
        return spark.table(name).limit(limit)
    return spark.sql(sql)
