"""File-to-file cleanse jobs and publishing of the cleansed dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import cleanse_credit
from ..schema import CLEANSED_SCHEMA, cleansed_schema
from ..sources import catalog
from ..sources.files import csv_append, csv_scan, read_source
from ..sources.tables import read_table, scratch_dir, shared_dir


def run_cleanse(
    spark: SparkSession, source: str, output: str, source_format: str = "parquet", schema=None
) -> DataFrame:
    """Cleanse the records at ``source`` and append them as CSV to ``output``.

    ``source_format`` is ``parquet`` or ``csv`` (read with ``schema`` when
    given). The cleanse is one narrow stage from scan to write. A rerun
    appends its rows again; nothing is deduplicated. Returns the cleansed
    rows as a lazy DataFrame over the source.
    """
    cleansed = cleanse_credit(read_source(spark, source, source_format, schema))
    csv_append(cleansed, output)
    return cleansed


def cleanse_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse the landed records and append them as CSV to a fresh folder."""
    from ..sources.tables import table_path

    output = scratch_dir(spark, "cleanse_credit")
    return run_cleanse(spark, table_path(tables_dir, "applications"), output)


def csv_append_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cleansed rows twice to one CSV folder and read it back typed."""
    cleansed = cleanse_credit(read_table(spark, tables_dir, "applications"))
    folder = scratch_dir(spark, "csv_roundtrip")
    csv_append(cleansed, folder)
    csv_append(cleansed, folder)
    # Free-text remarks may hold line breaks; each part file is one task's
    # output, so reading whole files keeps the parallelism of the write.
    schema = cleansed_schema(read_table(spark, tables_dir, "applications").schema)
    return csv_scan(spark, folder, schema, multiline=True)


# Database of published tables.
PUBLISH_DATABASE = "credit"


def publish_cleansed(
    spark: SparkSession, cleansed: DataFrame, path: str, name: str
) -> DataFrame:
    """Write cleansed rows partitioned by ``Load_day`` and publish them as ``name``.

    The table schema is the DataFrame's, so ``Days``, ``Version`` and
    ``Load_day`` stay text. Partitions are recovered after each write, so a
    later load's day shows up in the table.
    """
    db_location = f"{shared_dir(spark)}/warehouse/{name.split('.')[0]}.db" if "." in name else None
    return catalog.publish(spark, cleansed, path, name, ["Load_day"], db_location)


def _published(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    cleansed = cleanse_credit(read_table(spark, tables_dir, "applications"))
    folder = scratch_dir(spark, job)
    name = f"{PUBLISH_DATABASE}.cleansed_{folder.rsplit('-', 1)[-1]}"
    return publish_cleansed(spark, cleansed, f"{folder}/cleansed", name), name


def publish_cleansed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the cleansed landed records; returns the table read by name."""
    table, _ = _published(spark, tables_dir, "publish")
    return table


def preview_cleansed_table(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Publish, then preview the first ``n`` rows by record id, load id, receipt."""
    _, name = _published(spark, tables_dir, "preview")
    order = [
        F.col("Record_id").asc(),
        F.col("Load_id").asc(),
        F.col("Received_at").asc_nulls_last(),
    ]
    cols = CLEANSED_SCHEMA.fieldNames()
    return spark.table(name).orderBy(*order).limit(n).select(*cols)


# An example of the ad hoc SQL a user types against the published table:
# totals per decoded month, as the monthly report reads them.
EXAMPLE_AD_HOC_SQL = """
SELECT Month, count(*) AS rows, sum(CAST(Credit_amount AS DOUBLE)) AS total_amount
FROM {table}
GROUP BY Month
ORDER BY Month
"""


def ad_hoc_sql_on_published_table(
    spark: SparkSession, tables_dir: str, sql: str = EXAMPLE_AD_HOC_SQL
) -> DataFrame:
    """Publish the cleansed records and run user SQL on the table (``{table}``)."""
    _, name = _published(spark, tables_dir, "ad_hoc")
    return catalog.query_table(spark, name, sql.format(table=name))
