"""CSV and Parquet round trips, day folders, catalog publishing and file listings."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import explain_text, normalize
from ledgerline.operators.cleanse import cleanse_credit
from ledgerline.plans.cleanse_jobs import publish_cleansed, run_cleanse
from ledgerline.schema import STORED_LEDGER_SCHEMA
from ledgerline.sources import catalog
from ledgerline.sources.files import (
    csv_append,
    csv_scan,
    csv_to_parquet,
    file_listing,
    parquet_append_partitioned,
    parquet_dataset_scan,
    parquet_dated_scan,
)


def _trimmed(rows):
    out = []
    for r in rows:
        out.append(tuple((v.strip() or None) if isinstance(v, str) else v for v in r))
    return normalize(out)


def test_csv_append_twice_reads_back_both(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/odd/applications.parquet")
    cleansed = cleanse_credit(apps)
    csv_append(cleansed, workdir)
    csv_append(cleansed, workdir)
    back = csv_scan(spark, workdir, cleansed.schema, multiline=True)
    assert back.schema == cleansed.schema
    expected = cleansed.collect()
    assert _trimmed(back.collect()) == _trimmed(expected + expected)


def test_cleanse_job_reads_csv_with_schema(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet")
    csv_append(apps, f"{workdir}/in")
    out = run_cleanse(spark, f"{workdir}/in", f"{workdir}/out", "csv", apps.schema)
    # CSV keeps white space but reads an empty text back as null.
    as_read = apps.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in apps.dtypes]
    )
    assert _trimmed(out.collect()) == _trimmed(cleanse_credit(as_read).collect())
    again = csv_scan(spark, f"{workdir}/out", out.schema)
    assert again.count() == out.count()


def test_dated_scan_reads_one_day_in_every_layout(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet")
    day = apps.orderBy("Load_id").first()["Load_day"]
    expected = normalize(apps.where(F.col("Load_day") == day).collect())
    parquet_append_partitioned(apps.withColumn("dt", F.col("Load_day")), f"{workdir}/a", "dt")
    for prefix in ("", "dt"):
        apps.where(F.col("Load_day") == day).write.parquet(f"{workdir}/{prefix or 'p'}/{prefix}{day}")
    stray = f"{workdir}/a/dt={day}/closing_note.txt"
    with open(stray, "w") as fh:
        fh.write("made up for the test\n")
    layouts = [(f"{workdir}/a", "dt="), (f"{workdir}/p", ""), (f"{workdir}/dt", "dt")]
    for root, prefix in layouts:
        got = parquet_dated_scan(spark, root, day, prefix, apps.schema)
        assert normalize(got.collect()) == expected
    assert os.path.exists(stray)


def test_partitioned_append_keeps_earlier_rows_and_prunes(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet").withColumn("dt", F.col("Load_day"))
    parquet_append_partitioned(apps.where(F.col("Load_id") % 2 == 1), workdir, "dt")
    parquet_append_partitioned(apps, workdir, "dt")
    schema = T.StructType(apps.schema.fields)
    back = parquet_dataset_scan(spark, workdir, schema)
    odd = apps.where(F.col("Load_id") % 2 == 1).count()
    assert back.count() == apps.count() + odd
    assert back.where(F.col("dt") != F.col("Load_day")).count() == 0
    day = apps.first()["dt"]
    assert "PartitionFilters: [isnotnull(dt" in explain_text(back.where(F.col("dt") == day))


def test_ledger_csv_to_parquet_keeps_text_dates(spark, data_dir, workdir):
    ledger = spark.read.parquet(f"{data_dir}/odd/load_log.parquet")
    ledger.write.option("header", "true").csv(f"{workdir}/csv")
    back = csv_to_parquet(spark, f"{workdir}/csv", f"{workdir}/pq", "20230421", STORED_LEDGER_SCHEMA, "day")
    assert back.columns == list(STORED_LEDGER_SCHEMA.fieldNames()) + ["day"]
    expected = [tuple(r) + ("20230421",) for r in ledger.collect()]
    assert normalize(back.collect()) == normalize(expected)


def test_publish_and_refresh_partitions(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet")
    cleansed = cleanse_credit(apps)
    first_day = apps.agg(F.min("Load_day")).first()[0]
    name = "credit_test.cleansed_publish"
    part1 = cleansed.where(F.col("Load_day") == first_day)
    publish_cleansed(spark, part1, f"{workdir}/t", name)
    assert spark.table(name).count() == part1.count()
    table = publish_cleansed(spark, cleansed.where(F.col("Load_day") != first_day), f"{workdir}/t", name)
    assert table.columns == cleansed.columns
    assert normalize(table.collect()) == normalize(cleansed.collect())
    preview = catalog.query_table(spark, name, limit=3)
    assert preview.count() == 3
    spark.sql(f"DROP TABLE {name}")


def test_file_listing_counts_rows(spark, data_dir, workdir):
    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet").withColumn("dt", F.col("Load_day"))
    root = f"{workdir}/data"
    apps.repartition(2).write.option("maxRecordsPerFile", 100).partitionBy("dt").parquet(root)
    listing = file_listing(spark, root, T.StructType(apps.schema.fields))
    assert listing.agg(F.sum("rows")).first()[0] == apps.count()
    assert listing.where(F.col("rows") > 100).count() == 0


def test_file_manifest_per_day_and_last_file(spark, data_dir, workdir):
    from ledgerline.operators.listing import last_file
    from ledgerline.sources.files import file_manifest

    apps = spark.read.parquet(f"{data_dir}/sf0.001/applications.parquet").withColumn("dt", F.col("Load_day"))
    root = f"{workdir}/data"
    apps.repartition("dt").write.option("maxRecordsPerFile", 100).partitionBy("dt").parquet(root)
    schema = T.StructType(apps.schema.fields)
    manifest = file_manifest(spark, root, schema)
    per_day = {r[0]: r[1] for r in apps.groupBy("dt").count().collect()}
    files = {r[0]: (r[1], r[2]) for r in manifest.groupBy("day").agg(F.count("*"), F.sum("rows")).collect()}
    for day, n in per_day.items():
        assert files[day] == (math.ceil(n / 100), n)
    last = {r["day"]: r for r in last_file(manifest, "day", "path").collect()}
    for day in per_day:
        names = sorted(r["path"] for r in manifest.where(F.col("day") == day).collect())
        assert last[day]["path"] == names[-1]
        assert last[day]["file_name"] == names[-1].rsplit("/", 1)[-1]
    one = next(iter(per_day))
    assert file_manifest(spark, root, schema, day=one).select("day").distinct().count() == 1


def test_csv_files_stay_small_enough_for_one_task(spark, workdir):
    rows = spark.range(450_000, numPartitions=1).withColumn("note", F.lit("two\nlines"))
    csv_append(rows, f"{workdir}/csv")
    found = csv_scan(spark, f"{workdir}/csv", rows.schema, multiline=True)
    sizes = [r["count"] for r in found.groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 450_000 and max(sizes) <= 200_000


def _scattered(spark):
    """Rows of two days, both in each of eight tasks."""
    return spark.range(0, 400, 1, 8).select("id", F.concat(F.lit("2024010"), F.col("id") % 2 + 1).alias("dt"))


def test_append_brings_the_rows_of_a_day_together(spark, workdir):
    parquet_append_partitioned(_scattered(spark), workdir, "dt")
    back = spark.read.parquet(workdir)
    assert len(back.inputFiles()) == 2
    assert back.count() == 400


def test_publish_brings_the_rows_of_a_partition_together(spark, workdir):
    table = catalog.publish(spark, _scattered(spark), f"{workdir}/days", f"days_{os.path.basename(workdir)[4:].lower()}", ["dt"])
    assert len(table.inputFiles()) == 2
    assert table.count() == 400
