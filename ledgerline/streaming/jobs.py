"""Structured Streaming jobs over landed record files.

Landed files arrive in a folder; each job reads them as a file stream with a
declared schema and keeps its progress (and any aggregation state) in a
checkpoint folder, so a stopped job resumes where it left off without losing
or repeating input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import parse_number
from ..operators.cleanse import cleanse_credit, kept_condition
from ..operators.joins import lookup_join
from ..schema import APPLICATION_SCHEMA


def landed_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType = APPLICATION_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Landed Parquet files as a stream; oldest files first.

    ``files_per_batch`` bounds a micro-batch; without it a batch takes all new files.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


# State store for queries whose state grows with the data: RocksDB keeps it
# on local disk with bounded memory and checkpoints it incrementally.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Commit each batch as a change log rather than a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting all rows of the state would look each one up once more when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(writer, available_now: bool, spark: SparkSession | None = None, settings=None) -> StreamingQuery:
    """Start a query; ``settings`` apply to this query only.

    A query copies the session settings when it starts, so they are set just
    for the start and then restored.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    if not settings:
        return writer.start()
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_stream_cleanse(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Cleanse landed records continuously and append kept rows to ``output``.

    The Parquet file sink commits each micro-batch through its own log, so
    after a restart from ``checkpoint`` every kept row is in ``output`` once.
    """
    cleansed = cleanse_credit(landed_stream(spark, landing, files_per_batch=files_per_batch))
    writer = (
        cleansed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .option("path", output)
    )
    return _run(writer, available_now)


def start_load_monitor(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Running per-load counts of landed, kept and dropped rows.

    The per-load aggregate lives in the checkpointed state store; after every
    micro-batch the loads it changed are written under ``output/batch=<id>``
    (a retried batch overwrites its own folder). :func:`read_latest` gives the
    current counts.
    """
    counts = (
        landed_stream(spark, landing, files_per_batch=files_per_batch)
        .groupBy("Load_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(kept_condition()).alias("kept_rows"),
            F.sum(
                F.when(kept_condition(), parse_number("Credit_amount", "float")).cast("double")
            ).alias("kept_amount"),
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output))
    )
    return _run(writer, available_now)


def start_daily_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(days=7),
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Event-time daily record counts with a watermark on ``Received_at``.

    The watermark of a load is the latest receipt time of all loads with
    smaller ids minus ``delay``; its rows earlier than that are dropped as too
    late and the rest are counted per calendar day. Loads must land in the order
    of their ids. A micro-batch may hold many loads, and a load may come in many
    files and micro-batches: the result is the same.

    Each batch writes the latest receipt time of every load so far, one row per
    load, under ``output/loads/batch=<id>``, and its day counts under
    ``output/days/batch=<id>``. A retried batch overwrites its own folders;
    :func:`read_daily_totals` sums the day counts.
    """
    out = output.rstrip("/")
    rows = landed_stream(spark, landing, files_per_batch=files_per_batch).where(
        F.col("Received_at").isNotNull()
    )

    def count_days(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        loads = batch.select("Load_id", F.col("Received_at").alias("latest"))
        if batch_id > 0:
            loads = loads.unionByName(session.read.parquet(f"{out}/loads/batch={batch_id - 1}"))
        seen_path = f"{out}/loads/batch={batch_id}"
        loads.groupBy("Load_id").agg(F.max("latest").alias("latest")).write.mode("overwrite").parquet(seen_path)

        earlier = Window.orderBy("Load_id").rowsBetween(Window.unboundedPreceding, -1)
        watermarks = session.read.parquet(seen_path).select(
            "Load_id", (F.max("latest").over(earlier) - F.lit(delay)).alias("watermark")
        )
        on_time = F.col("watermark").isNull() | (F.col("Received_at") >= F.col("watermark"))
        lookup_join(batch, watermarks, "Load_id").where(on_time).groupBy(
            F.to_date("Received_at").alias("day")
        ).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(kept_condition()).alias("kept_rows"),
        ).write.mode("overwrite").parquet(f"{out}/days/batch={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_days)
    return _run(writer, available_now)


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """Accepted rows per day summed over all micro-batches."""
    return (
        spark.read.parquet(f"{output.rstrip('/')}/days")
        .groupBy("day")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("kept_rows").cast("bigint").alias("kept_rows"))
    )


def start_stream_dedupe(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep each record id as it first arrived; later copies change nothing.

    The first arrival is the row with the smallest load id, however many loads a
    micro-batch holds. It is kept per record id in the state store and never
    expires. Every batch writes the first arrivals of the ids it met, so an id
    may be written again; :func:`read_first_arrivals` gives one row per id.
    """
    firsts = (
        landed_stream(spark, landing, files_per_batch=files_per_batch)
        .groupBy("Record_id")
        .agg(F.min(F.struct("Load_id", "Received_at", "Customer_id")).alias("first"))
        .select("Record_id", "first.*")
    )
    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(output))
    )
    # State partitions are fixed when the query first starts; one per core of
    # the cluster keeps every core busy without extra state stores per batch.
    settings = {
        **ROCKSDB_STATE,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return _run(writer, available_now, spark, settings)


def read_first_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """One row per record id: its load, customer and receipt time when it first arrived."""
    first = F.min(F.struct("Load_id", "Received_at", "Customer_id")).alias("first")
    return spark.read.parquet(output).groupBy("Record_id").agg(first).select("Record_id", "first.*")


def _write_batch(output: str):
    """A ``foreachBatch`` function writing each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return write


def read_latest(spark: SparkSession, output: str, key: str | list[str]) -> DataFrame:
    """Latest row per ``key`` across the batch folders written by a job."""
    from ..operators.records import latest_per_key

    rows = spark.read.parquet(output)
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(rows, keys, [F.col("batch")])
    return latest.drop("batch")
