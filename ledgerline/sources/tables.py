"""Locating input tables and the job's working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_placed(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Rows of Parquet files with their file's name and their place in it as ``column``.

    It tells equal rows apart and doesn't depend on how the files are split among tasks.
    """
    place = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return spark.read.parquet(path).select("*", place.alias(column))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    Jobs put their working datasets there, never on a machine-local disk, so
    any executor can read them and they survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by
        # every task, so it can serve as the job folder.
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared job folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"
