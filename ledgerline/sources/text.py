"""Reading text files as numbered lines, split across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def path_below(spark: SparkSession, root: str, file_path: Column) -> Column:
    """The path of a file relative to ``root``; a file that is itself the root has its name.

    ``file_path`` is an encoded URI as in a file's metadata. The root is read the
    way the file system reads it, with or without scheme. A file elsewhere is an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    base = system.makeQualified(path).toUri().getPath().rstrip("/")
    # A plus sign stands for itself in a path, not for a space.
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    full = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return (
        F.when(full.startswith(f"{base}/"), F.substring(full, len(base) + 2, 1 << 30))
        .when(full == base, F.substring_index(full, "/", -1))
        .otherwise(F.raise_error(F.concat(full, F.lit(f" is not below {base}"))))
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``File_key, Line_no, Line``.

    ``File_key`` is the file's path relative to ``root``; ``Line_no`` is
    1-based. Lines end at ``\\n`` only, so a carriage return stays part of
    its line. Large files are still split across tasks: each split numbers
    its own lines, and a per-file running sum over the split sizes (one row
    per split) turns those into line numbers.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("Line"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(offsets, ["_path", "_block"]).select(
        path_below(spark, root, F.col("_path")).alias("File_key"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("Line_no"),
        "Line",
    )
