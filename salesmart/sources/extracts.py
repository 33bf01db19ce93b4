"""Reading folders of delimited extract files as numbered lines.

A large file is read in several splits, and no task sees how many lines come before its own.
So each line first gets its place within its split, then the lines of the splits
before it are added. Only one row for each split goes through that sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import broadcast_if_small
from salesmart.schemas import RAW_BY_FEED


def feed_of(file_name: str) -> Column:
    """The feed whose name a file's name begins with, before an underscore; NULL if there is none."""
    return reduce(lambda rest, feed: F.when(F.startswith(F.col(file_name), F.lit(f"{feed}_")), F.lit(feed)).otherwise(rest),
                  sorted(RAW_BY_FEED, key=len), F.lit(None).cast("string"))


def read_extract_folder(spark: SparkSession, path: str, scratch: str) -> DataFrame:
    """Every line of the files under ``path``, in the layout of a landing log, with the file's change time as arrival.

    Only a line feed ends a line. Files of no known feed are left out, and a file without
    a single byte has no line. The lines are written to ``scratch``, a new folder on storage that the cluster
    shares, before they are numbered: their places must be the same whenever they are read."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    placed = lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"), F.monotonically_increasing_id().alias("place"))
    placed.withColumn("feed", feed_of("file_name")).where("feed IS NOT NULL").write.parquet(scratch)
    written = spark.read.parquet(scratch)
    splits = written.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (written.join(broadcast_if_small(starts), ["path", "split"])
            .select("feed", "file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line", "landed_at"))
