"""Delivery of container log lines from files that keep growing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import ship_library
from riskloom.sources.files import unwrap_lines
from riskloom.sources.growing_files import GrowingFiles
from riskloom.sources.sinks import path_exists

#: Lines are numbered within stretches of so many bytes, so that no task handles a whole large file.
_STRETCH_BYTES = 64 << 20
DELIVERED = "file string, path string, position bigint, logged_at timestamp, message string"


def container_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stream of the lines of all log files under ``path``: file, path, position, logged_at and message."""
    ship_library(spark)
    spark.dataSource.register(GrowingFiles)
    lines = spark.readStream.format("growing_files").option("path", path.removeprefix("file://")).load()
    return unwrap_lines(lines).select("file", "path", "position", "logged_at", "message")


def deliver_new_lines(spark: SparkSession, path: str, target: str) -> None:
    """Deliver what was written since the last call to ``target`` and return. Run it as often
    as wanted. After a call that was stopped, the next one completes just that, without loss or repetition."""
    container_lines(spark, path).writeStream.format("parquet").option("path", os.path.join(target, "lines")).option(
        "checkpointLocation", os.path.join(target, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def delivered_lines(spark: SparkSession, target: str) -> DataFrame:
    """All lines delivered to ``target`` so far: file_path, line_no, logged_at and message. A renamed
    file keeps the name under which its first line was read."""
    folder = os.path.join(target, "lines")
    lines = (spark.read.schema(DELIVERED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], DELIVERED)
             ).withColumn("stretch", F.floor(F.col("position") / _STRETCH_BYTES))
    file = Window.partitionBy("file").orderBy("stretch")
    stretches = lines.groupBy("file", "stretch").agg(F.count("*").alias("n"), F.min_by("path", "position").alias("path")).select(
        "file", "stretch", F.first("path").over(file).alias("file_path"), (F.sum("n").over(file) - F.col("n")).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("file", "stretch").orderBy("position"))
    return lines.withColumn("_no", own).join(stretches, ["file", "stretch"]).select(
        "file_path", (F.col("_no") + F.col("earlier")).alias("line_no"), "logged_at", "message")
