"""File-folder sources: uploaded documents and container log files.

Both produce the same layouts as the ``policy_docs`` and ``service_logs``
tables, so every document and log job runs on a folder of raw files too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize


def read_documents(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Uploaded files as (doc_id, path, content, modified_at). The id is a
    stable hash of the path, so re-reading a folder gives the same ids."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .load(path))
    return files.select(F.xxhash64("path").alias("doc_id"), "path", "content",
                        F.col("modificationTime").alias("modified_at"))


# One line of a container log file: the text as written by the process, and when.
CONTAINER_ENTRY = "log string, time string, _malformed string"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: file_path, modified_at, line_no
    from 1 within the file, lines (the file's number of them) and value.

    A large file is read in blocks by several tasks. Only the line counts of
    the blocks are summed per file, so no file has to fit into one task.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    # Written first: a file that grows must look the same to the counts and to the lines.
    lines = materialize(reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("position"), "value"))
    file = Window.partitionBy("file_path")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_path", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
              .select("file_path", "block", "first", F.sum("n").over(file).alias("lines"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier")))
    return lines.join(blocks, ["file_path", "block"]).select(
        "file_path", "modified_at", (F.col("position") - F.col("first") + F.col("earlier") + 1).alias("line_no"),
        "lines", "value")


def unwrap_lines(lines: DataFrame) -> DataFrame:
    """Add logged_at and message: container lines are JSON objects that hold
    the text under ``log``; any other line is its own message. ``whole`` tells
    whether the line is a complete JSON object."""
    entry = F.from_json("value", CONTAINER_ENTRY, {"columnNameOfCorruptRecord": "_malformed"})
    log = F.col("_entry.log")
    return lines.withColumn("_entry", entry).withColumns({
        "whole": F.col("_entry").isNotNull() & F.col("_entry._malformed").isNull(),
        "logged_at": F.col("_entry.time").try_cast("timestamp"),
        "message": F.when(log.isNull() | F.col("_entry._malformed").isNotNull(), F.col("value"))
                    .when(log.endswith("\n"), F.substring(log, F.lit(1), F.length(log) - 1)).otherwise(log),
    }).drop("_entry")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log files under ``path`` as rows shaped like ``service_logs``."""
    # docker writes <root>/<container id>/<container id>-json.log; a name
    # folder (<root>/<service>/<file>) is taken as the service name
    folder = F.regexp_extract("file_path", r"/([^/]+)/[^/]+$", 1)
    is_container_id = folder.rlike(r"^[0-9a-f]{12,64}$")
    return unwrap_lines(numbered_lines(spark, path)).select(
        F.xxhash64("file_path", "line_no").alias("log_id"), "file_path",
        F.when(~is_container_id & (folder != ""), folder).alias("container_name"),
        F.coalesce("logged_at", F.current_timestamp()).alias("read_at"), "message")
