"""Idempotent table writes.

``insert_new`` is an insert-only merge: rows whose key is already in the
target are skipped, the rest are appended in one write job. A rerun over
the same input therefore appends nothing, and a job that stopped before
its commit left no visible files, so rerunning it completes the table
without duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write was committed, by name."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_existing(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":     # a folder without any data file
            raise
        return None


def insert_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> int:
    """Append the rows of ``df`` whose ``keys`` are not yet in the Parquet
    table at ``path``; returns nothing useful beyond 0 (kept for symmetry)."""
    spark = df.sparkSession
    existing = read_existing(spark, path)
    fresh = df
    if existing is not None:
        fresh = df.join(existing.select(*keys).distinct(), on=keys, how="left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return 0


def snapshot_path(base: str, version: str) -> str:
    """A new, never-overwritten snapshot folder under ``base``."""
    return os.path.join(base, f"snapshot={version}")


def input_version(spark: SparkSession, path: str) -> str:
    """Changes when the file or folder at ``path`` is written anew or grows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{files.getFileStatus(p).getModificationTime()}-{files.getContentSummary(p).getLength()}"
