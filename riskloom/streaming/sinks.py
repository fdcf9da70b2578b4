"""Replay-safe streaming sinks built on ``foreachBatch``.

A micro-batch may be replayed after a failure. ``versioned_writer`` writes
each batch into its own ``batch=<id>`` folder with overwrite, so a replay
replaces its own earlier attempt; ``latest_versions`` reads the folders
back and keeps, per key, the row of the highest batch. Together they turn
update-mode aggregates and keyed state into an exactly-once table.
"""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def versioned_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return write


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return (df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn", "batch"))


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
