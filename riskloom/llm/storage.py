"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_root, ship_library

_ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_session(spark: SparkSession, rows_per_batch: int = 2000) -> None:
    """Make this package known to the Python workers of ``spark``, and have
    them receive at most ``rows_per_batch`` rows at once: whole texts are long, and
    every running task holds a batch in the executor and in its worker."""
    ship_library(spark)
    if int(spark.conf.get(_ROWS_PER_BATCH)) > rows_per_batch:
        spark.conf.set(_ROWS_PER_BATCH, str(rows_per_batch))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used yet, below the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later passes prune its
    columns, and a lost executor costs a reread instead of the lineage.

    Results are lazy and may read these tables until they are written, so
    the operators leave them in place; ``llm/`` below the checkpoint folder
    may be emptied when no job is running. Some hold whole texts, hence the
    denser codec.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
