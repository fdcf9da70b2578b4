"""What came before a row, for keys that may hold a large share of all rows.

A window per key would put a busy key's rows into one task. Here the rows are
cut into sorted ranges over key and order, so that a busy key spans many of
them. Windows run within a range, and each range adds what the key's earlier
ranges hold, from a table with one row per key and range.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize


def ranges_for(df: DataFrame, rows_per_range: int = 1_000_000) -> int:
    """How many ranges hold about ``rows_per_range`` rows each, at least one per core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_range))


def add_earlier(df: DataFrame, key: str, order: Sequence[str], sums: Sequence[str] = (), maxima: Sequence[str] = (),
                ranges: int | None = None) -> DataFrame:
    """Replace each column of ``sums`` and ``maxima`` by its sum or greatest value over the
    earlier rows with the same ``key``: 0 or null where there are none. ``order`` must tell a key's
    rows apart, and ``key`` must not be null."""
    ranged = materialize(df.repartitionByRange(ranges or ranges_for(df), key, *order).withColumn("_range", F.spark_partition_id()))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_range").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in maxima])
    ranges_before = before(key).orderBy("_range")
    carried = totals.select(key, "_range", *[F.sum(c).over(ranges_before).alias(f"_{c}") for c in sums],
                            *[F.max(c).over(ranges_before).alias(f"_{c}") for c in maxima])
    inside = before(key, "_range").orderBy(*order)
    add = lambda columns: reduce(Column.__add__, [F.coalesce(c, F.lit(0)) for c in columns])
    kept = [c for c in df.columns if c not in (*sums, *maxima)]
    return ranged.select(*kept, "_range", *[F.sum(c).over(inside).alias(c) for c in sums],
                         *[F.max(c).over(inside).alias(c) for c in maxima]).join(carried, [key, "_range"]).select(
        *kept, *[add([F.col(c), F.col(f"_{c}")]).alias(c) for c in sums], *[F.greatest(c, f"_{c}").alias(c) for c in maxima])
