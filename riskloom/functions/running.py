"""Distributed running sums in descending order of a column.

A window with no PARTITION BY runs in a single task. Instead the ordered
values are cut into range buckets at approximate quantiles, each bucket's
totals are summed (a table of at most ``buckets`` rows per group), the
bucket offsets are accumulated over that small table and broadcast back,
and the exact running sum is finished by a window inside each bucket.
Equal order values always share a bucket, so ties are never split.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize


def descending_cumulative(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                          group_cols: Sequence[str] = (), buckets: int = 64,
                          prefix: str = "cum_", rows_per_bucket: int = 1_000_000,
                          max_buckets: int = 65_536) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group whose
    ``order_col`` is greater than or equal to this row's (inclusive).

    At least ``buckets`` buckets are used, and more for a large input, so a
    bucket (one window task) holds about ``rows_per_bucket`` rows."""
    g = list(group_cols)
    # bounds, totals and the windows each read the input: read it once
    df = materialize(df)
    buckets = max(buckets, min(max_buckets, -(-df.count() // rows_per_bucket)))
    splits = [i / buckets for i in range(1, buckets)]
    # rank error n / accuracy stays well under a bucket's share 1 / buckets
    accuracy = max(10000, 10 * buckets)
    bounds = df.agg(F.percentile_approx(order_col, splits, accuracy).alias("_bounds"))
    # One-row table: a broadcast cross join with a proven size of one row.
    with_bucket = _bucket_of(df.crossJoin(F.broadcast(bounds)), order_col, buckets - 1).drop("_bounds")
    totals = with_bucket.groupBy(*g, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    offset_window = (Window.partitionBy(*g).orderBy("_bucket")
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*g, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(offset_window), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    # At most groups x buckets rows: small by construction.
    joined = with_bucket.join(F.broadcast(offsets), on=g + ["_bucket"], how="inner")
    inner = (Window.partitionBy(*g, "_bucket").orderBy(F.col(order_col).desc())
             .rangeBetween(Window.unboundedPreceding, 0))
    out = joined.withColumns({f"{prefix}{c}": F.col(f"_o_{c}") + F.sum(c).over(inner) for c in sum_cols})
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])


def _bucket_of(df: DataFrame, order_col: str, m: int) -> DataFrame:
    """``_bucket`` = how many of the m ascending ``_bounds`` exceed the
    value, by binary search: one projection per halving step, so a row
    costs log2(m) lookups rather than m. A null value goes to the last
    bucket, matching the windows' descending order with nulls last."""
    value = F.col(order_col)
    out = df.withColumn("_le", F.lit(0))
    for j in reversed(range(max(1, m.bit_length()))):
        cand = F.col("_le") + F.lit(1 << j)
        hit = (cand <= F.lit(m)) & (F.try_element_at(F.col("_bounds"), cand) <= value)
        out = out.withColumn("_le", F.when(hit, cand).otherwise(F.col("_le")))
    return out.withColumn("_bucket", F.lit(m) - F.col("_le")).drop("_le")
