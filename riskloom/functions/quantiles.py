"""Exact order statistics and interpolated quantiles without one giant buffer.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a ledger of billions of rows. Here an
approximate sketch (``percentile_approx``, rank error at most n/accuracy)
brackets each target rank; one pass counts the rows below the bracket and
keeps only the distinct values inside it, and a window over those values
finds the exact order statistics. Groups with at most ``accuracy`` values
bracket their whole range, so the answer is always exact.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize

# A target: (label, approximate fraction of n, 0-based rank as a function of n).
Target = tuple[float, float, Callable[[Column], Column]]


def order_statistics(df: DataFrame, columns: Sequence[str], targets: Sequence[Target],
                     by: Sequence[str] = (), accuracy: int = 100_000,
                     materialize_input: bool = True) -> DataFrame:
    """Rows (by..., column, q, n, rank, v0, v1): the values of 0-based rank
    ``rank`` and ``rank + 1`` (null past the end) of each column per group.

    Nulls are skipped (turn NaN into null first). ``by`` must have few
    distinct values (types, classes): the per-group bracket table is
    broadcast.
    """
    by = list(by)
    # Three passes read the values: narrow them and read them from a copy.
    df = df.select(*by, *columns)
    if materialize_input:
        df = materialize(df)
    eps = 3.0 / accuracy
    lo_p = [max(0.0, frac - eps) for _, frac, _ in targets]
    hi_p = [min(1.0, frac + eps) for _, frac, _ in targets]
    nt = len(targets)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"),
                 F.percentile_approx(c, lo_p + hi_p, accuracy).alias(f"_ap{i}")]
    stats = df.groupBy(*by).agg(*aggs)
    bounds = []
    for i in range(len(columns)):
        exact_range = F.col(f"_n{i}") <= F.lit(accuracy)
        for j in range(nt):
            bounds += [F.when(exact_range, F.col(f"_mn{i}")).otherwise(F.col(f"_ap{i}")[j]).alias(f"_lo{i}_{j}"),
                       F.when(exact_range, F.col(f"_mx{i}")).otherwise(F.col(f"_ap{i}")[nt + j]).alias(f"_hi{i}_{j}")]
    brackets = stats.select(*by, *[F.col(f"_n{i}") for i in range(len(columns))], *bounds)
    # groups x columns x targets bounds: a small table, broadcast to the scan.
    joined = (df.join(F.broadcast(brackets), on=by, how="inner") if by
              else df.crossJoin(F.broadcast(brackets)))

    below = joined.groupBy(*by).agg(*[
        F.count_if(F.col(c) < F.col(f"_lo{i}_{j}")).alias(f"_b{i}_{j}")
        for i, c in enumerate(columns) for j in range(nt)])
    below_long = below.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"), F.col(f"_b{i}_{j}").alias("below"))
        for i, c in enumerate(columns) for j, (q, _, _) in enumerate(targets)])))

    candidates = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"), F.col(c).alias("value"),
                 F.col(c).between(F.col(f"_lo{i}_{j}"), F.col(f"_hi{i}_{j}")).alias("keep"))
        for i, c in enumerate(columns) for j, (q, _, _) in enumerate(targets)])
    inside = (joined.select(*by, F.explode(F.filter(candidates, lambda s: s["keep"])).alias("_s"))
              .select(*by, "_s.column", "_s.q", "_s.value")
              .groupBy(*by, "column", "q", "value").agg(F.count(F.lit(1)).alias("cnt")))

    sizes = brackets.select(*by, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("q"), F.col(f"_n{i}").alias("n"),
                 rank(F.col(f"_n{i}")).cast("long").alias("rank"))
        for i, c in enumerate(columns) for (q, _, rank) in targets])))

    w = (Window.partitionBy(*by, "column", "q").orderBy("value")
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = (inside.join(below_long, on=by + ["column", "q"], how="inner")
              .join(sizes, on=by + ["column", "q"], how="inner")
              .withColumn("cum", F.col("below") + F.sum("cnt").over(w)))
    picked = (ranked.groupBy(*by, "column", "q")
              .agg(F.min(F.when(F.col("cum") > F.col("rank"), F.col("value"))).alias("v0"),
                   F.min(F.when(F.col("cum") > F.col("rank") + 1, F.col("value"))).alias("v1")))
    # Groups with no values keep a row with null values.
    return sizes.join(picked, on=by + ["column", "q"], how="left")


def exact_quantiles(df: DataFrame, columns: Sequence[str], qs: Sequence[float],
                    by: Sequence[str] = (), accuracy: int = 100_000,
                    materialize_input: bool = True) -> DataFrame:
    """Rows (by..., column, q, n, value): linearly interpolated quantiles
    at position q * (n - 1), 0-based, between neighbouring order statistics."""
    targets = [(q, q, (lambda n, q=q: F.floor(F.lit(float(q)) * (n - F.lit(1))))) for q in qs]
    stats = order_statistics(df, columns, targets, by, accuracy, materialize_input)
    pos = F.lit(1.0) * F.col("q") * (F.col("n") - F.lit(1))
    frac = pos - F.floor(pos)
    v1 = F.coalesce(F.col("v1"), F.col("v0"))
    value = F.when(frac == 0, F.col("v0")).otherwise(F.col("v0") + (v1 - F.col("v0")) * frac)
    return stats.select(*by, "column", "q", "n", value.alias("value"))


def exact_quantile_row(df: DataFrame, column: str, qs: Sequence[float],
                       accuracy: int = 100_000) -> DataFrame:
    """One row with columns ``q_<i>`` holding the quantiles of one column."""
    long = exact_quantiles(df, [column], qs, accuracy=accuracy)
    return long.groupBy().agg(*[
        F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(f"q_{i}")
        for i, q in enumerate(qs)])
