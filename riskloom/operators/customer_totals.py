"""Per-payer totals that can be added up, so that new ledger files never need the old ones."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import round_half_even
from riskloom.operators.credit import with_daily_rates

#: ``spread`` is the sum of squared differences from the mean.
TOTALS = "nameOrig string, n bigint, total double, spread double, step_min int, step_max int, frauds bigint"


def payer_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``TOTALS`` of the ledger ``rows`` for each value of ``by``; those without payer or step don't count."""
    return rows.filter("nameOrig is not null and step is not null").groupBy(*by, "nameOrig").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"), (F.var_pop("amount") * F.count(F.lit(1))).alias("spread"),
        F.min("step").alias("step_min"), F.max("step").alias("step_max"), F.sum(F.col("isFraud").cast("long")).alias("frauds"))


def running_totals(parts: DataFrame) -> DataFrame:
    """Totals as they stood after each part, from the totals of every part alone.

    ``parts`` has ``TOTALS`` and ``since``, the part's number. A payer's row holds from
    ``since`` until just before ``until``, which is null for the row that still holds."""
    payer = Window.partitionBy("nameOrig")
    order = payer.orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Squares are taken around the payer's own mean, so that large amounts don't swamp small differences.
    centre = F.sum("total").over(payer) / F.sum("n").over(payer)
    away = lambda total, n: n * (total / n - F.col("centre")) * (total / n - F.col("centre"))
    summed = {c: F.sum(c).over(so_far) for c in ("n", "total", "frauds")}
    return parts.withColumn("centre", centre).select(
        "nameOrig", *[v.alias(c) for c, v in summed.items()],
        (F.sum(F.col("spread") + away(F.col("total"), F.col("n"))).over(so_far)).alias("squares"), "centre",
        F.min("step_min").over(so_far).alias("step_min"), F.max("step_max").over(so_far).alias("step_max"),
        "since", F.lead("since").over(order).alias("until")).select(
        "nameOrig", "n", "total", F.greatest(F.col("squares") - away(F.col("total"), F.col("n")), F.lit(0.0)).alias("spread"),
        "step_min", "step_max", "frauds", "since", "until")


def features_from_totals(totals: DataFrame) -> DataFrame:
    """The customer table of ``operators.credit.credit_features`` from totals."""
    n = F.col("n")
    return with_daily_rates(totals.select(
        "nameOrig", n.alias("amount_count"), round_half_even(F.col("total"), 4).alias("amount_sum"),
        round_half_even(F.col("total") / n, 4).alias("amount_mean"),
        round_half_even(F.when(n > 1, F.sqrt(F.col("spread") / (n - 1))).otherwise(0.0), 4).alias("amount_std"),
        "step_min", "step_max", F.col("frauds").alias("fraud_sum")), "nameOrig")
