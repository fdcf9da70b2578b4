"""Distinct payers of any span of days, from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^16 counters keep an estimate within 2% of the count with near certainty; a day takes 64 KB at most.
SKETCH_BITS = 16


def summarise_days(rows: DataFrame) -> DataFrame:
    """``day`` and ``payers``, a sketch of the distinct payers of the day."""
    return rows.filter("nameOrig is not null and step is not null").withColumn(
        "day", F.floor(F.col("step") / 24).cast("int")).groupBy("day").agg(F.hll_sketch_agg("nameOrig", SKETCH_BITS).alias("payers"))


def payers_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """One row with the estimated number of distinct ``payers`` from day ``first`` to ``last``."""
    return summaries.filter(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("payers")), F.lit(0)).alias("payers"))


def trailing_payers(summaries: DataFrame, spans: dict[str, int]) -> DataFrame:
    """For each summarised ``day`` the distinct payers of the spans of days that end with it, by name and length.

    A day may have several summaries, as when late rows were added."""
    longest = max(spans.values())
    met = summaries.select(F.col("day").alias("_from"), "payers", F.explode(
        F.sequence(F.col("day"), F.col("day") + F.lit(longest - 1))).alias("day"))
    age = F.col("day") - F.col("_from")
    return met.join(summaries.select("day").distinct(), "day", "left_semi").groupBy("day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("payers")))).alias(name) for name, days in spans.items()])
