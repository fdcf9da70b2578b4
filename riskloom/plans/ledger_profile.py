"""Profiling jobs over the distinct ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize
from riskloom.operators import funds, profile
from riskloom.sources.tables import (NUMERIC_LEDGER_COLUMNS, ledger_rows, read_ledger,
                                     read_table)


def _ledger(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return ledger_rows(read_ledger(spark, root), columns)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    cols = list(NUMERIC_LEDGER_COLUMNS)
    return profile.describe_numeric(_ledger(spark, root, cols), cols)


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_profile(_ledger(spark, root))


def cardinality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.cardinality_profile(_ledger(spark, root))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_balance(_ledger(spark, root, ["isFraud"]))


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    rows = _ledger(spark, root, ["amount", "isFraud"])
    return profile.histogram(rows, "amount", bins=50, by="isFraud", by_values=(0, 1))


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    rows = _ledger(spark, root, ["amount", "isFraud"]).filter(F.col("isFraud").isin(0, 1))
    return profile.box_stats(rows, "amount", "isFraud")


def type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.type_distribution(_ledger(spark, root, ["type"]))


def fraud_by_type(spark: SparkSession, root: str) -> DataFrame:
    return profile.fraud_by_type(_ledger(spark, root, ["type", "isFraud"]))


def high_risk_types(spark: SparkSession, root: str) -> DataFrame:
    return profile.high_risk_types(_ledger(spark, root, ["type", "isFraud"]))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = list(NUMERIC_LEDGER_COLUMNS)
    return profile.correlation_matrix(_ledger(spark, root, cols), cols)


def top_correlations(spark: SparkSession, root: str) -> DataFrame:
    features = [c for c in NUMERIC_LEDGER_COLUMNS if c != "isFraud"]
    return profile.top_correlations(_ledger(spark, root, list(NUMERIC_LEDGER_COLUMNS)),
                                    "isFraud", features, k=10)


def time_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.time_profile(_ledger(spark, root, ["step", "isFraud"]))


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.customer_stats(_ledger(spark, root, ["nameOrig", "amount", "isFraud"]))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return profile.customer_activity(_ledger(spark, root, ["nameOrig", "amount"]))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_customers(_ledger(spark, root, ["nameOrig", "amount"]), k=10)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based amount quantiles per stored type (null type is a group)."""
    rows = _ledger(spark, root, ["type", "amount"])
    return profile.approx_quantiles_by(rows, "amount", "type",
                                       [0.01, 0.25, 0.5, 0.75, 0.99, 0.999]).select(
        "type", "q", "amount", "n")


def approx_distinct_payers(spark: SparkSession, root: str, exact_below: int = 1000) -> DataFrame:
    """Per day of the month: exact row count and HyperLogLog++ estimates of
    distinct payers and receivers (1% target error).

    Small counts are where a sketch's collisions show, so days whose
    estimate is under ``exact_below`` are recounted exactly with a
    two-level aggregate restricted to those days (one row per day is
    broadcast to pick them)."""
    rows = materialize(_ledger(spark, root, ["step", "nameOrig", "nameDest"]).filter(F.col("step").isNotNull())
                       .withColumn("day", F.floor(F.col("step") / 24).cast("int")))
    est = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                  F.approx_count_distinct("nameOrig", 0.01).alias("payers_est"),
                                  F.approx_count_distinct("nameDest", 0.01).alias("receivers_est"))
    small = est.filter((F.col("payers_est") < exact_below) | (F.col("receivers_est") < exact_below))
    few = rows.join(F.broadcast(small.select("day")), "day", "left_semi")
    names = few.select("day", F.explode(F.array(
        F.struct(F.lit("p").alias("k"), F.col("nameOrig").alias("v")),
        F.struct(F.lit("r").alias("k"), F.col("nameDest").alias("v")))).alias("_s")).select(
        "day", "_s.k", "_s.v").filter(F.col("v").isNotNull()).distinct()
    exact = names.groupBy("day").agg(F.count_if(F.col("k") == "p").alias("payers_exact"),
                                     F.count_if(F.col("k") == "r").alias("receivers_exact"))
    out = est.join(exact, "day", "left")
    return out.select("day", "rows",
                      F.coalesce("payers_exact", "payers_est").alias("payers"),
                      F.coalesce("receivers_exact", "receivers_est").alias("receivers"))


def ledger_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts: ledger size, frauds, rate, rows per type and the
    size of the assessment log."""
    rows = _ledger(spark, root, ["type", "isFraud"])
    per_type = rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"),
                                        F.count_if(F.col("isFraud") == 1).alias("f"))
    # one row per distinct stored type
    head = per_type.agg(
        F.sum("n").alias("total_transactions"), F.sum("f").alias("fraud_transactions"),
        F.map_from_entries(F.collect_list(F.when(F.col("type").isNotNull(),
                                                 F.struct("type", "n")))).alias("type_counts"))
    assessments = read_table(spark, root, "credit_assessments").agg(
        F.count(F.lit(1)).alias("total_assessments"))
    out = head.crossJoin(assessments)
    total = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long")
    return out.select(
        total.alias("total_transactions"),
        F.coalesce(F.col("fraud_transactions"), F.lit(0)).cast("long").alias("fraud_transactions"),
        F.coalesce(F.try_divide(F.col("fraud_transactions").cast("double"), total.cast("double")),
                   F.lit(0.0)).alias("fraud_rate"),
        F.coalesce(F.col("type_counts"), F.create_map().cast("map<string,bigint>")).alias("type_counts"),
        F.col("total_assessments"),
        F.least(F.col("total_assessments"), F.lit(10).cast("long")).alias("recent_assessments"))


def daily_fraud_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.daily_profile(_ledger(spark, root, ["step", "isFraud"]))


def ledger_histograms(spark: SparkSession, root: str) -> DataFrame:
    return profile.ledger_histograms(_ledger(spark, root, ["nameOrig", "amount"]))


def trace_fraud_funds(spark: SparkSession, root: str) -> DataFrame:
    """Where the money of fraudulent transfers went, and how much was cashed out."""
    return funds.trace_fraud_funds(_ledger(spark, root, ["type", "amount", "nameOrig", "nameDest", "isFraud", "ts"]))
