"""Jobs that score the ledger with the fraud scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import scoring
from riskloom.sources.tables import (amount_present, ledger_rows, read_ledger,
                                     valid_ledger_rows)

SCORED_COLUMNS = ["txn_id", "probability", "is_fraud", "risk_level"]
FRAUD_INPUTS = ["type", "amount", "oldbalanceOrg", "newbalanceOrig"]


def fraud_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live-rule verdicts over the valid ledger, summarised by type and band.

    One scan, one projection and one aggregation: the partial aggregate
    runs map-side, so the shuffle carries at most (types x bands) rows per
    task whatever the ledger size.
    """
    rows = valid_ledger_rows(read_ledger(spark, root), FRAUD_INPUTS + ["isFraud"])
    scored = scoring.score_fraud(rows)
    return (scored.groupBy("type", "risk_level")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum("amount").alias("total_amount"),
                 F.count_if(F.col("is_fraud")).alias("flagged"),
                 F.count_if(F.col("isFraud") == 1).alias("actual_frauds")))


def _scorable(spark: SparkSession, root: str) -> DataFrame:
    raw = read_ledger(spark, root).filter(amount_present())
    return ledger_rows(raw, FRAUD_INPUTS)


def score_fraud_rules(spark: SparkSession, root: str) -> DataFrame:
    """Live-rule verdict for every ledger row with a usable amount."""
    return scoring.score_fraud(_scorable(spark, root)).select(*SCORED_COLUMNS)


def score_fraud_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit-rule verdict for every ledger row with a usable amount."""
    return scoring.score_fraud_audit(_scorable(spark, root)).select(*SCORED_COLUMNS)


def scored_valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid ledger rows as (label, score, pred) under the live rules."""
    rows = valid_ledger_rows(read_ledger(spark, root), FRAUD_INPUTS + ["isFraud"])
    scored = scoring.score_fraud(rows)
    return scored.select("txn_id", F.col("isFraud").alias("label"),
                         F.col("probability").alias("score"),
                         F.col("is_fraud").cast("int").alias("pred"))
