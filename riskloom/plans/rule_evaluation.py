"""Evaluate the fraud scorecards against the ledger's fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluate, scoring
from riskloom.plans.fraud_rules import FRAUD_INPUTS, scored_valid_rows
from riskloom.sources.tables import read_ledger, valid_ledger_rows


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.confusion_matrix(scored_valid_rows(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.classification_report(scored_valid_rows(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.roc_curve(scored_valid_rows(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.roc_auc(scored_valid_rows(spark, root))


def probability_losses(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.probability_losses(scored_valid_rows(spark, root))


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.calibration_curve(scored_valid_rows(spark, root)).select(
        "bin", "rows", "mean_score", "positive_share")


def calibration_error(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.calibration_error(scored_valid_rows(spark, root))


def compare_fraud_rules(spark: SparkSession, root: str) -> DataFrame:
    """Live and audit scorecards side by side: one scan of the valid
    ledger, scored both ways and stacked, then grouped metrics."""
    rows = valid_ledger_rows(read_ledger(spark, root), FRAUD_INPUTS + ["isFraud"])
    live = scoring.live_fraud_scorecard().score()
    audit = scoring.audit_fraud_scorecard().score()
    both = rows.select("txn_id", F.col("isFraud").alias("label"), F.inline(F.array(
        F.struct(F.lit("live").alias("scorecard"), live.alias("score")),
        F.struct(F.lit("audit").alias("scorecard"), audit.alias("score")))))
    return evaluate.summary_from_score_counts(both, ["scorecard"]).select(
        "scorecard", "precision", "recall", "f1", "auc", "brier")
