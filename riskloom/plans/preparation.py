"""Ledger ingestion, validation and preparation jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize
from riskloom.operators import credit, prepare, profile, split
from riskloom.session import workspace
from riskloom.sources.ledger_files import parse_ledger_files
from riskloom.sources.sinks import finished_writes, insert_new
from riskloom.sources.tables import (LEDGER_CSV_COLUMNS, SCHEMAS, TXN_TYPES, amount_present, export_csv, ledger_rows,
                                     read_exported_csv,
                                     read_ledger, read_table, valid_ledger_rows)

LEDGER_COLUMNS = [f.name for f in SCHEMAS["bank_txns"].fields]


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts of the five ledger checks over rows as delivered."""
    return prepare.validation_report(read_ledger(spark, root))


def _reason():
    return (F.when(~amount_present(), F.lit("amount_missing"))
            .when(~F.coalesce(F.col("type").isin(*TXN_TYPES), F.lit(False)), F.lit("type_invalid"))
            .when(~F.coalesce(F.col("isFraud").isin(0, 1), F.lit(False)), F.lit("label_invalid")))


def ingest_transactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read the raw ledger under its schema, collapse re-deliveries, tag
    each row with its first failed check, and insert-merge valid and
    quarantined rows into one table partitioned by status. Returns the
    valid table. Reruns and restarts append nothing twice."""
    target = target or workspace(spark, "ingest_transactions", root)
    rows = ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS)
    tagged = rows.withColumn("reason", _reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
    insert_new(tagged, target, ["txn_id"], partition_by=["status"])
    return (spark.read.schema(SCHEMAS["bank_txns"]).parquet(os.path.join(target, "status=valid"))
            .select(*LEDGER_COLUMNS))


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined rows of an ingested ledger, with their reason."""
    return spark.read.parquet(os.path.join(target, "status=quarantine"))


def load_transactions_table(valid: DataFrame) -> DataFrame:
    """Valid ledger rows in the relational transactions layout with
    engineered, unscaled columns; any engineered value of a null is null."""
    flags = prepare.transaction_flags(prepare.balance_diffs(prepare.amount_features(valid, False)))
    return flags.select(
        "txn_id", "step", F.col("type").alias("transaction_type"), "amount",
        F.col("nameOrig").alias("name_orig"), F.col("oldbalanceOrg").alias("old_balance_orig"),
        F.col("newbalanceOrig").alias("new_balance_orig"), F.col("nameDest").alias("name_dest"),
        F.col("oldbalanceDest").alias("old_balance_dest"),
        F.col("newbalanceDest").alias("new_balance_dest"),
        (F.col("isFraud") == 1).alias("is_fraud"), F.lit(False).alias("is_flagged_fraud"),
        "amount_log", "balance_diff_orig", "balance_diff_dest",
        F.col("is_round_amount").cast("boolean").alias("is_round_amount"),
        F.col("is_transfer_or_cash_out").cast("boolean").alias("is_transfer_or_cash_out"),
        F.col("orig_balance_zero").cast("boolean").alias("orig_balance_zero"),
        F.col("dest_balance_zero").cast("boolean").alias("dest_balance_zero"))


def load_transactions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append valid rows to the transactions table (insert-only by txn_id)."""
    target = target or workspace(spark, "load_transactions", root)
    insert_new(load_transactions_table(valid_ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS)),
               target, ["txn_id"])
    return spark.read.parquet(target)


FULL_OUTPUT = LEDGER_COLUMNS + ["amount_log", "amount_sqrt", "balance_diff_orig",
                                "balance_diff_dest", "is_round_amount", "is_transfer_or_cash_out",
                                "orig_balance_zero", "dest_balance_zero", "type_encoded"]
QUICK_OUTPUT = [c for c in FULL_OUTPUT if c != "amount_sqrt"]


def _write_prepared(spark: SparkSession, name: str, root: str, prepared: DataFrame,
                    model: PipelineModel, columns) -> DataFrame:
    # A folder for each run: an earlier run's table may still be read.
    out = os.path.join(workspace(spark, name, root), uuid.uuid4().hex)
    model.write().save(os.path.join(out, "model"))
    prepared.select(*columns).write.parquet(os.path.join(out, "table"))
    return spark.read.parquet(os.path.join(out, "table"))


def preprocess_full(spark: SparkSession, root: str) -> DataFrame:
    """Full preparation of the valid ledger; saves the fitted encoder and
    scaler and the processed table, and returns the table."""
    valid = valid_ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS)
    _, prepared, model = prepare.preprocess_full(valid)
    return _write_prepared(spark, "preprocess_full", root, prepared, model, FULL_OUTPUT)


def preprocess_quick(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS)
    _, prepared, model = prepare.preprocess_quick(rows)
    return _write_prepared(spark, "preprocess_quick", root, prepared, model, QUICK_OUTPUT)


SAMPLED_OUTPUT = ["txn_id", "type", "type_encoded", "amount", "amount_log", "step", "oldbalanceOrg",
                  "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "balance_diff_orig",
                  "balance_diff_dest", "isFraud"]


def preprocess_sampled(spark: SparkSession, root: str) -> DataFrame:
    rows = ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS)
    _, prepared, model = prepare.preprocess_sampled(rows)
    return _write_prepared(spark, "preprocess_sampled", root, prepared, model, SAMPLED_OUTPUT)


def compare_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Raw ledger against its fully prepared table: sizes and column changes."""
    return profile.compare_datasets(read_ledger(spark, root), preprocess_full(spark, root))


FRAUD_INPUTS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                "newbalanceDest"]
FEATURE_FRAME = ["txn_id", "amount", "log_amount", "amount_rounded", "hour", "day", "step",
                 "balance_change_orig", "balance_ratio_orig", "balance_change_dest",
                 "balance_ratio_dest", "rolling_count", "type_CASH_IN", "type_CASH_OUT",
                 "type_DEBIT", "type_PAYMENT", "type_TRANSFER", "oldbalanceOrg", "newbalanceOrig",
                 "oldbalanceDest", "newbalanceDest"]


def fraud_feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """Ordered fraud-model features for every valid row."""
    # The rolling count reads the rows twice: once to count, once to join the counts back.
    valid = materialize(valid_ledger_rows(read_ledger(spark, root), FRAUD_INPUTS))
    features = prepare.rolling_count(prepare.extended_features(valid))
    return prepare.select_fraud_features(features).select(*FEATURE_FRAME)


def rolling_count(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 24-step transaction count per payer for every ledger row
    with a payer and a step."""
    rows = (ledger_rows(read_ledger(spark, root), ["nameOrig", "step"])
            .filter(F.col("nameOrig").isNotNull() & F.col("step").isNotNull()))
    return prepare.rolling_count(rows).select("txn_id", "nameOrig", "step", "rolling_count")


def _credit_rows(spark: SparkSession, root: str) -> DataFrame:
    return valid_ledger_rows(read_ledger(spark, root), ["nameOrig", "step", "amount", "isFraud"])


def credit_features(spark: SparkSession, root: str) -> DataFrame:
    return credit.credit_features(_credit_rows(spark, root))


def credit_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = credit.credit_labels(credit.credit_features(_credit_rows(spark, root)))
    return labels.select("nameOrig", "daily_amount_avg", "daily_transaction_count",
                         "has_fraud_history", "credit_risk")


def transaction_credit_labels(spark: SparkSession, root: str) -> DataFrame:
    return credit.transaction_credit_labels(preprocess_quick(spark, root)).select(
        "txn_id", "credit_label")


# Stratified 70/15/15: 0.15 test, then 0.176 of the rest for validation.
TEST_VALIDATION = [("test", 0.15), ("validation", 0.176)]


def split_dataset(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_ledger_rows(read_ledger(spark, root), ["isFraud"])
    return split.split_dataset(valid, "txn_id", TEST_VALIDATION, stratify="isFraud").select(
        "txn_id", "isFraud", "split")


def ingest_ledger_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load delivered CSV exports into a typed transaction table, with
    malformed lines in its quarantine partition. A rerun adds nothing."""
    target = target or workspace(spark, "ingest_ledger_files", root)
    insert_new(parse_ledger_files(read_table(spark, root, "ledger_files")), target, ["txn_id"], partition_by=["status"])
    return spark.read.parquet(target).filter("status = 'valid'").select("txn_id", *LEDGER_CSV_COLUMNS)


def export_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Export the distinct ledger rows as CSV and read the newest export back. Earlier
    ones stay in their folders for those who still read them."""
    base = workspace(spark, "export_ledger", root)
    export_csv(ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS),
               os.path.join(base, f"{len(finished_writes(spark, os.path.join(base, '*'))):08d}-{uuid.uuid4().hex}"))
    return read_exported_csv(spark, finished_writes(spark, os.path.join(base, "*"))[-1], SCHEMAS["bank_txns"])
