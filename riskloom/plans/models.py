"""Model training, scoring, explanation and evaluation jobs.

Trained artifacts live in the job's workspace folder; a job that needs a
model trains it once, and later jobs reuse it until the ledger changes.
"""

from __future__ import annotations

import json
import os
import threading
import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize
from riskloom.operators import credit, evaluate, models, prepare, requests, split, treeshap, tuning
from riskloom.plans.preparation import (LEDGER_COLUMNS, TEST_VALIDATION, preprocess_quick)
from riskloom.session import workspace
from riskloom.sources.sinks import input_version, insert_new, path_exists
from riskloom.sources.tables import read_ledger, read_table, table_path, valid_ledger_rows

MODEL_VERSION = "v1.0"
_metrics_lock = threading.Lock()        # models trained side by side append to one table


def ledger_folder(spark: SparkSession, job: str, root: str, *settings: str) -> str:
    """The job's folder for the ledger as it is now: a changed ledger gets new models."""
    return workspace(spark, job, root, input_version(spark, table_path(root, "bank_txns")), *settings)


def _record_metrics(spark: SparkSession, root: str, row: DataFrame, table: str = "model_metrics") -> None:
    """Append a metrics row once per (model, version) and export all rows as JSON."""
    base = ledger_folder(spark, table, root)
    with _metrics_lock:
        insert_new(row, os.path.join(base, "table"), ["model_name", "model_version"])
        spark.read.parquet(os.path.join(base, "table")).coalesce(1).write.json(
            os.path.join(base, f"json-{uuid.uuid4().hex}"))


def _fraud_clean(spark: SparkSession, root: str, threshold: float | None = None):
    """Complete valid rows, trimmed at the 0.999 amount quantile (or the
    given saved threshold), zero non-fraud amounts dropped, features derived."""
    valid = prepare.drop_incomplete(valid_ledger_rows(read_ledger(spark, root), LEDGER_COLUMNS))
    if threshold is None:
        from riskloom.functions.quantiles import exact_quantile_row
        valid = materialize(valid)      # the quantile, the split and the stored frame all read it
        threshold = exact_quantile_row(valid.select("amount"), "amount", [0.999]).first()[0]
    kept = prepare.drop_zero_amounts(valid.filter(F.col("amount") <= F.lit(threshold)))
    return prepare.derive_features(kept, with_sqrt=True), threshold


def fraud_artifacts(spark: SparkSession, root: str) -> str:
    """Train (once) the fraud model on the training split and keep model,
    feature order, parameters, trim threshold and scored held-out rows."""
    base = ledger_folder(spark, "fraud_model", root, MODEL_VERSION, repr(models.FRAUD_PARAMS))
    if path_exists(spark, os.path.join(base, "holdout", "_SUCCESS")):
        return base
    feats, threshold = _fraud_clean(spark, root)
    frame_path = os.path.join(base, "frame")
    split.split_dataset(feats, "txn_id", TEST_VALIDATION, stratify="isFraud").write.mode(
        "overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)
    train = frame.filter(F.col("split") == "train")
    pipeline = models.tree_model_pipeline(models.FRAUD_FEATURES, "isFraud", models.FRAUD_PARAMS,
                                          prepare_scaled=prepare.FULL_SCALED)
    model, seconds = models.fit(pipeline, train, "isFraud", models.FRAUD_PARAMS)
    models.save_artifacts(spark, model, base, models.FRAUD_FEATURES, models.FRAUD_PARAMS,
                          {"trim_threshold": threshold, "training_seconds": seconds})
    scored = models.predict(model, frame.filter(F.col("split") == "test"), ["txn_id", "isFraud"])
    scored.write.mode("overwrite").parquet(os.path.join(base, "holdout"))
    holdout = spark.read.parquet(os.path.join(base, "holdout"))
    _record_metrics(spark, root, models.metrics_row(
        spark, holdout.withColumnRenamed("isFraud", "label"), "fraud_gbt", MODEL_VERSION,
        train.count(), len(models.FRAUD_FEATURES), seconds))
    return base


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    base = fraud_artifacts(spark, root)
    return spark.read.parquet(os.path.join(base, "holdout")).select(
        "txn_id", "isFraud", "probability", "prediction")


def predict_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Score every valid row the saved preparation keeps with the saved model."""
    base = fraud_artifacts(spark, root)
    meta = models.load_meta(spark, base)
    model = PipelineModel.load(os.path.join(base, "model"))
    feats, _ = _fraud_clean(spark, root, meta["trim_threshold"])
    return models.predict(model, feats, ["txn_id"])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    base = fraud_artifacts(spark, root)
    model = PipelineModel.load(os.path.join(base, "model"))
    rows = models.feature_importance(model, models.load_meta(spark, base)["features"], k=5)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def evaluate_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and AUC on the held-out rows; the metrics row is
    appended to the metrics table and exported as JSON."""
    base = fraud_artifacts(spark, root)
    held = spark.read.parquet(os.path.join(base, "holdout"))
    lsp = held.select(F.col("isFraud").alias("label"), F.col("probability").alias("score"),
                      F.col("prediction").alias("pred"))
    pos = evaluate.positive_class_metrics(lsp)
    auc = evaluate.roc_auc(lsp).select("auc")
    out = pos.crossJoin(auc).select(F.lit("fraud_gbt").alias("model_name"), "precision", "recall",
                                    "f1", "auc")
    meta = models.load_meta(spark, base)
    _record_metrics(spark, root, models.metrics_row(
        spark, held.withColumnRenamed("isFraud", "label"), "fraud_gbt", MODEL_VERSION,
        spark.read.parquet(os.path.join(base, "frame")).filter(F.col("split") == "train").count(),
        len(meta["features"]), meta.get("training_seconds", 0.0)))
    return out


def credit_artifacts(spark: SparkSession, root: str) -> str:
    """Train (once) the per-payer credit model on a stratified 80/20 split."""
    base = ledger_folder(spark, "credit_model", root, MODEL_VERSION, repr(models.CREDIT_PARAMS))
    if path_exists(spark, os.path.join(base, "holdout", "_SUCCESS")):
        return base
    rows = valid_ledger_rows(read_ledger(spark, root), ["nameOrig", "step", "amount", "isFraud"])
    labels = credit.credit_labels(credit.credit_features(rows)).na.fill(0)
    frame_path = os.path.join(base, "frame")
    split.split_dataset(labels, "nameOrig", [("test", 0.2)], stratify="credit_risk").write.mode(
        "overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)
    train = frame.filter(F.col("split") == "train")
    pipeline = models.tree_model_pipeline(credit.CREDIT_MODEL_FEATURES, "credit_risk",
                                          models.CREDIT_PARAMS)
    model, seconds = models.fit(pipeline, train, "credit_risk", models.CREDIT_PARAMS)
    models.save_artifacts(spark, model, base, credit.CREDIT_MODEL_FEATURES, models.CREDIT_PARAMS,
                          {"training_seconds": seconds})
    scored = models.predict(model, frame.filter(F.col("split") == "test"),
                            ["nameOrig", "credit_risk"])
    scored.write.mode("overwrite").parquet(os.path.join(base, "holdout"))
    holdout = spark.read.parquet(os.path.join(base, "holdout"))
    _record_metrics(spark, root, models.metrics_row(
        spark, holdout.withColumnRenamed("credit_risk", "label"), "credit_gbt", MODEL_VERSION,
        train.count(), len(credit.CREDIT_MODEL_FEATURES), seconds))
    return base


def train_credit_model(spark: SparkSession, root: str) -> DataFrame:
    base = credit_artifacts(spark, root)
    return spark.read.parquet(os.path.join(base, "holdout")).select(
        "nameOrig", "credit_risk", "probability")


def evaluate_credit_model(spark: SparkSession, root: str) -> DataFrame:
    """AUC, losses and calibration error on held-out payers, also stored as a
    metrics row and exported as JSON."""
    base = credit_artifacts(spark, root)
    held = spark.read.parquet(os.path.join(base, "holdout"))
    lsp = held.select(F.col("credit_risk").alias("label"), F.col("probability").alias("score"),
                      F.col("prediction").alias("pred"))
    auc = evaluate.roc_auc(lsp).select(F.col("auc").alias("auc_roc"))
    losses = evaluate.probability_losses(lsp)
    ece = evaluate.calibration_error(lsp).select(F.col("ece").alias("calibration_error"))
    out = auc.crossJoin(losses).crossJoin(ece).select(
        F.lit("credit_gbt").alias("model_name"), "auc_roc", "log_loss", "calibration_error",
        F.col("brier").alias("brier_score"))
    _record_metrics(spark, root, out.withColumn("model_version", F.lit(MODEL_VERSION)), "credit_evaluation")
    return out


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean |TreeSHAP| per feature of the credit model over its test payers."""
    base = credit_artifacts(spark, root)
    model = PipelineModel.load(os.path.join(base, "model"))
    features = models.load_meta(spark, base)["features"]
    trees = treeshap.ensemble_tables(spark, models.booster(model), os.path.join(base, "trees"))
    test = spark.read.parquet(os.path.join(base, "frame")).filter(F.col("split") == "test")
    explained = treeshap.explain(test, trees, features, ["nameOrig"])
    return treeshap.shap_importance(explained, features, k=5)


def _scored_credit_requests(spark: SparkSession, root: str, model: PipelineModel) -> DataFrame:
    """Score model-route credit requests after estimating the two features
    the requests lack (deviation and active days)."""
    coerced = requests.coerce_credit_requests(read_table(spark, root, "score_requests"),
                                              [requests.CREDIT_MODEL_ROUTE])
    ok = coerced.filter(F.col("error").isNull())
    est = ok.withColumns({
        "amount_std": F.when(F.col("amount_count") > 0,
                             F.col("amount_sum") / F.col("amount_count") * F.lit(0.1)).otherwise(F.lit(0.0)),
        "days_active": F.greatest(F.lit(1.0), F.col("amount_count") /
                                  F.greatest(F.lit(1.0), F.col("daily_transaction_count")))})
    scored = models.predict(model, est, ["request_id", "customer_id", "amount_std", "days_active"])
    p = F.col("probability")
    return scored.select("request_id", "customer_id", "amount_std", "days_active", p.alias("risk_score"),
                         F.when(p >= 0.7, "HIGH").when(p >= 0.4, "MEDIUM").otherwise("LOW").alias("risk_category"))


def score_credit_model(spark: SparkSession, root: str) -> DataFrame:
    model = PipelineModel.load(os.path.join(credit_artifacts(spark, root), "model"))
    return _scored_credit_requests(spark, root, model).drop("customer_id")


def explain_credit_requests(spark: SparkSession, root: str) -> DataFrame:
    """Model-scored credit requests with the importance of every feature of the model."""
    base = credit_artifacts(spark, root)
    model = PipelineModel.load(os.path.join(base, "model"))
    features = models.load_meta(spark, base)["features"]
    weights = [F.lit(x) for _, name, value in models.feature_importance(model, features, len(features))
               for x in (name, value)]
    return _scored_credit_requests(spark, root, model).select(
        "request_id", "customer_id", "risk_score", "risk_category", F.create_map(*weights).alias("importances"))


def quick_artifacts(spark: SparkSession, root: str) -> str:
    """Train (once) the quick fraud and credit models on a plain 80/20
    hash split of the quickly prepared rows."""
    base = ledger_folder(spark, "quick_models", root, MODEL_VERSION, repr(models.QUICK_FRAUD_PARAMS),
                     repr(models.QUICK_CREDIT_PARAMS))
    if path_exists(spark, os.path.join(base, "aucs", "_SUCCESS")):
        return base
    prepared = preprocess_quick(spark, root)
    labelled = credit.transaction_credit_labels(prepared)
    test = F.pmod(F.xxhash64(F.col("txn_id"), F.lit(42)), F.lit(100)) < 20
    frame_path = os.path.join(base, "frame")
    labelled.withColumn("is_test", test).write.mode("overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)

    def train(name: str, features: list[str], label: str, params: models.BoostParams, data: DataFrame) -> tuple:
        model, _ = models.fit(models.tree_model_pipeline(features, label, params), data.filter(~F.col("is_test")), label, params)
        models.save_artifacts(spark, model, os.path.join(base, name), features, params)
        scored = models.predict(model, data.filter(F.col("is_test")), [label])
        r = evaluate.roc_auc(scored.select(F.col(label).alias("label"), F.col("probability").alias("score"))).first()
        return name, int(r["n_pos"] + r["n_neg"]), r["auc"]

    rows = tuning.at_once([
        partial(train, "fraud", models.QUICK_FRAUD_FEATURES, "isFraud", models.QUICK_FRAUD_PARAMS, frame.filter(F.col("isFraud").isin(0, 1))),
        partial(train, "credit", models.QUICK_CREDIT_FEATURES, "credit_label", models.QUICK_CREDIT_PARAMS, frame)], spark)
    spark.createDataFrame(rows, "model string, test_rows bigint, auc double").write.mode(
        "overwrite").parquet(os.path.join(base, "aucs"))
    return base


def train_quick_models(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(quick_artifacts(spark, root), "aucs"))


def model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The model metrics table: one row per model and version, measured on
    held-out rows when the fraud and credit models are trained."""
    tuning.at_once([partial(fraud_artifacts, spark, root), partial(credit_artifacts, spark, root)], spark)
    base = ledger_folder(spark, "model_metrics", root)
    return spark.read.parquet(os.path.join(base, "table")).select(
        "model_name", "model_version", "auc_score", "accuracy", "precision", "recall", "f1_score",
        "training_data_size", "feature_count", "training_time_seconds")
