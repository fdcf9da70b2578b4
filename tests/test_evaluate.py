"""Evaluation aggregates against hand-derived values and brute force."""

import random

import numpy as np
import pytest

from riskloom.operators import evaluate

LSP = "label int, score double, pred int"


def test_reference_holdout_values(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.4, 0), (1, 0.35, 0), (1, 0.8, 1)], LSP)
    assert evaluate.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    m = evaluate.positive_class_metrics(df).first()
    assert (m["precision"], m["recall"]) == (1.0, 0.5)
    assert evaluate.probability_losses(df).first()["brier"] == pytest.approx(0.158125)
    assert evaluate.calibration_error(df).first()["ece"] == pytest.approx(0.1375)


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_roc_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.random() < 0.3, round(rng.random(), 1)) for _ in range(400)]
    rows = [(int(y), s) for y, s in rows]
    df = spark.createDataFrame([(y, s, int(s > 0.5)) for y, s in rows], LSP).repartition(5)
    assert evaluate.roc_auc(df).first()["auc"] == pytest.approx(_brute_auc(rows))
    curve = sorted(evaluate.roc_curve(df).collect(), key=lambda r: r["idx"])
    assert curve[0]["threshold"] is None and curve[0]["fpr"] == 0.0
    n_pos = sum(y for y, _ in rows)
    n_neg = len(rows) - n_pos
    for r in curve[1:]:
        t = r["threshold"]
        assert r["tpr"] == pytest.approx(sum(1 for y, s in rows if y == 1 and s >= t) / n_pos)
        assert r["fpr"] == pytest.approx(sum(1 for y, s in rows if y == 0 and s >= t) / n_neg)
    assert [r["threshold"] for r in curve[1:]] == sorted({s for _, s in rows}, reverse=True)


def test_one_class_and_empty(spark):
    one = spark.createDataFrame([(0, 0.2, 0), (0, 0.3, 0)], LSP)
    assert evaluate.roc_auc(one).first()["auc"] is None
    empty = spark.createDataFrame([], LSP)
    assert evaluate.probability_losses(empty).first()["log_loss"] is None


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0.1, 0), (0, 0.2, 0), (1, 0.3, 0)], LSP)
    rep = {r["class"]: r for r in evaluate.classification_report(df).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["f1"] == 0.0
    assert rep["accuracy"]["f1"] == pytest.approx(2 / 3) and rep["accuracy"]["precision"] is None
    assert rep["0"]["support"] == 2 and rep["macro avg"]["support"] == 3


def test_log_loss_clips_scores(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (0, 1.0, 1)], LSP)
    eps = np.finfo(float).eps
    assert evaluate.probability_losses(df).first()["log_loss"] == pytest.approx(-np.log(eps))
