"""Binary-classifier evaluation over any (label, score, pred) table.

Every metric is an aggregate, so these evaluate model outputs and rule
scorecards alike. Inputs are the columns ``label`` (0/1), ``score`` (a
probability) and ``pred`` (0/1); optional ``by`` columns evaluate several
models or scorecards in one pass.
"""

from __future__ import annotations

import sys
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import stack_rows
from riskloom.functions.running import descending_cumulative

EPSILON = sys.float_info.epsilon  # double machine epsilon, for clipping log loss


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _zero_ratio(num, den):
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def confusion_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with tn, fp, fn, tp."""
    label, pred = F.col("label"), F.col("pred")
    return df.groupBy(*by).agg(
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"))


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Counts of actual by predicted class, zero cells included."""
    counts = confusion_counts(df)
    cells = [(a, p, F.col(name)) for a, p, name in
             ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    return counts.select(stack_rows(["actual", "predicted", "count"], cells))


def classification_report(df: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and averages.

    Any ratio whose denominator is 0 is reported as 0.
    """
    c = confusion_counts(df)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = _zero_ratio(tn, tn + fn), _zero_ratio(tn, tn + fp)
    p1, r1 = _zero_ratio(tp, tp + fp), _zero_ratio(tp, tp + fn)

    def f1(p, r):
        return _zero_ratio(F.lit(2.0) * p * r, p + r)

    s0, s1 = (tn + fp), (tp + fn)
    wide = c.select(p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
                    total.alias("n"), _zero_ratio(tn + tp, total).alias("acc"))

    def wavg(a, b):
        return _zero_ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    null = F.lit(None).cast("double")
    rows = [
        ("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
         (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        ("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
        ("accuracy", null, null, F.col("acc"), F.col("n")),
    ]
    return wide.select(stack_rows(["class", "precision", "recall", "f1", "support"], rows))


def positive_class_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 of class 1 per group (0 on 0/0)."""
    c = confusion_counts(df, by)
    p = _zero_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _zero_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(*by, p.alias("precision"), r.alias("recall"),
                    _zero_ratio(F.lit(2.0) * p * r, p + r).alias("f1"))


def score_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from
    the top score down (inclusive) and class totals of the group."""
    per_score = df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
        F.lit(1).alias("one"))
    cum = descending_cumulative(per_score, "score", ["pos", "neg", "one"], group_cols=by)
    totals = df.groupBy(*by).agg(F.count_if(F.col("label") == 1).alias("n_pos"),
                                 F.count_if(F.col("label") == 0).alias("n_neg"))
    # One row per group: bounded by the number of groups.
    return (cum.join(F.broadcast(totals), on=list(by), how="inner") if by
            else cum.crossJoin(F.broadcast(totals)))


def roc_curve(df: DataFrame) -> DataFrame:
    """(idx, threshold, fpr, tpr): a (0, 0) start, then one point per
    distinct score in descending order; collinear points are kept."""
    c = score_counts(df)
    points = c.select(F.col("cum_one").cast("int").alias("idx"), F.col("score").alias("threshold"),
                      _ratio(F.col("cum_neg"), F.col("n_neg")).alias("fpr"),
                      _ratio(F.col("cum_pos"), F.col("n_pos")).alias("tpr"))
    start = df.sparkSession.createDataFrame([(0, None, 0.0, 0.0)],
                                            "idx int, threshold double, fpr double, tpr double")
    return start.unionByName(points)


def roc_auc(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve, ties counting half; null with one class.

    Per distinct score s with p positives and m negatives, the negatives
    are out-ranked by every positive above s and tie with half of the p.
    """
    c = score_counts(df, by)
    above = F.col("cum_pos") - F.col("pos")
    term = F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))
    agg = c.groupBy(*by).agg(F.sum(term).alias("_u"), F.first("n_pos").alias("n_pos"),
                             F.first("n_neg").alias("n_neg"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*by, auc.alias("auc"), "n_pos", "n_neg")


def _clipped(score):
    return F.least(F.greatest(score, F.lit(EPSILON)), F.lit(1.0 - EPSILON))


def log_loss_term():
    p, y = _clipped(F.col("score")), F.col("label").cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def probability_losses(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Log loss (scores clipped by machine epsilon) and Brier score."""
    brier = F.pow(F.col("score") - F.col("label").cast("double"), 2)
    return df.groupBy(*by).agg(F.avg(log_loss_term()).alias("log_loss"), F.avg(brier).alias("brier"))


def calibration_bin(score, bins: int = 10):
    """Bin = number of inner edges i/bins strictly below the score."""
    edges = [F.when(F.lit(i / bins) < score, F.lit(1)).otherwise(F.lit(0)) for i in range(1, bins)]
    total = edges[0]
    for e in edges[1:]:
        total = total + e
    return total


def calibration_curve(df: DataFrame, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Mean score and positive share per non-empty, right-closed bin."""
    return (df.withColumn("bin", calibration_bin(F.col("score"), bins))
            .groupBy(*by, "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("label").cast("double")).alias("positive_share")))


def calibration_error(df: DataFrame, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Expected calibration error: row-share-weighted gap between mean
    score and positive share over the non-empty bins."""
    curve = calibration_curve(df, bins, by)
    gap = F.col("rows").cast("double") * F.abs(F.col("mean_score") - F.col("positive_share"))
    return curve.groupBy(*by).agg((F.sum(gap) / F.sum("rows")).alias("ece"))


def summary_from_score_counts(df: DataFrame, by: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Class-1 precision, recall and F1, AUC (ties half) and Brier score per
    group from one pass: rows are first reduced to counts per (group,
    score, label), a table as small as the number of distinct scores, and
    every metric is derived from that table."""
    counts = df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    cum = descending_cumulative(counts, "score", ["pos", "neg"], group_cols=by)
    flagged = F.col("score") > F.lit(threshold)
    sq1 = F.pow(F.col("score") - F.lit(1.0), 2)
    sq0 = F.pow(F.col("score"), 2)
    agg = cum.groupBy(*by).agg(
        F.sum(F.when(flagged, F.col("pos"))).alias("tp"),
        F.sum(F.when(flagged, F.col("neg"))).alias("fp"),
        F.sum(F.when(~flagged, F.col("pos"))).alias("fn"),
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * ((F.col("cum_pos") - F.col("pos")).cast("double")
                                             + F.col("pos") / F.lit(2.0))).alias("_u"),
        F.sum(F.col("pos") * sq1 + F.col("neg") * sq0).alias("_sq"))
    tp, fp, fn = (F.coalesce(F.col(c), F.lit(0)) for c in ("tp", "fp", "fn"))
    p = _zero_ratio(tp, tp + fp)
    r = _zero_ratio(tp, tp + fn)
    n = (F.col("n_pos") + F.col("n_neg")).cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return agg.select(*by, p.alias("precision"), r.alias("recall"),
                      _zero_ratio(F.lit(2.0) * p * r, p + r).alias("f1"), auc.alias("auc"),
                      F.try_divide(F.col("_sq"), n).alias("brier"))
