"""Exact Shapley values for a fitted MLlib GBT classifier, given each path's covers.

A leaf contributes its value times one factor per feature on its path: 1 or 0
for a feature that is known (whether the row meets the path's conditions on
it), and the share of training rows that meet them for one that is not. For
such a product the Shapley value of feature i is

    value * (o_i - z_i) * integral over u from 0 to 1 of prod_{j != i} (o_j u + z_j (1 - u))

with o the known and z the unknown factors, since the integral of
u^s (1 - u)^(m - 1 - s) is the weight of a coalition of s out of m features. The
integrand is a polynomial, so Gauss-Legendre quadrature is exact. Leaf paths
are worked out once per tree and for each cell between the tree's thresholds, so
that a row only has to look up its cell.

Trees come from the saved model's node table; leaf values are scaled by
twice the tree weight, so attributions are in log-odds (MLlib's probability
is 1 / (1 + exp(-2 * margin))).
"""

from __future__ import annotations

import os
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import ship_library


def ensemble_tables(spark: SparkSession, model: GBTClassificationModel, folder: str) -> list[dict]:
    """Per tree: arrays of feature, threshold, left, right, cover and value."""
    path = os.path.join(folder, "gbt")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.rawCount", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    weights = model.treeWeights
    trees: dict[int, list] = {}
    for r in nodes:
        trees.setdefault(r["treeID"], []).append(r)
    out = []
    for tid in sorted(trees):
        rows = sorted(trees[tid], key=lambda r: r["id"])
        n = max(r["id"] for r in rows) + 1
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        cover = np.zeros(n)
        value = np.zeros(n)
        for r in rows:
            i = r["id"]
            left[i], right[i] = r["leftChild"], r["rightChild"]
            if left[i] >= 0:
                feat[i] = r["featureIndex"]
                thr[i] = r["leftCategoriesOrThreshold"][0]
            stats = r["impurityStats"]
            cover[i] = stats[0] if stats else float(r["rawCount"])
            value[i] = 2.0 * weights[tid] * r["prediction"]
        out.append({"feat": feat, "thr": thr, "left": left, "right": right,
                    "cover": cover, "value": value})
    return out


def expected_value(trees: list[dict]) -> float:
    total = 0.0
    for t in trees:
        leaves = t["left"] < 0
        total += float(np.sum(t["cover"][leaves] * t["value"][leaves]) / t["cover"][0])
    return total


def leaf_paths(tree: dict) -> list[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per leaf: its value and, for each feature on its path, the feature, the
    interval (low, high] that leads to the leaf and the share of rows that take it."""
    out, open_ = [], [(0, {})]
    while open_:
        node, path = open_.pop()
        if tree["left"][node] < 0:
            low, high, share = (np.array([path[f][i] for f in path], float) for i in range(3))
            out.append((float(tree["value"][node]), np.array(list(path), int), low, high, share))
            continue
        feature, threshold = int(tree["feat"][node]), float(tree["thr"][node])
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((tree["left"][node], (low, min(high, threshold))),
                              (tree["right"][node], (max(low, threshold), high))):
            part = tree["cover"][child] / tree["cover"][node]
            open_.append((child, path | {feature: (*bounds, share * part)}))
    return out


def path_values(tree: dict, rows: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values of every row (rows x features) for one tree, leaf by leaf."""
    phi = np.zeros((len(rows), n_features))
    for value, features, low, high, share in leaf_paths(tree):
        if not len(features):
            continue
        points, weights = np.polynomial.legendre.leggauss(len(features) // 2 + 1)
        u, weights = (points + 1) / 2, weights / 2
        met = ((rows[:, features] > low) & (rows[:, features] <= high)).astype(float)
        factors = met[:, :, None] * u + share[:, None] * (1 - u)      # rows x path features x points
        others = factors.prod(axis=1, keepdims=True) / factors
        phi[:, features] += value * (met - share) * (others @ weights)
    return phi


def cell_values(tree: dict, n_features: int, most: int = 4096) -> tuple[list, np.ndarray] | None:
    """The tree's thresholds by feature and the Shapley values of each cell between
    them, or None for a tree with more than ``most`` cells.

    All rows of a cell take the same way at every node, so they share their values."""
    inner = tree["left"] >= 0
    cuts = [(int(f), np.unique(tree["thr"][inner & (tree["feat"] == f)])) for f in np.unique(tree["feat"][inner])]
    if np.prod([len(c) + 1.0 for _, c in cuts]) > most:
        return None
    corners = np.meshgrid(*[np.append(c, np.inf) for _, c in cuts], indexing="ij")
    rows = np.zeros((corners[0].size if cuts else 1, n_features))
    for (f, _), corner in zip(cuts, corners):
        rows[:, f] = corner.ravel()
    return cuts, path_values(tree, rows, n_features)


def shap_values(trees: list[dict], rows: np.ndarray, n_features: int, cells: list | None = None) -> np.ndarray:
    """Shapley values of every row (rows x features); ``cells`` are the trees' ``cell_values``, if known."""
    phi = np.zeros((len(rows), n_features))
    columns = np.ascontiguousarray(rows.T)
    for tree, known in zip(trees, cells or [cell_values(t, n_features) for t in trees]):
        if known is None:
            phi += path_values(tree, rows, n_features)
            continue
        cell = np.zeros(len(rows), dtype=np.int64)
        for f, cuts in known[0]:
            cell *= len(cuts) + 1
            for cut in cuts:
                cell += ~(columns[f] <= cut)
        phi += known[1][cell]
    return phi


def explain(df: DataFrame, trees: list[dict], features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Per row: the Shapley value of each feature (columns ``shap_<f>``) and
    the ensemble's expected value, in log-odds."""
    spark = df.sparkSession
    ship_library(spark)
    feats = list(features)
    shared = spark.sparkContext.broadcast((trees, [cell_values(t, len(feats)) for t in trees]))
    base = expected_value(trees)
    out_schema = ", ".join([f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep]
                           + [f"`shap_{f}` double" for f in feats] + ["expected_value double"])

    def run(batches):
        ens, cells = shared.value
        for pdf in batches:
            X = pdf[feats].to_numpy(dtype=float)
            rows = shap_values(ens, X, len(feats), cells)
            out = pd.DataFrame({c: pdf[c] for c in keep})
            for j, f in enumerate(feats):
                out[f"shap_{f}"] = rows[:, j]
            out["expected_value"] = base
            yield out

    return df.select(*keep, *feats).mapInPandas(run, out_schema)


def shap_importance(explained: DataFrame, features: Sequence[str], k: int = 5) -> DataFrame:
    """Top k features by mean absolute Shapley value, ties by name. Values are
    rounded to 12 places, so that rounding noise does not decide a tie."""
    wide = explained.agg(*[F.round(F.avg(F.abs(f"shap_{f}")), 12).alias(f) for f in features])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_abs_shap")) for f in features])))
    top = long.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc()).limit(k)
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "mean_abs_shap")

