"""Boosted-tree helpers, TreeSHAP additivity and model persistence."""

import math
import os
import shutil
import tempfile
import threading

import numpy as np
import pytest

from riskloom.operators import treeshap
from riskloom.plans import models as jobs


def _data(spark, n=400):
    rng = np.random.default_rng(11)
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.integers(0, 3, n).astype(float)
    y = ((x1 + 0.5 * x2 * x3 + rng.normal(scale=0.3, size=n)) > 0.4).astype(int)
    return spark.createDataFrame([(i, float(a), float(b), float(c), int(t)) for i, (a, b, c, t)
                                  in enumerate(zip(x1, x2, x3, y))], "id long, x1 double, x2 double, x3 double, y int")


def test_shapley_values_equal_the_sum_over_coalitions():
    import itertools
    from math import factorial
    # A small tree made up for the test: feature 0, then 1, then 0 again, and 2.
    tree = {"feat": np.array([0, 1, 2, 0, -1, -1, -1, -1, -1]), "thr": np.array([0.5, 0.3, 0.7, 0.2, 0, 0, 0, 0, 0]),
            "left": np.array([1, 3, 5, 7, -1, -1, -1, -1, -1]), "right": np.array([2, 4, 6, 8, -1, -1, -1, -1, -1]),
            "cover": np.array([100, 60, 40, 45, 15, 10, 30, 20, 25.]), "value": np.array([0, 0, 0, 0, 2., -1, 3, 5, 0.5])}

    def expected(node, row, known):
        if tree["left"][node] < 0:
            return tree["value"][node]
        children = (tree["left"][node], tree["right"][node])
        if tree["feat"][node] in known:
            return expected(children[int(row[tree["feat"][node]] > tree["thr"][node])], row, known)
        return sum(tree["cover"][c] / tree["cover"][node] * expected(c, row, known) for c in children)

    rows = np.random.default_rng(1).random((20, 3))
    got = treeshap.shap_values([tree], rows, 3)
    for row, values in zip(rows, got):
        for i in range(3):
            others = [j for j in range(3) if j != i]
            exact = sum(factorial(k) * factorial(2 - k) / 6 * (expected(0, row, {*s, i}) - expected(0, row, set(s)))
                        for k in range(3) for s in itertools.combinations(others, k))
            assert abs(values[i] - exact) < 1e-12
        assert np.allclose(treeshap.path_values(tree, row[None], 3), values, atol=1e-12)
    # The inner nodes of this tree cut its features at 2, 1 and 1 places.
    cuts, cells = treeshap.cell_values(tree, 3)
    assert [len(c) for _, c in cuts] == [2, 1, 1] and cells.shape == (12, 3) and treeshap.cell_values(tree, 3, most=11) is None
    assert np.allclose(treeshap.shap_values([tree], rows, 3, [None]), got, atol=1e-12)


def test_fraud_preparation_reads_the_ledger_once(spark, data_dir):
    features, threshold = jobs._fraud_clean(spark, f"{data_dir}/sf0.001")
    plan = features._jdf.queryExecution().logical().toString()
    assert "LogicalRDD" in plan and "parquet" not in plan
    again, _ = jobs._fraud_clean(spark, f"{data_dir}/sf0.001", threshold)
    assert features.count() == again.count() and features.exceptAll(again).isEmpty()
