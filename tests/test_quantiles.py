"""Distributed exact quantiles against NumPy's linear interpolation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.quantiles import exact_quantiles, order_statistics


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_matches_numpy_with_ties_and_groups(spark, accuracy):
    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(8, 2, 6000), 0)
    groups = rng.integers(0, 3, 6000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, ["v"], qs, by=["g"], accuracy=accuracy).collect()}
    for g in range(3):
        want = np.percentile(values[groups == g], [q * 100 for q in qs])
        for q, w in zip(qs, want):
            assert got[(g, q)] == pytest.approx(w, rel=1e-12)


def test_nulls_and_empty_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "g string, v double")
    got = {r["g"]: r["value"] for r in exact_quantiles(df, ["v"], [0.5], by=["g"]).collect()}
    assert got == {"a": 2.0, "b": None}


def test_order_statistics_by_rank(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    stats = order_statistics(df, ["v"], [(0.0, 0.15, lambda n: F.round(n * 0.15) - 1)], accuracy=50).first()
    assert stats["v0"] == 149 and stats["v1"] == 150


def test_running_sums_with_many_buckets_match_brute_force(spark):
    import random
    from riskloom.functions.running import descending_cumulative
    rnd = random.Random(7)
    # made-up scores with heavy ties, a null and two groups
    rows = [(g, float(rnd.randint(0, 300)) / 7.0, rnd.randint(0, 3)) for g in ("a", "b") for _ in range(900)]
    rows.append(("a", None, 5))
    df = spark.createDataFrame(rows, "g string, score double, w int")
    for per_bucket in (10_000_000, 5):
        got = {(r["g"], r["score"], r["w"], r["cum_w"])
               for r in descending_cumulative(df, "score", ["w"], ["g"],
                                              rows_per_bucket=per_bucket).collect()}
        want = set()
        for g, sc, w in rows:
            if sc is None:
                continue
            want.add((g, sc, w, sum(x[2] for x in rows if x[0] == g and x[1] is not None and x[1] >= sc)))
        assert {t for t in got if t[1] is not None} == want
