"""Preparation operators on hand-built ledgers."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import prepare

RAW = ("txn_id long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
       "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, "
       "isFraud int, isFlaggedFraud int")


def _three(spark):
    rows = [(1, 1, "PAYMENT", 100.0, "C1", 1000.0, 900.0, "M1", 0.0, 100.0, 0, 0),
            (2, 25, "TRANSFER", 1000.0, "C2", 2000.0, 1000.0, "C9", 1000.0, 2000.0, 0, 0),
            (3, 49, "CASH_OUT", 10000.0, "C3", 3000.0, 0.0, "C8", 2000.0, 12000.0, 1, 0)]
    return spark.createDataFrame(rows, RAW)


def test_trim_encoder_and_scaler(spark):
    df = _three(spark)
    trimmed = prepare.trim_outliers(df)
    assert sorted(r[0] for r in trimmed.select("txn_id").collect()) == [1, 2]
    model = prepare.type_encoder().fit(df)
    codes = {r["txn_id"]: int(r["type_code"]) for r in model.transform(df).collect()}
    assert codes == {1: 1, 2: 2, 3: 0}
    features, scaled, fitted = prepare.preprocess_quick(df)
    stats = fitted.stages[1].stats()
    assert stats["amount"][0] == pytest.approx(3700.0)
    assert stats["amount"][1] == pytest.approx(4469.9, rel=1e-4)  # population deviation
    flags = {r["txn_id"]: (r["is_round_amount"], r["orig_balance_zero"]) for r in features.collect()}
    assert flags[2] == (1, 0) and flags[1] == (0, 0)


def test_constant_column_divides_by_one(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "txn_id long, amount double")
    from riskloom.operators.scaling import PopulationScaler
    out = PopulationScaler(inputCols=["amount"]).fit(df).transform(df)
    assert [r[0] for r in out.select("amount").collect()] == [0.0, 0.0]


def test_validation_report_counts_each_check(spark):
    rows = [(1, 1, "PAYMENT", None, "C1", 0.0, 0.0, "M", 0.0, 0.0, 0, 0),
            (2, 1, "payment", 5.0, "C1", 0.0, 0.0, "M", 0.0, 0.0, 2, 0),
            (3, 1, None, float("nan"), "C1", 0.0, 0.0, "M", 0.0, 0.0, None, 0)]
    rep = {r["check"]: r["failed"] for r in prepare.validation_report(spark.createDataFrame(rows, RAW)).collect()}
    assert rep == {"columns_present": 0, "amount_numeric": 0, "amount_not_null": 2,
                   "type_valid": 2, "label_valid": 2}
    with pytest.raises(prepare.ValidationError):
        prepare.assert_valid(spark.createDataFrame(rows, RAW))


def test_rolling_count_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["A", "A", "A", "B", "C", None]), rng.randint(0, 80)) for i in range(600)]
    df = spark.createDataFrame(rows, "txn_id long, nameOrig string, step int")
    got = {r["txn_id"]: r["rolling_count"] for r in prepare.rolling_count(df).collect()}
    for i, name, step in rows:
        want = None if name is None else sum(1 for _, n, s in rows if n == name and step - 23 <= s <= step)
        assert got[i] == want
