"""Scorecards on hand-built rows with values derived from the rules."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import scoring

TXN = ("step int, type string, amount double, oldbalanceOrg double, newbalanceOrig double, "
       "oldbalanceDest double, newbalanceDest double, isFraud int")
CREDIT = ("customer_id string, amount_mean double, amount_sum double, amount_count bigint, "
          "daily_transaction_count double, daily_amount_avg double, has_fraud_history int")


def test_live_and_audit_rules_on_reference_rows(spark):
    rows = [(1, "PAYMENT", 100.0, 1000.0, 900.0, 0.0, 100.0, 0),
            (25, "TRANSFER", 1000.0, 2000.0, 1000.0, 1000.0, 2000.0, 0),
            (49, "CASH_OUT", 10000.0, 3000.0, 0.0, 2000.0, 12000.0, 1),
            (24, "TRANSFER", 1000.0, 5000.0, 4000.0, 0.0, 1000.0, 0)]
    df = spark.createDataFrame(rows, TXN)
    live = scoring.score_fraud(df).select("probability", "is_fraud", "risk_level").collect()
    audit = scoring.score_fraud_audit(df).select("probability", "is_fraud", "risk_level").collect()
    assert [tuple(r) for r in live] == [(0.05, False, "LOW"), (0.45, False, "MEDIUM"),
                                        (0.95, True, "HIGH"), (0.45, False, "MEDIUM")]
    assert [r[0] for r in audit] == pytest.approx([0.1, 0.5, 0.7, 0.5])
    assert [r[1] for r in audit] == [False, False, True, False]
    assert [r[2] for r in audit] == ["LOW", "MEDIUM", "MEDIUM", "MEDIUM"]


def test_single_rule_cases_and_null_balances(spark):
    rows = [(1, "TRANSFER", 500.0, 500.0, 0.0, None, None, 0),   # risky type, drained
            (1, "PAYMENT", 300000.0, 300000.0, 0.0, 0.0, 0.0, 0),  # large, round, drained
            (1, "PAYMENT", 15.0, None, None, None, None, 0),         # nulls read as 0 -> mismatch
            (1, "transfer", 5.0, 5.0, 0.0, 0.0, 0.0, 0)]             # case matters
    out = [tuple(r) for r in scoring.score_fraud(spark.createDataFrame(rows, TXN))
           .select("probability", "risk_level").collect()]
    assert out[0] == (pytest.approx(0.7), "MEDIUM")
    assert out[1] == (pytest.approx(0.75), "HIGH")
    assert out[2] == (pytest.approx(0.25), "LOW")
    assert out[3] == (pytest.approx(0.3), "LOW")
    # audit: balance mismatch alone gives 0.1 + 0.2 in doubles
    mism = spark.createDataFrame([(1, "PAYMENT", 15.0, 100.0, 100.0, 0.0, 0.0, 0)], TXN)
    r = scoring.score_fraud_audit(mism).first()
    assert r["probability"] == 0.1 + 0.2 and r["risk_level"] == "MEDIUM"


def test_credit_scorecards(spark):
    rows = [("a", 1500.0, 15000.0, 10, 2.0, 1500.0, 0),
            ("b", 25000.0, 750000.0, 30, 2.5, 12500.0, 0),
            ("c", 100.0, 100.0, 60, 1.0, 10.0, 1),      # count and history
            ("d", 60000.0, 100.0, 1, 1.0, 10.0, 0),      # high mean only
            ("e", 100.0, 100.0, 1, 11.0, 10.0, 0),       # busy only
            ("f", 100.0, 100.0, 1, 11.0, 10.0, 1)]       # history and busy
    df = spark.createDataFrame(rows, CREDIT)
    simple = {r["customer_id"]: (r["risk_score"], r["risk_category"]) for r in scoring.score_credit(df).collect()}
    assert simple["a"] == (0.1, "Low Risk") and simple["b"] == (0.1, "Low Risk")
    assert simple["c"] == (0.1 + 0.2 + 0.4, "High Risk")
    assert simple["d"] == (pytest.approx(0.4), "Low Risk")
    contrib = scoring.credit_contributions(df).filter(F.col("customer_id") == "a").first()["contributions"]
    assert contrib["amount_mean"] == pytest.approx(-0.0235)
    assert contrib["amount_sum"] == pytest.approx(-0.07275)
    assert contrib["daily_amount_avg"] == pytest.approx(-0.0056)
    assert contrib["transaction_count"] == pytest.approx(-0.018)
    enh = {r["customer_id"]: (r["risk_score"], r["band"]) for r in scoring.score_credit_enhanced(df).collect()}
    assert enh["a"] == (0.3, "LOW")
    assert enh["b"] == (pytest.approx(0.45), "MEDIUM")
    assert enh["e"] == (pytest.approx(0.4), "MEDIUM")
    assert enh["f"] == (pytest.approx(0.7), "HIGH")


def test_recommendation_bands(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.59,), (0.6,)], "risk_score double")
    codes = [r[0] for r in scoring.recommend_credit(df).select("recommendation_code").collect()]
    assert codes == ["approve_standard", "approve_monitored", "approve_monitored", "require_collateral"]
