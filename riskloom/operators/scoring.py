"""Rule-based fraud and credit scoring.

All scorecards are pure projections: no shuffle, no Python, one
whole-stage-codegen span per scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scorecard import Band, Rule, Scorecard

RISKY_TYPES = ("TRANSFER", "CASH_OUT")
FRAUD_BANDS = (Band("HIGH", 0.7), Band("MEDIUM", 0.3))


def _z(col: str) -> Column:
    """A balance with null read as 0."""
    return F.coalesce(F.col(col), F.lit(0.0))


def live_fraud_scorecard(amount="amount", type_col="type", old="oldbalanceOrg",
                         new="newbalanceOrig") -> Scorecard:
    """The live fraud rules."""
    a, o, n, t = F.col(amount), _z(old), _z(new), F.col(type_col)
    return Scorecard(
        base=0.05,
        rules=(
            Rule("risky_type", t.isin(*RISKY_TYPES), 0.4),
            Rule("large_amount", a > F.lit(200000.0), 0.3),
            Rule("drained_payer", (o > F.lit(0.0)) & (n == F.lit(0.0)), 0.25),
            Rule("round_10000", (a % F.lit(10000.0)) == F.lit(0.0), 0.15),
            Rule("balance_mismatch", F.abs(o - a - n) > F.lit(1.0), 0.2),
        ),
        bands=FRAUD_BANDS)


def audit_fraud_scorecard(amount="amount", type_col="type", old="oldbalanceOrg",
                          new="newbalanceOrig") -> Scorecard:
    """The stricter audit rules that were registered behind the live ones."""
    a, o, n, t = F.col(amount), _z(old), _z(new), F.col(type_col)
    return Scorecard(
        base=0.1,
        rules=(
            Rule("risky_type", t.isin(*RISKY_TYPES), 0.3),
            Rule("large_amount", a > F.lit(200000.0), 0.4),
            Rule("emptied_exactly", (o == a) & (n == F.lit(0.0)), 0.3),
            Rule("round_1000", (a % F.lit(1000.0)) == F.lit(0.0), 0.1),
            Rule("balance_mismatch", (o != F.lit(0.0)) & (F.abs(o - a - n) > F.lit(1.0)), 0.2),
        ),
        bands=FRAUD_BANDS)


def _apply(df: DataFrame, card: Scorecard, prob: str, flag: str, level: str) -> DataFrame:
    scored = df.withColumn(prob, card.score())
    return scored.withColumns({flag: F.col(prob) > F.lit(0.5),
                               level: card.band(F.col(prob))})


def score_fraud(df: DataFrame, prob: str = "probability", flag: str = "is_fraud",
                level: str = "risk_level", **cols) -> DataFrame:
    """Live fraud rules: probability, is_fraud (> 0.5) and risk_level."""
    return _apply(df, live_fraud_scorecard(**cols), prob, flag, level)


def score_fraud_audit(df: DataFrame, prob: str = "probability", flag: str = "is_fraud",
                      level: str = "risk_level", **cols) -> DataFrame:
    """Audit fraud rules, same outputs as :func:`score_fraud`."""
    return _apply(df, audit_fraud_scorecard(**cols), prob, flag, level)


def credit_rule_scorecard() -> Scorecard:
    """The simple credit scorecard."""
    return Scorecard(
        base=0.1,
        rules=(
            Rule("many_transactions", F.col("amount_count") > F.lit(50), 0.2),
            Rule("high_mean", F.col("amount_mean") > F.lit(50000.0), 0.3),
            Rule("busy_daily", F.col("daily_transaction_count") > F.lit(10.0), 0.2),
            Rule("fraud_history", F.col("has_fraud_history") != F.lit(0), 0.4),
            Rule("large_volume", F.col("amount_sum") > F.lit(1000000.0), 0.25),
        ),
        bands=(Band("High Risk", 0.7), Band("Medium Risk", 0.4)),
        default_band="Low Risk")


def score_credit(df: DataFrame) -> DataFrame:
    """Credit scorecard: risk_score and risk_category."""
    card = credit_rule_scorecard()
    scored = df.withColumn("risk_score", card.score())
    return scored.withColumn("risk_category", card.band(F.col("risk_score")))


def credit_contributions(df: DataFrame, out: str = "contributions") -> DataFrame:
    """Four linear per-feature contributions of the simple credit scorecard."""
    terms = F.create_map(
        F.lit("amount_mean"),
        (F.col("amount_mean") - F.lit(25000.0)) / F.lit(100000.0) * F.lit(0.1),
        F.lit("amount_sum"),
        (F.col("amount_sum") - F.lit(500000.0)) / F.lit(1000000.0) * F.lit(0.15),
        F.lit("daily_amount_avg"),
        (F.col("daily_amount_avg") - F.lit(5000.0)) / F.lit(50000.0) * F.lit(0.08),
        F.lit("transaction_count"),
        (F.col("amount_count").cast("double") - F.lit(25.0)) / F.lit(100.0) * F.lit(0.12),
    )
    return df.withColumn(out, terms)


def enhanced_credit_scorecard() -> Scorecard:
    """The credit scorecard used for customers with a profile."""
    return Scorecard(
        base=0.3,
        rules=(
            Rule("high_mean", F.col("amount_mean") > F.lit(50000.0), 0.2),
            Rule("fraud_history", F.col("has_fraud_history") != F.lit(0), 0.3),
            Rule("busy_daily", F.col("daily_transaction_count") > F.lit(10.0), 0.1),
            Rule("large_volume", F.col("amount_sum") > F.lit(500000.0), 0.15),
        ),
        bands=(Band("HIGH", 0.7, inclusive=True), Band("MEDIUM", 0.4, inclusive=True)),
        default_band="LOW")


# Action per enhanced band: verify (lower limits), monitor, standard terms.
BAND_ACTIONS = {"HIGH": "verify", "MEDIUM": "monitor", "LOW": "standard"}

# Recommendation stored with an assessment of each band.
BAND_RECOMMENDATIONS = {
    "HIGH": "Credit application requires additional verification and documentation. Consider lower credit limits.",
    "MEDIUM": "Standard credit evaluation process. Monitor transaction patterns closely.",
    "LOW": "Low risk profile. Eligible for standard credit products and terms.",
}


def score_credit_enhanced(df: DataFrame) -> DataFrame:
    """Enhanced credit scorecard: risk_score, band, action and a short note."""
    card = enhanced_credit_scorecard()
    scored = df.withColumn("risk_score", card.score())
    band = card.band(F.col("risk_score"))
    action = F.when(band == "HIGH", "verify").when(band == "MEDIUM", "monitor").otherwise("standard")
    note = F.format_string("Assessed as %s risk (score %.3f)", F.lower(band),
                           F.round(F.col("risk_score"), 3))
    return scored.withColumns({"band": band, "action": action, "assessment_note": note})


def credit_step_contributions(df: DataFrame, out: str = "contributions") -> DataFrame:
    """Signed step contributions of the enhanced credit scorecard."""
    def step(cond: Column, yes: float, no: float) -> Column:
        return F.when(cond, F.lit(yes)).otherwise(F.lit(no))
    terms = F.create_map(
        F.lit("amount_mean"), step(F.col("amount_mean") > F.lit(50000.0), 0.15, -0.1),
        F.lit("has_fraud_history"), step(F.col("has_fraud_history") != F.lit(0), 0.3, -0.05),
        F.lit("daily_transaction_count"),
        step(F.col("daily_transaction_count") > F.lit(10.0), 0.1, -0.05),
        F.lit("amount_sum"), step(F.col("amount_sum") > F.lit(500000.0), 0.15, -0.1),
        F.lit("daily_amount_avg"), step(F.col("daily_amount_avg") > F.lit(5000.0), 0.05, -0.05),
    )
    return df.withColumn(out, terms)


# Recommendation codes and texts by stored score: < 0.3, < 0.6, otherwise.
RECOMMENDATIONS = (
    ("approve_standard", "Approve with standard terms"),
    ("approve_monitored", "Approve with monitoring and a higher interest rate"),
    ("require_collateral", "Require additional documentation and collateral"),
)


def recommend_credit(df: DataFrame, score: str = "risk_score") -> DataFrame:
    """Recommendation code and text from a credit score."""
    s = F.col(score)
    code = (F.when(s < F.lit(0.3), RECOMMENDATIONS[0][0])
            .when(s < F.lit(0.6), RECOMMENDATIONS[1][0])
            .otherwise(RECOMMENDATIONS[2][0]))
    text = (F.when(s < F.lit(0.3), RECOMMENDATIONS[0][1])
            .when(s < F.lit(0.6), RECOMMENDATIONS[1][1])
            .otherwise(RECOMMENDATIONS[2][1]))
    return df.withColumns({"recommendation_code": code, "recommendation_text": text})
