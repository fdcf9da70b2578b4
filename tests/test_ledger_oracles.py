"""Each ledger job equals its independent DuckDB statement at sf0.01."""

import pytest

from riskloom.plans import (customer_sql, customers, fraud_rules, ledger_profile, ledger_sql,
                           monitoring, preparation, rule_evaluation)
from riskloom.streaming import jobs as streaming_jobs
from tests.conftest import assert_same_rows

CASES = [
    (fraud_rules.fraud_rule_summary, ledger_sql.FRAUD_RULE_SUMMARY_SQL),
    (fraud_rules.score_fraud_rules, ledger_sql.SCORE_FRAUD_RULES_SQL),
    (fraud_rules.score_fraud_audit, ledger_sql.SCORE_FRAUD_AUDIT_SQL),
    (rule_evaluation.confusion_matrix, ledger_sql.CONFUSION_MATRIX_SQL),
    (rule_evaluation.roc_auc, ledger_sql.ROC_AUC_SQL),
    (rule_evaluation.probability_losses, ledger_sql.PROBABILITY_LOSSES_SQL),
    (rule_evaluation.calibration_curve, ledger_sql.CALIBRATION_CURVE_SQL),
    (rule_evaluation.calibration_error, ledger_sql.CALIBRATION_ERROR_SQL),
    (rule_evaluation.compare_fraud_rules, ledger_sql.COMPARE_FRAUD_RULES_SQL),
    (ledger_profile.class_balance, ledger_sql.CLASS_BALANCE_SQL),
    (ledger_profile.type_distribution, ledger_sql.TYPE_DISTRIBUTION_SQL),
    (ledger_profile.fraud_by_type, ledger_sql.FRAUD_BY_TYPE_SQL),
    (ledger_profile.high_risk_types, ledger_sql.HIGH_RISK_TYPES_SQL),
    (ledger_profile.time_profile, ledger_sql.TIME_PROFILE_SQL),
    (ledger_profile.daily_fraud_profile, ledger_sql.DAILY_FRAUD_PROFILE_SQL),
    (ledger_profile.ledger_histograms, ledger_sql.LEDGER_HISTOGRAMS_SQL),
    (ledger_profile.customer_stats, ledger_sql.CUSTOMER_STATS_SQL),
    (ledger_profile.customer_activity, ledger_sql.CUSTOMER_ACTIVITY_SQL),
    (ledger_profile.top_customers, ledger_sql.TOP_CUSTOMERS_SQL),
    (ledger_profile.describe_numeric, ledger_sql.DESCRIBE_NUMERIC_SQL),
    (ledger_profile.correlation_matrix, ledger_sql.CORRELATION_MATRIX_SQL),
    (ledger_profile.box_stats, ledger_sql.BOX_STATS_SQL),
    (ledger_profile.missing_profile, ledger_sql.MISSING_PROFILE_SQL),
    (ledger_profile.amount_histogram, ledger_sql.AMOUNT_HISTOGRAM_SQL),
    (preparation.validate_transactions, ledger_sql.VALIDATE_TRANSACTIONS_SQL),
    (preparation.credit_features, ledger_sql.CREDIT_FEATURES_SQL),
    (preparation.credit_labels, ledger_sql.CREDIT_LABELS_SQL),
    (preparation.rolling_count, ledger_sql.ROLLING_COUNT_SQL),
    (preparation.fraud_feature_frame, ledger_sql.FRAUD_FEATURE_FRAME_SQL),
    (preparation.load_transactions, ledger_sql.LOAD_TRANSACTIONS_SQL),
    (preparation.ingest_transactions, ledger_sql.INGEST_TRANSACTIONS_SQL),
    (customers.latest_assessments, customer_sql.LATEST_ASSESSMENTS_SQL),
    (customers.recent_records, customer_sql.RECENT_RECORDS_SQL),
    (customers.recommend_credit, customer_sql.RECOMMEND_CREDIT_SQL),
    (customers.audit_access_attempts, customer_sql.AUDIT_ACCESS_ATTEMPTS_SQL),
    (customers.update_last_login, customer_sql.UPDATE_LAST_LOGIN_SQL),
    (monitoring.trim_history, customer_sql.TRIM_HISTORY_SQL),
    (monitoring.classify_intent, customer_sql.CLASSIFY_INTENT_SQL),
    (monitoring.service_health, customer_sql.SERVICE_HEALTH_SQL),
    (monitoring.service_outages, customer_sql.SERVICE_OUTAGES_SQL),
    (monitoring.request_rates, customer_sql.REQUEST_RATES_SQL),
    (streaming_jobs.request_totals, customer_sql.REQUEST_TOTALS_SQL),
]


# Rounded outputs may land on the other side of a tie when the two engines
# sum in a different order; those compare within one unit of the last place.
ABS_TOL = {"customer_stats": 0.0101}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, sf001, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = duck.execute(sql).fetchall()
    assert_same_rows(got, want, rel=1e-7, abs_tol=ABS_TOL.get(job.__name__, 1e-9))
