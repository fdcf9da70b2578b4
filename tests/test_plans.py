"""Plan shape: row-level scoring never shuffles, table jobs stay in the JVM,
and scans read only the columns a job uses."""

import contextlib
import io
import os

import pytest

from riskloom.operators import scoring
from riskloom.plans import customers, fraud_rules, ledger_profile, preparation
from riskloom.sources.tables import read_ledger, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_rule_scoring_has_no_shuffle(spark, root):
    ledger = read_ledger(spark, root)
    for df in (scoring.score_fraud(ledger), scoring.score_fraud_audit(ledger)):
        plan = plan_text(df, "simple")
        assert "Exchange" not in plan
        # every operator of the scoring stage is inside generated code
        assert all(line.lstrip("+- :").startswith("*(") or "Scan" in line
                   for line in plan.splitlines()[1:] if line.strip())
    assessments = read_table(spark, root, "credit_assessments")
    plan = plan_text(scoring.score_credit_enhanced(assessments))
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", [
    fraud_rules.fraud_rule_summary, fraud_rules.score_fraud_rules, preparation.validate_transactions,
    preparation.credit_features, preparation.rolling_count, ledger_profile.customer_stats,
    ledger_profile.type_distribution, ledger_profile.top_customers, ledger_profile.missing_profile,
    customers.latest_assessments, customers.credit_report, customers.onboard_customers,
    customers.audit_access_attempts, customers.archive_customers, customers.assessment_history,
], ids=lambda f: f.__name__)
def test_table_jobs_run_without_python(spark, root, job):
    plan = plan_text(job(spark, root))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scans_read_only_used_columns(spark, root):
    plan = plan_text(ledger_profile.type_distribution(spark, root))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "nameDest" not in line and "oldbalanceDest" not in line
