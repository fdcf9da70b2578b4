"""Prepared ledger tables and counts against SQL, and how often they read the ledger."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import prepare
from riskloom.plans import ledger_profile, ledger_sql, preparation
from riskloom.streaming import jobs as streaming_jobs
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (preparation.preprocess_full, ledger_sql.PREPROCESS_FULL_SQL),
    (preparation.preprocess_quick, ledger_sql.PREPROCESS_QUICK_SQL),
    (preparation.transaction_credit_labels, ledger_sql.TRANSACTION_CREDIT_LABELS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_prepared_table_matches_sql(spark, duck, sf001, job, sql):
    table = job(spark, sf001)
    want = duck.execute(f"SELECT {', '.join(table.columns)} FROM ({sql}) p").fetchall()
    assert_same_rows([tuple(r) for r in table.collect()], want, rel=1e-7, abs_tol=1e-7)


def test_preparation_stops_at_an_invalid_row(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/bank_txns.parquet").limit(50).withColumn("type", F.lit("CHEQUE"))
    with pytest.raises(prepare.ValidationError, match="type_valid"):
        prepare.preprocess_full(rows)


def test_zero_amounts_stay_only_as_fraud(spark):
    rows = spark.createDataFrame([(0.0, 0), (0.0, 1), (5.0, 0)], "amount double, isFraud int")
    assert sorted(map(tuple, prepare.drop_zero_amounts(rows).collect())) == [(0.0, 1), (5.0, 0)]


def test_sampled_preparation_keeps_every_complete_row(spark, sf001):
    quick, sampled = preparation.preprocess_quick(spark, sf001), preparation.preprocess_sampled(spark, sf001)
    both = quick.join(sampled, "txn_id").select(quick["type_encoded"] == sampled["type_encoded"]).distinct().collect()
    assert sampled.count() == quick.count() and [r[0] for r in both] == [True]
    again = preparation.preprocess_sampled(spark, sf001)
    assert again.exceptAll(sampled).isEmpty()


def test_dataset_comparison_counts_rows_and_names_new_columns(spark, duck, sf001):
    row = preparation.compare_datasets(spark, sf001).first()
    assert row["raw_rows"] == duck.execute("SELECT count(*) FROM bank_txns").fetchone()[0]
    assert row["processed_rows"] == duck.execute(
        f"SELECT count(*) FROM ({ledger_sql.PREPROCESS_FULL_SQL}) p").fetchone()[0]
    assert "type_encoded" in row["added"] and row["removed"] == []


def test_feature_frame_reads_the_ledger_once(spark, sf001):
    frame = preparation.fraud_feature_frame(spark, sf001)
    assert "bank_txns" not in frame._jdf.queryExecution().executedPlan().toString()


def test_distinct_payers_are_near_and_small_counts_exact(spark, duck, sf001):
    want = {r[0]: r[1:] for r in duck.execute(ledger_sql.DISTINCT_PAYERS_SQL).fetchall()}
    got = {r["day"]: r[1:] for r in ledger_profile.approx_distinct_payers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for day, (rows, *names) in want.items():
        assert got[day][0] == rows
        for estimate, exact in zip(got[day][1:], names):
            assert estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


def test_amount_quantiles_are_amounts_of_near_rank(spark, duck, sf001):
    amounts = {}
    for kind, amount in duck.execute(f"SELECT type, amount FROM {ledger_sql.LEDGER} l WHERE amount IS NOT NULL "
                                     f"AND NOT {ledger_sql.is_nan('amount')} ORDER BY amount").fetchall():
        amounts.setdefault(kind, []).append(amount)
    for r in ledger_profile.approx_amount_quantiles(spark, sf001).collect():
        mine, n = amounts[r["type"]], r["n"]
        ranks = [i + 1 for i, a in enumerate(mine) if a == r["amount"]]
        assert n == len(mine) and ranks
        assert min(abs(k - -(-r["q"] * n // 1)) for k in ranks) <= 0.001 * n + 1


def test_headline_counts(spark, duck, sf001):
    row = ledger_profile.ledger_stats(spark, sf001).first()
    total, frauds, assessments = duck.execute(ledger_sql.LEDGER_STATS_SQL).fetchone()
    assert (row["total_transactions"], row["fraud_transactions"], row["total_assessments"]) == (
        total, frauds, assessments)
    assert row["fraud_rate"] == pytest.approx(frauds / total)
    assert row["type_counts"] == dict(duck.execute(
        f"SELECT type, count(*) FROM {ledger_sql.LEDGER} l WHERE type IS NOT NULL GROUP BY 1").fetchall())


def test_top_correlations_follow_the_matrix(spark, sf001):
    top = ledger_profile.top_correlations(spark, sf001).collect()
    sizes = [r["abs_corr"] for r in top if r["abs_corr"] is not None]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and sizes == sorted(sizes, reverse=True)
    assert all(r["direction"] == ("positive" if r["corr"] > 0 else "negative") for r in top if r["corr"])


def test_service_logs_are_ingested_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/service_logs.parquet").count()
    for _ in range(2):
        logs = streaming_jobs.ingest_service_logs(spark, sf001)
        assert logs.count() == lines == logs.select("log_id").distinct().count()
