"""DuckDB statements of what the ledger jobs return, over views named like
the tables. They restate each job's definition independently of the Spark
plan and serve as its test oracle. Literals are cast to DOUBLE so that the
scorecard sums round exactly as the doubles do in Spark."""


def is_nan(x: str) -> str:
    """A NaN test that also catches NaN bit patterns DuckDB's isnan() misses."""
    return f"(isnan({x}) OR lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


# Distinct ledger rows (re-deliveries are exact copies).
LEDGER = "(SELECT DISTINCT * FROM bank_txns)"

# Distinct rows with a usable amount, a known type and a 0/1 label.
VALID = f"""(SELECT * FROM {LEDGER} l
  WHERE amount IS NOT NULL AND NOT {is_nan('amount')}
    AND type IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
    AND isFraud IN (0, 1))"""

# The live fraud scorecard, added left to right in doubles and capped.
LIVE_SCORE = """least(0.05::DOUBLE
  + (CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 0.4::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN amount > 200000 THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN coalesce(oldbalanceOrg, 0) > 0 AND coalesce(newbalanceOrig, 0) = 0
          THEN 0.25::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN fmod(amount, 10000) = 0 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN abs(coalesce(oldbalanceOrg, 0) - amount - coalesce(newbalanceOrig, 0)) > 1
          THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END), 0.95::DOUBLE)"""

# The audit fraud scorecard.
AUDIT_SCORE = """least(0.1::DOUBLE
  + (CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN amount > 200000 THEN 0.4::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN coalesce(oldbalanceOrg, 0) = amount AND coalesce(newbalanceOrig, 0) = 0
          THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN fmod(amount, 1000) = 0 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
  + (CASE WHEN coalesce(oldbalanceOrg, 0) <> 0
           AND abs(coalesce(oldbalanceOrg, 0) - amount - coalesce(newbalanceOrig, 0)) > 1
          THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END), 0.95::DOUBLE)"""


def _banded(score: str) -> str:
    return f"""(SELECT *, p > 0.5 AS is_fraud,
       CASE WHEN p > 0.7 THEN 'HIGH' WHEN p > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
  FROM (SELECT *, {score} AS p FROM {{src}}) s)"""


SCORED_VALID = _banded(LIVE_SCORE).format(src=VALID)
SCORABLE = f"(SELECT * FROM {LEDGER} l WHERE amount IS NOT NULL AND NOT {is_nan('amount')})"
# (label, score, pred) under the live rules.
LSP = f"(SELECT isFraud AS label, p AS score, CAST(is_fraud AS INT) AS pred FROM {SCORED_VALID} x)"

FRAUD_RULE_SUMMARY_SQL = f"""
SELECT type, risk_level, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS flagged,
       count(*) FILTER (WHERE isFraud = 1) AS actual_frauds
FROM {SCORED_VALID} x GROUP BY type, risk_level"""

SCORE_FRAUD_RULES_SQL = f"""
SELECT txn_id, p AS probability, is_fraud, risk_level FROM {_banded(LIVE_SCORE).format(src=SCORABLE)} x"""

SCORE_FRAUD_AUDIT_SQL = f"""
SELECT txn_id, p AS probability, is_fraud, risk_level FROM {_banded(AUDIT_SCORE).format(src=SCORABLE)} x"""

CONFUSION_MATRIX_SQL = f"""
WITH cells AS (SELECT a.actual, b.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) b(predicted))
SELECT c.actual, c.predicted, count(s.label) AS count
FROM cells c LEFT JOIN {LSP} s ON s.label = c.actual AND s.pred = c.predicted
GROUP BY c.actual, c.predicted"""

ROC_AUC_SQL = f"""
WITH s AS {LSP},
per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) - pos AS above FROM per),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg FROM s)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (SELECT sum(neg * (above + pos / 2.0)) FROM cum) / (n_pos::DOUBLE * n_neg)
       END AS auc, n_pos, n_neg FROM tot"""

PROBABILITY_LOSSES_SQL = f"""
SELECT avg(-(label * ln(least(greatest(score, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
             + (1 - label) * ln(1 - least(greatest(score, 2.220446049250313e-16),
                                          1 - 2.220446049250313e-16)))) AS log_loss,
       avg((score - label) * (score - label)) AS brier
FROM {LSP} s"""

_BIN = " + ".join(f"(CASE WHEN {i}/10.0 < score THEN 1 ELSE 0 END)" for i in range(1, 10))

CALIBRATION_CURVE_SQL = f"""
SELECT CAST({_BIN} AS INT) AS bin, count(*) AS rows, avg(score) AS mean_score,
       avg(label::DOUBLE) AS positive_share
FROM {LSP} s GROUP BY 1"""

CALIBRATION_ERROR_SQL = f"""
SELECT sum(rows * abs(mean_score - positive_share)) / sum(rows) AS ece
FROM ({CALIBRATION_CURVE_SQL}) c"""

CLASS_BALANCE_SQL = f"""
SELECT n_legit, n_fraud,
       coalesce(n_fraud::DOUBLE / nullif(n_legit + n_fraud, 0), 0) AS fraud_rate,
       n_legit::DOUBLE / nullif(n_fraud, 0) AS neg_per_pos,
       coalesce(n_legit::DOUBLE / nullif(n_fraud, 0) > 10, false) AS imbalanced
FROM (SELECT count(*) FILTER (WHERE isFraud = 0) AS n_legit,
             count(*) FILTER (WHERE isFraud = 1) AS n_fraud FROM {LEDGER} l) c"""

TYPE_DISTRIBUTION_SQL = f"""
SELECT type, count(*) AS txn_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {LEDGER} l GROUP BY type"""

FRAUD_BY_TYPE_SQL = f"""
SELECT type, count(*) AS total, count(*) FILTER (WHERE isFraud = 1) AS frauds,
       count(*) FILTER (WHERE isFraud = 1)::DOUBLE / count(*) AS fraud_rate
FROM {LEDGER} l WHERE isFraud IN (0, 1) GROUP BY type"""

HIGH_RISK_TYPES_SQL = f"""
WITH t AS ({FRAUD_BY_TYPE_SQL}),
o AS (SELECT sum(frauds)::DOUBLE / sum(total) AS overall_rate FROM t)
SELECT type, fraud_rate, overall_rate FROM t, o WHERE fraud_rate > 2 * overall_rate"""

TIME_PROFILE_SQL = f"""
WITH r AS (SELECT step, isFraud FROM {LEDGER} l WHERE step IS NOT NULL AND isFraud IN (0, 1))
SELECT CAST(step % 24 AS INT) AS hour, count(*) AS txn_count, avg((isFraud = 1)::INT::DOUBLE) AS fraud_rate,
       (SELECT min(step) FROM r) AS min_step, (SELECT max(step) FROM r) AS max_step,
       CAST((SELECT floor(max(step) / 24) + 1 FROM r) AS INT) AS span_days
FROM r GROUP BY 1"""

CUSTOMER_STATS_SQL = f"""
WITH r AS (SELECT nameOrig, CASE WHEN NOT {is_nan('amount')} THEN amount END AS a, isFraud
           FROM {LEDGER} l WHERE nameOrig IS NOT NULL)
SELECT nameOrig, count(a) AS txn_count, round_even(sum(a) * 100, 0) / 100 AS total,
       round_even(avg(a) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(a) * 100, 0) / 100 AS std, count(*) FILTER (WHERE isFraud = 1) AS frauds
FROM r GROUP BY nameOrig"""

CUSTOMER_ACTIVITY_SQL = f"""
WITH per AS (SELECT nameOrig, count(*) AS n,
                    coalesce(sum(CASE WHEN NOT {is_nan('amount')} THEN amount END), 0) AS total
             FROM {LEDGER} l WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT count(*) AS n_customers, sum(n)::DOUBLE / count(*) AS mean_txns,
       avg(total) AS mean_total_amount FROM per"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, nameOrig) AS INT) AS rank, *
FROM (SELECT nameOrig, count(*) AS txn_count,
             sum(CASE WHEN NOT {is_nan('amount')} THEN amount END) AS total_amount
      FROM {LEDGER} l WHERE nameOrig IS NOT NULL GROUP BY nameOrig) p
ORDER BY txn_count DESC, nameOrig LIMIT 10"""

_NUMERIC = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
            "newbalanceDest", "isFraud", "isFlaggedFraud"]


def _clean(c: str) -> str:
    return f"CASE WHEN NOT {is_nan(c + '::DOUBLE')} THEN {c}::DOUBLE END"


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max FROM (SELECT {_clean(c)} AS v FROM {LEDGER} l) x"""
    for c in _NUMERIC)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count(x) >= 2 AND stddev_pop(x) * stddev_pop(y) <> 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS corr
FROM (SELECT CASE WHEN xa IS NOT NULL AND yb IS NOT NULL THEN xa END AS x,
             CASE WHEN xa IS NOT NULL AND yb IS NOT NULL THEN yb END AS y
      FROM (SELECT {_clean(a)} AS xa, {_clean(b)} AS yb FROM {LEDGER} l) i) p"""
    for a in _NUMERIC for b in _NUMERIC)

BOX_STATS_SQL = f"""
WITH v AS (SELECT isFraud, amount FROM {LEDGER} l
           WHERE isFraud IN (0, 1) AND amount IS NOT NULL AND NOT {is_nan('amount')}),
q AS (SELECT isFraud, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
             quantile_cont(amount, 0.75) AS q3 FROM v GROUP BY isFraud)
SELECT q.isFraud, q1, median, q3,
       min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (isFraud) GROUP BY q.isFraud, q1, median, q3"""

MISSING_PROFILE_SQL = f"""
WITH l AS {LEDGER}, c AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR {is_nan(c)}" if c in ("amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                                    "newbalanceDest") else "")
    + f") AS missing, count(*) AS n FROM l"
    for c in ["txn_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
              "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud", "ts",
              "received_at"]) + """)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, "column") AS INT) AS rank, "column", missing,
       100.0 * missing / n AS pct FROM c WHERE missing > 0"""

_TYPES = "('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')"

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT * FROM (VALUES
  (1, 'columns_present', 0::BIGINT),
  (2, 'amount_numeric', 0::BIGINT),
  (3, 'amount_not_null', (SELECT count(*) FROM bank_txns WHERE amount IS NULL OR {is_nan('amount')})),
  (4, 'type_valid', (SELECT count(*) FROM bank_txns WHERE type IS NULL OR type NOT IN {_TYPES})),
  (5, 'label_valid', (SELECT count(*) FROM bank_txns WHERE isFraud IS NULL OR isFraud NOT IN (0, 1)))
) t(position, "check", failed)"""
VALIDATE_TRANSACTIONS_SQL = f"SELECT position, \"check\", failed, failed = 0 AS passed FROM ({VALIDATE_TRANSACTIONS_SQL}) v"

CREDIT_FEATURES_SQL = f"""
WITH per AS (
  SELECT nameOrig, count(*) AS amount_count,
         round_even(sum(amount) * 10000, 0) / 10000 AS amount_sum,
         round_even(avg(amount) * 10000, 0) / 10000 AS amount_mean,
         round_even(coalesce(stddev_samp(amount), 0) * 10000, 0) / 10000 AS amount_std,
         min(step) AS step_min, max(step) AS step_max, sum(isFraud) AS fraud_sum
  FROM {VALID} v WHERE nameOrig IS NOT NULL AND step IS NOT NULL GROUP BY nameOrig)
SELECT nameOrig, amount_count, amount_sum, amount_mean, amount_std, step_min, step_max, fraud_sum,
       (step_max - step_min) / 24.0 + 1 AS days_active,
       amount_count / ((step_max - step_min) / 24.0 + 1) AS daily_transaction_count,
       amount_sum / ((step_max - step_min) / 24.0 + 1) AS daily_amount_avg,
       CASE WHEN fraud_sum > 0 THEN 1 ELSE 0 END AS has_fraud_history
FROM per"""

CREDIT_LABELS_SQL = f"""
WITH f AS ({CREDIT_FEATURES_SQL}), p AS (SELECT quantile_cont(daily_amount_avg, 0.75) AS p75 FROM f)
SELECT nameOrig, daily_amount_avg, daily_transaction_count, has_fraud_history,
       CASE WHEN (daily_amount_avg >= p75 AND daily_transaction_count > 10) OR has_fraud_history = 1
            THEN 1 ELSE 0 END AS credit_risk
FROM f, p"""

ROLLING_COUNT_SQL = f"""
WITH r AS (SELECT txn_id, nameOrig, step FROM {LEDGER} l WHERE nameOrig IS NOT NULL AND step IS NOT NULL)
SELECT txn_id, nameOrig, step,
       count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_count
FROM r"""

TYPE_FLAGS = ", ".join(
    f"CASE WHEN type = '{t}' THEN 1 ELSE 0 END AS type_{t}"
    for t in ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"])

FRAUD_FEATURE_FRAME_SQL = f"""
WITH v AS (SELECT * FROM {VALID} x),
rc AS (SELECT txn_id, count(*) OVER (PARTITION BY nameOrig ORDER BY step
                                     RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS rolling_count
       FROM v WHERE nameOrig IS NOT NULL AND step IS NOT NULL)
SELECT v.txn_id, amount, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
       CAST(CASE WHEN fmod(amount, 1000) = 0 THEN 1 ELSE 0 END AS INT) AS amount_rounded,
       CAST(((step % 24) + 24) % 24 AS INT) AS hour, CAST(floor(step / 24) AS INT) AS day, step,
       newbalanceOrig - oldbalanceOrg AS balance_change_orig,
       newbalanceOrig / (oldbalanceOrg + 1) AS balance_ratio_orig,
       newbalanceDest - oldbalanceDest AS balance_change_dest,
       newbalanceDest / (oldbalanceDest + 1) AS balance_ratio_dest,
       rc.rolling_count, {TYPE_FLAGS},
       oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
FROM v LEFT JOIN rc USING (txn_id)"""

LOAD_TRANSACTIONS_SQL = f"""
SELECT txn_id, step, type AS transaction_type, amount, nameOrig AS name_orig,
       oldbalanceOrg AS old_balance_orig, newbalanceOrig AS new_balance_orig, nameDest AS name_dest,
       oldbalanceDest AS old_balance_dest, newbalanceDest AS new_balance_dest,
       isFraud = 1 AS is_fraud, false AS is_flagged_fraud,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       oldbalanceOrg - newbalanceOrig AS balance_diff_orig,
       newbalanceDest - oldbalanceDest AS balance_diff_dest,
       fmod(amount, 1000) = 0 AS is_round_amount,
       type IN ('TRANSFER', 'CASH_OUT') AS is_transfer_or_cash_out,
       oldbalanceOrg = 0 AS orig_balance_zero, oldbalanceDest = 0 AS dest_balance_zero
FROM {VALID} v"""

INGEST_TRANSACTIONS_SQL = f"SELECT * FROM {VALID} v"

AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT amount, isFraud FROM {LEDGER} l WHERE amount IS NOT NULL AND NOT {is_nan('amount')}),
r AS (SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
             CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi FROM v),
b AS (SELECT isFraud, CAST(least(floor((amount - lo) / ((hi - lo) / 50)), 49) AS INT) AS bin FROM v, r),
t AS (SELECT 'all' AS label, bin FROM b UNION ALL
      SELECT CAST(isFraud AS VARCHAR), bin FROM b WHERE isFraud IN (0, 1)),
grid AS (SELECT l.label, g.bin FROM (VALUES ('all'), ('0'), ('1')) l(label), range(0, 50) g(bin))
SELECT grid.label, CAST(grid.bin AS INT) AS bin, lo + grid.bin * ((hi - lo) / 50) AS lower,
       lo + (grid.bin + 1) * ((hi - lo) / 50) AS upper,
       (SELECT count(*) FROM t WHERE t.label = grid.label AND t.bin = grid.bin) AS count
FROM grid, r"""

COMPARE_FRAUD_RULES_SQL = f"""
WITH s AS (SELECT 'live' AS scorecard, isFraud AS label, {LIVE_SCORE} AS score FROM {VALID} v
           UNION ALL
           SELECT 'audit', isFraud, {AUDIT_SCORE} FROM {VALID} v),
per AS (SELECT scorecard, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY scorecard, score),
cum AS (SELECT *, sum(pos) OVER (PARTITION BY scorecard ORDER BY score DESC) - pos AS above FROM per),
auc AS (SELECT scorecard, sum(neg * (above + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) AS auc
        FROM cum GROUP BY scorecard),
m AS (SELECT scorecard,
             count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
             count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
             count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
             avg((score - label) * (score - label)) AS brier FROM s GROUP BY scorecard)
SELECT m.scorecard,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp::DOUBLE / nullif(2 * tp + fp + fn, 0), 0) AS f1, auc.auc, brier
FROM m JOIN auc USING (scorecard)"""

DAILY_FRAUD_PROFILE_SQL = f"""
SELECT CAST(step // 24 AS INT) AS day, count(*) AS txn_count, count(*) FILTER (isFraud = 1) AS n_fraud,
       count(*) FILTER (isFraud = 1) / count(*) AS fraud_rate
FROM {LEDGER} l WHERE step IS NOT NULL AND isFraud IN (0, 1) GROUP BY 1"""

LEDGER_HISTOGRAMS_SQL = f"""
WITH payers AS (
  SELECT count(*) AS n, round_even(coalesce(sum(amount) FILTER (NOT {is_nan('amount')}), 0), 2) AS total
  FROM {LEDGER} l WHERE nameOrig IS NOT NULL GROUP BY nameOrig),
vals AS (
  SELECT 'log10_amount' AS measure, log10(amount) AS v FROM {LEDGER} l WHERE amount > 0 AND NOT {is_nan('amount')}
  UNION ALL SELECT 'txns_per_customer', n FROM payers
  UNION ALL SELECT 'amount_per_customer', total FROM payers),
spans AS (
  SELECT measure, min(v) - (min(v) = max(v))::INT * 0.5 AS lo, max(v) + (min(v) = max(v))::INT * 0.5 AS hi
  FROM vals GROUP BY measure),
bins AS (
  SELECT measure, CAST(i AS INT) AS bin, lo + i * ((hi - lo) / 50) AS lower, lo + (i + 1) * ((hi - lo) / 50) AS upper
  FROM spans, range(50) r(i))
SELECT b.measure, bin, lower, upper, count(v) AS count
FROM bins b LEFT JOIN vals v ON b.measure = v.measure AND (v >= lower OR bin = 0) AND (v < upper OR bin = 49)
GROUP BY ALL"""

_BALANCES = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def _complete(source: str) -> str:
    """Rows of ``source`` with a value in every column."""
    names = ["step", "type", "amount", "nameOrig", "nameDest", "isFraud", *_BALANCES]
    return f"(SELECT * FROM {source} r WHERE " + " AND ".join(
        [f"{c} IS NOT NULL" for c in names] + [f"NOT {is_nan(c)}" for c in ["step", "amount", *_BALANCES]]) + ")"


def _prepared(kept: str, square_root: str = "") -> str:
    """``kept`` with derived columns and its numeric columns standardised."""
    scaled = ["amount", "amount_log", "step", *_BALANCES, "balance_diff_orig", "balance_diff_dest"]
    scaled += ["amount_sqrt"] if square_root else []
    # The square root of a negative amount is NaN and takes no part in mean and deviation.
    number = "CASE WHEN NOT isnan({0}) THEN {0} END"
    replaced = ", ".join(f"({c} - avg({number.format(c)}) OVER ()) / "
                         f"coalesce(nullif(stddev_pop({number.format(c)}) OVER (), 0), 1) AS {c}" for c in scaled)
    return f"""SELECT * REPLACE ({replaced}) FROM (
  SELECT *, CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log, {square_root}
    oldbalanceOrg - newbalanceOrig AS balance_diff_orig, newbalanceDest - oldbalanceDest AS balance_diff_dest,
    CAST(fmod(amount, 1000) = 0 AS INT) AS is_round_amount,
    CAST(type IN ('TRANSFER', 'CASH_OUT') AS INT) AS is_transfer_or_cash_out,
    CAST(oldbalanceOrg = 0 AS INT) AS orig_balance_zero, CAST(oldbalanceDest = 0 AS INT) AS dest_balance_zero,
    CAST(dense_rank() OVER (ORDER BY type) - 1 AS INT) AS type_encoded
  FROM {kept} k) f"""


PREPROCESS_FULL_SQL = _prepared(f"""(SELECT * FROM {_complete(VALID)} c
    WHERE amount <= (SELECT quantile_cont(amount, 0.999) FROM {_complete(VALID)} c)
      AND NOT (amount = 0 AND isFraud = 0))""",
    "CASE WHEN amount >= 0 THEN sqrt(amount) ELSE 'nan'::DOUBLE END AS amount_sqrt,")

PREPROCESS_QUICK_SQL = _prepared(_complete(LEDGER))

TRANSACTION_CREDIT_LABELS_SQL = f"""
WITH q AS ({PREPROCESS_QUICK_SQL})
SELECT txn_id, CAST(amount > (SELECT quantile_cont(amount, 0.8) FROM q) AND balance_diff_orig < 0 AS INT) AS credit_label
FROM q"""

DISTINCT_PAYERS_SQL = f"""
SELECT CAST(floor(step / 24) AS INT) AS day, count(*) AS "rows", count(DISTINCT nameOrig) AS payers,
  count(DISTINCT nameDest) AS receivers
FROM {LEDGER} l WHERE step IS NOT NULL GROUP BY 1"""

LEDGER_STATS_SQL = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (isFraud = 1) AS fraud_transactions,
  (SELECT count(*) FROM credit_assessments) AS total_assessments
FROM {LEDGER} l"""
