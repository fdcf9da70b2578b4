"""DuckDB statements of what the customer-table jobs return, over views
named like the tables; used as independent test oracles."""

LATEST_ASSESSMENTS_SQL = """
SELECT id, customer_id, created_at, risk_score, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, id) AS rank
  FROM credit_assessments) r WHERE rank <= 10"""

RECENT_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INT) AS rank, id, customer_id,
       created_at, risk_score, risk_category
FROM credit_assessments ORDER BY created_at DESC, id LIMIT 10"""

RECOMMEND_CREDIT_SQL = """
SELECT id, customer_id, risk_score,
       CASE WHEN risk_score < 0.3 THEN 'approve_standard'
            WHEN risk_score < 0.6 THEN 'approve_monitored' ELSE 'require_collateral' END
         AS recommendation_code,
       coalesce(recommendation <> '', false) AS has_stored_text
FROM credit_assessments"""

AUDIT_ACCESS_ATTEMPTS_SQL = """
SELECT a.attempt_id, a.customer_id, a.attempted_at, a.method,
       coalesce(p.is_active, false)
       AND (coalesce(a.password_digest = p.hashed_password, false)
            OR coalesce(a.answer_1_digest = p.security_answer_1_hash
                        AND a.answer_2_digest = p.security_answer_2_hash, false)) AS valid
FROM access_attempts a LEFT JOIN customer_profiles p ON a.customer_id = p.customer_id"""

UPDATE_LAST_LOGIN_SQL = """
WITH ok AS (SELECT a.customer_id, max(a.attempted_at) AS latest
            FROM access_attempts a JOIN customer_profiles p ON a.customer_id = p.customer_id
            WHERE p.is_active AND a.password_digest = p.hashed_password GROUP BY a.customer_id)
SELECT p.customer_id,
       CASE WHEN p.last_login IS NULL THEN ok.latest WHEN ok.latest IS NULL THEN p.last_login
            ELSE greatest(p.last_login, ok.latest) END AS last_login
FROM customer_profiles p LEFT JOIN ok ON p.customer_id = ok.customer_id"""

TRIM_HISTORY_SQL = """
SELECT user_id, seq, sent_at, message, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rank
  FROM (SELECT DISTINCT ON (user_id, seq) user_id, seq, sent_at, message FROM chat_messages) d) r
WHERE rank <= 20"""

# Intent keyword groups in order; the first group with a substring hit wins.
_INTENTS = [("fraud", ["fraud", "suspicious", "security"]),
            ("account", ["balance", "account", "money"]),
            ("credit", ["credit", "loan", "mortgage"]),
            ("payments", ["transfer", "payment", "send"]),
            ("greeting", ["hello", "hi", "help"])]
_INTENT_CASE = "CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(lower(message), '{w}')" for w in words) + f" THEN '{name}'"
    for name, words in _INTENTS) + " ELSE 'other' END"

CLASSIFY_INTENT_SQL = f"""
SELECT message_id, user_id, {_INTENT_CASE} AS intent FROM chat_messages WHERE message IS NOT NULL"""

SERVICE_HEALTH_SQL = """
SELECT job, instance, scraped_at AS last_scraped_at,
       CASE WHEN up = 1 THEN 'UP' WHEN up = 0 THEN 'DOWN' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY job, instance ORDER BY scraped_at DESC, probe_id DESC) AS rn
      FROM health_probes) p WHERE rn = 1"""

REQUEST_TOTALS_SQL = """
SELECT endpoint, count(*) AS total,
       CASE WHEN endpoint = '/predict/fraud' THEN
              CASE WHEN count(*) >= 5000 THEN 'red' WHEN count(*) >= 1000 THEN 'yellow' ELSE 'green' END
            WHEN endpoint = '/predict/credit_risk' THEN
              CASE WHEN count(*) >= 2000 THEN 'red' WHEN count(*) >= 500 THEN 'yellow' ELSE 'green' END
       END AS colour
FROM api_logs GROUP BY endpoint"""

REQUEST_RATES_SQL = """
SELECT window_start, endpoint, requests, errors, requests / 300.0 AS rps, errors / 300.0 AS eps,
       CASE WHEN errors / 300.0 >= 1 THEN 'red' WHEN errors / 300.0 >= 0.1 THEN 'yellow' ELSE 'green' END
         AS colour
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, endpoint,
             count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors
      FROM api_logs GROUP BY 1, 2) w"""

SERVICE_OUTAGES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY job, instance, up ORDER BY scraped_at, probe_id) AS run,
         lead(scraped_at) OVER w AS next_at, lead(up) OVER w AS next_up
  FROM health_probes WINDOW w AS (PARTITION BY job, instance ORDER BY scraped_at, probe_id))
SELECT job, instance, CAST(row_number() OVER (PARTITION BY job, instance ORDER BY min(scraped_at), run) AS INT) AS outage_no,
       min(scraped_at) AS started_at, max(next_at) FILTER (next_up <> 0) AS ended_at, count(*) AS failed_probes
FROM ordered WHERE up = 0 GROUP BY job, instance, run"""
