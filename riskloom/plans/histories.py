"""What was known about a customer, and when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.history import add_earlier
from riskloom.operators.requests import parse_body
from riskloom.sources.tables import ledger_rows, read_ledger, read_table


def customer_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every event on record about each registered customer, numbered in time order."""
    read = lambda table: read_table(spark, root, table)
    ledger = ledger_rows(read_ledger(spark, root), ["ts", "nameOrig", "nameDest"])
    requests = parse_body(read("score_requests")).withColumn("customer_id", F.col("j.customer_id"))
    sources = [("registration", read("customer_profiles"), "customer_id", "created_at", "id"),
               ("payment", ledger, "nameOrig", "ts", "txn_id"), ("receipt", ledger, "nameDest", "ts", "txn_id"),
               ("access", read("access_attempts"), "customer_id", "attempted_at", "attempt_id"),
               ("request", requests, "customer_id", "received_at", "request_id"),
               ("assessment", read("credit_assessments"), "customer_id", "created_at", "id"),
               ("erasure", read("erasure_requests"), "customer_id", "requested_at", "request_id")]
    events = reduce(DataFrame.union, [df.select(
        F.col(customer).alias("customer_id"), F.col(at).alias("event_at"), F.lit(kind).alias("kind"), F.col(ref).cast("string").alias("ref"))
        for kind, df, customer, at, ref in sources])
    known = events.join(read("customer_profiles").select("customer_id").distinct(), "customer_id", "left_semi")
    numbered = add_earlier(known.withColumn("event_no", F.lit(1).cast("long")), "customer_id", ["event_at", "kind", "ref"], sums=["event_no"])
    return numbered.select("customer_id", (F.col("event_no") + 1).alias("event_no"), "event_at", "kind", "ref")


CUSTOMER_AUDIT_TRAIL_SQL = """
WITH ledger AS (SELECT DISTINCT txn_id, ts, nameOrig, nameDest FROM bank_txns), events AS (
  SELECT customer_id, created_at AS event_at, 'registration' AS kind, id AS ref FROM customer_profiles
  UNION ALL SELECT nameOrig, ts, 'payment', txn_id::VARCHAR FROM ledger
  UNION ALL SELECT nameDest, ts, 'receipt', txn_id::VARCHAR FROM ledger
  UNION ALL SELECT customer_id, attempted_at, 'access', attempt_id::VARCHAR FROM access_attempts
  UNION ALL SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.customer_id') = 'VARCHAR'
                   THEN json_extract_string(body, '$.customer_id') END, received_at, 'request', request_id::VARCHAR FROM score_requests
  UNION ALL SELECT customer_id, created_at, 'assessment', id FROM credit_assessments
  UNION ALL SELECT customer_id, requested_at, 'erasure', request_id::VARCHAR FROM erasure_requests)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY event_at, kind, ref) AS event_no, event_at, kind, ref
FROM events WHERE customer_id IN (SELECT customer_id FROM customer_profiles)
"""


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """For each ledger transaction, what was known of its payer and receiver
    strictly before it: no row of the same or a later time counts.

    Rows of one account and time are summed up first, so that what came before
    them is the same for all, and only then looked up for every row."""
    rows = ledger_rows(read_ledger(spark, root), ["ts", "nameOrig", "nameDest", "amount", "isFraud"])
    nothing: Column = F.lit(None)
    score = F.struct("created_at", "risk_score")
    payments = rows.filter("nameOrig is not null").groupBy(F.col("nameOrig").alias("name"), F.col("ts").alias("at")).agg(
        F.count(F.lit(1)).alias("payer_txns"), F.max(F.when(~F.isnan("amount"), F.col("amount"))).alias("payer_max_amount"),
        F.count_if(F.col("isFraud") == 1).alias("payer_frauds")).withColumn("last", nothing.cast("struct<created_at:timestamp,risk_score:double>"))
    assessed = read_table(spark, root, "credit_assessments").groupBy("customer_id", "created_at").agg(
        F.min_by("risk_score", "id").alias("risk_score")).select(
        F.col("customer_id").alias("name"), F.col("created_at").alias("at"), F.lit(0).alias("payer_txns"),
        nothing.cast("double").alias("payer_max_amount"), F.lit(0).alias("payer_frauds"), score.alias("last"))
    paid = payments.union(assessed).groupBy("name", "at").agg(
        F.sum("payer_txns").alias("payer_txns"), F.max("payer_max_amount").alias("payer_max_amount"),
        F.sum("payer_frauds").alias("payer_frauds"), F.max("last").alias("last"))
    payers = add_earlier(paid, "name", ["at"], ["payer_txns", "payer_frauds"], ["payer_max_amount", "last"]).select(
        F.col("name").alias("nameOrig"), F.col("at").alias("ts"), "payer_txns", "payer_max_amount", "payer_frauds",
        F.col("last.risk_score").alias("last_score"))

    # A payer counts from the first time it pays a receiver.
    met = rows.filter("nameDest is not null").groupBy("nameDest", "nameOrig", "ts").agg(F.count(F.lit(1)).alias("receiver_txns"))
    first = met.filter("nameOrig is not null").groupBy("nameDest", "nameOrig").agg(F.min("ts").alias("ts")).select(
        "nameDest", "ts", F.lit(0).alias("receiver_txns"), F.lit(1).alias("receiver_payers"))
    received = met.select("nameDest", "ts", "receiver_txns", F.lit(0).alias("receiver_payers")).union(first).groupBy("nameDest", "ts").agg(
        F.sum("receiver_txns").alias("receiver_txns"), F.sum("receiver_payers").alias("receiver_payers"))
    receivers = add_earlier(received, "nameDest", ["ts"], ["receiver_txns", "receiver_payers"])
    return rows.join(payers, ["nameOrig", "ts"], "left").join(receivers, ["nameDest", "ts"], "left").select(
        "txn_id", "isFraud", "payer_txns", "payer_max_amount", "payer_frauds", "receiver_txns", "receiver_payers", "last_score")


POINT_IN_TIME_FEATURES_SQL = """
WITH ledger AS (SELECT DISTINCT txn_id, ts, nameOrig, nameDest, amount, isFraud FROM bank_txns),
scores AS (SELECT customer_id, created_at, arg_min(risk_score, id) AS risk_score FROM credit_assessments GROUP BY ALL),
firsts AS (SELECT nameDest, nameOrig, min(ts) AS ts FROM ledger WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL GROUP BY ALL),
payers AS (
  SELECT txn_id, count(*) OVER w AS txns, max(CASE WHEN amount::VARCHAR <> 'nan' THEN amount END) OVER w AS top,
         count(*) FILTER (isFraud = 1) OVER w AS frauds
  FROM ledger WHERE nameOrig IS NOT NULL
  WINDOW w AS (PARTITION BY nameOrig ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
receivers AS (
  SELECT txn_id, count(*) OVER (PARTITION BY nameDest ORDER BY epoch_us(ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS txns
  FROM ledger WHERE nameDest IS NOT NULL),
met AS (SELECT l.txn_id, count(*) AS n FROM ledger l JOIN firsts f ON f.nameDest = l.nameDest AND f.ts < l.ts GROUP BY ALL)
SELECT l.txn_id, l.isFraud, p.txns AS payer_txns, p.top AS payer_max_amount, p.frauds AS payer_frauds, r.txns AS receiver_txns,
       CASE WHEN l.nameDest IS NOT NULL THEN coalesce(m.n, 0) END AS receiver_payers, s.risk_score AS last_score
FROM ledger l LEFT JOIN payers p USING (txn_id) LEFT JOIN receivers r USING (txn_id) LEFT JOIN met m USING (txn_id)
ASOF LEFT JOIN scores s ON s.customer_id = l.nameOrig AND s.created_at < l.ts
"""
