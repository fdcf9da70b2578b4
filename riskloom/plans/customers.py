"""Customer profile, credit assessment and scoring-request jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize
from riskloom.operators import credit, customers, drift, requests, scoring
from riskloom.session import workspace
from riskloom.sources.sinks import insert_new
from riskloom.sources.tables import read_ledger, read_table, valid_ledger_rows


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def registration_candidates(reqs: DataFrame) -> DataFrame:
    """Register requests, and enhanced credit requests asking for a profile."""
    parsed = requests.parse_body(reqs)
    j = F.col("j")
    wanted = ((F.col("route") == requests.REGISTER_ROUTE)
              | ((F.col("route") == requests.CREDIT_ENHANCED_ROUTE)
                 & (F.lower(j["create_profile"]) == "true")))
    return parsed.filter(j.isNotNull() & wanted).select(
        "request_id", "received_at", j["customer_id"].alias("customer_id"),
        *[j[c].alias(c) for c in requests.CREDENTIALS])


PROFILE_COLUMNS = ["customer_id", "hashed_password", "security_question_1", "security_answer_1_hash",
                   "security_question_2", "security_answer_2_hash", "created_at", "last_login",
                   "is_active"]


def onboard_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Insert-only merge of new profiles from registration requests; the
    returned table holds every profile this job created, each once."""
    target = target or workspace(spark, "onboard_customers", root)
    fresh = customers.new_profiles(registration_candidates(_t(spark, root, "score_requests")),
                                   _t(spark, root, "customer_profiles"))
    insert_new(fresh, target, ["customer_id"])
    return spark.read.parquet(target).select(*PROFILE_COLUMNS)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    parsed = requests.parse_body(_t(spark, root, "score_requests")
                                 .filter(F.col("route").isin(*requests.CREDIT_ROUTES)))
    reqs = parsed.select("request_id", F.col("j")["customer_id"].alias("customer_id")).filter(
        F.col("customer_id").isNotNull())
    return customers.active_requests(reqs, _t(spark, root, "customer_profiles")).select(
        "request_id", "customer_id", "security_question_1", "security_question_2")


def audit_access_attempts(spark: SparkSession, root: str) -> DataFrame:
    return customers.audit_access_attempts(_t(spark, root, "access_attempts"),
                                           _t(spark, root, "customer_profiles"))


def update_last_login(spark: SparkSession, root: str) -> DataFrame:
    """Merge last_login into a new profile snapshot and return it. Each run
    writes its own, so the results of earlier ones stay readable."""
    out = os.path.join(workspace(spark, "update_last_login", root), f"snapshot-{uuid.uuid4().hex}", "customer_profiles")
    merged = customers.update_last_login(_t(spark, root, "customer_profiles"),
                                         _t(spark, root, "access_attempts"))
    merged.write.parquet(out)
    return spark.read.parquet(out).select("customer_id", "last_login")


def latest_assessments(spark: SparkSession, root: str) -> DataFrame:
    return customers.latest_assessments(_t(spark, root, "credit_assessments"), 10).select(
        "id", "customer_id", "created_at", "risk_score", F.col("rank").cast("int"))


def assessment_history(spark: SparkSession, root: str) -> DataFrame:
    """Each profiled customer's stored assessments, newest first, one row
    per assessment with its position in the customer's history."""
    return customers.assessment_history(_t(spark, root, "customer_profiles"),
                                        _t(spark, root, "credit_assessments"))


def recent_records(spark: SparkSession, root: str) -> DataFrame:
    return customers.recent_records(_t(spark, root, "credit_assessments"), 10).select(
        F.col("rank").cast("int"), "id", "customer_id", "created_at", "risk_score", "risk_category")


def credit_report(spark: SparkSession, root: str) -> DataFrame:
    return customers.credit_report(_t(spark, root, "customer_profiles"),
                                   _t(spark, root, "credit_assessments"))


def recommend_credit(spark: SparkSession, root: str) -> DataFrame:
    a = _t(spark, root, "credit_assessments")
    rec = F.col("recommendation")
    return scoring.recommend_credit(a).select(
        "id", "customer_id", "risk_score", "recommendation_code",
        (rec.isNotNull() & (rec != "")).alias("has_stored_text"))


ARCHIVE_COLUMNS = ["original_customer_id", "deletion_reason", "deleted_at", "archived_assessments",
                   "archived_profile_data", "deleted_by_system"]


def _archive(spark: SparkSession, root: str) -> str:
    target = os.path.join(workspace(spark, "customer_erasure", root), "deleted_customer_data")
    archive = customers.archive_customers(_t(spark, root, "erasure_requests"),
                                          _t(spark, root, "customer_profiles"),
                                          _t(spark, root, "credit_assessments"))
    insert_new(archive, target, ["original_customer_id"])
    return target


def archive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Append each erased customer's archive row once (reruns add nothing)."""
    return spark.read.parquet(_archive(spark, root)).select(*ARCHIVE_COLUMNS)


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Archive first, then write new snapshots of profiles and assessments
    without the erased customers (new folders, never the inputs)."""
    _archive(spark, root)
    base = os.path.join(workspace(spark, "customer_erasure", root), f"snapshot-{uuid.uuid4().hex}")
    kept_profiles, kept_assessments = customers.remaining_rows(
        _t(spark, root, "erasure_requests"), _t(spark, root, "customer_profiles"),
        _t(spark, root, "credit_assessments"))
    p_path = os.path.join(base, "customer_profiles")
    a_path = os.path.join(base, "credit_assessments")
    kept_profiles.write.parquet(p_path)
    kept_assessments.write.parquet(a_path)
    p = spark.read.parquet(p_path).select(F.lit("customer_profiles").alias("table"), "id", "customer_id")
    a = spark.read.parquet(a_path).select(F.lit("credit_assessments").alias("table"), "id", "customer_id")
    return p.unionByName(a)


def coerce_fraud_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.coerce_fraud_requests(_t(spark, root, "score_requests"))


def coerce_credit_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.coerce_credit_requests(_t(spark, root, "score_requests")).drop("received_at")


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far live fraud requests differ from the valid ledger, feature by feature."""
    numeric = ["amount", "step", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    ledger = valid_ledger_rows(read_ledger(spark, root), [*numeric, "type"])
    asked = coerce_fraud_requests(spark, root).filter("error is null")
    return drift.population_stability(ledger, asked, numeric, ["type"]).select(
        "feature", F.col("expected_values").alias("ledger_values"), F.col("actual_values").alias("request_values"), "psi")


MODEL_VERSION = "rules-v1"
PREDICTION_LOG = ["request_id", "amount", "transaction_type", "oldbalanceOrg", "newbalanceOrig",
                  "oldbalanceDest", "newbalanceDest", "step", "fraud_probability",
                  "is_fraud_predicted", "risk_level", "model_version"]


def fraud_prediction_rows(coerced: DataFrame) -> DataFrame:
    """Accepted fraud requests scored by the live rules, in log layout
    (a zero step is logged as 1)."""
    scored = scoring.score_fraud(coerced.filter(F.col("error").isNull()),
                                 prob="fraud_probability", flag="is_fraud_predicted")
    return scored.select(
        "request_id", "received_at", "amount", F.col("type").alias("transaction_type"),
        "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
        F.when(F.col("step") == 0, F.lit(1)).otherwise(F.col("step")).alias("step"),
        "fraud_probability", "is_fraud_predicted", "risk_level",
        F.lit(MODEL_VERSION).alias("model_version"))


def score_fraud_requests(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Score accepted requests, append them to the prediction log once per
    request id and write rejected ones with their error to a side table."""
    target = target or workspace(spark, "score_fraud_requests", root)
    coerced = requests.coerce_fraud_requests(_t(spark, root, "score_requests"))
    insert_new(fraud_prediction_rows(coerced), os.path.join(target, "fraud_predictions"),
               ["request_id"])
    insert_new(coerced.filter(F.col("error").isNotNull()).select("request_id", "received_at", "error"),
               os.path.join(target, "rejected_requests"), ["request_id"])
    return spark.read.parquet(os.path.join(target, "fraud_predictions")).select(*PREDICTION_LOG)


def score_credit_rules(spark: SparkSession, root: str) -> DataFrame:
    coerced = requests.coerce_credit_requests(_t(spark, root, "score_requests"),
                                              [requests.CREDIT_RULE_ROUTE])
    ok = coerced.filter(F.col("error").isNull())
    scored = scoring.credit_contributions(scoring.score_credit(ok))
    return scored.select("request_id", "customer_id", "risk_score", "risk_category", "contributions")


def assessment_status(coerced: DataFrame, profiles: DataFrame) -> DataFrame:
    """Status of each accepted enhanced request, taken in (received_at,
    request_id) order: scored for active customers; created for the first
    complete registration of an id without a profile (later requests of
    that id are scored); id_taken for an inactive profile; else incomplete or
    not_found."""
    if "complete" not in coerced.columns:
        coerced = customers.digest_credentials(coerced)
    p = profiles.select("customer_id", F.col("is_active").alias("_active"))
    r = coerced.join(p, "customer_id", "left")
    complete = F.col("complete")
    order = F.struct("received_at", "request_id")
    creatable = F.col("create_profile") & F.col("_active").isNull() & complete
    first = (r.filter(creatable).groupBy("customer_id").agg(F.min(order).alias("_first")))
    r = r.join(first, "customer_id", "left")
    status = (F.when(F.col("_active") == F.lit(True), "scored")
              .when(F.col("_first").isNotNull() & (order == F.col("_first")), "created")
              .when(F.col("_first").isNotNull() & (order > F.col("_first")), "scored")
              .when(F.col("_active").isNotNull(), "id_taken")
              .when(F.col("create_profile") & ~complete, "incomplete")
              .otherwise("not_found"))
    return r.withColumn("status", status).drop("_active", "_first")


def assess_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Assess enhanced credit requests against the profiles; created
    profiles are inserted (digests only) and scored rows appended to the
    assessment log, each keyed so that reruns add nothing."""
    target = target or workspace(spark, "assess_customers", root)
    profiles = _t(spark, root, "customer_profiles")
    coerced = requests.coerce_credit_requests(_t(spark, root, "score_requests"),
                                              [requests.CREDIT_ENHANCED_ROUTE], keep_credentials=True)
    with_status = assessment_status(coerced.filter(F.col("error").isNull()), profiles)
    scored = scoring.credit_step_contributions(scoring.score_credit_enhanced(with_status))
    assessed = F.col("status").isin("scored", "created")
    result = scored.select(
        "request_id", "received_at", "customer_id", "status",
        *[F.when(assessed, F.col(c)).alias(c) for c in
          ["risk_score", "band", "action", "contributions", "assessment_note"]],
        *[F.col(c) for c in customers.ASSESSMENT_INPUTS],
        "complete", "hashed_password", "security_question_1", "security_answer_1_hash",
        "security_question_2", "security_answer_2_hash")
    # Reused by three writes; kept in executor storage for this job only.
    result = result.persist()
    created = result.filter(F.col("status") == "created")
    insert_new(customers.new_profiles(created, profiles), os.path.join(target, "customer_profiles"),
               ["customer_id"])
    log = customers.assessment_records(result.filter(assessed).withColumn("created_at", F.col("received_at")),
                                       F.col("request_id").cast("string"))
    insert_new(log, os.path.join(target, "credit_assessments"), ["request_id"])
    decisions = os.path.join(target, f"decisions-{uuid.uuid4().hex}")
    result.select("request_id", "customer_id", "status", "risk_score", "band", "action",
                  "contributions").write.parquet(decisions)
    result.unpersist()
    return spark.read.parquet(decisions)


def record_credit_assessments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The assessments that scored credit requests add to the assessment table."""
    target = target or workspace(spark, "record_credit_assessments", root)
    assess_customers(spark, root, target)
    return spark.read.parquet(os.path.join(target, "credit_assessments")).select(
        "request_id", "user_id", "customer_id", *customers.ASSESSMENT_INPUTS, "risk_score", "risk_category",
        "shap_values", "model_version", "assessment_notes", "recommendation", "created_at")


def reassess_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Score every active customer from the ledger, compare with the newest
    stored assessment and store the new one, once for each state of the ledger."""
    target = target or workspace(spark, "reassess_customers", root)
    active = _t(spark, root, "customer_profiles").filter("is_active").select("customer_id")
    payers = credit.credit_features(valid_ledger_rows(read_ledger(spark, root), ["nameOrig", "step", "amount", "isFraud"]))
    scored = materialize(scoring.credit_step_contributions(scoring.score_credit_enhanced(
        payers.withColumnRenamed("nameOrig", "customer_id").join(active, "customer_id"))))
    state = F.to_json(F.struct("customer_id", *customers.ASSESSMENT_INPUTS))
    insert_new(customers.assessment_records(scored.withColumn("created_at", F.current_timestamp()), state),
               os.path.join(target, "credit_assessments"), ["id"])
    newest = _t(spark, root, "credit_assessments").groupBy("customer_id").agg(F.min(F.struct(
        (-F.unix_micros("created_at")).alias("age"), "id", "risk_score", "created_at")).alias("last"))
    return scored.join(newest, "customer_id", "left").select(
        "customer_id", "risk_score", F.col("band").alias("risk_category"),
        F.col("last.risk_score").alias("previous_score"), F.col("last.created_at").alias("previous_at"),
        (F.col("risk_score") - F.col("last.risk_score")).alias("change"))
