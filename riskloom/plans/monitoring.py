"""Chat, service-log and request-metric jobs over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import conversations, monitor
from riskloom.sources.tables import read_table


def classify_intent(spark: SparkSession, root: str) -> DataFrame:
    return conversations.classify_intent(read_table(spark, root, "chat_messages"))


def trim_history(spark: SparkSession, root: str) -> DataFrame:
    return conversations.trim_history(read_table(spark, root, "chat_messages")).select(
        "user_id", "seq", "sent_at", "message", F.col("rank").cast("int"))


def conversation_context(spark: SparkSession, root: str) -> DataFrame:
    return conversations.conversation_context(read_table(spark, root, "chat_messages"))


def parse_logs(spark: SparkSession, root: str) -> DataFrame:
    return monitor.parse_logs(read_table(spark, root, "service_logs")).select(
        "log_id", "service_name", "event_time", "level", "log_message")


def tag_logs(spark: SparkSession, root: str) -> DataFrame:
    return monitor.tag_logs(monitor.parse_logs(read_table(spark, root, "service_logs"))).select(
        "log_id", "tags", "banking", "application", "environment")


def request_rates(spark: SparkSession, root: str) -> DataFrame:
    return monitor.request_rates(read_table(spark, root, "api_logs"))


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return monitor.latency_quantiles(read_table(spark, root, "api_logs"))


def service_health(spark: SparkSession, root: str) -> DataFrame:
    return monitor.service_health(read_table(spark, root, "health_probes"))


def service_outages(spark: SparkSession, root: str) -> DataFrame:
    return monitor.service_outages(read_table(spark, root, "health_probes"))
