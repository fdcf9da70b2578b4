"""Streams: the drained result equals the batch result and survives reruns."""

import os
import tempfile

from pyspark.sql import functions as F

from riskloom.operators import conversations
from riskloom.streaming import jobs
from riskloom.streaming.sinks import latest_versions, run_available
from riskloom.sources.tables import read_table


def test_conversation_state_equals_batch_history(spark, sf001):
    out = tempfile.mkdtemp(prefix="riskloom-chat-")
    run_available(jobs.conversation_stream(jobs.read_stream(spark, sf001, "chat_messages"),
                                           os.path.join(out, "h"), os.path.join(out, "_ck")))
    latest = latest_versions(spark, os.path.join(out, "h"), ["user_id"])
    streamed = latest.select("user_id", F.posexplode("messages").alias("i", "text"))
    batch = conversations.final_history(read_table(spark, sf001, "chat_messages")).filter(
        F.col("role") == "user")
    s = {(r["user_id"], r["i"] * 2 + 1, r["text"]) for r in streamed.collect()}
    b = {(r["user_id"], r["turn_no"], r["text"]) for r in batch.collect()}
    assert s == b


def test_a_busy_user_sends_few_messages_from_each_task(spark):
    rows = [("busy" if i % 5 else f"u{i % 50}", i // 2 * 2, f"m{i // 2 * 2}") for i in range(5000)]       # every message twice
    table = spark.createDataFrame(rows, "user_id string, seq long, message string").repartition(3)
    got = jobs.newest_messages(table, 10).withColumn("part", F.spark_partition_id())
    assert got.groupBy("user_id", "part").count().agg(F.max("count")).first()[0] == 10
    newest = lambda df: {tuple(r) for r in conversations.trim_history(df, 10).select("user_id", "seq", "message").collect()}
    assert newest(got) == newest(table)


def test_rate_stream_equals_batch(spark, sf001):
    from riskloom.operators import monitor
    out = tempfile.mkdtemp(prefix="riskloom-rates-")
    run_available(jobs.rates_stream(jobs.read_stream(spark, sf001, "api_logs"), os.path.join(out, "r"),
                                    os.path.join(out, "_ck")))
    streamed = latest_versions(spark, os.path.join(out, "r"), ["window_start", "endpoint"])
    batch = monitor.request_rates(read_table(spark, sf001, "api_logs"))
    cols = ["window_start", "endpoint", "requests", "errors", "colour"]
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(streamed.select(*cols)).count() == 0
