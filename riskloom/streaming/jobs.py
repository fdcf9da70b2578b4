"""Streaming jobs: fraud request scoring, chat state, log ingestion and
request metrics. Each reads its table as a file stream, keeps progress in
a checkpoint folder and writes through a replay-safe sink, so a stop and
restart neither loses nor duplicates rows. The ``(spark, root)`` entry
points drain what is available and return the resulting table.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from riskloom.operators import conversations, monitor, requests
from riskloom.plans.customers import fraud_prediction_rows
from riskloom.session import ship_library, workspace
from riskloom.sources.tables import SCHEMAS, table_path
from riskloom.streaming.sinks import latest_versions, run_available, versioned_writer


# Version of the checkpoint and output layout of these jobs.
STREAM_LAYOUT = "stream-v4"


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as a file stream: the folder under ``root`` is followed and
    files named for the table (``<name>.parquet``, or files inside a
    ``<name>.parquet`` folder) are picked up as they land."""
    path = table_path(root, name)
    if _is_dir(spark, path):
        return spark.readStream.schema(SCHEMAS[name]).parquet(path)
    return (spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
            .parquet(root.rstrip("/")))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def score_fraud_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Score arriving fraud requests into the prediction log; rejected
    requests go to an error table. Each micro-batch writes its own
    ``batch=<id>`` folder with overwrite, so a replayed batch replaces its
    earlier attempt and the file source's checkpointed offsets hand every
    request to exactly one batch: no history is re-read per batch."""
    coerced = requests.coerce_fraud_requests(stream)
    log_writer = versioned_writer(os.path.join(target, "fraud_predictions"))
    error_writer = versioned_writer(os.path.join(target, "rejected_requests"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        log_writer(fraud_prediction_rows(batch), batch_id)
        error_writer(batch.filter(F.col("error").isNotNull()).select("request_id", "received_at", "error"),
                     batch_id)
        batch.unpersist()

    writer = coerced.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "stream_fraud_scores", root, STREAM_LAYOUT)
    run_available(score_fraud_stream(read_stream(spark, root, "score_requests"), base,
                                     os.path.join(base, "_checkpoint")))
    return spark.read.parquet(os.path.join(base, "fraud_predictions")).select(
        "request_id", "received_at", "fraud_probability", "is_fraud_predicted", "risk_level")


HISTORY_STATE = T.StructType([T.StructField("seqs", T.ArrayType(T.LongType())),
                              T.StructField("messages", T.ArrayType(T.StringType())),
                              T.StructField("replies", T.ArrayType(T.StringType()))])
HISTORY_OUT = T.StructType([T.StructField("user_id", T.StringType()),
                            T.StructField("last_seq", T.LongType()),
                            T.StructField("seqs", T.ArrayType(T.LongType())),
                            T.StructField("messages", T.ArrayType(T.StringType())),
                            T.StructField("replies", T.ArrayType(T.StringType()))])


def _history_update(keep: int, idle_ms: int | None):
    """Keyed state of one user: the last ``keep`` messages by seq (with
    their replies). Arrival order does not matter: state and new rows are
    merged, re-deliveries collapse on seq, and the newest ``keep`` remain
    (keeping the newest of a union is the newest of the newest parts).
    With ``idle_ms`` a user idle that long is dropped from state."""
    def update(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        merged = {}
        if state.exists:
            for s, m, r in zip(*state.get):
                merged[int(s)] = (m, r)
        # A busy user's rows arrive in several Arrow batches: trim after
        # each one, so memory stays at one batch plus ``keep`` turns.
        for pdf in batches:
            for s, m, r in zip(pdf["seq"].tolist(), pdf["message"].tolist(), pdf["reply"].tolist()):
                merged[int(s)] = (m, r)
            if len(merged) > keep:
                merged = {s: merged[s] for s in sorted(merged)[-keep:]}
        kept = sorted(merged)[-keep:]
        new_state = ([int(s) for s in kept], [merged[s][0] for s in kept], [merged[s][1] for s in kept])
        state.update(new_state)
        if idle_ms is not None:
            state.setTimeoutDuration(idle_ms)
        yield pd.DataFrame({"user_id": [key[0]], "last_seq": [kept[-1]], "seqs": [new_state[0]],
                            "messages": [new_state[1]], "replies": [new_state[2]]})
    return update


def newest_messages(messages: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` newest messages of each user in each partition of ``messages(user_id, seq, message)``.

    Older ones can't be among a user's newest overall. So a user who writes a large
    share of all messages sends no more than these from each task to the one that keeps the user's state."""
    def newest(batches):
        kept = None
        for batch in batches:
            rows = (batch if kept is None else pd.concat([kept, batch])).drop_duplicates(["user_id", "seq"])
            kept = rows.sort_values("seq").groupby("user_id", dropna=False).tail(keep)
        if kept is not None:
            yield kept

    return messages.select("user_id", "seq", "message").mapInPandas(newest, "user_id string, seq long, message string")


def conversation_stream(stream: DataFrame, target: str, checkpoint: str, turns: int = 20,
                        available_now: bool = True, idle_ms: int | None = None):
    """Per-user conversation state from a message stream. ``idle_ms`` (a
    processing-time timeout) is meant for long-running queries; a drain
    (``available_now``) runs without one, since pending timeouts keep a
    drain from finishing."""
    ship_library(stream.sparkSession)
    usable = newest_messages(stream.filter(F.col("message").isNotNull()), turns // 2).withColumn(
        "reply", conversations.reply(F.col("message")))
    keyed = usable.groupBy("user_id").applyInPandasWithState(
        _history_update(turns // 2, idle_ms), HISTORY_OUT, HISTORY_STATE, "update",
        GroupStateTimeout.NoTimeout if idle_ms is None else GroupStateTimeout.ProcessingTimeTimeout)
    writer = keyed.writeStream.outputMode("update").foreachBatch(versioned_writer(target)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Final conversation state per user: the last 20 turns, oldest first."""
    base = workspace(spark, "stream_conversations", root, STREAM_LAYOUT)
    out = os.path.join(base, "history")
    run_available(conversation_stream(read_stream(spark, root, "chat_messages"), out,
                                      os.path.join(base, "_checkpoint")))
    latest = latest_versions(spark, out, ["user_id"])
    turns = latest.select("user_id", F.posexplode(F.arrays_zip("messages", "replies")).alias("i", "p"))
    return turns.select("user_id", F.inline(F.array(
        F.struct((F.col("i") * 2 + 1).cast("int").alias("turn_no"), F.lit("user").alias("role"),
                 F.col("p.messages").alias("text")),
        F.struct((F.col("i") * 2 + 2).cast("int").alias("turn_no"), F.lit("assistant").alias("role"),
                 F.col("p.replies").alias("text")))))


LOG_COLUMNS = ["log_id", "service_name", "event_time", "level", "log_message", "tags", "day"]


def log_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Parse, tag and write log lines partitioned by event day with the
    exactly-once file sink."""
    parsed = monitor.event_day(monitor.tag_logs(monitor.parse_logs(stream)))
    writer = (parsed.select(*LOG_COLUMNS).writeStream.format("parquet").partitionBy("day")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_service_logs(spark: SparkSession, root: str) -> DataFrame:
    base = workspace(spark, "ingest_service_logs", root, STREAM_LAYOUT)
    out = os.path.join(base, "logs")
    run_available(log_stream(read_stream(spark, root, "service_logs"), out,
                             os.path.join(base, "_checkpoint")))
    logs = spark.read.parquet(out)
    return logs.withColumn("day", F.col("day").cast("string")).select(*LOG_COLUMNS)


def totals_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    counts = stream.groupBy("endpoint").agg(F.count(F.lit(1)).alias("total"))
    writer = counts.writeStream.outputMode("update").foreachBatch(versioned_writer(target)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def request_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running request totals per endpoint over the request stream, with
    alert colours for the scoring endpoints."""
    base = workspace(spark, "request_totals", root, STREAM_LAYOUT)
    out = os.path.join(base, "totals")
    run_available(totals_stream(read_stream(spark, root, "api_logs"), out,
                                os.path.join(base, "_checkpoint")))
    latest = latest_versions(spark, out, ["endpoint"])
    return latest.select("endpoint", "total",
                         monitor.total_colour(F.col("endpoint"), F.col("total")).alias("colour"))


def rates_stream(stream: DataFrame, target: str, checkpoint: str, lateness: str = "6 hours",
                 available_now: bool = True):
    """Windowed request and error rates with a watermark of ``lateness``:
    rows up to that late still update their window."""
    rates = monitor.request_rates(stream.withWatermark("created_at", lateness))
    writer = rates.writeStream.outputMode("update").foreachBatch(versioned_writer(target)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
