"""Chat intent classification and conversation history.

Intent and reply are column expressions; history operations are per-user
windows ordered by the client sequence number, with re-delivered messages
(same user and sequence) collapsed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import materialize
from riskloom.functions.text import contains_any

# Intent keyword groups, tested in this order on the lower-cased message;
# the first group with any substring hit wins, otherwise "other".
INTENT_KEYWORDS = [
    ("fraud", ["fraud", "suspicious", "security"]),
    ("account", ["balance", "account", "money"]),
    ("credit", ["credit", "loan", "mortgage"]),
    ("payments", ["transfer", "payment", "send"]),
    ("greeting", ["hello", "hi", "help"]),
]
HISTORY_TURNS = 20
CONTEXT_TURNS = 6


def intent(message: Column) -> Column:
    low = F.lower(message)
    out = None
    for name, words in INTENT_KEYWORDS:
        cond = contains_any(low, words)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("other"))


def reply(message: Column) -> Column:
    """The assistant turn for a message: the intent name, or for an
    unrecognised message 'other: ' followed by the message."""
    i = intent(message)
    return F.when(i == "other", F.concat(i, F.lit(": "), message)).otherwise(i)


def classify_intent(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("message").isNotNull()).select(
        "message_id", "user_id", intent(F.col("message")).alias("intent"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse re-deliveries: one row per (user_id, seq)."""
    return messages.dropDuplicates(["user_id", "seq"])


def trim_history(messages: DataFrame, n: int = HISTORY_TURNS) -> DataFrame:
    """Each user's n most recent messages (by seq), ranked from 1."""
    w = Window.partitionBy("user_id").orderBy(F.col("seq").desc())
    return (distinct_messages(messages).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n))


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def previous_messages(usable: DataFrame, k: int, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add ``_prev``: the user's k previous messages (by seq) with replies.

    A window per user would put a very busy user in one task. Instead seq
    is cut into equal ranges, one for ``rows_per_bucket`` messages (seq grows with
    time, so a busy user spreads over many of them) and the lag window runs per (user,
    bucket). The first rows of a bucket take their predecessors from a
    carry: each bucket's last k messages form a small table (at most k rows
    per bucket) whose per-user window yields the k messages before every
    bucket, joined back on (user, bucket).
    """
    item = F.struct(F.col("seq"), F.col("message").alias("m"), reply(F.col("message")).alias("r"))
    rng = usable.agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"),
                     F.ceil(F.count(F.lit(1)) / rows_per_bucket).cast("double").alias("_buckets"))
    width = (F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
    # one-row broadcast
    m = usable.crossJoin(F.broadcast(rng)).withColumn(
        "_b", F.floor((F.col("seq") - F.col("_lo")).cast("double") * F.col("_buckets") / width))
    w_in = Window.partitionBy("user_id", "_b").orderBy("seq")
    m = materialize(m.withColumn("_item", item).withColumn(
        "_prev_in", F.collect_list("_item").over(w_in.rowsBetween(-k, -1))))
    w_tail = Window.partitionBy("user_id", "_b").orderBy(F.col("seq").desc())
    tails = m.withColumn("_t", F.row_number().over(w_tail)).filter(F.col("_t") <= k)
    w_carry = Window.partitionBy("user_id").orderBy("_b", "seq")
    carry = (tails.withColumn("_carry", F.collect_list("_item").over(w_carry.rowsBetween(-k, -1)))
             .withColumn("_nt", F.count(F.lit(1)).over(Window.partitionBy("user_id", "_b")))
             .filter(F.col("_t") == F.col("_nt"))
             .select("user_id", "_b", "_carry"))
    joined = m.join(carry, ["user_id", "_b"], "left")
    both = F.concat(F.coalesce(F.col("_carry"), F.array().cast(joined.schema["_prev_in"].dataType)),
                    F.col("_prev_in"))
    prev = F.slice(both, F.greatest(F.size(both) - F.lit(k - 1), F.lit(1)), k)
    return joined.withColumn("_prev", prev).drop("_lo", "_hi", "_buckets", "_b", "_item", "_prev_in", "_carry")


def conversation_context(messages: DataFrame, n: int = CONTEXT_TURNS) -> DataFrame:
    """At each user message, the last n turns ending with it as a prompt:
    'User: ' / 'Assistant: ' lines, then a closing 'Assistant:' line."""
    usable = distinct_messages(messages.filter(F.col("message").isNotNull()))
    with_prev = previous_messages(usable, (n - 1) // 2 + 1)
    turns = F.concat(
        F.flatten(F.transform("_prev", lambda p: F.array(_turn("user", p["m"]), _turn("assistant", p["r"])))),
        F.array(_turn("user", F.col("message"))))
    last = F.slice(turns, F.greatest(F.size(turns) - F.lit(n - 1), F.lit(1)), n)
    lines = F.transform(last, lambda t: F.concat(
        F.when(t["role"] == "user", F.lit("User: ")).otherwise(F.lit("Assistant: ")), t["text"]))
    context = F.concat(F.array_join(lines, "\n"), F.lit("\nAssistant:"))
    return with_prev.select("user_id", "seq", context.alias("context"))


def final_history(messages: DataFrame, turns: int = HISTORY_TURNS) -> DataFrame:
    """Each user's retained conversation: the last turns/2 usable messages
    and their replies, numbered oldest first."""
    usable = messages.filter(F.col("message").isNotNull())
    kept = trim_history(usable, turns // 2)
    pairs = kept.select("user_id", "seq", "rank", F.inline(F.array(
        F.struct(F.lit(0).alias("k"), F.lit("user").alias("role"), F.col("message").alias("text")),
        F.struct(F.lit(1).alias("k"), F.lit("assistant").alias("role"), reply(F.col("message")).alias("text")))))
    per_user = F.count(F.lit(1)).over(Window.partitionBy("user_id")) / 2
    return pairs.select(
        "user_id",
        ((per_user - F.col("rank")) * 2 + F.col("k") + 1).cast("int").alias("turn_no"),
        "role", "text")
