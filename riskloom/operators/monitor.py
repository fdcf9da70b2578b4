"""Service-log parsing and tagging, request metrics and service health.

Every operator here is a projection or a grouped/windowed aggregate, so it
accepts a batch or a streaming DataFrame alike.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import session_tz, utc_text
from riskloom.functions.history import add_earlier

# ISO-8601 time (',' or '.' fractions, 'T' or space, optional zone), an
# upper-case log level and the rest of the line, separated by ' - '.
ISO_TIME = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?"
LOG_LEVELS = (r"ALERT|TRACE|DEBUG|NOTICE|INFO?(?:RMATION)?|WARN?(?:ING)?|ERR?(?:OR)?"
              r"|CRIT?(?:ICAL)?|FATAL|SEVERE|EMERG(?:ENCY)?")
LINE_PATTERN = rf"({ISO_TIME}) - ({LOG_LEVELS}) - (.*)"

# Topic tags in order, matched case-sensitively on the parsed message.
TAG_RULES = [
    ("fraud-detection", "fraud"),
    ("credit-risk", "credit.*risk"),
    ("api-requests", "API|endpoint|request"),
]
DEFAULT_APPLICATION = "risk-platform"
DEFAULT_ENVIRONMENT = "production"

# Latency histogram bucket upper bounds in seconds (the last is +inf).
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]


def parse_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp, read as UTC when it names no zone;
    null when absent or unparseable."""
    norm = F.regexp_replace(F.regexp_replace(text, ",", "."), r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    norm = F.regexp_replace(norm, r"([+-]\d{2})(\d{2})$", "$1:$2")
    zoned = F.when(norm.rlike(r"(Z|[+-]\d{2}:\d{2}|[+-]\d{2})$"), norm).otherwise(F.concat(norm, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def parse_logs(lines: DataFrame) -> DataFrame:
    """service_name, event_time, level and log_message per line.

    A line that is a JSON object is replaced by its message field and
    contributes its level and timestamp; then the first '<time> - <LEVEL> -
    <rest>' match sets time, level (it wins) and log_message. Lines that do
    not match keep null parsed fields."""
    msg = F.col("message")
    looks_json = msg.startswith("{") & msg.endswith("}")
    parsed = F.from_json(msg, "timestamp string, level string, message string, _corrupt string",
                         {"columnNameOfCorruptRecord": "_corrupt"})
    is_json = looks_json & parsed.isNotNull() & parsed["_corrupt"].isNull()
    step1 = lines.withColumns({
        "_text": F.when(is_json, F.coalesce(parsed["message"], msg)).otherwise(msg),
        "_jlevel": F.when(is_json, parsed["level"]),
        "_jtime": F.when(is_json, parsed["timestamp"])})
    text = F.col("_text")
    matched = F.coalesce(text.rlike(LINE_PATTERN), F.lit(False))
    ts = F.when(matched, F.regexp_extract(text, LINE_PATTERN, 1)).otherwise(F.col("_jtime"))
    level = F.when(matched, F.regexp_extract(text, LINE_PATTERN, 2)).otherwise(F.col("_jlevel"))
    body = F.when(matched, F.regexp_extract(text, LINE_PATTERN, 3))
    return step1.select("log_id", F.col("container_name").alias("service_name"),
                        parse_time(ts).alias("event_time"), level.alias("level"),
                        body.alias("log_message"), *[c for c in ("read_at",) if c in lines.columns])


def log_tags(message: Column, level: Column) -> Column:
    return F.array_compact(F.array(
        *[F.when(F.coalesce(message.rlike(p), F.lit(False)), F.lit(tag)) for tag, p in TAG_RULES],
        F.when(F.coalesce(level == "ERROR", F.lit(False)), F.lit("errors"))))


def tag_logs(parsed: DataFrame, application: str = DEFAULT_APPLICATION,
             environment: str = DEFAULT_ENVIRONMENT) -> DataFrame:
    """Topic tags, the banking-service flag and its configured fields."""
    banking = F.coalesce(F.col("service_name").contains("banking"), F.lit(False))
    return parsed.withColumns({
        "tags": log_tags(F.col("log_message"), F.col("level")),
        "banking": banking,
        "application": F.when(banking, F.lit(application)),
        "environment": F.when(banking, F.lit(environment))})


def event_day(parsed: DataFrame) -> DataFrame:
    """UTC day of the event time, or of the read time when unparsed."""
    return parsed.withColumn("day", utc_text(F.coalesce("event_time", "read_at"), "yyyy-MM-dd",
                                             session_tz(parsed)))


# Alert thresholds (yellow, red) of the running totals per endpoint.
TOTAL_THRESHOLDS = {"/predict/fraud": (1000, 5000), "/predict/credit_risk": (500, 2000)}


def total_colour(endpoint: Column, total: Column) -> Column:
    out = None
    for ep, (yellow, red) in TOTAL_THRESHOLDS.items():
        colour = (F.when(total >= red, "red").when(total >= yellow, "yellow").otherwise("green"))
        out = F.when(endpoint == ep, colour) if out is None else out.when(endpoint == ep, colour)
    return out


def request_totals(requests: DataFrame) -> DataFrame:
    counts = requests.groupBy("endpoint").agg(F.count(F.lit(1)).alias("total"))
    return counts.withColumn("colour", total_colour(F.col("endpoint"), F.col("total")))


def request_rates(requests: DataFrame, window: str = "5 minutes", slide: str | None = None,
                  seconds: float = 300.0) -> DataFrame:
    """Requests and errors (status >= 400) per second per endpoint and window."""
    win = F.window("created_at", window, slide) if slide else F.window("created_at", window)
    agg = requests.groupBy(win.alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"))
    eps = F.col("errors") / F.lit(seconds)
    return agg.select(F.col("w.start").alias("window_start"), "endpoint", "requests", "errors",
                      (F.col("requests") / F.lit(seconds)).alias("rps"), eps.alias("eps"),
                      F.when(eps >= 1, "red").when(eps >= 0.1, "yellow").otherwise("green").alias("colour"))


def latency_quantiles(requests: DataFrame, qs: Sequence[float] = (0.5, 0.95, 0.99),
                      window: str = "5 minutes") -> DataFrame:
    """Per endpoint and window, quantiles interpolated linearly inside
    cumulative latency buckets (a value in the +inf bucket reports the
    largest finite bound)."""
    s = F.col("response_time_ms") / F.lit(1000.0)
    rows = requests.filter(F.col("response_time_ms").isNotNull())
    agg = rows.groupBy(F.window("created_at", window).alias("w"), "endpoint").agg(
        F.array(*[F.count_if(s <= F.lit(b)) for b in LATENCY_BOUNDS], F.count(F.lit(1))).alias("c"))
    bounds = F.array(*[F.lit(b) for b in LATENCY_BOUNDS], F.lit(float("inf")))
    n = len(LATENCY_BOUNDS) + 1
    out = agg.select(F.col("w.start").alias("window_start"), "endpoint", "c",
                     F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    total = F.element_at(F.col("c"), n)
    r = F.col("q") * total
    idx = F.array_min(F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.col("c")[i] >= r))
    b_i, c_i = bounds[idx], F.col("c")[idx]
    b_prev = F.when(idx == 0, F.lit(0.0)).otherwise(bounds[idx - 1])
    c_prev = F.when(idx == 0, F.lit(0)).otherwise(F.col("c")[idx - 1])
    value = F.when(idx == n - 1, F.lit(LATENCY_BOUNDS[-1])).otherwise(
        b_prev + (b_i - b_prev) * (r - c_prev) / (c_i - c_prev))
    return out.select("window_start", "endpoint", "q", value.alias("seconds"))


def service_health(probes: DataFrame) -> DataFrame:
    """Latest probe per (job, instance): UP when up = 1, DOWN when 0."""
    latest = probes.groupBy("job", "instance").agg(F.max(F.struct("scraped_at", "probe_id", "up")).alias("p"))
    return latest.select("job", "instance", F.col("p.scraped_at").alias("last_scraped_at"),
                         F.when(F.col("p.up") == 1, "UP").when(F.col("p.up") == 0, "DOWN").alias("status"))


def service_outages(probes: DataFrame) -> DataFrame:
    """Every unbroken run of failed probes of a (job, instance), numbered from
    the oldest; it ends with the next probe, or not yet.

    The failed probes of an outage, and the one that ends it, have the same number of
    successful probes before them. That number is counted in ranges, so an instance
    with many probes is not one task's work."""
    up = F.col("up") != 0
    counted = add_earlier(probes.select(F.struct("job", "instance").alias("service"), "scraped_at", "probe_id", "up",
                                        up.cast("long").alias("ups")), "service", ["scraped_at", "probe_id"], sums=["ups"])
    outages = counted.groupBy("service", "ups").agg(
        F.min(F.when(~up, F.col("scraped_at"))).alias("started_at"), F.max(F.when(up, F.col("scraped_at"))).alias("ended_at"),
        F.count_if(~up).alias("failed_probes")).filter("failed_probes > 0")
    number = F.row_number().over(Window.partitionBy("service").orderBy("ups"))
    return outages.select("service.job", "service.instance", number.alias("outage_no"), "started_at", "ended_at", "failed_probes")
