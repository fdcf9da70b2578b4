"""Log parsing, tagging and request metrics on made-up log lines and requests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import monitor

LINES = "log_id long, container_name string, read_at timestamp, message string"
READ = datetime(2026, 3, 2)


def test_parse_and_tag(spark):
    rows = [
        (1, "banking-api", READ, "2026-03-21 02:00:58,033 - INFO - API request on endpoint /x"),
        (2, None, READ, '{"timestamp": "2026-03-10T03:32:20.245Z", "level": "ERROR", "message": "Failed"}'),
        (3, "search", READ, '{"timestamp": "x", "level": "WARNING", "message": "2026-03-06T15:44:20+00:00 - DEBUG - credit and risk"}'),
        (4, "banking-chat", READ, "{not json but braces}"),
        (5, "svc", READ, "prefix 2026-03-06T15:44:20Z - WARN - fraud alert"),
        (6, "svc", READ, ""),
    ]
    parsed = {r["log_id"]: r for r in monitor.tag_logs(monitor.parse_logs(spark.createDataFrame(rows, LINES))).collect()}
    assert parsed[1]["event_time"] == datetime(2026, 3, 21, 2, 0, 58, 33000)
    assert parsed[1]["level"] == "INFO" and parsed[1]["tags"] == ["api-requests"]
    assert parsed[1]["banking"] and parsed[1]["application"] == monitor.DEFAULT_APPLICATION
    assert parsed[2]["level"] == "ERROR" and parsed[2]["log_message"] is None
    assert parsed[2]["event_time"] == datetime(2026, 3, 10, 3, 32, 20, 245000)
    assert parsed[2]["tags"] == ["errors"] and parsed[2]["banking"] is False
    assert parsed[3]["level"] == "DEBUG" and parsed[3]["tags"] == ["credit-risk"]
    assert parsed[3]["event_time"] == datetime(2026, 3, 6, 15, 44, 20)
    assert parsed[4]["log_message"] is None and parsed[4]["tags"] == []
    assert parsed[5]["log_message"] == "fraud alert" and parsed[5]["tags"] == ["fraud-detection"]
    assert parsed[6]["event_time"] is None


REQ = "endpoint string, status_code int, response_time_ms double, created_at timestamp"


def _prom_quantile(q, samples):
    bounds = monitor.LATENCY_BOUNDS + [float("inf")]
    counts = [sum(1 for s in samples if s <= b) for b in bounds]
    r = q * len(samples)
    i = next(k for k, c in enumerate(counts) if c >= r)
    if i == len(bounds) - 1:
        return monitor.LATENCY_BOUNDS[-1]
    lo_b, lo_c = (0.0, 0) if i == 0 else (bounds[i - 1], counts[i - 1])
    return lo_b + (bounds[i] - lo_b) * (r - lo_c) / (counts[i] - lo_c)


def test_latency_quantiles_and_rates(spark):
    ms = [3.0, 7.0, 12.0, 40.0, 40.0, 90.0, 300.0, 900.0, 4000.0, 20000.0]
    rows = [("/predict/fraud", 500 if i % 4 == 0 else 200, m, datetime(2026, 3, 1, 10, 2, i))
            for i, m in enumerate(ms)] + [("/predict/fraud", 200, None, datetime(2026, 3, 1, 10, 7))]
    df = spark.createDataFrame(rows, REQ)
    got = {r["q"]: r["seconds"] for r in monitor.latency_quantiles(df).filter(
        F.col("window_start") == datetime(2026, 3, 1, 10, 0)).collect()}
    for q in (0.5, 0.95, 0.99):
        assert got[q] == pytest.approx(_prom_quantile(q, [m / 1000 for m in ms]))
    rates = {r["window_start"]: r for r in monitor.request_rates(df).collect()}
    first = rates[datetime(2026, 3, 1, 10, 0)]
    assert (first["requests"], first["errors"]) == (10, 3)
    assert first["eps"] == pytest.approx(3 / 300) and first["colour"] == "green"


def test_totals_colours_and_health(spark):
    df = spark.createDataFrame([("/predict/fraud",)] * 1000 + [("/predict/credit_risk",)] * 3 + [("/x",)],
                               "endpoint string")
    tot = {r["endpoint"]: (r["total"], r["colour"]) for r in monitor.request_totals(df).collect()}
    assert tot == {"/predict/fraud": (1000, "yellow"), "/predict/credit_risk": (3, "green"), "/x": (1, None)}
    probes = spark.createDataFrame([
        (1, datetime(2026, 3, 1, 0, 0, 15), "api", "h:1", 1), (2, datetime(2026, 3, 1, 0, 0, 30), "api", "h:1", 0),
        (3, datetime(2026, 3, 1, 0, 0, 30), "api", "h:1", 1), (4, datetime(2026, 3, 1), "db", "h:2", 0)],
        "probe_id long, scraped_at timestamp, job string, instance string, up int")
    h = {(r["job"], r["instance"]): r["status"] for r in monitor.service_health(probes).collect()}
    assert h == {("api", "h:1"): "UP", ("db", "h:2"): "DOWN"}
