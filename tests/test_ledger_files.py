"""Ledger exports, traced funds and stored assessments."""

import csv
import datetime
import math

from pyspark.sql import functions as F

from riskloom.operators.funds import trace_fraud_funds
from riskloom.plans import customers, preparation
from riskloom.sources.ledger_files import parse_ledger_files
from riskloom.sources.tables import LEDGER_CSV_COLUMNS, read_table

HEADER = ",".join(LEDGER_CSV_COLUMNS)


def test_lines_are_numbered_over_files_and_malformed_ones_set_aside(spark):
    good = "1,PAYMENT,10.5,C1,20,9.5,M1,0,0,0,0"
    files = {  # made up for this test
        (1, "b.csv"): f'{HEADER}\r\n{good}\r\n2," cash, in ",NaN,,1,2,C2,3,4,1,0\r\n\r\n',
        (2, "a.csv"): f"{HEADER}\n{good}\n{good},7\n3,DEBIT\n3,DEBIT,12d,C1,1,1,C2,1,1,0,0\n1.5{good[1:]}\n{good}",
        (3, "c.csv"): HEADER, (4, "d.csv"): ""}
    df = spark.createDataFrame([(i, path, bytearray(text, "utf-8")) for (i, path), text in files.items()],
                               "file_id long, path string, content binary")
    rows = {r.txn_id: r for r in parse_ledger_files(df).collect()}
    assert sorted(rows) == list(range(8))
    assert [i for i, r in sorted(rows.items()) if r.status == "quarantine"] == [1, 2, 3, 4]
    assert rows[5].amount == 10.5 and rows[6].path == "b.csv" and rows[6].isFlaggedFraud == 0
    assert (rows[7].type, rows[7].amount, rows[7].nameOrig) == (" cash, in ", None, None)


def test_ingested_files_equal_a_plain_csv_reader(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = preparation.ingest_ledger_files(spark, root)
    n = got.count()
    assert preparation.ingest_ledger_files(spark, root).count() == n
    lines = [row for f in read_table(spark, root, "ledger_files").orderBy("path", "file_id").collect()
             for row in list(csv.reader(x for x in f.content.decode().splitlines() if x.strip()))[1:]]
    stored = {r.txn_id: r for r in got.collect()}
    for i, fields in enumerate(lines):
        if i in stored:
            assert stored[i].type == (fields[1] or None) and stored[i].nameOrig == (fields[3] or None)
            value = float(fields[2] or "nan")
            assert stored[i].amount == (None if math.isnan(value) else value)
    assert 0.95 * len(lines) < n <= len(lines) and max(stored) < len(lines)


def test_traced_funds_equal_transfers_followed_in_time_order(spark, data_dir):
    at = lambda s: datetime.datetime(2026, 3, 1, 0, 0, s)
    rows = [("TRANSFER", 5.0, "A", "B", 1, at(1)), ("TRANSFER", 4.0, "B", "C", 0, at(2)), ("TRANSFER", 9.0, "B", "D", 0, at(1)),
            ("TRANSFER", 3.0, "C", "B", None, at(3)), ("CASH_OUT", 2.0, "C", "M", 0, at(4)), ("CASH_OUT", 2.0, "C", "M", 0, at(2)),
            ("TRANSFER", float("nan"), "C", "E", 1, at(5)), ("TRANSFER", 1.0, None, "E", 1, at(5)), ("PAYMENT", 1.0, "C", "E", 1, at(5))]
    df = spark.createDataFrame(rows, "type string, amount double, nameOrig string, nameDest string, isFraud int, ts timestamp")
    found = {r.account: tuple(r)[2:] for r in trace_fraud_funds(df).collect()}
    assert found == {"B": (2, 8.0, 0.0), "C": (1, 4.0, 2.0)}
    assert trace_fraud_funds(df.limit(0)).count() == 0


def test_stored_assessments_have_the_table_layout_and_reruns_add_none(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = customers.record_credit_assessments(spark, root).collect()
    assert first and len(customers.record_credit_assessments(spark, root).collect()) == len(first)
    for r in first:
        assert r.assessment_notes.endswith(f"shows {r.risk_category.lower()} risk profile with score {r.risk_score:.3f}.")
        assert r.recommendation and r.user_id is None
    again = customers.reassess_customers(spark, root)
    active = read_table(spark, root, "customer_profiles").filter("is_active")
    assert again.count() == again.join(active, "customer_id", "left_semi").distinct().count() > 0
    assert again.filter(F.col("change") != F.col("risk_score") - F.col("previous_score")).count() == 0
