import csv
import os
import tempfile

import pytest

from riskloom.sources.tables import LEDGER_CSV_COLUMNS, read_transactions_csv, write_transactions


def _rows(n):
    # Made-up ledger rows in the simulation layout; every 7th has an empty amount.
    out = []
    for i in range(n):
        out.append([i % 50 + 1, ["PAYMENT", "TRANSFER", "CASH_OUT"][i % 3],
                    "" if i % 7 == 0 else f"{i * 10.5:.2f}", f"C{i:09d}", "100.0", "0.0",
                    f"M{i:09d}", "0.0", "0.0", i % 2, 0])
    return out


def test_simulation_csv_gets_file_order_ids_and_limit(spark):
    folder = tempfile.mkdtemp(prefix="ledger-csv-")
    path = os.path.join(folder, "ledger.csv")
    rows = _rows(3000)
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(LEDGER_CSV_COLUMNS)
        w.writerows(rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_transactions_csv(spark, path)
        assert spark.read.option("header", True).csv(path).rdd.getNumPartitions() > 1
        got = sorted((r["txn_id"], r["nameOrig"], r["amount"]) for r in df.collect())
        assert [g[0] for g in got] == list(range(3000))
        assert all(g[1] == f"C{g[0]:09d}" for g in got)
        assert all((g[2] is None) == (g[0] % 7 == 0) for g in got)
        head = read_transactions_csv(spark, path, limit=25).collect()
        assert sorted(r["txn_id"] for r in head) == list(range(25))
        assert df.columns[0] == "txn_id" and df.schema["ts"].dataType.simpleString() == "timestamp"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_table_layout_round_trips_through_csv(spark, data_dir):
    from riskloom.sources.tables import read_ledger
    ledger = read_ledger(spark, os.path.join(data_dir, "sf0.001"))
    folder = os.path.join(tempfile.mkdtemp(prefix="ledger-out-"), "csv")
    write_transactions(ledger, folder, fmt="csv")
    back = read_transactions_csv(spark, folder)
    assert back.schema == ledger.schema
    cols = ["txn_id", "step", "type", "nameOrig", "isFraud"]
    assert sorted(back.select(cols).collect()) == sorted(ledger.select(cols).collect())


def test_drifting_csv_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="ledger-drift-")
    path = os.path.join(folder, "ledger.csv")
    # made-up file whose columns are swapped relative to the simulation layout
    header = list(LEDGER_CSV_COLUMNS)
    header[2], header[3] = header[3], header[2]
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(_rows(5))
    with pytest.raises(Exception):
        read_transactions_csv(spark, path).collect()
