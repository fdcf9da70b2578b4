"""Histories, incremental tables, drift and exact exports."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.history import add_earlier
from riskloom.operators import daily_payers
from riskloom.plans import histories, incremental, preparation
from riskloom.sources.tables import export_csv, read_exported_csv, read_ledger
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [(histories.customer_audit_trail, histories.CUSTOMER_AUDIT_TRAIL_SQL),
                                      (histories.point_in_time_features, histories.POINT_IN_TIME_FEATURES_SQL)])
def test_histories_equal_sql(spark, sf001, duck, job, sql):
    assert_same_rows([tuple(r) for r in job(spark, sf001).collect()], duck.execute(sql).fetchall())


def test_earlier_rows_of_a_busy_key_in_many_ranges(spark):
    rows = [("busy" if i % 10 else f"k{i}", i, i % 7, float(i * 37 % 100)) for i in range(2000)]
    got = add_earlier(spark.createDataFrame(rows, "k string, t long, n long, top double"), "k", ["t"], ["n"], ["top"], ranges=9).collect()
    before = {}
    for k, t, n, top in rows:
        before[t] = (sum(r[2] for r in rows[:t] if r[0] == k), max((r[3] for r in rows[:t] if r[0] == k), default=None))
    assert {r.t: (r.n, r.top) for r in got} == before


def test_payers_of_any_span_of_days(spark, sf001, tmp_path):
    ledger = read_ledger(spark, sf001)
    early = incremental.trailing_payers(incremental.add_days(ledger.filter("step < 300"), str(tmp_path)), {"weekly": 7}).collect()
    summaries = incremental.add_days(ledger, str(tmp_path))
    days = ledger.filter("nameOrig is not null and step is not null").select(F.floor(F.col("step") / 24).alias("day"), "nameOrig").distinct().toPandas()
    close = lambda n, first, last: abs(n - days[days.day.between(first, last)].nameOrig.nunique()) <= max(2, 0.02 * n)
    got = {r.day: r for r in incremental.trailing_payers(summaries, {"weekly": 7, "monthly": 30}).collect()}
    assert set(got) == set(days.day) and all(close(r.weekly, d - 6, d) and close(r.monthly, d - 29, d) for d, r in got.items())
    assert all(got[r.day].weekly == r.weekly for r in early if r.day < 12)
    assert close(daily_payers.payers_between(summaries, 3, 14).first()[0], 3, 14)
    assert daily_payers.payers_between(summaries, 300, 400).first()[0] == 0


def test_export_gives_back_every_value(spark, sf001, tmp_path):
    # Texts made up to be hard on CSV.
    texts = ["", None, "null", "NaN", '"', '""', "a,b", "\\", 'x\\"y', " pad ", "line\nbreak", "cr\r\nlf", "\r", "é€", "'", "#x", '"a",b\\', "\t"]
    odd = spark.createDataFrame([(i, t, x) for i, t in enumerate(texts) for x in (0.1 + 0.2, math.nan, None, -0.0, 1e-300)], "n int, t string, x double")
    export_csv(odd, str(tmp_path / "odd"))
    key = lambda r: (r[0], repr(r[1]), repr(r[2]))
    assert sorted(map(key, read_exported_csv(spark, str(tmp_path / "odd"), odd.schema).collect())) == sorted(map(key, odd.collect()))
    for _ in range(2):
        back = preparation.export_ledger(spark, sf001)
        assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in read_ledger(spark, sf001).dropDuplicates(["txn_id"]).collect()], rel=0, abs_tol=0)
