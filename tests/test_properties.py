"""Results do not depend on partitioning or on re-delivered copies."""

from riskloom.operators import profile


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cardinality_profile_matches_brute_force(spark, data_dir):
    import os
    import duckdb
    from riskloom.plans import ledger_profile
    for scale in ("sf0.01", "odd"):
        path = os.path.join(data_dir, scale, "bank_txns.parquet")
        got = {r["column"]: (r["n_distinct"], r["values"])
               for r in ledger_profile.cardinality_profile(spark, os.path.dirname(path)).collect()}
        con = duckdb.connect()
        con.execute(f"CREATE VIEW t AS SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id) AS k "
                    f"FROM '{path}') WHERE k = 1")
        cols = [c for c in con.execute("SELECT * FROM t LIMIT 0").description]
        for c in [d[0] for d in cols if d[0] != "k"]:
            vals = [v for (v,) in con.execute(f'SELECT DISTINCT "{c}" FROM t').fetchall()
                    if v is not None and v == v]
            n, listed = got[c]
            assert n == len(vals), c
            if isinstance(vals[0], str) and len(vals) < 20:
                assert listed == sorted(vals), c
            else:
                assert listed is None, c


def test_cardinality_counts_equal_values_once_with_short_keys(spark):
    import datetime
    from riskloom.operators import profile
    at = lambda hour: datetime.datetime(2024, 10, 27, hour, 30, tzinfo=datetime.timezone.utc)
    rows = [(0.0, "a", at(0)), (-0.0, "A", at(1)), (float("nan"), "a ", at(1)), (None, None, None), (1e-300, "", at(2))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")       # 02:30 comes twice on that day
    try:
        df = spark.createDataFrame(rows, "x double, t string, at timestamp")
        got = {r["column"]: (r.n_distinct, r["values"]) for r in profile.cardinality_profile(df).collect()}
        assert got == {"x": (2, None), "t": (4, ["", "A", "a", "a "]), "at": (3, None)}
        assert profile.value_pairs(df, ["x", "t", "at"]).columns == ["at", "value"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
