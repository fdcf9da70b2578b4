"""Vector search, shards, mixture and quality against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import mixture, quality, sharding
from riskloom.llm.cover_tree import top_inner_products
from riskloom.llm.multi_index import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Invented vectors: clusters, copies, and rows that take no part."""
    rng = np.random.default_rng(4)
    points = rng.normal(size=(8, 16))[rng.integers(0, 8, 400)] + 0.2 * rng.normal(size=(400, 16))
    points[100:130] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(500, None), (600, [float("nan")] * 16), (700, [None] + [1.0] * 15), (800, [0.0] * 16)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_largest_products_are_exact(vectors):
    points, table = vectors
    whole = np.vstack([np.floor(256 * points), np.zeros((1, 16))]).astype(int)
    ids = np.append(np.arange(400), 800)
    expected = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(ids[q], n + 1, ids[i], scores[i]) for n, i in enumerate(best)]
    got = top_inner_products(table, F.col("vec_id") % 50 == 0, block_rows=90).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [tuple(map(int, r)) for r in expected]


def test_nearest_neighbours_recall_and_scores(vectors):
    points, table = vectors
    got = nearest_neighbours(table, F.col("vec_id") % 10 == 0, block_rows=150).collect()
    assert all(np.isclose(r.score, np.linalg.norm(points[r.query_id] - points[r.vec_id])) for r in got)
    found = {(r.query_id, r.vec_id) for r in got}
    true = [(q, i) for q in range(0, 400, 10) for i in
            [i for i in np.lexsort((np.arange(400), np.linalg.norm(points - points[q], axis=1))) if i != q][:10]]
    assert len(got) == len(true) and np.mean([pair in found for pair in true]) >= 0.9


def test_repeated_rows_count_once(vectors):
    _, table = vectors
    twice = table.union(table.filter("vec_id % 3 = 0 or vec_id % 50 = 0"))
    for search in (lambda t: top_inner_products(t, F.col("vec_id") % 50 == 0), lambda t: nearest_neighbours(t, F.col("vec_id") % 50 == 0)):
        assert sorted(map(tuple, search(twice).collect())) == sorted(map(tuple, search(table).collect()))


def test_search_in_few_or_no_vectors(vectors):
    _, table = vectors
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0).count() == 2


def test_shards_keep_to_the_limit_and_split_one_key(spark):
    rows = spark.range(2000).select(
        F.when(F.col("id") < 700, 7).otherwise(F.col("id")).alias("doc_id"), F.expr("repeat('é', int(id % 40))").alias("text"),
        F.lit("x").alias("shard_id")).union(spark.createDataFrame([(None, None, "x"), (9999, "y" * 9000, "x")], "doc_id long, text string, shard_id string"))
    got = sharding.assign_shards(rows, 5000).select("doc_id", "text", "shard_id", "shard_depth", "shard_bytes").toPandas()
    assert len(got) == 2002
    sizes = got.assign(size=[len((t or "").encode()) for t in got.text]).groupby("shard_id").agg(
        total=("size", "sum"), rows=("size", "size"), told=("shard_bytes", "first"), depth=("shard_depth", "first"))
    assert (sizes.total == sizes.told).all() and ((sizes.total <= 5000) | (sizes.rows == 1)).all()
    for shard, row in sizes.iterrows():     # its parent was over the limit
        parent = [s for s in sizes.index if int(s) >> max(0, int(s).bit_length() - int(row.depth)) == int(shard) >> 1]
        assert row.depth == 0 or sizes.total[parent].sum() > 5000
    assert sharding.assign_shards(rows.limit(0), 10).count() == 0


def test_shares_stop_at_the_cap():
    assert mixture.share_out([100, 100, 10], [1, 2, 3], 3) == pytest.approx([60, 120, 30])
    assert mixture.share_out([0, 0], [1, 2], 3) == [0, 0]


def test_mixture_meets_targets(spark):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', int(id % 50))").alias("text"),
        F.when(F.col("id") < 300, "big").when(F.col("id") < 590, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    sizes, pieces = mixture.schedule(docs, block_words=64)
    used = sizes.join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left").join(
        docs.select("doc_id", "source"), "doc_id").fillna({"taken": 0}).toPandas()
    assert (used.taken <= 3 * used["size"]).all() and len(used) == 600
    by_source = used.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by_source.taken - by_source.target).abs().max() <= 1
    assert pieces.groupBy("slot").agg(F.sum("words").alias("n")).agg(F.max("n")).first()[0] <= 64
    assert mixture.mix_documents(docs, block_words=64).columns == docs.columns
    assert mixture.mix_documents(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    """Invented texts: sentences are good, shouting and repeated words are not."""
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.expr(
        "case when id % 3 = 0 then repeat(concat('word', id % 17, ' '), 90) when id % 3 = 1 then repeat('GET! RICH!! ', 40) "
        "else concat_ws(' ', transform(sequence(1, 80), x -> concat(char(97 + (x * id) % 26), 'ea', char(97 + (x * 7 + id) % 26)))) end").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 2).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels, may_learn=F.col("doc_id") % 5 != 0)
    odd = spark.createDataFrame([(1000, None), (1001, "")], "doc_id long, text string")
    got = quality.score_quality(docs.union(odd), model).toPandas()
    assert len(got) == 602 and got.score.between(0, 1).all()
    held = got[(got.doc_id % 5 == 0) & (got.doc_id < 1000)]
    assert ((held.score >= 0.5) == (held.doc_id % 3 == 2)).mean() > 0.95
