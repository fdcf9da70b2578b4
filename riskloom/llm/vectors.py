"""Search of many queries against all vectors, block by block."""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.storage import prepare_session, write_once

#: (query ids, queries, vector ids, vectors, k) to columns query_id, vec_id, score.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple]


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector holds finite numbers only."""
    values = F.col(vector_col).cast("array<double>")
    return df.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector")).filter(
        "vec_id is not null and vector is not null and "
        "not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def stack(column: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    width = max([width, *map(len, column)])
    out = np.zeros((len(column), width))
    for row, values in zip(out, column):
        row[:len(values)] = values
    return out


def search_blocks(vectors: DataFrame, is_query: Column, search: BlockSearch, k: int, best_first: Column,
                  block_rows: int, group_rows: int = 4096) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best of all other vectors.

    Vectors are dealt into blocks and queries into groups by hash; a task
    searches one block for one group and returns ``k`` rows a query. Of equal
    vectors, which score alike, only the ``k + 1`` with the smallest ids can be
    among a query's results, its own row aside, so the others are not searched.
    A repeated row counts once, as a query and as a result.
    """
    prepare_session(vectors.sparkSession)
    vectors = write_once(vectors, "vectors")
    alike = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("_n", F.dense_rank().over(alike)).filter(F.col("_n") <= k + 1).drop("_n").dropDuplicates(
        ["vec_id", "vector"])
    queries = vectors.filter(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, groups = max(1, -(-vectors.count() // block_rows)), max(1, -(-queries.count() // group_rows))
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = kept.withColumn("block", spread(blocks, 1)).withColumn("group", every(groups))
    asked = queries.withColumn("group", spread(groups, 2)).withColumn("block", every(blocks))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(map(len, right["vector"]))
        asked_for = stack(left["vector"], width)
        found = search(left["vec_id"].to_numpy(), asked_for, right["vec_id"].to_numpy(),
                       stack(right["vector"], asked_for.shape[1]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = asked.groupBy("block", "group").cogroup(data.groupBy("block", "group")).applyInPandas(
        run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
