"""Exact search for the largest inner products with two cover trees.

Queries and data each form a tree whose nodes know a centre and a covering
radius. Pairs of nodes are visited from the most promising on. For queries
q within radius a of centre p and vectors v within radius b of centre c,
q.v <= p.c + a|c| + b|p| + ab; a pair whose bound is below the worst k-th
score among the node's queries cannot change any result and is dropped
with all that lies under it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.vectors import finite_vectors, search_blocks

_FANOUT = 32


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Node:
    """A node's children are centred on points more than half its radius
    apart, farthest first, until they cover it or there are ``_FANOUT``; each
    point goes to the nearest."""
    own = points[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= leaf_rows or node.radius == 0:
        return node
    nearest, child = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    pick = int(away.argmax())
    for number in range(_FANOUT):
        distance = np.linalg.norm(own - own[pick], axis=1)
        closer = distance < nearest
        nearest[closer], child[closer] = distance[closer], number
        pick = int(nearest.argmax())
        if nearest[pick] <= node.radius / 2:
            break
    parts = [rows[child == number] for number in range(child.max() + 1)]
    node.children = [cover_tree(points, part, leaf_rows) for part in parts if len(part)]
    return node


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers: doubles hold them up to 2**53."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def largest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                     leaf_rows: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` largest inner
    products, a vector of the same id aside; ties go to the smaller id.
    Components must be whole numbers."""
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    left = cover_tree(queries, np.arange(len(queries)), max(1, leaf_rows // 4))
    right = cover_tree(vectors, np.arange(len(vectors)), leaf_rows)

    def bound(a: Node, b: Node) -> float:
        value = a.centre @ b.centre + a.radius * b.norm + b.radius * a.norm + a.radius * b.radius
        return value + 1e-9 * (1 + (a.norm + a.radius) * (b.norm + b.radius))

    def compare(a: Node, b: Node) -> None:
        products = _products(queries[a.rows], vectors[b.rows])
        names = np.broadcast_to(ids[b.rows], products.shape)
        products = np.where(names == query_ids[a.rows, None], least, products)
        open_ = np.flatnonzero((products >= scores[a.rows, -1:]).any(axis=0))
        merged = np.concatenate([scores[a.rows], products[:, open_]], axis=1)
        named = np.concatenate([found[a.rows], names[:, open_]], axis=1)
        named = np.where(merged == least, np.iinfo(np.int64).max, named)
        best = np.lexsort((named, ~merged))[:, :k]
        scores[a.rows] = np.take_along_axis(merged, best, 1)
        found[a.rows] = np.take_along_axis(named, best, 1)

    pairs = [(bound(left, right), left, right)]
    while pairs:
        value, a, b = pairs.pop()
        if value < scores[a.rows, -1].min():
            continue
        if not a.children and not b.children:
            compare(a, b)
        else:
            below = [(bound(x, y), x, y) for x in a.children or [a] for y in b.children or [b]]
            pairs.extend(sorted(below, key=lambda pair: pair[0]))
    row, column = np.nonzero(scores > least)
    return query_ids[row], found[row, column], scores[row, column]


def scaled_floor(vector_col: str, scale: int) -> Column:
    return F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))


def top_inner_products(df: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 32_768) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` largest inner
    products of each query with all other vectors, exactly, over the whole
    numbers floor(``scale`` * component). ``is_query`` is a condition on
    ``vec_id``.

    Rows with a null id, a null vector or a component that is null or not
    finite take no part; a shorter vector counts as filled up with zeros.
    Equal scores rank by ``vec_id``. Rows that share a query's id are taken for
    its own row. With fewer than ``k`` other vectors all are returned; an
    empty table gives no rows; other columns are ignored.
    """
    whole = finite_vectors(df, id_col, vector_col).withColumn("vector", scaled_floor("vector", scale))
    return search_blocks(whole, is_query, largest_products, k, F.desc("score"), block_rows).withColumn(
        "score", F.col("score").cast("long"))
