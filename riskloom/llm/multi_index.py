"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns vectors into binary codes. The code is split into
substrings, each with an index from value to rows. Two codes at most r bits
apart agree in some substring up to its part of r bits, so probing every
index for the values that close finds all codes within the radius. These are
ranked by their true distances.

Rotation and radius are fitted on a bounded sample: the radius is what the
sample's true neighbours need. In the whole table neighbours are closer, so
it errs towards finding more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.vectors import finite_vectors, search_blocks, stack

_PARTS = 4
_PART_BITS = 16


@dataclass(frozen=True)
class BinaryCode:
    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of ``_PARTS`` substrings of ``_PART_BITS`` bits."""
        width = min(vectors.shape[1], len(self.centre))
        bits = np.zeros((len(vectors), _PARTS * _PART_BITS), bool)
        turned = (vectors[:, :width] - self.centre[:width]) @ self.rotation[:width]
        bits[:, :turned.shape[1]] = turned > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def fit_code(sample: np.ndarray, k: int, coverage: float, rounds: int = 30, seed: int = 5) -> BinaryCode:
    """Turn the centred sample so that its signs lose least (alternating
    between signs and the best rotation for them), then take the radius that
    reaches the share ``coverage`` of the ``k`` nearest neighbours within it."""
    centre = sample.mean(axis=0)
    centred = sample - centre
    bits = min(_PARTS * _PART_BITS, sample.shape[1])
    axes = np.linalg.svd(centred.T @ centred)[0][:, :bits]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    projected = centred @ axes
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    code = BinaryCode(centre, axes @ turn)
    probes = sample[:500]
    distance = (sample ** 2).sum(axis=1) - 2 * probes @ sample.T
    near = np.argsort(distance, axis=1)[:, 1:k + 1]
    codes = code.encode(sample)
    apart = np.bitwise_count(codes[:len(probes), None] ^ codes[near]).sum(axis=2)
    return BinaryCode(centre, code.rotation, int(np.quantile(apart, coverage, method="higher")) if apart.size else 64)


class SubstringIndex:
    """For each substring its values in order and the rows that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for part in range(_PARTS):
            rows = np.argsort(codes[:, part], kind="stable")
            values, first = np.unique(codes[rows, part], return_index=True)
            self.tables.append((values, first, np.append(first[1:], len(rows)), rows))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        share, more = divmod(radius, _PARTS)
        hit = np.zeros(len(self.codes), bool)
        for part, (values, first, end, rows) in enumerate(self.tables):
            close = np.bitwise_count(values ^ code[part]) <= share - (part > more)
            first, length = first[close], end[close] - first[close]
            offsets = np.cumsum(length) - length
            hit[rows[np.repeat(first - offsets, length) + np.arange(length.sum())]] = True
        found = np.flatnonzero(hit)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def _nearest(code: BinaryCode):
    def search(query_ids, queries, ids, vectors, k):
        index, codes = SubstringIndex(code.encode(vectors)), code.encode(queries)
        squares, out = (vectors ** 2).sum(axis=1), []
        for name, query, own in zip(query_ids, queries, codes):
            radius = code.radius
            while True:     # a query far from all others widens its radius until it has k
                rows = index.within(own, radius)
                rows = rows[ids[rows] != name]
                if len(rows) >= k or radius >= _PARTS * _PART_BITS:
                    break
                radius = min(_PARTS * _PART_BITS, radius + _PARTS)
            if len(rows) > k:
                rough = squares[rows] - 2 * vectors[rows] @ query
                edge = np.partition(rough, k - 1)[k - 1]
                rows = rows[rough <= edge + 1e-9 * (1 + abs(edge) + query @ query)]
            distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], distance))[:k]
            out.append((np.full(len(best), name), ids[rows][best], distance[best]))
        return tuple(np.concatenate(x) for x in zip(*out))
    return search


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", coverage: float = 0.99, fit_rows: int = 10_000,
                       block_rows: int = 65_536) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` nearest
    vectors found, by Euclidean distance (``score``). ``is_query`` is a
    condition on ``vec_id``.

    ``fit_rows`` bounds the sample that rotation and radius are fitted on; every
    row is indexed. Rows with a null id, a null or zero vector or a component
    that is null or not finite take no part; a shorter vector counts as filled
    up with zeros. Equal distances rank by ``vec_id``. Rows that share a query's
    id are taken for its own row. With fewer than ``k`` other vectors all are
    returned; an empty table gives no rows; other columns are ignored.
    """
    vectors = finite_vectors(df, id_col, vector_col).filter("exists(vector, x -> x <> 0)")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).toPandas()
    points = stack(sample["vector"]) if len(sample) else np.zeros((1, 1))
    return search_blocks(vectors, is_query, _nearest(fit_code(points, k, coverage)), k, F.asc("score"), block_rows)
