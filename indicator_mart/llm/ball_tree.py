"""Exact search for the largest inner products with ball trees.

Each shard is a tree of balls.  The inner product of a query q with any
vector in a ball is at most q.centre + |q| * radius.  A block of queries goes
down the tree together, nearer the larger bound first; a query leaves the
block where a ball's bound is below the score it already has.  All shards
start from the scores that the first one reached.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.vector_search import best_of_each, search_blocks, usable

_LEAF = 256


class _Ball:
    __slots__ = ("centre", "radius", "rows", "parts")

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        mine = vectors[rows].astype(float)
        self.centre = mine.mean(0)
        away = np.linalg.norm(mine - self.centre, axis=1)
        self.radius = away.max() * (1 + 1e-9) + 1e-9
        self.rows, self.parts = rows, ()
        if len(rows) > _LEAF:
            pole = mine[away.argmax()]
            other = mine[np.linalg.norm(mine - pole, axis=1).argmax()]
            half = np.argsort(mine @ (other - pole), kind="stable")
            middle = len(rows) // 2
            self.parts = (_Ball(vectors, np.sort(rows[half[:middle]])), _Ball(vectors, np.sort(rows[half[middle:]])))


def largest_products(vectors: np.ndarray, queries: np.ndarray, keep: int, worst: np.ndarray):
    """For each query the ``keep`` vectors of largest integer inner product, ties to the earlier row."""
    reach = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
    exact = float if reach < 2**53 else np.int64  # doubles are faster, and exact up to here
    v, q = vectors.astype(exact), queries.astype(exact)
    lengths = np.linalg.norm(queries.astype(float), axis=1)
    least = np.where(np.isnan(worst), -np.inf, worst)
    found = [np.empty(0, np.int64)] * 3

    def bound(ball: _Ball, active: np.ndarray) -> np.ndarray:
        centre = queries[active].astype(float) @ ball.centre
        return centre + lengths[active] * ball.radius + 1e-9 * (1 + np.abs(centre))

    def visit(ball: _Ball, active: np.ndarray, most: np.ndarray) -> None:
        nonlocal found
        active = active[most >= least[active]]
        if not len(active):
            return
        if ball.parts:
            bounds = [bound(p, active) for p in ball.parts]
            for i in (0, 1) if bounds[0].sum() >= bounds[1].sum() else (1, 0):
                visit(ball.parts[i], active, bounds[i])
            return
        scores = q[active] @ v[ball.rows].T
        a, b = np.nonzero(scores >= least[active][:, None])
        found = [np.concatenate(x) for x in zip(found, (active[a], ball.rows[b], scores[a, b].astype(np.int64)), strict=True)]
        best = best_of_each(found[0], found[1], -found[2], keep)
        found = [x[best] for x in found]
        counts = np.bincount(found[0], minlength=len(q))
        lows = np.full(len(q), np.inf)
        np.minimum.at(lows, found[0], found[2])
        full = counts >= keep
        least[full] = np.maximum(least[full], lows[full])

    everyone = np.arange(len(q))
    root = _Ball(vectors, np.arange(len(vectors)))
    visit(root, everyone, bound(root, everyone))
    return tuple(found)


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Components are scaled and rounded down to whole numbers, so scores are
    exact; ties go to the smaller id.  ``is_query`` is a condition on
    ``vec_id``.  Vectors that are NULL, empty or hold a NULL or non-finite
    component take no part.  All vectors have the same length.  An empty
    table, or one without queries, gives no rows.
    """
    whole = F.transform(F.col("v"), lambda x: F.floor(x.cast("double") * F.lit(scale)))
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).alias("v")).where(usable(F.col("v")))
    return search_blocks(
        rows.select("vec_id", whole.alias("vector")), is_query, largest_products, k, largest=True, score_type="bigint", share_worst=True
    )
