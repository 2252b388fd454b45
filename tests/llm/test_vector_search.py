"""Vector search against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicator_mart.llm import ball_tree, cross_polytope, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    values = np.random.default_rng(2).normal(size=(700, 12)).round(3)
    values[50:90] = values[40]  # many equal vectors, queries among them
    rows = [(i, v, "x") for i, v in enumerate(values.tolist())]
    rows += [(700, None, "x"), (720, [float("nan")] * 12, "x"), (740, [None] * 12, "x"), (760, [float("inf")] * 12, "x"), (800, [0.0] * 12, "x")]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, vector string")


def _rows(vectors, zero: bool):
    good = [(r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    good = [g for g in good if zero or any(g[1])]
    return np.array([g[0] for g in good]), np.array([g[1] for g in good])


def test_largest_products_are_exact(vectors):
    ids, values = _rows(vectors, zero=True)
    whole = np.floor(64 * values).astype(int)
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        want += [(ids[q], n, ids[i], scores[i]) for n, i in enumerate(best, 1)]
    assert sorted(map(tuple, ball_tree.top_products(vectors, F.col("vec_id") % 20 == 0).collect())) == sorted(want)


def test_shards_share_the_score_to_reach(vectors):
    rows = vectors.where("vec_id < 700").select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("vector"))
    search = lambda size: vector_search.search_blocks(
        rows, F.col("vec_id") % 20 == 0, ball_tree.largest_products, 20, True, "bigint", share_worst=True, shard_rows=size, block_rows=9
    )
    assert sorted(search(100).collect()) == sorted(search(9999).collect())


def test_every_shard_meets_every_block_in_many_tasks(spark, vectors):
    """Large tables keep their shuffle partitions; here merging small ones is turned off instead."""
    rows = vectors.where("vec_id < 700").select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("vector"))
    search = lambda size: vector_search.search_blocks(
        rows, F.col("vec_id") % 20 == 0, ball_tree.largest_products, 20, True, "bigint", share_worst=True, shard_rows=size, block_rows=size
    ).collect()
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    whole, before = search(9999), spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert sorted(search(100)) == sorted(whole)
    finally:
        spark.conf.set(merging, before)


def test_nearest_by_hash_finds_most_neighbours(vectors):
    ids, values = _rows(vectors, zero=False)
    found = {}
    for r in cross_polytope.nearest_by_hash(vectors, F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = total = 0
    for q in np.flatnonzero(ids % 10 == 0):
        distance = np.linalg.norm(values - values[q], axis=1)
        best = [i for i in np.lexsort((ids, distance)) if i != q][:10]
        hits += len(found[ids[q]].keys() & set(ids[best]))
        total += len(best)
        assert all(score == pytest.approx(distance[ids == i][0]) for i, score in found[ids[q]].items())
    assert hits / total >= 0.9
    assert cross_polytope.nearest_by_hash(vectors.limit(0), F.lit(True)).count() == 0


def test_small_tables_give_every_other_row(spark):
    values = np.random.default_rng(9).normal(size=(9, 64))
    for n in (1, 2, 9):
        rows = spark.createDataFrame([(i, v) for i, v in enumerate(values[:n].tolist())], "vec_id bigint, embedding array<double>")
        found = cross_polytope.nearest_by_hash(rows, F.lit(True)).collect()
        distance = np.linalg.norm(values[:n, None] - values[None, :n], axis=2)
        want = [(q, r, v) for q in range(n) for r, v in enumerate([v for v in np.argsort(distance[q]) if v != q], 1)]
        assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == want


def test_large_buckets_are_split_among_tasks(vectors):
    rows = vectors.where("vec_id < 700").select("vec_id", F.col("embedding").alias("vector"))
    few, queries = vector_search.different_vectors(rows, 6), rows.where("vec_id % 3 = 0").withColumnRenamed("vec_id", "query_id")
    search = lambda size: vector_search.ranked(cross_polytope.met_in_buckets(few, queries, 6, 3, 2, 1, part_rows=size), 5, largest=False)
    assert sorted(search(7).collect()) == sorted(search(9999).collect())
