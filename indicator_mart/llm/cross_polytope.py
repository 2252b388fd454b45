"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by a fast pseudo-rotation (three rounds of random
signs and a Hadamard transform) and hashed to the signed axis nearest to it.
Each of several tables has its own rotation.  A vector is filed in one bucket of every
table; a query goes to the buckets of its nearest axes in every table, meets
only what lies there, and ranks it by exact distance.

Buckets have no cap.  A large one is split among tasks, each of which gets the queries too.
A query that meets fewer rows than it asks for is compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from indicator_mart.llm.vector_search import best_of_each, different_vectors, matrix, ranked, search_blocks, usable
from indicator_mart.session import ensure_importable, reliable_checkpoint


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; its length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def axes(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Each vector's nearness to every signed axis after one pseudo-rotation."""
    turned = vectors
    for flip in signs:
        turned = _hadamard(turned * flip)
    return np.concatenate([turned, -turned], 1)


def buckets(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """For each vector the buckets of its ``probes`` nearest axes in every table, as numbers that no two tables share."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = np.pad(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, width - vectors.shape[1])))
    random = np.random.default_rng(seed)
    found = []
    for table in range(tables):
        nearness = axes(unit, random.choice([-1.0, 1.0], (3, width)))
        found.append(np.argsort(-nearness, 1, kind="stable")[:, :probes] + table * 2 * width)
    return np.concatenate(found, 1)


def nearest(vectors: np.ndarray, queries: np.ndarray, keep: int, worst: np.ndarray | None = None):
    """For each query the ``keep`` vectors at the least distance, ties to the earlier row."""
    size = (vectors**2).sum(1)
    rough = size - 2 * queries @ vectors.T
    last = np.partition(rough, min(keep, len(vectors)) - 1, 1)[:, min(keep, len(vectors)) - 1]
    slack = 1e-9 * (size.max() + (queries**2).sum(1))  # rounding of the rough distances
    q, v = np.nonzero(rough <= (last + slack)[:, None])
    distance = np.sqrt(((queries[q] - vectors[v]) ** 2).sum(1))
    best = best_of_each(q, v, distance, keep)
    return q[best], v[best], distance[best]


def _in_buckets(rows: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """``rows`` once for each of its buckets, in column ``bucket``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = buckets(matrix(pa.table(batch), "vector"), tables, probes, seed)
                yield batch.append_column("buckets", pa.array(codes.tolist(), pa.list_(pa.int32())))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(hashed, f"{fields}, buckets array<int>").withColumn("bucket", F.explode("buckets")).drop("buckets")


def met_in_buckets(few: DataFrame, queries: DataFrame, keep: int, tables: int, probes: int, seed: int, part_rows: int = 8192) -> DataFrame:
    """The ``keep`` nearest vectors that each query (query_id, vector) meets in each bucket: query_id, ids, score."""
    filed, asking = _in_buckets(few, tables, 1, seed), _in_buckets(queries, tables, probes, seed)
    count = lambda rows, name: rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias(name))
    # One row for each bucket that both have; there are only as many buckets as the tables have axes.
    sizes = count(filed, "parts").join(count(asking, "blocks"), "bucket").collect()

    def split(rows: DataFrame, key: str, own: str, other: str) -> GroupedData:
        """Deal each bucket's rows among tasks, and repeat them for each part of the other side."""
        known = F.broadcast(rows.sparkSession.createDataFrame(sizes, "bucket int, parts bigint, blocks bigint"))
        dealt = rows.join(known, "bucket").withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1))).groupBy("bucket", "part", "block")

    def search(here: pa.Table, asked: pa.Table) -> pa.Table:
        if not here.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        here = here.take(np.argsort(here.column("least").to_numpy()))  # earlier rows have smaller ids
        q, v, score = nearest(matrix(here, "vector"), matrix(asked, "vector"), keep)
        return pa.table({"query_id": asked.column("query_id").take(q), "ids": here.column("ids").take(v).cast(pa.list_(pa.int64())), "score": pa.array(score)})

    found = split(filed, "least", "part", "block").cogroup(split(asking, "query_id", "block", "part")).applyInArrow(search, "query_id bigint, ids array<bigint>, score double")
    return found.distinct()  # some meet in several tables


def nearest_by_hash(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    tables: int = 8,
    probes: int = 7,
    seed: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank, vec_id, score (Euclidean distance).

    Ties go to the smaller id.  Vectors that are NULL, empty, all zero or
    hold a NULL or non-finite component take no part.  All vectors have the
    same length.  A query always gets ``k`` rows if there are so many others.
    An empty table, or one without queries, gives no rows.
    """
    ensure_importable(vectors.sparkSession)
    wide = F.transform(F.col(vector), lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), wide.alias("vector"))
    rows = reliable_checkpoint(rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    met = met_in_buckets(different_vectors(rows, k + 1), queries, k + 1, tables, probes, seed)
    found = reliable_checkpoint(ranked(met, k, largest=False))
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("served"))
    alone = rows.join(served, F.col("vec_id") == F.col("served"), "left").withColumn("asks", is_query & F.col("served").isNull()).drop("served")
    if alone.where("asks").isEmpty():
        return found
    rest = search_blocks(alone, F.col("asks"), nearest, k, largest=False, score_type="double")
    return found.join(served, F.col("query_id") == F.col("served"), "left_semi").unionByName(rest)
