"""Searching a table of vectors in blocks: what exact and approximate search share.

Vectors are dealt into shards and queries into blocks, both of bounded size,
and every pair of a shard and a block is one small search in a task.  Equal
vectors are one row that carries only its smallest ids, as many as a result
can need, so a vector repeated a million times costs no more than one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.session import ensure_importable, reliable_checkpoint

# vectors of a shard, vectors of queries, how many to keep, worst score worth keeping (NaN: any)
# -> for each find: the query's row, the vector's row and the score
Finder = Callable[[np.ndarray, np.ndarray, int, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for a vector with components that are all finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def different_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """One row for each different ``vector``: its ``keep`` smallest ids in order, and the ``least`` of them."""
    same = Window.partitionBy("vector").orderBy("vec_id")
    few = vectors.withColumn("place", F.row_number().over(same)).where(F.col("place") <= keep)
    few = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return reliable_checkpoint(few.withColumn("least", F.col("ids")[0]))


def ranked(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best finds (query_id, ids, score) of each query, without itself: query_id, rank, vec_id, score."""
    found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    best = F.col("score").desc() if largest else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_blocks(
    vectors: DataFrame,
    is_query: Column,
    find: Finder,
    k: int,
    largest: bool,
    score_type: str,
    share_worst: bool = False,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` best of all other rows for each query: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector``, an array all of whose values count.
    Best is the largest score or the smallest; ties go to the smaller id.
    With ``share_worst`` the first shard is searched ahead of the others, and
    they are told the score that a find has to reach.
    """
    ensure_importable(vectors.sparkSession)
    vectors = reliable_checkpoint(vectors)
    keep = k + 1  # a query may find itself
    few = different_vectors(vectors, keep)
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    shards = max(1, math.ceil(few.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    few = few.withColumn("shard", F.pmod(F.xxhash64("least"), F.lit(shards)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("worst", F.lit(None).cast("double"))

    def search(here: pa.Table, asked: pa.Table) -> pa.Table:
        if not here.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int64())), "score": pa.array([], kind)})
        here = here.take(np.argsort(here.column("least").to_numpy()))  # earlier rows have smaller ids
        worst = asked.column("worst").to_numpy().astype(float)
        q, v, score = find(matrix(here, "vector"), matrix(asked, "asked"), keep, worst)
        return pa.table({"query_id": asked.column("query_id").take(q), "ids": here.column("ids").take(v).cast(pa.list_(pa.int64())), "score": pa.array(score, kind)})

    kind = pa.int64() if score_type == "bigint" else pa.float64()

    def each(first: int, last: int) -> Column:
        # bigint like the numbers dealt out above: keys of different types go to different tasks and never meet
        return F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))

    def run(low: int, high: int, asking: DataFrame) -> DataFrame:
        left = few.where(F.col("shard").between(low, high)).withColumn("block", each(0, blocks - 1)).groupBy("shard", "block")
        right = asking.withColumn("shard", each(low, high)).groupBy("shard", "block")
        return left.cogroup(right).applyInArrow(search, f"query_id bigint, ids array<bigint>, score {score_type}")

    if share_worst and shards > 1:
        first = reliable_checkpoint(run(0, 0, queries))
        reached = F.min("score") if largest else F.max("score")
        worst = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), reached.alias("reached")).where(F.col("n") >= keep)
        told = queries.drop("worst").join(worst, "query_id", "left").select("query_id", "asked", "block", F.col("reached").cast("double").alias("worst"))
        found = first.unionByName(run(1, shards - 1, told))
    else:
        found = run(0, shards - 1, queries)
    return ranked(found, k, largest)


def best_of_each(q: np.ndarray, v: np.ndarray, badness: np.ndarray, keep: int) -> np.ndarray:
    """Indices of the ``keep`` finds of least badness for each query, ties by row."""
    order = np.lexsort((v, badness, q))
    sorted_q = q[order]
    starts = np.flatnonzero(np.append(True, sorted_q[1:] != sorted_q[:-1])) if len(q) else np.empty(0, int)
    place = np.arange(len(q)) - np.repeat(starts, np.diff(np.append(starts, len(q))))
    return order[place < keep]
