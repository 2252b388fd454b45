"""Placing records in weighted shards so that few of them move when shards are added or removed.

Each shard scores a record's key by a hash of both, and the highest score wins
(rendezvous hashing).  A new shard only takes the records that it scores
highest; all others stay where they are.  With scores of -weight / ln(u), where u
is uniform between 0 and 1, shards win in proportion to their weights.

All of it is DataFrame expressions: a record's shard needs no other record,
and places within a shard are counted over sorted ranges of keys, so
one shard is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.operators.ranking import global_positions
from indicator_mart.session import reliable_checkpoint


def shard_of(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """The number of the shard that holds ``key``, with one weight above 0 for each shard.

    Equal keys, NULL among them, always share a shard.  A key counts by its text, so 7 and '7' are the same.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    score = lambda i: -weights[i] / F.log((F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(i), F.lit(seed)), 11) + 0.5) / 2.0**53)
    scores = [F.struct(score(i).alias("score"), F.lit(i).alias("shard")) for i in range(len(weights))]
    return F.array_max(F.array(*scores))["shard"]


def place_records(
    docs: DataFrame, weights: Sequence[float], grown_weights: Sequence[float], key: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """One row per record: doc_id, size, text_crc32, shard, slot and grown_shard.

    ``size`` is the text's bytes in UTF-8 and one more.  ``slot`` counts the records of a shard from 0 by
    key, those without one first.  ``grown_shard`` is the shard under
    ``grown_weights``.  A NULL text counts as empty; rows with the same key share a shard and
    have a slot each; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), weights, seed).alias("shard"),
        shard_of(F.col(key), grown_weights, seed).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),  # lets equal rows be sorted in several tasks
    )
    order = [F.col("doc_id").asc_nulls_first(), "text_crc32", "size", "row"]
    placed = global_positions(reliable_checkpoint(rows), [F.col(c) if isinstance(c, str) else c for c in order], ["shard"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("position") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id", seed: int = 0) -> None:
    """Write whole records as Parquet, one folder ``shard=N`` for each shard, without a shuffle."""
    docs.withColumn("shard", shard_of(F.col(key), weights, seed)).write.partitionBy("shard").parquet(folder)
