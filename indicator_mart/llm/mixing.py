"""Mixing sources to target weights by Sainte-Lague apportionment.

Each source gets a word target: its weight's share of the mix, but at most
``max_repeats`` times its own size, with the excess shared anew by weight.
The mix is a whole number of blocks of words.  Small sources have smaller
blocks, so that they meet their targets beside large ones.  Among sources with equal
blocks, these go to the highest quotients target / (2k - 1), and a source's quota is rounded
to a whole number of blocks for every shard of its documents.  A shard lays
its documents out in seeded order, cuts them into blocks and takes its quota
evenly spaced from a seeded start; a quota beyond the shard's size is
met by taking every block once more.

All of it is DataFrame expressions.  Sources are summed before they are
shuffled, and documents are ordered within shards of about ``shard_words``
words, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.session import reliable_checkpoint

_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], mix_share: float, max_repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words, from a table of source sizes.

    Sources take the weights in turn, by code point with NULL last.  The
    water level of the shares is the highest that any source would see if
    all sources that fill up sooner were full.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    table = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(mix_share))
    table = table.withColumn("level", (total - full) / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return table.select("source", "source_size", target.alias("target"))


def apportion_blocks(targets: DataFrame) -> DataFrame:
    """Add ``quota``: the mix in blocks of ``block`` words, dealt by highest quotients to the sources with such blocks.

    Rounding every share at a slightly larger or smaller divisor gives quotas
    that are surely too low or too high, by at most one block a source on average; only the
    quotients between the two are ranked.
    """
    everything = Window.partitionBy("block")
    total, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    table = targets.withColumn("blocks", F.round(total / F.col("block"))).withColumn("share", F.col("target") / F.greatest(total, F.lit(1.0)))
    low = F.floor(F.col("share") * F.greatest(F.col("blocks") - sources / 2, F.lit(0.0)) + 0.5) - 1
    high = F.floor(F.col("share") * (F.col("blocks") + sources / 2) + 0.5) + 1
    table = table.withColumn("low", F.greatest(low, F.lit(0))).withColumn("high", high)
    table = table.withColumn("left", F.col("blocks") - F.sum("low").over(everything))
    ranked = table.withColumn("k", F.explode(F.sequence(F.col("low") + 1, F.col("high"))))
    quotient = F.col("target") / (2 * F.col("k") - 1)
    order = everything.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "k")
    won = ((F.row_number().over(order) <= F.col("left")) & (F.col("target") > 0)).cast("long")
    return (
        ranked.withColumn("won", won)
        .groupBy("source", "source_size", "target", "block")
        .agg((F.first("low") + F.sum("won")).cast("long").alias("quota"))
    )


def _selected_before(word: Column, size: Column, block: Column, quota: Column, start: Column) -> Column:
    """Words in selected blocks ahead of a word of the shard, where ``quota`` blocks are taken evenly."""
    blocks = F.ceil(size / block)
    at = F.floor(word / block)
    picked = lambda j: F.floor((j * quota + start) / blocks)
    return picked(at) * block + (picked(at + 1) - picked(at)) * (word - at * block)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (5, 2, 1),
    mix_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
    block_words: int = 512,
    shard_words: int = 65_536,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
    least_blocks: int = 256,
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words), copies (whole documents).

    ``row`` names a column that tells documents with the same key apart; it is returned as ``row``.

    ``mix_share`` is the mix's size as a share of all words.  ``copies`` is
    for mixes that keep documents whole: how often the document's middle word
    is taken.  Blocks have ``block_words`` words, or less: at most a thousandth of the mean
    source, and so few that a source's target has ``least_blocks`` of them.  A NULL or empty text has size 0 and takes
    nothing; NULL is a source of its own; documents with the same key and size lie side by side
    in any order; an empty table gives no rows.  The same input and seed
    give the same mix.
    """
    number = [F.col(row).alias("row")] if row else []
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), *number)
    sized = reliable_checkpoint(sized)  # the texts are read once
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    mean = F.avg("source_size").over(Window.partitionBy())
    targets = source_targets(sizes, weights, mix_share, max_repeats)
    own = F.pow(F.lit(2), F.floor(F.log2(F.col("target") / least_blocks)))  # powers of two, so that many sources share a size
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(mean / 1000), own)).cast("long")
    quotas = apportion_blocks(targets.withColumn("block", block))
    repeats = F.least(F.col("quota") * F.col("block") / F.greatest("source_size", F.lit(1)), F.lit(float(max_repeats)))
    quotas = reliable_checkpoint(quotas.withColumn("repeats", repeats)).withColumnRenamed("source", "of")

    unnamed = F.when(F.col("doc_id").isNull(), F.col("size"))  # documents without a key are spread by size
    rows = sized.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", unnamed, F.lit(seed)), F.ceil(F.greatest("source_size", F.lit(1)) / shard_words))
    )
    shard = Window.partitionBy("of", "shard")
    order = shard.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", *(["row"] if row else [])).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("size").over(order)).withColumn("shard_size", F.sum("size").over(shard))
    passes = F.floor("repeats")
    blocks = F.ceil(F.col("shard_size") / F.col("block"))
    quota = F.least(F.round((F.col("repeats") - passes) * F.col("shard_size") / F.col("block")), blocks).cast("long")
    first = F.pmod(F.xxhash64("of", "shard", F.lit(seed + 2)), F.greatest(blocks, F.lit(1)))
    rows = rows.withColumn("passes", passes).withColumn("shard_quota", quota).withColumn("first", first)
    before = lambda word: _selected_before(word, F.col("shard_size"), F.col("block"), F.col("shard_quota"), F.col("first"))
    middle = F.col("end") - F.col("size") + F.floor(F.col("size") / 2)
    some = F.col("size") > 0
    taken = F.when(some, F.col("passes") * F.col("size") + before(F.col("end")) - before(F.col("end") - F.col("size"))).otherwise(0)
    copies = F.when(some, F.col("passes") + before(middle + 1) - before(middle)).otherwise(0)
    counts = [taken.cast("long").alias("taken"), copies.cast("int").alias("copies")]
    return rows.select("doc_id", "size", "source_size", "target", *counts, *(["row"] if row else []))
