"""Positions under a total order, without gathering a group into one task.

``row_number() over (partition by g order by o)`` sends each group to a single
task.  Reporting slices are few and huge (every area of one year and measure),
so that window would put a whole slice on one core.  Instead:

1. range-partition the rows by (group, order) and sort each partition, so
   partition ``p`` holds a contiguous run of the global order;
2. tag each row with its partition and its index inside the partition
   (``monotonically_increasing_id`` encodes both) and write that tagged copy
   to the shared checkpoint folder, so the tags are fixed even if a task is
   retried;
3. count rows per (partition, group) -- a table of at most
   ``partitions + groups`` rows -- and turn the counts into the offset at
   which each (partition, group) run starts within its group;
4. join the offsets back: position = offset + index within the run + 1.

Every step is a distributed DataFrame operation; the only single-task work is
the running sum over the small count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.session import reliable_checkpoint

_ID_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits

# Small side tables (per partition, per slice) are broadcast only up to this many rows.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A broadcast copy of ``df`` when it has at most ``limit`` rows, else ``df`` unchanged.

    For side tables whose size is bounded by partitions or slices but that
    the planner cannot estimate (they derive from checkpoints): joining the
    big side to them by shuffle would send all rows of a slice to one task.
    A table that passes the check is computed once, here, and broadcast as a
    local relation, so the main plan does not compute it again.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position_col`` within each group (NULL groups count as one group).

    ``order`` is a list of sort expressions (e.g. ``F.col("v").desc_nulls_last()``);
    rows equal under the whole order get consecutive positions in any order.
    """
    groups = list(groups)
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    if num_partitions is None:
        ranged = df.repartitionByRange(*sort_keys)
    else:
        ranged = df.repartitionByRange(num_partitions, *sort_keys)
    tagged = ranged.sortWithinPartitions(*sort_keys).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged)
    tagged = tagged.withColumn("_part", F.shiftright("_row_id", _ID_BITS)).withColumn(
        "_local", F.col("_row_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    )

    runs = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")

    renamed = [F.col("_part").alias("_o_part")] + [F.col(g).alias(f"_o_g{i}") for i, g in enumerate(groups)]
    offsets = bounded_broadcast(offsets.select(*renamed, "_offset", "_first"))
    cond = F.col("_part") == F.col("_o_part")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_g{i}"))
    joined = tagged.join(offsets, cond, "inner")
    position = (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)).alias(position_col)
    return joined.select(*df.columns, position)


def cumulative_weights(
    df: DataFrame,
    order: Sequence[Column],
    weight: str,
    groups: Sequence[str] = (),
    before_col: str = "weight_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``before_col``: the sum of ``weight`` over all rows ahead of this one in its group.

    The weighted form of ``global_positions``: a row of weight w covers the
    0-based ranks ``before .. before + w - 1``.  Built the same way (range
    partitions, a checkpointed tagged copy, per-partition totals turned into
    offsets); the running sum inside a partition is a window over
    (partition, group), whose frames never exceed one range partition.
    Used on histograms (value, count), which are far smaller than the rows
    they summarise.
    """
    groups = list(groups)
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    ranged = df.repartitionByRange(*sort_keys) if num_partitions is None else df.repartitionByRange(num_partitions, *sort_keys)
    tagged = ranged.sortWithinPartitions(*sort_keys).withColumn("_row_id", F.monotonically_increasing_id())
    tagged = reliable_checkpoint(tagged).withColumn("_part", F.shiftright("_row_id", _ID_BITS))

    totals = tagged.groupBy("_part", *groups).agg(F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_w").over(earlier), F.lit(0))).drop("_w")
    renamed = [F.col("_part").alias("_o_part")] + [F.col(g).alias(f"_o_g{i}") for i, g in enumerate(groups)]
    offsets = bounded_broadcast(offsets.select(*renamed, "_offset"))

    inside = Window.partitionBy("_part", *groups).orderBy("_row_id").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local_before", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    cond = F.col("_part") == F.col("_o_part")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_g{i}"))
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local_before")).alias(before_col))
