"""Connected components of links between numbered nodes.

Every step hooks nodes to the smallest neighbour they know (large star, then
small star), so that after a few steps each component is a star around its
smallest node.  Minima are taken before rows are shuffled, and each step is
checkpointed in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.session import reliable_checkpoint


def _hooked(links: DataFrame) -> DataFrame:
    """``links`` with ``root``: the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("root"))
    return links.join(least, F.col("a") == F.col("node")).drop("node")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``) but the roots.

    Links may repeat, run either way or join a node to itself.
    """
    links = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hooked(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = _hooked(large)
        hooked = small.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(small.select("a", F.col("root").alias("b")))
        links = reliable_checkpoint(hooked.where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
