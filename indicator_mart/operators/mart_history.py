"""The wide mart of every snapshot, and how each measure of each area moved from one to the next.

``MartHistory`` stores each snapshot's mart in a partition of its own.  A new
snapshot adds its partition; those that are there stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_mart.config import AREA_KEYS, MART_KEYS, MEASURE_COLUMNS, POPULATION_FIELDS
from indicator_mart.operators import modeling, staging
from indicator_mart.operators.slices import join_slices
from indicator_mart.operators.snapshots import SNAPSHOT, manifest_candidates
from indicator_mart.sources.page_sink import exists


def complete_snapshots(records: DataFrame, manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered datasets' snapshots that have a manifest and landed records."""
    finished = manifest_candidates(manifests, registry).select("dataset_id", F.col("extract_timestamp").alias("snapshot_id"))
    return records.select(*SNAPSHOT).distinct().join(finished, list(SNAPSHOT), "left_semi")


def snapshot_marts(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """The wide mart of every snapshot in ``records``, each built from its own records alone.

    Copies of landed records need no removal: every value of the mart is a maximum.
    """
    staged = staging.build_staging(records, keep=SNAPSHOT)
    facts = modeling.build_intermediate(staged, within=SNAPSHOT)
    return modeling.build_area_mart(facts, catalog, keys=(*SNAPSHOT, *MART_KEYS))


def mart_changes(marts: DataFrame, snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each measure of each area in a snapshot's mart and in that of the snapshot before, with the change.

    Every mart row is sent once as the later and once as the earlier side of a
    step and both sides meet in one aggregation, so a NULL year needs no care of its own.
    """
    in_time = Window.partitionBy("dataset_id").orderBy("snapshot_id")  # a row per snapshot, not per record
    steps = snapshots.select(*SNAPSHOT, F.lag("snapshot_id").over(in_time).alias("previous_snapshot_id")).where("previous_snapshot_id IS NOT NULL")
    side = lambda name, later: F.struct(F.col(name).alias("mart_id"), F.lit(later).alias("later"))
    sides = steps.select("*", F.inline(F.array(side("snapshot_id", True), side("previous_snapshot_id", False))))
    rows = join_slices(marts.withColumnRenamed("snapshot_id", "mart_id"), sides, ["dataset_id", "mart_id"])
    key = [*SNAPSHOT, "previous_snapshot_id", "year", "locationid"]
    # An area spelt in two ways has two rows with the same measures.
    pairs = rows.groupBy(*key).agg(
        *(F.max(F.when(F.col("later") == later, F.col(c))).alias(f"{c}_{later}") for c in MEASURE_COLUMNS for later in (True, False))
    )
    entries = (
        F.struct(F.lit(k).alias("ordinal"), F.col(f"{c}_False").alias("previous_value"), F.col(f"{c}_True").alias("value"))
        for k, c in enumerate(MEASURE_COLUMNS)
    )
    long = pairs.select(*key, F.inline(F.array(*entries))).where("value IS NOT NULL OR previous_value IS NOT NULL")
    named = long.join(F.broadcast(catalog.select("ordinal", "measureid")), "ordinal")  # the catalog is a fixed list
    return named.select(
        *SNAPSHOT, "previous_snapshot_id", "year", "locationid", "measureid", "previous_value", "value",
        (F.col("value") - F.col("previous_value")).alias("change"),
    )


class MartHistory:
    """Wide marts of all snapshots in a folder, partitioned by dataset and snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        kinds = {"year": "int", **dict.fromkeys(POPULATION_FIELDS, "int"), **dict.fromkeys(AREA_KEYS, "string"), **dict.fromkeys(MEASURE_COLUMNS, "double")}
        columns = [f"{c} {kinds.get(c, 'string')}" for c in (*MART_KEYS, *MEASURE_COLUMNS, *SNAPSHOT)]
        return self.spark.read.schema(", ".join(columns)).parquet(self.folder)

    def add(self, records: DataFrame, snapshots: DataFrame, catalog: DataFrame) -> None:
        """Build and store the marts of those ``snapshots`` that are not stored yet."""
        if exists(self.folder):
            snapshots = snapshots.join(self.read().select(*SNAPSHOT).distinct(), list(SNAPSHOT), "left_anti")
        marts = snapshot_marts(records.join(snapshots, list(SNAPSHOT), "left_semi"), catalog)
        # A run that stopped left nothing that counts: its partitions are written again.
        writer = marts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*SNAPSHOT).parquet(self.folder)
