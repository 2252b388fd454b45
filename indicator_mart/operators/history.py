"""The full history of every estimate: which values held from which snapshot to which.

``EstimateHistory`` stores each snapshot's estimates, one per natural key, in
a partition of their own.  A new snapshot adds its partition and touches no
other, in whatever order snapshots arrive; adding one again replaces it.  The
versions are worked out on reading, key by key, so no task holds more than
the snapshots of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_mart.operators.snapshots import SNAPSHOT, manifest_backed_records
from indicator_mart.operators.upserts import UPSERT_KEY

ESTIMATE = ("data_value", "low_confidence_limit", "high_confidence_limit")


def snapshot_estimates(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each manifest-backed snapshot's estimate per natural key: of repeats, the one that landed last in page order.

    Records with an incomplete key are kept as a trace of their snapshot.
    """
    last = F.max_by(F.struct(*ESTIMATE), F.struct("page_name", "record_no")).alias("e")
    key = [c for c in UPSERT_KEY if c != "dataset_id"]
    return manifest_backed_records(records, manifests).groupBy(*SNAPSHOT, *key).agg(last).select(*SNAPSHOT, *key, "e.*")


def versions(estimates: DataFrame) -> DataFrame:
    """One row per longest run of consecutive snapshots with the same estimate.

    ``valid_to`` is the dataset's next snapshot after the run, NULL while it
    holds.  A key that disappears and returns starts a new version.
    """
    in_time = Window.partitionBy("dataset_id").orderBy("snapshot_id")  # a row per snapshot, not per record
    snapshots = estimates.select(*SNAPSHOT).distinct().select(
        *SNAPSHOT, F.row_number().over(in_time).alias("number"), F.lead("snapshot_id").over(in_time).alias("next")
    )
    complete = estimates.dropna(subset=list(UPSERT_KEY)).join(snapshots, list(SNAPSHOT))
    of_key = Window.partitionBy(*UPSERT_KEY).orderBy("number")
    goes_on = F.lag("number").over(of_key).eqNullSafe(F.col("number") - 1)
    for value in ESTIMATE:
        goes_on = goes_on & F.lag(value).over(of_key).eqNullSafe(F.col(value))
    runs = complete.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(of_key))
    return runs.groupBy(*UPSERT_KEY, "run").agg(
        *(F.max(value).alias(value) for value in ESTIMATE),
        F.min("snapshot_id").alias("valid_from"),
        F.max_by("next", "number").alias("valid_to"),
    ).drop("run")


class EstimateHistory:
    """Estimates of all snapshots in a folder, partitioned by dataset and snapshot."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, estimates: DataFrame) -> None:
        """Add the snapshots that ``estimates`` holds; one that is there already is replaced."""
        writer = estimates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*SNAPSHOT).parquet(self.folder)

    def read(self) -> DataFrame:
        """All versions of all estimates."""
        columns = (*UPSERT_KEY, *ESTIMATE, "snapshot_id")
        return versions(self.spark.read.schema(", ".join(f"{c} string" for c in columns)).parquet(self.folder))
