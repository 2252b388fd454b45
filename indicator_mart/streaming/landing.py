"""Streaming variants: landed records and pages processed as they arrive.

Each job is a Structured Streaming query with a checkpoint location, so a
restart after a stop resumes from the last committed batch.  Results go to a
folder through ``foreachBatch``, one sub-folder per batch id written in
overwrite mode: a batch replayed after a failure rewrites its own folder and
nothing is counted twice.  The final table reads that folder back and keeps,
per key, the row of the latest batch (for aggregations in update mode) or
every row (for stateless per-page results).

* ``landed_counts``: per (dataset, snapshot) distinct records and pages,
  repeated rows and load stamps.  The state store keeps one row per landed
  record key; the per-snapshot totals are a batch aggregation on read.
* ``upsert_stream``: the upsert-by-key merge as a streaming aggregation; the
  newest snapshot wins whatever order rows arrive in.
* ``page_ingest``: manifest-listed pages of registered datasets parsed as they
  arrive, good records counted, bad pages and elements quarantined.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indicator_mart.operators.upserts import UPSERT_KEY
from indicator_mart.sources import pages as page_scan


STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a provider.

    The per-record and per-key state of these jobs grows with the landed
    data; the default provider keeps all of it in executor memory, RocksDB
    keeps it on local disk with a memory cache.  The choice is recorded in a
    query's checkpoint, so it must be made before the first run.
    """
    if spark.conf.get(STATE_PROVIDER_CONF, IN_MEMORY_PROVIDER) == IN_MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


class BatchFolderSink:
    """A ``foreachBatch`` target: each attempt of batch ``n`` goes to its own ``<root>/batch_id=n/attempt=<id>``.

    A batch replayed after a failure or a restart recomputes the same rows
    from the checkpointed offsets and state, so attempts of one batch hold the
    same data; readers take one row per key, and nothing already written is
    ever overwritten.  A failed write commits no files.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{self.root}/batch_id={batch_id}/attempt={attempt}")

    def read(self, spark: SparkSession) -> DataFrame:
        rows = spark.read.option("basePath", self.root).parquet(f"{self.root}/batch_id=*/attempt=*")
        return rows.drop("attempt")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The row of the greatest batch per key: the final state of an update-mode aggregation."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def landed_counts(records_stream: DataFrame, checkpoint: str, sink_root: str) -> DataFrame:
    """Per-snapshot landed record counts from a stream of landed record rows."""
    spark = records_stream.sparkSession
    key = ["dataset_id", "snapshot_id", "page_name", "record_no"]
    per_record = records_stream.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("last_loaded_at")
    )
    sink = BatchFolderSink(sink_root)
    query = (
        per_record.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
        .start()
    )
    run_to_completion(query)
    state = latest_per_key(sink.read(spark), key)
    pages = state.groupBy("dataset_id", "snapshot_id", "page_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"), F.max("last_loaded_at").alias("last_loaded_at")
    )
    return pages.groupBy("dataset_id", "snapshot_id").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        (F.sum("rows") - F.sum("records")).alias("duplicate_rows"),
        F.max("last_loaded_at").isNotNull().alias("loaded"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def upsert_stream(records_stream: DataFrame, manifests: DataFrame, checkpoint: str, sink_root: str, key: Sequence[str] = UPSERT_KEY) -> DataFrame:
    """The current table by natural key from a stream of landed rows (manifest-backed snapshots only).

    A manifest is written after its records, so the stream keeps the last row
    of a key in every snapshot, and manifests decide when the result is read.
    """
    spark = records_stream.sparkSession
    rows = records_stream
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    version = list(dict.fromkeys([*key, "dataset_id", "snapshot_id"]))
    place = F.struct("page_name", "record_no")
    merged = rows.groupBy(*version).agg(F.max_by(F.struct("data_value"), place).alias("_w"), F.max(place).alias("_place"))
    sink = BatchFolderSink(sink_root)
    query = (
        merged.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
        .start()
    )
    run_to_completion(query)
    done = manifests.select("dataset_id", F.col("extract_timestamp").alias("snapshot_id"))
    state = latest_per_key(sink.read(spark), version).join(done, ["dataset_id", "snapshot_id"], "left_semi")
    newest = F.max_by(F.struct("_w.data_value", "snapshot_id"), F.struct("snapshot_id", "_place"))
    return state.groupBy(*key).agg(newest.alias("_n"), F.count_distinct("snapshot_id").cast("int").alias("versions")).select(
        *key, F.col("_n.data_value").alias("data_value"), F.col("_n.snapshot_id").alias("source_snapshot_id"), "versions"
    )


def counted_pages(manifests: DataFrame, registry: DataFrame) -> DataFrame:
    """(dataset_id, snapshot_id, page_name) listed by a manifest of a registered dataset."""
    backed = manifests.where(F.col("extract_timestamp").isNotNull()).join(
        registry.select("dataset_id"), "dataset_id", "left_semi"
    )
    return backed.select(
        "dataset_id", F.col("extract_timestamp").alias("snapshot_id"), F.explode("pages").alias("page_name")
    ).distinct()


def page_ingest(pages_stream: DataFrame, manifests: DataFrame, registry: DataFrame, checkpoint: str, sink_root: str) -> DataFrame:
    """Per snapshot: pages counted, good records, bad elements and bad pages, from a stream of page files.

    Every page is parsed as it arrives; pages of stopped extracts (no
    manifest) and unlisted pages are left out when the result is read, so a
    manifest may come after its pages.  The quarantine (bad pages and elements
    with position and raw text) is written under ``<sink_root>/quarantine``.
    """
    spark = pages_stream.sparkSession
    root = sink_root.rstrip("/")
    stats_sink = BatchFolderSink(f"{root}/pages")
    quarantine_sink = BatchFolderSink(f"{root}/quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        elements = page_scan.page_records(batch).persist()
        try:
            per_page = elements.groupBy("dataset_id", "snapshot_id", "page_name").agg(
                F.count_if(F.col("status") == "ok").alias("ok_records"),
                F.count_if(F.col("status") == "bad_element").alias("bad_elements"),
                F.count_if(F.col("status") == "bad_page").cast("int").alias("bad_pages"),
            )
            empty_pages = batch.select("dataset_id", "snapshot_id", "page_name").join(
                per_page.select("dataset_id", "snapshot_id", "page_name"), ["dataset_id", "snapshot_id", "page_name"], "left_anti"
            ).select(
                "dataset_id", "snapshot_id", "page_name",
                F.lit(0).cast("bigint").alias("ok_records"),
                F.lit(0).cast("bigint").alias("bad_elements"),
                F.lit(0).alias("bad_pages"),
            )
            stats_sink(per_page.unionByName(empty_pages), batch_id)
            quarantine_sink(page_scan.rejects(elements), batch_id)
        finally:
            elements.unpersist()

    query = (
        pages_stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(handle)
        .start()
    )
    run_to_completion(query)
    page = ["dataset_id", "snapshot_id", "page_name"]
    stats = stats_sink.read(spark).dropDuplicates(page).join(counted_pages(manifests, registry), page, "left_semi")
    return stats.groupBy("dataset_id", "snapshot_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("ok_records").alias("ok_records"),
        F.sum("bad_elements").alias("bad_elements"),
        F.sum("bad_pages").cast("int").alias("bad_pages"),
    )
