"""Streaming jobs over the landed tables, run until the available input is consumed.

Each call starts a fresh checkpoint under the shared work folder.  A job that
should resume after a stop reuses its checkpoint and sink folders: pass them
to the ``indicator_mart.streaming.landing`` functions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.session import shared_work_dir
from indicator_mart.sources.tables import Landed
from indicator_mart.streaming import landing


def read_table_stream(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """A landed table read as a stream of its files (schema taken from the table).

    A table is a folder of part files or a single file.  Files added to it, or
    beside it under a name that starts alike, arrive as new batches.
    """
    landing.prefer_disk_backed_state(spark)
    files = f"{root.rstrip('/')}/{name}*.parquet"
    return spark.readStream.schema(spark.read.parquet(files).select(*columns).schema).parquet(files)


def stream_landed_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["dataset_id", "snapshot_id", "page_name", "record_no", "_loaded_at"]
    stream = read_table_stream(spark, root, "indicator_records", cols)
    work = shared_work_dir(spark, "stream-landed-counts")
    return landing.landed_counts(stream, f"{work}/checkpoint", f"{work}/sink")


def stream_upsert_raw(spark: SparkSession, root: str) -> DataFrame:
    cols = ["dataset_id", "snapshot_id", "page_name", "record_no", "locationid", "year", "measureid", "datavaluetypeid", "data_value"]
    stream = read_table_stream(spark, root, "indicator_records", cols)
    work = shared_work_dir(spark, "stream-upsert")
    return landing.upsert_stream(stream, Landed(spark, root).manifests, f"{work}/checkpoint", f"{work}/sink")


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    cols = ["dataset_id", "snapshot_id", "page_name", "body"]
    stream = read_table_stream(spark, root, "page_files", cols)
    work = shared_work_dir(spark, "stream-pages")
    t = Landed(spark, root)
    return landing.page_ingest(stream, t.manifests, t.registry, f"{work}/checkpoint", f"{work}/sink")
