"""Streaming jobs: same result as the batch jobs, and a restart after a stop counts nothing twice."""

import os
import shutil

from indicator_mart.operators import upserts
from indicator_mart.plans import streams
from indicator_mart.streaming import landing
from tests.helpers import as_multiset, data_dir


def _stream(spark, folder, name, columns):
    return streams.read_table_stream(spark, folder, name, columns)


def test_restart_after_stop_counts_no_row_twice(spark, tmp_path):
    src = data_dir("sf0.001")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    records = spark.read.parquet(os.path.join(src, "indicator_records.parquet"))
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(str(tmp_path / "part1"))
    second.write.parquet(str(tmp_path / "part2"))
    cols = ["dataset_id", "snapshot_id", "page_name", "record_no", "_loaded_at"]
    checkpoint, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")

    def land(part, name):
        for i, f in enumerate(sorted(p for p in os.listdir(tmp_path / part) if p.endswith(".parquet"))):
            shutil.copy(tmp_path / part / f, landing_dir / f"indicator_records_{name}_{i}.parquet")

    land("part1", "a")
    landing.landed_counts(_stream(spark, str(landing_dir), "indicator_records", cols), checkpoint, sink)
    land("part2", "b")
    resumed = landing.landed_counts(_stream(spark, str(landing_dir), "indicator_records", cols), checkpoint, sink)

    from indicator_mart.operators.snapshots import landed_snapshot_summary

    batch = landed_snapshot_summary(records)
    assert as_multiset(resumed.collect()) == as_multiset(batch.select(*resumed.columns).collect())


def test_stream_upsert_equals_batch_merge(spark):
    root = data_dir("odd")
    streamed = streams.stream_upsert_raw(spark, root)
    from indicator_mart.sources.tables import Landed

    t = Landed(spark, root)
    batch = upserts.upsert_by_key(t.records, t.manifests)
    assert as_multiset(streamed.collect()) == as_multiset(batch.select(*streamed.columns).collect())


def test_page_ingest_restart_reads_no_page_twice(spark, tmp_path):
    from indicator_mart.sources.tables import Landed

    root = data_dir("odd")
    t = Landed(spark, root)
    cols = ["dataset_id", "snapshot_id", "page_name", "body"]
    checkpoint, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")
    first = landing.page_ingest(_stream(spark, root, "page_files", cols), t.manifests, t.registry, checkpoint, sink)
    before = as_multiset(first.collect())
    again = landing.page_ingest(_stream(spark, root, "page_files", cols), t.manifests, t.registry, checkpoint, sink)
    assert as_multiset(again.collect()) == before
    assert sum(r.pages for r in again.collect()) > 0


def test_late_rows_of_older_snapshots_never_replace_newer_records(spark, tmp_path):
    from pyspark.sql import functions as F

    from indicator_mart.sources.tables import Landed

    root = data_dir("sf0.001")
    t = Landed(spark, root)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    newest = t.records.agg(F.max("snapshot_id")).first()[0]
    cols = ["dataset_id", "snapshot_id", "page_name", "record_no", "locationid", "year", "measureid", "datavaluetypeid", "data_value"]
    t.records.where(F.col("snapshot_id") == newest).write.parquet(str(tmp_path / "new"))
    t.records.where(F.col("snapshot_id") != newest).write.parquet(str(tmp_path / "old"))
    checkpoint, sink = str(tmp_path / "ckpt"), str(tmp_path / "sink")

    def land(part):
        for i, f in enumerate(sorted(p for p in os.listdir(tmp_path / part) if p.endswith(".parquet"))):
            shutil.copy(tmp_path / part / f, landing_dir / f"indicator_records_{part}_{i}.parquet")

    land("new")
    landing.upsert_stream(_stream(spark, str(landing_dir), "indicator_records", cols), t.manifests, checkpoint, sink)
    land("old")
    final = landing.upsert_stream(_stream(spark, str(landing_dir), "indicator_records", cols), t.manifests, checkpoint, sink)
    batch = upserts.upsert_by_key(t.records, t.manifests)
    assert as_multiset(final.collect()) == as_multiset(batch.select(*final.columns).collect())


def test_records_may_arrive_before_their_manifest(spark, tmp_path):
    columns = "dataset_id string, snapshot_id string, page_name string, record_no int, locationid string, year string, measureid string, datavaluetypeid string, data_value string"
    rows = [("d", s, "p", 0, "01", "2023", "M", "T", v) for s, v in (("t1", "1"), ("t2", "2"))]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "landed" / "records.parquet"))
    manifests = spark.createDataFrame([("d", "t1")], "dataset_id string, extract_timestamp string")
    run = lambda m: landing.upsert_stream(
        spark.readStream.schema(columns).parquet(str(tmp_path / "landed" / "records.parquet")), m, str(tmp_path / "c"), str(tmp_path / "s")
    ).collect()
    assert [(r.data_value, r.versions) for r in run(manifests)] == [("1", 1)]
    later = manifests.union(spark.createDataFrame([("d", "t2")], manifests.schema))
    assert [(r.data_value, r.source_snapshot_id, r.versions) for r in run(later)] == [("2", "t2", 2)]
