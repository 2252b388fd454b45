"""Versions of estimates over snapshots, and rolling the layers back to an earlier one."""

import pytest
from pyspark.sql import functions as F

from indicator_mart.operators import history, upserts
from indicator_mart.plans import queries
from indicator_mart.sources.tables import Landed
from tests.helpers import as_multiset, data_dir

SCHEMA = ("dataset_id string, snapshot_id string, page_name string, record_no int, locationid string, year string, measureid string, "
          "datavaluetypeid string, data_value string, low_confidence_limit string, high_confidence_limit string")


def _record(snapshot, place, value, page="p0", low=None):
    return ("d", snapshot, page, 0, place, "2023", "M", "A", value, low, None)


def test_versions_follow_changes_gaps_and_any_order_of_arrival(spark, tmp_path):
    rows = [
        _record("t1", "01", "1.0"), _record("t2", "01", "1.0"), _record("t2", "01", "0.5", page="o9"), _record("t3", "01", "1.0", low="0.9"),
        _record("t1", "02", None), _record("t2", "02", None), _record("t4", "02", None),  # gone in t3
        _record("t3", None, "7"), _record("t5", None, "7"),  # t5 has no complete key, yet ends what held in t4
        _record("t9", "01", "8"),  # no manifest
    ]
    records = spark.createDataFrame(rows + rows[:2], SCHEMA)
    manifests = spark.createDataFrame([("d", f"t{i}") for i in range(1, 6)], "dataset_id string, extract_timestamp string")
    table = history.EstimateHistory(spark, str(tmp_path / "history"))
    for some in (["t3", "t5"], ["t1", "t9"], ["t4", "t2"], ["t1"]):
        table.add(history.snapshot_estimates(records.where(F.col("snapshot_id").isin(some)), manifests))
    got = {(r.locationid, r.data_value, r.low_confidence_limit, r.valid_from, r.valid_to) for r in table.read().collect()}
    assert got == {
        ("01", "1.0", None, "t1", "t3"), ("01", "1.0", "0.9", "t3", "t4"),
        ("02", None, None, "t1", "t3"), ("02", None, None, "t4", "t5"),
    }


def test_versions_give_back_every_snapshot(spark):
    root = data_dir("odd")
    t = Landed(spark, root)
    versions = queries.estimate_history(spark, root).withColumnRenamed("dataset_id", "of")
    estimates = history.snapshot_estimates(t.records, t.manifests)
    snapshots = estimates.select("dataset_id", "snapshot_id").distinct()
    holds = (F.col("of") == F.col("dataset_id")) & (F.col("valid_from") <= F.col("snapshot_id"))
    holds = holds & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("snapshot_id")))
    columns = ["snapshot_id", *upserts.UPSERT_KEY, *history.ESTIMATE]
    found = versions.join(snapshots, holds).select(*columns).collect()
    assert found and as_multiset(found) == as_multiset(estimates.dropna(subset=list(upserts.UPSERT_KEY)).select(*columns).collect())
