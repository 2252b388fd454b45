"""Plans over landed records: no task may have to hold a whole file."""

import pytest

from indicator_mart.config import PROVENANCE, RECORD_FIELDS
from indicator_mart.operators import snapshots


@pytest.fixture(scope="module")
def landed(spark):
    columns = [*PROVENANCE, *RECORD_FIELDS]
    rows = [("d", s, "page_0000.json", n, *[f"{f}{n}" for f in RECORD_FIELDS]) for s in ("20260101T000000Z", "20260108T000000Z") for n in (0, 1, 1)]
    types = ", ".join(f"{c} {'int' if c == 'record_no' else 'string'}" for c in columns)
    return spark.createDataFrame(rows, types)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_looked_for_after_the_shuffle(landed):
    once = snapshots.dedupe_landed(landed)
    assert once.count() == 4
    assert "Aggregate" not in _plan(once).split("Exchange", 1)[1]


def test_tasks_follow_the_number_of_records(landed, monkeypatch):
    monkeypatch.setattr(snapshots, "ROWS_PER_TASK", 2)
    once = snapshots.dedupe_landed(landed)
    assert "REPARTITION_BY_NUM" in _plan(once)
    assert once.rdd.getNumPartitions() == 3  # six landed rows
    assert once.count() == 4


def test_revisions_sort_records_after_they_are_dealt(landed, spark):
    manifests = spark.createDataFrame([("d", "20260101T000000Z"), ("d", "20260108T000000Z")], "dataset_id string, extract_timestamp string")
    revisions = snapshots.snapshot_revisions(landed, manifests)
    assert "REPARTITION_BY_NUM" in _plan(revisions)
    assert revisions.count() == 0
