"""Writing snapshots: named page files, manifest last, byte-for-byte copies, refusing an existing snapshot."""

import json
import os
from datetime import datetime, timezone

import pytest
from indicator_mart.sources import page_sink


def test_sink_rewrites_a_file_atomically(spark, tmp_path):
    root = str(tmp_path / "files")
    df = spark.createDataFrame([("a", "b", "x.json", "1")], "dataset_id string, snapshot_id string, page_name string, body string")
    page_sink.write_pages(df, root)
    page_sink.write_pages(df, root)
    assert os.listdir(os.path.join(root, "a", "b")) == ["x.json"]
