"""The key-based merge is order-free and idempotent."""

from indicator_mart.operators import upserts

SCHEMA = ("dataset_id string, snapshot_id string, page_name string, record_no int, locationid string, year string, "
          "measureid string, datavaluetypeid string, data_value string")

ROWS = [
    ("d", "t1", "page_0000.json", 0, "01", "2023", "M", "A", "1.0"),
    ("d", "t1", "page_0000.json", 1, "02", "2023", "M", "A", "2.0"),
    ("d", "t1", "page_0001.json", 0, "02", "2023", "M", "A", "2.5"),
    ("d", "t2", "page_0000.json", 0, "01", "2023", "M", "A", None),
    ("d", "t2", "page_0000.json", 1, "03", "2023", "M", "A", "3.0"),
    ("d", "t3", "page_0000.json", 0, "01", "2023", "M", "A", "9.9"),
    ("d", "t2", "page_0000.json", 2, None, "2023", "M", "A", "x"),
]


def _frames(spark):
    records = spark.createDataFrame(ROWS, SCHEMA)
    manifests = spark.createDataFrame([("d", "t1", 3, []), ("d", "t2", 2, [])],
                                      "dataset_id string, extract_timestamp string, total_records long, pages array<string>")
    return records, manifests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_newest_snapshot_wins_and_null_values_are_kept(spark):
    records, manifests = _frames(spark)
    got = {r.locationid: r for r in upserts.upsert_by_key(records, manifests).collect()}
    assert set(got) == {"01", "02", "03"}
    assert got["01"].data_value is None and got["01"].source_snapshot_id == "t2" and got["01"].versions == 2
    assert got["02"].data_value == "2.5" and got["02"].versions == 1


def test_merging_one_by_one_equals_all_at_once_and_is_idempotent(spark, tmp_path):
    records, manifests = _frames(spark)
    all_at_once = _rows(upserts.upsert_by_key(records, manifests))
    table = upserts.KeyedTable(spark, str(tmp_path / "current"))
    for snap in ["t2", "t1", "t2"]:
        table.merge(upserts.upsert_candidates(records.where(records.snapshot_id == snap), manifests))
    assert _rows(table.read()) == all_at_once
    assert table.versions() == [1, 2, 3]
