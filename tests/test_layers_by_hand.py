"""The enriched layer and the reports on it, against rows worked out by hand."""

import pytest

from indicator_mart.config import PROVENANCE, RECORD_FIELDS
from indicator_mart.plans import queries

# Invented areas: "01" is spelled in two ways, "02" has no valid value, the last record is crude.
RECORDS = [
    ("2023", "AA", "Aland", "Ash", "01", "DIABETES", "AgeAdjPrv", "10.0", "1000"),
    ("2023", "AA", "Aland", "Ash ", "01", "BPHIGH", "AgeAdjPrv", "30.0", "1200"),
    ("2023", "BB", "Bland", "Elm", "02", "DIABETES", "AgeAdjPrv", "n/a", "500"),
    ("2022", "BB", "Bland", "Oak", "03", "DIABETES", "AgeAdjPrv", "20.0", None),
    ("2023", "US", "United States", None, "59", "DIABETES", "AgeAdjPrv", "11.0", "9"),
    ("2023", "BB", "Bland", "Oak", "03", "DIABETES", "CrdPrv", "25.0", "700"),
]
COLUMNS = ("year", "stateabbr", "statedesc", "locationname", "locationid", "measureid", "datavaluetypeid", "data_value", "totalpopulation")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    schema = ", ".join(["dataset_id string, snapshot_id string, page_name string, record_no int", *(f"{f} string" for f in RECORD_FIELDS), "_loaded_at timestamp"])
    rows = []
    for snapshot in ("20260101T000000Z", "20260108T000000Z", "20260115T000000Z"):  # the last has no manifest
        for number, record in enumerate(RECORDS):
            given = dict(zip(COLUMNS, record, strict=True)) | {"category": "Prevention"}
            row = ("d", snapshot, "page_0000.json", number, *(given.get(f) for f in RECORD_FIELDS), None)
            rows += [row, row] if number == 0 else [row]
    assert PROVENANCE
    tables = {
        "indicator_records": (rows, schema),
        "snapshot_manifests": ([("d", s, 6, ["page_0000.json"]) for s in ("20260101T000000Z", "20260108T000000Z")], "dataset_id string, extract_timestamp string, total_records bigint, pages array<string>"),
        "dataset_registry": ([("d", "main.raw_by_hand", "t", None)], "dataset_id string, target_table string, title string, registered_at timestamp"),
        "measure_catalog": ([("DIABETES", "Health Outcomes", "o", "Diagnosed diabetes", 3), ("BPHIGH", "Health Outcomes", "o", "High blood pressure", 1)], "measureid string, category string, categoryid string, label string, ordinal int"),
        "boundaries": ([("01", "Ash", "{}")], "locationid string, name string, geometry string"),
    }
    for name, (data, columns) in tables.items():
        spark.createDataFrame(data, columns).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_every_spelling_of_an_area_gets_its_facts(spark, root):
    got = _rows(queries.build_intermediate(spark, root), "year", "locationid", "locationname", "measureid", "data_value", "totalpopulation")
    assert got == sorted(
        [
            (2023, "01", "Ash", "DIABETES", 10.0, 1000), (2023, "01", "Ash ", "DIABETES", 10.0, 1200),
            (2023, "01", "Ash", "BPHIGH", 30.0, 1000), (2023, "01", "Ash ", "BPHIGH", 30.0, 1200),
            (2023, "02", "Elm", "DIABETES", None, 500), (2022, "03", "Oak", "DIABETES", 20.0, 700),
        ],
        key=repr,
    )


def test_reports(spark, root):
    assert [r.year for r in queries.distinct_years(spark, root).collect()] == [2023, 2022]
    assert _rows(queries.measure_slice(spark, root), "locationname", "data_value") == [("Ash ", 10.0), ("Ash", 10.0), ("Elm", None)]
    assert queries.label_slice(spark, root).count() == 3
    assert {r.locationid for r in queries.map_layer(spark, root).collect()} == {"01"}
    assert {r.locationid for r in queries.map_coverage_gaps(spark, root).collect()} == {"03"}
    assert [(r.locationid, r.variants) for r in queries.dimension_name_conflicts(spark, root).collect()] == [("01", 2)]
    assert queries.dashboard_all_slices(spark, root).count() == 3
    assert _rows(queries.snapshot_latest(spark, root), "extract_timestamp") == [("20260108T000000Z",)]


def test_mart_is_stored_in_display_order(spark, root):
    rows = queries.build_area_mart(spark, root).coalesce(1).collect()
    assert [(r.stateabbr, r.locationname) for r in rows] == [("AA", "Ash"), ("AA", "Ash "), ("BB", "Elm"), ("BB", "Oak")]


def test_reports_read_only_the_fields_they_need(spark, root):
    plan = queries.distinct_years(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "short_question_text#" not in plan.split("Relation")[0] and "high_confidence_limit#" not in plan.split("Relation")[0]
