"""Modeling rules on hand-built rows: schema drift, the dimension's populations, the mart's pivot."""

from indicator_mart.config import MEASURE_COLUMNS, RECORD_FIELDS
from indicator_mart.operators import modeling, staging


def _raw(spark, rows):
    fields = ["locationid", "locationname", "stateabbr", "statedesc", "year", "measureid", "datavaluetypeid", "data_value", "totalpopulation"]
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields))


def _catalog(spark):
    return spark.createDataFrame([(m, k) for k, m in enumerate(["DISABILITY", "COGNITION"] + [f"M{i}" for i in range(2, 40)])],
                                 "measureid string, ordinal int")


def test_missing_fields_arrive_as_null_and_order_is_fixed(spark):
    raw = _raw(spark, [("01", "A County", "AL", "Alabama", "2023", "DISABILITY", "AgeAdjPrv", "10.0", "100")])
    staged = staging.build_staging(raw)
    assert staged.columns == list(RECORD_FIELDS)
    row = staged.first()
    assert row.measure is None and row.totalpop18plus is None and row.data_value == 10.0


def test_summary_and_stateless_rows_are_dropped(spark):
    raw = _raw(spark, [("59", None, "US", "United States", "2023", "DISABILITY", "AgeAdjPrv", "1", None),
                       ("02", "B", None, "X", "2023", "DISABILITY", "AgeAdjPrv", "1", None),
                       ("03", "C", "AK", "Alaska", "2023", "DISABILITY", "AgeAdjPrv", "1", None)])
    assert [r.locationid for r in staging.build_staging(raw).collect()] == ["03"]


def test_dimension_takes_largest_population_over_years_and_types(spark):
    raw = _raw(spark, [("01", "A", "AL", "Alabama", "2022", "DISABILITY", "CrdPrv", "1", "900"),
                       ("01", "A", "AL", "Alabama", "2023", "DISABILITY", "AgeAdjPrv", "2", "100"),
                       ("01", "A ", "AL", "Alabama", "2023", "COGNITION", "AgeAdjPrv", "3", None)])
    dim = {r.locationname: r.totalpopulation for r in modeling.area_dimension(staging.build_staging(raw)).collect()}
    assert dim == {"A": 900, "A ": None}
    intermediate = modeling.build_intermediate(staging.build_staging(raw))
    # Two spellings of id 01: each age-adjusted fact appears once per spelling.
    assert intermediate.count() == 4


def test_mart_keeps_unknown_only_groups_and_takes_the_maximum(spark):
    raw = _raw(spark, [("01", "A", "AL", "Alabama", "2023", "DISABILITY", "AgeAdjPrv", "10.0", "5"),
                       ("01", "A", "AL", "Alabama", "2023", "DISABILITY", "AgeAdjPrv", "12.0", "5"),
                       ("01", "A", "AL", "Alabama", "2023", "COGNITION", "AgeAdjPrv", "NaN", "5"),
                       ("02", "B", "AK", "Alaska", "2023", "NOT_A_MEASURE", "AgeAdjPrv", "1.0", "7")])
    mart = modeling.build_area_mart(modeling.build_intermediate(staging.build_staging(raw)), _catalog(spark))
    assert mart.columns[7:] == list(MEASURE_COLUMNS)
    rows = {r.locationid: r for r in mart.collect()}
    assert rows["01"].disability_pct == 12.0
    assert str(rows["01"].cognitive_disability_pct) == "nan"
    assert all(rows["02"][c] is None for c in MEASURE_COLUMNS)
