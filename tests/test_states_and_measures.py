"""State figures, correlations of measures, joins per slice, and loads that empty a table; rows are made up for the tests."""

import numpy as np
import pytest

from indicator_mart.operators import slices
from indicator_mart.plans import queries
from tests.test_layers_by_hand import root

FACTS = "year int, measureid string, locationid string, data_value double"


def test_adults_affected_counts_an_area_once(spark):
    rows = [
        (2023, "DIABETES", "AA", "01", "CrdPrv", 10.0, 1000),
        (2023, "DIABETES", "AA", "01", "CrdPrv", 20.0, 800),  # the same area again: greatest value, greatest population
        (2023, "DIABETES", "AA", "02", "CrdPrv", 50.0, 500),
        (2023, "DIABETES", "AA", "03", "CrdPrv", 101.5, 500),  # out of range
        (2023, "DIABETES", "AA", "04", "CrdPrv", 5.0, None),  # no known adults
        (2023, "DIABETES", "AA", "02", "AgeAdjPrv", 99.0, 500),
        (2023, "DIABETES", "AA", None, "CrdPrv", 99.0, 500),
        (None, "DIABETES", None, "05", "CrdPrv", 30.0, 0),
    ]
    schema = "year int, measureid string, stateabbr string, locationid string, datavaluetypeid string, data_value double, totalpop18plus int"
    got = {tuple(r) for r in slices.state_adults_affected(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(2023, "DIABETES", "AA", 2, 1500, 450.0, 30.0), (None, "DIABETES", None, 1, 0, 0.0, None)}


def test_correlations_match_numpy(spark):
    values = np.random.default_rng(5).integers(0, 100, (30, 2)).astype(float)
    rows = [(2023, m, f"{i:02}", float(v)) for i, pair in enumerate(values) for m, v in zip("AB", pair, strict=True)]
    rows += [(2022, "A", "00", 999.0), (None, "A", "01", 999.0), (2023, "A", "02", float("nan")), (2023, "A", "02", None)]  # older or no value
    rows += [(2023, "C", f"{i:02}", 7.0) for i in range(5)]
    catalog = spark.createDataFrame([("B", 2), ("A", 1), ("C", 3), ("D", 4)], "measureid string, ordinal int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in slices.measure_correlations(spark.createDataFrame(rows, FACTS), catalog).collect()}
    assert set(got) == {("A", "B"), ("A", "C"), ("A", "D"), ("B", "C"), ("B", "D"), ("C", "D")}
    assert got["A", "B"][0] == 30 and got["A", "B"][1] == pytest.approx(np.corrcoef(values.T)[0, 1])
    assert got["A", "C"] == (5, None) and got["C", "D"] == (0, None)


def test_slices_too_many_to_broadcast_join_alike(spark):
    rows = spark.createDataFrame([(i % 3 or None, "A", str(i), float(i)) for i in range(50)], FACTS)
    per_slice = spark.createDataFrame([(None, "A", 1.0), (1, "A", 2.0)], "year int, measureid string, p05 double")
    for how in ("inner", "left"):
        small, large = (slices.join_slices(rows, per_slice, ["year", "measureid"], how, limit) for limit in (10, 1))
        assert sorted(map(repr, small.collect())) == sorted(map(repr, large.select(*small.columns).collect()))


def test_states_add_up_to_their_slice(spark, root):
    got = {(r.year, r.measureid, r.stateabbr): (r.areas, r.with_data, r.mean_value, r.p95) for r in queries.slice_state_summary(spark, root).collect()}
    assert got == {
        (2023, "DIABETES", "AA"): (2, 2, 10.0, 10.0),
        (2023, "BPHIGH", "AA"): (2, 2, 30.0, 30.0),
        (2023, "DIABETES", "BB"): (1, 0, None, None),
        (2022, "DIABETES", "BB"): (1, 1, 20.0, 20.0),
    }
