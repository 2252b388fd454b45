"""Comparison with the nation, clusters on the map, withheld values, field profiles and mart history, on made-up rows."""

import math

import numpy as np

from indicator_mart.operators import field_profile, hotspots, mart_history, national_comparison, staging, withheld
from indicator_mart.plans import queries
from indicator_mart.session import shared_work_dir
from tests.helpers import data_dir


def test_verdict_needs_intervals_that_are_apart(spark):
    # state, area, year, value, low, high
    rows = [
        ("US", "59", "2023", "10", "9", "11"), ("US", None, "2023", "10", "9", "10.5"), ("US", "59", "2023", "n/a", "0", "1"),
        ("AA", "1", "2023", "12", "11", "13"), ("AA", "2", "2023", " 12 ", "11.1", "13"), ("AA", "3", "2023.0", "8", "7", "8.9"),
        ("AA", "4", "2023", "101", "1", "2"), ("AA", "4", "2023", "5", None, "6"), (None, "5", "2023", "99", "98", "100"),
        ("AA", None, "2023", "99", "98", "100"), ("AA", "6", "2022", "5", "4", "6"), ("AA", "7", None, "5", "4", "6"),
    ]
    raw = spark.createDataFrame(rows, "stateabbr string, locationid string, year string, data_value string, low_confidence_limit string, high_confidence_limit string")
    got = national_comparison.against_nation(raw.selectExpr("*", "'M' AS measureid", "'AgeAdjPrv' AS datavaluetypeid")).collect()
    assert {r.locationid: (r.year, r.national_value, r.difference, r.verdict) for r in got} == {
        "1": (2023, 10.0, 2.0, "similar"), "2": (2023, 10.0, 2.0, "above"), "3": (2023, 10.0, -2.0, "below"), "6": (2022, None, None, None),
    }
    assert len(got) == 4


def test_profile_counts_what_staging_would_lose(spark):
    rows = [("p", 0, "2023", "", "1,2", "a"), ("p", 0, "2023", "", "1,2", "a"), ("p", 1, "x", "NaN", "9999999999", "A"), ("p", 2, None, " 1 ", "NaN", None)]
    landed = spark.createDataFrame(rows, "page_name string, record_no int, year string, data_value string, totalpopulation string, category string")
    landed = staging.ensure_columns(landed.selectExpr("*", "'d' AS dataset_id", "'s' AS snapshot_id"), queries.RECORD_FIELDS)
    got = {r.field_name: (r.records, r.filled, r.distinct_values, r.unreadable) for r in field_profile.profile_fields(landed).collect()}
    assert len(got) == 21 and got.pop("year") == (3, 2, 2, 1) and got.pop("data_value") == (3, 3, 3, 1)
    assert got.pop("totalpopulation") == (3, 3, 3, 3) and got.pop("category") == (3, 2, 2, 0) and set(got.values()) == {(3, 0, 0, 0)}


def test_reach_equals_all_distances(spark):
    pick = np.random.default_rng(3)
    # a dense city, a wide region, both sides of the date line and a pole
    spots = [pick.normal((10, 50), 0.3, (60, 2)), pick.normal((10, 50), 2, (60, 2)), [[179.9, 0.1], [-179.9, 0], [0, 89.9], [180, 89.8]]]
    points = [tuple(map(float, p)) for p in np.vstack(spots)]
    areas = spark.createDataFrame([(str(i), *p) for i, p in enumerate([*points, points[0]])], "locationid string, longitude double, latitude double")
    facts = spark.createDataFrame([(str(i), float(i % 17)) for i in range(len(points) + 1)], "locationid string, data_value double")
    got = hotspots.area_hotspots(facts.selectExpr("*", "2023 AS year", "'M' AS measureid", "'AgeAdjPrv' AS datavaluetypeid"), areas).collect()

    def apart(a, b):
        (x, y), (v, w) = np.radians(a), np.radians(b)
        return 6371 * math.acos(min(1, math.sin(y) * math.sin(w) + math.cos(y) * math.cos(w) * math.cos(x - v)))

    points.append(points[0])
    x = np.array([i % 17 for i in range(len(points))], float)
    assert len(got) == len(points)
    for r in got:
        near = np.array([apart(points[int(r.locationid)], p) <= 100 for p in points])
        n, k = len(points), near.sum()
        want = (x[near].sum() - k * x.mean()) / (x.std() * math.sqrt((n * k - k * k) / (n - 1)))
        assert r.neighbours == k and math.isclose(r.z_score, want, abs_tol=1e-9)
        assert r.cluster == ("hot" if want >= 1.96 else "cold" if want <= -1.96 else "none")


def test_near_areas_do_not_multiply_rows(spark, monkeypatch):
    pick = np.random.default_rng(5)
    points = [tuple(map(float, p)) for p in pick.normal((10, 50), 0.4, (150, 2))]
    rows = [(s, *p, float(i % 7)) for i, p in enumerate(points) for s in (1, 2) if s == 1 or i % 3]
    facts = spark.createDataFrame(rows, "slice_no int, longitude double, latitude double, data_value double")
    assert hotspots.in_cubes(facts.select("longitude", "latitude").distinct(), 100.0).count() <= 8 * len(points)

    def found():
        return {r[:3]: r[3:] for r in hotspots.surroundings(facts, 100.0).collect()}

    at_once = found()
    assert len(at_once) == len(rows) and max(k for k, _ in at_once.values()) > 100
    monkeypatch.setattr(hotspots, "PLACES_PER_PART", 40)  # a crowded cube, dealt into parts
    monkeypatch.setattr(hotspots, "PAIRS_AT_ONCE", 300)
    assert found() == at_once


def test_areas_that_are_all_near_or_equal_have_no_score(spark):
    areas = spark.createDataFrame([("1", 0.0, 0.0), ("2", 0.1, 0.0), ("3", 50.0, 0.0)], "locationid string, longitude double, latitude double")
    rows = [("1", "A", 1.0), ("2", "A", 2.0), ("1", "B", 5.0), ("3", "B", 5.0), ("4", "B", 6.0), ("1", "B", float("nan"))]
    facts = spark.createDataFrame(rows, "locationid string, measureid string, data_value double").selectExpr("*", "2023 AS year", "'AgeAdjPrv' AS datavaluetypeid")
    got = hotspots.area_hotspots(facts, areas).collect()
    assert sorted((r.measureid, r.locationid, r.neighbours, r.z_score, r.cluster) for r in got) == [
        ("A", "1", 2, None, "none"), ("A", "2", 2, None, "none"), ("B", "1", 1, None, "none"), ("B", "3", 1, None, "none"),
    ]


def _against_plain(rows):
    """Mean errors over held-out values: of the estimates, and of the area's mean scaled value."""
    known = [r for r in rows if r.status == "known"]
    of = lambda key: {k: [r.data_value for r in known if r.measureid == k] for k in {r.measureid for r in known}} if key else None
    scale = {m: (np.mean(v), np.std(v)) for m, v in of(True).items()}
    scores = {}
    for r in known:
        mean, spread = scale[r.measureid]
        scores.setdefault(r.locationid, []).append((r.data_value - mean) / spread if spread else 0.0)
    held = [r for r in rows if r.status == "held_out" and r.estimate is not None]
    plain = [min(100, max(0, scale[r.measureid][0] + scale[r.measureid][1] * np.mean(scores.get(r.locationid, [0.0])))) for r in held]
    return np.mean([abs(r.estimate - r.data_value) for r in held]), np.mean([abs(p - r.data_value) for p, r in zip(plain, held)])


def test_estimates_use_what_measures_tell_of_each_other(spark):
    pick = np.random.default_rng(5)
    causes = pick.normal(size=(300, 2))
    values = 50 + 8 * np.stack([causes[:, m % 2] * (-1) ** (m // 2) for m in range(8)], 1) + pick.normal(size=(300, 8)) * 0.5
    rows = [(f"{a:03}", f"M{m}", float(v), 2023) for a, row in enumerate(values) for m, v in enumerate(row) if (a + m) % 9]
    facts = spark.createDataFrame(rows + [("none", "M0", None, 2023)], "locationid string, measureid string, data_value double, year int")
    catalog = spark.createDataFrame([(f"M{m}", m) for m in range(9)], "measureid string, ordinal int")  # no area has M8
    got = withheld.fill_withheld(facts, catalog).collect()
    error, plain = _against_plain(got)
    assert len(got) == 301 * 9 and error < 1 < plain
    assert all((r.estimate is None) == (r.status == "known" or r.measureid == "M8") for r in got)
    missing = [r for r in got if r.status == "missing" and r.measureid != "M8" and r.locationid != "none"]
    assert np.mean([abs(r.estimate - values[int(r.locationid), int(r.measureid[1])]) for r in missing]) < 1
    assert withheld.fill_withheld(facts.limit(0), catalog).count() == 0


def test_estimates_of_all_areas_are_no_worse_than_the_plain_ones(spark):
    got = queries.fill_withheld_estimates(spark, data_dir("sf0.01")).collect()
    error, plain = _against_plain(got)
    held = sum(r.status == "held_out" for r in got) / sum(r.status != "missing" for r in got)
    assert error <= 1.05 * plain and 0.05 < held < 0.15


def test_mart_history_grows_by_new_snapshots_only(spark):
    catalog = spark.createDataFrame([("M", 0), ("N", 1)], "measureid string, ordinal int")
    rows = [("s1", "1", "2023", "M", "5"), ("s1", "2", None, "N", "7"), ("s2", "1", "2023", "M", "6"), ("s3", "1", "2023", "X", "1")]
    landed = spark.createDataFrame(rows, "snapshot_id string, locationid string, year string, measureid string, data_value string")
    landed = landed.selectExpr("*", "'d' AS dataset_id", "'AgeAdjPrv' AS datavaluetypeid", "'AA' AS stateabbr")
    history = mart_history.MartHistory(spark, shared_work_dir(spark, "mart-history-test"))
    seen = lambda *ids: landed.select("dataset_id", "snapshot_id").distinct().where(landed.snapshot_id.isin(list(ids)))
    history.add(landed, seen("s1", "s2"), catalog)
    files = {f for f in history.read().inputFiles()}
    history.add(landed.withColumn("data_value", landed.year), seen("s1", "s2", "s3"), catalog)
    assert files < set(history.read().inputFiles())
    got = mart_history.mart_changes(history.read(), seen("s1", "s2", "s3"), catalog).collect()
    assert sorted(((r.snapshot_id, r.previous_snapshot_id, r.locationid, r.year, r.measureid, r.previous_value, r.value, r.change) for r in got), key=str) == [
        ("s2", "s1", "1", 2023, "M", 5.0, 6.0, 1.0), ("s2", "s1", "2", None, "N", 7.0, None, None), ("s3", "s2", "1", 2023, "M", 6.0, None, None),
    ]
