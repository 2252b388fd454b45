"""Freshness thresholds, range bounds, percentiles against brute force, approximate rank error."""

import math
import random
from datetime import datetime, timezone

import numpy as np

from indicator_mart.operators import slices

AS_OF = datetime(2026, 12, 20, tzinfo=timezone.utc)


def _slice_frame(spark, groups):
    rows = []
    for (year, measure), values in groups.items():
        for i, v in enumerate(values):
            rows.append((year, measure, f"{i:05d}", "N", "S", 1, v))
    return spark.createDataFrame(rows, "year int, measureid string, locationid string, locationname string, "
                                       "stateabbr string, totalpopulation int, data_value double")


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    groups = {
        (2023, "A"): [round(rng.uniform(0, 100), 1) for _ in range(997)],
        (2023, "B"): [42.0],
        (2022, "C"): [None, float("nan")],
        (None, "D"): [1.0, 2.0, 2.0, 10.0, float("nan"), None],
    }
    got = {(r.year, r.measureid): r for r in slices.exact_percentiles(_slice_frame(spark, groups)).collect()}
    for key, values in groups.items():
        valid = [v for v in values if v is not None and not math.isnan(v)]
        r = got[key]
        assert r.valid_rows == len(valid)
        if not valid:
            assert r.p05 is None and r.p95 is None
            continue
        assert math.isclose(r.p05, float(np.percentile(valid, 5)), abs_tol=1e-9)
        assert math.isclose(r.p95, float(np.percentile(valid, 95)), abs_tol=1e-9)


def test_approximate_percentiles_stay_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.uniform(0, 100) for _ in range(5000)]
    got = slices.approx_percentiles(_slice_frame(spark, {(2023, "A"): values})).first()
    ordered = sorted(values)
    n = len(values)
    for q, v in ((0.05, got.p05), (0.95, got.p95)):
        rank = ordered.index(v)
        assert abs(rank - q * (n - 1)) <= 0.01 * n + 1


def test_top_per_slice_cuts_ties_and_labels(spark):
    vals = [50.0] * 25 + [float("nan"), None]
    top = slices.top_per_slice(_slice_frame(spark, {(2023, "A"): vals}), 20).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert [r.locationid for r in top] == [f"{i:05d}" for i in range(20)]
    assert top[0].area_label == "N, S"


def test_slice_mean_is_exact_at_a_tie(spark):
    values = [22.9, 22.7, 20.0, 30.8, 29.8, 33.5, 19.0, 28.1, 33.3, 20.9, 29.0, 21.8, 19.3, 18.3, 30.8, 28.1, 23.6, 19.0]
    k = slices.slice_kpis(_slice_frame(spark, {(2023, "A"): values})).first()
    assert k.mean_value == 25.05
    assert slices.slice_kpi_text(slices.slice_kpis(_slice_frame(spark, {(2023, "A"): values}))).first().mean_text == "25.1%"
