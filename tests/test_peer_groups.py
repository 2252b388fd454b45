"""Peer groups of areas: groups that are apart are found, and the limits of a good grouping hold."""

import numpy as np
import pytest

from indicator_mart.operators import peer_groups
from indicator_mart.plans import queries
from indicator_mart.plans.layers import Layers
from tests.helpers import data_dir


def _facts(spark, values):
    """Made-up facts from rows of values, one column a measure; NaN for none."""
    rows = [(2023, f"{a:03}", f"M{m}", float(v)) for a, row in enumerate(values) for m, v in enumerate(row)]
    catalog = spark.createDataFrame([(f"M{m}", m) for m in range(len(values[0]))], "measureid string, ordinal int")
    return spark.createDataFrame(rows, "year int, locationid string, measureid string, data_value double"), catalog


def test_groups_that_are_apart_are_found(spark):
    pick = np.random.default_rng(1)
    kinds = np.repeat(np.arange(8), 6)
    values = pick.normal(size=(8, 5))[kinds] * 50 + pick.normal(size=(48, 5)) * 0.01
    rows = peer_groups.peer_groups(*_facts(spark, values)).collect()
    pairs = {(kinds[int(r.locationid)], r.peer_group) for r in rows}
    assert len(rows) == 48 and len(pairs) == 8 and {g for _, g in pairs} == set(range(1, 9))


def test_profiles_are_scaled_and_missing_values_stand_at_the_mean(spark):
    values = np.array([[1.0, 5, 7], [3, 5, np.nan], [np.nan, np.nan, np.nan], [5, 5, 9]])
    got = {r.locationid: r.profile for r in peer_groups.area_profiles(*_facts(spark, values)).collect()}
    step = 2 / np.std([1, 3, 5])
    assert np.allclose([got[f"{a:03}"] for a in range(4)], [[-step, 0, -1], [0, 0, 0], [0, 0, 0], [step, 0, 1]])


def test_equal_profiles_share_a_group_and_none_is_empty(spark):
    values = [[float(min(a, 7)), float(min(a, 7) ** 2)] for a in range(60)]  # eight different profiles, one held by most areas
    rows = {r.locationid: r for r in peer_groups.peer_groups(*_facts(spark, values), starts=1).collect()}
    assert len({r.peer_group for r in rows.values()}) == 8 and len({rows[f"{a:03}"].peer_group for a in range(7, 60)}) == 1
    assert all(r.centre_distance == pytest.approx(0, abs=1e-9) for r in rows.values())
    facts, catalog = _facts(spark, values)
    assert peer_groups.peer_groups(facts.limit(0), catalog).count() == 0


def test_grouping_of_all_areas_is_near_the_best(spark):
    root = data_dir("sf0.01")
    layers = Layers(spark, root, fields=queries.VALUE_FIELDS)
    profiles = {r.locationid: r.profile for r in peer_groups.area_profiles(layers.intermediate, layers.landed.catalog).collect()}
    rows = queries.area_peer_groups(spark, root).collect()
    assert sorted(r.locationid for r in rows) == sorted(profiles)
    points, group = np.array([profiles[r.locationid] for r in rows]), np.array([r.peer_group for r in rows])
    centres = np.array([points[group == g].mean(0) for g in range(1, 9)])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    own = away[np.arange(len(points)), group - 1]
    assert np.allclose(own, [r.centre_distance for r in rows]) and (away.min(1) < own - 1e-9).mean() <= 0.01

    best, pick = np.inf, np.random.default_rng(0)
    for _ in range(40):  # the best of many plain runs
        trial = points[pick.choice(len(points), 8, replace=False)]
        for _ in range(50):
            nearest = np.linalg.norm(points[:, None] - trial, axis=2).argmin(1)
            trial = np.array([points[nearest == g].mean(0) if (nearest == g).any() else trial[g] for g in range(8)])
        best = min(best, (np.linalg.norm(points[:, None] - trial, axis=2).min(1) ** 2).sum())
    assert (own**2).sum() <= 1.05 * best
