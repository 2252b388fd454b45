"""Where high or low values cluster on the map: the Getis-Ord Gi* score of every area.

An area's score compares the values of all areas near it, itself included,
with those of the whole slice.  Near means within a radius along the globe.

Places are filed under wide cubes of space, which know no date line and no
poles.  A cube gets the places in it and those within reach of it.  Which of them are near each
other is found once for all slices, whose sums then are one matrix product.  The
places of a crowded cube are dealt into parts, and each part meets each other in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.config import AGE_ADJUSTED, SLICE_KEYS, VALUE_RANGE
from indicator_mart.operators.ranking import bounded_broadcast
from indicator_mart.operators.slices import join_slices
from indicator_mart.session import ensure_importable, reliable_checkpoint

GLOBE_KM = 6371.0
RADII_PER_CUBE = 2
PLACES_PER_PART = 20_000
PAIRS_AT_ONCE = 4_000_000  # distances that a task holds, about 70 MB
CRITICAL_SCORE = 1.96  # two-sided, at 5%

POINT = ("longitude", "latitude")
AXES = ("x", "y", "z")
CUBE = ("cube_x", "cube_y", "cube_z")


def area_points(raw: DataFrame) -> DataFrame:
    """``locationid``, ``longitude``, ``latitude``: the greatest complete point among an area's records."""
    pair = F.struct(*(F.get("geolocation.coordinates", F.lit(i)).alias(c) for i, c in enumerate(POINT)))
    points = raw.where("locationid IS NOT NULL").select("locationid", pair.alias("point"))
    for c in POINT:
        points = points.where(F.col(f"point.{c}").isNotNull() & ~F.isnan(f"point.{c}"))
    return points.groupBy("locationid").agg(F.max("point").alias("point")).select("locationid", "point.*")


def in_cubes(places: DataFrame, radius_km: float) -> DataFrame:
    """Every place once for each cube within ``radius_km`` of it, with its place in space; ``inside`` marks its own cube."""
    width = RADII_PER_CUBE * radius_km
    lon, lat = F.radians("longitude"), F.radians("latitude")
    at = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)), strict=True))
    found = places.withColumns({axis: GLOBE_KM * value for axis, value in at.items()})
    for cube, axis in zip(CUBE, AXES, strict=True):
        first, last = (F.floor((F.col(axis) + side) / width) for side in (-radius_km, radius_km))
        found = found.withColumn(cube, F.explode(F.sequence(first, last)))
    return found.withColumn("inside", reduce(and_, (F.col(cube) == F.floor(F.col(axis) / width) for cube, axis in zip(CUBE, AXES, strict=True))))


def _sums_near(radius_km: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Sums for the places marked ``asks``, in each slice they have, over the places marked ``counts`` within the radius."""
    straight = GLOBE_KM**2 * math.cos(min(math.pi, radius_km / GLOBE_KM))

    def sums(group: pd.DataFrame) -> pd.DataFrame:
        at, points = group[list(AXES)].to_numpy(), group[list(POINT)].to_numpy()
        row = np.repeat(np.arange(len(group)), group["slices"].map(len))
        slices, column = np.unique(np.concatenate(group["slices"].to_numpy()), return_inverse=True)
        held = np.zeros((2, len(group), len(slices)))
        for sheet, name in zip(held, ("areas", "totals"), strict=True):
            sheet[row, column] = np.concatenate(group[name].to_numpy())
        asking, counted = np.flatnonzero(group["asks"]), np.flatnonzero(group["counts"])
        values, found = np.hstack(held[:, counted]), []
        for some in np.array_split(asking, 1 + len(asking) * len(counted) // PAIRS_AT_ONCE):
            near = (at[some] @ at[counted].T >= straight) | (some[:, None] == counted)
            k, total = np.hsplit(near.astype(float) @ values, 2)
            place, of = np.nonzero(held[0, some])
            where = points[some[place]]
            found.append(pd.DataFrame({"slice_no": slices[of], "longitude": where[:, 0], "latitude": where[:, 1], "k": k[place, of].round().astype(int), "total": total[place, of]}))
        return pd.concat(found)

    return sums


def surroundings(facts: DataFrame, radius_km: float) -> DataFrame:
    """Per ``slice_no`` and point of ``facts``: the number ``k`` and ``total`` of the slice's values within ``radius_km``."""
    ensure_importable(facts.sparkSession)
    crowds = in_cubes(facts.select(*POINT).distinct(), radius_km).groupBy(*CUBE).agg(F.count(F.lit(1)).alias("n"), F.max("inside").alias("asked"))
    crowds = crowds.where("asked").select(*CUBE, F.ceil(F.col("n") / PLACES_PER_PART).alias("parts"))

    sums = facts.groupBy(*POINT, "slice_no").agg(F.count(F.lit(1)).alias("n"), F.sum("data_value").alias("total"))
    lists = {"slices": "slice_no", "areas": "n", "totals": "total"}  # an entry for each slice
    places = sums.groupBy(*POINT).agg(*(F.collect_list(c).alias(name) for name, c in lists.items()))
    met = in_cubes(places, radius_km).join(bounded_broadcast(crowds), list(CUBE)).withColumn("part", F.pmod(F.xxhash64(*POINT), "parts"))
    met = met.withColumn("pair", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") * F.col("parts") - 1)))
    met = met.withColumns({"asks": F.col("inside") & (F.floor(F.col("pair") / F.col("parts")) == F.col("part")), "counts": F.col("pair") % F.col("parts") == F.col("part")})
    met = met.where("asks OR counts").select(*CUBE, "pair", *POINT, *AXES, *lists, "asks", "counts")
    found = met.groupBy(*CUBE, "pair").applyInPandas(_sums_near(radius_km), "slice_no int, longitude double, latitude double, k bigint, total double")
    return found.groupBy("slice_no", *POINT).agg(F.sum("k").alias("k"), F.sum("total").alias("total"))


def area_hotspots(staging: DataFrame, points: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """The score of every area with a point in every (year, measure), and whether it is part of a cluster.

    An area counts once per slice, with its greatest age-adjusted value from 0 to 100.  The score is
    NULL where all areas of the slice are near or have the same value.
    """
    keys = list(SLICE_KEYS)
    usable = (F.col("datavaluetypeid") == AGE_ADJUSTED) & F.col("data_value").between(*VALUE_RANGE)
    values = staging.where(usable).dropna(subset=[*keys, "locationid"]).groupBy(*keys, "locationid").agg(F.max("data_value").alias("data_value"))
    facts = reliable_checkpoint(values.join(points, "locationid"))

    slices = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("data_value").alias("mean"),
        F.stddev_pop("data_value").alias("spread"),
        (F.min("data_value") < F.max("data_value")).alias("varies"),
    )
    slices = slices.withColumn("slice_no", F.row_number().over(Window.orderBy(*keys)))  # one row per slice
    facts = join_slices(facts, slices, keys)
    scored = facts.join(surroundings(facts, radius_km), ["slice_no", *POINT])
    n, k = F.col("n"), F.col("k")
    score = (F.col("total") - k * F.col("mean")) / (F.col("spread") * F.sqrt((n * k - k * k) / (n - 1)))
    scored = scored.withColumn("z_score", F.when(F.col("varies") & (k < n), score))
    cluster = F.when(F.col("z_score") >= CRITICAL_SCORE, "hot").when(F.col("z_score") <= -CRITICAL_SCORE, "cold").otherwise("none")
    return scored.select(*keys, "locationid", "data_value", k.alias("neighbours"), "z_score", cluster.alias("cluster"))
