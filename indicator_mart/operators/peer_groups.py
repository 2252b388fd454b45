"""Areas with similar health profiles, by k-means over all measures.

Every measure weighs the same: values are scaled to mean 0 and deviation 1
over the areas that have them, and a missing value stands at the mean.  The
clustering is run from several starts, over all areas each time, and the
grouping with the least squared distances is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.operators.slices import area_values
from indicator_mart.session import reliable_checkpoint


def area_profiles(intermediate: DataFrame, catalog: DataFrame) -> DataFrame:
    """``locationid`` and ``profile``: one scaled value for each catalog measure, in its order."""
    values = reliable_checkpoint(area_values(intermediate, catalog))
    scales = values.groupBy("ordinal").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"), (F.min("value") < F.max("value")).alias("varies"))
    scaled = values.join(F.broadcast(scales), "ordinal").where("varies").select("locationid", "ordinal", ((F.col("value") - F.col("mean")) / F.col("spread")).alias("scaled"))
    known = scaled.groupBy("locationid").agg(F.map_from_entries(F.collect_list(F.struct("ordinal", "scaled"))).alias("known"))
    ordinals = [r.ordinal for r in catalog.select("ordinal").orderBy("ordinal").collect()]  # the catalog is a fixed list
    areas = intermediate.select("locationid").where("locationid IS NOT NULL").distinct().join(known, "locationid", "left")
    value = lambda ordinal: F.coalesce(F.try_element_at("known", F.lit(ordinal)), F.lit(0.0))
    return areas.select("locationid", F.array(*map(value, ordinals)).alias("profile"))


def _distances(grouped: DataFrame) -> DataFrame:
    """``grouped`` (locationid, profile, peer_group) with the distance of each area from the mean of its group."""
    means = grouped.select("peer_group", F.posexplode("profile").alias("i", "x")).groupBy("peer_group", "i").agg(F.avg("x").alias("mean"))
    centres = means.groupBy("peer_group").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "mean"))), lambda m: m["mean"]).alias("centre"))
    squares = F.zip_with("profile", "centre", lambda x, c: (x - c) * (x - c))
    with_centre = grouped.join(F.broadcast(centres), "peer_group")  # one row for each group
    return with_centre.select("locationid", "profile", "peer_group", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("centre_distance"))


def peer_groups(intermediate: DataFrame, catalog: DataFrame, groups: int = 8, starts: int = 6) -> DataFrame:
    """One row per area: locationid, peer_group (from 1) and centre_distance (from the mean of its group).

    Areas with equal profiles share a group.  With fewer different profiles than
    ``groups`` there are fewer groups; an empty table gives no rows.
    """
    profiles = reliable_checkpoint(area_profiles(intermediate, catalog))
    points = profiles.withColumn("features", array_to_vector("profile"))
    if points.isEmpty():
        return profiles.select("locationid", F.lit(0).alias("peer_group"), F.lit(0.0).alias("centre_distance"))
    models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    found = best.transform(points).select("locationid", "profile", (F.col("prediction") + 1).alias("peer_group"))
    found = reliable_checkpoint(_distances(found))
    free = sorted(set(range(1, groups + 1)) - {r.peer_group for r in found.select("peer_group").distinct().collect()})
    for number in free:  # no start filled this group: the area farthest from its like begins it
        farthest = found.orderBy(F.desc("centre_distance"), "locationid").first()
        if farthest.centre_distance < 1e-9:
            break
        moved = F.when(F.col("profile") == F.array(*map(F.lit, farthest.profile)), number).otherwise(F.col("peer_group"))
        found = reliable_checkpoint(_distances(found.select("locationid", "profile", moved.alias("peer_group"))))
    return found.select("locationid", "peer_group", "centre_distance")
