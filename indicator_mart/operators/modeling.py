"""The intermediate and mart layers: area dimension, enriched facts, wide table.

* ``area_dimension``: one row per (id, name, state code, state name) with the
  largest populations over all years and value types.
* ``build_intermediate``: age-adjusted facts joined to that dimension on id.
  An id spelled two ways has two dimension rows, so its facts appear twice;
  this is the layer's definition and ``dimension_name_conflicts`` reports it.
* ``build_area_mart``: facts pivoted to one row per area and year with one
  column per catalog measure.

The join is left unhinted: Spark broadcasts the dimension when its measured
size is under the broadcast threshold and falls back to a sort-merge join
(with skew splitting under adaptive execution) when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.config import (
    AGE_ADJUSTED,
    AREA_KEYS,
    INTERMEDIATE_COLUMNS,
    MART_KEYS,
    MEASURE_COLUMNS,
    POPULATION_FIELDS,
)

_FROM_DIMENSION = ("locationid", "locationname", "stateabbr", "statedesc", "totalpopulation", "totalpop18plus")


def area_dimension(staging: DataFrame, keys: Sequence[str] = AREA_KEYS, populations: Sequence[str] = POPULATION_FIELDS) -> DataFrame:
    """Distinct areas with their largest populations (NULL keys group together)."""
    return staging.groupBy(*keys).agg(*[F.max(p).alias(p) for p in populations])


def filter_value_type(staging: DataFrame, value_type: str = AGE_ADJUSTED) -> DataFrame:
    return staging.where(F.col("datavaluetypeid") == F.lit(value_type))


def build_intermediate(staging: DataFrame, value_type: str = AGE_ADJUSTED, within: Sequence[str] = ()) -> DataFrame:
    """Age-adjusted facts enriched with every matching dimension row (17 columns).

    ``within`` names further columns, such as a snapshot's, that facts and dimension must share.
    """
    dim = area_dimension(staging, keys=(*within, *AREA_KEYS))
    facts = filter_value_type(staging, value_type).drop(*[c for c in _FROM_DIMENSION if c != "locationid"])
    joined = facts.join(dim, [*within, "locationid"], "inner")
    return joined.select(*within, *INTERMEDIATE_COLUMNS)


def dimension_name_conflicts(staging: DataFrame, value_type: str = AGE_ADJUSTED) -> DataFrame:
    """Area ids with two or more dimension rows, and how many facts each multiplies."""
    dim = area_dimension(staging).where(F.col("locationid").isNotNull())
    variants = dim.groupBy("locationid").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_set("locationname")).alias("names"),
    ).where(F.col("variants") >= 2)
    facts = (
        filter_value_type(staging, value_type)
        .join(variants.select("locationid"), "locationid", "left_semi")
        .groupBy("locationid")
        .agg(F.count(F.lit(1)).alias("facts_multiplied"))
    )
    return variants.join(facts, "locationid", "left").select(
        "locationid", "variants", "names", F.coalesce("facts_multiplied", F.lit(0).cast("bigint")).alias("facts_multiplied")
    )


def build_area_mart(
    intermediate: DataFrame,
    catalog: DataFrame,
    measure_columns: Sequence[str] = MEASURE_COLUMNS,
    keys: Sequence[str] = MART_KEYS,
) -> DataFrame:
    """Long facts -> one wide row per area and year.

    Column k holds the largest value of the catalog measure with ordinal k
    (NaN counts as largest; NULL when absent).  The catalog is a fixed list of
    measures, so it is broadcast; facts with unknown measures still form a row.
    One hash aggregate with map-side combine: a single shuffle on the keys.
    """
    ordinals = F.broadcast(catalog.select("measureid", "ordinal"))
    tagged = intermediate.select(*keys, "measureid", "data_value").join(ordinals, "measureid", "left")
    aggs = [
        F.max(F.when(F.col("ordinal") == F.lit(k), F.col("data_value"))).alias(name)
        for k, name in enumerate(measure_columns)
    ]
    return tagged.groupBy(*keys).agg(*aggs)
