"""Estimates for values that were withheld or are missing, from the area's other measures.

Measures go together: an area with much obesity tends to have much diabetes.
Each missing value is what the area's known values, scaled to mean 0 and
deviation 1, lead to expect by the correlations of the measures.  A tenth of the known values
is hidden from all learning, so that the estimates can be judged by them.

Correlations from few areas are mostly chance.  They are therefore drawn towards
their common mean, by as much as does best on another tenth of the values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from indicator_mart.config import VALUE_RANGE
from indicator_mart.operators.slices import area_values, correlations
from indicator_mart.session import ensure_importable, reliable_checkpoint

HELD_OUT, TRIAL = 0, 1  # folds of ten: hidden from all learning, and from the choice among drafts
EVEN_SHARES = (0.05, 0.2, 0.5, 1.0)  # how far correlations may be drawn towards their mean


def expected_scores(scores: np.ndarray, related: np.ndarray | None) -> np.ndarray:
    """For rows of scaled values with NaN for unknown ones, the expected value at every place.

    ``related`` holds the measures' correlations; without it, the mean of a row's known values is expected everywhere.
    """
    known = ~np.isnan(scores)
    filled = np.where(known, scores, 0.0)
    if related is None:
        return np.repeat(filled.sum(1, keepdims=True) / np.maximum(known.sum(1, keepdims=True), 1), scores.shape[1], axis=1)
    found = np.empty_like(filled)
    for start in range(0, len(filled), 500):  # one small system of equations for each row
        part, mask = filled[start : start + 500], known[start : start + 500]
        system = np.where(mask[:, :, None] & mask[:, None, :], related, np.eye(len(related)))
        found[start : start + 500] = np.linalg.solve(system, part[:, :, None])[:, :, 0] @ related
    return found


def drawn_to_mean(related: np.ndarray, share: float) -> np.ndarray:
    """Correlations moved by ``share`` towards their mean, and made fit to be solved."""
    apart = ~np.eye(len(related), dtype=bool)
    even = np.where(apart, related[apart].mean() if apart.any() else 0.0, 1.0)
    sizes, axes = np.linalg.eigh((1 - share) * related + share * even)
    return (axes * np.maximum(sizes, 0.05)) @ axes.T


class Scales:
    """Mean, deviation and correlations of the catalog measures over some known values."""

    def __init__(self, values: DataFrame, catalog: DataFrame, measures: Sequence[str]):
        # The catalog is a fixed list of measures, so these are a few hundred figures.
        figures = values.groupBy("measureid").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"), (F.min("value") < F.max("value")).alias("varies"))
        by_measure = {r.measureid: r for r in figures.collect()}
        found = [by_measure.get(m) for m in measures]
        self.means = [r and r.mean for r in found]
        self.spreads = [r.spread if r and r.varies else 0.0 for r in found]
        place = {m: i for i, m in enumerate(measures)}
        self.related = np.eye(len(measures))
        for r in correlations(values, catalog).where("correlation IS NOT NULL").collect():
            a, b = place[r.measure_a], place[r.measure_b]
            self.related[a, b] = self.related[b, a] = r.correlation

    def estimates(self, hidden: Iterable[int], share: float | None) -> Column:
        """An array with an estimate for each measure, from an area's ``cells`` outside the ``hidden`` folds."""
        related = None if share is None else drawn_to_mean(self.related, share)

        @pandas_udf("array<double>")
        def expected(scores):
            import pandas as pd

            return pd.Series(list(expected_scores(np.array(scores.tolist(), dtype=float).reshape(len(scores), -1), related)))

        def score(i: int) -> Column:
            cell = F.col("cells")[i]
            scaled = (cell["value"] - self.means[i]) / self.spreads[i] if self.spreads[i] else F.lit(0.0)
            return F.when(cell["value"].isNotNull() & ~cell["fold"].isin(list(hidden)), scaled)

        places = range(len(self.means))
        scores = F.array(*(score(i) if self.means[i] is not None else F.lit(None).cast("double") for i in places))
        low, high = map(F.lit, VALUE_RANGE)
        means, spreads = (F.array(*(F.lit(x).cast("double") for x in figures)) for figures in (self.means, self.spreads))
        raw = F.zip_with(F.zip_with(expected(scores), spreads, lambda e, s: e * s), means, lambda x, m: x + m)
        return F.transform(raw, lambda x: F.when(x.isNotNull(), F.greatest(low, F.least(high, x))))


def fill_withheld(intermediate: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per area and catalog measure: its value, 'known', 'held_out' or 'missing', and an estimate for the last two.

    A measure that no area has gets no estimates.  An area without any known value gets the means.
    """
    ensure_importable(intermediate.sparkSession)
    fold = F.pmod(F.xxhash64("locationid", "measureid"), F.lit(10)).cast("int")
    values = reliable_checkpoint(area_values(intermediate, catalog).withColumn("fold", fold))
    measures = [r.measureid for r in catalog.select("measureid", "ordinal").orderBy("ordinal").collect()]  # a fixed list
    cells = values.groupBy("locationid").agg(F.map_from_entries(F.collect_list(F.struct("measureid", F.struct("value", "fold")))).alias("known"))
    areas = intermediate.select("locationid").where("locationid IS NOT NULL").distinct().join(cells, "locationid", "left")
    areas = reliable_checkpoint(areas.select("locationid", F.array(*(F.try_element_at("known", F.lit(m)) for m in measures)).alias("cells")))

    draft = Scales(values.where(~F.col("fold").isin(HELD_OUT, TRIAL)), catalog, measures)
    shares = (None, *EVEN_SHARES)
    drafts = areas.select("cells", *(draft.estimates((HELD_OUT, TRIAL), share).alias(f"draft_{i}") for i, share in enumerate(shares)))
    tried = drafts.select(F.inline(F.arrays_zip("cells", *(f"draft_{i}" for i in range(len(shares)))))).where(F.col("cells.fold") == TRIAL)
    errors = tried.agg(*(F.avg(F.abs(F.col(f"draft_{i}") - F.col("cells.value"))) for i in range(len(shares)))).first()
    best = min(range(len(shares)), key=lambda i: (errors[i] is None, errors[i]))

    scales = Scales(values.where(F.col("fold") != HELD_OUT), catalog, measures)
    filled = areas.withColumn("estimates", scales.estimates((HELD_OUT,), shares[best])).withColumn("measures", F.array(*map(F.lit, measures)))
    rows = filled.select("locationid", F.inline(F.arrays_zip("measures", "cells", "estimates")))
    status = F.when(F.col("cells.value").isNull(), "missing").when(F.col("cells.fold") == HELD_OUT, "held_out").otherwise("known")
    rows = rows.select("locationid", F.col("measures").alias("measureid"), F.col("cells.value").alias("data_value"), status.alias("status"), "estimates")
    return rows.select("locationid", "measureid", "data_value", "status", F.when(F.col("status") != "known", F.col("estimates")).alias("estimate"))
