"""The reporting layer: every question the dashboard asks, for all slices at once.

A slice is one (year, measure) of the intermediate layer.  A page view asks
about one slice; these operators answer every slice in one distributed job
(grouping keys instead of a loop), so a refresh can precompute them all.
NULL years or measures form their own slice, and joins between per-slice
tables are NULL-safe for that reason.

A valid value is one that is neither NULL nor NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.config import SLICE_KEYS
from indicator_mart.functions.text import area_label, format_count, format_percent
from indicator_mart.operators.ranking import BROADCAST_ROW_LIMIT, bounded_broadcast, cumulative_weights, global_positions

SLICE_COLUMNS = ("locationid", "locationname", "stateabbr", "statedesc", "totalpopulation", "data_value")
SALTS = 64  # tasks over which a slice is spread where slices are too many to broadcast


def is_valid(value: str = "data_value") -> Column:
    c = F.col(value)
    return c.isNotNull() & ~F.isnan(c)


def drop_missing_values(df: DataFrame, value: str = "data_value") -> DataFrame:
    """Rows whose value is usable: not NULL, not NaN."""
    return df.where(is_valid(value))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value; the result keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_slices(rows: DataFrame, per_slice: DataFrame, keys: Sequence[str], how: str = "inner", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join one row per slice to the rows of each slice, never gathering a slice in one task.

    Up to ``limit`` slices are broadcast.  Beyond, each slice's row is
    repeated under ``SALTS`` numbers and its rows are spread over them.
    """
    small = bounded_broadcast(per_slice, limit)
    if small is not per_slice:
        return null_safe_join(rows, small, keys, how)
    salted = per_slice.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(*(c for c in rows.columns if c not in keys)), F.lit(SALTS)))
    return null_safe_join(spread, salted, [*keys, "_salt"], how).drop("_salt")


def measure_slice(intermediate: DataFrame, year: int, measureid: str) -> DataFrame:
    """One year and one measure: the table behind a dashboard page."""
    return intermediate.where((F.col("year") == F.lit(year)) & (F.col("measureid") == F.lit(measureid))).select(
        *SLICE_COLUMNS
    )


def resolve_measure(catalog: DataFrame, category: str, label: str) -> DataFrame:
    """The catalog rows with exactly this category and display label."""
    return catalog.where((F.col("category") == F.lit(category)) & (F.col("label") == F.lit(label))).select(
        "measureid", "label"
    )


def label_slice(intermediate: DataFrame, catalog: DataFrame, category: str, label: str, year: int) -> DataFrame:
    """A slice chosen by category and label; the catalog is a fixed list, so it is broadcast."""
    chosen = F.broadcast(resolve_measure(catalog, category, label))
    facts = intermediate.where(F.col("year") == F.lit(year))
    return facts.join(chosen, "measureid", "inner").select(*SLICE_COLUMNS, "measureid", "label")


def distinct_years(intermediate: DataFrame) -> DataFrame:
    """Years present, newest first with NULL last, and their position.

    The distinct years are a handful of rows, so one ordered window over them
    is cheap; the distinct itself is a partial aggregation.
    """
    years = intermediate.select("year").distinct()
    w = Window.orderBy(F.col("year").desc_nulls_last())
    return years.select("year", F.row_number().over(w).cast("int").alias("position"))


def slice_kpis(intermediate: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Rows, rows with a value, unweighted mean and maximum of valid values, per slice.

    The mean is summed exactly in decimal and rounded to a double once, so it
    does not depend on how partial sums were grouped across tasks (a mean
    that falls on 12.25 must not come out as 12.250000000000002 on one run
    and 12.249999999999998 on another).  Values too large for the decimal
    fall back to the plain double average for their slice.
    """
    v = F.when(is_valid(), F.col("data_value"))
    exact = v.try_cast("decimal(38,18)")
    agg = intermediate.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("areas"),
        F.count(v).alias("with_data"),
        F.count(exact).alias("_exact_n"),
        F.try_sum(exact).alias("_exact_sum"),
        F.avg(v).alias("_float_mean"),
        F.max(v).alias("max_value"),
    )
    exact_mean = F.try_divide(F.col("_exact_sum"), F.col("_exact_n")).cast("double")
    use_exact = (F.col("_exact_n") == F.col("with_data")) & F.col("_exact_sum").isNotNull()
    mean = F.when(use_exact, exact_mean).otherwise(F.col("_float_mean"))
    return agg.select(*keys, "areas", "with_data", mean.alias("mean_value"), "max_value")


def slice_kpi_text(kpis: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Summary figures as display text: '1,234', '12.3%', 'N/A'."""
    return kpis.select(
        *keys,
        format_count(F.col("areas")).alias("areas_text"),
        format_count(F.col("with_data")).alias("with_data_text"),
        format_percent(F.col("mean_value")).alias("mean_text"),
        format_percent(F.col("max_value")).alias("max_text"),
    )


def exact_percentiles(
    intermediate: DataFrame,
    quantiles: Sequence[float] = (0.05, 0.95),
    names: Sequence[str] = ("p05", "p95"),
    keys: Sequence[str] = SLICE_KEYS,
) -> DataFrame:
    """Exact, linearly interpolated percentiles of valid values per slice.

    For sorted values x_0..x_(n-1), percentile q is x_i + (h - i)(x_(i+1) - x_i)
    with h = q(n - 1), i = floor(h).  Valid values are first reduced to a
    histogram (slice, value, count) with map-side combine, which also
    collapses a value held by a large share of a slice; cumulative counts
    over the histogram then come from ``cumulative_weights`` (range
    partitions), so no slice is gathered into one task.  The value at rank r
    is the histogram row whose count covers r.
    """
    keys = list(keys)
    hist = (
        drop_missing_values(intermediate)
        .groupBy(*keys, "data_value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    covered = cumulative_weights(hist, [F.col("data_value").asc()], "_n", groups=keys, before_col="_before")
    counts = intermediate.groupBy(*keys).agg(F.count(F.when(is_valid(), F.lit(1))).alias("valid_rows"))
    targets = counts.where(F.col("valid_rows") > 0)
    for q, name in zip(quantiles, names):
        h = F.lit(q) * (F.col("valid_rows") - F.lit(1))
        targets = targets.withColumn(f"_h_{name}", h).withColumn(f"_i_{name}", F.floor(h).cast("bigint"))

    def covers(rank):
        return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n"))

    wanted = F.lit(False)
    for name in names:
        i = F.col(f"_i_{name}")
        wanted = wanted | covers(i) | covers(i + 1)
    near = join_slices(covered, targets, keys).where(wanted)
    picks = []
    for name in names:
        i = F.col(f"_i_{name}")
        picks.append(F.max(F.when(covers(i), F.col("data_value"))).alias(f"_lo_{name}"))
        picks.append(F.max(F.when(covers(i + 1), F.col("data_value"))).alias(f"_hi_{name}"))
        picks.append(F.first(F.col(f"_h_{name}") - i).alias(f"_f_{name}"))
    picked = near.groupBy(*keys).agg(*picks)
    values = []
    for name in names:
        lo, hi, frac = F.col(f"_lo_{name}"), F.coalesce(F.col(f"_hi_{name}"), F.col(f"_lo_{name}")), F.col(f"_f_{name}")
        values.append((lo + frac * (hi - lo)).alias(name))
    result = null_safe_join(counts, picked.select(*keys, *values), keys, "left")
    return result.select(*keys, "valid_rows", *names)


def approx_percentiles(
    intermediate: DataFrame,
    quantiles: Sequence[float] = (0.05, 0.95),
    names: Sequence[str] = ("p05", "p95"),
    accuracy: int = 10000,
    keys: Sequence[str] = SLICE_KEYS,
) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: one partial aggregation.

    Each result is one of the slice's values, with rank error at most
    ``n / accuracy``; memory per slice is bounded by ``accuracy``.
    """
    v = F.when(is_valid(), F.col("data_value"))
    agg = intermediate.groupBy(*keys).agg(
        F.count(v).alias("valid_rows"),
        F.percentile_approx(v, list(quantiles), accuracy).alias("_p"),
    )
    return agg.select(*keys, "valid_rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def rank_order() -> list[Column]:
    """Highest value first (NaN above all numbers, NULL last), then id and name ascending, NULLs last."""
    return [
        F.col("data_value").desc_nulls_last(),
        F.col("locationid").asc_nulls_last(),
        F.col("locationname").asc_nulls_last(),
    ]


def ranked_slice(intermediate: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Every row of every slice with its position: highest value first, NaN above all, NULL last."""
    rows = intermediate.select(*keys, "locationid", "locationname", "stateabbr", "data_value")
    ranked = global_positions(rows, rank_order(), groups=list(keys))
    return ranked.select(*keys, "position", "locationid", "locationname", "stateabbr", "data_value")


def top_per_slice(intermediate: DataFrame, n: int = 20, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """The ``n`` highest valid values of each slice, ties cut at the n-th place.

    ``row_number() <= n`` lets Spark insert a per-partition group limit before
    the shuffle, so each map task sends at most ``n`` rows per slice.
    """
    valid = drop_missing_values(intermediate).select(*keys, "locationid", "locationname", "stateabbr", "data_value")
    w = Window.partitionBy(*keys).orderBy(*rank_order())
    top = valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select(
        *keys,
        F.col("rank").cast("int").alias("rank"),
        "locationid",
        "locationname",
        "stateabbr",
        "data_value",
        area_label(F.col("locationname"), F.col("stateabbr")).alias("area_label"),
    )


def map_layer(intermediate: DataFrame, boundaries: DataFrame, ranges: DataFrame | None = None, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Valid rows matched to area boundaries, with the colour value clamped to the slice's p05..p95."""
    if ranges is None:
        ranges = exact_percentiles(intermediate, keys=keys)
    valid = drop_missing_values(intermediate).select(
        *keys, "locationid", "locationname", "stateabbr", "totalpopulation", "data_value"
    )
    shapes = boundaries.select("locationid", "geometry")
    drawn = valid.join(shapes, "locationid", "inner")
    with_range = join_slices(drawn, ranges.select(*keys, "p05", "p95"), keys, "left")
    color = F.least(F.greatest(F.col("data_value"), F.col("p05")), F.col("p95"))
    return with_range.select(
        *keys, "locationid", "locationname", "stateabbr", "totalpopulation", "data_value",
        color.alias("color_value"), "geometry",
    )


def map_coverage_gaps(intermediate: DataFrame, boundaries: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Areas with valid values that have no boundary, per slice."""
    valid = drop_missing_values(intermediate).select(*keys, "locationid")
    missing = valid.join(boundaries.select("locationid"), "locationid", "left_anti")
    return missing.groupBy(*keys, "locationid").agg(F.count(F.lit(1)).alias("valid_rows"))


def dashboard_all_slices(intermediate: DataFrame, keys: Sequence[str] = SLICE_KEYS) -> DataFrame:
    """Per slice: summary figures, colour range and the leading area."""
    kpis = slice_kpis(intermediate, keys)
    ranges = exact_percentiles(intermediate, keys=keys).select(*keys, "p05", "p95")
    leaders = top_per_slice(intermediate, 1, keys).select(
        *keys, F.col("locationid").alias("top_locationid"), F.col("area_label").alias("top_label")
    )
    out = null_safe_join(null_safe_join(kpis, ranges, keys, "left"), leaders, keys, "left")
    return out.select(
        *keys, "areas", "with_data", "mean_value", "max_value", "p05", "p95", "top_locationid", "top_label"
    )


def category_measures(intermediate: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each catalog measure for each year present, with its count of valid rows (0 when none).

    The years present are a handful of values gathered in one small
    aggregate; pairing them with the fixed 40-row catalog is a broadcast.
    """
    years = intermediate.where(F.col("year").isNotNull()).agg(F.array_sort(F.collect_set("year")).alias("_years"))
    counts = (
        drop_missing_values(intermediate)
        .where(F.col("year").isNotNull())
        .groupBy("measureid", "year")
        .agg(F.count(F.lit(1)).alias("valid_rows"))
    )
    grid = catalog.select("category", "label", "measureid", "ordinal").crossJoin(F.broadcast(years)).select(
        "category", "label", "measureid", "ordinal", F.explode("_years").alias("year")
    )
    return grid.join(counts, ["measureid", "year"], "left").select(
        "category", "label", "measureid", "ordinal", "year",
        F.coalesce("valid_rows", F.lit(0).cast("bigint")).alias("valid_rows"),
    )


def state_summary(intermediate: DataFrame, keys: Sequence[str] = (*SLICE_KEYS, "stateabbr")) -> DataFrame:
    """Summary figures and percentiles of every slice within each state."""
    ranges = exact_percentiles(intermediate, keys=keys).select(*keys, "p05", "p95")
    return null_safe_join(slice_kpis(intermediate, keys), ranges, keys, "left")


def state_adults_affected(staging: DataFrame) -> DataFrame:
    """How many adults each measure affects per state, from crude estimates weighted by adult population.

    An area counts once per year and measure, with its greatest estimate from
    0 to 100; areas without a known adult population are left out.
    """
    area = ["year", "measureid", "stateabbr", "locationid"]
    crude = staging.where((F.col("datavaluetypeid") == "CrdPrv") & F.col("locationid").isNotNull() & F.col("data_value").between(0, 100))
    estimates = crude.groupBy(*area).agg(F.max("data_value").alias("share"))
    adults = staging.groupBy("locationid").agg(F.max("totalpop18plus").alias("people")).where(F.col("people").isNotNull())
    totals = estimates.join(adults, "locationid").groupBy(*area[:3]).agg(
        F.count(F.lit(1)).alias("areas"),
        F.sum("people").alias("adults"),
        F.sum(F.col("people") * F.col("share") / 100).alias("adults_affected"),
    )
    return totals.withColumn("prevalence", F.try_divide(100 * F.col("adults_affected"), F.col("adults")))


def area_values(intermediate: DataFrame, catalog: DataFrame) -> DataFrame:
    """``locationid``, ``measureid``, ``ordinal`` and ``value``: the greatest valid value of an area's newest year for each catalog measure."""
    valid = drop_missing_values(intermediate).where(F.col("locationid").isNotNull())
    newest = F.max(F.struct("year", "data_value")).getField("data_value")  # NULL years sort first
    values = valid.groupBy("locationid", "measureid").agg(newest.alias("value"))
    return values.join(F.broadcast(catalog.select("measureid", "ordinal")), "measureid")


def measure_correlations(intermediate: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pearson correlation of every two catalog measures over the areas that have both."""
    return correlations(area_values(intermediate, catalog), catalog)


def correlations(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pearson correlation of every two catalog measures over ``values`` in the form of ``area_values``.

    Pairs are formed within an area, from at most one value per measure.
    """
    measures = catalog.select("measureid", "ordinal")
    entry = F.struct("ordinal", "measureid", "value")
    pairs = values.groupBy("locationid").agg(F.array_sort(F.collect_list(entry)).alias("m")).select(F.inline(_pairs("m")))
    spread = F.stddev_pop("value_a") * F.stddev_pop("value_b")
    differ = (F.min("value_a") < F.max("value_a")) & (F.min("value_b") < F.max("value_b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("value_a", "value_b"), spread)))
    found = pairs.groupBy("measure_a", "measure_b").agg(F.count(F.lit(1)).alias("n"), F.when(differ, bounded).alias("correlation"))
    listed = measures.withColumn("value", F.lit(None).cast("double")).agg(F.array_sort(F.collect_list(entry)).alias("m"))
    every = listed.select(F.inline(_pairs("m"))).select("measure_a", "measure_b")
    return every.join(found, ["measure_a", "measure_b"], "left").select(
        "measure_a", "measure_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("areas"), "correlation"
    )


def _pairs(entries: str) -> Column:
    """Every two entries of an array of (ordinal, measureid, value), the earlier one first."""

    def with_later(a: Column, i: Column) -> Column:
        later = F.slice(entries, i + 2, F.size(entries))
        return F.transform(
            later,
            lambda b: F.struct(
                a["measureid"].alias("measure_a"), b["measureid"].alias("measure_b"), a["value"].alias("value_a"), b["value"].alias("value_b")
            ),
        )

    return F.flatten(F.transform(entries, with_later))
