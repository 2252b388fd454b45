"""Ready-made jobs over a storage root of landed tables.

Each function takes a session and the root folder holding the landed tables
(``indicator_records``, ``snapshot_manifests``, ``dataset_registry``,
``measure_catalog``, ``boundaries``, ``page_files``) and returns a DataFrame.
They wire the operators into the area-health pipeline with its parameters:
the dashboard's default slice (2023, diabetes), 20 leading areas, and a
freshness reference time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.config import LENIENT_DOUBLE_FIELDS, RECORD_FIELDS
from indicator_mart.operators import export, field_profile, history, hotspots, mart_history, modeling, national_comparison
from indicator_mart.operators import peer_groups, slices, snapshots, upserts, withheld
from indicator_mart.operators.ranking import global_positions
from indicator_mart.plans.layers import Layers
from indicator_mart.session import reliable_checkpoint, shared_work_dir
from indicator_mart.sources import page_sink
from indicator_mart.sources.tables import Landed

# Default dashboard view and parameters of the ready-made jobs.
DEFAULT_YEAR = 2023
DEFAULT_MEASURE = "DIABETES"
DEFAULT_CATEGORY = "Health Outcomes"
DEFAULT_LABEL = "Diagnosed diabetes"
TOP_N = 20
FRESHNESS_AS_OF = datetime(2026, 12, 20, 0, 0, 0, tzinfo=timezone.utc)

# Raw fields behind the reports: what names an area, what makes a fact, and their values.
AREA_FIELDS = ("locationid", "locationname", "stateabbr", "statedesc")
FACT_FIELDS = (*AREA_FIELDS, "year", "measureid", "datavaluetypeid")
VALUE_FIELDS = (*FACT_FIELDS, "data_value")
SLICE_FIELDS = (*VALUE_FIELDS, "totalpopulation")


# --- snapshots ---------------------------------------------------------------

def snapshot_latest(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return snapshots.latest_snapshots(t.manifests, t.registry)


def stopped_extracts(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return snapshots.stopped_extracts(t.records, t.page_files, t.manifests)


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return snapshots.manifest_reconcile(t.records, t.manifests)


def unregistered_manifests(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return snapshots.unregistered_manifests(t.manifests, t.registry)


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return snapshots.snapshot_revisions(t.records, t.manifests)


def upsert_raw_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merge all snapshots into a stored table by key and return what it holds."""
    t = Landed(spark, root)
    table = upserts.KeyedTable(spark, shared_work_dir(spark, "current-records"))
    table.merge(upserts.upsert_candidates(t.records, t.manifests))
    return table.read()


def estimate_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the estimates of all snapshots and return every version with the period in which it held."""
    t = Landed(spark, root)
    table = history.EstimateHistory(spark, shared_work_dir(spark, "estimate-history"))
    table.add(history.snapshot_estimates(t.records, t.manifests))
    return table.read()


def refresh_mart_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the wide mart of every snapshot and return how each measure moved from one to the next."""
    t = Landed(spark, root)
    complete = reliable_checkpoint(mart_history.complete_snapshots(t.records, t.manifests, t.registry))
    marts = mart_history.MartHistory(spark, shared_work_dir(spark, "mart-history"))
    marts.add(t.records, complete, t.catalog)
    return mart_history.mart_changes(marts.read(), complete, t.catalog)


def profile_landed_fields(spark: SparkSession, root: str) -> DataFrame:
    """What every field of every landed snapshot holds, stopped extracts included."""
    return field_profile.profile_fields(Landed(spark, root).records)


# --- model layers ------------------------------------------------------------

def build_staging(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).staging


def area_dimension(spark: SparkSession, root: str) -> DataFrame:
    return modeling.area_dimension(Layers(spark, root, fields=(*AREA_FIELDS, "totalpopulation", "totalpop18plus")).staging)


def build_intermediate(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).intermediate


def dimension_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return modeling.dimension_name_conflicts(Layers(spark, root, fields=FACT_FIELDS).staging)


def build_area_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the mart in display order and return the stored table."""
    mart = Layers(spark, root, fields=(*VALUE_FIELDS, "totalpopulation", "totalpop18plus")).mart
    folder = shared_work_dir(spark, "mart")
    mart.orderBy(*(F.col(c).asc_nulls_last() for c in ("stateabbr", "locationname", "locationid", "year"))).write.parquet(folder)
    return spark.read.parquet(folder)


def sort_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart in display order (state code, area name, id, year) with positions."""
    mart = Layers(spark, root, fields=VALUE_FIELDS).mart.select("year", "locationid", "stateabbr", "locationname")
    order = [F.col(c).asc_nulls_last() for c in ("stateabbr", "locationname", "locationid", "year")]
    return global_positions(mart, order).select("year", "locationid", "stateabbr", "locationname", "position")


# --- checks ------------------------------------------------------------------


# --- reporting ---------------------------------------------------------------

def distinct_years(spark: SparkSession, root: str) -> DataFrame:
    return slices.distinct_years(Layers(spark, root, fields=FACT_FIELDS).intermediate)


def measure_slice(spark: SparkSession, root: str) -> DataFrame:
    return slices.measure_slice(Layers(spark, root, fields=SLICE_FIELDS).intermediate, DEFAULT_YEAR, DEFAULT_MEASURE)


def label_slice(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, fields=SLICE_FIELDS)
    return slices.label_slice(layers.intermediate, layers.landed.catalog, DEFAULT_CATEGORY, DEFAULT_LABEL, DEFAULT_YEAR)


def slice_kpis(spark: SparkSession, root: str) -> DataFrame:
    return slices.slice_kpis(Layers(spark, root, fields=VALUE_FIELDS).intermediate)


def slice_kpi_text(spark: SparkSession, root: str) -> DataFrame:
    return slices.slice_kpi_text(slices.slice_kpis(Layers(spark, root, fields=VALUE_FIELDS).intermediate))


def slice_percentile_range(spark: SparkSession, root: str) -> DataFrame:
    return slices.exact_percentiles(Layers(spark, root, pin=("intermediate",), fields=VALUE_FIELDS).intermediate)


def approx_percentile_range(spark: SparkSession, root: str) -> DataFrame:
    return slices.approx_percentiles(Layers(spark, root, fields=VALUE_FIELDS).intermediate)


def ranked_slice(spark: SparkSession, root: str) -> DataFrame:
    return slices.ranked_slice(Layers(spark, root, fields=VALUE_FIELDS).intermediate)


def top_areas_per_slice(spark: SparkSession, root: str) -> DataFrame:
    return slices.top_per_slice(Layers(spark, root, fields=VALUE_FIELDS).intermediate, TOP_N)


def map_layer(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, pin=("intermediate",), fields=(*VALUE_FIELDS, "totalpopulation", "totalpop18plus"))
    return slices.map_layer(layers.intermediate, layers.landed.boundaries)


def map_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, fields=VALUE_FIELDS)
    return slices.map_coverage_gaps(layers.intermediate, layers.landed.boundaries)


def dashboard_all_slices(spark: SparkSession, root: str) -> DataFrame:
    return slices.dashboard_all_slices(Layers(spark, root, pin=("intermediate",), fields=VALUE_FIELDS).intermediate)


def slice_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return slices.state_summary(Layers(spark, root, pin=("intermediate",), fields=VALUE_FIELDS).intermediate)


def state_adults_affected(spark: SparkSession, root: str) -> DataFrame:
    return slices.state_adults_affected(Layers(spark, root, fields=(*VALUE_FIELDS, "totalpop18plus")).staging)


def measure_correlations(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, fields=VALUE_FIELDS)
    return slices.measure_correlations(layers.intermediate, layers.landed.catalog)


def area_peer_groups(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, fields=VALUE_FIELDS)
    return peer_groups.peer_groups(layers.intermediate, layers.landed.catalog)


def fill_withheld_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimates for missing values, and for a tenth of the known ones to judge them by."""
    layers = Layers(spark, root, pin=("intermediate",), fields=VALUE_FIELDS)
    return withheld.fill_withheld(layers.intermediate, layers.landed.catalog)


def area_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Areas whose surroundings of 100 km have high or low values for each year and measure."""
    points = hotspots.area_points(Layers(spark, root, fields=("locationid", "geolocation")).raw)
    return hotspots.area_hotspots(Layers(spark, root, fields=VALUE_FIELDS).staging, points)


def areas_against_nation(spark: SparkSession, root: str) -> DataFrame:
    """Areas that are clearly above or below the national estimate."""
    fields = ("locationid", "stateabbr", "year", "measureid", "datavaluetypeid", *LENIENT_DOUBLE_FIELDS)
    return national_comparison.against_nation(Layers(spark, root, fields=fields).raw)


def category_measures(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, fields=VALUE_FIELDS)
    return slices.category_measures(layers.intermediate, layers.landed.catalog)


def top_diabetes_areas(spark: SparkSession, root: str) -> DataFrame:
    """The leading areas of the default dashboard view (2023, diabetes)."""
    top = slices.top_per_slice(Layers(spark, root, fields=VALUE_FIELDS).intermediate, TOP_N)
    return top.where((F.col("year") == DEFAULT_YEAR) & (F.col("measureid") == DEFAULT_MEASURE))



# --- JSON pages ----------------------------------------------------------------


# --- loads and snapshot files --------------------------------------------------


def export_measure_slice_csv(spark: SparkSession, root: str) -> DataFrame:
    """The default slice as the dashboard exports it: sorted, display names, CSV; returns the files read back."""
    view = slices.measure_slice(Layers(spark, root, fields=SLICE_FIELDS).intermediate, DEFAULT_YEAR, DEFAULT_MEASURE)
    ordered = view.orderBy(*slices.rank_order())
    folder = f"{shared_work_dir(spark, 'exports')}/{export.export_file_name(DEFAULT_MEASURE, DEFAULT_YEAR)}"
    export.write_csv(export.display_rename(ordered), folder)
    return export.read_csv(spark, folder, export.SLICE_SCHEMA)


def export_all_slices_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every slice of the dashboard as CSV files in value order; returns what the files hold."""
    folder = shared_work_dir(spark, "exports")
    export.write_slices(Layers(spark, root, fields=SLICE_FIELDS).intermediate, folder)
    return export.read_slices(spark, folder)
