"""Names and fixed values shared by the layers of the indicator pipeline.

Everything here is plain data: column lists, accepted values, the wide-table
column names and thresholds.  Operators take these as defaults and accept
overrides, so the same functions work for other long-format indicator data.
"""

from __future__ import annotations

# The 21 text fields of one landed record, in the order of the raw table and
# of the staging layer.
RECORD_FIELDS: tuple[str, ...] = (
    "year",
    "stateabbr",
    "statedesc",
    "locationname",
    "locationid",
    "datasource",
    "category",
    "categoryid",
    "measure",
    "measureid",
    "short_question_text",
    "data_value_type",
    "datavaluetypeid",
    "data_value_unit",
    "data_value",
    "low_confidence_limit",
    "high_confidence_limit",
    "totalpopulation",
    "totalpop18plus",
    "data_value_footnote_symbol",
    "data_value_footnote",
)

# Provenance columns of a landed record: which snapshot, page and position.
PROVENANCE: tuple[str, ...] = ("dataset_id", "snapshot_id", "page_name", "record_no")

# Natural key of a staged fact.
NATURAL_KEY: tuple[str, ...] = ("locationid", "year", "measureid", "datavaluetypeid")

# Staging casts: strict integer, lenient doubles, lenient integers.
STRICT_INT_FIELDS: tuple[str, ...] = ("year",)
LENIENT_DOUBLE_FIELDS: tuple[str, ...] = ("data_value", "low_confidence_limit", "high_confidence_limit")
LENIENT_INT_FIELDS: tuple[str, ...] = ("totalpopulation", "totalpop18plus")

# Rows with this state code are the national summary, not an area.
SUMMARY_STATE = "US"

# Value type kept by the intermediate layer.
AGE_ADJUSTED = "AgeAdjPrv"

# Accepted values checked on staging.
ACCEPTED_VALUE_TYPES: tuple[str, ...] = ("AgeAdjPrv", "CrdPrv")
ACCEPTED_CATEGORIES: tuple[str, ...] = (
    "Disability",
    "Health Outcomes",
    "Health Risk Behaviors",
    "Health Status",
    "Health-Related Social Needs",
    "Prevention",
)

# The area dimension: grouping keys and the population columns maximised.
AREA_KEYS: tuple[str, ...] = ("locationid", "locationname", "stateabbr", "statedesc")
POPULATION_FIELDS: tuple[str, ...] = ("totalpopulation", "totalpop18plus")

# Intermediate layer columns, in order; the second to seventh come from the
# area dimension, the rest from the age-adjusted fact.
INTERMEDIATE_COLUMNS: tuple[str, ...] = (
    "year",
    "locationid",
    "locationname",
    "stateabbr",
    "statedesc",
    "totalpopulation",
    "totalpop18plus",
    "category",
    "categoryid",
    "measure",
    "measureid",
    "short_question_text",
    "data_value",
    "low_confidence_limit",
    "high_confidence_limit",
    "data_value_footnote_symbol",
    "data_value_footnote",
)

# Grouping keys of the wide mart.
MART_KEYS: tuple[str, ...] = (
    "year",
    "locationid",
    "locationname",
    "stateabbr",
    "statedesc",
    "totalpopulation",
    "totalpop18plus",
)

# Wide-mart measure columns, one per catalog ordinal 0..39 in this order.
MEASURE_COLUMNS: tuple[str, ...] = (
    "disability_pct",
    "cognitive_disability_pct",
    "hearing_disability_pct",
    "independent_living_disability_pct",
    "mobility_disability_pct",
    "selfcare_disability_pct",
    "vision_disability_pct",
    "arthritis_pct",
    "high_blood_pressure_pct",
    "cancer_pct",
    "asthma_pct",
    "coronary_heart_disease_pct",
    "copd_pct",
    "depression_pct",
    "diabetes_pct",
    "high_cholesterol_pct",
    "obesity_pct",
    "stroke_pct",
    "all_teeth_lost_pct",
    "binge_drinking_pct",
    "current_smoking_pct",
    "physical_inactivity_pct",
    "short_sleep_pct",
    "poor_general_health_pct",
    "frequent_mental_distress_pct",
    "frequent_physical_distress_pct",
    "lack_social_support_pct",
    "food_insecurity_pct",
    "food_stamps_pct",
    "housing_insecurity_pct",
    "transportation_barriers_pct",
    "loneliness_pct",
    "utility_threat_pct",
    "uninsured_pct",
    "bp_medication_pct",
    "annual_checkup_pct",
    "cholesterol_screening_pct",
    "colorectal_screening_pct",
    "dental_visit_pct",
    "mammography_pct",
)

# A slice of the reporting layer: one year of one measure.
SLICE_KEYS: tuple[str, ...] = ("year", "measureid")

# Plausible range of a prevalence, in percent; both bounds pass.
VALUE_RANGE: tuple[float, float] = (0.0, 100.0)

# Source freshness: warn after this many days without a load, error after.
FRESHNESS_WARN_DAYS = 8
FRESHNESS_ERROR_DAYS = 15

# Records per page of a limit/offset source and per landed page file.
PAGE_SIZE = 1000

# Request timeout of a paged source, in seconds.
REQUEST_TIMEOUT_SECONDS = 60

# Snapshot directory stamp: UTC time as yyyyMMddTHHmmssZ.
SNAPSHOT_STAMP_FORMAT = "%Y%m%dT%H%M%SZ"

# Layer schemas for published views and tables.
STAGING_SCHEMA = "main_staging"
INTERMEDIATE_SCHEMA = "main_intermediate"
MARTS_SCHEMA = "main_marts"
