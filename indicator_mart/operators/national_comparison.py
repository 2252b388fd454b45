"""Area estimates set against the national one, by whether their confidence intervals are apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.config import AGE_ADJUSTED, LENIENT_DOUBLE_FIELDS, SLICE_KEYS, SUMMARY_STATE, VALUE_RANGE
from indicator_mart.functions.casts import lenient_double, strict_int
from indicator_mart.operators.slices import join_slices
from indicator_mart.session import reliable_checkpoint


def usable_estimates(raw: DataFrame) -> DataFrame:
    """One estimate per year, measure and place, NULL being the nation: value and limits that all lie in range.

    Of several, the one with the greatest value counts, then the greatest low and high limit.
    """
    nation = F.col("stateabbr") == SUMMARY_STATE
    facts = raw.where(F.col("datavaluetypeid") == AGE_ADJUSTED).dropna(subset=["measureid", "stateabbr"]).where(nation | F.col("locationid").isNotNull())
    typed = facts.select(
        strict_int(F.col("year"), "year").alias("year"),
        "measureid",
        F.when(~nation, F.col("locationid")).alias("locationid"),
        *(lenient_double(F.col(c)).alias(c) for c in LENIENT_DOUBLE_FIELDS),
    ).where("year IS NOT NULL")
    for field in LENIENT_DOUBLE_FIELDS:
        typed = typed.where(F.col(field).between(*VALUE_RANGE))
    best = typed.groupBy(*SLICE_KEYS, "locationid").agg(F.max(F.struct(*LENIENT_DOUBLE_FIELDS)).alias("e"))
    return best.select(*SLICE_KEYS, "locationid", "e.*")


def against_nation(raw: DataFrame) -> DataFrame:
    """Each area's estimate with the nation's of the same year and measure, and a verdict.

    The verdict is 'above' or 'below' where the two confidence intervals are
    apart, 'similar' where they overlap or touch, and NULL without a national estimate.
    """
    estimates = reliable_checkpoint(usable_estimates(raw))  # read for the areas and for the nation
    nation = estimates.where("locationid IS NULL").select(
        *SLICE_KEYS,
        F.col("data_value").alias("national_value"),
        F.col("low_confidence_limit").alias("national_low"),
        F.col("high_confidence_limit").alias("national_high"),
    )
    both = join_slices(estimates.where("locationid IS NOT NULL"), nation, SLICE_KEYS, "left")
    verdict = (
        F.when(F.col("low_confidence_limit") > F.col("national_high"), "above")
        .when(F.col("high_confidence_limit") < F.col("national_low"), "below")
        .when(F.col("national_value").isNotNull(), "similar")
    )
    difference = F.col("data_value") - F.col("national_value")
    return both.select(*SLICE_KEYS, "locationid", "data_value", "national_value", difference.alias("difference"), verdict.alias("verdict"))
