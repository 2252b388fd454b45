"""What each field of each landed snapshot holds: how full it is, how varied, and what a build could not read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.config import LENIENT_DOUBLE_FIELDS, LENIENT_INT_FIELDS, RECORD_FIELDS, STRICT_INT_FIELDS
from indicator_mart.functions.casts import lenient_double, lenient_int
from indicator_mart.operators.snapshots import SNAPSHOT, dedupe_landed


def is_unreadable(field: Column, text: Column) -> Column:
    """Whether ``text`` is no number of the type that staging gives ``field``; never for fields that stay text."""
    no_integer = field.isin([*STRICT_INT_FIELDS, *LENIENT_INT_FIELDS]) & lenient_int(text).isNull()
    no_double = field.isin(list(LENIENT_DOUBLE_FIELDS)) & lenient_double(text).isNull()
    return text.isNotNull() & (no_integer | no_double)


def profile_fields(records: DataFrame) -> DataFrame:
    """One row per snapshot and record field: records, filled, distinct and unreadable values.

    Records become (field, text) pairs that are counted before they are
    shuffled, so a value held by many records travels once a task, and each different text
    is tried as a number once.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("field_name"), F.col(f).alias("text")) for f in RECORD_FIELDS)))
    texts = dedupe_landed(records).select(*SNAPSHOT, pairs.alias("p")).groupBy(*SNAPSHOT, "p.field_name", "p.text").agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return texts.groupBy(*SNAPSHOT, "field_name").agg(
        F.sum("n").alias("records"),
        total(F.col("text").isNotNull()).alias("filled"),
        F.count("text").alias("distinct_values"),
        total(is_unreadable(F.col("field_name"), F.col("text"))).alias("unreadable"),
    )
