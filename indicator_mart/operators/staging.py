"""The staging layer: raw text records typed and filtered.

Keeps the 21 record fields in their order, casts six of them and removes the
national summary rows.  Extra landed columns (geolocation, computed regions,
load stamps, provenance) are dropped by the projection, so a Parquet scan
reads only the 21 fields it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.config import (
    LENIENT_DOUBLE_FIELDS,
    LENIENT_INT_FIELDS,
    RECORD_FIELDS,
    STRICT_INT_FIELDS,
    SUMMARY_STATE,
)
from indicator_mart.functions.casts import lenient_double, lenient_int, strict_int


def ensure_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add any expected column the input lacks as NULL text (schema drift)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def exclude_summary_rows(df: DataFrame, state_col: str = "stateabbr", summary: str = SUMMARY_STATE) -> DataFrame:
    """Drop national summary rows; rows without a state drop too."""
    return df.where(F.col(state_col) != F.lit(summary))


def typed_record_columns(fields: Sequence[str] = RECORD_FIELDS):
    """The staging projection: each field cast by its rule, in field order."""
    out = []
    for name in fields:
        c = F.col(name)
        if name in STRICT_INT_FIELDS:
            out.append(strict_int(c, name).alias(name))
        elif name in LENIENT_DOUBLE_FIELDS:
            out.append(lenient_double(c).alias(name))
        elif name in LENIENT_INT_FIELDS:
            out.append(lenient_int(c).alias(name))
        else:
            out.append(c.alias(name))
    return out


def build_staging(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw records -> staging: filter summary rows, then type the fields.

    ``keep`` names further raw columns to carry along, ahead of the fields.  The
    filter sits below the casts, so a malformed year on a summary row does
    not fail the job, and Parquet receives ``stateabbr`` as a pushed filter.
    """
    raw = ensure_columns(raw, RECORD_FIELDS)
    return exclude_summary_rows(raw).select(*keep, *typed_record_columns())
