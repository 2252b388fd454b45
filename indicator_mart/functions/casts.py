"""Text-to-number casts used when typing raw records.

All three are built from Spark expressions, so they stay inside whole-stage
code generation.  Their rules:

* ``strict_int``: reads what ``lenient_int`` reads (``' 2023 '``, ``'2023.0'``); any
  other non-NULL text fails the job with a clear message.
* ``lenient_double``: decimal or exponent notation, ``NaN`` and infinities;
  anything else (``'12,345'``, ``'n/a'``, ``''``) becomes NULL.
* ``lenient_int``: the same numbers, rounded half away from zero; values that
  do not fit 32 bits become NULL.

Each has a twin ending in ``_sql``, the same expression as text, for views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent, e.g. 12, -0.5, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Not-a-number and infinities, any letter case.
SPECIAL_PATTERN = r"^(?i)[+-]?(nan|inf|infinity)$"


def _trimmed(c: Column) -> Column:
    return F.trim(c)


def is_number_text(c: Column) -> Column:
    t = _trimmed(c)
    return t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_PATTERN)


def lenient_double(c: Column) -> Column:
    t = _trimmed(c)
    return F.when(is_number_text(c), t.try_cast("double"))


def lenient_int(c: Column) -> Column:
    t = _trimmed(c)
    rounded = F.round(t.try_cast("decimal(38,18)"), 0)
    return F.when(t.rlike(NUMBER_PATTERN), rounded.try_cast("int"))


def strict_int(c: Column, name: str = "value") -> Column:
    parsed = lenient_int(c)
    message = F.concat(F.lit(f"malformed {name}: '"), c, F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message).cast("int")).otherwise(parsed)


def lenient_double_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE '{NUMBER_PATTERN}' OR trim({c}) RLIKE '{SPECIAL_PATTERN}' THEN try_cast(trim({c}) AS DOUBLE) END"


def lenient_int_sql(c: str) -> str:
    return f"CASE WHEN trim({c}) RLIKE '{NUMBER_PATTERN}' THEN try_cast(round(try_cast(trim({c}) AS DECIMAL(38, 18)), 0) AS INT) END"


def strict_int_sql(c: str) -> str:
    number = lenient_int_sql(c)
    return f"CASE WHEN {c} IS NOT NULL AND {number} IS NULL THEN CAST(raise_error(concat('malformed {c}: \\'', {c}, '\\'')) AS INT) ELSE {number} END"
