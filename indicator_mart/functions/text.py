"""Display formatting for the reporting layer, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def area_label(name: Column, state: Column) -> Column:
    """'name, state'; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(name, F.lit(", "), state)


def format_count(n: Column) -> Column:
    """An integer count with a comma every three digits: 1234 -> '1,234'."""
    return F.format_number(n, 0)


def format_percent(x: Column, missing: str = "N/A") -> Column:
    """One decimal and a '%' sign; ``missing`` when the value is NULL.

    ``format_number`` rounds the double's exact binary value to the tenth,
    ties to even (12.25 -> 12.2, 0.15 -> 0.1), as Python's ``f"{x:.1f}"``
    does; its grouping commas are removed so 1234.5 reads '1234.5%'.
    """
    plain = F.regexp_replace(F.format_number(x, 1), ",", "")
    special = (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
    )
    return F.when(x.isNull(), F.lit(missing)).otherwise(F.concat(F.coalesce(special, plain), F.lit("%")))
