"""Conditional counts over rows or over rows that already stand for several."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(condition: Column, weight: str | None = None) -> Column:
    """How many rows meet the condition; with ``weight``, the sum of that column over them."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0)).cast("long")
