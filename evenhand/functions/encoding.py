"""Value replacement and ordinal codes as single column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared orders of the credit questionnaire codes used as ordinal features.
CHECKING_ORDER = ("A14", "A11", "A12", "A13")
SAVINGS_ORDER = ("A65", "A61", "A62", "A63", "A64")
# Declared order of the marketing call month.
MONTH_ORDER = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def replace_values(c: Column | str, mapping: Mapping) -> Column:
    """Replace values simultaneously; unlisted values and null stay as they are."""
    c = F.col(c) if isinstance(c, str) else c
    if not mapping:
        return c
    items = list(mapping.items())
    expr = F.when(c == F.lit(items[0][0]), F.lit(items[0][1]))
    for src, dst in items[1:]:
        expr = expr.when(c == F.lit(src), F.lit(dst))
    return expr.otherwise(c)


def ordinal_position(c: Column | str, levels: Sequence) -> Column:
    """0-based position of the value in ``levels``; -1 when absent; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.array_position(F.array(*[F.lit(v) for v in levels]), c) - 1).cast("int")
