"""Binning numbers into ordered codes by split points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age split points of the credit data: below 25, 25 to 49, 50 and above.
CREDIT_AGE_SPLITS = (25, 50)
# Age split points of the marketing data.
BANK_AGE_SPLITS = (28, 38, 48, 58, 68, 78)


def bin_by_splits(c: Column | str, splits: Sequence[float]) -> Column:
    """Code = number of split points at or below the value (0..len(splits)).

    Intervals are closed on the left and both ends are unbounded, so any value
    gets a code; null stays null. The original value is binned once.
    """
    c = F.col(c) if isinstance(c, str) else c
    if not splits:
        return F.when(c.isNotNull(), F.lit(0))
    terms = [(c >= F.lit(s)).cast("int") for s in sorted(splits)]
    return reduce(lambda a, b: a + b, terms)
