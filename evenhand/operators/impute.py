"""Group-wise imputation: mean, median and mode per group, with a whole-column fallback.

Group statistics are one partially-aggregated ``groupBy`` whose small result
is joined back on the group keys (AQE broadcasts it at run time). The
whole-column fallback is a single number per column, fitted once. Means and
modes are partially aggregated on every map task, so a group holding a third
of the rows costs no more than any other; exact medians narrow value ranges
by counts and rank only a small remainder with a window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import grouped_quantiles, interpolated_quantile

STRATEGIES = ("mean", "median", "median_approx", "mode")


def _stat(col: str, strategy: str, accuracy: int) -> Column:
    if strategy == "mean":
        return F.avg(col)
    if strategy == "median":
        return F.median(col)
    if strategy == "median_approx":
        return F.percentile_approx(col, 0.5, accuracy)
    raise ValueError(f"unknown strategy {strategy}")


def group_mode(df: DataFrame, by: Sequence[str], col: str, name: str = "mode") -> DataFrame:
    """Most frequent non-null value per group; the smallest value wins a tie."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min_by(F.col(col), F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v")))
    return counts.groupBy(*by).agg(best.alias(name))


def group_statistic(df: DataFrame, by: Sequence[str], col: str, strategy: str,
                    accuracy: int = 10_000, name: str = "stat") -> DataFrame:
    """One row per group with the strategy's statistic of the non-null values.

    The exact median is found by narrowing value ranges (``grouped_quantiles``),
    so memory does not grow with a group's distinct values.
    """
    if strategy == "mode":
        return group_mode(df, by, col, name)
    if strategy == "median":
        return grouped_quantiles(df, by, col, [0.5]).select(*by, F.col("value").alias(name))
    return df.groupBy(*by).agg(_stat(col, strategy, accuracy).alias(name))


def global_statistic(df: DataFrame, col: str, strategy: str, accuracy: int = 10_000):
    """The whole-column statistic as a Python value (one number or text)."""
    if strategy == "mode":
        row = group_mode(df.withColumn("_all", F.lit(1)), ["_all"], col, "v").first()
        return None if row is None else row["v"]
    if strategy == "median":
        value = interpolated_quantile(df, col, 0.5)
        return None if value is None else float(value)
    return df.agg(_stat(col, strategy, accuracy).alias("v")).first()["v"]


def impute_by_group(df: DataFrame, by: Sequence[str], col: str, strategy: str,
                    out: str | None = None, fallback: bool = True, accuracy: int = 10_000,
                    source: str | None = None, indicator: str | None = None) -> DataFrame:
    """Fill nulls of ``col`` with its group statistic, else the whole-column one.

    Group keys are matched with ordinary equality, so a row whose key is null
    takes the whole-column value. ``source`` names an optional column telling
    'value', 'group' or 'global'; ``indicator`` an optional 0/1-missing flag.
    """
    out = out or col
    stats = group_statistic(df, by, col, strategy, accuracy, "_gstat")
    stats = stats.select(*[F.col(k).alias(f"_g_{k}") for k in by], "_gstat")
    on = reduce(lambda a, b: a & b, [df[k] == stats[f"_g_{k}"] for k in by]) if by else None
    joined = df.join(stats, on, "left") if by else df.withColumn("_gstat", F.lit(None))
    glob = global_statistic(df, col, strategy, accuracy) if fallback else None
    value = F.col(col)
    filled = F.coalesce(value, F.col("_gstat"), F.lit(glob))
    extra = []
    if source:
        extra.append(F.when(value.isNotNull(), F.lit("value"))
                     .when(F.col("_gstat").isNotNull(), F.lit("group"))
                     .when(F.lit(glob).isNotNull(), F.lit("global")).alias(source))
    if indicator:
        extra.append(value.isNull().cast("int").alias(indicator))
    keep = [df[c] for c in df.columns if c != out]
    return joined.select(*keep, filled.alias(out), *extra)


def missing_indicators(df: DataFrame, columns: Sequence[str], keep: Sequence[str],
                       suffix: str = "_imp") -> DataFrame:
    """``<col>_imp`` is 1 where the value is null; the schema never depends on the data."""
    return df.select(*keep, *[F.col(c).isNull().cast("int").alias(c + suffix) for c in columns])
