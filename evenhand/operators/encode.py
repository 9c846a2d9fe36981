"""Encoders: one-hot levels, dummy maps, ordinal codes and min-max scaling.

Fitting gathers small statistics (the levels of categorical columns, bounds of
continuous ones) the way MLlib estimators do; applying them is a single
projection that stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def level_table(df: DataFrame, columns: Sequence[str], drop_binary_first: bool = True,
                normalise=None, keep_empty: bool = False) -> DataFrame:
    """(column_name, level, output_name, position) for the sorted levels of each column.

    Nulls are not levels, nor are empty strings unless ``keep_empty``. Levels are sorted in byte order; a
    column with exactly two levels keeps only the second when
    ``drop_binary_first``.
    """
    norm = normalise or (lambda c: c)
    wide = df.select(*[norm(F.col(c)).cast("string").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "level")
    levels = long.where(F.col("level").isNotNull() & (F.lit(keep_empty) | (F.col("level") != ""))).distinct()
    w = Window.partitionBy("column_name").orderBy("level")
    ranked = levels.select("column_name", "level", (F.row_number().over(w) - 1).alias("_pos"),
                           F.count(F.lit(1)).over(Window.partitionBy("column_name")).alias("_n"))
    if drop_binary_first:
        ranked = ranked.where(~((F.col("_n") == 2) & (F.col("_pos") == 0)))
        position = F.when(F.col("_n") == 2, F.col("_pos") - 1).otherwise(F.col("_pos"))
    else:
        position = F.col("_pos")
    return ranked.select("column_name", "level",
                         F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("output_name"),
                         position.cast("int").alias("position"))


def collect_levels(levels: DataFrame) -> dict[str, list[str]]:
    """Fitted levels per column, in position order, for encoders that turn each level into a column."""
    rows = levels.select("column_name", "level", "position").collect()
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append((r["position"], r["level"]))
    return {c: [lv for _, lv in sorted(v)] for c, v in out.items()}


def onehot_columns(levels: Mapping[str, Sequence[str]], normalise=None) -> list[Column]:
    """Indicator columns ``<col>_<level>``: 1 for the level, else 0 (null and unseen give 0)."""
    norm = normalise or (lambda c: c)
    cols = []
    for c, lvls in levels.items():
        v = norm(F.col(c))
        for lv in lvls:
            cols.append(F.coalesce((v == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{c}_{lv}"))
    return cols


def decode_onehot(attribute: str, levels: Sequence[str]) -> Column:
    """The level whose indicator is 1, the last in level order winning; '' when none."""
    expr = F.lit("")
    for lv in levels:
        expr = F.when(F.col(f"{attribute}_{lv}") == 1, F.lit(lv)).otherwise(expr)
    return expr


def with_dummy_map(df: DataFrame, levels: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    """``df`` with ``out``, a map ``<col>_<level> -> 0/1`` over every fitted level of every column.

    The levels stay a value of the query (a scalar subquery), so their number does not lengthen the plan.
    """
    fitted = levels.agg(F.sort_array(F.collect_list(F.struct("column_name", "position", "level", "output_name")))).scalar()
    values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
    indicators = F.map_from_arrays(
        F.transform("_fitted", lambda v: v["output_name"]),
        F.transform("_fitted", lambda v: F.coalesce((values[v["column_name"]] == v["level"]).cast("int"), F.lit(0))))
    return df.withColumn("_fitted", fitted).withColumn(out, indicators).drop("_fitted")


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """Training bounds (min, max) of each column, from one aggregate."""
    row = df.agg(*[x for c in columns for x in (F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"))]).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def minmax_column(c: str, bounds: tuple) -> Column:
    """(x - min) / (max - min) with fitted bounds, no clipping; a zero range divides by 1."""
    lo, hi = bounds
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    span = float(hi) - float(lo)
    return (x - F.lit(float(lo))) / F.lit(span if span != 0 else 1.0)
