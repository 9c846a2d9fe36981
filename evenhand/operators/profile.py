"""Table profiling: nulls, number-like text, distinct counts and column roles.

Each profile is one scan. Per-column statistics are computed side by side in a
single aggregate, or on rows turned long to (column_name, value), and only the
one-row-per-column result is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, NumericType, StringType

from ..functions.strings import is_decimal_string, is_int_string

# A column is categorical when it has at most this many distinct values
# (null counting as one): text columns, and numbers or number-like text.
MAX_TEXT_LEVELS = 25
MAX_NUMERIC_LEVELS = 15


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """null_count and null_pct (100 x nulls / rows) per column; empty strings are not null."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["_rows"], cols, "column_name", "null_count")
    return long.select(
        "column_name", F.col("null_count").cast("long").alias("null_count"),
        F.when(F.col("_rows") > 0, F.col("null_count") * 100.0 / F.col("_rows")).alias("null_pct"))


def numeric_string_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: are all non-null values integer strings? decimal strings?

    Both are true for a column with no non-null value. ``non_null`` counts values.
    """
    cols = list(columns or string_columns(df))
    stats = [
        F.struct(
            F.coalesce(F.bool_and(is_int_string(c)), F.lit(True)).alias("all_int"),
            F.coalesce(F.bool_and(is_decimal_string(c)), F.lit(True)).alias("all_float"),
            F.count(c).alias("non_null")).alias(c)
        for c in cols
    ]
    long = df.agg(*stats).unpivot([], cols, "column_name", "_s")
    return long.select("column_name", "_s.all_int", "_s.all_float", "_s.non_null")


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct values per column, null counting as one value.

    Rows are turned long to (column_name, value as text) and de-duplicated with
    one partially-aggregated shuffle, instead of one distinct aggregate per
    column. Values are compared exactly.
    """
    cols = list(columns or df.columns)
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "value")
    return long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))


def _type_class(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    kinds = {}
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        if isinstance(f.dataType, BooleanType):
            kinds[f.name] = "boolean"
        elif isinstance(f.dataType, (NumericType, DecimalType)):
            kinds[f.name] = "numeric"
        elif isinstance(f.dataType, StringType):
            kinds[f.name] = "string"
        else:
            kinds[f.name] = "other"
    return kinds


def column_roles(df: DataFrame, label: str, ordered: Sequence[str] = (),
                 exclude: Sequence[str] = (), max_text_levels: int = MAX_TEXT_LEVELS,
                 max_numeric_levels: int = MAX_NUMERIC_LEVELS) -> DataFrame:
    """Type class, distinct count, categorical flag and role of each column.

    Roles: 'label'; 'ordinal' for categorical numbers and categorical columns
    with a declared order; 'nominal' for other categorical columns;
    'continuous' for other numbers; 'unusable' for wide text.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    kinds = _type_class(df, cols)
    texts = [c for c in cols if kinds[c] == "string"]
    counts = distinct_counts(df, cols)
    if texts:
        numeric_text = numeric_string_profile(df, texts).select("column_name", "all_float")
        counts = counts.join(numeric_text, "column_name", "left")
    else:
        counts = counts.withColumn("all_float", F.lit(None).cast("boolean"))
    declared = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(kinds[c]))])[F.col("column_name")]
    type_class = (F.when(declared == "string", F.when(F.col("all_float"), F.lit("numeric"))
                         .otherwise(F.lit("string")))
                  .when(declared == "other", F.lit("string")).otherwise(declared))
    dc = F.col("distinct_count")
    categorical = (F.when(F.col("type_class") == "boolean", F.lit(True))
                   .when(F.col("type_class") == "numeric", dc <= max_numeric_levels)
                   .otherwise(dc <= max_text_levels))
    is_ordered = F.col("column_name").isin(*ordered) if ordered else F.lit(False)
    role = (F.when(F.col("column_name") == label, F.lit("label"))
            .when(F.col("categorical") & ((F.col("type_class") == "numeric") | is_ordered), F.lit("ordinal"))
            .when(F.col("categorical"), F.lit("nominal"))
            .when(F.col("type_class") == "numeric", F.lit("continuous"))
            .otherwise(F.lit("unusable")))
    out = counts.withColumn("type_class", type_class).withColumn("categorical", categorical)
    return out.select("column_name", "type_class", F.col("distinct_count").cast("long").alias("distinct_count"),
                      "categorical", role.alias("role"))


def sparse_columns(df: DataFrame, keep: Sequence[str] = (), max_null_pct: float = 0.2) -> DataFrame:
    """Columns whose null percentage is at or above ``max_null_pct`` (a percentage).

    ``keep`` columns (keys, label, sensitive attribute) are never candidates.
    """
    cols = [c for c in df.columns if c not in set(keep)]
    prof = null_profile(df, cols)
    return prof.select("column_name", "null_pct",
                       F.coalesce(F.col("null_pct") >= F.lit(max_null_pct), F.lit(False)).alias("dropped"))
