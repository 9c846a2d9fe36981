"""Exact running counts and ranks without one partition per group.

A window partitioned only by a stratum (a label, a model) puts the whole
stratum in one task. Here rows also carry a *bucket* that is monotone in the
sort order. Totals per (stratum, bucket) form a small table whose running
offsets are computed cheaply; each row then needs only a window within its
own (stratum, bucket), so the work spreads over as many tasks as buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_HEX_DIGITS = 3  # 4096 buckets per stratum


def seeded_hash(seed: int | str, *cols: str | Column) -> Column:
    """Hex md5 of the seed and the key columns: a reproducible pseudo-random order.

    The same text is easy to rebuild in any SQL engine, and ordering by the hex
    string is ordering by the hash value.
    """
    parts = [F.lit(str(seed))]
    for c in cols:
        parts += [F.lit(":"), (F.col(c) if isinstance(c, str) else c).cast("string")]
    return F.md5(F.concat(*parts))


def hash_bucket(hex_col: str | Column) -> Column:
    """Leading hex digits of a hash as an int bucket, monotone in the hash order."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(c, 1, HASH_BUCKET_HEX_DIGITS), 16, 10).cast("int")


def running_sums(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[Column | str],
                 values: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over rows up to and including this one.

    Rows are ordered within each ``by`` group by ``bucket`` and then ``order``;
    ``bucket`` must not decrease along ``order``. The order should be total
    (end it with a unique key) for the sums to be deterministic.
    """
    by = list(by)
    totals = df.groupBy(*by, bucket).agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in [*by, bucket]],
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    on = reduce(lambda a, b: a & b,
                [df[c].eqNullSafe(offsets[f"_k_{c}"]) for c in [*by, bucket]])
    joined = df.join(offsets, on, "left")
    within = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *[df[c] for c in df.columns],
        *[(F.col(f"_off_{v}") + F.sum(v).over(within)).alias(prefix + v) for v in values])


def exact_rank(df: DataFrame, by: Sequence[str], bucket: str, order: Sequence[Column | str],
               name: str = "rank") -> DataFrame:
    """1-based position of each row within its ``by`` group (see ``running_sums``)."""
    ones = df.withColumn("_one", F.lit(1))
    ranked = running_sums(ones, by, bucket, order, ["_one"], prefix="_rank")
    return ranked.withColumnRenamed("_rank_one", name).drop("_one")


def quantile_buckets(df: DataFrame, by: Sequence[str], value: str, buckets: int = 256,
                     accuracy: int = 10_000, name: str = "bucket") -> DataFrame:
    """Bucket rows by approximate quantiles of ``value`` within each ``by`` group.

    The bucket is the number of approximate quantile bounds at or below the
    value, so it never decreases as the value grows. The bounds are a small
    per-group array joined back to the rows.
    """
    probs = [i / buckets for i in range(1, buckets)]
    v = F.col(value)
    if not by:
        # One group: the bounds are at most ``buckets - 1`` numbers, inlined as a literal.
        found = df.agg(F.percentile_approx(value, probs, accuracy)).first()[0] or []
        bounds_col = F.array(*[F.lit(float(b)) for b in found]) if found else F.array().cast("array<double>")
        return df.withColumn(name, F.size(F.filter(bounds_col, lambda b: b <= v)).cast("int"))
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    bounds = bounds.select(*[F.col(c).alias(f"_q_{c}") for c in by], "_bounds")
    on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(bounds[f"_q_{c}"]) for c in by])
    joined = df.join(bounds, on, "left")
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b <= v))
    return joined.select(*[df[c] for c in df.columns], bucket.cast("int").alias(name))
