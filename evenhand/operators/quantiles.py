"""Exact quantiles of a column without holding all of its values in one place.

``percentile`` keeps every distinct value of a group in memory. Here the k-th
smallest value is found by narrowing: approximate quantile bounds split the
values into ranges, a small count per range shows which range holds position
k, and only that range is searched further. Each round shrinks the range by
about the number of buckets, so a few rounds reach a range small enough to
read exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NARROW_BUCKETS = 256
SMALL_ENOUGH = 50_000


def kth_smallest(df: DataFrame, col: str, k: int, n: int | None = None) -> float | None:
    """The value at 0-based position ``k`` of the non-null values sorted ascending."""
    cur = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = cur.count()
    if k < 0 or k >= n:
        return None
    offset = 0
    while True:
        if n <= SMALL_ENOUGH:
            values = sorted(r["v"] for r in cur.collect())
            return values[k - offset]
        probs = [i / NARROW_BUCKETS for i in range(1, NARROW_BUCKETS)]
        stats = cur.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                        F.percentile_approx("v", probs, 10_000).alias("b")).first()
        if stats["lo"] == stats["hi"]:
            return stats["lo"]
        bounds = sorted(set(stats["b"]) | {math.nextafter(float(stats["lo"]), math.inf)})
        edges = F.array(*[F.lit(float(b)) for b in bounds])
        bucket = F.size(F.filter(edges, lambda e: e <= F.col("v")))
        counts = sorted(tuple(r) for r in cur.groupBy(bucket.alias("bk")).count().collect())
        before = 0
        for bk, cnt in counts:
            if k - offset < before + cnt:
                lower = bounds[bk - 1] if bk > 0 else None
                upper = bounds[bk] if bk < len(bounds) else None
                cond = F.lit(True)
                if lower is not None:
                    cond = cond & (F.col("v") >= F.lit(float(lower)))
                if upper is not None:
                    cond = cond & (F.col("v") < F.lit(float(upper)))
                cur = cur.where(cond)
                offset += before
                n = cnt
                break
            before += cnt


def interpolated_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Linear-interpolated quantile: with h = (n - 1) q, v[floor h] + (h - floor h)(v[ceil h] - v[floor h])."""
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    h = (n - 1) * q
    lo, hi = math.floor(h), math.ceil(h)
    v_lo = kth_smallest(df, col, lo, n)
    v_hi = v_lo if hi == lo else kth_smallest(df, col, hi, n)
    return v_lo + (h - lo) * (v_hi - v_lo)


def grouped_quantiles(df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float]) -> DataFrame:
    """Exact linear-interpolated quantiles of ``col`` per group: (by..., q, value).

    The narrowing of ``kth_smallest`` is run for every (group, rank) at once:
    each round keeps, per target rank, a value range known to hold it and
    the number of values below that range. A range small enough is ranked
    with a window (at most ``SMALL_ENOUGH`` rows per target); a larger one is
    cut into ``NARROW_BUCKETS`` ranges at approximate quantiles, counted, and
    replaced by the range holding the rank. Memory per task is bounded by the
    rows of one small range, never by a group's distinct values. The driver
    holds one row per (group, rank, bucket), so this suits a modest number of
    groups (folds, detectors, models), not one group per row key.
    """
    by = list(by)
    qs = [float(q) for q in qs]
    spark = df.sparkSession
    keys = by or ["_all"]
    vals = df.select(*by, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    if not by:
        vals = vals.withColumn("_all", F.lit(0))
    key_types = {f.name: f.dataType.simpleString() for f in vals.schema.fields if f.name in keys}
    state_schema = ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["t long", "lo double", "hi double"])
    counts = {tuple(r[k] for k in keys): r["n"]
              for r in vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()}
    # target ranks -> [lower bound (incl.), upper bound (excl.), values below the range]
    state: dict[tuple, list] = {}
    for key, n in counts.items():
        for q in qs:
            h = (n - 1) * q
            for t in {math.floor(h), math.ceil(h)}:
                state[(key, t)] = [None, None, 0]
    found: dict[tuple, float] = {}
    first_round = True
    while state:
        rows = [(*key, t, lo, hi) for (key, t), (lo, hi, _) in state.items()]
        targets = spark.createDataFrame(rows, state_schema)
        in_range = vals.join(targets, keys).where(
            (F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("v") < F.col("hi"))))
        if first_round:
            # Every range starts unbounded, so its size is the group's count.
            sizes = {(key, t): counts[key] for key, t in state}
            first_round = False
        else:
            sizes = {(tuple(r[k] for k in keys), r["t"]): r["c"]
                     for r in in_range.groupBy(*keys, "t").agg(F.count(F.lit(1)).alias("c")).collect()}
        small = [s for s in state if sizes.get(s, 0) <= SMALL_ENOUGH]
        if small:
            wanted = spark.createDataFrame([(*key, t, t - state[(key, t)][2] + 1) for key, t in small],
                                           ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["t long", "r long"]))
            w = Window.partitionBy(*keys, "t").orderBy("v")
            ranked = in_range.join(wanted, [*keys, "t"]).withColumn("_rn", F.row_number().over(w))
            for r in ranked.where(F.col("_rn") == F.col("r")).select(*keys, "t", "v").collect():
                found[(tuple(r[k] for k in keys), r["t"])] = r["v"]
            for s in small:
                state.pop(s)
        if not state:
            break
        probs = F.array(*[F.lit(i / NARROW_BUCKETS) for i in range(1, NARROW_BUCKETS)])
        big = in_range.join(spark.createDataFrame([(*key, t) for key, t in state],
                                                  ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["t long"])),
                            [*keys, "t"])
        stats = {(tuple(r[k] for k in keys), r["t"]): r
                 for r in big.groupBy(*keys, "t").agg(
                     F.min("v").alias("mn"), F.max("v").alias("mx"),
                     F.percentile_approx("v", probs, 10_000).alias("b")).collect()}
        edges = {}
        for s, r in stats.items():
            if r["mn"] == r["mx"]:
                found[s] = r["mn"]
                state.pop(s)
            else:
                # The edge just above the minimum gives the values equal to it a bucket of their own, so
                # a range whose mass sits on its smallest value still shrinks every round.
                edges[s] = sorted(set(float(b) for b in r["b"]) | {math.nextafter(float(r["mn"]), math.inf)})
        if not state:
            break
        edge_df = spark.createDataFrame([(*key, t, edges[(key, t)]) for key, t in state],
                                        ", ".join([f"`{k}` {key_types[k]}" for k in keys]
                                                  + ["t long", "edges array<double>"]))
        bucket = F.size(F.filter("edges", lambda e: e <= F.col("v")))
        per_bucket: dict[tuple, list] = {}
        for r in big.join(edge_df, [*keys, "t"]).groupBy(*keys, "t", bucket.alias("bk")).agg(
                F.count(F.lit(1)).alias("c")).collect():
            per_bucket.setdefault((tuple(r[k] for k in keys), r["t"]), []).append((r["bk"], r["c"]))
        for s in list(state):
            lo, hi, below = state[s]
            bounds = edges[s]
            before = below
            for bk, cnt in sorted(per_bucket.get(s, [])):
                if s[1] < before + cnt:
                    new_lo = bounds[bk - 1] if bk > 0 else lo
                    new_hi = bounds[bk] if bk < len(bounds) else hi
                    state[s] = [new_lo, new_hi, before]
                    break
                before += cnt
    out = []
    for key, n in counts.items():
        for q in qs:
            h = (n - 1) * q
            lo, hi = math.floor(h), math.ceil(h)
            v_lo, v_hi = found[(key, lo)], found[(key, hi)]
            out.append((*key, q, v_lo + (h - lo) * (v_hi - v_lo)))
    schema = ", ".join([f"`{k}` {key_types[k]}" for k in keys] + ["q double", "value double"])
    result = spark.createDataFrame(out, schema)
    return result.drop("_all") if not by else result
