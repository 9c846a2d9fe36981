"""Bootstrap intervals of fairness gaps, resampling whole clusters of dependent rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fairness as fair

COUNTS = ["rows", "positives", "negatives", "tp", "fp"]
# How often a cluster is drawn into a resample: Poisson with mean 1, cut where the rest is below 1e-15.
_DRAWS = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def draw_counts(cluster: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """clusters x resamples: times each cluster is drawn. A cluster's draws depend on its hash and the seed only."""
    turns = (np.arange(resamples, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = cluster.astype(np.int64).view(np.uint64)[:, None] ^ turns
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_DRAWS, (x >> np.uint64(11)) / float(1 << 53), side="right")


def aod_intervals(rows: DataFrame, by: str, cluster: str, group: str, share: float = 0.95, resamples: int = 2000,
                  seed: int = 42) -> DataFrame:
    """(by, lower, upper): the central ``share`` of the AOD over resamples of each ``by`` value's clusters.

    ``rows`` has ``label`` and ``prediction``. Each resample draws every cluster a Poisson number of times, with
    all its rows, which for more than a few clusters equals drawing as many clusters as there are. The draws come
    from a hash, so tasks need not agree on anything: each adds up its own rows for all resamples, and only these
    sums are shuffled. Results do not depend on how the rows are partitioned.
    """
    y, p = F.col("label") == 1, F.col("prediction") == 1
    cells = rows.where(F.col(group).isNotNull()).groupBy(by, cluster, group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("positives"), F.count_if(~y).alias("negatives"),
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"))
    cells = cells.select(F.col(by).alias("by_value"), F.col(group).alias("group_value"),
                         F.xxhash64(by, cluster).alias("cluster"), *COUNTS)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                drawn = draw_counts(part["cluster"].to_numpy(), resamples, seed)
                for key, places in part.groupby(["by_value", "group_value"]).indices.items():
                    held = drawn[places].T @ part[COUNTS].to_numpy()[places]
                    sums[key] = sums.get(key, 0) + held
        for (by_value, group_value), held in sums.items():
            yield pd.DataFrame(held, columns=COUNTS).assign(
                by_value=by_value, group_value=group_value, resample=np.arange(resamples))

    kind = cells.schema["by_value"].dataType.simpleString()
    drawn = cells.mapInPandas(add_up, f"by_value {kind}, group_value string, resample int, " +
                              ", ".join(f"{c} long" for c in COUNTS))
    keys = ["by_value", "resample"]
    summed = drawn.groupBy(*keys, "group_value").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("rows > 0")
    gaps = fair.fairness_gaps(fair.rates_of_counts(summed, keys), keys)
    tail = (1 - share) / 2
    return gaps.groupBy(F.col("by_value").alias(by)).agg(
        F.percentile("aod", F.lit(tail)).alias("lower"), F.percentile("aod", F.lit(1 - tail)).alias("upper"))
