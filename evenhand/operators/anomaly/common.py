"""Shared pieces of the anomaly detectors.

Every detector takes rows (key, by..., x) where ``x`` is an array<double> of
features and ``by`` names optional group columns: one model is fitted per
group in the same pass, which is how the model search fits one detector per
cross-validation fold at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS_SCHEMA = "g string, n long, payload array<double>"


def as_points(df: DataFrame, key: str, features: str | Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(key, by..., x) from a vector column or from numeric columns."""
    if isinstance(features, str):
        x = vector_to_array(F.col(features))
    else:
        x = F.array(*[F.col(c).cast("double") for c in features])
    return df.select(key, *by, x.alias("x"))


def group_key(by: Sequence[str]):
    """A JSON text naming a row's group, usable as a plain string key."""
    if not by:
        return F.lit("[]")
    return F.to_json(F.array(*[F.col(c).cast("string") for c in by]))


def decode_group(g: str) -> tuple:
    return tuple(json.loads(g))


def partial_sums(df: DataFrame, by: Sequence[str], fn: Callable[[np.ndarray, pd.DataFrame], np.ndarray],
                 extra: Sequence[str] = ()) -> dict[str, tuple[int, np.ndarray]]:
    """Sum ``fn(X, rows)`` per group over all rows.

    Each partition adds up its own rows per group and emits one small row per
    group; the driver adds those, so what it receives is bounded by
    partitions x groups, never by the number of rows.
    """
    keyed = df.select(group_key(by).alias("g"), "x", *extra)

    def per_partition(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            for g, part in pdf.groupby("g"):
                xs = np.stack(part["x"].to_numpy()) if len(part) else np.zeros((0, 0))
                val = np.asarray(fn(xs, part), dtype=float).ravel()
                if g in acc:
                    acc[g][0] += len(part)
                    acc[g][1] += val
                else:
                    acc[g] = [len(part), val]
        if acc:
            yield pd.DataFrame({"g": list(acc), "n": [v[0] for v in acc.values()],
                                "payload": [v[1] for v in acc.values()]})

    out: dict[str, tuple[int, np.ndarray]] = {}
    for row in keyed.mapInPandas(per_partition, _SUMS_SCHEMA).collect():
        arr = np.asarray(row["payload"], dtype=float)
        if row["g"] in out:
            n, total = out[row["g"]]
            out[row["g"]] = (n + row["n"], total + arr)
        else:
            out[row["g"]] = (row["n"], arr)
    return out


def flag_by_contamination(scores: DataFrame, contamination: float, by: Sequence[str] = (),
                          score: str = "anomaly_score", exact: bool = True) -> DataFrame:
    """Flag rows whose score is strictly above the interpolated (1 - share) quantile of their group.

    ``exact`` finds the quantile by narrowing value ranges (memory bounded
    by a small range, not by a group's distinct scores); otherwise
    ``percentile_approx`` gives the cut in one pass.
    """
    from ..quantiles import grouped_quantiles
    q = 1.0 - contamination
    by = list(by)
    if exact:
        cuts = grouped_quantiles(scores, by, score, [q]).select(*by, F.col("value").alias("cut"))
    else:
        cuts = scores.groupBy(*by).agg(F.percentile_approx(score, q, 100_000).alias("cut"))
    if by:
        out = scores.join(cuts, by, "left")
    else:
        row = cuts.first()
        out = scores.withColumn("cut", F.lit(None if row is None else row["cut"]).cast("double"))
    return out.withColumn("is_outlier", F.coalesce(F.col(score) > F.col("cut"), F.lit(False)))
