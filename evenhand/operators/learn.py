"""Training and scoring classifiers on prepared rows.

* Boosted trees with logistic loss (``boosting``) with the two dataset presets, and with early stopping on
  validation rows taken from training.
* A batched logistic regression that fits many models in the same passes
  over the rows: each model has its own membership mask (e.g. one
  cross-validation fold minus the rows a detector removed). Every Newton step
  is one pass; partitions sum gradients and Hessians per model, Spark adds the
  partial sums per model, and the driver solves one (d+1) x (d+1) system per
  model. This is what lets a search over hundreds of (candidate, fold) models
  run as a handful of jobs.

``fit_many`` and ``probability`` hide which of the two a search uses.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import Forest, Settings, fit_boosted_many

LEARNERS = ("boosted_trees", "logistic_regression")

# Boosted-tree settings per dataset.
PRESETS = {
    "bank": Settings(rounds=100, rate=0.3, depth=6),
    "credit": Settings(rounds=100, rate=0.005, depth=8, least_weight=3, rows=0.555, columns=0.7),
}
EARLY_STOPPING_ROUNDS = 3000
PATIENCE = 100


def _everyone(pdf: pd.DataFrame) -> np.ndarray:
    return np.ones((len(pdf), 1), bool)


def _array(df: DataFrame, features: str) -> Column:
    """Features as an array, whether they are one already or a vector."""
    return F.col(features) if df.schema[features].dataType.typeName() == "array" else vector_to_array(features)


def _shaped(df: DataFrame, key: str, features: str, label: str) -> DataFrame:
    return df.select(key, _array(df, features).alias("x"), F.col(label).cast("int").alias("label"))


def train_boosted(df: DataFrame, key: str, preset: str = "credit", seed: int = 42, features: str = "features",
                  label: str = "label") -> Forest:
    """Boosted trees with logistic loss and the dataset's preset settings."""
    return fit_boosted_many(_shaped(df, key, features, label), key, 1, _everyone, PRESETS[preset], seed=seed)[0]


def train_early_stopping(df: DataFrame, key: str, validation_share: float = 0.2, preset: str = "credit",
                         seed: int = 42, features: str = "features", label: str = "label",
                         max_rounds: int = EARLY_STOPPING_ROUNDS, patience: int = PATIENCE) -> Forest:
    """Boosted trees that stop after ``patience`` rounds without a better AUC on held-out training rows.

    Validation rows are a seeded hash share of the training rows; test rows are
    never used. The model keeps the trees up to its best round.
    """
    held = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1000)) < int(validation_share * 1000)
    rows = _shaped(df, key, features, label).withColumn("held", held)
    return fit_boosted_many(rows, key, 1, lambda pdf: ~pdf["held"].to_numpy(bool)[:, None],
                            PRESETS[preset]._replace(rounds=max_rounds, patience=patience), ["held"],
                            lambda pdf: pdf["held"].to_numpy(bool)[:, None], seed)[0]


def predict_scores(forest: Forest, df: DataFrame, features: str = "features") -> DataFrame:
    """The rows with ``prediction`` (0/1) and ``score`` (probability of class 1)."""
    arrays = vars(forest)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Forest.of(arrays)
        for x in batches:
            yield pd.Series(model.probability(np.stack(x)) if len(x) else np.zeros(0))

    return df.withColumn("score", score(_array(df, features))).withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))


def fit_many(rows: DataFrame, key: str, n_models: int, member: Callable[[pd.DataFrame], np.ndarray],
             learner: str = "logistic_regression", columns: list[str] | None = None, l2: float = 1.0,
             preset: str = "credit") -> np.ndarray:
    """``n_models`` models that ``member`` gives their rows to, along the first axis of an array."""
    if learner == "logistic_regression":
        return fit_logistic_many(rows, n_models, member, l2=l2, columns=columns)
    if learner != "boosted_trees":
        raise ValueError(f"learner must be one of {LEARNERS}")
    models = fit_boosted_many(rows, key, n_models, member, PRESETS[preset], columns or [])
    models[:] = [vars(m) for m in models]  # plain arrays travel to tasks
    return models


def probability(x: np.ndarray, models: np.ndarray) -> np.ndarray:
    """(rows x models) probabilities of class 1 under models from ``fit_many``."""
    if models.dtype != object:
        return logistic_probability(x, models.T)
    return np.stack([Forest.of(m).probability(x) for m in models], axis=1)


def _design(pdf: pd.DataFrame) -> np.ndarray:
    x = np.stack(pdf["x"].to_numpy()) if len(pdf) else np.zeros((0, 0))
    return np.hstack([np.ones((len(x), 1)), x])


def fit_logistic_many(rows: DataFrame, n_models: int, member: Callable[[pd.DataFrame], np.ndarray],
                      l2: float = 1.0, steps: int = 8, columns: list[str] | None = None) -> np.ndarray:
    """Weights (n_models x (d + 1), intercept first) of many L2 logistic regressions.

    ``rows`` has ``x`` (array<double>) and ``label``; ``member(batch)`` returns
    a boolean (rows x n_models) matrix telling which models train on which row.
    """
    cols = ["x", "label", *(columns or [])]
    data = rows.select(*cols)
    d = len(data.select("x").first()["x"]) + 1
    weights = np.zeros((n_models, d))
    spark = rows.sparkSession
    penalty = np.eye(d) * l2
    penalty[0, 0] = 0.0
    for _ in range(steps):
        shared = spark.sparkContext.broadcast(weights)

        def partial(batches):
            w = shared.value
            grad = np.zeros((n_models, d))
            hess = np.zeros((n_models, d, d))
            for pdf in batches:
                if pdf.empty:
                    continue
                x = _design(pdf)
                y = pdf["label"].to_numpy(dtype=float)
                mask = member(pdf)
                p = 1.0 / (1.0 + np.exp(-np.clip(x @ w.T, -35, 35)))
                for m in np.nonzero(mask.any(axis=0))[0]:
                    sel = mask[:, m]
                    xm, pm = x[sel], p[sel, m]
                    grad[m] += xm.T @ (y[sel] - pm)
                    hess[m] += (xm * (pm * (1 - pm))[:, None]).T @ xm
            yield pd.DataFrame({"m": np.arange(n_models),
                                "payload": [np.concatenate([grad[m], hess[m].ravel()]) for m in range(n_models)]})

        def total(key, pdf):
            return pd.DataFrame({"m": [int(pdf["m"].iloc[0])], "payload": [np.sum(np.stack(pdf["payload"]), axis=0)]})

        sums = (data.mapInPandas(partial, "m int, payload array<double>")
                .groupBy("m").applyInPandas(total, "m int, payload array<double>").collect())
        new = weights.copy()
        for r in sums:
            payload = np.asarray(r["payload"])
            g, h = payload[:d], payload[d:].reshape(d, d)
            g = g - penalty @ weights[r["m"]]
            step = np.linalg.lstsq(h + penalty + 1e-9 * np.eye(d), g, rcond=None)[0]
            new[r["m"]] = weights[r["m"]] + step
        shared.unpersist()
        if np.max(np.abs(new - weights)) < 1e-6:
            weights = new
            break
        weights = new
    return weights


def logistic_probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    design = np.hstack([np.ones((len(x), 1)), x])
    return 1.0 / (1.0 + np.exp(-np.clip(design @ w, -35, 35)))
