"""Whitening of embeddings: uncorrelated components of variance 1, by spectrum slicing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from evenhand.llm.common import stored
from evenhand.llm.spectrum_slicing import leading_eigenpairs
from evenhand.llm.vectors import matrix, summed


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors with ``sums``, falling ``values`` and their unit ``components`` as columns."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / self.trace if len(self.values) else self.values

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``: how far vectors lie from the mean, times ``n``, without rounding."""
        return x * self.n - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n @ self.components / np.sqrt(self.values)


def _cross_products(z: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns. Below 2^53 floating point is exact, and much faster."""
    if np.abs(z).max(initial=0) ** 2 * float(len(z)) < 2 ** 53:
        z = z.astype(float)
    return (z.T @ z).astype(np.int64)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector of column ``x`` once, as a stored table."""
    return stored(vectors.select("x").distinct(), "distinct_vectors")


def fit_whitening(distinct: DataFrame, most: int = 16) -> Whitening:
    """Fit on distinct whole-number vectors.

    The first pass finds the mean, the second one the products of what is left of it. All sums are of whole
    numbers, so the covariance is right to the last bit however the rows are dealt. The driver gets one square
    matrix. Components without variance are left out: there are fewer than ``most`` then, and none for an empty
    table or one distinct vector.
    """
    counted = summed(distinct, lambda b: np.append(matrix(b.column("x")).sum(axis=0), b.num_rows))
    if not len(counted):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums, n = counted[:-1], int(counted[-1])
    middle, size = sums // n, len(sums)

    def kernel(batch: pa.RecordBatch) -> np.ndarray:
        z = matrix(batch.column("x")) - middle
        return np.append(_cross_products(z).reshape(-1), 0)

    products = summed(distinct, kernel)[:-1].reshape(size, size).astype(object)
    rest = (sums - n * middle).astype(object)  # what the whole-number middle leaves, less than 1 per vector
    covariance = ((products * n - np.outer(rest, rest)) / n ** 2).astype(float)
    values, components = leading_eigenpairs(covariance, most)
    return Whitening(n, sums, values, components, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry of the distinct whitened vectors' covariance minus the identity, measured on the rows."""
    k = len(model.values)
    if not k:
        return 0.0

    def kernel(batch: pa.RecordBatch) -> np.ndarray:
        w = model.whiten(matrix(batch.column("x")))
        return np.append((w.T @ w).reshape(-1), batch.num_rows)

    found = summed(distinct, kernel, "double")
    return float(np.abs(found[:-1].reshape(k, k) / found[-1] - np.eye(k)).max())


def apply_whitening(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (``row``, ``x``) as ``row``, ``deviation`` and ``whitened``, one number per component.

    ``deviation`` is the squared length of ``n * x - sums``. It is exact; beyond 63 bits it is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("x"))
            away = model.offsets(x)
            if (away.astype(float) ** 2).sum(axis=1).max() >= 2 ** 63:
                raise OverflowError("a deviation needs more than 63 bits")
            white = model.whiten(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], white.reshape(-1))
            yield pa.record_batch([batch.column("row"), pa.array((away ** 2).sum(axis=1)), lists],
                                  names=["row", "deviation", "whitened"])

    schema = vectors.select("row").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    return vectors.select("row", "x").mapInArrow(run, schema)
