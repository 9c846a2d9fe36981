"""What the vector operators share: whole-number vectors and sums over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str, steps: int, shift: int = 0) -> DataFrame:
    """``row`` and ``x``, each entry c as floor(steps * c) + shift. Sums of whole numbers do not depend on their order.

    Rows whose vector is null, or holds a null, NaN or infinite entry, go.
    """
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    named = rows.select(F.struct("*").alias("row"), F.col(vector_col).cast("array<double>").alias("x"))
    return named.where(F.col("x").isNotNull() & finite).select(
        "row", F.transform("x", lambda c: F.floor(c * steps) + F.lit(shift)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column as rows; they must be equally long."""
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, kernel: Callable[[pa.RecordBatch], np.ndarray], kind: str = "long") -> np.ndarray:
    """The sum of what ``kernel`` returns for every batch. Tasks send one row per number that is not 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(kernel(b) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            at = np.append(np.flatnonzero(total[:-1]), len(total) - 1)
            yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "value"])

    found = rows.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(found["at"].max()) + 1 if len(found) else 0, np.int64 if kind == "long" else float)
    out[found["at"].to_numpy(np.int64)] = found["value"].to_numpy()
    return out
