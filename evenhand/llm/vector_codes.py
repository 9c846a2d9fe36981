"""Short codes for vectors: each part is named by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import stored
from evenhand.llm.vectors import matrix, summed

#: Entries must stay below this, so that squared distances are exact in floating point.
LIMIT = 1 << 22

_STATE = ["row", "x", "entry", "bound", "stamp"]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """From each point to each entry; whole numbers without rounding."""
    p, e = points.astype(float), entries.astype(float)
    return (p ** 2).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e ** 2).sum(axis=1)


def nearest(points: np.ndarray, history: list[np.ndarray], entry: np.ndarray, bound: np.ndarray,
            stamp: np.ndarray) -> np.ndarray:
    """Move points to their nearest entry of the newest codebook; returns the squared distances.

    ``history`` holds the part's codebook of every round. ``bound`` is a distance that no entry but the point's
    own one came nearer than in round ``stamp``. By now such an entry can have come nearer by as much as it has
    moved since then in all, which is never more than its steps added up, and often less. Only points whose own
    entry is not surely the nearest are compared with all entries. ``entry``, ``bound`` and ``stamp`` change in place.
    """
    now = history[-1]
    own = ((points - now[entry]) ** 2).sum(axis=1)
    least = np.full(len(points), -1.0)
    for k in np.unique(stamp[stamp >= 0]):
        some = np.flatnonzero(stamp == k)
        moved = np.sqrt(((now - history[k]) ** 2).sum(axis=1).astype(float))
        furthest = int(moved.argmax())
        second = np.delete(moved, furthest).max(initial=0.0)
        least[some] = bound[some] - np.where(entry[some] == furthest, second, moved[furthest])
    # The margin is far above the rounding of the roots.
    open_points = np.flatnonzero(np.sqrt(own.astype(float)) >= least * (1 - 1e-9))
    for some in np.array_split(open_points, len(open_points) // 8192 + 1):
        far = squared_distances(points[some], now)
        entry[some] = far.argmin(axis=1)  # the lower index of equals
        own[some] = far[np.arange(len(some)), entry[some]]
        far[np.arange(len(some)), entry[some]] = np.inf
        bound[some] = np.sqrt(far.min(axis=1, initial=np.inf))
        stamp[some] = len(history) - 1
    return own


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.reshape(-1))


def compress_vectors(vectors: DataFrame, order: str, parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of whole-number vectors, and the codebooks as an array by part, entry and place.

    ``vectors`` has ``row`` and ``x``. The result has ``row``, ``codes`` (an entry's number per part) and
    ``error``, the squared distances to the entries in all. Codebooks start as the vectors whose field ``order``
    is smallest (nulls last, ties by vector). Each round assigns all parts and then moves every entry to the mean
    of its parts, rounded down; an entry without parts stays. Means are of exact sums, so reruns agree.

    Each round writes its assignments with their bounds to the shared folder; the driver gets one sum per
    codebook number. Fewer rows than ``entries`` give smaller codebooks, an empty table an empty result. Lengths
    that ``parts`` does not divide, and numbers from 2^22 on, are errors.
    """
    field = F.col(f"row.`{order}`")
    first = vectors.select("x", field.alias("place")).orderBy(F.col("place").asc_nulls_last(), "x").limit(entries).collect()
    start = np.array([r["x"] for r in first], np.int64).reshape(len(first), len(first[0]["x"]) if first else 0)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} entries have no {parts} equal parts")
    width = start.shape[1] // parts
    history = [start.reshape(len(first), parts, width).transpose(1, 0, 2)]
    state = vectors.select("row", "x", *(F.array_repeat(F.lit(v), parts).alias(name) for name, v in
                                         (("entry", 0), ("bound", -1.0), ("stamp", -1))))

    def assigned(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = matrix(batch.column("x"))
                if np.abs(x).max(initial=0) >= LIMIT:
                    raise OverflowError(f"vector entries reach {LIMIT}")
                entry, bound, stamp = (matrix(batch.column(name)).copy() for name in _STATE[2:])
                error = np.zeros(len(x), np.int64)
                for k in range(parts):
                    own = [np.ascontiguousarray(column[:, k]) for column in (entry, bound, stamp)]
                    error += nearest(x[:, k * width:(k + 1) * width], [b[k] for b in books], *own)
                    entry[:, k], bound[:, k], stamp[:, k] = own
                yield pa.record_batch([batch.column("row"), batch.column("x"), _lists(entry), _lists(bound), _lists(stamp),
                                       pa.array(error)], names=[*_STATE, "error"])

        return rows.select(*_STATE).mapInArrow(run, rows.select(*_STATE).schema.add("error", "long"))

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        """Per part and entry: the sum of its parts, and their number."""
        x, entry = matrix(batch.column("x")), matrix(batch.column("entry"))
        out = np.zeros((parts, len(first), width + 1), np.int64)
        for k in range(parts):
            np.add.at(out[k, :, :width], entry[:, k], x[:, k * width:(k + 1) * width])
            out[k, :, width] = np.bincount(entry[:, k], minlength=len(first))
        return out.reshape(-1)

    for _ in range(rounds if len(first) else 0):
        state = stored(assigned(state, history), "vector_codes")
        found = summed(state.select("x", "entry"), sums).reshape(parts, len(first), width + 1)
        used = found[:, :, width:] > 0
        history = [*history, np.where(used, found[:, :, :width] // np.maximum(found[:, :, width:], 1), history[-1])]
    return assigned(state, history).select("row", F.col("entry").alias("codes"), "error"), history[-1]
