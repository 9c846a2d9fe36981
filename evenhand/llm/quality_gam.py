"""Quality classifier: a generalised additive model with pairwise interactions over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

from evenhand.llm.common import named, slices

#: What a text is judged by. None of these depends on an id, a source or a language.
FEATURES = ("log_bytes", "log_words", "word_bytes", "distinct_words", "top_word", "upper", "digits", "marks",
            "line_breaks", "non_ascii", "byte_entropy", "distinct_lines", "line_words", "words_ending_in_mark",
            "capital_words", "long_words")

_UPPER = slice(65, 91)
_LOWER = slice(97, 123)
_DIGIT = slice(48, 58)
_MARKS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def text_features(text: str | None) -> np.ndarray:
    """The statistics of one whole text, in the order of ``FEATURES``; a null text counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    n, m = max(1, len(data)), max(1, len(words))
    held = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = held[held > 0] / n
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    letters = max(1, int(held[_UPPER].sum() + held[_LOWER].sum()))
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), (len(data) - held[32]) / m, len(counts) / m,
        max(counts.values(), default=0) / m, held[_UPPER].sum() / letters, held[_DIGIT].sum() / n,
        held[_MARKS].sum() / n, held[10] / m, held[128:].sum() / n, -(share * np.log2(share)).sum(),
        len(set(lines)) / len(lines), m / len(lines),
        sum(n for w, n in counts.items() if not (w[-1:].isalnum() or w[-1] >= 128)) / m,
        sum(n for w, n in counts.items() if w[:1].isupper()) / m,
        sum(n for w, n in counts.items() if len(w) > 12) / m], np.float32)


@dataclass
class AdditiveModel:
    """``intercept``, one lookup table per feature and one per chosen pair of features.

    ``edges`` are the bin bounds of the feature tables, ``coarse`` those of the pair tables.
    """

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1: bins looked up and added."""
        total = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], features[:, k], "right")]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[np.searchsorted(self.coarse[i], features[:, i], "right"),
                           np.searchsorted(self.coarse[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _leaf(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    return gradient / (weight + ridge)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """The values of a tree over one feature's bins, from the sums of gradients and weights in each."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    out = np.full(len(gradient), _leaf(g[-1], w[-1], ridge))
    if depth == 0 or len(gradient) < 2:
        return out
    gain = g[:-1] ** 2 / (w[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + ridge)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], ridge, depth - 1),
                           _shallow_tree(gradient[cut:], weight[cut:], ridge, depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """The best cut of a pair's bins into four quadrants: their values, and the gain."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    parts = [(t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
              t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1]) for t in (g, w)]
    gain = sum(a ** 2 / (b + ridge) for a, b in zip(*parts, strict=True))
    if not gain.size:
        return np.zeros_like(gradient), 0.0
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = [_leaf(a[i, j], b[i, j], ridge) for a, b in zip(*parts, strict=True)]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return out, float(gain[i, j])


def fit_additive_model(features: np.ndarray, labels: np.ndarray, bins: int = 64, coarse_bins: int = 8,
                       rounds: int = 150, rate: float = 0.1, most_pairs: int = 8, ridge: float = 5.0) -> AdditiveModel:
    """Boosting in turn: each round, each feature gets one shallow tree on what all tables leave over.

    Then the ``most_pairs`` pairs of features whose quadrants explain most of the rest get tables the same way.
    """
    n, width = features.shape
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if n else 0.5
    edges = [_edges(features[:, k], bins) if n else np.zeros(0) for k in range(width)]
    coarse = [_edges(features[:, k], coarse_bins) if n else np.zeros(0) for k in range(width)]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [], [])
    if not n:
        return model
    at = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(edges)]
    total = np.full(n, model.intercept)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            gradient, weight = rest()
            step = rate * _shallow_tree(np.bincount(at[k], gradient, len(table)), np.bincount(at[k], weight, len(table)), ridge)
            table += step
            total += step[at[k]]
    places = [np.searchsorted(e, features[:, k], "right") for k, e in enumerate(coarse)]

    def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cell = places[i] * shape[1] + places[j]
        return tuple(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in rest())

    gains = {(i, j): _quadrants(*sums(i, j), ridge)[1] for i in range(width) for j in range(i)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:most_pairs]
    model.pair_tables = [np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables, strict=True):
            step = rate * _quadrants(*sums(i, j), ridge)[0]
            table += step
            total += step[places[i], places[j]]
    return model


def _map_features(model: AdditiveModel | None, text_at: int):
    """``text_at`` is the text's place in the row. It is read there, so each text travels to Python once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda b: b.column(0).field(text_at)):
            found = np.stack([text_features(t) for t in batch.column(0).field(text_at).to_pylist()])
            value = pa.array(list(found), pa.list_(pa.float32())) if model is None else pa.array(model.score(found))
            yield pa.RecordBatch.from_arrays([batch.column(0), value], names=["row", "value"])
    return run


def _with_value(docs: DataFrame, row_cols: list[str], text_col: str, model: AdditiveModel | None) -> DataFrame:
    rows = docs.select(F.struct(*map(named, row_cols)).alias("row"))
    kind = ArrayType(FloatType()) if model is None else DoubleType()
    return rows.mapInArrow(_map_features(model, row_cols.index(text_col)), StructType([rows.schema["row"]]).add("value", kind))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", most_rows: int = 20_000) -> AdditiveModel:
    """Fit on the texts that ``labels`` marks 0 or 1; rows with a null label or id are left out.

    At most ``most_rows`` labelled rows are used, those with the smallest hashed ids, so the sample is the same
    on every run. Their features are computed where the texts are; only these few numbers per row reach the
    driver. Without any labelled row the model scores 0.5.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    rows = _with_value(texts, ["_id", "_label", "_text"], "_text", None).select("row._id", "row._label", "value").toPandas()
    rows = rows.sort_values(["_id", "_label"], kind="stable")
    features = np.stack(rows["value"]) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit_additive_model(features.astype(np.float64), rows["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row`` with its ``score``, the probability of label 1.

    Null texts count as empty. Repeated rows each get the same score. Columns may have any names, ``score`` and
    ``row`` among them. An empty table gives an empty result.
    """
    return _with_value(docs, docs.columns, text_col, model).withColumnRenamed("value", "score")
