"""Document fingerprints from improbable byte windows in chained Bloom filters."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from evenhand.llm.common import mix, slices

#: Bytes in a window, and how many neighbouring windows a chosen one must be rarer than.
WINDOW = 32
WINS = 8
#: A Bloom filter's bits, the bits set for a feature, and the features it takes before the next one starts.
FILTER_BITS = 2048
FEATURE_BITS = 5
FILTER_FEATURES = 160
#: Texts with fewer bytes have all their windows chosen.
SHORT = 4 * WINDOW

_LANES = 4096
#: Entropy is summed in whole steps, so that what a window takes and gives back cancels exactly: equal texts get equal
#: fingerprints wherever they stand.
_ENTROPY_STEPS = 4096
_TERMS = np.rint(_ENTROPY_STEPS * np.append(0, np.arange(1, WINDOW + 2) * np.log2(np.arange(1, WINDOW + 2)))).astype(np.int32)
_STEPS = np.diff(_TERMS)
_FILTER_BYTES = FILTER_BITS // 8
_BIT_COUNT = np.array([x.bit_count() for x in range(256)], np.uint8)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """The Shannon entropy, in bits times ``WINDOW``, of the bytes in the window from each position on.

    The data is cut into many equal lanes that slide together, one byte a step: every step adds a byte to each
    lane's counts and takes one away.
    """
    count = len(data) - WINDOW + 1
    lanes = max(1, min(_LANES, count // 256))
    length = -(-count // lanes)
    padded = np.append(data, np.zeros(lanes * length + WINDOW - len(data), np.uint8))
    columns = np.lib.stride_tricks.as_strided(padded, (length + WINDOW - 1, lanes), (1, length))
    columns = np.ascontiguousarray(columns).astype(np.intp)
    columns += np.arange(lanes, dtype=np.intp) * 256
    held = np.zeros(lanes * 256, np.intp)
    total = np.zeros(lanes, np.int32)
    out = np.empty((length, lanes), np.int32)
    for step, entering in enumerate(columns):
        now = held[entering]
        total += _STEPS[now]
        held[entering] = now + 1
        if step >= WINDOW - 1:
            start = step - WINDOW + 1
            out[start] = total
            leaving = columns[start]
            now = held[leaving] - 1
            total -= _STEPS[now]
            held[leaving] = now
    return (_TERMS[WINDOW] - out.T.reshape(-1)[:count]) / _ENTROPY_STEPS


def rare_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the chosen windows and their documents, for documents that stand one after the other.

    Few windows of a text hold many different bytes evenly, so high entropy is rare. In each stretch of
    ``WINDOW`` neighbouring windows the rarest wins (the first of equals); a window that wins ``WINS``
    stretches is chosen. ``starts`` has each document's first byte and the end.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    entropy = window_entropy(data)
    position = np.arange(len(entropy), dtype=np.int64)
    doc = np.searchsorted(starts, position, "right") - 1
    inside = position + WINDOW <= starts[doc + 1]
    # Rarity first, then the earlier position: one number to take the smallest of.
    rank = np.where(inside, (WINDOW * 8 - entropy) * _ENTROPY_STEPS, 1 << 21).astype(np.int64) << 32 | position
    span = 1
    while span < WINDOW:
        rank = np.minimum(rank[:-span], rank[span:])
        span *= 2
    winner = rank & 0xFFFFFFFF
    # Only stretches within one document count. A text without a winner has its rarest window chosen.
    whole = doc[:len(winner)] == doc[np.minimum(np.arange(len(winner)) + 2 * WINDOW - 2, len(doc) - 1)]
    wins = np.bincount(winner[whole], minlength=len(entropy))
    # In a short text every window counts.
    chosen = (wins >= WINS) | (np.diff(starts) < SHORT)[doc]
    held = np.bincount(doc[chosen & inside], minlength=len(starts) - 1)
    for d in np.flatnonzero((held == 0) & (np.diff(starts) >= WINDOW)):
        chosen[starts[d] + int(np.argmax(entropy[starts[d]:starts[d + 1] - WINDOW + 1]))] = True
    at = np.flatnonzero(chosen & inside)
    return at, doc[at]


def feature_names(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit name of the bytes of each chosen window."""
    if not len(at):
        return np.zeros(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    parts = np.ascontiguousarray(windows).view("<u8")
    name = parts[:, 0]
    for k in range(1, parts.shape[1]):
        name = mix(name, parts[:, k])
    return name


def digests(texts: list[bytes]) -> list[bytes]:
    """The chained Bloom filters of each text, one after the other, as bytes.

    Each filter is led by a byte with the number of its features. A text shorter than a window is one
    feature, padded with zero bytes. The digest of an empty text is empty.
    """
    padded = [t + bytes(WINDOW - len(t)) if 0 < len(t) < WINDOW else t for t in texts]
    starts = np.append(0, np.cumsum([len(t) for t in padded], dtype=np.int64))
    data = np.frombuffer(b"".join(padded), np.uint8)
    at, doc = rare_windows(data, starts)
    names = feature_names(data, at)
    # A window that stands in the text again adds no bit; it would only fill the filter's count.
    order = np.lexsort((names, doc))
    new = np.ones(len(order), bool)
    new[1:] = (names[order][1:] != names[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    keep = np.sort(order[new])
    names, doc = names[keep], doc[keep]
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    filters = -(-np.diff(first) // FILTER_FEATURES)
    base = np.append(0, np.cumsum(filters))
    link = base[doc] + (np.arange(len(doc)) - first[doc]) // FILTER_FEATURES
    bits = np.zeros(base[-1] * FILTER_BITS, bool)
    for k in range(FEATURE_BITS):
        bits[link * FILTER_BITS + (names >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    chain = np.empty((base[-1], 1 + _FILTER_BYTES), np.uint8)
    chain[:, 0] = np.bincount(link, minlength=base[-1])
    chain[:, 1:] = np.packbits(bits.reshape(-1, FILTER_BITS), axis=1)
    return [chain[a:b].tobytes() for a, b in zip(base, base[1:], strict=False)]


def likeness(a: bytes, b: bytes) -> float:
    """0 to 1: the bits that two digests share beyond chance, over the most that they could share.

    Each filter of the shorter chain counts with its best partner in the other, weighted by its features.
    Equal digests are 1 alike; an empty one is like no other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = sorted((np.frombuffer(x, np.uint8).reshape(-1, 1 + _FILTER_BYTES) for x in (a, b)), key=len)
    ones = [_BIT_COUNT[x[:, 1:]].sum(axis=1, dtype=np.int64) for x in (short, long)]
    score = 0.0
    for own, bits in zip(short, ones[0], strict=True):
        shared = _BIT_COUNT[own[1:] & long[:, 1:]].sum(axis=1, dtype=np.int64)
        chance, most = bits * ones[1] / FILTER_BITS, np.minimum(bits, ones[1])
        score += own[0] * float(np.max(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1)))
    return score / float(short[:, 0].sum())


def fingerprints(rows: DataFrame, id_col: str, text_cols: Sequence[str]) -> DataFrame:
    """Each row's id, ``<column>_fingerprint`` of each text column, and ``<column>_likeness`` to the first one.

    Fingerprints are base64 text; equal texts have equal ones. A null text counts as empty: its fingerprint is
    empty, like that of another empty text and no other. Texts of any length are read whole. Rows are
    independent, so repeated ids and an empty table need no care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t0"):
            columns = [digests([(t or "").encode("utf-8", "surrogatepass") for t in batch.column(f"t{k}").to_pylist()])
                       for k in range(len(text_cols))]
            alike = [[likeness(a, b) for a, b in zip(columns[0], other, strict=True)] for other in columns[1:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([base64.b64encode(d).decode("ascii") for d in c], pa.string()) for c in columns),
                 *(pa.array(x, pa.float64()) for x in alike)], names=names)

    names = [id_col, *(f"{c}_fingerprint" for c in text_cols), *(f"{c}_likeness" for c in text_cols[1:])]
    texts = rows.select(F.col(id_col).alias("id"), *(F.col(c).alias(f"t{k}") for k, c in enumerate(text_cols)))
    kinds = [texts.schema["id"].dataType, *[StringType()] * len(text_cols), *[DoubleType()] * (len(text_cols) - 1)]
    return texts.mapInArrow(run, StructType([StructField(n, k) for n, k in zip(names, kinds, strict=True)]))
