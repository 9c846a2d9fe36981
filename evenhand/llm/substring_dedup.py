"""Substring dedup: passages of many words that stand in an earlier document, revealed by recompression."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.common import WordNames, slices, stored, words_of
from evenhand.llm.recompression import Symbols, parse, window_names


def _named(texts: list[str | None], memory: WordNames) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, all their names in one row, and where each text's names start."""
    words = [words_of(t) for t in texts]
    starts = np.append(0, np.cumsum([len(w) for w in words], dtype=np.int64))
    names = np.concatenate([memory.of(w) for w in words]) if words else np.zeros(0, np.uint64)
    return words, names, starts


def _cover(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """How many of the ranges [low, high] hold each of the positions below ``size``."""
    fits = (low <= high) & (high >= 0) & (low < size)
    steps = np.bincount(np.maximum(low[fits], 0), minlength=size + 1)[:size + 1].astype(np.int64)
    return np.cumsum(steps - np.bincount(np.minimum(high[fits], size - 1) + 1, minlength=size + 1))[:size]


def _window_symbols(names: np.ndarray, starts: np.ndarray, width: int) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """The symbols that some window decides alone, the windows' validity, and those without such a symbol.

    A window [s, s + width) decides a symbol when all words that decided it lie inside. Windows without one
    (long periodic stretches) are found by their own name instead.
    """
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    all_symbols = parse(names, doc)
    inner = all_symbols.high - all_symbols.low <= width
    symbols = Symbols(*(x[inner] for x in (all_symbols.name, all_symbols.doc, all_symbols.low, all_symbols.high)))
    valid = np.arange(len(names)) + width <= starts[1:][doc]
    held = _cover(symbols.high - width, symbols.low, len(names))
    return symbols, valid, valid & (held == 0)


def _parsed(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordNames()
        for batch in slices(batches, "text"):
            words, names, starts = _named(batch.column("text").to_pylist(), memory)
            symbols, _, bare = _window_symbols(names, starts, width)
            long = np.diff(starts) >= width
            keep = long[symbols.doc]
            at = np.flatnonzero(bare)
            name = np.concatenate([symbols.name[keep], window_names(names, width, 0)[at]])
            doc = np.concatenate([symbols.doc[keep], np.searchsorted(starts, at, "right") - 1])
            order = np.lexsort((name, doc))
            name, doc = name[order], doc[order]
            new = np.append(True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1])) if len(name) else np.zeros(0, bool)
            name, doc = name[new].view(np.int64), doc[new]
            offsets = np.searchsorted(doc, np.arange(len(words) + 1)).astype(np.int32)
            digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(starts)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(name))],
                names=["id", "n_words", "words_sha256", "symbols"])
    return run


def _candidate_windows(width: int):
    """Windows all of whose own symbols are shared with another document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordNames()
        for batch in slices(batches, "text"):
            _, names, starts = _named(batch.column("text").to_pylist(), memory)
            if len(names) < width:
                continue
            symbols, valid, bare = _window_symbols(names, starts, width)
            shared = batch.column("shared")
            known = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(shared.offsets.to_numpy()))
            marks = np.unique(known ^ (owner.astype(np.uint64) << np.uint64(40)))
            lone = ~np.isin(symbols.name ^ (symbols.doc.astype(np.uint64) << np.uint64(40)), marks)
            broken = _cover(symbols.high[lone] - width, symbols.low[lone], len(names)) > 0
            first, second = window_names(names, width, 0), window_names(names, width, 1)
            at = np.flatnonzero(valid & ~broken)
            doc = np.searchsorted(starts, at, "right") - 1
            own = ~bare[at] | np.isin(first[at] ^ (doc.astype(np.uint64) << np.uint64(40)), marks)
            at, doc = at[own], doc[own]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(at - starts[doc]),
                 pa.array(first[at].view(np.int64)), pa.array(second[at].view(np.int64))],
                names=["id", "at", "k1", "k2"])
    return run


def _without(width: int):
    """Each text without the words that the windows at ``starts`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, removed = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                words = words_of(text)
                at = starts.values.to_numpy()
                gone = _cover(at, at + width - 1, len(words)) > 0
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                            .decode("utf-8", "surrogatepass"))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 50) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed``, ``words_sha256`` and, where words go, ``kept_text``.

    A word goes when it lies in a window of ``width`` consecutive words that also stands in a document with a
    smaller id. ``kept_text`` joins the other words by one blank; it is null where nothing goes.
    ``words_sha256`` is the digest of all words joined by one blank.

    1. Every document is parsed by recompression; the digest of all its words names it as a whole. Of
       documents with the same words only the first is looked into: the others go entirely.
    2. Symbols that stand in two documents are counted out by name, never paired. A window can repeat only if
       all symbols that it decides alone are shared.
    3. Only those windows are compared, each by a 128-bit name of all its words, with the smallest id that
       holds it.

    A null text has no words. Rows with a null id are never changed, nor do they take words from others.
    Rows that repeat an id are read as one document. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    parsed = stored(rows.mapInArrow(
        _parsed(width), f"id {id_type}, n_words long, words_sha256 string, symbols array<long>"), "parsed_documents")
    long = parsed.where((F.col("n_words") >= width) & F.col("id").isNotNull())
    whole = (long.groupBy("words_sha256").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").select("words_sha256", "first"))
    copies = stored(long.select("id", "words_sha256").join(whole, "words_sha256").where("id > first").select("id"),
                    "repeated_documents")
    holders = (long.join(copies, "id", "left_anti").select("id", F.explode("symbols").alias("symbol")))
    # Counted keys are stored before they are joined: only then can Spark split a key that many rows hold.
    shared = stored(holders.groupBy("symbol").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first < last").select("symbol"), "shared_symbols")
    by_document = holders.join(shared, "symbol").groupBy("id").agg(F.collect_set("symbol").alias("shared"))
    candidates = stored(rows.join(by_document, "id"), "candidate_documents")
    windows = stored(candidates.mapInArrow(_candidate_windows(width), f"id {id_type}, at long, k1 long, k2 long"),
                     "candidate_windows")
    first = stored(windows.groupBy("k1", "k2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                   .where("first < last").select("k1", "k2", "first"), "repeated_windows")
    repeats = (windows.join(first, ["k1", "k2"]).where("id > first")
               .groupBy("id").agg(F.collect_set("at").alias("starts")))
    changed = (candidates.select("id", "text").join(repeats, "id")
               .mapInArrow(_without(width), f"id {id_type}, n_removed long, kept_text string")
               .dropDuplicates(["id"]))
    changes = changed.unionByName(copies.distinct().select("id", F.lit(None).cast("long").alias("n_removed"),
                                                           F.lit("").alias("kept_text")))
    return parsed.drop("symbols").join(changes, "id", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("kept_text").isNull(), 0).otherwise(F.coalesce("n_removed", "n_words")).alias("n_removed"),
        "words_sha256", "kept_text")
