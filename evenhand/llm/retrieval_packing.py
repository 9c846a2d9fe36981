"""Packing documents into token windows next to their lexical neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from evenhand.llm.common import stored
from evenhand.llm.tokens import tokenize

#: Tokens that one shard of the index holds at least, unless its task ends before.
SHARD_TOKENS = 2_000_000
#: The rarest terms of a seed that are looked up.
QUERY_TERMS = 12
SATURATION, LENGTH_SHARE = 1.2, 0.75


def document_frequencies(tokenized: DataFrame) -> tuple[np.ndarray, int, float]:
    """In how many documents each token id stands, the number of documents and their mean length.

    One number per entry of the vocabulary, whatever the corpus size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, total = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_py(), "<u4")
                documents, total = documents + 1, total + len(own)
                own = np.unique(own)
                if own[-1] >= len(held):
                    held = np.append(held, np.zeros(int(own[-1]), np.int64))
                held[own] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, [-1, -2]).astype(np.int64)),
                                          pa.array(np.append(held[found], [documents, total]))], names=["token", "n"])

    counts = tokenized.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    n = dict(counts.toPandas().itertuples(index=False))
    documents, total = int(n.pop(-1, 0)), int(n.pop(-2, 0))
    held = np.zeros(max(n, default=0) + 1, np.int64)
    held[list(n)] = list(n.values())
    return held, documents, total / max(1, documents)


class Shard:
    """A BM25 index over some documents, from which taken documents disappear."""

    def __init__(self, documents: list[tuple[object, np.ndarray]], rarity: np.ndarray, mean_length: float):
        self.documents = documents
        lengths = np.array([len(ids) for _, ids in documents])
        size = len(documents)
        key = np.concatenate([ids.astype(np.int64) * size + k for k, (_, ids) in enumerate(documents)])
        key.sort()
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        often = np.diff(np.append(first, len(key)))
        term, self.holder = np.divmod(key[first], size)
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths[self.holder] / mean_length)
        self.weight = rarity[term] * often * (SATURATION + 1) / (often + norm)
        self.start = np.searchsorted(term, np.arange(len(rarity) + 1))
        # Each document's rarest terms that another document of the shard holds too.
        other = self.start[term + 1] - self.start[term] > 1
        order = np.lexsort((-rarity[term[other]], self.holder[other]))
        self.terms = term[other][order]
        self.terms_start = np.searchsorted(self.holder[other][order], np.arange(size + 1))
        self.free = np.ones(size, bool)
        self.next_free = 0

    def take_any(self) -> int | None:
        while self.next_free < len(self.free) and not self.free[self.next_free]:
            self.next_free += 1
        return self.next_free if self.next_free < len(self.free) else None

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents by falling BM25 score for the seed, then the others in their order.

        Repeats of the seed itself wait, so that no window holds the same document twice while others are left.
        """
        low = self.terms_start[seed]
        terms = self.terms[low:min(low + QUERY_TERMS, self.terms_start[seed + 1])]
        if len(terms):
            spans = [slice(self.start[t], self.start[t + 1]) for t in terms]
            holders = np.concatenate([self.holder[s] for s in spans])
            score = np.bincount(holders, np.concatenate([self.weight[s] for s in spans]), len(self.free))
            score[~self.free] = 0
            found = np.flatnonzero(score)
            own = self.documents[seed][0]
            for k in found[np.argsort(-score[found], kind="stable")].tolist():
                if self.documents[k][0] != own:
                    yield k
        while (k := self.take_any()) is not None:
            yield k

    def order(self, window: int, filled: int) -> Iterator[int]:
        """All documents: each seed, then the neighbours that fill its window; the one that is cut seeds the next."""
        seed = self.take_any()
        while seed is not None:
            if self.free[seed]:
                self.free[seed] = False
                filled += len(self.documents[seed][1])
                yield seed
            place, last = filled // window, None
            for k in self.neighbours(seed):
                self.free[k] = False
                filled += len(self.documents[k][1])
                last = k
                yield k
                if filled // window != place:
                    break
            seed = last


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens: the id, ``start``, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every document becomes its token ids and ``end_id``. Rarity of terms is counted over all documents. Each
    task then indexes its documents shard by shard with BM25; from a seed on, the best unused neighbours fill
    the window, the last one is cut, and its rest opens the next window. So only a task's very last window
    stays open; it is cut into sequences with a power of two of tokens, which need no padding.

    ``ids`` are little-endian unsigned 32-bit numbers. A null text counts as empty and is one token. Rows that
    repeat an id are packed one by one, in different windows where possible. An empty table gives no pieces.
    """
    tokenized = stored(tokenize(docs, id_col, text_col, tokenizer_file, end_id), "token_ids")
    held, documents, mean_length = document_frequencies(tokenized)
    rarity = docs.sparkSession.sparkContext.broadcast(np.log1p((documents - held + 0.5) / (held + 0.5)))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.DataType, list[tuple[object, np.ndarray]]]]:
        waiting, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("id").to_pylist(), batch.column("ids"), strict=True):
                waiting.append((doc_id, np.frombuffer(ids.as_py(), "<u4")))
                size += len(waiting[-1][1])
                if size >= SHARD_TOKENS:
                    yield batch.schema.field("id").type, waiting
                    waiting, size = [], 0
        if waiting:
            yield batch.schema.field("id").type, waiting

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() << 32, 0
        open_pieces: list[tuple] = []  # of the window that is not full yet
        for id_type, documents in shards(batches):
            shard, pieces = Shard(documents, rarity.value, mean_length), []
            for k in shard.order(window, offset):
                doc_id, ids = documents[k]
                start = 0
                while start < len(ids):
                    length = min(window - offset, len(ids) - start)
                    open_pieces.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset))
                    start, offset = start + length, offset + length
                    if offset == window:
                        pieces += open_pieces
                        sequence, offset, open_pieces = sequence + 1, 0, []
            yield from _batches(pieces, id_type)
        if open_pieces:
            yield from _batches(_powers_of_two(open_pieces, offset, sequence), id_type)

    out = (StructType([tokenized.schema["id"]]).add("start", LongType()).add("length", LongType()).add("ids", BinaryType())
           .add("doc_tokens", LongType()).add("sequence_id", LongType()).add("offset", LongType()))
    return tokenized.mapInArrow(run, out).withColumnRenamed("id", id_col)


def _batches(pieces: list[tuple], id_type: pa.DataType, rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    for at in range(0, len(pieces), rows):
        columns = zip(*pieces[at:at + rows], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _powers_of_two(pieces: list[tuple], total: int, sequence: int) -> list[tuple]:
    """The pieces of a window with ``total`` tokens, cut again into sequences of a power of two of tokens."""
    out, room, offset = [], 0, 0
    for doc_id, start, length, ids, doc_tokens, _, _ in pieces:
        while length:
            if not room:
                room, offset = 1 << (total.bit_length() - 1), 0
                total -= room
            part = min(room, length)
            out.append((doc_id, start, part, ids[:4 * part], doc_tokens, sequence, offset))
            start, length, ids, room, offset = start + part, length - part, ids[4 * part:], room - part, offset + part
            sequence += not room
    return out
