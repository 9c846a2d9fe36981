"""Token ids as binary files: every document compressed by itself with one shared dictionary.

A folder holds ``dictionary`` and ``shards``. A shard file is a row of blocks in the documents' order. A block is

* a header: mark, bytes of an id, shard number, tokens in the block, bytes of the index and of the frames, and the
  SHA-256 of the dictionary;
* the index, an Arrow stream with a document's ``id``, ``n_tokens`` and the place where its frame ends;
* the frames, one zstandard frame per document.

So one short document costs the index and its own frame. Spark's text writer puts a line end behind each block.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from evenhand.llm.tokens import tokenize, word_tokens
from evenhand.session import work_path

HEADER = "<8sQQQQQ32s"
MARK = b"TOKENIDS"
#: Bytes of frames in a block, unless one document needs more.
BLOCK_BYTES = 4_000_000
DICTIONARY_BYTES = 64_000
#: The dictionary is trained on about so many documents, at most twice as many, and on the start of each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2_000, 10_000
LEVEL = 3


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of what serialized documents share; too few to train on are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _packed(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _block(shard: int, width: int, documents: list[tuple[object, int, bytes]], id_type: pa.DataType, digest: bytes) -> bytes:
    ids, sizes, frames = zip(*documents, strict=True)
    ends = np.cumsum([len(f) for f in frames], dtype=np.int64)
    index = pa.record_batch([pa.array(ids, id_type), pa.array(sizes, pa.int64()), pa.array(ends)], names=["id", "n_tokens", "end"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as stream:
        stream.write_batch(index)
    written = sink.getvalue().to_pybytes()
    return b"".join([struct.pack(HEADER, MARK, width, shard, sum(sizes), len(written), int(ends[-1]), digest), written, *frames])


def write_token_files(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 1) -> str:
    """Write the token ids of every whole text, then ``end_id``, by ascending id; returns the new folder.

    A null text counts as empty and is one token. Null ids come last. Rows that repeat an id stay apart, ordered
    by their texts. An empty table gives shards without blocks.
    """
    folder = work_path(docs.sparkSession, "llm", "token_files")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    every = rows.count() // SAMPLE_DOCUMENTS + 1
    chosen = (rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(every)) == 0).limit(2 * SAMPLE_DOCUMENTS)
              .select("id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")))
    samples = [bytes(r.ids) for r in tokenize(chosen, "id", "text", tokenizer_file, end_id).select("ids").collect()]
    # Two bytes hold every id of a small vocabulary.
    width = 2 if max(word_tokens(tokenizer_file).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    shared = train_dictionary([_packed(s, width) for s in samples])
    digest = hashlib.sha256(shared).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, waiting, held = TaskContext.get().partitionId(), [], 0
        pack = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(shared)).compress
        for batch in batches:
            for doc_id, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                frame = pack(_packed(ids, width))
                waiting.append((doc_id, len(ids) // 4, frame))
                held += len(frame)
                if held >= BLOCK_BYTES:
                    yield pa.record_batch([pa.array([_block(shard, width, waiting, id_type(batch), digest)])], names=["block"])
                    waiting, held = [], 0
        if waiting:
            yield pa.record_batch([pa.array([_block(shard, width, waiting, id_type(batch), digest)])], names=["block"])

    def id_type(batch: pa.RecordBatch) -> pa.DataType:
        return batch.schema.field("id").type

    # Ranges are cut by id alone: their samples go to the driver, which must not get texts.
    by_id = F.col("id").asc_nulls_last()
    ordered = rows.repartitionByRange(by_id).sortWithinPartitions(by_id, "text")
    _write_bytes(tokenize(ordered, "id", "text", tokenizer_file, end_id).mapInArrow(run, "block binary"), f"{folder}/shards")
    _write_bytes(rows.sparkSession.createDataFrame([(bytearray(shared),)], "block binary"), f"{folder}/dictionary")
    return folder


def _write_bytes(rows: DataFrame, path: str) -> None:
    rows.select(F.col("block").cast("string")).write.text(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, memoryview, memoryview]]:
    """Header, index and frames of each block of some files."""
    for batch in batches:
        for content in batch.column("content"):
            data, at = memoryview(content.as_buffer()), 0
            while at < len(data):
                header = struct.unpack_from(HEADER, data, at)
                index = at + struct.calcsize(HEADER)
                frames = index + header[4]
                at = frames + header[5] + 1
                yield header, data[index:frames], data[frames:at - 1]


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint", only: Collection | None = None) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of each document in a folder.

    ``start`` counts the tokens of all documents before it. With ``only``, just the frames of those ids are
    decompressed. The driver gets one number per shard file.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/shards").select("content")
    shared = bytes(spark.read.format("binaryFile").load(f"{folder}/dictionary").where("length > 0").first()["content"])[:-1]
    digest = hashlib.sha256(shared).digest()

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(header[2], header[3]) for header, _, _ in _blocks(batches)]
        yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["shard", "n"])

    before, total = {}, 0
    for shard, n in files.mapInArrow(sizes, "shard long, n long").groupBy("shard").agg(F.sum("n")).orderBy("shard").collect():
        before[shard], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared)).decompress
        shard_at = dict(before)
        for (_, width, shard, tokens, _, _, own), index, frames in _blocks(batches):
            if own != digest:
                raise ValueError("a block was written with another dictionary")
            table = pa.ipc.open_stream(index).read_all().combine_chunks().to_batches()[0]
            n_tokens, ends = table.column("n_tokens").to_numpy(), table.column("end").to_numpy()
            starts = shard_at[shard] + np.cumsum(n_tokens) - n_tokens
            shard_at[shard] += tokens
            places = np.arange(len(ends))
            if only is not None:
                places = places[np.isin(np.array(table.column("id").to_pylist(), object), np.array(list(only), object))]
            for some in np.split(places, np.flatnonzero(np.diff(np.cumsum(n_tokens[places]) // 1_000_000)) + 1):
                ids = [np.frombuffer(unpack(frames[ends[k - 1] if k else 0:ends[k]]), f"<u{width}").astype("<u4").tobytes() for k in some]
                yield pa.record_batch([table.column("id").take(pa.array(some)), pa.array(starts[some]), pa.array(n_tokens[some]),
                                       pa.array(ids, pa.binary())], names=["id", "start", "n_tokens", "ids"])

    out = StructType([StructField("id", StructType.fromDDL(f"id {id_type}")["id"].dataType), StructField("start", LongType()),
                      StructField("n_tokens", LongType()), StructField("ids", BinaryType())])
    return files.mapInArrow(run, out)
