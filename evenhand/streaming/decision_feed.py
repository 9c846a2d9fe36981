"""Ingesting the decision feed with Structured Streaming.

The feed is read as a file stream in arrival order and de-duplicated on
``decision_id`` with streaming state, then appended to a Parquet table by the
file sink. The checkpoint records which input files each micro-batch read, the
de-duplication state and which output files each batch committed, so a job
stopped at any point resumes where it stopped: no row is lost or written
twice.

No watermark is set on purpose: a watermark would let Spark drop rows that
arrive late, and re-delivered copies may arrive days after the original. The
state therefore keeps every decision_id; the RocksDB state store keeps it on
local disk with changelog checkpoints rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def stream_source_pattern(path: str) -> str:
    """A glob for a file stream source; a single stored file becomes a one-file pattern."""
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def deduplicated_decisions(spark: SparkSession, source: str, schema: StructType,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming DataFrame: every decision once, whatever its lateness."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_pattern(source)).dropDuplicates(["decision_id"])


def ingest_decisions(spark: SparkSession, source: str, target: str, checkpoint: str,
                     schema: StructType | None = None, max_files_per_trigger: int | None = None,
                     wait: bool = True) -> StreamingQuery:
    """Append new, de-duplicated decisions from ``source`` to the Parquet table ``target``.

    Runs with the available-now trigger: it processes what has arrived, in
    micro-batches, and stops. Starting it again with the same ``checkpoint``
    continues from the saved progress.
    """
    _use_rocksdb(spark)
    if schema is None:
        schema = spark.read.parquet(source).schema
    stream = deduplicated_decisions(spark, source, schema, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query
