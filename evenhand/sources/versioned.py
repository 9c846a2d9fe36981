"""Bucketed tables whose new versions become visible by one rename.

A table's folder holds

* ``parts``: one folder per merge, with a sub-folder per bucket, never changed once it is written;
* ``versions``: numbered JSON files. Each names, for every bucket, the part that holds it, and the schema.

Readers follow the newest version. A merge writes its buckets to a new part first and its version last, so a merge
stopped at any step leaves the table as it was. Parts that the newest version no longer names stay on disk, for
readers that still use them; whoever owns the table removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class TableVersion:
    """What one version of a table holds: the part of each bucket that has rows."""

    number: int = 0
    buckets: int = 0
    schema: StructType | None = None
    parts: dict[int, str] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, place = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def newest_version(spark: SparkSession, target: str) -> TableVersion:
    """The version that readers see; number 0 when the table does not exist yet."""
    numbers = [int(n.removesuffix(".json")) for n in _names(spark, f"{target}/versions") if n[0].isdigit() and n.endswith(".json")]
    if not numbers:
        return TableVersion()
    stored = json.loads(spark.read.text(f"{target}/versions/{max(numbers):012d}.json", wholetext=True).first()[0])
    return TableVersion(max(numbers), stored["buckets"], StructType.fromJson(stored["schema"]),
                        {int(bucket): part for bucket, part in stored["parts"].items()})


def read_version(spark: SparkSession, target: str, version: TableVersion, only: Collection[int] | None = None) -> DataFrame:
    """The rows of a version, or of some of its buckets; their files are the only ones listed."""
    paths = [f"{target}/parts/{part}/{BUCKET_COLUMN}={bucket}" for bucket, part in version.parts.items()
             if only is None or bucket in only]
    return spark.read.schema(version.schema).parquet(*paths) if paths else spark.createDataFrame([], version.schema)


def write_part(spark: SparkSession, rows: DataFrame, target: str) -> dict[int, str]:
    """Write rows that carry ``BUCKET_COLUMN`` as a new part; returns the part of each bucket that got rows."""
    part = uuid.uuid4().hex
    rows.write.partitionBy(BUCKET_COLUMN).parquet(f"{target}/parts/{part}")
    return {int(name.split("=")[1]): part for name in _names(spark, f"{target}/parts/{part}") if name.startswith(f"{BUCKET_COLUMN}=")}


def publish(spark: SparkSession, target: str, version: TableVersion) -> None:
    """Make a version the newest. Raises when another writer has published its number first."""
    name = f"{target}/versions/{version.number:012d}.json"
    files, place = _file_system(spark, name)
    _, draft = _file_system(spark, f"{target}/versions/_{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps({"buckets": version.buckets, "schema": version.schema.jsonValue(), "parts": version.parts}), "utf-8"))
    out.close()
    # Some file systems let a rename replace a file, so the name is looked up first.
    if files.exists(place) or not files.rename(draft, place):
        raise RuntimeError(f"another writer has published {name}; merge the batch again")
