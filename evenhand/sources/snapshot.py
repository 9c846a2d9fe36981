"""Stage snapshots: a prepared table saved under a run tag with its column manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_manifest(df: DataFrame, stage: str) -> list[tuple]:
    """(stage, position, column_name, data_type) with 1-based positions in byte order of the names."""
    names = sorted(df.columns, key=lambda s: s.encode("utf-8"))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(stage, i + 1, name, types[name]) for i, name in enumerate(names)]


def snapshot_stage(spark: SparkSession, df: DataFrame, root: str, run_tag: str, stage: str) -> dict:
    """Write ``df`` to ``root/run_tag/stage/data`` and its manifest beside it.

    The manifest is read from the schema, so it costs no pass over the data.
    """
    folder = f"{root.rstrip('/')}/{run_tag}/{stage}"
    df.write.mode("overwrite").parquet(f"{folder}/data")
    manifest = spark.createDataFrame(
        column_manifest(df, stage), "stage string, position int, column_name string, data_type string")
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest")
    return {"data": f"{folder}/data", "manifest": f"{folder}/manifest"}
