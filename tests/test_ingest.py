"""Ingestion jobs: batch-line parsing against SQL, and the decision stream across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenhand.plans import ingest as ig
from evenhand.sources.credit_lines import parse_credit_lines, quarantined_lines
from evenhand.sources.tables import read_table
from evenhand.streaming.decision_feed import ingest_decisions

from .conftest import assert_same_result, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_credit_batch_parse_matches_sql(spark, folder):
    base = data_dir(folder)
    assert_same_result(ig.credit_batch_parse(spark, base), base, ig.CREDIT_BATCH_PARSE_SQL)


def test_quarantine_reasons(spark):
    # Made-up batch lines for the test, most of them deliberately broken.
    good = "A12 24 A32 A42 4733 A64 A74 1 A93 A101 2 A121 29 A143 A151 1 A173 1 A191 A201 2"
    lines = [
        (1, "b", 1, good),
        (2, "b", 2, "  a12\t24 A32 A42 4733 A64 A74 1 A93 A101 2 A121 29 A143 A151 1 A173 1 A191 A201 1\t "),
        (3, "b", 3, ""),
        (4, "b", 4, "# a comment line"),
        (5, "b", 5, good.replace(" 29 ", " -4 ")),
        (6, "b", 6, good.replace(" 24 ", " 1.5e1 ")),
        (7, "b", 7, good[:-2] + " 3"),
        (8, "b", 8, good + " extra"),
        (9, "b", 9, good.replace("A93", "A99")),
    ]
    df = spark.createDataFrame(lines, "line_id long, batch_name string, line_no int, line string")
    parsed = {r["line_id"]: r for r in parse_credit_lines(df).collect()}
    assert parsed[1]["reason"] is None and parsed[1]["label"] == 0
    assert parsed[2]["reason"] is None and parsed[2]["checking_status"] == "A12" and parsed[2]["label"] == 1
    assert [parsed[i]["reason"] is not None for i in range(3, 10)] == [True] * 7
    assert quarantined_lines(parse_credit_lines(df)).count() == 7


def test_stream_survives_restart_and_keeps_late_rows(spark):
    rows = read_table(spark, data_dir("odd"), "decisions")
    _, expected = spark_rows(rows.dropDuplicates(["decision_id"]))
    scratch = tempfile.mkdtemp(prefix="feed-")
    source = os.path.join(scratch, "incoming")
    # Three arrival files; the last one holds the rows that arrived latest.
    ordered = rows.withColumn("_r", F.percent_rank().over(Window.orderBy("ingested_at", "decision_id")))
    parts = [ordered.where(F.col("_r") < 0.4), ordered.where((F.col("_r") >= 0.4) & (F.col("_r") < 0.8)),
             ordered.where(F.col("_r") >= 0.8)]
    target, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    pattern = source + "/*/*.parquet"
    for i, part in enumerate(parts[:2]):
        part.drop("_r").coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    ingest_decisions(spark, pattern, target, ckpt, schema=rows.schema, max_files_per_trigger=1)
    first = spark.read.parquet(target).count()
    # The job stopped; more rows arrive and it is started again on the same checkpoint.
    parts[2].drop("_r").coalesce(1).write.parquet(os.path.join(source, "part2"))
    ingest_decisions(spark, pattern, target, ckpt, schema=rows.schema, max_files_per_trigger=1)
    ingest_decisions(spark, pattern, target, ckpt, schema=rows.schema)  # nothing new: no change
    _, got = spark_rows(spark.read.parquet(target))
    assert first < len(got)
    assert got == expected


def test_stopped_stream_job_continues_on_its_own_table(spark, monkeypatch):
    base = os.path.join(tempfile.mkdtemp(prefix="feed-"), "data")
    rows = read_table(spark, data_dir("odd"), "decisions").repartition(4, "ingested_at")
    rows.write.parquet(f"{base}/decisions.parquet")

    def stop_early(session, source, target, checkpoint, schema):
        query = ingest_decisions(session, source, target, checkpoint, schema, max_files_per_trigger=1, wait=False)
        while not query.recentProgress and query.isActive:
            query.awaitTermination(0.05)
        query.stop()
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(ig, "ingest_decisions", stop_early)
        with pytest.raises(KeyboardInterrupt):
            ig.decisions_stream_dedup(spark, base)
    expected = spark_rows(rows.distinct())
    assert spark_rows(ig.decisions_stream_dedup(spark, base)) == expected
    assert spark_rows(ig.decisions_stream_dedup(spark, base)) == expected  # nothing new


def test_decisions_stream_job_matches_sql(spark):
    base = data_dir("sf0.001")
    assert_same_result(ig.decisions_stream_dedup(spark, base), base, ig.DECISIONS_STREAM_DEDUP_SQL)
