"""Ingestion jobs: parsing raw credit batch files and streaming the decision feed.

Both write tables to the shared work folder named by ``spark.checkpoint.dir``
and return what they wrote.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources.credit_lines import CREDIT_LINE_FIELDS, write_credit_batches
from ..sources.tables import read_table, table_path
from ..streaming.decision_feed import ingest_decisions

_log = logging.getLogger(__name__)


def credit_batch_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parse the raw credit batch lines; write valid records and a quarantine of the rest."""
    folder = work_path(spark, "credit_batches")
    counts = write_credit_batches(spark, read_table(spark, base, "credit_lines"),
                                  f"{folder}/records", f"{folder}/quarantine")
    _log.info("credit_batch_parse: %s records, %s quarantined lines", counts["records"], counts["quarantined"])
    return spark.read.parquet(f"{folder}/records")


def _feed_name(spark: SparkSession, source: str) -> str:
    """A name that a feed keeps from run to run.

    A folder keeps it while files arrive. A feed stored as one file is another feed once that file is replaced.
    """
    found = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime").limit(2).collect()
    alone = len(found) == 1 and found[0]["path"].endswith(source.rstrip("/").rsplit("/", 1)[-1])
    written = (found[0]["length"], found[0]["modificationTime"].timestamp()) if alone else ()
    return hashlib.sha256(repr((source.rstrip("/"), *written)).encode()).hexdigest()[:16]


def decisions_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Stream the decision feed into a de-duplicated table and return the table.

    Table and progress lie in a folder that belongs to the feed, so a run after a stop continues where that one ended.
    """
    source = table_path(base, "decisions")
    folder = work_path(spark, "decisions_feed", _feed_name(spark, source), unique=False)
    schema = spark.read.parquet(source).schema
    ingest_decisions(spark, source, f"{folder}/table", f"{folder}/checkpoint", schema)
    return spark.read.schema(schema).parquet(f"{folder}/table")


def _int_check(i: int) -> str:
    return f"regexp_full_match(fs[{i}], '-?[0-9]+') AND TRY_CAST(fs[{i}] AS BIGINT) IS NOT NULL"


_CHECKS = []
_SELECTS = []
for _i, (_name, _kind, _codes) in enumerate(CREDIT_LINE_FIELDS, start=1):
    if _kind == "code":
        _CHECKS.append(f"upper(fs[{_i}]) IN ({', '.join(repr(c) for c in _codes)})")
        if _name != "classification":
            _SELECTS.append(f"upper(fs[{_i}]) AS {_name}")
    else:
        _CHECKS.append(_int_check(_i))
        if _kind == "int":
            _CHECKS.append(f"TRY_CAST(fs[{_i}] AS INTEGER) IS NOT NULL")
        if _name != "classification":
            _SELECTS.append(f"CAST(fs[{_i}] AS {'BIGINT' if _kind == 'bigint' else 'INTEGER'}) AS {_name}")

CREDIT_BATCH_PARSE_SQL = """
WITH t AS (SELECT *, regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS txt FROM credit_lines),
f AS (SELECT *, CASE WHEN txt = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(txt, '[ \\t]+') END AS fs FROM t),
ok AS (
  SELECT * FROM f
  WHERE txt <> '' AND NOT starts_with(txt, '#') AND len(fs) = 21
    AND """ + "\n    AND ".join(_CHECKS) + """
    AND TRY_CAST(fs[13] AS BIGINT) BETWEEN 18 AND 100 AND TRY_CAST(fs[21] AS BIGINT) IN (1, 2))
SELECT line_id, batch_name, line_no, """ + ", ".join(_SELECTS) + """,
       CAST(CASE WHEN CAST(fs[21] AS INTEGER) = 1 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ok
"""

DECISIONS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM decisions"
