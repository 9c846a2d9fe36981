"""Joining facts to the version of a record that was valid when they happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def version_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, version: str, since: str) -> DataFrame:
    """Each fact with the columns of its record's version: the greatest one with ``since`` not after ``at``.

    A fact older than every version gets the smallest one; a fact without a record is dropped. Versions that were
    delivered twice are copies. The versions of a record, which are few, are gathered in one row and stored before the
    join, so Spark can split a record that very many facts name among several tasks.
    """
    kept = [c for c in versions.columns if c != key]
    listed = cut_lineage(versions.groupBy(key).agg(
        F.collect_set(F.struct(version, since, *[c for c in kept if c not in (version, since)])).alias("_versions")))
    joined = facts.join(listed, key)
    known = F.filter("_versions", lambda v: v[since] <= F.col(at))
    valid = F.when(F.size(known) > 0, F.array_max(known)).otherwise(F.array_min("_versions"))
    return joined.withColumn("_valid", valid).select(
        *facts.columns, *[F.col(f"_valid.{c}").alias(c) for c in kept if c not in facts.columns])
