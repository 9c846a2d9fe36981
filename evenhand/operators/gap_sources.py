"""Tracing a gap between groups to the attributes in which the groups differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def explained_gaps(rows: DataFrame, attributes: Sequence[str], group: str, by: Sequence[str]) -> DataFrame:
    """Per ``by``, attribute and group: ``rows``, ``approval_rate``, ``expected_rate`` and ``model_rate``.

    ``rows`` needs a 0/1 ``prediction``. The expected rate gives every row the rate of all rows with its attribute
    value, so what it differs from ``model_rate`` by is the part of the group's gap that comes with the attribute. Null is
    a value of its own. Rows are counted per value and group first; all else works on those counts.
    """
    by = list(by)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attributes]))
    counts = cut_lineage(rows.select(*by, group, "prediction", pairs.alias("p")).groupBy(*by, "p.attribute", "p.value", group).agg(
        F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("approved")))
    values = counts.groupBy(*by, "attribute", "value").agg(F.struct(F.sum("n").alias("n"), F.sum("approved").alias("approved")).alias("all"),
                                                           F.collect_list(F.struct(group, "n", "approved")).alias("groups"))
    shares = values.select(*by, "attribute", "all", F.explode("groups").alias("g")).groupBy(*by, "attribute", f"g.{group}").agg(
        F.sum("g.n").alias("rows"), F.sum("g.approved").alias("approved"),
        F.sum(F.col("g.n") * F.col("all.approved") / F.col("all.n")).alias("expected"))
    whole = counts.groupBy(*by, "attribute").agg((F.sum("approved") / F.sum("n")).alias("model_rate"))
    return shares.join(whole, [*by, "attribute"]).select(
        *by, "attribute", group, "rows", (F.col("approved") / F.col("rows")).alias("approval_rate"),
        (F.col("expected") / F.col("rows")).alias("expected_rate"), "model_rate")
