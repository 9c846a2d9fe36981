"""Score cut-offs that narrow a group gap without losing accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .metrics import _class_scores, _ratio0
from .ranking import quantile_buckets, running_sums

#: Gaps and F1 are compared after rounding, so that equal cut-offs do not differ by the order of their sums.
DECIMALS = 9


def _gap(hits: str, supports: str, groups: int) -> Column:
    """Largest minus smallest group rate. Groups without any row here are left out; a rate without support is 0."""
    rates = F.array(*[F.when(F.col(f"all_rows{i}") > 0, _ratio0(F.col(f"{hits}{i}"), F.col(f"{supports}{i}"))) for i in range(groups)])
    return F.array_max(rates) - F.array_min(rates)


def _measured(df: DataFrame, prefix: str, groups: int) -> DataFrame:
    """Add ``aod`` and ``f1`` under a prefix, from the counts at or above a cut-off under the same prefix."""
    def total(name: str) -> Column:
        return sum((F.col(f"{name}{i}") for i in range(groups)), F.lit(0))

    tp, fp = total(f"{prefix}pos"), total(f"{prefix}neg")
    counts = {"tp": tp, "fp": fp, "fn": total("all_pos") - tp, "tn": total("all_neg") - fp}
    df = df.withColumns({f"_{prefix}{name}": count for name, count in counts.items()})
    scores = _class_scores(f"_{prefix}")
    aod = (_gap(f"{prefix}pos", "all_pos", groups) + _gap(f"{prefix}neg", "all_neg", groups)) / 2
    return df.withColumns({f"{prefix}aod": aod, f"{prefix}f1": (scores["0"]["f1"] + scores["1"]["f1"]) / 2})


def fair_cutoffs(df: DataFrame, by: Sequence[str], group: str, label: str = "label", score: str = "score",
                 default: float = 0.5) -> DataFrame:
    """Per ``by`` group, the cut-off with the smallest AOD whose macro F1 is no lower than the default cut-off's.

    Every distinct score and the default compete; rows at or above a cut-off count as predicted 1. Ties go to the
    greater F1, then to the greater cut-off. Rows without a score (null or NaN) or without a group are left out.

    Rows are first counted per score and group. Running counts from the highest score down then give every
    cut-off's rates in one pass, spread over score ranges, so a model with most of the rows is not one task. The
    driver gets the distinct group names.
    """
    by = list(by)
    known = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(group).isNotNull())
    counted = cut_lineage(known.groupBy(*by, F.col(score).cast("double").alias("cutoff"), F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")))
    names = sorted(r[0] for r in counted.select("_group").distinct().collect())
    # The default takes part in every group, with no rows of its own.
    added = counted.select(*by).distinct().select(
        *by, F.lit(float(default)).alias("cutoff"), F.lit(None).cast(counted.schema["_group"].dataType).alias("_group"),
        *[F.lit(0).cast("long").alias(c) for c in ("rows", "pos", "neg")])
    wide = counted.unionByName(added).groupBy(*by, "cutoff").agg(F.sum("rows").alias("rows"), *[
        F.sum(F.when(F.col("_group") == name, F.col(c)).otherwise(0)).alias(f"{c}{i}_")
        for i, name in enumerate(names) for c in ("rows", "pos", "neg")])
    places = range(len(names))
    totals = wide.groupBy(*by).agg(
        F.sum("rows").alias("all_rows"),
        *[F.sum(f"{c}{i}_").alias(f"all_{c}{i}") for i in places for c in ("rows", "pos", "neg")],
        *[F.sum(F.when(F.col("cutoff") >= default, F.col(f"{c}{i}_")).otherwise(0)).alias(f"base_{c}{i}")
          for i in places for c in ("pos", "neg")])
    ranged = quantile_buckets(wide, by, "cutoff", name="_range").withColumn("_from_top", -F.col("_range"))
    values = [f"{c}{i}_" for i in places for c in ("pos", "neg")]
    above = running_sums(ranged, by, "_from_top", [F.col("cutoff").desc()], values, prefix="cut_")
    above = above.select(*by, "cutoff", *[F.col(f"cut_{v}").alias(f"cut_{v[:-1]}") for v in values])
    rated = _measured(_measured(above.join(totals, by), "cut_", len(names)), "base_", len(names))
    fair_enough = rated.where(F.round("cut_f1", DECIMALS) >= F.round("base_f1", DECIMALS))
    order = F.struct(-F.round("cut_aod", DECIMALS), F.round("cut_f1", DECIMALS), F.col("cutoff"))
    kept = F.struct(F.col("all_rows").alias("rows"), "cutoff", F.col("cut_aod").alias("aod"), F.col("cut_f1").alias("f1_macro"),
                    "base_aod", F.col("base_f1").alias("base_f1_macro"))
    return fair_enough.groupBy(*by).agg(F.max_by(kept, order).alias("_best")).select(*by, "_best.*")
