"""Group fairness of binary decisions as two-level aggregations.

Rows are turned long once, to (attribute, group_value), so every audited
attribute is measured in the same scan and the same partially-aggregated
shuffle. The second level works on one row per group, which is tiny.

A gap is the largest minus the smallest group rate of an attribute, so it is
never negative and does not depend on which groups are privileged.
AOD (average odds difference) is the mean of the TPR and FPR gaps; EOD
(equalized odds difference) is the larger of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.counting import count_where
from .metrics import _ratio

GAP_METRICS = ("aod", "eod")


def attribute_groups(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Long rows (keep..., attribute, group_value); a null group value is left out."""
    wide = df.select(*keep, *[F.col(a).cast("string").alias(a) for a in attributes])
    long = wide.unpivot(list(keep), list(attributes), "attribute", "group_value")
    return long.where(F.col("group_value").isNotNull())


def selection_rates(df: DataFrame, attributes: Sequence[str], by: Sequence[str] = (),
                    prediction: str = "prediction") -> DataFrame:
    """n rows and the share predicted 1, per attribute group."""
    long = attribute_groups(df, attributes, [*by, prediction])
    return long.groupBy(*by, "attribute", "group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(prediction) == 1).cast("double")).alias("selection_rate"))


#: More than the rounding error of a mean of rates, less than any real difference between two rates.
RATE_ROUNDING = 1e-12


def privileged_groups(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A group is privileged when its rate is strictly above the unweighted mean of the group rates.

    Equal rates are never privileged: the mean of equal numbers can be rounded below them, so a rate has to be
    above it by more than rounding. The mean gives each group one vote whatever its size. The window runs over
    the per-group rate table, which has one row per group.
    """
    w = Window.partitionBy(*by, "attribute")
    mean_rate = F.avg("selection_rate").over(w)
    return rates.select(*by, "attribute", "group_value", "selection_rate",
                        mean_rate.alias("mean_rate")).withColumn(
        "privileged", F.col("selection_rate") - F.col("mean_rate") > RATE_ROUNDING)


def removal_side(privileged: DataFrame, rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per side and the side a mitigation search tries (the larger; privileged on a tie)."""
    joined = privileged.join(rates.select(*by, "attribute", "group_value", "n"),
                             [*by, "attribute", "group_value"])
    sums = joined.groupBy(*by, "attribute").agg(
        F.coalesce(F.sum(F.when(F.col("privileged"), F.col("n"))), F.lit(0)).cast("long")
        .alias("privileged_rows"),
        F.coalesce(F.sum(F.when(~F.col("privileged"), F.col("n"))), F.lit(0)).cast("long")
        .alias("unprivileged_rows"))
    return sums.withColumn(
        "side", F.when(F.col("privileged_rows") >= F.col("unprivileged_rows"), F.lit("privileged"))
        .otherwise(F.lit("unprivileged")))


def group_rates(df: DataFrame, attributes: Sequence[str], by: Sequence[str] = (),
                label: str = "label", prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Supports and rates per attribute group; a rate with zero support is null.

    Also returns ``rows``, the group's row count, for callers that report it.
    ``weight`` names a column that tells how many rows each row stands for.
    """
    long = attribute_groups(df, attributes, [*by, label, prediction, *([weight] if weight else [])])
    y, p = F.col(label), F.col(prediction)
    agg = long.groupBy(*by, "attribute", "group_value").agg(
        count_where(F.lit(True), weight).alias("rows"),
        count_where(y == 1, weight).alias("positives"),
        count_where(y == 0, weight).alias("negatives"),
        count_where((y == 1) & (p == 1), weight).alias("_tp"),
        count_where((y == 0) & (p == 1), weight).alias("_fp"))
    return agg.select(
        *by, "attribute", "group_value", "rows", "positives", "negatives",
        _ratio(F.col("_tp"), F.col("positives")).alias("tpr"),
        _ratio(F.col("_fp"), F.col("negatives")).alias("fpr"))


def rates_of_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rates that ``fairness_gaps`` reads, from rows, positives, negatives, tp and fp per group of one attribute."""
    return counts.select(*by, F.lit("group").alias("attribute"), "rows", _ratio(F.col("tp"), F.col("positives")).alias("tpr"),
                         _ratio(F.col("fp"), F.col("negatives")).alias("fpr"))


def _gap(c: Column) -> Column:
    return F.coalesce(F.max(c) - F.min(c), F.lit(0.0))


def fairness_gaps(rates: DataFrame, by: Sequence[str] = (), undefined_rate: str = "zero") -> DataFrame:
    """tpr_gap, fpr_gap, aod and eod per attribute, with the group count and rows.

    ``undefined_rate='zero'`` counts a rate with zero support as 0 (the usual
    library behaviour); ``'skip'`` leaves such groups out of that gap. A gap
    over fewer than two groups is 0.
    """
    if undefined_rate not in ("zero", "skip"):
        raise ValueError("undefined_rate must be 'zero' or 'skip'")
    if undefined_rate == "zero":
        tpr, fpr = F.coalesce("tpr", F.lit(0.0)), F.coalesce("fpr", F.lit(0.0))
    else:
        tpr, fpr = F.col("tpr"), F.col("fpr")
    agg = rates.groupBy(*by, "attribute").agg(
        F.count(F.lit(1)).cast("int").alias("groups"),
        F.sum("rows").cast("long").alias("rows"),
        _gap(tpr).alias("tpr_gap"),
        _gap(fpr).alias("fpr_gap"))
    return agg.select(
        *by, "attribute", "groups", "rows", "tpr_gap", "fpr_gap",
        ((F.col("tpr_gap") + F.col("fpr_gap")) / 2).alias("aod"),
        F.greatest("tpr_gap", "fpr_gap").alias("eod"))


def fairness_audit(df: DataFrame, attributes: Sequence[str], by: Sequence[str] = (),
                   metrics: Sequence[str] = GAP_METRICS, undefined_rate: str = "zero",
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Requested gap metrics (names ignore case) for each attribute, in one scan."""
    wanted = [m.lower() for m in metrics]
    unknown = [m for m in wanted if m not in ("aod", "eod", "tpr_gap", "fpr_gap")]
    if unknown:
        raise ValueError(f"unknown fairness metrics: {unknown}")
    gaps = fairness_gaps(group_rates(df, attributes, by, label, prediction), by, undefined_rate)
    return gaps.select(*by, "attribute", "groups", "rows", *wanted)


def most_unequal(gaps: DataFrame, privileged: DataFrame, metric: str = "aod") -> DataFrame:
    """The attribute with the largest gap (ties by name) and its sorted privileged groups."""
    top = gaps.orderBy(F.col(metric).desc(), F.col("attribute").asc()).limit(1)
    favoured = privileged.groupBy("attribute").agg(
        F.sort_array(F.collect_list(F.when(F.col("privileged"), F.col("group_value"))))
        .alias("privileged_groups"))
    return top.join(favoured, "attribute", "left").select(
        "attribute", "aod", "eod",
        F.coalesce("privileged_groups", F.array().cast("array<string>")).alias("privileged_groups"))
