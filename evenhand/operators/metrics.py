"""Classification metrics as grouped aggregations.

Every metric takes ``by`` columns, so one pass scores many models, months or
folds at once. Counts come from a single partially-aggregated ``groupBy``; the
rates are arithmetic on that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.counting import count_where
from .ranking import quantile_buckets, running_sums


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _ratio0(num: Column, den: Column) -> Column:
    """num / den as a double; 0 when den is 0."""
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def confusion_counts(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """tn, fp, fn, tp per ``by`` group. Rows whose label or prediction is not 0/1 are not counted.

    ``weight`` names a column that tells how many rows each row stands for.
    """
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        count_where((y == 0) & (p == 0), weight).alias("tn"),
        count_where((y == 0) & (p == 1), weight).alias("fp"),
        count_where((y == 1) & (p == 0), weight).alias("fn"),
        count_where((y == 1) & (p == 1), weight).alias("tp"),
    )


def rates_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """tpr, fpr and accuracy; a zero denominator gives null."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        *by,
        _ratio(tp, tp + fn).alias("tpr"),
        _ratio(fp, fp + tn).alias("fpr"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )


def _class_scores(counts_prefix: str = "") -> dict[str, dict[str, Column]]:
    tn, fp, fn, tp = (F.col(counts_prefix + c) for c in ("tn", "fp", "fn", "tp"))
    out = {}
    for name, hit, false_pos, false_neg in (("0", tn, fn, fp), ("1", tp, fp, fn)):
        precision = _ratio0(hit, hit + false_pos)
        recall = _ratio0(hit, hit + false_neg)
        f1 = _ratio0(2 * precision * recall, precision + recall)
        out[name] = {"precision": precision, "recall": recall, "f1": f1,
                     "support": (hit + false_neg).cast("long")}
    return out


def macro_f1_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the F1 of class 0 and of class 1 (0/0 gives 0)."""
    s = _class_scores()
    return counts.select(*by, ((s["0"]["f1"] + s["1"]["f1"]) / 2).alias("macro_f1"))


def classification_report_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages.

    One row per group and class_name in '0', '1', 'macro avg', 'weighted avg'.
    """
    s = _class_scores()
    total = s["0"]["support"] + s["1"]["support"]

    def weighted(metric: str) -> Column:
        num = s["0"][metric] * s["0"]["support"] + s["1"][metric] * s["1"]["support"]
        return _ratio0(num, total)

    rows = []
    for name in ("0", "1"):
        rows.append(F.struct(F.lit(name).alias("class_name"),
                             *[s[name][m].alias(m) for m in ("precision", "recall", "f1")],
                             s[name]["support"].alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("class_name"),
                         *[((s["0"][m] + s["1"][m]) / 2).alias(m) for m in ("precision", "recall", "f1")],
                         total.alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("class_name"),
                         *[weighted(m).alias(m) for m in ("precision", "recall", "f1")],
                         total.alias("support")))
    return counts.select(*by, F.inline(F.array(*rows)))


def hard_auc_from_rates(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(tpr + 1 - fpr) / 2: the ROC area of hard 0/1 predictions (mean class recall)."""
    return rates.select(*by, ((F.col("tpr") + 1 - F.col("fpr")) / 2).alias("auc_hard"))


def roc_points(df: DataFrame, by: Sequence[str] = (), label: str = "label",
               score: str = "score", buckets: int = 256) -> DataFrame:
    """(threshold, tpr, fpr) per distinct score: shares of each label with score >= threshold.

    Scores are first reduced to one row per distinct value with its label
    counts. Running counts from the highest score down are then exact, computed
    with score-range buckets so no single task holds a whole model.
    """
    by = list(by)
    y = F.col(label)
    points = (df.where(F.col(score).isNotNull())
              .groupBy(*by, F.col(score).alias("threshold"))
              .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    bucketed = quantile_buckets(points, by, "threshold", buckets=buckets, name="_b")
    bucketed = bucketed.withColumn("_bdesc", F.lit(buckets) - F.col("_b"))
    cum = running_sums(bucketed, by, "_bdesc", [F.col("threshold").desc()], ["pos", "neg"])
    # The per-group totals come from a small aggregate joined back rather than
    # a group-wide window.
    if by:
        tot = points.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
        joined = cum.join(tot, by, "left")
    else:
        row = points.agg(F.sum("pos"), F.sum("neg")).first()
        joined = cum.withColumn("_P", F.lit(row[0] or 0).cast("long")).withColumn(
            "_N", F.lit(row[1] or 0).cast("long"))
    return joined.select(
        *by, "threshold", "pos", "neg", "cum_pos", "cum_neg", "_P", "_N",
        _ratio(F.col("cum_pos"), F.col("_P")).alias("tpr"),
        _ratio(F.col("cum_neg"), F.col("_N")).alias("fpr"),
    )


def score_auc(roc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Probability that a positive outscores a negative (ties count one half).

    Each distinct threshold contributes its negatives times the positives
    strictly above it plus half the positives tied with it.
    """
    above = F.col("cum_pos") - F.col("pos")
    contrib = F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / 2.0)
    agg = roc.groupBy(*by).agg(F.sum(contrib).alias("_area"), F.max("_P").alias("positives"),
                               F.max("_N").alias("negatives"))
    return agg.select(
        *by,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_area") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
    )


def score_histogram(df: DataFrame, by: Sequence[str] = (), score: str = "score",
                    bins: int = 10, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Row counts in ``bins`` equal-width bins of [low, high]; empty bins included.

    Bin b holds [low + b*w, low + (b+1)*w); ``high`` itself falls into the last
    bin and values outside [low, high] are not counted. Counts are gathered in
    one aggregate as an array per group and exploded, so the empty bins need no
    join against a bin table.
    """
    s = F.col(score)
    span = high - low
    edges = [low + span * b / bins for b in range(1, bins)]
    bin_of = sum((s >= F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)
    inside = (s >= F.lit(low)) & (s <= F.lit(high))
    counts = df.where(s.isNotNull()).groupBy(*by).agg(
        F.array(*[F.count_if(inside & (bin_of == b)) for b in range(bins)]).alias("_counts"))
    return counts.select(*by, F.posexplode("_counts").alias("bin", "rows")).select(
        *by, F.col("bin").cast("int").alias("bin"),
        (F.lit(low) + F.lit(span) * F.col("bin") / F.lit(bins)).alias("lower"),
        (F.lit(low) + F.lit(span) * (F.col("bin") + 1) / F.lit(bins)).alias("upper"),
        F.col("rows").cast("long").alias("rows"))
