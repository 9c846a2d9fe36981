"""Audits of the recorded credit decisions: accuracy and group fairness per model.

Each job reads the stored ``decisions`` (and, where needed, ``loan_applications``
and ``partners``) tables of a data folder and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables registered
under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.strings import norm_code
from ..operators import cutoffs as cut
from ..operators import fairness as fair
from ..operators import metrics as met
from ..operators.asof import version_as_of
from ..operators.bootstrap import COUNTS, aod_intervals
from ..operators.gap_sources import explained_gaps
from ..operators.profile import string_columns
from ..session import cut_lineage
from ..sources.decisions import decision_age_bins as _age_bins
from ..sources.decisions import decision_audit_rows as _audit_rows
from ..sources.decisions import distinct_decisions
from ..sources.tables import read_table

# Attributes audited on the decision rows.
AUDIT_ATTRIBUTES = ("status_sex", "age_bin", "foreign_worker")


def _audit(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Audit rows with just the named columns, de-duplicated on those alone."""
    return _audit_rows(read_table(spark, base, "decisions"), columns=columns)


def decision_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct labelled decisions with label, prediction, groups, month and application link."""
    return _audit_rows(read_table(spark, base, "decisions"),
                       read_table(spark, base, "loan_applications", ["app_id"]))


def decision_age_bins(spark: SparkSession, base: str) -> DataFrame:
    """Applicant age of each distinct decision, binned at 25 and 50."""
    return _age_bins(read_table(spark, base, "decisions"))


def selection_rates(spark: SparkSession, base: str) -> DataFrame:
    """Approval rate of each group of each audited attribute."""
    return fair.selection_rates(_audit(spark, base, "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES)


def privileged_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups approved more often than the unweighted mean of their attribute's group rates."""
    return fair.privileged_groups(fair.selection_rates(_audit(spark, base, "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES))


def removal_side(spark: SparkSession, base: str) -> DataFrame:
    """Rows on each side of each attribute and the side a mitigation search would try."""
    rates = fair.selection_rates(_audit(spark, base, "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES)
    return fair.removal_side(fair.privileged_groups(rates), rates)


def group_rates(spark: SparkSession, base: str) -> DataFrame:
    """True- and false-positive rates with their supports per attribute group."""
    rates = fair.group_rates(_audit(spark, base, "label", "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES)
    return rates.drop("rows")


def fairness_audit(spark: SparkSession, base: str) -> DataFrame:
    """TPR/FPR gaps, AOD and EOD per audited attribute; undefined rates count as 0."""
    gaps = fair.fairness_gaps(fair.group_rates(_audit(spark, base, "label", "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES))
    return gaps.select("attribute", "groups", "tpr_gap", "fpr_gap", "aod", "eod")


def fairness_audit_skip_undefined(spark: SparkSession, base: str) -> DataFrame:
    """The audit with groups lacking positives (negatives) left out of the TPR (FPR) gap."""
    gaps = fair.fairness_gaps(fair.group_rates(_audit(spark, base, "label", "prediction", *AUDIT_ATTRIBUTES), AUDIT_ATTRIBUTES),
                              undefined_rate="skip")
    return gaps.select("attribute", "tpr_gap", "fpr_gap", "aod", "eod")


def most_unequal_attribute(spark: SparkSession, base: str) -> DataFrame:
    """The attribute with the largest AOD, its gaps and its favoured groups."""
    audit = _audit(spark, base, "label", "prediction", *AUDIT_ATTRIBUTES)
    gaps = fair.fairness_gaps(fair.group_rates(audit, AUDIT_ATTRIBUTES))
    priv = fair.privileged_groups(fair.selection_rates(audit, AUDIT_ATTRIBUTES))
    return fair.most_unequal(gaps, priv, "aod")


def fairness_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Fairness gaps per decision model and attribute."""
    gaps = fair.fairness_gaps(fair.group_rates(_audit(spark, base, "model_id", "label", "prediction", *AUDIT_ATTRIBUTES),
                                              AUDIT_ATTRIBUTES, by=["model_id"]),
                              by=["model_id"])
    return gaps.select("model_id", "attribute", "rows", "tpr_gap", "fpr_gap", "aod", "eod")


def fairness_by_model_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly status/sex AOD and EOD of each model."""
    by = ["model_id", "month"]
    audit = _audit(spark, base, *by, "label", "prediction", "status_sex")
    gaps = fair.fairness_gaps(fair.group_rates(audit, ["status_sex"], by=by), by=by)
    return gaps.select("model_id", "month", "rows", "aod", "eod")


def partner_fairness(spark: SparkSession, base: str) -> DataFrame:
    """Status/sex gaps of the decisions on each partner's applications, with partner details."""
    by = ["partner_id"]
    audit = _audit(spark, base, *by, "label", "prediction", "status_sex")
    gaps = fair.fairness_gaps(fair.group_rates(audit, ["status_sex"], by=by), by=by)
    partners = read_table(spark, base, "partners", ["partner_id", "partner_name", "region"])
    return gaps.join(partners, "partner_id", "left").select(
        "partner_id", "partner_name", "region", "rows", "groups", "aod", "eod")


def partner_selection_rates(spark: SparkSession, base: str) -> DataFrame:
    """Approval rate of each status/sex group per partner, against the same group over all partners.

    One row per partner and group: n and approvals, the partner's
    selection_rate, the group's rate over all partners (pooled approvals over
    pooled rows), the difference between the two, the partner's share of the
    group's rows and its rate gap (largest minus smallest group rate on that
    partner). A partner whose rows are a large share of a group and whose rate
    differs from the group's pooled rate is one that drives the overall gap.

    The partial aggregation runs before the shuffle, so a partner holding a
    large share of the decisions costs one combined row per task; the pooled
    figures are windows over the small per-(partner, group) table.
    """
    audit = _audit(spark, base, "partner_id", "prediction", "status_sex").where(F.col("status_sex").isNotNull())
    per = audit.groupBy("partner_id", "status_sex").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == 1).alias("approvals"))
    by_group = Window.partitionBy("status_sex")
    by_partner = Window.partitionBy("partner_id")
    rate = F.col("approvals") / F.col("n")
    pooled = F.sum("approvals").over(by_group) / F.sum("n").over(by_group)
    rated = per.select(
        "partner_id", "status_sex", "n", "approvals", rate.alias("selection_rate"),
        pooled.alias("all_partners_rate"),
        (F.col("n") / F.sum("n").over(by_group)).alias("group_share"))
    rated = rated.withColumn("rate_diff", F.col("selection_rate") - F.col("all_partners_rate")).withColumn(
        "partner_rate_gap",
        F.max("selection_rate").over(by_partner) - F.min("selection_rate").over(by_partner))
    partners = read_table(spark, base, "partners", ["partner_id", "partner_name"])
    return rated.join(partners, "partner_id", "left").select(
        "partner_id", "partner_name", "status_sex", "n", "approvals", "selection_rate",
        "all_partners_rate", "rate_diff", "group_share", "partner_rate_gap")


def channel_fairness(spark: SparkSession, base: str) -> DataFrame:
    """Status/sex gaps of each channel's decisions, of all decisions, and of all decisions without the channel.

    A channel carries the overall gap when the gap shrinks without it. The decisions are counted once per channel
    and group; the rest works on that small table, where "without" is the total minus the channel's own counts.
    """
    audit = _audit(spark, base, "channel", "label", "prediction", "status_sex").where(F.col("status_sex").isNotNull())
    y, p = F.col("label") == 1, F.col("prediction") == 1
    own = cut_lineage(audit.groupBy("channel", "status_sex").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(y & p).alias("tp"), F.count_if((F.col("label") == 0) & p).alias("fp")))
    total = own.groupBy("status_sex").agg(*[F.sum(c).alias(c) for c in COUNTS])
    channels = own.agg(F.collect_set("channel").alias("channels")).scalar()
    spread = total.select("*", F.explode(channels).alias("channel")).alias("t").join(
        own.alias("o"), ["channel", "status_sex"], "left")
    rest = spread.select("channel", *[(F.col(f"t.{c}") - F.coalesce(f"o.{c}", F.lit(0))).alias(c) for c in COUNTS]).where("rows > 0")

    def gaps(counts: DataFrame, by: list[str]) -> DataFrame:
        return fair.fairness_gaps(fair.rates_of_counts(counts, by), by)

    overall = gaps(total, [])
    without = gaps(rest, ["channel"]).select("channel", F.col("aod").alias("aod_without"), F.col("eod").alias("eod_without"))
    return gaps(own, ["channel"]).join(without, "channel", "left").select(
        "channel", "rows", "groups", "aod", "eod", overall.select("aod").scalar().alias("overall_aod"),
        overall.select("eod").scalar().alias("overall_eod"), "aod_without", "eod_without")


def fairness_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Each model's status/sex AOD with a 95 percent bootstrap interval over its applications.

    Decisions on one application are not independent, so a resample takes all of them or none.
    """
    audit = _audit(spark, base, "model_id", "app_id", "label", "prediction", "status_sex").where(F.col("status_sex").isNotNull())
    gaps = fair.fairness_gaps(fair.group_rates(audit, ["status_sex"], by=["model_id"]), by=["model_id"])
    applications = audit.groupBy("model_id").agg(F.count_distinct("app_id").alias("applications"))
    return applications.join(gaps.select("model_id", "aod"), "model_id").join(
        aod_intervals(audit, "model_id", "app_id", "status_sex"), "model_id").select(
        "model_id", "applications", "aod", "lower", "upper")


def decision_rate_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly approval rate of each audited group per model, with the change from its previous month.

    One row per model, attribute, group and calendar month with rows: n, the
    selection_rate, the previous month in which the same model and group had
    rows, that month's rate and the change. The first month of a group has
    no previous month. All three attributes are measured in one scan; the lag
    runs over the small monthly table.
    """
    audit = _audit(spark, base, "model_id", "month", "prediction", *AUDIT_ATTRIBUTES)
    rates = fair.selection_rates(audit, AUDIT_ATTRIBUTES, by=["model_id", "month"])
    w = Window.partitionBy("model_id", "attribute", "group_value").orderBy("month")
    return rates.select(
        "model_id", "attribute", "group_value", "month", "n", "selection_rate",
        F.lag("month").over(w).alias("previous_month"),
        F.lag("selection_rate").over(w).alias("previous_rate"),
    ).withColumn("rate_change", F.col("selection_rate") - F.col("previous_rate"))


def decision_gap_sources(spark: SparkSession, base: str) -> DataFrame:
    """How much of each status/sex group's approval gap every application attribute explains, per decision model.

    A decision is traced to the application version it saw. ``expected_rate`` is what the group would get if each
    of its members were approved as often as all applicants with the same attribute value.
    """
    applications = read_table(spark, base, "loan_applications")
    attributes = [c for c in string_columns(applications) if c not in ("credit_amount", "status_sex", "remarks")]
    versions = applications.select("app_id", "version", "updated_at", *[norm_code(c).alias(c) for c in attributes])
    decisions = _audit_rows(read_table(spark, base, "decisions"), columns=[
        "decision_id", "app_id", "model_id", "decided_at", "prediction", "status_sex"]).where("status_sex is not null")
    seen = version_as_of(decisions, versions, "app_id", "decided_at", "version", "updated_at")
    return explained_gaps(seen, attributes, "status_sex", ["model_id"])


def fair_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Per decision model, the approval cut-off that narrows the status/sex gap most without losing macro F1.

    ``base_aod`` and ``base_f1_macro`` are those of a cut-off at 0.5.
    """
    return cut.fair_cutoffs(_audit(spark, base, "model_id", "label", "score", "status_sex"), ["model_id"], "status_sex")


def _counts_by_model(spark: SparkSession, base: str) -> DataFrame:
    return met.confusion_counts(_audit(spark, base, "model_id", "label", "prediction"), ["model_id"])


def confusion_by_model(spark: SparkSession, base: str) -> DataFrame:
    """True/false approvals and declines per model against realised outcomes."""
    return _counts_by_model(spark, base)


def rates_by_model(spark: SparkSession, base: str) -> DataFrame:
    """TPR, FPR and accuracy per model."""
    return met.rates_from_counts(_counts_by_model(spark, base), ["model_id"])


def classification_report_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per model, with macro and weighted averages."""
    return met.classification_report_from_counts(_counts_by_model(spark, base), ["model_id"])


def hard_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC area of each model's hard 0/1 decisions."""
    rates = met.rates_from_counts(_counts_by_model(spark, base), ["model_id"])
    return met.hard_auc_from_rates(rates, ["model_id"])


def macro_f1_by_model_month(spark: SparkSession, base: str) -> DataFrame:
    """Macro F1 and decision count per model and month."""
    audit = _audit(spark, base, "model_id", "month", "label", "prediction")
    counts = audit.groupBy("model_id", "month").agg(
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count(F.lit(1)).alias("rows"))
    f1 = met.macro_f1_from_counts(counts, ["model_id", "month", "rows"])
    return f1.select("model_id", "month", "macro_f1", "rows")


def roc_points(spark: SparkSession, base: str) -> DataFrame:
    """One ROC point per model and distinct score threshold."""
    roc = met.roc_points(_audit(spark, base, "model_id", "label", "score"), ["model_id"])
    return roc.select("model_id", "threshold", "tpr", "fpr")


def score_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under each model's ROC curve, with the label supports."""
    return met.score_auc(met.roc_points(_audit(spark, base, "model_id", "label", "score"), ["model_id"]), ["model_id"])


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Decisions per model in ten equal-width score bins, labelled or not."""
    scored = distinct_decisions(read_table(spark, base, "decisions", ["decision_id", "model_id", "score"]))
    return met.score_histogram(scored, ["model_id"])


def approx_contamination_cut(spark: SparkSession, base: str, contamination: float = 0.35,
                             accuracy: int = 100_000) -> DataFrame:
    """Per model, an approximate (1 - share) score cut and the rows strictly above it.

    ``percentile_approx`` keeps a bounded sketch per model, so this works where
    exact quantiles would hold every distinct score; its rank error is at most
    n / accuracy. The flagged count is exact for the returned cut.

    The cuts, one row per model, are sent to the decisions: dealt by model, all
    decisions of one would meet in a single task.
    """
    scored = distinct_decisions(read_table(spark, base, "decisions", ["decision_id", "model_id", "score"])) \
        .where(F.col("score").isNotNull())
    cuts = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", 1.0 - contamination, accuracy).alias("cut"))
    flagged = scored.join(F.broadcast(cuts.select("model_id", "cut")), "model_id").groupBy("model_id").agg(
        F.count_if(F.col("score") > F.col("cut")).alias("flagged"))
    return cuts.join(flagged, "model_id", "left").select(
        "model_id", "n", "cut", F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"))


AUDIT_ROWS_CTE = """
WITH d AS (SELECT DISTINCT * FROM decisions),
audit AS (
  SELECT decision_id, app_id, partner_id, model_id,
         CAST(date_trunc('month', decided_at AT TIME ZONE 'UTC') AS DATE) AS month,
         CAST(outcome AS INTEGER) AS label, CAST(decision AS INTEGER) AS prediction, score,
         upper(trim(status_sex)) AS status_sex,
         CAST((age >= 25)::INT + (age >= 50)::INT AS INTEGER) AS age_bin,
         upper(trim(foreign_worker)) AS foreign_worker
  FROM d WHERE outcome IS NOT NULL
),
long AS (
  SELECT 'status_sex' AS attribute, status_sex AS group_value, * EXCLUDE (status_sex) FROM audit WHERE status_sex IS NOT NULL
  UNION ALL
  SELECT 'age_bin', CAST(age_bin AS VARCHAR), * EXCLUDE (age_bin) FROM audit WHERE age_bin IS NOT NULL
  UNION ALL
  SELECT 'foreign_worker', foreign_worker, * EXCLUDE (foreign_worker) FROM audit WHERE foreign_worker IS NOT NULL
)
"""

DECISION_AUDIT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM decisions)
SELECT decision_id, app_id, partner_id, model_id,
       CAST(date_trunc('month', decided_at AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(outcome AS INTEGER) AS label, CAST(decision AS INTEGER) AS prediction, score,
       upper(trim(status_sex)) AS status_sex,
       CAST((age >= 25)::INT + (age >= 50)::INT AS INTEGER) AS age_bin,
       upper(trim(foreign_worker)) AS foreign_worker,
       app_id IN (SELECT app_id FROM loan_applications) AS has_application
FROM d WHERE outcome IS NOT NULL
"""

DECISION_AGE_BINS_SQL = """
SELECT DISTINCT decision_id, age, CAST((age >= 25)::INT + (age >= 50)::INT AS INTEGER) AS age_bin
FROM decisions
"""

SELECTION_RATES_SQL = AUDIT_ROWS_CTE + """
SELECT attribute, group_value, count(*)::BIGINT AS n, avg((prediction = 1)::DOUBLE) AS selection_rate
FROM long GROUP BY attribute, group_value
"""

PRIVILEGED_GROUPS_SQL = AUDIT_ROWS_CTE + """
, r AS (SELECT attribute, group_value, avg((prediction = 1)::DOUBLE) AS selection_rate
        FROM long GROUP BY attribute, group_value)
SELECT attribute, group_value, selection_rate,
       avg(selection_rate) OVER (PARTITION BY attribute) AS mean_rate,
       selection_rate > avg(selection_rate) OVER (PARTITION BY attribute) AS privileged
FROM r
"""

REMOVAL_SIDE_SQL = AUDIT_ROWS_CTE + """
, r AS (SELECT attribute, group_value, count(*) AS n, avg((prediction = 1)::DOUBLE) AS selection_rate
        FROM long GROUP BY attribute, group_value),
p AS (SELECT *, selection_rate > avg(selection_rate) OVER (PARTITION BY attribute) AS privileged FROM r),
s AS (SELECT attribute,
             coalesce(sum(n) FILTER (WHERE privileged), 0)::BIGINT AS privileged_rows,
             coalesce(sum(n) FILTER (WHERE NOT privileged), 0)::BIGINT AS unprivileged_rows
      FROM p GROUP BY attribute)
SELECT *, CASE WHEN privileged_rows >= unprivileged_rows THEN 'privileged' ELSE 'unprivileged' END AS side
FROM s
"""

GROUP_RATES_CORE = """
, g AS (
  SELECT attribute, group_value,
         count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
         count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp
  FROM long GROUP BY attribute, group_value),
gr AS (
  SELECT attribute, group_value, positives, negatives,
         CASE WHEN positives > 0 THEN tp::DOUBLE / positives END AS tpr,
         CASE WHEN negatives > 0 THEN fp::DOUBLE / negatives END AS fpr
  FROM g)
"""

GROUP_RATES_SQL = AUDIT_ROWS_CTE + GROUP_RATES_CORE + "SELECT * FROM gr"

FAIRNESS_AUDIT_SQL = AUDIT_ROWS_CTE + GROUP_RATES_CORE + """
, gaps AS (
  SELECT attribute, count(*)::INTEGER AS groups,
         max(coalesce(tpr, 0)) - min(coalesce(tpr, 0)) AS tpr_gap,
         max(coalesce(fpr, 0)) - min(coalesce(fpr, 0)) AS fpr_gap
  FROM gr GROUP BY attribute)
SELECT attribute, groups, tpr_gap, fpr_gap, (tpr_gap + fpr_gap) / 2 AS aod, greatest(tpr_gap, fpr_gap) AS eod
FROM gaps
"""

FAIRNESS_AUDIT_SKIP_UNDEFINED_SQL = AUDIT_ROWS_CTE + GROUP_RATES_CORE + """
, gaps AS (
  SELECT attribute,
         coalesce(max(tpr) - min(tpr), 0) AS tpr_gap,
         coalesce(max(fpr) - min(fpr), 0) AS fpr_gap
  FROM gr GROUP BY attribute)
SELECT attribute, tpr_gap, fpr_gap, (tpr_gap + fpr_gap) / 2 AS aod, greatest(tpr_gap, fpr_gap) AS eod
FROM gaps
"""

MOST_UNEQUAL_ATTRIBUTE_SQL = AUDIT_ROWS_CTE + GROUP_RATES_CORE + """
, gaps AS (
  SELECT attribute,
         max(coalesce(tpr, 0)) - min(coalesce(tpr, 0)) AS tpr_gap,
         max(coalesce(fpr, 0)) - min(coalesce(fpr, 0)) AS fpr_gap
  FROM gr GROUP BY attribute),
top AS (
  SELECT attribute, (tpr_gap + fpr_gap) / 2 AS aod, greatest(tpr_gap, fpr_gap) AS eod
  FROM gaps ORDER BY aod DESC, attribute ASC LIMIT 1),
r AS (SELECT attribute, group_value, avg((prediction = 1)::DOUBLE) AS selection_rate
      FROM long GROUP BY attribute, group_value),
p AS (SELECT *, selection_rate > avg(selection_rate) OVER (PARTITION BY attribute) AS privileged FROM r)
SELECT top.attribute, top.aod, top.eod,
       coalesce((SELECT list_sort(list(group_value)) FROM p WHERE p.attribute = top.attribute AND privileged),
                []::VARCHAR[]) AS privileged_groups
FROM top
"""

_BY_GAPS = """
, g AS (
  SELECT {keys}, attribute, group_value, count(*) AS rows,
         count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label = 0) AS negatives,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp
  FROM long {where} GROUP BY {keys}, attribute, group_value),
gr AS (
  SELECT *, coalesce(CASE WHEN positives > 0 THEN tp::DOUBLE / positives END, 0) AS tpr,
            coalesce(CASE WHEN negatives > 0 THEN fp::DOUBLE / negatives END, 0) AS fpr
  FROM g),
gaps AS (
  SELECT {keys}, attribute, sum(rows)::BIGINT AS rows, count(*)::INTEGER AS groups,
         max(tpr) - min(tpr) AS tpr_gap, max(fpr) - min(fpr) AS fpr_gap
  FROM gr GROUP BY {keys}, attribute)
"""

FAIRNESS_BY_MODEL_SQL = AUDIT_ROWS_CTE + _BY_GAPS.format(keys="model_id", where="") + """
SELECT model_id, attribute, rows, tpr_gap, fpr_gap, (tpr_gap + fpr_gap) / 2 AS aod,
       greatest(tpr_gap, fpr_gap) AS eod
FROM gaps
"""

FAIRNESS_BY_MODEL_MONTH_SQL = AUDIT_ROWS_CTE + _BY_GAPS.format(
    keys="model_id, month", where="WHERE attribute = 'status_sex'") + """
SELECT model_id, month, rows, (tpr_gap + fpr_gap) / 2 AS aod, greatest(tpr_gap, fpr_gap) AS eod
FROM gaps
"""

PARTNER_FAIRNESS_SQL = AUDIT_ROWS_CTE + _BY_GAPS.format(
    keys="partner_id", where="WHERE attribute = 'status_sex'") + """
SELECT gaps.partner_id, p.partner_name, p.region, rows, groups,
       (tpr_gap + fpr_gap) / 2 AS aod, greatest(tpr_gap, fpr_gap) AS eod
FROM gaps LEFT JOIN partners p ON p.partner_id = gaps.partner_id
"""

CONFUSION_CORE = """
, c AS (
  SELECT model_id,
         count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp
  FROM audit GROUP BY model_id)
"""

CONFUSION_BY_MODEL_SQL = AUDIT_ROWS_CTE + CONFUSION_CORE + "SELECT * FROM c"

RATES_BY_MODEL_SQL = AUDIT_ROWS_CTE + CONFUSION_CORE + """
SELECT model_id,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS tpr,
       CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) END AS fpr,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy
FROM c
"""

HARD_AUC_SQL = AUDIT_ROWS_CTE + CONFUSION_CORE + """
SELECT model_id,
       (CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END + 1
        - CASE WHEN fp + tn > 0 THEN fp::DOUBLE / (fp + tn) END) / 2 AS auc_hard
FROM c
"""

CLASSIFICATION_REPORT_BY_MODEL_SQL = AUDIT_ROWS_CTE + CONFUSION_CORE + """
, k AS (
  SELECT model_id, '0' AS class_name,
         coalesce(CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) END, 0) AS precision,
         coalesce(CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END, 0) AS recall,
         (tn + fp)::BIGINT AS support
  FROM c
  UNION ALL
  SELECT model_id, '1',
         coalesce(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END, 0),
         coalesce(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END, 0),
         (tp + fn)::BIGINT
  FROM c),
kf AS (
  SELECT *, coalesce(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END, 0) AS f1
  FROM k)
SELECT model_id, class_name, precision, recall, f1, support FROM kf
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM kf GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg',
       coalesce(CASE WHEN sum(support) > 0 THEN sum(precision * support) / sum(support) END, 0),
       coalesce(CASE WHEN sum(support) > 0 THEN sum(recall * support) / sum(support) END, 0),
       coalesce(CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) END, 0),
       sum(support)::BIGINT
FROM kf GROUP BY model_id
"""

MACRO_F1_BY_MODEL_MONTH_SQL = AUDIT_ROWS_CTE + """
, c AS (
  SELECT model_id, month, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM audit GROUP BY model_id, month),
pr AS (
  SELECT model_id, month, rows,
         coalesce(CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) END, 0) AS p0,
         coalesce(CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) END, 0) AS r0,
         coalesce(CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END, 0) AS p1,
         coalesce(CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END, 0) AS r1
  FROM c)
SELECT model_id, month,
       (coalesce(CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) END, 0)
        + coalesce(CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) END, 0)) / 2 AS macro_f1,
       rows
FROM pr
"""

FAIR_CUTOFFS_SQL = AUDIT_ROWS_CTE + """
, scored AS (
  SELECT model_id, score, status_sex, label FROM audit
  WHERE score IS NOT NULL AND NOT isnan(score) AND status_sex IS NOT NULL),
cutoffs AS (
  SELECT model_id, score AS cutoff FROM scored
  UNION SELECT model_id, 0.5 FROM scored),
per_group AS (
  SELECT model_id, cutoff, status_sex, count(*) AS n,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q,
         count(*) FILTER (WHERE label = 1 AND score >= cutoff) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= cutoff) AS fp
  FROM cutoffs JOIN scored USING (model_id) GROUP BY ALL),
measured AS (
  SELECT model_id, cutoff, sum(n)::BIGINT AS rows, sum(p) AS p, sum(q) AS q, sum(tp) AS tp, sum(fp) AS fp,
         (max(CASE WHEN p > 0 THEN tp / p ELSE 0 END) - min(CASE WHEN p > 0 THEN tp / p ELSE 0 END)
          + max(CASE WHEN q > 0 THEN fp / q ELSE 0 END) - min(CASE WHEN q > 0 THEN fp / q ELSE 0 END)) / 2 AS aod
  FROM per_group GROUP BY ALL),
rated AS (
  SELECT model_id, cutoff, rows, aod,
         (CASE WHEN tp > 0 THEN 2 * tp / (tp + fp + p) ELSE 0 END
          + CASE WHEN q > fp THEN 2 * (q - fp) / (q - fp + p - tp + q) ELSE 0 END) / 2 AS f1_macro
  FROM measured),
base AS (SELECT model_id, aod AS base_aod, f1_macro AS base_f1_macro FROM rated WHERE cutoff = 0.5)
SELECT model_id, rows, cutoff, aod, f1_macro, base_aod, base_f1_macro
FROM rated JOIN base USING (model_id)
WHERE round(f1_macro, 9) >= round(base_f1_macro, 9)
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round(aod, 9), round(f1_macro, 9) DESC, cutoff DESC) = 1
"""

ROC_POINTS_SQL = AUDIT_ROWS_CTE + """
, pts AS (
  SELECT model_id, score AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM audit WHERE score IS NOT NULL GROUP BY model_id, score),
cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model_id) AS p_all, sum(neg) OVER (PARTITION BY model_id) AS n_all
  FROM pts WINDOW w AS (PARTITION BY model_id ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING))
SELECT model_id, threshold,
       CASE WHEN p_all > 0 THEN cum_pos::DOUBLE / p_all END AS tpr,
       CASE WHEN n_all > 0 THEN cum_neg::DOUBLE / n_all END AS fpr
FROM cum
"""

SCORE_AUC_SQL = AUDIT_ROWS_CTE + """
, s AS (SELECT model_id, score, label FROM audit WHERE score IS NOT NULL),
tot AS (SELECT model_id, count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
               count(*) FILTER (WHERE label = 0)::BIGINT AS negatives FROM s GROUP BY model_id),
ranked AS (SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY score) AS lo,
                  count(*) OVER (PARTITION BY model_id, score) AS ties FROM s),
ranksum AS (SELECT model_id, sum(lo + (ties - 1) / 2.0) FILTER (WHERE label = 1) AS r1 FROM ranked
            WHERE label IN (0, 1) GROUP BY model_id)
SELECT tot.model_id,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (r1 - positives * (positives + 1) / 2.0) / (positives::DOUBLE * negatives) END AS auc,
       positives, negatives
FROM tot LEFT JOIN ranksum USING (model_id)
"""

SCORE_HISTOGRAM_SQL = """
WITH d AS (SELECT DISTINCT decision_id, model_id, score FROM decisions WHERE score IS NOT NULL),
models AS (SELECT DISTINCT model_id FROM d),
bins AS (SELECT b::INTEGER AS bin FROM range(10) t(b)),
binned AS (
  SELECT model_id,
         (score >= 0.1)::INT + (score >= 0.2)::INT + (score >= 0.3)::INT + (score >= 0.4)::INT
         + (score >= 0.5)::INT + (score >= 0.6)::INT + (score >= 0.7)::INT + (score >= 0.8)::INT
         + (score >= 0.9)::INT AS bin
  FROM d WHERE score >= 0 AND score <= 1)
SELECT m.model_id, b.bin, b.bin::DOUBLE / 10 AS lower, (b.bin + 1)::DOUBLE / 10 AS upper,
       (SELECT count(*) FROM binned x WHERE x.model_id = m.model_id AND x.bin = b.bin)::BIGINT AS rows
FROM models m, bins b
"""

PARTNER_SELECTION_RATES_SQL = AUDIT_ROWS_CTE + """
, per AS (
  SELECT partner_id, status_sex, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE prediction = 1)::BIGINT AS approvals
  FROM audit WHERE status_sex IS NOT NULL GROUP BY partner_id, status_sex),
r AS (
  SELECT *, approvals::DOUBLE / n AS selection_rate,
         sum(approvals) OVER (PARTITION BY status_sex)::DOUBLE / sum(n) OVER (PARTITION BY status_sex)
           AS all_partners_rate,
         n::DOUBLE / sum(n) OVER (PARTITION BY status_sex) AS group_share
  FROM per)
SELECT r.partner_id, p.partner_name, status_sex, n, approvals, selection_rate, all_partners_rate,
       selection_rate - all_partners_rate AS rate_diff, group_share,
       max(selection_rate) OVER (PARTITION BY r.partner_id) - min(selection_rate) OVER (PARTITION BY r.partner_id)
         AS partner_rate_gap
FROM r LEFT JOIN partners p ON p.partner_id = r.partner_id
"""

CHANNEL_FAIRNESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM decisions),
a AS (SELECT channel, upper(trim(status_sex)) AS s, outcome AS label, decision AS p
      FROM d WHERE outcome IS NOT NULL AND status_sex IS NOT NULL),
c AS (SELECT DISTINCT channel FROM a),
scoped AS (
  SELECT channel, 'own' AS scope, s, label, p FROM a
  UNION ALL SELECT c.channel, 'all', s, label, p FROM c, a
  UNION ALL SELECT c.channel, 'rest', s, label, p FROM c JOIN a ON a.channel <> c.channel),
g AS (
  SELECT channel, scope, s, count(*) AS n,
         coalesce(avg(p) FILTER (WHERE label = 1), 0) AS tpr, coalesce(avg(p) FILTER (WHERE label = 0), 0) AS fpr
  FROM scoped GROUP BY channel, scope, s),
gaps AS (
  SELECT channel, scope, sum(n)::BIGINT AS n, count(*)::INTEGER AS k,
         (max(tpr) - min(tpr) + max(fpr) - min(fpr)) / 2 AS aod, greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS eod
  FROM g GROUP BY channel, scope)
SELECT o.channel, o.n AS rows, o.k AS groups, o.aod, o.eod, t.aod AS overall_aod, t.eod AS overall_eod,
       r.aod AS aod_without, r.eod AS eod_without
FROM gaps o JOIN gaps t ON t.channel = o.channel AND t.scope = 'all'
LEFT JOIN gaps r ON r.channel = o.channel AND r.scope = 'rest'
WHERE o.scope = 'own'
"""

DECISION_RATE_DRIFT_SQL = AUDIT_ROWS_CTE + """
, m AS (
  SELECT model_id, attribute, group_value, month, count(*)::BIGINT AS n,
         avg((prediction = 1)::DOUBLE) AS selection_rate
  FROM long GROUP BY model_id, attribute, group_value, month)
SELECT model_id, attribute, group_value, month, n, selection_rate,
       lag(month) OVER w AS previous_month, lag(selection_rate) OVER w AS previous_rate,
       selection_rate - lag(selection_rate) OVER w AS rate_change
FROM m
WINDOW w AS (PARTITION BY model_id, attribute, group_value ORDER BY month)
"""

_GAP_ATTRIBUTES = ("checking_status", "credit_history", "purpose", "savings", "employment_since", "other_debtors", "property",
                   "other_installment_plans", "housing", "job", "telephone", "foreign_worker")

DECISION_GAP_SOURCES_SQL = """
WITH d AS (
  SELECT DISTINCT decision_id, app_id, model_id, decided_at, decision AS prediction, upper(trim(status_sex)) AS status_sex
  FROM decisions WHERE outcome IS NOT NULL AND status_sex IS NOT NULL),
a AS (SELECT DISTINCT app_id, version, updated_at, """ + ", ".join(f"upper(trim({c})) AS {c}" for c in _GAP_ATTRIBUTES) + """
      FROM loan_applications),
seen AS (
  SELECT d.decision_id, d.model_id, d.status_sex, d.prediction, a.* FROM d JOIN a USING (app_id)
  QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY a.updated_at <= decided_at DESC,
                             CASE WHEN a.updated_at <= decided_at THEN -a.version ELSE a.version END) = 1),
long AS (""" + " UNION ALL ".join(
    f"SELECT model_id, '{c}' AS attribute, {c} AS value, status_sex, prediction FROM seen" for c in _GAP_ATTRIBUTES) + """),
rated AS (SELECT *, avg(prediction) OVER (PARTITION BY model_id, attribute, value) AS value_rate,
                 avg(prediction) OVER (PARTITION BY model_id, attribute) AS whole_rate FROM long)
SELECT model_id, attribute, status_sex, count(*) AS rows, avg(prediction) AS approval_rate,
       avg(value_rate) AS expected_rate, avg(whole_rate) AS model_rate
FROM rated GROUP BY ALL
"""
