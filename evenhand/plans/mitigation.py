"""The fairness mitigation jobs: audit a trained model, choose the attribute and sides,
search outlier-removal candidates by cross-validation, refit, evaluate on held-out
rows and report the trade-off.

Classifiers in these jobs are L2 logistic regressions fitted in batches
(``learn.fit_logistic_many``), so the baseline, the preprocessed model and
every (candidate, fold) model share one learner and many models train in
the same passes over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import parse_decimal_string
from ..operators import encode as enc
from ..operators import fairness as fair
from ..operators import learn
from ..operators import metrics as met
from ..operators import mitigate as mit
from ..operators import search as srch
from ..operators.anomaly.agreement import flag_agreement
from ..operators.prepare import Preparer
from ..session import cut_lineage, work_path
from ..sources.decisions import decision_audit_rows
from ..sources.delimited import write_table
from ..sources.search_scores import load_search_scores
from ..sources.tables import read_table
from . import modeling as md

METRICS = ("aod", "eod", "accuracy", "tpr", "fpr", "precision_macro", "recall_macro", "f1_macro", "auc")
DEFAULT_FOLDS = 5


def _all_true(n_models: int):
    return lambda pdf: np.ones((len(pdf), n_models), dtype=bool)


def search_inputs(spark: SparkSession, base: str, dataset: str, group: str, show_attribute: bool = False):
    """(train, test, group column): prepared rows with classifier (x) and detector (xd) features.

    The detector sees the sensitive attributes only with ``show_attribute``; the classifier always does.
    """
    info = md.DATASETS[dataset]
    spec = info["spec"]
    model, train, test = md.prepared_split(spark, base, dataset, group)
    names = model.feature_names
    hidden = {n for n in names for s in spec.sensitive if n == s or n.startswith(f"{s}_")}
    kept = [n for n in names if show_attribute or n not in hidden]
    group_col = f"group_{group}"

    def shape(df: DataFrame) -> DataFrame:
        return df.select(spec.key, "label", group_col, F.array(*[F.col(n) for n in names]).alias("x"),
                         F.array(*[F.col(n) for n in kept]).alias("xd"))
    return cut_lineage(shape(train)), cut_lineage(shape(test)), group_col


def load_candidates(spark: SparkSession, base: str, grid: str | None = None) -> list[dict]:
    """The candidates of one grid or of all (a small configuration table), in id order."""
    table = read_table(spark, base, "candidates")
    rows = (table if grid is None else table.where(F.col("grid_name") == grid)).orderBy("candidate_id").collect()
    return [{"candidate_id": r["candidate_id"], "detector": r["detector"], "params": dict(r["params"] or {}),
             "contamination": r["contamination"], "side": r["side"]} for r in rows]


def _predictions(rows: DataFrame, weights: np.ndarray, key: str, group_col: str) -> DataFrame:
    return mit.predict_many(rows, weights, key, ["label", group_col]).withColumnRenamed(group_col, "group")


def report_metrics(preds: DataFrame, by: list[str]) -> DataFrame:
    """Long (by..., metric, value): the nine report metrics per group of prediction rows."""
    gaps = fair.fairness_gaps(fair.group_rates(preds, ["group"], by=by), by=by)
    counts = met.confusion_counts(preds, by)
    rates = met.rates_from_counts(counts, by)
    report = met.classification_report_from_counts(counts, by).where(F.col("class_name") == "macro avg")
    auc = met.score_auc(met.roc_points(preds, by), by)
    wide = (gaps.select(*by, "aod", "eod").join(rates, by).join(
        report.select(*by, F.col("precision").alias("precision_macro"), F.col("recall").alias("recall_macro"),
                      F.col("f1").alias("f1_macro")), by).join(auc.select(*by, "auc"), by))
    return wide.select(*by, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double")
                                                          .alias("value")) for m in METRICS])).alias("_m")
                       ).select(*by, "_m.metric", "_m.value")


def initial_model(train: DataFrame, key: str, group_col: str):
    """The unmitigated prepared model, and the privileged groups from its training predictions."""
    weights = learn.fit_logistic_many(train, 1, _all_true(1))
    preds = _predictions(train, weights, key, group_col)
    return weights, mit.privileged_values(preds, "group")


def _distinct_candidates(cands: list[dict]) -> tuple[list[dict], Callable[[DataFrame], DataFrame]]:
    """One candidate of those that remove the same rows, and a function that gives its results to all of them.

    Grids overlap: the same detector, settings, share and side may stand in several under different ids.
    """
    same: dict[tuple, list[dict]] = {}
    for c in cands:
        same.setdefault((mit.flag_key(c), c["side"]), []).append(c)
    firsts = [members[0] for members in same.values()]

    def for_all(results: DataFrame) -> DataFrame:
        ids = F.create_map(*[v for members in same.values() for v in (
            F.lit(int(members[0]["candidate_id"])), F.array(*[F.lit(int(c["candidate_id"])) for c in members]))])
        others = [c for c in results.columns if c != "candidate_id"]
        return results.select(F.explode(ids[F.col("candidate_id")]).alias("candidate_id"), *others)

    return firsts, for_all


def fair_grid_search(spark: SparkSession, base: str, dataset: str = "credit", group: str | None = None,
                     grid: str | None = None, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Cross-validated AOD, EOD, macro F1 and TPR/FPR gaps per fold of every candidate, or of those of one grid."""
    info = md.DATASETS[dataset]
    group = group or info["group"]
    train, _, group_col = search_inputs(spark, base, dataset, group)
    _, privileged = initial_model(train, info["spec"].key, group_col)
    cands, for_all = _distinct_candidates(load_candidates(spark, base, grid))
    return for_all(mit.fair_grid_search(train, info["spec"].key, group_col, cands, privileged, k=folds,
                                        candidate_ids=[c["candidate_id"] for c in cands]))


def candidate_removals(spark: SparkSession, base: str, dataset: str = "credit", group: str | None = None,
                       grid: str | None = None, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Rows each candidate, of all grids or of one, removes per cross-validation fold, by side.

    Uses the same training rows, folds, privileged groups and detector scores
    as ``fair_grid_search``, so a reader can check that a candidate flags
    about its share of each fold and removes rows of its own side only.
    """
    info = md.DATASETS[dataset]
    group = group or info["group"]
    train, _, group_col = search_inputs(spark, base, dataset, group)
    _, privileged = initial_model(train, info["spec"].key, group_col)
    cands, for_all = _distinct_candidates(load_candidates(spark, base, grid))
    return for_all(mit.removal_report(train, info["spec"].key, group_col, cands, privileged, k=folds,
                                      candidate_ids=[c["candidate_id"] for c in cands]))


def detector_agreement(spark: SparkSession, base: str, dataset: str = "credit", grid: str = "default") -> DataFrame:
    """Overlap of the training rows that different detectors flag at the same share.

    Each detector of the grid is scored once with the settings of its first
    candidate on the same training rows the search uses (features without
    the label or the sensitive attribute); the one-class boundary is fitted at
    the mean share of its candidates, as in the search. For every share of the
    grid and every pair of detectors: rows, rows each flags, rows both flag
    and their Jaccard index. Low overlap means the choice of detector, not
    just the share, decides which rows a mitigation removes.
    """
    info = md.DATASETS[dataset]
    key = info["spec"].key
    train, _, _ = search_inputs(spark, base, dataset, info["group"])
    points = train.select(key, F.col("xd").alias("x"))
    cands = load_candidates(spark, base, grid)
    firsts: dict[str, dict] = {}
    shares: dict[str, list[float]] = {}
    for c in cands:
        firsts.setdefault(c["detector"], c)
        shares.setdefault(c["detector"], []).append(float(c["contamination"]))
    detectors = sorted(firsts)
    scores = None
    for name in detectors:
        scored = mit.detector_scores(points, key, name, firsts[name]["params"], float(np.mean(shares[name])))
        scored = cut_lineage(scored.select(key, F.lit(name).alias("detector"), "anomaly_score"))
        scores = scored if scores is None else scores.unionByName(scored)
    all_shares = sorted({s for v in shares.values() for s in v})
    return flag_agreement(scores, key, detectors, all_shares)


def outlier_filtered_classifier(spark: SparkSession, base: str, candidate_id: int = 0,
                                show_attribute: bool = False) -> DataFrame:
    """Remove one candidate's flagged training rows on its side, train, and measure on test rows.

    ``show_attribute`` lets the detector see the sensitive attributes.
    """
    key = "app_id"
    train, test, group_col = search_inputs(spark, base, "credit", "status_sex", show_attribute)
    _, privileged = initial_model(train, key, group_col)
    cand = [c for i, c in _all_candidates(spark, base).items() if i == candidate_id]
    weights, removed = mit.fit_filtered(train, key, group_col, cand, privileged)
    scores = report_metrics(_predictions(test, weights, key, group_col), ["model"]).groupBy("model").pivot(
        "metric", list(METRICS)).agg(F.first("value"))
    c = cand[0]
    return scores.select(F.lit(candidate_id).cast("long").alias("candidate_id"), F.lit(c["detector"]).alias("detector"),
                         F.lit(c["contamination"]).alias("contamination"), F.lit(c["side"]).alias("side"),
                         F.lit(removed.count()).cast("long").alias("removed_rows"),
                         F.lit(train.count()).cast("long").alias("train_rows"), *METRICS)


def _logged_searches(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(cross-validation summary of every logged search run, each run's dataset)."""
    loaded = load_search_scores(read_table(spark, base, "search_scores"))
    runs = loaded.groupBy("run_id").agg(F.mode("dataset", True).alias("dataset"))
    return srch.cv_summary(loaded.where(F.col("stage") == "cv")), runs


def _all_candidates(spark: SparkSession, base: str) -> dict:
    return {c["candidate_id"]: c for c in load_candidates(spark, base)}


def _refit_on_datasets(spark: SparkSession, base: str, chosen: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Per dataset: its name and the test-row predictions of the candidates that ``chosen`` (dataset, candidate_id) names.

    However many runs chose a candidate, it is fitted once; there are at most as many fits as candidates.
    """
    by_id = _all_candidates(spark, base)
    ids: dict[str, list[int]] = {}
    for row in chosen.select("dataset", "candidate_id").distinct().orderBy("dataset", "candidate_id").collect():
        if row["dataset"] in md.DATASETS and row["candidate_id"] in by_id:
            ids.setdefault(row["dataset"], []).append(row["candidate_id"])
    for dataset, members in ids.items():
        info = md.DATASETS[dataset]
        key = info["spec"].key
        train, test, group_col = search_inputs(spark, base, dataset, info["group"])
        _, privileged = initial_model(train, key, group_col)
        weights, _ = mit.fit_filtered(train, key, group_col, [by_id[i] for i in members], privileged)
        candidate = F.element_at(F.array(*[F.lit(i).cast("long") for i in members]), F.col("model") + 1)
        yield dataset, _predictions(test, weights, key, group_col).withColumnRenamed(key, "row_id").withColumn(
            "candidate_id", candidate)


def refit_best_candidate(spark: SparkSession, base: str, target: str = "aod") -> DataFrame:
    """Refit the best cross-validated candidate of every search run on the run's dataset; predict the test rows.

    A run without a measured candidate gives no rows.
    """
    summary, runs = _logged_searches(spark, base)
    best = cut_lineage(srch.best_candidates(summary).where(F.col("target") == target).join(runs, "run_id")
                       .select("run_id", "dataset", "candidate_id"))
    out = spark.createDataFrame([], "run_id long, dataset string, candidate_id long, row_id long, label int, "
                                    "prediction int, score double")
    for dataset, preds in _refit_on_datasets(spark, base, best):
        out = out.unionByName(preds.join(best.where(F.col("dataset") == dataset), "candidate_id").select(*out.columns))
    return out


def evaluate_top_candidates(spark: SparkSession, base: str, aod_max: float = 0.2, eod_max: float = 0.3,
                            f1_min: float = 0.6, n: int = 50) -> DataFrame:
    """Refit every search run's kept candidates on the run's dataset; EOD, AOD, macro F1 and gaps on test rows."""
    summary, runs = _logged_searches(spark, base)
    top = srch.top_candidates(summary, aod_max=aod_max, eod_max=eod_max, f1_min=f1_min, n=n)
    top = cut_lineage(top.join(runs, "run_id").select("run_id", "dataset", "candidate_id"))
    measured = ["eod", "aod", "f1_macro", "tpr_diff", "fpr_diff"]
    out = spark.createDataFrame([], "run_id long, dataset string, candidate_id long, " +
                                ", ".join(f"{m} double" for m in measured))
    for dataset, preds in _refit_on_datasets(spark, base, top):
        scores = mit.candidate_scores(preds, ["candidate_id"]).groupBy("candidate_id").pivot("metric", measured).agg(
            F.first("value"))
        out = out.unionByName(scores.join(top.where(F.col("dataset") == dataset), "candidate_id").select(*out.columns))
    return out


class PreparedModel(NamedTuple):
    """Rows split and prepared for one sensitive attribute, and the unmitigated model of the training rows."""

    train: DataFrame
    test: DataFrame
    group_col: str
    weights: np.ndarray


def _prepared_model(spark: SparkSession, base: str, dataset: str, attribute: str) -> PreparedModel:
    train, test, group_col = search_inputs(spark, base, dataset, attribute)
    return PreparedModel(train, test, group_col, learn.fit_logistic_many(train, 1, _all_true(1)))


def _prepared_models(spark: SparkSession, base: str, dataset: str) -> dict[str, PreparedModel]:
    """One per sensitive attribute; their jobs are submitted side by side."""
    attributes = md.DATASETS[dataset]["spec"].sensitive
    with ThreadPoolExecutor(len(attributes)) as pool:
        return dict(zip(attributes, pool.map(lambda a: _prepared_model(spark, base, dataset, a), attributes), strict=True))


def _attribute_gaps(models: dict[str, PreparedModel], key: str) -> DataFrame:
    """The test-row gaps of each sensitive attribute's model."""
    out = None
    for attr, model in models.items():
        preds = _predictions(model.test, model.weights, key, model.group_col)
        gaps = fair.fairness_gaps(fair.group_rates(preds, ["group"]))
        row = gaps.select(F.lit(attr).alias("attribute"), "groups", "aod", "eod")
        out = row if out is None else out.unionByName(row)
    return out


def most_biased_attribute(spark: SparkSession, base: str, metric: str = "aod") -> DataFrame:
    """Each credit sensitive attribute's test-row gaps, and which one is the most biased."""
    gaps = cut_lineage(_attribute_gaps(_prepared_models(spark, base, "credit"), md.CREDIT_SPEC.key))
    top = gaps.orderBy(F.col(metric).desc(), F.col("attribute").asc()).first()["attribute"]
    return gaps.withColumn("most_biased", F.col("attribute") == F.lit(top))


def _baseline_rows(spark: SparkSession, base: str, dataset: str, group: str) -> tuple[DataFrame, DataFrame, str]:
    """Baseline features: every level dummy-encoded on the whole table, numbers unfilled but marked."""
    info = md.DATASETS[dataset]
    spec = info["spec"]
    rows = md.model_rows(spark, base, dataset)
    if dataset == "credit":
        rows = rows.withColumn("credit_amount_number", parse_decimal_string("credit_amount"))
    numbers = info["baseline_numeric"] + (["credit_amount_number"] if dataset == "credit" else [])
    levels = enc.collect_levels(enc.level_table(rows, info["baseline_categorical"], drop_binary_first=False))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(md.MISSING_NUMBER)) for c in numbers] + \
        [F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0)) for c, lvs in levels.items() for lv in lvs]
    split = md.split_rows(rows, spec, group)
    group_col = f"group_{group}"
    grp = md.bin_by_splits(group, spec.bins[group]) if group in spec.bins else F.col(group)
    shaped = split.select(spec.key, "label", "split", grp.cast("string").alias(group_col), F.array(*cols).alias("x"))
    shaped = cut_lineage(shaped)
    return shaped.where(F.col("split") == "train"), shaped.where(F.col("split") == "test"), group_col


def _comparison(spark: SparkSession, base: str, dataset: str, group: str, model: PreparedModel) -> DataFrame:
    """(metric, base, initial): baseline and preprocessed models on the held-out rows."""
    key = md.DATASETS[dataset]["spec"].key
    b_train, b_test, b_group = _baseline_rows(spark, base, dataset, group)
    w_base = learn.fit_logistic_many(b_train, 1, _all_true(1))
    base_scores = report_metrics(_predictions(b_test, w_base, key, b_group), ["model"])
    init_scores = report_metrics(_predictions(model.test, model.weights, key, model.group_col), ["model"])
    return base_scores.select("metric", F.col("value").alias("base")).join(
        init_scores.select("metric", F.col("value").alias("initial")), "metric")


def preprocessing_impact(spark: SparkSession, base: str) -> DataFrame:
    """Baseline against preprocessed model per dataset and attribute on the nine report metrics."""
    out = None
    for dataset in md.DATASETS:
        for attr, model in _prepared_models(spark, base, dataset).items():
            part = _comparison(spark, base, dataset, attr, model).select(
                F.lit(dataset).alias("dataset"), F.lit(attr).alias("attribute"), "metric", "base", "initial")
            out = part if out is None else out.unionByName(part)
    return out


def mitigation_report(spark: SparkSession, base: str, dataset: str, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """The whole job for one dataset; one row per report metric.

    Audit every sensitive attribute, choose the most biased one, find its
    privileged groups and the side to clean, cross-validate the candidates of
    that side's grid, refit the cross-validation winner (lowest mean AOD) and
    every candidate on all training rows, and compare on held-out rows: base,
    initial (preprocessed), cv_best and test_best (the best candidate on the
    held-out rows, an optimistic reference).
    """
    info = md.DATASETS[dataset]
    key = info["spec"].key
    models = _prepared_models(spark, base, dataset)
    gaps = _attribute_gaps(models, key)
    attribute = gaps.orderBy(F.col("aod").desc(), F.col("attribute").asc()).first()["attribute"]
    train, test, group_col, weights0 = models[attribute]
    preds0 = _predictions(train, weights0, key, group_col)
    privileged = mit.privileged_values(preds0, "group")
    rates = fair.selection_rates(preds0, ["group"])
    side = fair.removal_side(fair.privileged_groups(rates), rates).first()["side"]
    grid = "default_priv" if side == "privileged" else "default"
    cands = load_candidates(spark, base, grid)
    search = mit.search_candidates(train, key, group_col, cands, privileged, k=folds,
                                   candidate_ids=[c["candidate_id"] for c in cands])
    weights = search.models[:, -1]
    summary = srch.cv_summary(search.scores.withColumn("run_id", F.lit(0)))
    best_id = srch.best_candidates(summary).where(F.col("target") == "aod").first()["candidate_id"]
    per_cand = cut_lineage(report_metrics(_predictions(test, weights, key, group_col), ["model"]))
    ids = F.element_at(F.array(*[F.lit(int(c["candidate_id"])) for c in cands]), F.col("model") + 1)
    per_cand = per_cand.withColumn("candidate_id", ids)
    wide = per_cand.groupBy("candidate_id").pivot("metric", ["aod", "f1_macro"]).agg(F.first("value"))
    test_best = wide.orderBy(F.col("aod").asc_nulls_last(), F.col("f1_macro").desc_nulls_last(),
                             F.col("candidate_id")).first()["candidate_id"]
    comparison = _comparison(spark, base, dataset, attribute, models[attribute])
    cv_best = per_cand.where(F.col("candidate_id") == best_id).select("metric", F.col("value").alias("cv_best"))
    t_best = per_cand.where(F.col("candidate_id") == test_best).select("metric", F.col("value").alias("test_best"))
    favoured = sorted(g for g, p in privileged.items() if p)
    return comparison.join(cv_best, "metric").join(t_best, "metric").select(
        F.lit(dataset).alias("dataset"), F.lit(attribute).alias("attribute"),
        F.lit(",".join(favoured)).alias("privileged_groups"), F.lit(side).alias("side"),
        F.lit(int(best_id)).cast("long").alias("cv_best_candidate"),
        F.lit(int(test_best)).cast("long").alias("test_best_candidate"),
        "metric", "base", "initial", "cv_best", "test_best")


def _sides(preds: DataFrame) -> tuple[dict, str]:
    """(which groups are privileged, the side to clean) from a model's predictions on its training rows."""
    rates = fair.selection_rates(preds, ["group"])
    privileged = fair.privileged_groups(rates)
    return ({r["group_value"]: bool(r["privileged"]) for r in privileged.collect()},
            fair.removal_side(privileged, rates).first()["side"])


def _wide_scores(preds: DataFrame) -> dict[int, dict[str, float]]:
    """aod, eod and f1_macro of each model's predictions."""
    found: dict[int, dict[str, float]] = {}
    for r in mit.candidate_scores(preds, ["model"]).collect():
        found.setdefault(r["model"], {})[r["metric"]] = r["value"]
    return found


def mitigation_options(spark: SparkSession, base: str, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """The credit mitigation for every learner, detector view and target metric, compared on held-out applications.

    A row names the candidate that wins the cross-validation by its target, its cross-validated means, what it
    measures on the test rows after a refit, and the same learner without removal. Detectors run once per view:
    both learners and both grids clean the same flagged rows, each on its own side. Every candidate's scores per
    fold are also written as a delimited table with a header.
    """
    key, dataset = md.CREDIT_SPEC.key, "credit"
    train, test, group_col = search_inputs(spark, base, dataset, "status_sex")
    grids = {side: load_candidates(spark, base, grid) for side, grid in
             (("unprivileged", "default"), ("privileged", "default_priv"))}
    plain = {}
    for learner in learn.LEARNERS:
        model = learn.fit_many(train, key, 1, _all_true(1), learner, preset=dataset)
        plain[learner] = (*_sides(_predictions(train, model, key, group_col)), _wide_scores(_predictions(test, model, key, group_col))[0])
    needed = [c for side in {side for _, side, _ in plain.values()} for c in grids[side]]
    test_rows, out, logged = test.count(), [], None
    for shown in (False, True):
        rows = train.withColumn("xd", F.col("x")) if shown else train
        shared = mit.search_rows(rows, key, group_col, needed, folds)
        for learner, (privileged, side, unmitigated) in plain.items():
            cands = grids[side]
            ids = [c["candidate_id"] for c in cands]
            search = mit.search_candidates(rows, key, group_col, cands, privileged, folds, candidate_ids=ids,
                                           learner=learner, preset=dataset, shared=shared)
            scores = cut_lineage(search.scores)
            summary = srch.cv_summary(scores.withColumn("run_id", F.lit(0)))
            means: dict[int, dict[str, float]] = {}
            for r in summary.collect():
                means.setdefault(r["candidate_id"], {})[r["metric"]] = r["mean"]
            winners = {r["target"]: r["candidate_id"] for r in srch.best_candidates(summary).collect()}
            chosen = sorted(set(winners.values()))
            tested = _wide_scores(_predictions(test, search.models[[ids.index(c) for c in chosen], -1], key, group_col))
            for target, candidate in winners.items():
                found = [means[candidate], unmitigated, tested[chosen.index(candidate)]]
                cv, before, after = ([scores_of[m] for m in srch.SEARCH_METRICS] for scores_of in found)
                out.append((learner, shown, target, candidate, *cv, test_rows, *before, *after))
            part = scores.select(F.lit(learner).alias("learner"), F.lit(shown).alias("attribute_shown"), "*")
            logged = part if logged is None else logged.unionByName(part)
    write_table(logged, work_path(spark, "mitigation_options"))
    measured = [f"{prefix}{m} double" for prefix in ("cv_", "base_", "") for m in srch.SEARCH_METRICS]
    return spark.createDataFrame(out, ", ".join([
        "learner string, attribute_shown boolean, target string, candidate_id long", *measured[:3], "test_rows long", *measured[3:]]))


def mitigated_against_live(spark: SparkSession, base: str, grid: str = "default", folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Each live decision model against a mitigated classifier, on the same past decisions.

    All labelled applications are searched for the removal setting with the smallest cross-validated AOD. An
    application is then predicted by that setting's model of the folds without it, so no model judges rows it has
    learned from; missing values are filled without looking at labels.
    """
    key, group_col = md.CREDIT_SPEC.key, "group_status_sex"
    rows = cut_lineage(md.credit_model_rows(spark, base))
    prepared = Preparer(md.CREDIT_SPEC, "status_sex").fit(rows)
    names = prepared.feature_names
    seen = [n for n in names if not any(n == s or n.startswith(f"{s}_") for s in md.CREDIT_SPEC.sensitive)]
    inputs = cut_lineage(prepared.transform(rows).select(
        key, "label", group_col, F.array(*names).alias("x"), F.array(*seen).alias("xd")))
    _, privileged = initial_model(inputs, key, group_col)
    cands = load_candidates(spark, base, grid)
    ids = [c["candidate_id"] for c in cands]
    search = mit.search_candidates(inputs, key, group_col, cands, privileged, folds, candidate_ids=ids, refit=False)
    summary = srch.cv_summary(search.scores.withColumn("run_id", F.lit(0)))
    best = srch.best_candidates(summary).where("target = 'aod'").first()["candidate_id"]
    predicted = cut_lineage(mit.cross_predictions(inputs, key, search, ids.index(best)).select(
        key, F.col("prediction").alias("mitigated")))
    decisions = decision_audit_rows(read_table(spark, base, "decisions"), columns=[
        "decision_id", "app_id", "model_id", "label", "prediction", "status_sex"]).where("status_sex is not null")
    return compare_with_live(decisions, predicted, best)


def compare_with_live(decisions: DataFrame, predicted: DataFrame, candidate_id: int) -> DataFrame:
    """Fairness gaps and F1 per ``model_id`` of recorded and mitigated predictions, both against the outcome.

    ``predicted`` has one ``mitigated`` prediction per app_id; decisions on other applications do not count. The
    decisions are counted before anything is compared, so a hot application is no burden beyond the join.
    """
    kinds = decisions.join(predicted, "app_id").groupBy(
        "model_id", "label", F.col("status_sex").alias("group"), "prediction", "mitigated").agg(F.count(F.lit(1)).alias("n"))
    views = F.explode(F.array(F.struct(F.lit("live").alias("view"), F.col("prediction")),
                              F.struct(F.lit("mitigated").alias("view"), F.col("mitigated").alias("prediction")))).alias("v")
    counts = cut_lineage(kinds.select("model_id", "label", "group", "n", views).select("model_id", "label", "group", "n", "v.*"))
    scores = mit.candidate_scores(counts, ["model_id", "view"], "n")
    measured = [F.max(F.when((F.col("view") == view) & (F.col("metric") == m), F.col("value"))).alias(f"{view}_{m}")
                for view in ("live", "mitigated") for m in srch.SEARCH_METRICS]
    sizes = counts.where("view = 'live'").groupBy("model_id").agg(F.sum("n").alias("rows"))
    return sizes.join(scores.groupBy("model_id").agg(*measured), "model_id").select(
        "model_id", "rows", F.lit(candidate_id).cast("long").alias("candidate_id"),
        *[f"{view}_{m}" for view in ("live", "mitigated") for m in srch.SEARCH_METRICS])


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Baseline, preprocessed, cross-validation winner and best test candidate for the credit data."""
    return mitigation_report(spark, base, "credit").select(
        "attribute", "metric", "base", "initial", "cv_best", "test_best")


def mitigate_credit_applications(spark: SparkSession, base: str) -> DataFrame:
    """The whole credit job: audit, attribute and sides, search, refit, test evaluation and comparison."""
    return mitigation_report(spark, base, "credit")


def mitigate_bank_contacts(spark: SparkSession, base: str) -> DataFrame:
    """The whole job on the marketing contacts (age and marital status; subscription as label)."""
    return mitigation_report(spark, base, "bank")

