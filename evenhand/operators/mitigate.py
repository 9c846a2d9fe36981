"""Outlier-removal mitigation: detectors per fold, one-sided removal, and the cross-validated search.

A candidate is (detector, settings, contamination share, side). For a
cross-validation fold, the detector is fitted on the fold's training rows
without the label or the sensitive features and flags those same rows whose
score lies above the (1 - share) quantile; flagged rows of the chosen side
(privileged groups, unprivileged groups, or all) are left out of that
fold's training set. Rows are never removed at prediction time.

Work is shared the way the search allows: detector scores depend on neither
share nor side (the one-class boundary depends on the share), so each setting
is scored once for all folds in one grouped pass, and all (candidate, fold)
classifiers are fitted together by ``learn.fit_many``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import fairness as fair
from . import learn
from . import metrics as met
from .anomaly.iforest import isolation_forest
from .anomaly.lof import local_outlier_factor
from .anomaly.ocsvm import one_class_svm
from .anomaly.rcforest import random_cut_forest
from .anomaly.robust_cov import robust_covariance
from .quantiles import grouped_quantiles
from .split import stratified_folds

SIDES = ("privileged", "unprivileged", "all")
# Detector settings whose jobs are submitted side by side: each is a chain of jobs with gaps between them.
SETTINGS_AT_ONCE = 4


def detector_scores(points: DataFrame, key: str, detector: str, params: dict, contamination: float,
                    by: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """(key, by..., anomaly_score) of one detector setting; higher is stranger."""
    by = list(by)
    if detector == "iforest":
        return isolation_forest(points, key, by, trees=int(params.get("n_estimators", 200)),
                                max_features=int(params.get("max_features", 10)), seed=seed)
    if detector == "ocsvm":
        return one_class_svm(points, key, by, gamma=float(params.get("gamma", 0.01)), nu=contamination, seed=seed)
    if detector == "lof":
        lof = local_outlier_factor(points, key, "x", k=int(params.get("n_neighbors", 10)), by=by)
        return lof.select(key, *by, F.col("lof").alias("anomaly_score"))
    if detector == "robust_cov":
        return robust_covariance(points, key, by, seed=seed)
    if detector == "rcforest":
        smallest = points.groupBy(*by).count().agg(F.min("count")).first()[0] or 1
        size = min(int(params.get("tree_size", 512)), max(smallest // 2, 1))
        return random_cut_forest(points, key, by, num_trees=int(params.get("num_trees", 200)),
                                 tree_size=size, seed=seed)
    raise ValueError(f"unknown detector {detector}")


def setting_key(c: dict) -> str:
    """Candidates with the same key share detector scores.

    Scores depend on the detector and its settings, each candidate flagging its own share by the score quantile.
    Only the one-class boundary is drawn for a share, so each share of it is a setting of its own.
    """
    own_share = float(c["contamination"]) if c["detector"] == "ocsvm" else None
    return json.dumps([c["detector"], sorted((c.get("params") or {}).items()), own_share])


def flag_key(c: dict) -> str:
    """Candidates with the same key flag the same rows; they differ at most in the side they clean."""
    return json.dumps([setting_key(c), float(c["contamination"])])


def privileged_values(train_predictions: DataFrame, group: str) -> dict:
    """Privileged groups from the selection rates of training predictions (a small dict)."""
    rates = fair.selection_rates(train_predictions, [group])
    return {r["group_value"]: bool(r["privileged"]) for r in fair.privileged_groups(rates).collect()}


def on_side(group_value: F.Column, side: str, privileged: dict) -> F.Column:
    """Whether a row's group lies on the side whose outliers are removed."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}")
    if side == "all":
        return F.lit(True)
    wanted = [g for g, p in privileged.items() if p == (side == "privileged")]
    return group_value.isin(*wanted) if wanted else F.lit(False)


def flagged_rows(points: DataFrame, key: str, candidates: Sequence[dict], by: Sequence[str], seed: int = 42) -> DataFrame:
    """(key, by..., flag) for every row that a detector flags at a candidate's share; ``flag`` is its ``flag_key``."""
    by = list(by)
    settings: dict[str, dict[str, dict]] = {}
    for c in candidates:
        settings.setdefault(setting_key(c), {})[flag_key(c)] = c

    def flags(members: dict[str, dict]) -> DataFrame:
        first = next(iter(members.values()))
        shares = {name: 1.0 - float(c["contamination"]) for name, c in members.items()}
        scores = cut_lineage(detector_scores(points.select(key, *by, "x"), key, first["detector"],
                                             first.get("params") or {}, float(first["contamination"]), by, seed))
        # Every share of a setting is cut in the same passes over its scores: one row per fold and share.
        cuts = grouped_quantiles(scores, by, "anomaly_score", sorted(set(shares.values())))
        options = F.array(*[F.struct(F.lit(name).alias("flag"), F.lit(q).alias("q")) for name, q in shares.items()])
        return (scores.select(key, *by, "anomaly_score", F.explode(options).alias("_option"))
                .select(key, *by, "anomaly_score", "_option.*")
                .join(F.broadcast(cuts), [*by, "q"]).where(F.col("anomaly_score") > F.col("value")).select(key, *by, "flag"))

    with ThreadPoolExecutor(SETTINGS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(flags, settings.values()))


def removal_flags(points: DataFrame, key: str, candidates: Sequence[dict], by: Sequence[str],
                  group_col: str, privileged: dict, seed: int = 42, all_flagged: bool = False,
                  flagged: DataFrame | None = None) -> DataFrame:
    """(key, by..., candidate) for every row each candidate removes from its training set.

    With ``all_flagged`` every row the detector flags is returned, with
    ``on_side`` telling whether the candidate's side makes it a removal.
    ``flagged`` are the rows of ``flagged_rows``, if they are known.
    """
    by = list(by)
    if flagged is None:
        flagged = flagged_rows(points, key, candidates, by, seed)
    options = F.array(*[F.struct(F.lit(flag_key(c)).alias("flag"), F.lit(i).alias("candidate"),
                                 on_side(F.col(group_col), c["side"], privileged).alias("on_side"))
                        for i, c in enumerate(candidates)])
    known = flagged.join(points.select(key, *by, group_col), [key, *by]).select(
        key, *by, F.explode(F.filter(options, lambda o: o["flag"] == F.col("flag"))).alias("o")).select(key, *by, "o.candidate", "o.on_side")
    return known if all_flagged else known.where("on_side").drop("on_side")


def _fold_members(folds: np.ndarray, n_candidates: int, k: int, whole: bool = False) -> np.ndarray:
    """rows x (candidates * repeats * k): True where the row is in the model's training folds.

    With ``whole`` each candidate has one more model, trained on every row.
    """
    n, repeats = folds.shape
    base = np.ones((n, repeats * k + whole), dtype=bool)
    for r in range(repeats):
        for f in range(k):
            base[:, r * k + f] = folds[:, r] != f
    return np.tile(base, (1, n_candidates))


def _fold_points(train: DataFrame, key: str, group_col: str, k: int, repeats: int, seed: int, whole: bool = False):
    """(folds, points): fold assignments, and each row once per fold whose training set holds it.

    With ``whole`` every row also stands in fold ``k`` of the first repeat, which is the full training set.
    """
    folds = cut_lineage(stratified_folds(train, key, "label", k, repeats, seed))
    last = F.when(F.col("repeat") == 0, k).otherwise(k - 1) if whole else F.lit(k - 1)
    points = (folds.join(train.select(key, group_col, F.col("xd").alias("x")), key)
              .withColumn("model_fold", F.explode(F.filter(F.sequence(F.lit(0), last), lambda f: f != F.col("fold"))))
              .select(key, group_col, "x", "repeat", "model_fold"))
    return folds, cut_lineage(points)


class SearchRows(NamedTuple):
    """Folds, each fold's training rows, and the rows each detector flags there: all that learners and sides share."""

    folds: DataFrame
    points: DataFrame
    flagged: DataFrame


def search_rows(train: DataFrame, key: str, group_col: str, candidates: Sequence[dict], k: int = 5, repeats: int = 1,
                seed: int = 42, refit: bool = True) -> SearchRows:
    folds, points = _fold_points(train, key, group_col, k, repeats, seed, whole=refit)
    return SearchRows(folds, points, cut_lineage(flagged_rows(points, key, candidates, ["repeat", "model_fold"], seed)))


def removal_report(train: DataFrame, key: str, group_col: str, candidates: Sequence[dict], privileged: dict,
                   k: int = 5, repeats: int = 1, seed: int = 42,
                   candidate_ids: Sequence[int] | None = None) -> DataFrame:
    """Per candidate, repeat and fold: what the candidate removes from that fold's training rows.

    Rows: train_rows in the fold's training set, side_rows on the candidate's
    side, flagged_rows the detector flags at the candidate's share (and
    flagged_share of train_rows), removed_rows the flagged rows on the side,
    split into removed_privileged and removed_unprivileged. The folds and
    detector inputs are those of ``fair_grid_search``.
    """
    ids = list(candidate_ids) if candidate_ids is not None else list(range(len(candidates)))
    _, points = _fold_points(train, key, group_col, k, repeats, seed)
    flagged = removal_flags(points, key, candidates, ["repeat", "model_fold"], group_col, privileged, seed,
                            all_flagged=True).join(points.select(key, "repeat", "model_fold", group_col),
                                                   [key, "repeat", "model_fold"])
    is_priv = on_side(F.col(group_col), "privileged", privileged)
    is_unpriv = on_side(F.col(group_col), "unprivileged", privileged)
    sizes = points.groupBy("repeat", "model_fold").agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_if(is_priv).alias("_priv"),
        F.count_if(is_unpriv).alias("_unpriv"))
    counts = flagged.groupBy("candidate", "repeat", "model_fold").agg(
        F.count(F.lit(1)).alias("flagged_rows"), F.count_if("on_side").alias("removed_rows"),
        F.count_if(F.col("on_side") & is_priv).alias("removed_privileged"),
        F.count_if(F.col("on_side") & is_unpriv).alias("removed_unprivileged"))
    spec = F.array(*[F.struct(F.lit(i).alias("candidate"), F.lit(int(cid)).alias("candidate_id"),
                              F.lit(c["detector"]).alias("detector"),
                              F.lit(float(c["contamination"])).alias("contamination"),
                              F.lit(c["side"]).alias("side"))
                     for i, (cid, c) in enumerate(zip(ids, candidates))])
    grid = sizes.select("*", F.explode(spec).alias("c")).select("*", "c.*").drop("c")
    side_rows = (F.when(F.col("side") == "privileged", F.col("_priv"))
                 .when(F.col("side") == "unprivileged", F.col("_unpriv")).otherwise(F.col("train_rows")))
    out = grid.join(counts, ["candidate", "repeat", "model_fold"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "candidate_id", "detector", "contamination", "side", "repeat", F.col("model_fold").alias("fold"),
        "train_rows", side_rows.alias("side_rows"),
        F.coalesce("flagged_rows", zero).alias("flagged_rows"),
        (F.coalesce("flagged_rows", zero) / F.col("train_rows")).alias("flagged_share"),
        F.coalesce("removed_rows", zero).alias("removed_rows"),
        F.coalesce("removed_privileged", zero).alias("removed_privileged"),
        F.coalesce("removed_unprivileged", zero).alias("removed_unprivileged"))


def fair_grid_search(train: DataFrame, key: str, group_col: str, candidates: Sequence[dict],
                     privileged: dict, k: int = 5, repeats: int = 1, seed: int = 42, l2: float = 1.0,
                     candidate_ids: Sequence[int] | None = None) -> DataFrame:
    """Cross-validated AOD, EOD, macro F1 and TPR/FPR gaps per candidate, repeat and fold.

    ``train`` has ``key``, ``label``, ``group_col``, ``x`` (classifier features)
    and ``xd`` (detector features: no label, no sensitive attribute).
    Returns (candidate_id, repeat, fold, metric, value).
    """
    return search_candidates(train, key, group_col, candidates, privileged, k, repeats, seed, l2, candidate_ids,
                             refit=False).scores


class Search(NamedTuple):
    """``scores`` per candidate, repeat and fold; ``models`` by candidate and fold, the last one of all rows after a
    refit; ``folds`` has each row's fold of every repeat."""

    scores: DataFrame
    models: np.ndarray
    folds: DataFrame


def search_candidates(train: DataFrame, key: str, group_col: str, candidates: Sequence[dict], privileged: dict,
                     k: int = 5, repeats: int = 1, seed: int = 42, l2: float = 1.0,
                     candidate_ids: Sequence[int] | None = None, refit: bool = True,
                     learner: str = "logistic_regression", preset: str = "credit",
                     shared: SearchRows | None = None) -> Search:
    """Cross-validate every candidate, and fit its classifier on all training rows too with ``refit``.

    The full training set is one more fold to the detectors and the classifiers, so the refit takes no passes
    of its own. ``shared`` are the folds and flags of an earlier search on the same rows (``search_rows``).
    """
    ids = list(candidate_ids) if candidate_ids is not None else list(range(len(candidates)))
    if shared is None:
        shared = search_rows(train, key, group_col, candidates, k, repeats, seed, refit)
    folds, points, flagged = shared
    folds_wide = folds.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("repeat", "fold"))).alias("_f"))
    rows = train.join(folds_wide, key).withColumn("folds", F.transform("_f", lambda s: s["fold"])).drop("_f")
    rows = cut_lineage(rows)
    removed = removal_flags(points, key, candidates, ["repeat", "model_fold"], group_col, privileged, flagged=flagged)
    n_models_per = repeats * k + refit
    turn = F.when(F.col("model_fold") == k, repeats * k).otherwise(F.col("repeat") * k + F.col("model_fold"))
    model_id = F.col("candidate") * n_models_per + turn
    lists = removed.groupBy(key).agg(F.collect_list(model_id.cast("int")).alias("removed"))
    # Materialised once: every Newton step of the batched fit reads these rows, and recomputing them
    # would rerun every candidate's flags each time.
    rows = cut_lineage(rows.join(lists, key, "left").withColumn(
        "removed", F.coalesce("removed", F.array().cast("array<int>"))))
    n_c = len(candidates)

    def member(pdf: pd.DataFrame) -> np.ndarray:
        mask = _fold_members(np.stack(pdf["folds"].to_numpy()), n_c, k, refit)
        for i, gone in enumerate(pdf["removed"]):
            if len(gone):
                mask[i, np.asarray(gone, dtype=int)] = False
        return mask

    weights = learn.fit_many(rows, key, n_c * n_models_per, member, learner, ["folds", "removed"], l2, preset)
    sent = rows.sparkSession.sparkContext.broadcast(weights)

    def validate(batches):
        w_all = sent.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            fold_arr = np.stack(pdf["folds"].to_numpy())
            label, group = pdf["label"].to_numpy(), pdf[group_col].astype(str).to_numpy()
            out = []
            for r in range(repeats):
                for f in range(k):
                    sel = fold_arr[:, r] == f
                    if not sel.any():
                        continue
                    models = [c * n_models_per + r * k + f for c in range(n_c)]
                    p = learn.probability(x[sel], w_all[models])
                    kinds = pd.DataFrame((p > 0.5).astype(int)).groupby([label[sel], group[sel]])
                    ones = kinds.sum()
                    for prediction, counts in ((1, ones), (0, ones.rsub(kinds.size(), axis=0))):
                        long = counts.rename_axis(index=["label", "group"], columns="candidate").stack()
                        out.append(long.rename("n").reset_index().assign(repeat=r, fold=f, prediction=prediction))
            if out:
                yield pd.concat(out, ignore_index=True)

    # Counts per batch, not a row per input row and candidate.
    counts = cut_lineage(rows.select("x", "label", group_col, "folds").mapInPandas(
        validate, "candidate int, repeat int, fold int, label int, group string, prediction int, n long"))
    scores = candidate_scores(counts, ["candidate", "repeat", "fold"], "n").withColumn(
        "candidate_id", F.element_at(F.array(*[F.lit(int(i)) for i in ids]), F.col("candidate") + 1)).select(
        "candidate_id", "repeat", "fold", "metric", "value")
    return Search(scores, weights.reshape(n_c, n_models_per, *weights.shape[1:]), rows.select(key, "folds"))


def cross_predictions(rows: DataFrame, key: str, search: Search, candidate: int, keep: Sequence[str] = ()) -> DataFrame:
    """(key, keep..., score, prediction) of every row by the candidate's model of the first repeat that never saw it."""
    models = search.models[candidate]
    sent = rows.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            fold = np.stack(pdf["folds"].to_numpy())[:, 0]
            score = np.zeros(len(pdf))
            for f in np.unique(fold):
                score[fold == f] = learn.probability(np.stack(pdf["x"][fold == f].to_numpy()), sent.value[f:f + 1])[:, 0]
            yield pdf[[key, *keep]].assign(score=score, prediction=(score > 0.5).astype(int))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(key, *keep).schema.fields)
    return rows.select(key, *keep, "x").join(search.folds, key).mapInPandas(predict, f"{fields}, score double, prediction int")




def candidate_scores(preds: DataFrame, by: Sequence[str], weight: str | None = None) -> DataFrame:
    """Long (by..., metric, value) with aod, eod, tpr_diff, fpr_diff and f1_macro per group of rows.

    ``weight`` names a column that tells how many rows each row stands for.
    """
    by = list(by)
    gaps = fair.fairness_gaps(fair.group_rates(preds, ["group"], by=by, weight=weight), by=by)
    f1 = met.macro_f1_from_counts(met.confusion_counts(preds, by, weight=weight), by)
    joined = gaps.join(f1, by)
    return joined.select(*by, F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value"))
          for m, c in (("aod", "aod"), ("eod", "eod"), ("tpr_diff", "tpr_gap"), ("fpr_diff", "fpr_gap"),
                       ("f1_macro", "macro_f1"))])).alias("_m")).select(*by, "_m.metric", "_m.value")


def fit_filtered(train: DataFrame, key: str, group_col: str, candidates: Sequence[dict], privileged: dict,
                 seed: int = 42, l2: float = 1.0) -> tuple[np.ndarray, DataFrame]:
    """One classifier per candidate on all training rows minus its removed rows.

    Returns (weights, removed rows per candidate).
    """
    points = train.select(key, group_col, F.col("xd").alias("x"), F.lit(0).alias("part"))
    removed = cut_lineage(removal_flags(points, key, candidates, ["part"], group_col, privileged, seed))
    lists = removed.groupBy(key).agg(F.collect_list(F.col("candidate").cast("int")).alias("removed"))
    rows = cut_lineage(train.join(lists, key, "left").withColumn(
        "removed", F.coalesce("removed", F.array().cast("array<int>"))))
    n_c = len(candidates)

    def member(pdf: pd.DataFrame) -> np.ndarray:
        mask = np.ones((len(pdf), n_c), dtype=bool)
        for i, gone in enumerate(pdf["removed"]):
            if len(gone):
                mask[i, np.asarray(gone, dtype=int)] = False
        return mask

    weights = learn.fit_many(rows, key, n_c, member, columns=["removed"], l2=l2)
    return weights, removed


def predict_many(rows: DataFrame, weights: np.ndarray, key: str, keep: Sequence[str]) -> DataFrame:
    """(model, key, keep..., score, prediction) for every row under every weight vector."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)
    keep = list(keep)

    def score(batches):
        w = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy())
            p = learn.probability(x, w)
            parts = []
            for m in range(w.shape[0]):
                part = pdf[[key, *keep]].copy()
                part.insert(0, "model", m)
                part["score"] = p[:, m]
                part["prediction"] = (p[:, m] > 0.5).astype(int)
                parts.append(part)
            yield pd.concat(parts, ignore_index=True)

    schema = rows.select(key, *keep).schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return rows.select(key, *keep, "x").mapInPandas(score, f"model int, {fields}, score double, prediction int")
