"""Preparation, detectors, learners and the mitigation search: properties on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.operators import learn
from evenhand.operators import mitigate as mit
from evenhand.operators.anomaly.common import flag_by_contamination
from evenhand.operators.prepare import Preparer, PrepSpec
from evenhand.plans import mitigation as mg
from evenhand.plans import modeling as md

from .conftest import data_dir


def planted_points(spark, n=400, seed=1, copies=True):
    """Made-up 3-D points: a Gaussian cloud, copies of one point, a constant column, and three far outliers."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    x[:, 2] = 0.5
    if copies:
        x[10:30] = x[10]
    x[-3:] = [[9.0, 9.0, 0.5], [-9.0, 8.0, 0.5], [8.0, -9.0, 0.5]]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "id long, x array<double>"), {n - 3, n - 2, n - 1}


def test_flag_cut_interpolates_and_keeps_ties(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "anomaly_score double")
    flags = flag_by_contamination(df, 0.35).collect()
    assert all(r["cut"] == pytest.approx(6.85) for r in flags)
    assert sorted(r["anomaly_score"] for r in flags if r["is_outlier"]) == [7.0, 8.0, 9.0, 10.0]
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 2.0, 3.0)], "anomaly_score double")
    flags = flag_by_contamination(df, 0.5).collect()
    assert [r["anomaly_score"] for r in flags if r["is_outlier"]] == [3.0]


def test_side_membership(spark):
    privileged = {"a": True, "b": False}
    df = spark.createDataFrame([("a",), ("b",), (None,)], "g string")
    got = df.select(mit.on_side(F.col("g"), "privileged", privileged).alias("p"),
                    mit.on_side(F.col("g"), "unprivileged", privileged).alias("u")).collect()
    assert [(r["p"], r["u"]) for r in got] == [(True, False), (False, True), (None, None)]


def newton_logistic(x, y, l2, steps=25):
    design = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(design.shape[1])
    pen = np.eye(len(w)) * l2
    pen[0, 0] = 0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ w))
        g = design.T @ (y - p) - pen @ w
        h = (design * (p * (1 - p))[:, None]).T @ design + pen
        w = w + np.linalg.solve(h, g)
    return w


def test_batched_logistic_matches_single_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=300) > 0).astype(int)
    rows = [([float(a), float(b)], int(t), i % 2) for i, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, label int, part int")

    def member(pdf):
        part = pdf["part"].to_numpy()
        return np.stack([np.ones(len(pdf), dtype=bool), part == 0], axis=1)

    w = learn.fit_logistic_many(df, 2, member, l2=1.0, steps=25, columns=["part"])
    np.testing.assert_allclose(w[0], newton_logistic(x, y, 1.0), atol=1e-6)
    np.testing.assert_allclose(w[1], newton_logistic(x[::2], y[::2], 1.0), atol=1e-6)


def test_preparation_schema_and_label_independence(spark):
    rows = md.credit_model_rows(spark, data_dir("sf0.001"))
    split = md.split_rows(rows, md.CREDIT_SPEC, "status_sex")
    train = split.where("split = 'train'")
    test = split.where("split = 'test'")
    model = Preparer(md.CREDIT_SPEC, "status_sex").fit(train)
    a = model.transform(test)
    b = model.transform(test.withColumn("label", 1 - F.col("label")))
    assert a.schema == model.transform(train, use_label=True).schema
    names = model.feature_names
    assert names == sorted(names, reverse=True)
    fa = {r["app_id"]: tuple(r[n] for n in names) for r in a.collect()}
    fb = {r["app_id"]: tuple(r[n] for n in names) for r in b.collect()}
    assert fa == fb
    assert all(v is not None for feats in fa.values() for v in feats)


def test_preparation_scores_unlabelled_rows(spark):
    spec = PrepSpec(key="k", label="label", sensitive=["g"], continuous=["v"], nominal=["c"], max_null_pct=50.0)
    # Made-up rows: one group's value is missing, one test row has no label.
    train = spark.createDataFrame(
        [(1, 1, "a", 1.0, "x"), (2, 0, "a", 3.0, "y"), (3, 1, "b", None, "x"), (4, 0, "b", 8.0, None)],
        "k long, label int, g string, v double, c string")
    new = spark.createDataFrame([(9, None, "b", None, "y")], "k long, label int, g string, v double, c string")
    model = Preparer(spec, "g").fit(train)
    row = model.transform(new).first()
    assert row["v"] == pytest.approx(1.0)        # b's mean 8.0 scaled with bounds 1..8
    assert row["c_y"] == 1.0


def test_grid_search_shape_and_gap_invariants(spark):
    rng = np.random.default_rng(7)
    n = 240
    x = rng.normal(size=(n, 3))
    groups = np.where(rng.random(n) < 0.4, "p", "q")
    y = ((x[:, 0] + (groups == "p") * 0.8 + rng.normal(scale=0.7, size=n)) > 0.3).astype(int)
    # Made-up training rows for the search: features, a group and a label.
    rows = [(i, int(t), str(g), [float(v) for v in xi], [float(v) for v in xi[1:]])
            for i, (t, g, xi) in enumerate(zip(y, groups, x))]
    train = spark.createDataFrame(rows, "k long, label int, grp string, x array<double>, xd array<double>")
    cands = [{"detector": "iforest", "params": {"n_estimators": "30"}, "contamination": 0.1, "side": "all"},
             {"detector": "robust_cov", "params": {}, "contamination": 0.2, "side": "privileged"}]
    out = mit.fair_grid_search(train, "k", "grp", cands, {"p": True, "q": False}, k=3).collect()
    assert len(out) == 2 * 3 * 5
    by = {}
    for r in out:
        by.setdefault((r["candidate_id"], r["fold"]), {})[r["metric"]] = r["value"]
    for scores in by.values():
        assert 0 <= scores["aod"] <= scores["eod"] <= 1
        assert 0 <= scores["f1_macro"] <= 1


def test_removal_report_counts_match_a_direct_count(spark):
    rng = np.random.default_rng(13)
    n = 300
    x = rng.normal(size=(n, 3))
    groups = np.where(rng.random(n) < 0.35, "p", "q").astype(object)
    groups[:4] = None
    y = (x[:, 0] + rng.normal(scale=0.5, size=n) > 0).astype(int)
    # Made-up training rows with a null group on a few rows.
    rows = [(i, int(t), None if g is None else str(g), [float(v) for v in xi], [float(v) for v in xi[1:]])
            for i, (t, g, xi) in enumerate(zip(y, groups, x))]
    train = spark.createDataFrame(rows, "k long, label int, grp string, x array<double>, xd array<double>")
    cands = [{"detector": "robust_cov", "params": {}, "contamination": 0.1, "side": "all"},
             {"detector": "robust_cov", "params": {}, "contamination": 0.2, "side": "privileged"},
             {"detector": "robust_cov", "params": {}, "contamination": 0.2, "side": "unprivileged"}]
    priv = {"p": True, "q": False}
    report = mit.removal_report(train, "k", "grp", cands, priv, k=3, candidate_ids=[10, 11, 12]).collect()
    assert len(report) == 3 * 3
    # A direct count from the same folds and detector scores.
    _, points = mit._fold_points(train, "k", "grp", 3, 1, 42)
    scores = mit.detector_scores(points.select("k", "repeat", "model_fold", "x"), "k", "robust_cov", {}, 0.1,
                                 ["repeat", "model_fold"]).toPandas()
    grp = dict(zip(range(n), groups))
    for r in report:
        fold = scores[scores["model_fold"] == r["fold"]]
        share = r["contamination"]
        cut = np.quantile(fold["anomaly_score"].to_numpy(), 1 - share)
        flagged = set(fold.loc[fold["anomaly_score"] > cut, "k"])
        side = {"all": {"p", "q", None}, "privileged": {"p"}, "unprivileged": {"q"}}[r["side"]]
        removed = {k for k in flagged if grp[k] in side}
        assert r["train_rows"] == len(fold)
        assert r["flagged_rows"] == len(flagged)
        assert r["removed_rows"] == len(removed)
        assert r["removed_privileged"] == sum(grp[k] == "p" for k in removed)
        assert r["removed_unprivileged"] == sum(grp[k] == "q" for k in removed)
        if r["side"] == "privileged":
            assert r["removed_unprivileged"] == 0
        if r["side"] == "unprivileged":
            assert r["removed_privileged"] == 0


def test_refit_within_the_search_trains_on_all_rows_but_the_removed(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 3))
    # Made-up training rows of one unprivileged group.
    rows = [(i, int(v[0] + rng.normal() > 0), "q", [float(t) for t in v], [float(t) for t in v[1:]]) for i, v in enumerate(x)]
    train = spark.createDataFrame(rows, "k long, label int, grp string, x array<double>, xd array<double>")
    cands = [{"detector": "robust_cov", "params": {}, "contamination": 0.2, "side": side} for side in ("privileged", "all")]
    search = mit.search_candidates(train, "k", "grp", cands, {"q": False}, k=3)
    scores, weights = search.scores, search.models[:, -1]
    plain = learn.fit_logistic_many(train, 1, lambda pdf: np.ones((len(pdf), 1), dtype=bool))
    assert weights.shape == (2, 4)
    assert np.allclose(weights[0], plain[0], atol=1e-6)     # no row is on the privileged side
    assert not np.allclose(weights[1], plain[0], atol=1e-3)
    assert scores.select("candidate_id", "fold").distinct().count() == 2 * 3


def test_weighted_rows_count_as_often_as_they_stand_for(spark):
    # Made-up prediction rows, each standing for n rows.
    counted = spark.createDataFrame([(1, 1, "p", 3), (1, 0, "p", 1), (0, 1, "q", 2), (0, 0, "p", 4), (1, 1, "q", 5)],
                                    "label int, prediction int, group string, n long")
    expanded = counted.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("_", "n")
    a = {(r["m"], r["value"]) for r in mit.candidate_scores(counted.withColumn("c", F.lit(0)), ["c"], "n")
         .withColumnRenamed("metric", "m").collect()}
    b = {(r["m"], r["value"]) for r in mit.candidate_scores(expanded.withColumn("c", F.lit(0)), ["c"])
         .withColumnRenamed("metric", "m").collect()}
    assert a == b and len(a) == 5


def test_candidates_that_remove_the_same_rows_share_one_result(spark):
    def candidate(i, share, side):
        return {"candidate_id": i, "detector": "lof", "params": {"n_neighbors": "10"}, "contamination": share, "side": side}

    cands = [candidate(0, 0.1, "all"), candidate(1, 0.2, "all"), candidate(7, 0.1, "all"), candidate(8, 0.1, "privileged")]
    firsts, for_all = mg._distinct_candidates(cands)
    assert [c["candidate_id"] for c in firsts] == [0, 1, 8]
    found = for_all(spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (8, "d")], "candidate_id int, value string")).collect()
    assert sorted(map(tuple, found)) == [(0, "a"), (0, "b"), (1, "c"), (7, "a"), (7, "b"), (8, "d")]
