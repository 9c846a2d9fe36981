"""Boosted trees: both plans, patience, odd rows, and quality on rows that the model has not seen."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.operators import boosting
from evenhand.operators.boosting import STEPS, Forest, Layout, Settings, Tree, auc_of_counts, fit_boosted_many


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.standard_normal((600, 3)), rng.integers(0, 2, 600), rng.random(600) < 0.02])
    label = ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(600) < 0.05)).astype(int)
    return spark.createDataFrame([(k, a.tolist(), int(b)) for k, (a, b) in enumerate(zip(x, label))],
                                 "id long, x array<double>, label int").withColumn("fold", F.col("id") % 3).repartition(5).cache()


def other_folds(pdf):
    return pdf["fold"].to_numpy()[:, None] != np.arange(3)


def own_fold(pdf):
    return ~other_folds(pdf)


def test_both_plans_grow_the_same_trees(rows):
    settings = Settings(rounds=12, depth=4, rows=0.7, columns=0.8)
    one, two = (fit_boosted_many(rows, "id", 3, other_folds, settings, ["fold"], shared_bytes=size) for size in (10 ** 9, 0))
    for a, b in zip(one, two):
        assert a.feature.tolist() == b.feature.tolist() and a.threshold.tolist() == b.threshold.tolist()
        assert a.value == pytest.approx(b.value, abs=1e-9)


def test_rows_are_dealt_out_in_small_blocks(rows, monkeypatch):
    settings = Settings(rounds=2, depth=3)
    whole = fit_boosted_many(rows, "id", 3, other_folds, settings, ["fold"])
    monkeypatch.setattr(boosting, "BLOCK_BYTES", 2000)
    blocks = boosting._blocks(rows.withColumn("_id", F.col("id")), boosting.fit_layout(rows, 5), 3, other_folds, None).select("rows").collect()
    assert sum(b["rows"] for b in blocks) == 600 and max(b["rows"] for b in blocks) <= 2000 // (5 + 9 + 27)
    for a, b in zip(whole, fit_boosted_many(rows, "id", 3, other_folds, settings, ["fold"], shared_bytes=0)):
        assert a.threshold.tolist() == b.threshold.tolist()


def test_unseen_rows_are_predicted(rows):
    forests = fit_boosted_many(rows, "id", 3, other_folds, Settings(), ["fold"])
    pdf = rows.toPandas()
    x = np.stack(pdf["x"])
    for fold, forest in enumerate(forests):
        own = pdf["fold"] == fold
        assert ((forest.probability(x[own]) > 0.5) == pdf["label"][own]).mean() > 0.88


@pytest.mark.parametrize("shared", [10 ** 9, 0])
def test_patience_keeps_the_best_round(rows, shared):
    settings = Settings(rounds=30, depth=2, rate=0.8, patience=4)
    forests = fit_boosted_many(rows, "id", 3, other_folds, settings, ["fold"], own_fold, shared_bytes=shared)
    longer = fit_boosted_many(rows, "id", 3, other_folds, settings._replace(patience=0), ["fold"])
    pdf = rows.toPandas()
    x = np.stack(pdf["x"])
    for fold in range(3):
        own, best, top = pdf["fold"] == fold, 0, -1.0
        for trees in range(1, 31):
            end = longer[fold].roots[trees] if trees < 30 else len(longer[fold].value)
            part = Forest.of({"roots": longer[fold].roots[:trees], **{
                name: getattr(longer[fold], name)[:end] for name in ("feature", "threshold", "left", "value")}})
            step = np.floor(part.probability(x[own]) * (1 << 16)).astype(int)
            auc = auc_of_counts(*(np.bincount(step[pdf["label"][own] == c], minlength=1 << 16) for c in (0, 1)))
            if auc > top + 1e-12:
                best, top = trees, auc
            if trees - best >= 4:
                break
        assert len(forests[fold].roots) == best


def test_area_counts_ties_half():
    assert auc_of_counts(np.array([2, 1, 0]), np.array([0, 1, 2])) == pytest.approx((3 * 2 + 2 + 0.5) / 9)
    assert auc_of_counts(np.array([3]), np.array([0])) == 0.5


def test_a_first_split_gains_most():
    """By hand: with rate 1 and no penalty to speak of, leaves hold minus gradient over Hessian."""
    layout, tree = Layout([np.array([1.0, 2.0])]), Tree()
    g, h = np.array([[-2.0, -1.0, 3.0]]) * STEPS, np.array([[1.0, 1.0, 1.0]]) * STEPS
    assert tree.extend(g, h, layout, np.array([0]), Settings(rate=1, l2=0))
    assert tree.cell.tolist() == [1, -1, -1] and tree.value.tolist() == [0, 1.5, -3]


def test_features_with_few_bins_are_counted_together():
    rng = np.random.default_rng(6)
    layout = Layout([np.arange(63.0), *[np.zeros(1)] * 20, np.arange(4.0), np.zeros(0)])
    cells = layout.cells(np.column_stack([rng.integers(0, 64, 500), rng.integers(0, 2, (500, 20)), rng.integers(0, 5, 500), np.ones(500)]))
    node, g, h = rng.integers(0, 3, 500), rng.integers(-9, 9, 500), rng.integers(0, 9, 500)
    bundles = boosting.Bundles(layout)
    assert len(bundles.features) <= 5 and sorted(sum(bundles.features, [])) == list(range(23))
    expected = np.zeros((2, 3, len(layout.feature)))
    for values, total in zip((g, h), expected):
        np.add.at(total, (node[:, None], cells), values[:, None])
    assert np.array_equal(bundles.sums(bundles.codes(layout.bins(cells)), node, 3, g, h), expected)


def test_one_class_and_no_rows(rows):
    everyone = lambda pdf: np.ones((len(pdf), 1), bool)
    sure = fit_boosted_many(rows.where("label = 1"), "id", 1, everyone, Settings(rounds=3))[0]
    assert (sure.probability(np.zeros((2, 5))) > 0.5).all()
    assert fit_boosted_many(rows.limit(0), "id", 1, everyone, Settings())[0].probability(np.zeros((2, 5))).tolist() == [0.5, 0.5]
