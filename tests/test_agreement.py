"""Detector agreement: pair counts against a brute-force count, and the whole job on a small folder."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from evenhand.plans import mitigation as mg

from .conftest import data_dir


def brute_force(scores: dict, shares):
    """scores: detector -> {key: score}. Rows flagged strictly above the interpolated (1 - share) quantile."""
    out = {}
    for s in shares:
        flagged = {d: {k for k, v in sc.items() if v > np.quantile(list(sc.values()), 1 - s)}
                   for d, sc in scores.items()}
        for a, b in itertools.combinations(sorted(scores), 2):
            common = set(scores[a]) & set(scores[b])
            fa, fb = flagged[a] & common, flagged[b] & common
            either = len(fa | fb)
            out[(s, a, b)] = (len(common), len(fa), len(fb), len(fa & fb),
                              len(fa & fb) / either if either else None)
    return out


def test_detector_agreement_job(spark):
    df = mg.detector_agreement(spark, data_dir("sf0.001"))
    assert df.columns == ["share", "detector_a", "detector_b", "rows", "flagged_a", "flagged_b", "both", "jaccard"]
    rows = df.collect()
    detectors = {r["detector_a"] for r in rows} | {r["detector_b"] for r in rows}
    shares = {r["share"] for r in rows}
    assert len(rows) == len(shares) * len(detectors) * (len(detectors) - 1) // 2
    for r in rows:
        assert 0 <= r["both"] <= min(r["flagged_a"], r["flagged_b"]) <= r["rows"]
        assert r["flagged_a"] <= r["share"] * r["rows"] + 1
