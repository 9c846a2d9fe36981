"""The whole mitigation jobs, with a grid of two candidates."""

from __future__ import annotations

import pytest

from evenhand.plans import mitigation as mg
from evenhand.session import cut_lineage

from .conftest import data_dir


@pytest.fixture
def two_candidates(monkeypatch):
    def grid(spark, base, name=None):
        side = "privileged" if name == "default_priv" else "unprivileged"
        return [{"candidate_id": i, "detector": "robust_cov", "params": {}, "contamination": share, "side": side}
                for i, share in ((3, 0.1), (8, 0.3))]

    monkeypatch.setattr(mg, "load_candidates", grid)


def test_credit_reports_have_every_metric(spark, two_candidates, monkeypatch):
    report = cut_lineage(mg.mitigate_credit_applications(spark, data_dir("sf0.001")))
    assert report.select("cv_best_candidate").first()[0] in (3, 8)
    monkeypatch.setattr(mg, "mitigation_report", lambda *_: report)
    rows = mg.model_comparison(spark, data_dir("sf0.001")).collect()
    assert sorted(r["metric"] for r in rows) == sorted(mg.METRICS)
    assert len({r["attribute"] for r in rows}) == 1


def test_bank_report_has_every_metric(spark, two_candidates):
    rows = mg.mitigate_bank_contacts(spark, data_dir("sf0.001")).collect()
    assert sorted(r["metric"] for r in rows) == sorted(mg.METRICS)
    assert {r["attribute"] for r in rows} <= {"age", "marital"}
