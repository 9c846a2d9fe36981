"""Decision audits against their SQL statements, on a small folder and on the odd-rows folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evenhand.plans import decision_audit as da

from .conftest import assert_same_result, data_dir

CASES = [
    (da.decision_audit_rows, da.DECISION_AUDIT_ROWS_SQL),
    (da.decision_age_bins, da.DECISION_AGE_BINS_SQL),
    (da.selection_rates, da.SELECTION_RATES_SQL),
    (da.privileged_groups, da.PRIVILEGED_GROUPS_SQL),
    (da.removal_side, da.REMOVAL_SIDE_SQL),
    (da.group_rates, da.GROUP_RATES_SQL),
    (da.fairness_audit, da.FAIRNESS_AUDIT_SQL),
    (da.fairness_audit_skip_undefined, da.FAIRNESS_AUDIT_SKIP_UNDEFINED_SQL),
    (da.most_unequal_attribute, da.MOST_UNEQUAL_ATTRIBUTE_SQL),
    (da.fairness_by_model, da.FAIRNESS_BY_MODEL_SQL),
    (da.fairness_by_model_month, da.FAIRNESS_BY_MODEL_MONTH_SQL),
    (da.partner_fairness, da.PARTNER_FAIRNESS_SQL),
    (da.partner_selection_rates, da.PARTNER_SELECTION_RATES_SQL),
    (da.decision_rate_drift, da.DECISION_RATE_DRIFT_SQL),
    (da.channel_fairness, da.CHANNEL_FAIRNESS_SQL),
    (da.confusion_by_model, da.CONFUSION_BY_MODEL_SQL),
    (da.rates_by_model, da.RATES_BY_MODEL_SQL),
    (da.hard_auc, da.HARD_AUC_SQL),
    (da.classification_report_by_model, da.CLASSIFICATION_REPORT_BY_MODEL_SQL),
    (da.macro_f1_by_model_month, da.MACRO_F1_BY_MODEL_MONTH_SQL),
    (da.fair_cutoffs, da.FAIR_CUTOFFS_SQL),
    (da.roc_points, da.ROC_POINTS_SQL),
    (da.score_auc, da.SCORE_AUC_SQL),
    (da.score_histogram, da.SCORE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_decision_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), base, sql)


def test_gap_invariants(spark):
    gaps = da.fairness_audit(spark, data_dir("sf0.001")).collect()
    assert gaps
    for g in gaps:
        assert 0 <= g["aod"] <= g["eod"] <= min(1.0, 2 * g["aod"]) + 1e-12


def test_approx_contamination_cut_rank_error(spark):
    import duckdb
    base = data_dir("sf0.01")
    got = {r["model_id"]: r for r in da.approx_contamination_cut(spark, base).collect()}
    con = duckdb.connect()
    rows = con.sql(f"""
        WITH d AS (SELECT DISTINCT decision_id, model_id, score FROM read_parquet('{base}/decisions.parquet')
                   WHERE score IS NOT NULL)
        SELECT model_id, count(*) AS n, list(score ORDER BY score) AS s FROM d GROUP BY model_id""").fetchall()
    assert len(got) == len(rows)
    for model, n, scores in rows:
        r = got[model]
        assert r["n"] == n
        target = (n - 1) * 0.65
        below = sum(1 for v in scores if v < r["cut"])
        at_or_below = sum(1 for v in scores if v <= r["cut"])
        assert below - 0.001 * n <= target + 1 and at_or_below + 0.001 * n >= target
        assert r["flagged"] == sum(1 for v in scores if v > r["cut"])


def test_approx_cut_leaves_decisions_where_they_are(spark, tmp_path, capsys):
    """Invented decisions: dealing them by model would put nearly all of them into one task."""
    spark.range(4000).select(F.col("id").alias("decision_id"), F.when(F.col("id") < 3900, "a").otherwise("b").alias("model_id"),
                             (F.col("id") / 4000).alias("score")).write.parquet(str(tmp_path / "decisions.parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cuts = da.approx_contamination_cut(spark, str(tmp_path))
        cuts.explain()
        plan = capsys.readouterr().out
        got = {r["model_id"]: r for r in cuts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("BroadcastHashJoin") == 1
    assert {m: r["n"] for m, r in got.items()} == {"a": 3900, "b": 100}
    assert {m: r["flagged"] for m, r in got.items()} == {"a": pytest.approx(0.35 * 3900, abs=4), "b": pytest.approx(35, abs=1)}
