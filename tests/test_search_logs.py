"""Search-log reports against their SQL, and the threshold rules of candidate selection."""

from __future__ import annotations

import pytest
from evenhand.plans import search_logs as sl

from .conftest import assert_same_result, data_dir

CASES = [
    (sl.search_scores_load, sl.SEARCH_SCORES_LOAD_SQL),
    (sl.cv_summary, sl.CV_SUMMARY_SQL),
    (sl.best_candidate, sl.BEST_CANDIDATE_SQL),
    (sl.top_candidates, sl.TOP_CANDIDATES_SQL),
    (sl.test_leaderboard, sl.TEST_LEADERBOARD_SQL),
    (sl.candidate_detectors, sl.CANDIDATE_DETECTORS_SQL),
    (sl.tradeoff_quadrants, sl.TRADEOFF_QUADRANTS_SQL),
    (sl.quadrant_by_detector, sl.QUADRANT_BY_DETECTOR_SQL),
    (sl.search_run_health, sl.SEARCH_RUN_HEALTH_SQL),
    (sl.grid_expansion, sl.GRID_EXPANSION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), base, sql)
