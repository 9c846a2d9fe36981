"""Tracing gaps to attributes and comparing with live models: results by hand and against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from evenhand.operators.asof import version_as_of
from evenhand.plans import decision_audit as da
from evenhand.plans.mitigation import compare_with_live

from .conftest import assert_same_result, data_dir


def test_facts_meet_the_version_of_their_time(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    versions = spark.createDataFrame([(1, 1, day(3), "a"), (1, 2, day(5), "b"), (1, 2, day(5), "b"), (1, 3, day(4), None), (2, 7, day(9), "z")],
                                     "app long, version int, since timestamp, value string")
    facts = spark.createDataFrame([(k, app, day(d)) for k, (app, d) in enumerate([(1, 1), (1, 3), (1, 4), (1, 8), (2, 1), (3, 1)])],
                                  "id long, app long, at timestamp")
    found = {r["id"]: (r["version"], r["value"]) for r in version_as_of(facts, versions, "app", "at", "version", "since").collect()}
    # Version 3 is older than version 2, and wins from day 4 on; the first decision is older than all.
    assert found == {0: (1, "a"), 1: (1, "a"), 2: (3, None), 3: (3, None), 4: (7, "z")}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_gap_sources_match_sql(spark, folder):
    base = data_dir(folder)
    assert_same_result(da.decision_gap_sources(spark, base), base, da.DECISION_GAP_SOURCES_SQL)


def test_live_and_mitigated_predictions_are_measured_alike(spark):
    # app, label, live prediction, group: the live model approves all of x and none of y.
    rows = [(k, k % 2, int(k < 4), "x" if k < 4 else "y") for k in range(8)]
    decisions = spark.createDataFrame([(a, "m", *rest) for a, *rest in rows] + [(99, "m", 1, 1, "x")],
                                      "app_id long, model_id string, label int, prediction int, status_sex string")
    right = spark.createDataFrame([(k, k % 2) for k in range(8)], "app_id long, mitigated int")
    row = compare_with_live(decisions, right, 5).first()
    assert (row["rows"], row["candidate_id"]) == (8, 5)
    assert (row["live_aod"], row["live_eod"], row["live_f1_macro"]) == (1, 1, 0.5)
    assert (row["mitigated_aod"], row["mitigated_eod"], row["mitigated_f1_macro"]) == (0, 0, 1)
