"""Reports over logged fairness-aware search runs and the candidate grid.

Each job reads the stored ``search_scores`` (and ``candidates``) tables of a
data folder. The ``*_SQL`` constants state the exact results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import impute as imp
from ..operators import search as srch
from ..sources.search_scores import load_search_scores, metrics_wide
from ..sources.tables import read_table

TEST_METRICS = ("eod", "aod", "f1_macro", "tpr_diff", "fpr_diff")


def _loaded(spark: SparkSession, base: str) -> DataFrame:
    return load_search_scores(read_table(spark, base, "search_scores"))


def _cv(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base).where(F.col("stage") == "cv")


def search_scores_load(spark: SparkSession, base: str) -> DataFrame:
    """Distinct log rows with positive gaps and failed folds marked unmeasured."""
    return _loaded(spark, base)


def cv_summary(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population deviation and rank of each candidate's CV scores per run."""
    return srch.cv_summary(_cv(spark, base)).select(
        "run_id", "candidate_id", "metric", "folds", "mean", "std", "rank")


def best_candidate(spark: SparkSession, base: str) -> DataFrame:
    """The candidate a refit would use, per run and target metric."""
    return srch.best_candidates(srch.cv_summary(_cv(spark, base)))


def top_candidates(spark: SparkSession, base: str, aod_max: float = 0.2, eod_max: float = 0.3,
                   f1_min: float = 0.6, n: int = 50) -> DataFrame:
    """The fairest candidates passing strict thresholds, at most ``n`` per run."""
    return srch.top_candidates(srch.cv_summary(_cv(spark, base)), aod_max=aod_max, eod_max=eod_max,
                               f1_min=f1_min, n=n)


def _test_scores(spark: SparkSession, base: str) -> DataFrame:
    return metrics_wide(_loaded(spark, base), "test", TEST_METRICS)


def test_leaderboard(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` candidates of each run with the smallest test AOD, higher F1 first on ties."""
    return srch.leaderboard(_test_scores(spark, base), n=n)


def candidate_detectors(spark: SparkSession, base: str) -> DataFrame:
    """Every candidate's test scores with its detector, settings, share and side."""
    scores = metrics_wide(_loaded(spark, base), "test", ("aod", "eod", "f1_macro"))
    cands = read_table(spark, base, "candidates", ["candidate_id", "detector", "params", "contamination", "side"])
    return scores.join(cands, "candidate_id", "left").select(
        "run_id", "candidate_id", "detector", "params", "contamination", "side", "aod", "eod", "f1_macro")


def tradeoff_quadrants(spark: SparkSession, base: str) -> DataFrame:
    """Each tested candidate labelled by fairness and F1 improvement over the unmitigated model."""
    loaded = _loaded(spark, base)
    scores = metrics_wide(loaded, "test", ("aod", "eod", "f1_macro"))
    cands = read_table(spark, base, "candidates", ["candidate_id", "detector"])
    scored = scores.join(cands, "candidate_id", "left")
    baseline = metrics_wide(loaded, "initial", ("aod", "f1_macro"), keys=("run_id",))
    out = srch.tradeoff_quadrants(scored, baseline)
    return out.select("run_id", "candidate_id", "detector", "aod", "f1_macro", "baseline_aod",
                      "baseline_f1", "quadrant")


def quadrant_by_detector(spark: SparkSession, base: str) -> DataFrame:
    """Candidates, mean AOD and mean F1 per run, quadrant and detector."""
    q = tradeoff_quadrants(spark, base)
    return q.groupBy("run_id", "quadrant", "detector").agg(
        F.count(F.lit(1)).alias("candidates"), F.avg("aod").alias("mean_aod"),
        F.avg("f1_macro").alias("mean_f1"))


def search_run_health(spark: SparkSession, base: str) -> DataFrame:
    """Per run: candidates, folds, failed folds, missing values and repeated log rows."""
    raw = read_table(spark, base, "search_scores")
    loaded = load_search_scores(raw)
    dataset = imp.group_mode(raw, ["run_id"], "dataset", "dataset")
    cv = loaded.where(F.col("stage") == "cv")
    cv_stats = cv.groupBy("run_id").agg(
        F.count_distinct("candidate_id").alias("cv_candidates"),
        F.count_distinct("repeat", "fold").alias("cv_folds"),
        F.count_distinct(F.when(F.col("failed"), F.struct("candidate_id", "repeat", "fold")))
        .alias("failed_folds"))
    nulls = loaded.groupBy("run_id").agg(
        F.count_if(F.col("value").isNull() & ~F.col("failed")).alias("null_values"),
        F.count(F.lit(1)).alias("_distinct"))
    raw_rows = raw.groupBy("run_id").agg(F.count(F.lit(1)).alias("_raw"))
    out = (raw_rows.join(dataset, "run_id", "left").join(cv_stats, "run_id", "left")
           .join(nulls, "run_id", "left"))
    return out.select(
        "run_id", "dataset",
        F.coalesce("cv_candidates", F.lit(0)).cast("long").alias("cv_candidates"),
        F.coalesce("cv_folds", F.lit(0)).cast("long").alias("cv_folds"),
        F.coalesce("failed_folds", F.lit(0)).cast("long").alias("failed_folds"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        (F.col("_raw") - F.col("_distinct")).cast("long").alias("repeated_rows"))


def grid_expansion(spark: SparkSession, base: str) -> DataFrame:
    """Candidates per grid, detector and side, and whether each is a full product of its settings."""
    cands = read_table(spark, base, "candidates")
    agg = cands.groupBy("grid_name", "detector", "side").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sort_array(F.collect_set("contamination")).alias("shares"),
        F.count_distinct(F.array_sort(F.map_entries("params"))).alias("settings"))
    return agg.select("grid_name", "detector", "side", "candidates", "shares", "settings",
                      (F.col("candidates") == F.col("settings") * F.size("shares")).alias("complete"))


LOAD_CTE = """
WITH raw AS (SELECT DISTINCT * FROM search_scores),
loaded AS (
  SELECT run_id, dataset, stage, candidate_id, repeat, fold, metric,
         CASE WHEN stage = 'cv' AND ((metric = 'aod' AND value = -20) OR (metric = 'eod' AND value = -10)) THEN NULL
              WHEN metric IN ('aod', 'eod') THEN abs(value) ELSE value END AS value,
         coalesce(stage = 'cv' AND ((metric = 'aod' AND value = -20) OR (metric = 'eod' AND value = -10)), false) AS failed,
         logged_at
  FROM raw)
"""

SEARCH_SCORES_LOAD_SQL = LOAD_CTE + "SELECT * FROM loaded"

SUMMARY_CTE = LOAD_CTE + """
, agg AS (
  SELECT run_id, candidate_id, metric, count(*)::BIGINT AS folds,
         CASE WHEN bool_or(value IS NULL) THEN NULL ELSE avg(value) END AS mean,
         CASE WHEN bool_or(value IS NULL) THEN NULL ELSE stddev_pop(value) END AS std
  FROM loaded WHERE stage = 'cv' AND metric IN ('aod', 'eod', 'f1_macro')
  GROUP BY run_id, candidate_id, metric),
summary AS (
  SELECT *, CAST(rank() OVER (PARTITION BY run_id, metric ORDER BY
           CASE WHEN metric = 'f1_macro' THEN -round(mean, 6) ELSE round(mean, 6) END ASC NULLS LAST) AS INTEGER) AS rank
  FROM agg)
"""

CV_SUMMARY_SQL = SUMMARY_CTE + "SELECT * FROM summary"

BEST_CANDIDATE_SQL = SUMMARY_CTE + """
SELECT run_id, metric AS target, min(candidate_id) AS candidate_id, arg_min(mean, candidate_id) AS mean_value
FROM summary WHERE rank = 1 AND mean IS NOT NULL GROUP BY run_id, metric
"""

TOP_CANDIDATES_SQL = SUMMARY_CTE + """
, wide AS (
  SELECT run_id, candidate_id,
         max(mean) FILTER (WHERE metric = 'aod') AS aod,
         max(mean) FILTER (WHERE metric = 'eod') AS eod,
         max(mean) FILTER (WHERE metric = 'f1_macro') AS f1_macro
  FROM summary GROUP BY run_id, candidate_id),
passing AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY aod ASC NULLS LAST, f1_macro DESC NULLS LAST,
                                   candidate_id) AS INTEGER) AS position
  FROM wide WHERE coalesce(aod < 0.2, false) AND coalesce(eod < 0.3, false) AND coalesce(f1_macro > 0.6, false))
SELECT run_id, position, candidate_id, aod, eod, f1_macro FROM passing WHERE position <= 50
"""

_TEST_WIDE = LOAD_CTE + """
, tw AS (
  SELECT run_id, candidate_id,
         max(value) FILTER (WHERE metric = 'eod') AS eod,
         max(value) FILTER (WHERE metric = 'aod') AS aod,
         max(value) FILTER (WHERE metric = 'f1_macro') AS f1_macro,
         max(value) FILTER (WHERE metric = 'tpr_diff') AS tpr_diff,
         max(value) FILTER (WHERE metric = 'fpr_diff') AS fpr_diff
  FROM loaded WHERE stage = 'test' AND metric IN ('eod', 'aod', 'f1_macro', 'tpr_diff', 'fpr_diff')
  GROUP BY run_id, candidate_id)
"""

TEST_LEADERBOARD_SQL = _TEST_WIDE + """
, ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY aod ASC NULLS LAST, f1_macro DESC NULLS LAST,
                                   candidate_id) AS INTEGER) AS position
  FROM tw)
SELECT run_id, position, candidate_id, eod, aod, f1_macro, tpr_diff, fpr_diff FROM ranked WHERE position <= 10
"""

_DETECTORS = LOAD_CTE + """
, tw AS (
  SELECT run_id, candidate_id,
         max(value) FILTER (WHERE metric = 'aod') AS aod,
         max(value) FILTER (WHERE metric = 'eod') AS eod,
         max(value) FILTER (WHERE metric = 'f1_macro') AS f1_macro
  FROM loaded WHERE stage = 'test' AND metric IN ('aod', 'eod', 'f1_macro')
  GROUP BY run_id, candidate_id),
cd AS (
  SELECT tw.run_id, tw.candidate_id, c.detector, c.params, c.contamination, c.side, tw.aod, tw.eod, tw.f1_macro
  FROM tw LEFT JOIN candidates c ON c.candidate_id = tw.candidate_id),
base AS (
  SELECT run_id, max(value) FILTER (WHERE metric = 'aod') AS baseline_aod,
         max(value) FILTER (WHERE metric = 'f1_macro') AS baseline_f1
  FROM loaded WHERE stage = 'initial' AND metric IN ('aod', 'f1_macro') GROUP BY run_id),
quad AS (
  SELECT cd.run_id, cd.candidate_id, cd.detector, cd.aod, cd.f1_macro, base.baseline_aod, base.baseline_f1,
         CASE WHEN coalesce(cd.aod < base.baseline_aod, false) AND coalesce(cd.f1_macro >= base.baseline_f1, false)
                   THEN 'improved_both'
              WHEN coalesce(cd.aod < base.baseline_aod, false) THEN 'improved_sf'
              WHEN coalesce(cd.f1_macro >= base.baseline_f1, false) THEN 'improved_f1'
              ELSE 'bad_results' END AS quadrant
  FROM cd LEFT JOIN base ON base.run_id = cd.run_id)
"""

CANDIDATE_DETECTORS_SQL = _DETECTORS + "SELECT * FROM cd"

TRADEOFF_QUADRANTS_SQL = _DETECTORS + "SELECT * FROM quad"

QUADRANT_BY_DETECTOR_SQL = _DETECTORS + """
SELECT run_id, quadrant, detector, count(*)::BIGINT AS candidates, avg(aod) AS mean_aod, avg(f1_macro) AS mean_f1
FROM quad GROUP BY run_id, quadrant, detector
"""

SEARCH_RUN_HEALTH_SQL = LOAD_CTE + """
, ds AS (
  SELECT run_id, arg_min(dataset, (-n, dataset)) AS dataset
  FROM (SELECT run_id, dataset, count(*) AS n FROM search_scores WHERE dataset IS NOT NULL GROUP BY ALL)
  GROUP BY run_id),
cv AS (
  SELECT run_id, count(DISTINCT candidate_id) AS cv_candidates,
         count(DISTINCT (repeat, fold)) FILTER (WHERE repeat IS NOT NULL AND fold IS NOT NULL) AS cv_folds,
         count(DISTINCT (candidate_id, repeat, fold)) FILTER (WHERE failed) AS failed_folds
  FROM loaded WHERE stage = 'cv' GROUP BY run_id),
nv AS (SELECT run_id, count(*) FILTER (WHERE value IS NULL AND NOT failed) AS null_values, count(*) AS n_distinct
       FROM loaded GROUP BY run_id),
rr AS (SELECT run_id, count(*) AS n_raw FROM search_scores GROUP BY run_id)
SELECT rr.run_id, ds.dataset,
       coalesce(cv.cv_candidates, 0)::BIGINT AS cv_candidates, coalesce(cv.cv_folds, 0)::BIGINT AS cv_folds,
       coalesce(cv.failed_folds, 0)::BIGINT AS failed_folds, coalesce(nv.null_values, 0)::BIGINT AS null_values,
       (rr.n_raw - nv.n_distinct)::BIGINT AS repeated_rows
FROM rr LEFT JOIN ds USING (run_id) LEFT JOIN cv USING (run_id) LEFT JOIN nv USING (run_id)
"""

GRID_EXPANSION_SQL = """
SELECT grid_name, detector, side, count(*)::BIGINT AS candidates,
       list_sort(list(DISTINCT contamination)) AS shares,
       count(DISTINCT list_sort(map_entries(params)))::BIGINT AS settings,
       count(*) = count(DISTINCT list_sort(map_entries(params))) * len(list(DISTINCT contamination)) AS complete
FROM candidates GROUP BY grid_name, detector, side
"""
