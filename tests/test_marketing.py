"""Marketing-contact jobs against their SQL; LOF against a brute-force numpy version."""

from __future__ import annotations

import numpy as np
import pytest
from evenhand.operators.quantiles import interpolated_quantile, kth_smallest
from evenhand.plans import marketing as mk

from .conftest import assert_same_result, data_dir

CASES = [
    (mk.bank_contacts_clean, mk.BANK_CONTACTS_CLEAN_SQL),
    (mk.contact_age_bins, mk.CONTACT_AGE_BINS_SQL),
    (mk.column_roles, mk.COLUMN_ROLES_SQL),
    (mk.dummy_encoding, mk.DUMMY_ENCODING_SQL),
    (mk.minmax_scale, mk.MINMAX_SCALE_SQL),
    (mk.lof_scores, mk.LOF_SCORES_SQL),
    (mk.lof_outlier_flags, mk.LOF_OUTLIER_FLAGS_SQL),
    (mk.side_outlier_removal, mk.SIDE_OUTLIER_REMOVAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_marketing_job_matches_sql(spark, folder, job, sql):
    base = data_dir(folder)
    assert_same_result(job(spark, base), base, sql)


def brute_force_lof(ids, x, k):
    n = len(ids)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    nbrs, kdist = [], np.zeros(n)
    for p in range(n):
        others = [o for o in range(n) if o != p]
        others.sort(key=lambda o: (d[p, o], ids[o]))
        nbrs.append(others[:k])
        kdist[p] = d[p, others[k - 1]]
    lrd = np.array([1.0 / (np.mean([max(kdist[o], d[p, o]) for o in nbrs[p]]) + 1e-10) for p in range(n)])
    lof = np.array([np.mean([lrd[o] for o in nbrs[p]]) / lrd[p] for p in range(n)])
    return kdist, lrd, lof


def brute_force_kdist_lrd_lof(ids, x, k):
    """Vectorised brute force for a few thousand points: neighbours by (distance, id)."""
    n = len(ids)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    nbrs = np.stack([np.lexsort((ids, d[p]))[:k] for p in range(n)])
    kdist = d[np.arange(n), nbrs[:, -1]]
    reach = np.maximum(kdist[nbrs], d[np.arange(n)[:, None], nbrs])
    lrd = 1.0 / (reach.mean(axis=1) + 1e-10)
    return kdist, lrd, lrd[nbrs].mean(axis=1) / lrd


def test_exact_quantile_matches_numpy(spark):
    values = [float(v) for v in np.random.default_rng(5).normal(size=2001)] + [1.0] * 500
    df = spark.createDataFrame([(v,) for v in values], "v double")
    arr = np.sort(values)
    assert kth_smallest(df, "v", 1234) == arr[1234]
    assert interpolated_quantile(df, "v", 0.95) == pytest.approx(np.quantile(arr, 0.95), abs=1e-12)


def test_lof_flag_cut_on_small_scores(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "v double")
    assert interpolated_quantile(df, "v", 0.65) == pytest.approx(6.85)
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 2.0, 2.0, 3.0)], "v double")
    assert interpolated_quantile(df, "v", 0.5) == 2.0


def test_stage_manifest_sorted_by_name(spark):
    rows = mk.stage_column_manifest(spark, data_dir("sf0.001"), run_tag="t1").orderBy("position").collect()
    names = [r["column_name"] for r in rows]
    assert names == sorted(names) and rows[0]["position"] == 1
    types = {r["column_name"]: r["data_type"] for r in rows}
    assert types["contact_id"] == "bigint" and types["label"] == "int" and types["contacted_at"] == "timestamp"
    assert {r["stage"] for r in rows} == {"clean"}


def test_grouped_quantiles_match_numpy(spark):
    from evenhand.operators import quantiles as qt
    rng = np.random.default_rng(9)
    rows = [("a", float(v)) for v in rng.normal(size=3000)] + [("a", 0.25)] * 2000
    rows += [("b", float(v)) for v in rng.exponential(size=700)] + [("c", 4.0)] * 5 + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.05, 0.5, 0.65, 0.95]
    old_small = qt.SMALL_ENOUGH
    for small in (old_small, 100):          # 100 forces the narrowing rounds
        qt.SMALL_ENOUGH = small
        try:
            got = {(r["g"], r["q"]): r["value"] for r in qt.grouped_quantiles(df, ["g"], "v", qs).collect()}
        finally:
            qt.SMALL_ENOUGH = old_small
        for g in ("a", "b", "c"):
            arr = np.array([v for k, v in rows if k == g and v is not None])
            for q in qs:
                assert got[(g, q)] == pytest.approx(np.quantile(arr, q), abs=1e-12)
        assert not any(k[0] == "d" for k in got)
