"""Bootstrap intervals against resamples drawn one by one."""

from __future__ import annotations

import numpy as np

from evenhand.operators.bootstrap import aod_intervals, draw_counts


def _aod(rows: np.ndarray) -> float:
    """Columns of ``rows``: group, label, prediction."""
    gaps = []
    for label in (1, 0):
        rates = []
        for g in np.unique(rows[:, 0]):
            held = rows[(rows[:, 0] == g) & (rows[:, 1] == label), 2]
            rates.append(held.mean() if len(held) else 0.0)
        gaps.append(max(rates) - min(rates))
    return sum(gaps) / 2


def test_interval_matches_resamples_of_whole_clusters(spark):
    rng = np.random.default_rng(3)
    cluster = rng.integers(0, 300, 1500)
    cluster[:200] = 7  # one application with very many decisions
    group, label = cluster % 2, rng.integers(0, 2, 1500)
    prediction = (rng.random(1500) < 0.4 + 0.2 * group).astype(int)
    rows = [("m", int(c), str(g), int(y), int(p)) for c, g, y, p in zip(cluster, group, label, prediction, strict=True)]
    df = spark.createDataFrame(rows, "model string, app long, grp string, label int, prediction int").repartition(5)
    got = aod_intervals(df, "model", "app", "grp").first()
    assert aod_intervals(df.coalesce(1), "model", "app", "grp").first() == got

    table = np.column_stack([group, label, prediction])
    members = {c: np.flatnonzero(cluster == c) for c in np.unique(cluster)}
    ids = list(members)
    drawn = [_aod(table[np.concatenate([members[c] for c in rng.choice(ids, len(ids))])]) for _ in range(3000)]
    assert np.quantile(drawn, 0.01) <= got["lower"] <= np.quantile(drawn, 0.04)
    assert np.quantile(drawn, 0.96) <= got["upper"] <= np.quantile(drawn, 0.99)


def test_clusters_are_drawn_once_on_average():
    drawn = draw_counts(np.arange(500, dtype=np.int64) * 7_919_191_919, 1000, 1)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.02
