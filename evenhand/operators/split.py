"""Reproducible stratified train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key. Exact quotas per stratum need
exact ranks, which come from ``ranking.exact_rank``: counts per (stratum,
hash bucket) give offsets, and each row is ranked only within its bucket, so
a large stratum is spread over thousands of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import exact_rank, hash_bucket, seeded_hash

SPLIT_SEED = 111
FOLD_SEED = 42


def _min_stratum(df: DataFrame, strata: Sequence[str]) -> int | None:
    row = df.groupBy(*strata).count().agg(F.min("count")).first()
    return row[0]


def choose_strata(df: DataFrame, candidates: Sequence[tuple[str, Sequence[str]]],
                  min_rows: int = 2) -> tuple[str, list[str]]:
    """The first stratification whose every stratum has at least ``min_rows`` rows."""
    for mode, cols in candidates:
        if not cols:
            return mode, []
        smallest = _min_stratum(df, cols)
        if smallest is None or smallest >= min_rows:
            return mode, list(cols)
    return "none", []


def stratum_quotas(df: DataFrame, strata: Sequence[str], test_size: float) -> DataFrame:
    """Test rows per stratum: floor(T n_s / n) plus one for the largest remainders.

    T = ceil(test_size x n). Remainders are compared exactly as integers
    (T n_s mod n) and ties go to the smaller stratum key. Works on the small
    table of stratum counts.
    """
    strata = list(strata)
    counts = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("n_s"))
    everything = Window.partitionBy()
    n = F.sum("n_s").over(everything)
    # Decimal arithmetic: ceil(0.2 x 15) must be 3, not 4 as in binary floating point.
    t = F.ceil(F.lit(Decimal(str(test_size))) * n).cast("long")
    # Products of two counts pass the range of a long near ten billion rows.
    product = F.col("_t").cast("decimal(19,0)") * F.col("n_s").cast("decimal(19,0)")
    with_floor = counts.select(*strata, "n_s", n.alias("_n"), t.alias("_t")).withColumn("_product", product).select(
        *strata, "n_s", "_n", "_t",
        F.expr("_product div _n").cast("long").alias("_floor"),
        (F.col("_product") % F.col("_n")).cast("long").alias("_rem"))
    order = [F.col("_rem").desc()] + [F.col(c).asc() for c in strata]
    ranked = with_floor.select(
        "*", F.row_number().over(Window.partitionBy().orderBy(*order)).alias("_r"),
        (F.col("_t") - F.sum("_floor").over(everything)).alias("_left"))
    return ranked.select(*strata, "n_s",
                         (F.col("_floor") + (F.col("_r") <= F.col("_left")).cast("long")).alias("quota"))


def stratified_split(df: DataFrame, key: str, label: str, sensitive: str | None,
                     test_size: float = 0.2, seed: int = SPLIT_SEED,
                     mode: str = "full") -> DataFrame:
    """Add ``split`` ('train'/'test') and ``stratify_mode`` to every row.

    Modes: 'full' stratifies by (label, sensitive), falling back to the label
    and then to none when a stratum has fewer than 2 rows; 'sensitive_feature'
    by the attribute, falling back to none; 'label'; 'no_stratify'.
    """
    plans = {
        "full": [("full", [label, sensitive]), ("label", [label]), ("none", [])],
        "sensitive_feature": [("sensitive_feature", [sensitive]), ("none", [])],
        "label": [("label", [label]), ("none", [])],
        "no_stratify": [("none", [])],
    }
    if mode not in plans:
        raise ValueError(f"unknown split mode {mode}")
    used, strata = choose_strata(df, [(m, [c for c in cols if c]) for m, cols in plans[mode]])
    if not strata:
        work = df.withColumn("_stratum", F.lit(0))
        strata = ["_stratum"]
    else:
        work = df
    quotas = stratum_quotas(work, strata, test_size).select(*strata, "quota")
    hashed = work.withColumn("_h", seeded_hash(seed, key)).withColumn("_hb", hash_bucket("_h"))
    ranked = exact_rank(hashed, strata, "_hb", [F.col("_h"), F.col(key)], name="_rank")
    # Rows without a label or group are a stratum too, so nulls match; the quotas are one row per stratum.
    same = reduce(and_, [ranked[c].eqNullSafe(quotas[c]) for c in strata])
    out = ranked.join(F.broadcast(quotas), same, "left").select(*[ranked[c] for c in ranked.columns], "quota").withColumn(
        "split", F.when(F.col("_rank") <= F.col("quota"), F.lit("test")).otherwise(F.lit("train")))
    return out.select(*df.columns, "split", F.lit(used).alias("stratify_mode"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, repeats: int = 1,
                     seed: int = FOLD_SEED) -> DataFrame:
    """(key, repeat, fold) for every row and repeat, stratified on the label.

    Within each repeat and label value the rows are dealt round-robin in seeded
    hash order, so fold sizes differ by at most one. The hash includes the
    repeat, so repeats differ.
    """
    rows = df.select(key, label).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    hashed = rows.withColumn("_h", seeded_hash(seed, "repeat", key)).withColumn("_hb", hash_bucket("_h"))
    ranked = exact_rank(hashed, ["repeat", label], "_hb", [F.col("_h"), F.col(key)], name="_rank")
    return ranked.select(key, F.col("repeat").cast("int").alias("repeat"),
                         F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int").alias("fold"),
                         label)
