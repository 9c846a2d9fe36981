"""Fit-on-train, apply-anywhere preparation of a table into model features.

``Preparer.fit`` runs a few aggregate jobs on the training rows (null shares,
group fill values, one-hot levels, scaling bounds) and returns a
``PreparedModel`` holding only those small statistics. ``transform`` is then a
single projection plus one join to the group fill table, so train, test and
new unlabelled rows get exactly the same schema.

Column roles:
* continuous - filled with the group mean, then min-max scaled;
* ordinal    - filled with the group mode; declared orders become positions,
               numbers pass through unscaled;
* nominal    - filled with the group mode, then one-hot encoded (a two-level
               column keeps only its second level).

Missing values are filled per group of the sensitive attribute and, for
training rows, the label as well. Fill values for rows whose label is unknown
(test or new rows) come from the sensitive group alone, so scoring never reads
the label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.binning import bin_by_splits
from ..functions.encoding import ordinal_position
from ..functions.strings import parse_decimal_string, strip_prefix, strip_suffix
from . import encode as enc
from . import impute as imp
from . import profile as prof


def feature_name(column: str, level: str) -> str:
    """Indicator column name for a level; characters other than letters, digits and '_' become '_'."""
    return re.sub(r"[^0-9A-Za-z_]", "_", f"{column}_{level}")


@dataclass
class PrepSpec:
    key: str
    label: str
    sensitive: list[str]
    continuous: list[str] = field(default_factory=list)
    ordinal: dict[str, list | None] = field(default_factory=dict)
    nominal: list[str] = field(default_factory=list)
    bins: dict[str, list[float]] = field(default_factory=dict)
    affixes: dict[str, tuple[str, str]] = field(default_factory=dict)
    max_null_pct: float = 0.2


@dataclass
class PreparedModel:
    spec: PrepSpec
    group: str
    dropped: list[str]
    fills_by_label: DataFrame
    fills_by_group: DataFrame
    global_fills: dict
    levels: dict[str, list[str]]
    bounds: dict[str, tuple]

    @property
    def feature_names(self) -> list[str]:
        names = [c for c in self.spec.continuous if c not in self.dropped]
        names += [c for c in self.spec.ordinal if c not in self.dropped]
        for c, lv in self.levels.items():
            names += [feature_name(c, v) for v in lv]
        return sorted(names, reverse=True)

    def transform(self, df: DataFrame, use_label: bool = False) -> DataFrame:
        """Prepared rows: key, label, one group column per sensitive attribute, features."""
        spec = self.spec
        base = _parsed(df, spec)
        targets = [c for c in _targets(spec) if c not in self.dropped]
        fill_targets = [c for c in targets if c not in (self.group, spec.label)]
        fills = self.fills_by_label if use_label else self.fills_by_group
        keys = [self.group, spec.label] if use_label else [self.group]
        renamed = fills.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                               *[F.col(c).alias(f"_f_{c}") for c in fill_targets])
        on = reduce(lambda a, b: a & b, [base[k] == renamed[f"_k_{k}"] for k in keys])
        joined = base.join(renamed, on, "left")
        types = dict(base.dtypes)
        filled = {c: F.coalesce(F.col(c), F.col(f"_f_{c}").cast(types[c]), F.lit(self.global_fills.get(c)).cast(types[c]))
                  for c in fill_targets}
        filled.update({c: F.coalesce(F.col(c), F.lit(self.global_fills.get(c)).cast(types[c]))
                       for c in targets if c not in fill_targets})
        cols: list[Column] = []
        for c in spec.continuous:
            if c in targets:
                lo, hi = self.bounds[c]
                span = (hi - lo) if (lo is not None and hi is not None and hi != lo) else 1.0
                cols.append(((filled[c].cast("double") - F.lit(float(lo or 0.0))) / F.lit(float(span))).alias(c))
        for c in spec.ordinal:
            if c in targets:
                cols.append(filled[c].cast("double").alias(c))
        for c, lv in self.levels.items():
            v = filled[c]
            for level in lv:
                cols.append(F.coalesce((v == F.lit(level)).cast("double"), F.lit(0.0)).alias(feature_name(c, level)))
        groups = [F.col(s).cast("string").alias(f"group_{s}") for s in spec.sensitive]
        out = joined.select(spec.key, F.col(spec.label).cast("int").alias("label"), *groups, *cols)
        out = out.select(spec.key, "label", *[f"group_{s}" for s in spec.sensitive], *self.feature_names)
        return VectorAssembler(inputCols=self.feature_names, outputCol="features",
                               handleInvalid="keep").transform(out)


def _targets(spec: PrepSpec) -> list[str]:
    return list(spec.continuous) + list(spec.ordinal) + list(spec.nominal)


def _parsed(df: DataFrame, spec: PrepSpec) -> DataFrame:
    """Affixes stripped and numbers read, bins applied, declared orders turned into positions."""
    out = df
    for c, (prefix, suffix) in spec.affixes.items():
        out = out.withColumn(c, parse_decimal_string(strip_suffix(strip_prefix(c, prefix), suffix)))
    for c, splits in spec.bins.items():
        out = out.withColumn(c, bin_by_splits(c, splits))
    for c, order in spec.ordinal.items():
        if order:
            out = out.withColumn(c, ordinal_position(c, order))
    return out


def _global_fills(df: DataFrame, stats: dict[str, str]) -> dict:
    """Whole-column fill values: every mean in one pass, every mode in one pass per value type.

    Modes of columns of one type are counted together on long (column, value)
    rows, so each keeps its own type's order for breaking ties (smallest value).
    """
    out: dict = {}
    means = [c for c, s in stats.items() if s == "mean"]
    if means:
        out.update(df.agg(*[F.avg(c).alias(c) for c in means]).first().asDict())
    types = dict(df.dtypes)
    by_type: dict[str, list[str]] = {}
    for c, s in stats.items():
        if s == "mode":
            by_type.setdefault(types[c], []).append(c)
    for cols in by_type.values():
        long = df.select(*cols).unpivot([], cols, "_column", "_value")
        found = {r["_column"]: r["_mode"] for r in imp.group_mode(long, ["_column"], "_value", "_mode").collect()}
        out.update({c: found.get(c) for c in cols})
    return out


class Preparer:
    """Fits a ``PreparedModel`` on training rows for one active sensitive attribute."""

    def __init__(self, spec: PrepSpec, group: str):
        if group not in spec.sensitive:
            raise ValueError(f"{group} is not a sensitive attribute")
        self.spec = spec
        self.group = group

    def fit(self, train: DataFrame) -> PreparedModel:
        spec = self.spec
        keep = [spec.key, spec.label, *spec.sensitive]
        candidates = [c for c in _targets(spec) if c not in keep]
        sparse = prof.sparse_columns(train.select(*candidates), max_null_pct=spec.max_null_pct)
        dropped = [r["column_name"] for r in sparse.where("dropped").collect()]
        base = _parsed(train, spec).where(F.col(self.group).isNotNull())
        targets = [c for c in _targets(spec) if c not in dropped]
        means = [c for c in spec.continuous if c in targets and c not in (self.group, spec.label)]
        modes = [c for c in targets if c not in means and c not in (self.group, spec.label)]

        def fills(by: list[str]) -> DataFrame:
            out = base.groupBy(*by).agg(*[F.avg(c).alias(c) for c in means]) if means else \
                base.select(*by).distinct()
            if modes:
                # All modes from one pass: values turned long, counted once, the
                # winner per (group, column) picked, then turned wide again.
                long = base.select(*by, *[F.col(c).cast("string").alias(c) for c in modes]).unpivot(
                    list(by), modes, "_column", "_value")
                best = imp.group_mode(long, [*by, "_column"], "_value", "_mode")
                wide = best.groupBy(*by).agg(*[F.max(F.when(F.col("_column") == c, F.col("_mode"))).alias(c)
                                               for c in modes])
                out = out.join(wide, by, "left")
            return out

        by_label = fills([self.group, spec.label]).cache()
        by_group = fills([self.group]).cache()
        stats = {c: "mean" if c in means else "mode" for c in means + modes}
        for c in targets:
            if c not in stats and c != spec.label:
                stats[c] = "mean" if c in spec.continuous else "mode"
        global_fills = _global_fills(base, stats)
        filled = base.select(*[F.coalesce(F.col(c), F.lit(global_fills.get(c))).alias(c) for c in targets])
        nominal = [c for c in spec.nominal if c in targets]
        levels = enc.collect_levels(enc.level_table(filled, nominal)) if nominal else {}
        levels = {c: levels.get(c, []) for c in nominal}
        bounds = enc.fit_minmax(filled, means) if means else {}
        return PreparedModel(spec, self.group, dropped, by_label, by_group, global_fills, levels, bounds)
