"""A preparation that finds its column roles itself, and can be saved, reloaded and applied elsewhere.

``fit_preparation`` reads the roles off the fit rows (``profile.column_roles``) and keeps a small plan per
column: how to read it, what fills a missing value, and its levels or bounds. A plan is plain data, saved as one
table with a row per column. ``Preparation.features`` turns it into column expressions, so applying it is a single
projection without joins.

Roles become features as follows.

* continuous: scaled to the unit range by the bounds of the fit rows, without clipping;
* ordinal: the number itself, or the value's position in a declared order (-1 for an unknown value);
* nominal: one 0/1 feature per level of the fit rows, named ``column_level``; of two levels only the greater one.
  A level that the fit rows lack has 0 in all of them;
* unusable: none.

A missing value becomes the mean (continuous) or the most frequent value (others; the smallest of equals) of the fit
rows in the same group, else of all fit rows. A column with missing values there also gets a 0/1 feature
``column_imp`` that marks them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.encoding import ordinal_position
from ..functions.strings import is_decimal_string, parse_decimal_string, strip_prefix
from . import profile as prof


class ColumnPlan(NamedTuple):
    """How one column becomes features. ``fills`` maps groups to their value; ``fill`` is that of all fit rows."""

    name: str
    role: str
    number: bool
    prefix: str = ""
    order: Sequence[str] = ()
    levels: Sequence[str] = ()
    low: float | None = None
    high: float | None = None
    fill: float | str | None = None
    fills: Mapping[str, float | str] = {}
    marked: bool = False

    def value(self) -> Column:
        """The column as a double or as text, missing values as null."""
        raw = F.col(f"`{self.name}`")
        if not self.number:
            return raw.cast("string")
        return parse_decimal_string(strip_prefix(raw.cast("string"), self.prefix)) if self.prefix else _number(raw)

    def filled(self, group: Column) -> Column:
        kind = "double" if self.number else "string"
        value = self.value()
        if self.fills:
            known = F.create_map(*[F.lit(v) for item in self.fills.items() for v in item])
            value = F.coalesce(value, F.try_element_at(known, group).cast(kind))
        return F.coalesce(value, F.lit(self.fill).cast(kind))

    def features(self, group: Column) -> list[tuple[str, Column]]:
        value = self.filled(group)
        if self.role == "continuous":
            low, high = self.low or 0.0, self.high or 0.0
            found = [(self.name, (value - F.lit(low)) / F.lit(high - low or 1.0))]
        elif self.role == "ordinal":
            position = F.coalesce(ordinal_position(value, self.order), F.lit(-1)) if self.order else value
            found = [(self.name, position)]
        elif self.role == "nominal":
            found = [(f"{self.name}_{level}", F.coalesce(value == F.lit(level), F.lit(False)).cast("int"))
                     for level in (self.levels[1:] if len(self.levels) == 2 else self.levels)]
        else:
            return []
        if self.marked:
            found.append((f"{self.name}_imp", self.value().isNull().cast("int")))
        return [(name, F.coalesce(c.cast("double"), F.lit(0.0))) for name, c in found]


def _number(raw: Column) -> Column:
    """Numbers as they are, number strings read."""
    return F.coalesce(raw.try_cast("double"), parse_decimal_string(raw.cast("string")))


class Preparation(NamedTuple):
    """The fitted plans, and the sensitive column whose groups fill missing values."""

    key: str
    group: str
    columns: tuple[ColumnPlan, ...]

    def usable(self, rows: DataFrame) -> DataFrame:
        """The rows that have a group."""
        return rows.where(F.col(f"`{self.group}`").isNotNull())

    def features(self) -> list[tuple[str, Column]]:
        """Name and expression of every feature, in the order of the columns."""
        group = F.col(f"`{self.group}`").cast("string")
        return [f for plan in self.columns for f in plan.features(group)]

    def vectors(self, rows: DataFrame, *keep: str) -> DataFrame:
        """``keep`` columns and ``x``, all features as one array."""
        return rows.select(*keep, F.array(*[c for _, c in self.features()]).alias("x"))

    def long(self, rows: DataFrame) -> DataFrame:
        """One row per row and feature: key, ``feature`` and ``value``."""
        pairs = [F.struct(F.lit(name).alias("feature"), c.alias("value")) for name, c in self.features()]
        pairs = F.array(*pairs) if pairs else F.array().cast("array<struct<feature:string,value:double>>")
        return rows.select(self.key, F.explode(pairs).alias("f")).select(self.key, "f.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the plans as a table: the column's name and its plan as JSON text."""
        rows = [(k, self.key, self.group, p.name, json.dumps(p._asdict())) for k, p in enumerate(self.columns)]
        spark.createDataFrame(rows, "position int, key string, group string, column string, plan string").coalesce(1) \
            .write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        rows = spark.read.parquet(path).orderBy("position").collect()
        return cls(rows[0]["key"], rows[0]["group"], tuple(ColumnPlan(**json.loads(r["plan"])) for r in rows))


def parsed_prefixes(rows: DataFrame, prefixes: Mapping[str, str], unparsed: str = "text") -> dict[str, str]:
    """The coded columns whose every value is a number behind its prefix.

    One with other values is left out, so that it stays text, or is an error with ``unparsed="fail"``.
    """
    if unparsed not in ("text", "fail"):
        raise ValueError("unparsed must be 'text' or 'fail'")
    if not prefixes:
        return {}
    rest = {c: strip_prefix(F.col(f"`{c}`").cast("string"), p) for c, p in prefixes.items()}
    whole = rows.agg(*[F.coalesce(F.bool_and(is_decimal_string(v)), F.lit(True)).alias(c) for c, v in rest.items()]).first()
    failed = [c for c in prefixes if not whole[c]]
    if failed and unparsed == "fail":
        raise ValueError(f"columns with values that are no numbers: {', '.join(failed)}")
    return {c: p for c, p in prefixes.items() if c not in failed}


def fit_preparation(rows: DataFrame, key: str, group: str, exclude: Sequence[str] = (),
                    orders: Mapping[str, Sequence[str]] | None = None, prefixes: Mapping[str, str] | None = None,
                    numbers: Sequence[str] = (), max_null_pct: float = 0.2, unparsed: str = "text") -> Preparation:
    """Fit on ``rows``: roles, fills, levels and bounds of all columns but ``key`` and ``exclude``.

    Columns with ``max_null_pct`` percent of nulls or more are left out, except ``group``; rows without a group do not
    count. ``orders`` declares the order of text columns, ``prefixes`` the text before a coded column's number.
    ``numbers`` are typed by people: what is no number in them is missing.
    """
    orders = orders or {}
    rows = rows.select(*[parse_decimal_string(F.col(f"`{c}`").cast("string")).alias(c) if c in numbers else F.col(f"`{c}`")
                         for c in rows.columns if c not in exclude])
    sparse = {r["column_name"] for r in prof.sparse_columns(rows, [key, group], max_null_pct).where("dropped").collect()}
    rows = rows.drop(*sparse).where(F.col(f"`{group}`").isNotNull())
    coded = parsed_prefixes(rows, {c: p for c, p in (prefixes or {}).items() if c in rows.columns}, unparsed)
    shown = rows.select(*[parse_decimal_string(strip_prefix(F.col(f"`{c}`"), coded[c])).alias(c) if c in coded else F.col(f"`{c}`")
                          for c in rows.columns])
    roles = {r["column_name"]: r for r in prof.column_roles(shown, "", list(orders), [key]).collect()}
    plans = []
    for c in shown.columns:
        if c == key or c not in roles:
            continue
        role = "nominal" if c == group else roles[c]["role"]
        plans.append(ColumnPlan(c, role, role == "continuous" or role == "ordinal" and c not in orders,
                                coded.get(c, ""), tuple(orders.get(c, ())) if role == "ordinal" else ()))
    return Preparation(key, group, tuple(_with_statistics(rows, group, [p for p in plans if p.role != "unusable"])
                                         + [p for p in plans if p.role == "unusable"]))


def _with_statistics(rows: DataFrame, group: str, plans: list[ColumnPlan]) -> list[ColumnPlan]:
    """The plans with their fills, levels and bounds: two passes over the rows, whatever the number of columns."""
    if not plans:
        return []
    read = rows.select(F.col(f"`{group}`").cast("string").alias("group"), *[p.value().alias(f"c{k}") for k, p in enumerate(plans)])
    by_name = {k: p for k, p in enumerate(plans)}
    steady = [k for k, p in by_name.items() if p.role == "continuous"]
    counted = [k for k in by_name if k not in steady]
    totals = read.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(f"c{k}").alias(f"n{k}") for k in by_name],
        *[x for k in steady for x in (F.sum(f"c{k}").alias(f"s{k}"), F.min(f"c{k}").alias(f"l{k}"), F.max(f"c{k}").alias(f"h{k}"))]).collect()
    # Categorical columns have few values by definition, so their counts are a small table.
    values: dict[int, dict] = {k: {} for k in counted}
    if counted:
        pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"c{k}").cast("string").alias("v")) for k in counted])
        long = read.select("group", F.explode(pairs).alias("p")).where("p.v is not null")
        for r in long.groupBy("group", "p.k", "p.v").count().collect():
            value = float(r["v"]) if by_name[r["k"]].number else r["v"]
            values[r["k"]].setdefault(r["group"], {})[value] = r["count"]

    def most_frequent(counts: dict) -> float | str | None:
        return min(counts, key=lambda v: (-counts[v], v)) if counts else None

    out = []
    for k, plan in by_name.items():
        plan = plan._replace(marked=any(r["n"] > r[f"n{k}"] for r in totals))
        if k in steady:
            known = [r for r in totals if r[f"n{k}"]]
            count = sum(r[f"n{k}"] for r in known)
            plan = plan._replace(
                fills={r["group"]: r[f"s{k}"] / r[f"n{k}"] for r in known}, fill=sum(r[f"s{k}"] for r in known) / count if count else None,
                low=min((r[f"l{k}"] for r in known), default=None), high=max((r[f"h{k}"] for r in known), default=None))
        else:
            total: dict = {}
            for counts in values[k].values():
                for v, n in counts.items():
                    total[v] = total.get(v, 0) + n
            plan = plan._replace(fills={g: most_frequent(c) for g, c in values[k].items()}, fill=most_frequent(total),
                                 levels=tuple(sorted(total)) if plan.role == "nominal" else ())
        out.append(plan)
    return out
