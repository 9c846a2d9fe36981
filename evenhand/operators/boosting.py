"""Boosted trees with logistic loss, for many models at once.

Trees grow level by level from histograms: for every open node and bin of a feature, the sums of the rows'
gradients and Hessians. Gradients are whole numbers of small steps, so the sums, and with them the trees, do not
depend on how rows are dealt to tasks. Two plans give the same trees:

* Rows that fit a stated size are sent to every task once, as bin numbers, and the *models* are dealt out. Any
  number of models takes one job.
* Otherwise the *rows* are dealt out, as blocks of bin numbers. Each level of all models is one pass over the blocks,
  and Spark adds up the sums.

Features with few bins are counted together, and of two sibling nodes only the one with less weight is counted.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Most bins of a feature.
BINS = 64
#: Steps of a gradient of 1.
STEPS = float(1 << 20)
#: Bytes of bin numbers and memberships that may be sent to every task.
SHARED_BYTES = 100_000_000
#: Bytes of rows that are kept as one record where the rows are dealt out.
BLOCK_BYTES = 16_000_000
#: Trees that are walked again in each pass before their margins are written down.
WALKED_TREES = 10
#: Most codes of a bundle of features.
BUNDLE_CODES = 256
#: Validation scores are counted in so many steps.
SCORE_STEPS = 1 << 16

Member = Callable[[pd.DataFrame], np.ndarray]


class Settings(NamedTuple):
    """``rows`` and ``columns`` are the shares that each tree sees; ``least_weight`` is a child's least Hessian sum.

    With ``patience`` a model ends after so many rounds without a better validation AUC, and is cut back to its
    best round.
    """

    rounds: int = 100
    rate: float = 0.3
    depth: int = 6
    least_weight: float = 1.0
    rows: float = 1.0
    columns: float = 1.0
    l2: float = 1.0
    patience: int = 0


class Layout:
    """The bins of all features side by side: ``starts`` has each feature's first cell and the end."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.starts = np.append(0, np.cumsum([len(e) + 1 for e in edges]))
        self.feature = np.repeat(np.arange(len(edges)), np.diff(self.starts))
        self.threshold = np.concatenate([np.append(e, np.inf) for e in edges])
        self.last = np.zeros(len(self.feature), bool)
        self.last[self.starts[1:] - 1] = True

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each value: it is at most the cell's threshold. NaN is above all."""
        return np.stack([s + np.searchsorted(e, x[:, k]) for k, (s, e) in enumerate(zip(self.starts, self.edges))],
                        axis=1).astype(np.int32)

    def bins(self, cells: np.ndarray) -> np.ndarray:
        """Cells counted from the first one of their feature."""
        return (cells - self.starts[:-1]).astype(np.uint8)


def fit_layout(rows: DataFrame, features: int) -> Layout:
    """Bins between approximate quantiles of each entry of ``x``; a rare value at either end keeps its own bin."""
    shares = [k / BINS for k in range(1, BINS)]
    found = rows.select(F.posexplode("x").alias("k", "v")).where(~F.isnan("v")).groupBy("k").agg(
        F.percentile_approx("v", shares, 100 * BINS).alias("q"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
    edges = [np.zeros(0)] * features
    for r in found:
        values = np.unique([r["low"], *r["q"]])
        edges[r["k"]] = values[values < r["high"]]
    return Layout(edges)


class Tree:
    """A growing tree. Nodes from ``opened`` on may still be split; left and right children stand side by side."""

    def __init__(self):
        self.cell, self.left, self.value, self.opened = np.array([-1]), np.array([0]), np.zeros(1), 0
        self.parents = self.lighter = np.zeros(0, int)  # of each open pair: its parent's place, and its child with less weight

    def step(self, bins: np.ndarray, node: np.ndarray, layout: Layout) -> np.ndarray:
        """Rows at split nodes go to their child."""
        split, feature = self.cell >= 0, layout.feature[self.cell]
        # A leaf leads to itself: no bin is above its cut.
        cut = np.where(split, self.cell - layout.starts[feature], BINS + 1).astype(np.int16)
        child = np.where(split, self.left, np.arange(len(split)))
        at = np.arange(0, bins.size, bins.shape[1])
        at += feature.take(node)
        return child.take(node) + (bins.reshape(-1).take(at) > cut.take(node))

    def walk(self, bins: np.ndarray, layout: Layout, depth: int) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        for _ in range(depth):
            node = self.step(bins, node, layout)
        return node

    def counted(self, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Rows to count, the place of each one's sums, and the number of places: one per pair of open nodes."""
        if not self.opened:
            return np.arange(len(node)), node, 1
        rows = np.flatnonzero(node >= self.opened)
        pair, side = np.divmod(node[rows] - self.opened, 2)
        light = side == self.lighter[pair]
        return rows[light], pair[light], len(self.parents)

    def completed(self, part: np.ndarray, before: np.ndarray | None) -> np.ndarray:
        """The sums of all open nodes: a node that was not counted has the rest of its parent's."""
        if not self.opened:
            return part
        sums, place = np.empty((2, 2 * len(self.parents), part.shape[2])), 2 * np.arange(len(self.parents)) + self.lighter
        sums[:, place], sums[:, place ^ 1] = part, before[:, self.parents] - part
        return sums

    def extend(self, g: np.ndarray, h: np.ndarray, layout: Layout, columns: np.ndarray, settings: Settings) -> bool:
        """Split the open nodes where that gains most, given their sums per cell; False when none is split."""
        l2, least = settings.l2 * STEPS, settings.least_weight * STEPS
        first = slice(layout.starts[columns[0]], layout.starts[columns[0] + 1])
        all_g, all_h = g[:, first].sum(axis=1, keepdims=True), h[:, first].sum(axis=1, keepdims=True)
        if len(self.cell) == 1:
            self.value[0] = -settings.rate * all_g[0, 0] / (all_h[0, 0] + l2)
        left_g, left_h = (np.append(np.zeros((len(s), 1)), s.cumsum(axis=1), axis=1) for s in (g, h))
        start = layout.starts[layout.feature]
        left_g, left_h = left_g[:, 1:] - left_g[:, start], left_h[:, 1:] - left_h[:, start]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = left_g ** 2 / (left_h + l2) + right_g ** 2 / (right_h + l2) - all_g ** 2 / (all_h + l2)
        usable = np.isin(layout.feature, columns) & ~layout.last & (left_h >= least) & (right_h >= least)
        gain[~usable] = 0
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(len(best)), best] > 1e-6 * STEPS)
        count, best = len(self.cell), best[split]
        self.cell[self.opened + split] = best
        self.left[self.opened + split] = count + 2 * np.arange(len(split))
        sums = np.stack([left_g[split, best], right_g[split, best]], 1) / (np.stack([left_h[split, best], right_h[split, best]], 1) + l2)
        self.cell = np.append(self.cell, np.full(2 * len(split), -1))
        self.left = np.append(self.left, np.zeros(2 * len(split), int))
        self.value = np.append(self.value, -settings.rate * sums.reshape(-1))
        self.opened, self.parents = count, split
        self.lighter = (right_h[split, best] < left_h[split, best]).astype(int)
        return len(split) > 0


class Forest:
    """A fitted model. Values at most a node's threshold go left."""

    def __init__(self, trees: Sequence[Tree], layout: Layout):
        sizes = [len(t.cell) for t in trees]
        self.roots = np.append(0, np.cumsum(sizes))[:-1].astype(np.int32)
        cell = np.concatenate([t.cell for t in trees]) if trees else np.zeros(0, int)
        self.feature = np.where(cell >= 0, layout.feature[cell], -1).astype(np.int16)
        self.threshold = np.where(cell >= 0, layout.threshold[cell], 0)
        self.left = np.concatenate([t.left + r for t, r in zip(trees, self.roots)]).astype(np.int32) if trees else cell
        self.value = np.concatenate([t.value for t in trees]) if trees else np.zeros(0)

    @classmethod
    def of(cls, arrays: dict[str, np.ndarray]) -> Forest:
        """The forest whose ``vars`` are given."""
        forest = cls.__new__(cls)
        vars(forest).update(arrays)
        return forest

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as a table; ``root`` marks where a tree starts."""
        nodes = pd.DataFrame({name: getattr(self, name) for name in ("feature", "threshold", "left", "value")})
        nodes = nodes.assign(node=np.arange(len(nodes)), root=np.isin(np.arange(len(nodes)), self.roots))
        spark.createDataFrame(nodes.astype({"feature": int, "left": int}), "feature int, threshold double, left int, value double, "
                              "node int, root boolean").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        nodes = spark.read.parquet(path).orderBy("node").toPandas()
        return cls.of({"roots": np.flatnonzero(nodes["root"]).astype(np.int32), "feature": nodes["feature"].to_numpy(np.int16),
                       **{name: nodes[name].to_numpy() for name in ("threshold", "left", "value")}})

    def margins(self, x: np.ndarray) -> np.ndarray:
        node = np.tile(self.roots, (len(x), 1))
        row = np.arange(len(x))[:, None]
        while len(self.roots):
            feature = self.feature[node]
            if (feature < 0).all():
                break
            node = np.where(feature >= 0, self.left[node] + ~(x[row, feature] <= self.threshold[node]), node)
        return self.value[node].sum(axis=1) if len(self.roots) else np.zeros(len(x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)))


def _gradients(margin: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-margin))
    return np.rint((p - label) * STEPS), np.rint(p * (1 - p) * STEPS)


def _sampled(ids: np.ndarray, turn: int, seed: int, share: float) -> np.ndarray:
    """The rows that a round's trees see, by a hash of their ids."""
    x = (ids.astype(np.uint64) ^ np.uint64((seed * 1_000_003 + turn) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(float) < share * 2 ** 32


def _columns(features: int, turn: int, seed: int, share: float) -> np.ndarray:
    return np.sort(np.random.default_rng([seed, turn]).permutation(features)[:max(1, int(share * features))])


class Bundles:
    """Features whose bins fit one byte together. One count per bundle gives the sums of all its features."""

    def __init__(self, layout: Layout):
        self.layout, self.widths = layout, np.diff(layout.starts)
        bundles: list[tuple[int, list[int]]] = []
        for k in np.argsort(-self.widths, kind="stable"):
            at = next((i for i, (codes, _) in enumerate(bundles) if codes * self.widths[k] <= BUNDLE_CODES), len(bundles))
            codes, features = bundles[at] if at < len(bundles) else (1, [])
            bundles[at:at + 1] = [(codes * int(self.widths[k]), [*features, int(k)])]
        self.features = [features for _, features in bundles]
        self.spreads = []  # which code counts for which cells
        for codes, features in bundles:
            digits = np.unravel_index(np.arange(codes), self.widths[features])
            self.spreads.append(np.concatenate([np.eye(self.widths[k])[d] for k, d in zip(features, digits)], axis=1))
        self.cells = [np.concatenate([np.arange(*layout.starts[k:k + 2]) for k in features]) for features in self.features]

    def codes(self, bins: np.ndarray) -> np.ndarray:
        """Each row's code in each bundle, one bundle after the other."""
        out = np.zeros((len(self.features), len(bins)), np.uint8)
        for code, features in zip(out, self.features):
            for k in features:
                code *= np.uint8(self.widths[k])
                code += bins[:, k]
        return out

    def sums(self, codes: np.ndarray, node: np.ndarray, nodes: int, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Gradients and Hessians of some rows, per node and cell."""
        out = np.empty((2, nodes, len(self.layout.feature)))
        for code, spread, cells in zip(codes, self.spreads, self.cells):
            place = node * len(spread) + code
            for values, total in zip((g, h), out):
                total[:, cells] = np.bincount(place, values, nodes * len(spread)).reshape(nodes, -1) @ spread
        return out


def auc_of_counts(negatives: np.ndarray, positives: np.ndarray) -> float:
    """Area under the ROC curve of rows counted by rising score; 0.5 where a class is missing."""
    pairs = float(negatives.sum()) * float(positives.sum())
    below = np.cumsum(negatives) - negatives / 2
    return float((below * positives).sum() / pairs) if pairs else 0.5


def _score_counts(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    step = np.minimum((SCORE_STEPS / (1 + np.exp(-margin))).astype(int), SCORE_STEPS - 1)
    return np.stack([np.bincount(step[label == c], minlength=SCORE_STEPS) for c in (0, 1)])


class _Patience:
    """Tells when a model has gone too long without a better AUC; ``best`` is its best number of rounds."""

    def __init__(self, rounds: int):
        self.rounds, self.top, self.best = rounds, -1.0, 0

    def ends(self, trees: int, counts: np.ndarray) -> bool:
        auc = auc_of_counts(*counts)
        if auc > self.top:
            self.top, self.best = auc, trees
        return trees - self.best >= self.rounds


def _fit_one(cells: np.ndarray, label: np.ndarray, ids: np.ndarray, member: np.ndarray, judge: np.ndarray | None,
             layout: Layout, settings: Settings, seed: int) -> Forest:
    """One model on rows at hand; ``judge`` marks its validation rows."""
    kept = member if judge is None else member | judge
    cells, label, ids, member = cells[kept], label[kept], ids[kept], member[kept]
    judge = None if judge is None else judge[kept]
    bundles, bins = Bundles(layout), layout.bins(cells)
    codes = bundles.codes(bins)
    margin, trees, watch = np.zeros(len(label)), [], _Patience(settings.patience)
    for turn in range(settings.rounds):
        g, h = _gradients(margin, label)
        seen = member & _sampled(ids, turn, seed, settings.rows)
        columns = _columns(len(layout.edges), turn, seed, settings.columns)
        tree, node = Tree(), np.zeros(len(label), np.int64)
        some, sums = np.flatnonzero(seen), None
        for _ in range(settings.depth):
            rows, place, places = tree.counted(node[some])
            rows = some[rows]
            sums = tree.completed(bundles.sums(codes[:, rows], place, places, g[rows], h[rows]), sums)
            if not tree.extend(*sums, layout, columns, settings):
                break
            node = tree.step(bins, node, layout)
        margin += tree.value[node]
        trees.append(tree)
        if judge is not None and watch.ends(len(trees), _score_counts(margin[judge], label[judge])):
            break
    return Forest(trees if judge is None else trees[:watch.best], layout)


def _fit_by_models(data: DataFrame, layout: Layout, n_models: int, member: Member, judge: Member | None,
                   settings: Settings, seed: int) -> list[Forest]:
    """Every task has all rows and fits some of the models."""
    pdf = data.toPandas()
    masks = [None if f is None else np.packbits(np.asarray(f(pdf), bool).T, axis=1) for f in (member, judge)]
    rows = (layout.cells(np.stack(pdf["x"])).astype(np.int32 if len(layout.feature) > 1 << 15 else np.int16),
            pdf["label"].to_numpy(int), pdf["_id"].to_numpy(np.int64), *masks)
    spark = data.sparkSession
    shared = spark.sparkContext.broadcast(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, label, ids, members, judges = shared.value
        for batch in batches:
            for m in batch["id"]:
                own = [None if v is None else np.unpackbits(v[m], count=len(label)).astype(bool) for v in (members, judges)]
                forest = _fit_one(cells, label, ids, *own, layout, settings, seed)
                yield pd.DataFrame({"model": [m], "forest": [pickle.dumps(vars(forest))]})

    tasks = min(n_models, 4 * spark.sparkContext.defaultParallelism)
    found = spark.range(0, n_models, 1, tasks).mapInPandas(run, "model long, forest binary").collect()
    shared.unpersist()
    return [Forest.of(pickle.loads(r["forest"])) for r in sorted(found, key=lambda r: r["model"])]


class Block(NamedTuple):
    """Many rows as one record: each field is the bytes of an array, so a pass reads them without unpacking rows."""

    rows: int
    bins: bytes
    codes: bytes
    label: bytes
    ids: bytes
    members: bytes
    judges: bytes
    margins: bytes


_BLOCK_SCHEMA = "rows int, bins binary, codes binary, label binary, ids binary, members binary, judges binary, margins binary"


def _blocks(data: DataFrame, layout: Layout, n_models: int, member: Member, judge: Member | None) -> DataFrame:
    """The rows as ``Block`` records, each value as the number of its bin, and all margins zero."""
    bundles = Bundles(layout)
    size = len(layout.edges) + len(bundles.features) + 9 + 9 * n_models
    most = max(1, BLOCK_BYTES // size)

    def block(pdfs: list[pd.DataFrame]) -> pd.DataFrame:
        pdf = pd.concat(pdfs, ignore_index=True)
        masks = [b"" if f is None else np.packbits(np.asarray(f(pdf), bool), axis=0).tobytes() for f in (member, judge)]
        bins = layout.bins(layout.cells(np.stack(pdf["x"])))
        return pd.DataFrame([Block(len(pdf), bins.tobytes(), bundles.codes(bins).tobytes(), pdf["label"].to_numpy(np.int8).tobytes(),
                                   pdf["_id"].to_numpy(np.int64).tobytes(), *masks, bytes(8 * len(pdf) * n_models))])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for pdf in batches:
            for start in range(0, len(pdf), most):
                part = pdf.iloc[start:start + most]
                if held and count + len(part) > most:
                    yield block(held)
                    held, count = [], 0
                held, count = [*held, part], count + len(part)
        if held:
            yield block(held)

    # Every task reads its blocks again in each pass: as many tasks as run at once, unless they would hold too much.
    tasks = max(data.sparkSession.sparkContext.defaultParallelism, -(-data.count() * size // (4 * BLOCK_BYTES)))
    return data.repartition(tasks).mapInPandas(pack, _BLOCK_SCHEMA)


def _fit_by_rows(data: DataFrame, layout: Layout, n_models: int, member: Member, judge: Member | None,
                 settings: Settings, seed: int) -> list[Forest]:
    """Every task has some of the rows; each level of all models is one pass."""
    size, bundles = len(layout.feature), Bundles(layout)
    forests: list[list[Tree]] = [[] for _ in range(n_models)]
    watches = [_Patience(settings.patience) for _ in range(n_models)]
    going = list(range(n_models))
    state, recent = cut_lineage(_blocks(data, layout, n_models, member, judge)).persist(), []

    def mask(packed: bytes, rows: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, n_models), axis=0, count=rows).astype(bool)

    def read(block: Block) -> np.ndarray:
        return np.frombuffer(block.bins, np.uint8).reshape(block.rows, -1)

    def margins(block: Block, walked: Sequence[dict[int, Tree]], m: int, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A model's margins of some rows after the trees that are not written down yet."""
        bins, out = read(block)[rows], np.frombuffer(block.margins).reshape(block.rows, n_models)[rows, m].copy()
        for tree in (trees[m] for trees in walked if m in trees):
            out += tree.value[tree.walk(bins, layout, settings.depth)]
        return out

    for turn in range(settings.rounds):
        columns = _columns(len(layout.edges), turn, seed, settings.columns)
        growing, trees, known = list(going), {m: Tree() for m in going}, dict.fromkeys(going)
        for level in range(settings.depth):
            def histograms(batches: Iterator[pd.DataFrame], growing=tuple(growing), level=level, trees=trees,
                           recent=tuple(recent), turn=turn) -> Iterator[pd.DataFrame]:
                total: dict[int, np.ndarray] = {}
                for block in (b for pdf in batches for b in pdf.itertuples(index=False)):
                    bins, members, label = read(block), mask(block.members, block.rows), np.frombuffer(block.label, np.int8)
                    seen = _sampled(np.frombuffer(block.ids, np.int64), turn, seed, settings.rows)
                    codes = np.frombuffer(block.codes, np.uint8).reshape(-1, block.rows)
                    for m in growing:
                        some = np.flatnonzero(seen & members[:, m])
                        rows, place, places = trees[m].counted(trees[m].walk(bins, layout, level)[some])
                        rows = some[rows]
                        sums = bundles.sums(codes[:, rows], place, places, *_gradients(margins(block, recent, m, rows), label[rows]))
                        total[m] = total.get(m, 0) + sums
                for m, (g, h) in total.items():
                    at = np.flatnonzero((g != 0) | (h != 0))
                    yield pd.DataFrame({"model": m, "cell": at, "g": g.reshape(-1)[at], "h": h.reshape(-1)[at]})

            found = state.mapInPandas(histograms, "model int, cell long, g double, h double").groupBy("model", "cell").agg(
                F.sum("g").alias("g"), F.sum("h").alias("h")).toPandas()
            by_model = dict(tuple(found.groupby("model")))
            for m in tuple(growing):
                sums = np.zeros((2, max(1, len(trees[m].parents)) * size))
                if m in by_model:
                    sums[:, by_model[m]["cell"]] = by_model[m][["g", "h"]].to_numpy().T
                known[m] = trees[m].completed(sums.reshape(2, -1, size), known[m])
                if not trees[m].extend(*known[m], layout, columns, settings):
                    growing.remove(m)
            if not growing:
                break
        recent.append(trees)
        for m in going:
            forests[m].append(trees[m])
        if judge is not None:
            def scores(batches: Iterator[pd.DataFrame], recent=tuple(recent), going=tuple(going)) -> Iterator[pd.DataFrame]:
                for block in (b for pdf in batches for b in pdf.itertuples(index=False)):
                    judges, label = mask(block.judges, block.rows), np.frombuffer(block.label, np.int8)
                    for m in going:
                        counts = _score_counts(margins(block, recent, m, judges[:, m]), label[judges[:, m]])
                        at = np.flatnonzero(counts.sum(axis=0))
                        yield pd.DataFrame({"model": m, "step": at, "low": counts[0, at], "high": counts[1, at]})

            found = state.mapInPandas(scores, "model int, step int, low long, high long").groupBy("model", "step").agg(
                F.sum("low").alias("low"), F.sum("high").alias("high")).toPandas()
            for m in tuple(going):
                own, counts = found[found["model"] == m], np.zeros((2, SCORE_STEPS), np.int64)
                counts[:, own["step"]] = own[["low", "high"]].to_numpy().T
                if watches[m].ends(len(forests[m]), counts):
                    going.remove(m)
        if not going:
            break
        if len(recent) == WALKED_TREES:
            def written(batches: Iterator[pd.DataFrame], recent=tuple(recent)) -> Iterator[pd.DataFrame]:
                for pdf in batches:
                    yield pdf.assign(margins=[np.stack([margins(block, recent, m) for m in range(n_models)], axis=1).tobytes()
                                              for block in pdf.itertuples(index=False)])

            before = state
            state, recent = cut_lineage(before.mapInPandas(written, before.schema)).persist(), []
            before.unpersist()
    state.unpersist()
    return [Forest(trees if judge is None else trees[:watch.best], layout) for trees, watch in zip(forests, watches)]


def fit_boosted_many(rows: DataFrame, key: str, n_models: int, member: Member, settings: Settings,
                     columns: Sequence[str] = (), judge: Member | None = None, seed: int = 42,
                     shared_bytes: int = SHARED_BYTES) -> np.ndarray:
    """``n_models`` forests, as an array of objects.

    ``rows`` has ``key``, ``x`` (array<double>) and a 0/1 ``label``. ``member(batch)`` returns a boolean (rows x
    models) matrix telling which models train on which row, ``judge`` likewise for validation rows, which only
    ``settings.patience`` needs; both see ``columns`` too. No rows give forests without trees, which say 0.5.
    """
    data = rows.select("x", "label", F.xxhash64(F.col(key)).alias("_id"), *columns)
    first, count = data.select(F.size("x").alias("n")).first(), data.count()
    if first is None:
        return _objects([Forest([], Layout([np.zeros(0)]))] * n_models)
    layout = fit_layout(data, first["n"])
    small = count * (8 * first["n"] + n_models / 4) <= shared_bytes
    fit = _fit_by_models if small else _fit_by_rows
    return _objects(fit(data, layout, n_models, member, judge, settings, seed))


def _objects(forests: list[Forest]) -> np.ndarray:
    out = np.empty(len(forests), object)
    out[:] = forests
    return out
