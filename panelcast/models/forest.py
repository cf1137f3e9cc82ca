"""Random forests of fully grown trees, kept in storage a batch at a time.

A tree's top is grown on the cluster: each pass sums histograms of the label for
the nodes that still hold many rows, in all trees of a batch, and splits them.
Once a node holds few enough rows (``node_rows``), its rows go to one task, which
grows the rest of the branch on their exact values. So no task and no group holds
more rows than that, whatever the size of the table, except rows that no feature
can tell apart. Trees are written to a table and scored from there: rows go to the
branches that they fall into, so the driver never holds a whole tree.

Every row gets its number of draws in a tree's bootstrap sample (Poisson, mean 1)
from a hash of its values, so a repeated or moved task draws the same sample.

Every node keeps its mean and row count. A tree cut at a depth or at a smallest
node to split is therefore read off the full tree: a grid over these settings
and the number of trees needs one fit per fold.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.models.base import PRED, FittedModel, quote
from panelcast.session import ensure_checkpoint_dir, new_run_dir

NODE_ROWS = 20_000
BATCH_TREES = 25
BINS = 64
_PASS_NODES = 1_000  # nodes whose histograms one pass sums
_SUMMARY = 5_000  # values that describe a feature in up to _SUMMARY_ROWS rows
_SUMMARY_ROWS = 250_000

# Chances that a Poisson draw with mean 1 is at most 0, 1, 2, ...
_POISSON = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880, 3628800)])


@dataclass
class Tree:
    """Nodes by number, the root first; right children follow their left ones.

    ``feature`` is -1 in a leaf. A row goes left if its value is at most ``threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    gain: np.ndarray  # by how much the split lowers the squared error

    FIELDS = {"feature": "smallint", "threshold": "float", "left": "int", "value": "double", "rows": "int", "gain": "float"}

    @classmethod
    def stump(cls, rows: int) -> "Tree":
        return cls(np.array([-1], np.int16), np.zeros(1, np.float32), np.zeros(1, np.int32), np.zeros(1), np.array([rows], np.int32),
                   np.zeros(1, np.float32))

    def extend(self, **more: np.ndarray) -> None:
        for name, values in more.items():
            own = getattr(self, name)
            setattr(self, name, np.concatenate([own, np.asarray(values).astype(own.dtype)]))

    def step(self, at: np.ndarray, x: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Move ``rows`` of ``x`` one level down from their nodes; those in leaves drop out."""
        inner = self.feature[at[rows]] >= 0
        rows = rows[inner]
        node = at[rows]
        at[rows] = self.left[node] + (x[rows, self.feature[node]] > self.threshold[node])
        return at, rows

    def keep_best(self, most_leaves: int) -> None:
        """Keep the splits that growth would make if it always split the leaf with the
        largest gain and stopped at ``most_leaves``.

        Such growth reaches a node only after every node above it, so nodes are taken
        in the order of the smallest gain on the way to them."""
        inner = np.flatnonzero(self.feature >= 0)
        reach = np.full(len(self.feature), np.inf)
        for node in inner:
            reach[node] = min(reach[node], self.gain[node])
            reach[self.left[node]: self.left[node] + 2] = reach[node]
        self.feature[inner[np.lexsort((inner, -reach[inner]))[most_leaves - 1:]]] = -1

    def leaves(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(rows):
            at, rows = self.step(at, x, rows)
        return at


@dataclass(frozen=True)
class Limits:
    """Where trees stop growing. ``min_split`` and ``min_leaf`` count different rows."""

    max_depth: int = 2**31 - 1
    min_split: int = 2
    min_leaf: int = 1
    max_leaves: int | None = None


def chances(keys: np.ndarray, number: int, seed: int) -> np.ndarray:
    """A random number from 0 to 1 for each row, which only its key, ``number`` and ``seed`` decide."""
    x = keys.view(np.uint64) + np.uint64((seed * 1_000_003 + number + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is in the tree's bootstrap sample."""
    return np.searchsorted(_POISSON, chances(keys, tree, seed), "right")


#: Gives the labels and weights that a tree is grown on, from a batch, its feature values and the tree's number.
Target = Callable[[pa.RecordBatch, np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def bootstrap(seed: int) -> Target:
    return lambda batch, x, tree: (batch.column("y").to_numpy(), draws(batch.column("key").to_numpy(), tree, seed))


# In tasks ---------------------------------------------------------------------

def matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, limits: Limits = Limits(),
         allowed: np.ndarray | None = None) -> tuple[Tree, np.ndarray]:
    """A tree on rows that one task holds, and how much each feature lowered the squared error.

    All nodes of a level are split at once. ``order`` holds, per feature, the rows
    sorted by node and value, so that running sums give every possible split.
    ``allowed`` marks the features to use.
    """
    tree, gains = Tree.stump(len(y)), np.zeros(x.shape[1])
    tree.value[0] = np.average(y, weights=w)
    base = tree.value[0]
    y = y - base
    least = 1e-12 * (w * y * y).sum()
    columns = np.ascontiguousarray(x.T)
    order, node = np.argsort(columns, axis=1, kind="stable"), np.zeros(len(y), dtype=np.int64)
    numbers, depth = np.array([0]), 0  # the level's nodes
    reach, taken = np.array([np.inf]), np.zeros(0)  # the smallest gain above each of them, and of each split so far
    while depth < limits.max_depth and order.shape[1]:
        starts = np.flatnonzero(np.diff(node[order[0]], prepend=-1))
        ends = np.append(starts[1:], order.shape[1]) - 1
        owner = np.repeat(np.arange(len(starts)), ends - starts + 1)
        weight, total = np.cumsum(w[order], axis=1, dtype=float), np.cumsum((w * y)[order], axis=1)
        before = lambda sums: np.where(starts > 0, sums[:, starts - 1], 0.0)
        all_w, all_y = weight[0, ends] - before(weight)[0], total[0, ends] - before(total)[0]
        left_w, left_y = weight - before(weight)[:, owner], total - before(total)[:, owner]
        values = np.take_along_axis(columns, order, axis=1)
        split = np.zeros(values.shape, dtype=bool)
        split[:, :-1] = (values[:, :-1] < values[:, 1:]) & (owner[:-1] == owner[1:])
        if limits.min_leaf > 1:
            at = np.arange(len(owner))
            split &= (at - starts[owner] + 1 >= limits.min_leaf) & (ends[owner] - at >= limits.min_leaf)
        if allowed is not None:
            split[~allowed] = False
        right_w = np.where(split, all_w[owner] - left_w, 1.0)
        score = np.where(split, left_y**2 / left_w + (all_y[owner] - left_y) ** 2 / right_w, -np.inf)
        by_feature = np.maximum.reduceat(score, starts, axis=1)
        feature = by_feature.argmax(axis=0)
        best = by_feature[feature, np.arange(len(starts))]
        gain = best - all_y**2 / all_w
        divided = (gain > least) & (ends - starts + 1 >= limits.min_split)
        reach = np.minimum(reach, gain)
        if limits.max_leaves:  # splits that can no longer be among the best are left out
            best_first = np.append(taken, reach[divided])
            if len(best_first) >= limits.max_leaves:
                divided &= reach >= np.partition(best_first, 1 - limits.max_leaves)[1 - limits.max_leaves]
            taken = np.append(taken, reach[divided])
        hits = np.flatnonzero((score[feature[owner], np.arange(len(owner))] == best[owner]) & divided[owner])
        cut = hits[np.unique(owner[hits], return_index=True)[1]]
        feature = feature[divided]
        low, high = values[feature, cut], values[feature, cut + 1]
        middle = low + (high - low) / 2
        threshold = np.where(middle < high, middle, low)
        np.add.at(gains, feature, gain[divided])

        first = len(tree.feature) + 2 * np.arange(len(cut))
        parents = numbers[divided]
        tree.feature[parents], tree.threshold[parents], tree.left[parents] = feature, threshold, first
        tree.gain[parents] = gain[divided]
        reach = np.repeat(reach[divided], 2)
        place = np.full(len(starts), -1)
        place[divided] = np.arange(len(cut))
        place = place[owner]  # by position in the order of feature 0
        rows, place = order[0][place >= 0], place[place >= 0]
        child = 2 * place + (x[rows, feature[place]] > threshold[place])
        count = np.bincount(child, minlength=2 * len(cut))
        mean = np.bincount(child, (w * y)[rows], 2 * len(cut)) / np.maximum(np.bincount(child, w[rows], 2 * len(cut)), 1)
        more = np.zeros(2 * len(cut))
        tree.extend(feature=more - 1, threshold=more, left=more, value=mean + base, rows=count, gain=more)

        node[:] = -1
        node[rows] = child
        order = order[node[order] >= 0].reshape(len(columns), -1)
        keys = node[order].astype(np.uint16 if 2 * len(cut) < 2**16 else np.int64)
        order = np.take_along_axis(order, np.argsort(keys, axis=1, kind="stable"), axis=1)
        numbers, depth = len(tree.feature) - 2 * len(cut) + np.arange(2 * len(cut)), depth + 1
    return tree, gains


def _histograms(tops: dict[int, Tree], wanted: dict[tuple[int, int], int], edges: list[np.ndarray], target: Target) -> Callable:
    """Per wanted node the rows, draws and label sums by feature and bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(wanted), len(edges), BINS))
        slots, places = {}, {}
        for t, top in tops.items():
            own = [(node, s) for (tree, node), s in wanted.items() if tree == t]
            if own:
                slots[t], places[t] = np.full(len(top.feature), -1), [s for _, s in own]
                slots[t][[node for node, _ in own]] = np.arange(len(own))
        for batch in batches:
            x = matrix(batch)
            cell = np.stack([np.searchsorted(e, x[:, f]) + f * BINS for f, e in enumerate(edges)], axis=1)
            for t, slot in slots.items():
                at, (y, w) = slot[tops[t].leaves(x)], target(batch, x, t)
                some = (at >= 0) & (w > 0)
                cells = (at[some, None] * len(edges) * BINS + cell[some]).ravel()
                for k, v in enumerate((np.ones(some.sum()), w[some], (w * y)[some])):
                    found = np.bincount(cells, np.repeat(v, len(edges)), len(places[t]) * len(edges) * BINS)
                    sums[k, places[t]] += found.reshape(-1, len(edges), BINS)
        ids = np.array(list(wanted), dtype=np.int32).reshape(-1, 2)
        flat = [pa.array(list(s.reshape(len(wanted), -1)), pa.list_(pa.float64())) for s in sums]
        yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1]), *flat], names=["tree", "node", "n", "w", "s"])

    return run


def _best_cut(edges: list[np.ndarray], limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> Callable:
    """The best split of one node from the histograms of all tasks."""

    def run(parts: pa.Table) -> pa.Table:
        n, w, s = (np.sum([np.array(v) for v in parts[c].to_pylist()], axis=0).reshape(len(edges), BINS).cumsum(axis=1) for c in "nws")
        least = limits[tree := parts["tree"][0].as_py()].min_leaf
        open_ = (n[:, :-1] >= least) & (n[:, -1:] - n[:, :-1] >= least) & (np.arange(BINS - 1) < np.array([[len(e)] for e in edges]))
        if tree in allowed:
            open_[~allowed[tree]] = False
        total_w, total_s = w[:, -1:], s[:, -1:]
        gain = np.where(open_, s[:, :-1] ** 2 / np.maximum(w[:, :-1], 1) + (total_s - s[:, :-1]) ** 2 / np.maximum(total_w - w[:, :-1], 1)
                        - total_s**2 / np.maximum(total_w, 1), -1.0)
        f, b = np.unravel_index(gain.argmax(), gain.shape)
        right_w, right_s = w[f, -1] - w[f, b], s[f, -1] - s[f, b]
        found = {"tree": parts["tree"][0], "node": parts["node"][0], "feature": int(f), "gain": float(gain[f, b]),
                 "threshold": float(edges[f][b]) if gain[f, b] > 0 else 0.0, "n_left": int(n[f, b]), "n_right": int(n[f, -1] - n[f, b]),
                 "v_left": float(s[f, b] / max(w[f, b], 1)), "v_right": float(right_s / max(right_w, 1)),
                 "value": float(s[f, -1] / max(w[f, -1], 1))}
        kinds = {"tree": pa.int32(), "node": pa.int32(), "feature": pa.int32(), "n_left": pa.int32(), "n_right": pa.int32()}
        return pa.table({k: pa.array([v.as_py() if isinstance(v, pa.Scalar) else v], kinds.get(k, pa.float64())) for k, v in found.items()})

    return run


_CUT = ("tree int, node int, feature int, gain double, threshold double, n_left int, n_right int, v_left double, "
        "v_right double, value double")


def _branches(tops: dict[int, Tree], ended: set[tuple[int, int]], target: Target) -> Callable:
    """The rows drawn for each tree, packed by the leaf of its top that they fall into,
    unless the tree has ended there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, keys = matrix(batch), batch.column("key").to_numpy()
            for t, top in tops.items():
                at, (y, w) = top.leaves(x), target(batch, x, t)
                out = []
                for leaf in {*np.unique(at[w > 0]).tolist()} - {node for tree, node in ended if tree == t}:
                    rows = np.flatnonzero((at == leaf) & (w > 0))
                    out.append((t, leaf, *(v[rows].tobytes() for v in (keys, x, y, w.astype(np.int64)))))
                if out:
                    names = ["tree", "node", "keys", "x", "y", "w"]
                    kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return run


def _grown(width: int, depths: dict[tuple[int, int], int], limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> Callable:
    def run(parts: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in parts[name]])
        keys, x, y, w = read("keys", np.int64), read("x", np.float32).reshape(-1, width), read("y", float), read("w", np.int64)
        order = np.lexsort((y, keys))
        place = parts["tree"][0].as_py(), parts["node"][0].as_py()
        own = replace(limits[place[0]], max_depth=limits[place[0]].max_depth - depths[place])
        tree, gains = grow(x[order], y[order], w[order], own, allowed.get(place[0]))
        fields = {name: pa.array([getattr(tree, name)]) for name in Tree.FIELDS}
        return pa.table({"tree": parts["tree"][:1], "node": parts["node"][:1], **fields, "gains": pa.array([gains])})

    return run


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature's values in order, for up to ``_SUMMARY_ROWS`` rows at a time. Of more than
    ``_SUMMARY`` values, the middle ones of that many equal parts stand for the rest."""

    def summary(parts: list[np.ndarray]) -> pa.RecordBatch:
        x = np.sort(np.concatenate(parts).T, axis=1)
        n = x.shape[1]
        if n > _SUMMARY:
            x = x[:, ((np.arange(_SUMMARY) + 0.5) * n / _SUMMARY).astype(np.int64)]
        columns = [pa.array(np.arange(len(x)), pa.int32()), pa.array([n] * len(x)), pa.array([v.tobytes() for v in x], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["feature", "n", "x"])

    parts, size = [], 0
    for batch in batches:
        if batch.num_rows:
            parts.append(matrix(batch))
            size += batch.num_rows
        if size >= _SUMMARY_ROWS:
            yield summary(parts)
            parts, size = [], 0
    if parts:
        yield summary(parts)


def _even_cuts(bins: int) -> Callable:
    def run(parts: pa.Table) -> pa.Table:
        x = [np.frombuffer(v.as_buffer(), np.float32) for v in parts["x"]]
        stands_for = np.concatenate([np.full(len(v), n / len(v)) for v, n in zip(x, parts["n"].to_pylist())])
        x = np.concatenate(x)
        order = np.argsort(x, kind="stable")
        below = np.cumsum(stands_for[order])
        at = np.searchsorted(below, np.arange(1, bins) / bins * below[-1] * (1 - 1e-12))
        return pa.table({"feature": parts["feature"][:1], "cuts": pa.array([np.unique(x[order][at])], pa.list_(pa.float32()))})

    return run


# On the driver ----------------------------------------------------------------

_FIELDS = ", ".join(f"{name} array<{kind}>" for name, kind in Tree.FIELDS.items())


def _tops(rows: DataFrame, trees: Sequence[int], size: int, edges: list[np.ndarray], target: Target, node_rows: int,
          limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> tuple[dict[int, Tree], dict[tuple[int, int], int], set[tuple[int, int]]]:
    """Split nodes until none that can be split holds more than ``node_rows`` rows. Also
    returns the depth of each node and the large nodes that stay leaves."""
    tops = {t: Tree.stump(size) for t in trees}
    depths = {(t, 0): 0 for t in trees}
    left, ended = list(depths) if size > node_rows else [], set()
    while left:
        now, left = left[:_PASS_NODES], left[_PASS_NODES:]
        wanted = {place: i for i, place in enumerate(now)}
        sums = rows.mapInArrow(_histograms(tops, wanted, edges, target), "tree int, node int, n array<double>, w array<double>, s array<double>")
        for cut in sums.groupBy("tree", "node").applyInArrow(_best_cut(edges, limits, allowed), _CUT).collect():
            top, depth = tops[cut.tree], depths[cut.tree, cut.node]
            top.value[cut.node], top.rows[cut.node] = cut.value, cut.n_left + cut.n_right
            if cut.gain <= 0 or depth >= limits[cut.tree].max_depth or top.rows[cut.node] < limits[cut.tree].min_split:
                ended.add((cut.tree, cut.node))
                continue
            child = len(top.feature)
            top.feature[cut.node], top.threshold[cut.node], top.left[cut.node], top.gain[cut.node] = cut.feature, cut.threshold, child, cut.gain
            top.extend(feature=[-1, -1], threshold=[0, 0], left=[0, 0], value=[cut.v_left, cut.v_right], rows=[cut.n_left, cut.n_right], gain=[0, 0])
            for node, n in ((child, cut.n_left), (child + 1, cut.n_right)):
                depths[cut.tree, node] = depth + 1
                if n > node_rows:
                    left.append((cut.tree, node))
    return tops, depths, ended


def grow_trees(rows: DataFrame, width: int, trees: Sequence[int], size: int, edges: list[np.ndarray], target: Target,
               node_rows: int, limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> tuple[dict[int, Tree], DataFrame]:
    """Grow several trees together on ``rows(key, x, ...)``: their tops, and a table with
    the branch below each leaf of a top. The number of Spark jobs depends on the depth
    of the tops, not on the number of trees."""
    tops, depths, ended = _tops(rows, trees, size, edges, target, node_rows, limits, allowed)
    packed = rows.mapInArrow(_branches(tops, ended, target), "tree int, node int, keys binary, x binary, y binary, w binary")
    tasks = min(10_000, sum((top.feature < 0).sum() for top in tops.values()))
    return tops, packed.repartition(int(tasks), "tree", "node").groupBy("tree", "node").applyInArrow(
        _grown(width, depths, limits, allowed), f"tree int, node int, {_FIELDS}, gains array<double>")


def bin_edges(rows: DataFrame, width: int, bins: int = BINS) -> list[np.ndarray]:
    """Up to ``bins - 1`` cuts per feature that divide the rows evenly, each at most
    one in ``2 * _SUMMARY`` of the rows off its place."""
    parts = rows.select("x").mapInArrow(_summaries, "feature int, n long, x binary")
    cuts = parts.groupBy("feature").applyInArrow(_even_cuts(bins), "feature int, cuts array<float>").collect()
    return [np.array(r.cuts, dtype=np.float32) for r in sorted(cuts, key=lambda r: r.feature)]


def row_keys(rows: DataFrame) -> list[str]:
    """Columns that tell copies of a row apart, if there."""
    return [c for c in ("id", "date", "copy_no") if c in rows.columns]


def keyed_rows(train: DataFrame, features: list[str], label: str, *more: str) -> DataFrame:
    """Rows as trees are grown on them: ``key`` (a hash of the whole row), ``y``, ``x`` and ``more``."""
    x = F.array(*[F.col(quote(f)).cast("float") for f in features])
    key = F.xxhash64(*[F.col(quote(c)) for c in sorted(train.columns)])
    return train.select(key.alias("key"), F.col(quote(label)).cast("double").alias("y"), x.alias("x"), *more)


def grow_forest(train: DataFrame, features: list[str], label: str, path: str, num_trees: int, seed: int,
                limits: Limits = Limits(), node_rows: int = NODE_ROWS, batch_trees: int = BATCH_TREES) -> np.ndarray:
    """Write the trees to ``path`` and return each feature's share of the error reduction,
    averaged over trees. The driver holds the tops of one batch of trees at a time."""
    rows = keyed_rows(train, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    size = rows.count()
    if not size:
        raise ValueError("a forest needs at least one training row")
    edges = bin_edges(rows, len(features)) if size > node_rows else []
    shares = np.zeros(len(features))
    for start in range(0, num_trees, batch_trees):
        trees = range(start, min(start + batch_trees, num_trees))
        tops, grown = grow_trees(rows, len(features), trees, size, edges, bootstrap(seed), node_rows, dict.fromkeys(trees, limits), {})
        out = f"{path}/trees/batch={start}"
        grown.write.parquet(out)
        write_trees(train.sparkSession, tops, len(features), out)
        lowered = train.sparkSession.read.schema(grown.schema).parquet(out).select("tree", F.posexplode("gains").alias("f", "g"))
        each = np.zeros((len(trees), len(features)))
        for r in lowered.groupBy("tree", "f").agg(F.sum("g").alias("g")).collect():
            each[r.tree - start, r.f] = r.g
        shares += (each / np.maximum(each.sum(axis=1, keepdims=True), 1e-300)).sum(axis=0)
    rows.unpersist()
    return shares / max(shares.sum(), 1e-300)


def write_trees(spark: SparkSession, trees: dict[int, Tree], width: int, out: str) -> None:
    """Append trees that the driver holds, with each feature's gain, to the batch in ``out``."""
    gains = lambda t: np.bincount(np.maximum(t.feature, 0), np.where(t.feature >= 0, t.gain, 0), width).tolist()
    rows = [(n, -1, *[getattr(t, name).tolist() for name in Tree.FIELDS], gains(t)) for n, t in trees.items()]
    spark.createDataFrame(rows, f"tree int, node int, {_FIELDS}, gains array<double>").write.mode("append").parquet(out)


def joined(tops: dict[int, Tree], branches: Iterable[Row]) -> list[Tree]:
    """Whole trees, from their tops and the rows with their branches."""
    for r in sorted(branches, key=lambda r: (r.tree, r.node)):
        top, branch = tops[r.tree], tree_of(r)
        branch.left += len(top.feature) - 1
        for name in Tree.FIELDS:
            getattr(top, name)[r.node] = getattr(branch, name)[0]
        top.extend(**{name: getattr(branch, name)[1:] for name in Tree.FIELDS})
    return [tops[t] for t in sorted(tops)]


def tree_of(row: Row) -> Tree:
    return Tree(*[np.array(row[name], getattr(Tree.stump(0), name).dtype) for name in Tree.FIELDS])


def read_batches(spark: SparkSession, path: str, num_trees: int, batch_trees: int) -> Iterator[list[Tree]]:
    """The stored trees, a batch at a time, each top joined with its branches. For trees
    that fit into the driver's memory; :func:`add_trees` scores rows without that."""
    for start in range(0, num_trees, batch_trees):
        rows = spark.read.parquet(f"{path}/trees/batch={start}").drop("gains").collect()
        yield joined({r.tree: tree_of(r) for r in rows if r.node < 0}, [r for r in rows if r.node >= 0])


# Scoring ----------------------------------------------------------------------

def cut_values(tree: Tree, x: np.ndarray, depths: list[int], min_splits: list[int]) -> np.ndarray:
    """What the tree would predict had it been grown with each depth limit (first axis)
    and smallest node to split (second axis)."""
    at, rows, level = np.zeros(len(x), dtype=np.int64), np.arange(len(x)), 0
    now = np.tile(tree.value[at], (len(min_splits), 1))
    going = np.stack([tree.rows[at] >= m for m in min_splits])
    out = np.zeros((len(depths), len(min_splits), len(x)))
    limits = np.array(depths)
    while True:
        out[limits >= level] = now
        at, rows = tree.step(at, x, rows)
        if not len(rows):
            return out
        level += 1
        now = np.where(going, tree.value[at], now)
        going &= np.stack([tree.rows[at] >= m for m in min_splits])


def _reached(top: Tree, depths: list[int], min_splits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Each node's depth, and whether a tree grown with each depth limit and smallest node to split has it."""
    level = np.zeros(len(top.feature), dtype=np.int64)
    reached = np.ones((len(level), len(depths), len(min_splits)), dtype=bool)
    for node in np.flatnonzero(top.feature >= 0):
        children = slice(top.left[node], top.left[node] + 2)
        level[children] = level[node] + 1
        reached[children] = reached[node] & (top.rows[node] >= np.array(min_splits)) & (np.array(depths)[:, None] > level[node])
    return level, reached


def _add_tops(sent: Broadcast, depths: list[int], min_splits: list[int]) -> Callable:
    """Add what the tops alone decide to ``sums``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, below = sent.value
        left_out = {t: _reached(top, depths, min_splits)[1] & np.isin(np.arange(len(top.feature)), below.get(t, []))[:, None, None]
                    for t, top in tops.items()}
        for batch in batches:
            x = matrix(batch)
            sums = batch.column("sums").flatten().to_numpy().reshape(len(x), -1).copy()
            for t, top in tops.items():
                decided = ~left_out[t][top.leaves(x)]
                if decided.any():
                    sums += np.where(decided, cut_values(top, x, depths, min_splits).transpose(2, 0, 1), 0.0).reshape(sums.shape)
            ends = pa.array(np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32))
            yield batch.set_column(batch.schema.get_field_index("sums"), "sums", pa.ListArray.from_arrays(ends, pa.array(sums.ravel())))

    return run


def _to_branches(sent: Broadcast) -> Callable:
    """The rows of each batch, packed by the branch of each tree that they fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, below = sent.value
        for batch in batches:
            x, place = matrix(batch), batch.column("place").to_numpy()
            for t, top in tops.items():
                at = top.leaves(x)
                order = np.argsort(at, kind="stable")
                nodes, starts = np.unique(at[order], return_index=True)
                parts = [(n, rows) for n, rows in zip(nodes.tolist(), np.split(order, starts[1:])) if n in below.get(t, [])]
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([t] * len(parts), pa.int32()), pa.array([n for n, _ in parts], pa.int32()),
                         *(pa.array([v[rows].tobytes() for _, rows in parts], pa.binary()) for v in (place, x))],
                        names=["tree", "node", "places", "x"])

    return run


def _score_branches(sent: Broadcast, width: int, depths: list[int], min_splits: list[int]) -> Callable:
    """What each branch predicts for its rows, which follow it in the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = {t: _reached(top, depths, min_splits) for t, top in sent.value[0].items()}
        branch = None
        for batch in batches:
            packed = batch.column("x")
            for i in range(batch.num_rows):
                if not packed[i].is_valid:
                    branch = Tree(*[batch.column(name)[i].values.to_numpy() for name in Tree.FIELDS])
                    level, reached = (v[batch.column("node")[i].as_py()] for v in tops[batch.column("tree")[i].as_py()])
                    continue
                x = np.frombuffer(packed[i].as_buffer(), np.float32).reshape(-1, width)
                values = cut_values(branch, x, [d - int(level) for d in depths], min_splits) * reached[:, :, None]
                places = np.frombuffer(batch.column("places")[i].as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, values.reshape(-1, len(x)))],
                                                 names=["place", *[f"s{k}" for k in range(len(depths) * len(min_splits))]])

    return run


def add_trees(rows: DataFrame, path: str, starts: Iterable[int], width: int, depths: Sequence[int] = (Limits.max_depth,),
              min_splits: Sequence[int] = (0,)) -> DataFrame:
    """Add to ``sums`` in ``rows(x, sums, ...)`` what the batches of trees in ``path`` that begin
    at ``starts`` predict when cut at each depth and smallest node to split.

    Tops are sent to all tasks. Branches stay in storage: each one meets the
    rows that fall into it in one task, so nothing holds a whole deep tree.
    """
    spark, depths, min_splits = rows.sparkSession, list(depths), list(min_splits)
    batches = []
    for start in starts:
        stored = spark.read.parquet(f"{path}/trees/batch={start}").drop("gains")
        below: dict[int, list[int]] = {}
        for r in stored.where("node >= 0").select("tree", "node").collect():
            below.setdefault(r.tree, []).append(r.node)
        tops = {r.tree: tree_of(r) for r in stored.where("node < 0").collect()}
        batches.append((stored.where("node >= 0"), spark.sparkContext.broadcast((tops, below)), bool(below)))
    deep = any(has_branches for *_, has_branches in batches)
    if deep:  # rows keep their places in the checkpoint
        ensure_checkpoint_dir(spark)
        rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    names, found = [f"s{k}" for k in range(len(depths) * len(min_splits))], []
    out = rows
    for branches, sent, has_branches in batches:
        out = out.mapInArrow(_add_tops(sent, depths, min_splits), out.schema)
        if has_branches:
            packed = rows.select("place", "x").mapInArrow(_to_branches(sent), "tree int, node int, places binary, x binary")
            both = branches.unionByName(packed, allowMissingColumns=True).repartition("tree", "node")
            both = both.sortWithinPartitions("tree", "node", F.col("x").isNotNull())
            found.append(both.mapInArrow(_score_branches(sent, width, depths, min_splits), ", ".join(["place long", *[f"{n} double" for n in names]])))
    if not deep:
        return out
    total = reduce(DataFrame.unionByName, found).groupBy("place").agg(F.array(*map(F.sum, names)).alias("more"))
    both = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda a, b: a + b))
    return out.join(total, "place", "left").withColumn("sums", both).drop("place", "more")


@dataclass
class Forest(FittedModel):
    """A sum of trees: ``base`` plus ``scale`` times what each predicts, both in ``info``
    beside ``path``, the folder with the trees. In a random forest that is their mean."""

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``pred``."""
        info = self.info
        x = F.array(*[F.col(quote(f)).cast("float") for f in self.features])
        rows = df.select(F.struct(*[quote(c) for c in df.columns if c != PRED]).alias("row"), x.alias("x"), F.array(F.lit(0.0)).alias("sums"))
        out = add_trees(rows, info["path"], range(0, info["num_trees"], info["batch_trees"]), len(self.features))
        return out.select("row.*", (F.lit(info["base"]) + F.col("sums")[0] * info["scale"]).alias(PRED))

    def save(self, path: str) -> None:
        """Copy trees and description to ``path``, replacing an earlier save there."""
        spark = SparkSession.getActiveSession()
        if path != self.info["path"]:
            for start in range(0, self.info["num_trees"], self.info["batch_trees"]):
                spark.read.parquet(f"{self.info['path']}/trees/batch={start}").write.mode("overwrite").parquet(f"{path}/trees/batch={start}")
        meta = {"kind": "Forest", "name": self.name, "features": self.features, "importance": self.importance,
                "info": self.info | {"path": path}}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def from_meta(cls, meta: dict, path: str) -> "Forest":
        return cls(meta["name"], meta["features"], None, meta["importance"], meta["info"] | {"path": path})


def fit_forest(train: DataFrame, features: list[str], label: str, name: str, num_trees: int, seed: int,
               max_depth: int | None = None, min_split: int = 2, node_rows: int = NODE_ROWS,
               batch_trees: int = BATCH_TREES) -> Forest:
    path = new_run_dir(train.sparkSession, "forest")
    limits = Limits(Limits.max_depth if max_depth is None else max_depth, min_split)
    shares = grow_forest(train, features, label, path, num_trees, seed, limits, node_rows, batch_trees)
    info = {"num_trees": num_trees, "max_depth": max_depth, "min_split": min_split, "batch_trees": batch_trees, "path": path,
            "base": 0.0, "scale": 1 / num_trees}
    return Forest(name, list(features), None, dict(zip(features, shares.tolist())), info)


def grid_errors(forest: Forest, rows: DataFrame, label: str, trees: list[int], depths: list[int], min_splits: list[int]) -> np.ndarray:
    """Sum of squared errors on ``rows`` for the first ``trees`` trees, cut at each depth and smallest
    node, all from one pass over the trees. Sizes must end batches."""
    info, shape = forest.info, (len(depths), len(min_splits))
    x = F.array(*[F.col(quote(f)).cast("float") for f in forest.features])
    scored = rows.select(F.col(quote(label)).cast("double").alias("y"), x.alias("x"), F.array_repeat(F.lit(0.0), shape[0] * shape[1]).alias("sums"))
    errors, done = np.zeros((len(trees), *shape)), 0
    for size in sorted(trees):
        scored = add_trees(scored, info["path"], range(done, size, info["batch_trees"]), len(forest.features), depths, min_splits)
        scored, done = scored.persist(StorageLevel.MEMORY_AND_DISK), size
        parts = [F.sum((F.col("sums")[i] / done - F.col("y")) ** 2) for i in range(shape[0] * shape[1])]
        errors[trees.index(done)] = np.array(scored.agg(*parts).first(), dtype=float).reshape(shape)
    return errors
