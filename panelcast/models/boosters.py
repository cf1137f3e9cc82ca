"""Gradient boosting on rows that stay packed in the executors' memory.

A boosted model starts from the mean label; each tree is fitted to what is left of
the label, on a sample of rows and features, and ``rate`` times its prediction is
added.

Rows are packed once: every feature becomes a code of one byte, its place among up to
255 cuts that divide the rows evenly. A tree then grows level by level while its nodes
hold many rows: one Spark job per level sums histograms of what is left, and finds
the best cut of each node from them. The rows of smaller nodes are sent to one task per
node, which grows the rest of the branch, so deep trees take few jobs.
A table of at most ``node_rows`` rows is not coded: one task per model tries every
value as a cut.

Every ``BLOCK`` rounds what is left is computed anew from the packed rows and the trees.
A lost executor's part is recomputed the same way.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.models.base import quote
from panelcast.models.forest import NODE_ROWS, Limits, Tree, bin_edges, chances, grow, joined, keyed_rows, matrix, row_keys

SEED = 42
BLOCK = 10
CODES = 256
_BLOCK_ROWS = 250_000
_TASK_ROWS = 2_000_000
_BRANCH_ROWS = 1_000_000  # the most rows whose branch one task grows
_PASS_NODES = 250  # nodes whose histograms one pass sums


@dataclass(frozen=True)
class BoostingParams:
    """With ``max_leaves`` a tree always splits the leaf with the largest gain."""

    rounds: int = 100
    rate: float = 0.01
    max_depth: int | None = 3
    max_leaves: int | None = None
    min_rows_per_leaf: int = 1
    row_fraction: float = 1.0
    col_fraction: float = 1.0
    patience: int | None = None
    seed: int = SEED

    @property
    def limits(self) -> Limits:
        depth = Limits.max_depth if self.max_depth is None else self.max_depth
        return Limits(depth, 2, self.min_rows_per_leaf, self.max_leaves)


@dataclass
class Block:
    """Rows as tasks hold them, for one or more models: ``rest`` is what each model still
    misses of the labels, ``use`` marks the rows that its next tree learns from."""

    models: list[int]
    x: np.ndarray  # by feature, then row
    key: np.ndarray
    fold: np.ndarray
    rest: np.ndarray
    use: np.ndarray
    squares: list[tuple[int, int, float, int]]  # model, tree, squared error and number of held out rows


# In tasks ---------------------------------------------------------------------

def _packed(edges: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ascontiguousarray(matrix(batch).T) if batch.num_rows else np.zeros((0, 0), np.float32)
            if edges and batch.num_rows:
                x = np.stack([np.searchsorted(e, v).astype(np.uint8) for e, v in zip(edges, x)])
            rest = [batch.column(name).to_numpy().astype(kind).tobytes() for name, kind in (("y", float), ("key", np.int64), ("fold", np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (x.tobytes(), *rest)], names=["x", "y", "key", "fold"])

    return run


def _blocks(width: int, kind: type, base: list[float]) -> Callable:
    """Join packed batches to blocks of up to ``_BLOCK_ROWS`` rows."""

    def block(parts: list[Row]) -> Block:
        x = np.concatenate([np.frombuffer(p.x, kind).reshape(width, -1) for p in parts], axis=1)
        y, key, fold = (np.concatenate([np.frombuffer(p[name], k) for p in parts]) for name, k in (("y", float), ("key", np.int64), ("fold", np.int32)))
        return Block(list(range(len(base))), x, key, fold, y - np.array(base)[:, None], np.ones((len(base), len(y)), bool), [])

    def run(rows: Iterable[Row]) -> Iterator[Block]:
        parts, size = [], 0
        for row in rows:
            if parts and size + len(row.y) // 8 > _BLOCK_ROWS:
                yield block(parts)
                parts, size = [], 0
            parts.append(row)
            size += len(row.y) // 8
        if parts:
            yield block(parts)

    return run


def _one_model_each(block: Block) -> list[tuple[int, Block]]:
    """A copy of the block for every model, its rows in an order that only they decide."""
    order = np.lexsort((block.rest[0], block.key))
    return [(b, Block([b], block.x[:, order], block.key[order], block.fold[order], block.rest[b: b + 1, order], block.use[b: b + 1, order], []))
            for b in block.models]


def _advance(settings: list[BoostingParams], held: list[int | None], added: dict[int, list[Tree]], done: dict[int, int], measure: bool) -> Callable:
    """Subtract what the ``added`` trees predict, note the errors on held out rows if ``measure``,
    and draw the rows for tree number ``done`` of each model."""

    def run(block: Block) -> Block:
        rest, use, squares = block.rest.copy(), block.use.copy(), list(block.squares) if measure else []
        for i, b in enumerate(block.models):
            so_far = np.zeros(len(block.key))
            for tree in added.get(b, []):
                so_far += settings[b].rate * tree.value[tree.leaves(block.x.T)]
            rest[i] -= so_far
            if measure and added.get(b) and held[b] is not None:
                test = rest[i][block.fold == held[b]]
                squares.append((b, done[b], float(test @ test), len(test)))
            use[i] = True if held[b] is None else block.fold != held[b]
            if settings[b].row_fraction < 1:
                use[i] &= chances(block.key, done[b], settings[b].seed) < settings[b].row_fraction
        return replace(block, rest=rest, use=use, squares=squares)

    return run


def _exact(limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> Callable:
    def run(block: Block) -> list[tuple[int, Tree]]:
        out = []
        for i, b in enumerate(block.models):
            rows = np.flatnonzero(block.use[i])
            if b in limits:
                ones = np.ones(len(rows), np.int64)
                out.append((b, grow(block.x[:, rows].T, block.rest[i, rows], ones, limits[b], allowed[b])[0] if len(rows) else Tree.stump(0)))
        return out

    return run


def _histograms(trees: dict[int, Tree], wanted: list[tuple[int, int]], allowed: dict[int, np.ndarray]) -> Callable:
    """Per wanted node the number of rows and the sum of what is left, by allowed feature and code."""
    nodes: dict[int, list[int]] = {}
    for b, node in wanted:
        nodes.setdefault(b, []).append(node)

    def run(task: int, blocks: Iterable[Block]) -> Iterator[tuple]:
        sums = {b: np.zeros((2, allowed[b].sum(), len(own) * CODES)) for b, own in nodes.items()}
        for block in blocks:
            for i, b in enumerate(block.models):
                if b not in nodes:
                    continue
                slot = np.full(len(trees[b].feature), -1)
                slot[nodes[b]] = np.arange(len(nodes[b])) * CODES
                at = slot[trees[b].leaves(block.x.T)]
                rows = np.flatnonzero((at >= 0) & block.use[i])
                at, rest = at[rows], block.rest[i, rows]
                for k, f in enumerate(np.flatnonzero(allowed[b])):
                    cell = at + block.x[f, rows]
                    sums[b][0, k] += np.bincount(cell, minlength=sums[b].shape[2])
                    sums[b][1, k] += np.bincount(cell, rest, sums[b].shape[2])
        for b, own in nodes.items():
            for j, node in enumerate(own):
                part = sums[b][:, :, j * CODES: (j + 1) * CODES]
                if part[0].any():
                    yield (b, node), (task, part[0].astype(np.int32), part[1].copy())

    return run


@dataclass
class Cut:
    """The best split of a node: rows whose feature has at most ``code`` go left."""

    feature: int
    code: int
    gain: float
    rows: list[int]  # left, right
    values: list[float]


def _cut(n: np.ndarray, s: np.ndarray, least: int, features: np.ndarray) -> Cut:
    """The best split that leaves ``least`` rows on either side, from the numbers of rows
    and the sums of what is left by feature and code."""
    n, s = n.cumsum(axis=1, dtype=float), s.cumsum(axis=1)
    total_n, total_s, left_n, left_s = n[:, -1:], s[:, -1:], n[:, :-1], s[:, :-1]
    right_n = total_n - left_n
    gain = left_s**2 / np.maximum(left_n, 1) + (total_s - left_s) ** 2 / np.maximum(right_n, 1) - total_s**2 / total_n
    gain = np.where((left_n >= least) & (right_n >= least), gain, -1.0)
    k, code = np.unravel_index(gain.argmax(), gain.shape)
    counts = [int(left_n[k, code]), int(right_n[k, code])]
    sums = [float(left_s[k, code]), float(total_s[k, 0] - left_s[k, code])]
    return Cut(int(features[k]), int(code), float(gain[k, code]), counts, [v / max(c, 1) for v, c in zip(sums, counts)])


def _best_cut(limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> Callable:
    def run(found: tuple) -> tuple[tuple[int, int], Cut]:
        (b, node), parts = found
        parts = sorted(parts, key=lambda p: p[0])  # sums must not depend on which task ends first
        n, s = (np.sum([p[k] for p in parts], axis=0, dtype=float) for k in (1, 2))
        return (b, node), _cut(n, s, limits[b].min_leaf, np.flatnonzero(allowed[b]))

    return run


def _branch_rows(trees: dict[int, Tree], nodes: list[tuple[int, int]], allowed: dict[int, np.ndarray]) -> Callable:
    """The allowed features' codes and what is left of the rows in each of the ``nodes``."""

    def run(task: int, blocks: Iterable[Block]) -> Iterator[tuple]:
        for part, block in enumerate(blocks):
            for i, b in enumerate(block.models):
                ends = np.array([node for owner, node in nodes if owner == b])
                if not len(ends):
                    continue
                wanted = np.zeros(len(trees[b].feature), bool)
                wanted[ends] = True
                at = trees[b].leaves(block.x.T)
                rows = np.flatnonzero(wanted[at] & block.use[i])
                rows = rows[np.argsort(at[rows], kind="stable")]
                found, starts = np.unique(at[rows], return_index=True)
                for node, own in zip(found.tolist(), np.split(rows, starts[1:])):
                    yield (b, node), ((task, part), np.stack([block.x[f, own] for f in np.flatnonzero(allowed[b])]), block.rest[i, own])

    return run


def _levels(find: Callable, limits: dict[int, Limits], branch_rows: int) -> tuple[dict[int, Tree], dict[tuple[int, int], int]]:
    """Grow one tree per model, all nodes of a level at a time. ``find`` gives the best cuts
    of some nodes. Nodes of at most ``branch_rows`` rows are left as they are; also returns their depths."""
    trees, depth, small = {b: Tree.stump(0) for b in limits}, 0, {}
    reach = {(b, 0): np.inf for b in limits if limits[b].max_depth}  # the smallest gain above each open node
    taken: dict[int, list[float]] = {b: [] for b in limits}  # and down to each split so far
    while reach:
        cuts, wanted = [], sorted(reach)
        for start in range(0, len(wanted), _PASS_NODES):
            cuts += find(trees, wanted[start: start + _PASS_NODES])
        above, reach, depth = reach, {}, depth + 1
        for (b, node), cut in cuts:
            if not node:
                trees[b].rows[0] = sum(cut.rows)
                trees[b].value[0] = np.dot(cut.rows, cut.values) / sum(cut.rows)
        for b, tree in trees.items():
            own = sorted(((node, cut) for (owner, node), cut in cuts if owner == b and cut.gain > 0), key=lambda c: c[0])
            ways = [min(above[b, node], cut.gain) for node, cut in own]
            most = limits[b].max_leaves
            if most and len(taken[b]) + len(ways) >= most:  # splits that can no longer be among the best are left out
                enough = sorted(taken[b] + ways)[1 - most]
                own, ways = [o for o, way in zip(own, ways) if way >= enough], [way for way in ways if way >= enough]
            taken[b] += ways
            for (node, cut), way in zip(own, ways):
                child = len(tree.feature)
                tree.feature[node], tree.threshold[node], tree.left[node], tree.gain[node] = cut.feature, cut.code, child, cut.gain
                tree.extend(feature=[-1, -1], threshold=[0, 0], left=[0, 0], value=cut.values, rows=cut.rows, gain=[0, 0])
                for side, n in enumerate(cut.rows):
                    if depth < limits[b].max_depth and n >= max(2, 2 * limits[b].min_leaf):
                        if n > branch_rows:
                            reach[b, child + side] = way
                        else:
                            small[b, child + side] = depth
    return trees, small


def grow_coded(x: np.ndarray, rest: np.ndarray, limits: Limits, features: np.ndarray) -> Tree:
    """A tree on rows that one task holds, from the codes ``x`` of its ``features``.

    The leaf with the largest gain is split first. Of its two halves only the smaller
    one is counted; the other has what remains of the node's own counts.
    """
    tree, ready = Tree.stump(len(rest)), []
    tree.value[0] = rest.mean()
    least = 1e-12 * float(rest @ rest)

    def counted(rows: np.ndarray) -> np.ndarray:
        own = rest[rows]
        codes = [column[rows] for column in x]
        return np.stack([[np.bincount(c, minlength=CODES) for c in codes], [np.bincount(c, own, CODES) for c in codes]])

    def offer(node: int, rows: np.ndarray, sums: np.ndarray | None, depth: int) -> None:
        if depth < limits.max_depth and len(rows) >= max(2, 2 * limits.min_leaf):
            sums = counted(rows) if sums is None else sums
            cut = _cut(*sums, limits.min_leaf, np.arange(len(x)))
            if cut.gain > least:
                heapq.heappush(ready, (-cut.gain, node, cut, rows, sums if len(rows) > 4 * CODES else None, depth))

    offer(0, np.arange(len(rest)), None, 0)
    while ready and (not limits.max_leaves or len(tree.feature) < 2 * limits.max_leaves - 1):
        _, node, cut, rows, sums, depth = heapq.heappop(ready)
        child = len(tree.feature)
        tree.feature[node], tree.threshold[node], tree.left[node], tree.gain[node] = features[cut.feature], cut.code, child, cut.gain
        tree.extend(feature=[-1, -1], threshold=[0, 0], left=[0, 0], value=cut.values, rows=cut.rows, gain=[0, 0])
        goes_left = x[cut.feature, rows] <= cut.code
        halves = [rows[goes_left], rows[~goes_left]]
        small = int(len(halves[1]) < len(halves[0]))
        counts: list[np.ndarray | None] = [None, None]
        if sums is not None:
            counts[small] = counted(halves[small])
            counts[1 - small] = sums - counts[small]
        for side in (0, 1):
            offer(child + side, halves[side], counts[side], depth + 1)
    return tree


def _branch(limits: dict[int, Limits], depth: dict[tuple[int, int], int], allowed: dict[int, np.ndarray]) -> Callable:
    """The branch below one node, from its rows."""

    def run(found: tuple) -> Row:
        (b, node), parts = found
        parts = sorted(parts, key=lambda p: p[0])
        x, rest = np.concatenate([p[1] for p in parts], axis=1), np.concatenate([p[2] for p in parts])
        tree = grow_coded(x, rest, replace(limits[b], max_depth=limits[b].max_depth - depth[b, node]), np.flatnonzero(allowed[b]))
        return Row(tree=b, node=node, **{name: getattr(tree, name) for name in Tree.FIELDS})

    return run


# On the driver ----------------------------------------------------------------

def _mask(p: int, fraction: float, rng: np.random.Generator) -> np.ndarray:
    """The features a tree may use."""
    keep = rng.choice(p, size=max(1, round(fraction * p)), replace=False)
    return np.isin(np.arange(p), keep)


class Boosters:
    """Gradient boosting for squared error of several models side by side.

    Model ``i`` learns from the rows whose ``fold`` is not ``held[i]`` and is
    measured on the others. Each round grows one tree for every model in the same
    Spark jobs, so folds and settings add no jobs. ``errors`` holds each model's
    root mean squared error after each tree.
    """

    def __init__(self, rows: DataFrame, features: list[str], label: str, settings: list[BoostingParams],
                 held: list[int | None], node_rows: int = NODE_ROWS) -> None:
        self.settings, self.held, self.width = settings, held, len(features)
        rows = rows.select(*row_keys(rows), *map(quote, [*features, label]), "fold")
        rows = keyed_rows(rows, features, label, "fold")
        means = [F.avg("y") if h is None else F.avg(F.when(F.col("fold") != h, F.col("y"))) for h in held]
        size, *self.base = rows.agg(F.count("*"), *means).first()
        if None in self.base:
            raise ValueError("boosting needs at least one training row")
        self.edges = bin_edges(rows, self.width, CODES) if size > node_rows else []
        self.tasks = max(rows.sparkSession.sparkContext.defaultParallelism, size // _TASK_ROWS) if self.edges else 1
        self.branch_rows = min(_BRANCH_ROWS, max(node_rows, size // 4))
        packed = rows.mapInArrow(_packed(self.edges), "x binary, y binary, key binary, fold binary").repartition(self.tasks).rdd
        if self.edges:
            blocks = packed.mapPartitions(_blocks(self.width, np.uint8, self.base))
        else:
            whole = packed.mapPartitions(_blocks(self.width, np.float32, self.base))
            blocks = whole.flatMap(_one_model_each).partitionBy(len(settings), int).values()
        self.source = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.trees: list[list[Tree]] = [[] for _ in settings]  # cut at codes if there are edges
        self.errors: list[list[float]] = [[] for _ in settings]
        self.draws = [np.random.default_rng(s.seed) for s in settings]

    def grow(self, going: list[int]) -> None:
        """Add up to ``BLOCK`` trees to the models in ``going``, then measure them."""
        rows, last = self.source, None
        added, measure = {b: self.trees[b][:] for b in going}, False
        for _ in range(BLOCK):
            now = [b for b in going if len(self.trees[b]) < self.settings[b].rounds]
            if not now:
                break
            rows = rows.map(_advance(self.settings, self.held, added, {b: len(own) for b, own in enumerate(self.trees)}, measure))
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            allowed = {b: _mask(self.width, self.settings[b].col_fraction, self.draws[b]) for b in now}
            limits = {b: self.settings[b].limits for b in now}
            new = self._by_level(rows, limits, allowed) if self.edges else dict(rows.flatMap(_exact(limits, allowed)).collect())
            if last is not None:
                last.unpersist()
            for b in now:
                if limits[b].max_leaves:
                    new[b].keep_best(limits[b].max_leaves)
                self.trees[b].append(new[b])
            added, measure, last = {b: [new[b]] for b in now}, True, rows
        if last is not None:
            ended = last.map(_advance(self.settings, self.held, added, {b: len(own) for b, own in enumerate(self.trees)}, True))
            self._note(ended.flatMap(lambda block: block.squares).collect())
            last.unpersist()

    def _note(self, squares: list[tuple[int, int, float, int]]) -> None:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for b, tree, s, n in squares:
            totals[b, tree] = totals.get((b, tree), 0.0) + np.array([s, n])
        for (b, _), (s, n) in sorted(totals.items(), key=lambda t: t[0]):
            if n:
                self.errors[b].append(math.sqrt(s / n))

    def _by_level(self, rows: RDD, limits: dict[int, Limits], allowed: dict[int, np.ndarray]) -> dict[int, Tree]:
        def find(trees: dict[int, Tree], now: list[tuple[int, int]]) -> list[tuple[tuple[int, int], Cut]]:
            sums = rows.mapPartitionsWithIndex(_histograms(trees, now, allowed))
            return sums.groupByKey(min(self.tasks, len(now))).map(_best_cut(limits, allowed)).collect()

        trees, small = _levels(find, limits, self.branch_rows)
        if small:
            sent = rows.mapPartitionsWithIndex(_branch_rows(trees, list(small), allowed)).groupByKey(min(4 * self.tasks, len(small)))
            joined(trees, sent.map(_branch(limits, small, allowed)).collect())
        return trees

    def finished(self, b: int) -> list[Tree]:
        """The trees of a model, cut at values."""
        if not self.edges:
            return self.trees[b]
        value = lambda f, code: self.edges[f][int(code)] if f >= 0 else 0.0
        return [replace(t, threshold=np.array([value(f, c) for f, c in zip(t.feature, t.threshold)], np.float32)) for t in self.trees[b]]

    def release(self) -> None:
        self.source.unpersist()
