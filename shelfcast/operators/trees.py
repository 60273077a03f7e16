"""Boosted trees and forests whose rounds all run inside one Spark stage.

Each worker keeps its share of the rows as small bin numbers and grows the same trees as the
others: per level, the workers exchange histograms of the residuals, never rows.  A model of
hundreds of rounds is thus one job instead of thousands.  With more than one partition the
stage is a barrier stage, so a lost worker restarts the fit; a single partition needs none.
Every exchange of a barrier stage takes at least a second, so rows are kept on one worker as long
as they fit its memory.

Indicators of one text column (``city_<name>``) are features like others, but are held as one number
per row, so their cost does not grow with the number of values.

A model is a table of tree nodes.  Scoring and attributions are vectorised over Arrow batches.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
NODES = ("tree int, node int, feature int, split double, left int, value double, cover double, gain double")
SCORED_ROWS = 4096
#: Combinations of bins that one number may hold.
PACKED = MAX_BINS ** 2
#: With fewer rows, features are counted one by one, which is about as fast.
PACKED_ROWS = 65_536
#: Splits are sought for so many nodes at a time, which bounds the memory of deep trees.
NODES_AT_ONCE = 256


@dataclass(frozen=True)
class Growth:
    """How trees are grown.  A forest's trees are averaged; boosted trees are added up, each
    fitted to what the ones before left over and scaled by ``rate``."""
    trees: int
    depth: int
    rate: float = 0.1
    row_share: float = 1.0
    feature_share: float = 1.0
    rows_per_leaf: int = 1
    forest: bool = False
    seed: int = 42
    #: Of a forest, only these trees are grown; its parts can grow side by side.
    part: range | None = None


@dataclass(frozen=True)
class Packed:
    """Features whose bins share one number: the bin of ``features[i]`` counts ``strides[i]``."""
    features: list[int]
    strides: list[int]
    size: int

    def bins(self, feature: int, sizes: list[int]) -> np.ndarray:
        """The feature's bin for every number."""
        return np.arange(self.size) // self.strides[self.features.index(feature)] % sizes[feature]


def pack_features(sizes: list[int]) -> list[Packed]:
    """Put features of so many bins together while there are at most ``PACKED`` combinations."""
    found: list[Packed] = []
    for f in sorted(range(len(sizes)), key=lambda f: -sizes[f]):
        i = next((i for i, p in enumerate(found) if p.size * sizes[f] <= PACKED), len(found))
        old = found[i] if i < len(found) else Packed([], [], 1)
        found[i:i + 1] = [Packed([*old.features, f], [*old.strides, old.size], old.size * sizes[f])]
    return found


@dataclass(frozen=True)
class BinnedRows:
    """Rows as small numbers: ``codes`` by pack and row.  ``level`` says which indicator of a row is
    1, counted from 1; 0: none is."""
    codes: np.ndarray
    packs: list[Packed]
    sizes: list[int]
    level: np.ndarray
    levels: int

    @property
    def features(self) -> int:
        return len(self.sizes)


def _histograms(data: BinnedRows, who: np.ndarray, slot: np.ndarray, slots: int, sums: list[np.ndarray | None],
                used: np.ndarray) -> np.ndarray:
    """Sums of every measure by slot and bin, feature after feature, then by indicator.  A measure
    of None counts rows."""
    dense = data.features * MAX_BINS
    out = np.zeros((len(sums), slots, dense + data.levels))

    def totals(at: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
        for i, values in enumerate(sums):
            if not i or values is not sums[i - 1]:
                found = np.bincount(at, values, slots * size).reshape(slots, size)
            yield i, found

    wanted = set(used.tolist())
    for pack, codes in zip(data.packs, data.codes):
        own = [(f, stride, data.sizes[f]) for f, stride in zip(pack.features, pack.strides) if f in wanted]
        if not own:
            continue
        code = codes.take(who)
        if len(own) > 1 and len(who) >= max(PACKED_ROWS, 2 * slots * pack.size):  # one count serves all of the pack
            for i, found in totals(slot * pack.size + code, pack.size):
                for f, stride, size in own:
                    out[i, :, f * MAX_BINS:f * MAX_BINS + size] = found.reshape(slots, -1, size, stride).sum(axis=(1, 3))
            continue
        for f, _, size in own:
            for i, found in totals(slot * size + pack.bins(f, data.sizes).take(code), size):
                out[i, :, f * MAX_BINS:f * MAX_BINS + size] = found
    if data.levels:
        for i, found in totals(slot * (data.levels + 1) + data.level.take(who), data.levels + 1):
            out[i, :, dense:] = found[:, 1:]
    return out


def _moved(data: BinnedRows, place: np.ndarray, rows: np.ndarray, nodes: list, first_child: int) -> np.ndarray:
    """Node of every row after the splits of one level; rows elsewhere stay."""
    pack_of = {f: i for i, p in enumerate(data.packs) for f in p.features}
    pack, level = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int32)
    to, right = np.arange(len(nodes), dtype=np.int32), np.zeros((len(nodes), PACKED), np.int8)
    for i, (f, cut, left, *_) in enumerate(nodes):
        if left < first_child:
            continue
        to[i] = left
        if f < data.features:
            pack[i] = pack_of[f]
            own = data.packs[pack[i]]
            right[i, :own.size] = own.bins(f, data.sizes) > cut
        else:
            level[i] = f - data.features + 1
    at = place.take(rows)
    code = data.codes.reshape(-1).take(pack.take(at) * len(data.level) + rows)
    out = to.take(at) + right.reshape(-1).take(at * np.int64(PACKED) + code)
    if data.levels:
        wanted = level.take(at)
        out += (wanted > 0) & (wanted == data.level.take(rows))
    return out


def _left_sums(hist: np.ndarray, features: int, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums left of every possible split, and of the whole node, which feature ``first`` gives."""
    dense = features * MAX_BINS
    left = hist[:, :, :dense].reshape(*hist.shape[:2], features, MAX_BINS).cumsum(axis=3)
    whole = left[:, :, first, -1:]
    return np.concatenate([left.reshape(*hist.shape[:2], dense), whole - hist[:, :, dense:]], axis=2), whole


def _grow_tree(data: BinnedRows, residual: np.ndarray, weight: np.ndarray | None, count: np.ndarray, growth: Growth,
               rng: np.random.Generator, total: Callable[[np.ndarray], np.ndarray]) -> tuple[list, np.ndarray]:
    """Nodes ``[feature, bin, left, value, cover, gain]`` of one tree, and the node of every row.

    ``count`` holds how often a row was drawn; a ``weight`` of None is 1 for every row.  ``rng`` is
    in the same state on all workers.
    """
    features = data.features + data.levels
    drawn = np.flatnonzero(count)
    times = count[drawn].astype(float) if growth.forest else None
    scale = times if weight is None else weight[drawn] * (1 if times is None else times)
    sums = [residual[drawn] if scale is None else residual[drawn] * scale, scale, times]
    tree_features = np.sort(rng.permutation(features)[:max(1, round(features * growth.feature_share))])
    used = np.arange(features) if growth.forest else tree_features
    first = min(int(used[0]), data.features - 1)  # this feature's bins add up to the whole node
    counted = np.union1d(used[used < data.features], [first])
    feature_of = np.concatenate([np.repeat(np.arange(data.features), MAX_BINS), np.arange(data.features, features)])
    unused = ~np.isin(feature_of, used)
    place, everyone = np.zeros(len(residual), np.int32), np.arange(len(residual))
    hist = total(_histograms(data, drawn, np.zeros(len(drawn), np.int64), 1, sums, counted))
    g, w, n = hist[:, 0, first * MAX_BINS:(first + 1) * MAX_BINS].sum(axis=1)
    nodes, level = [[-1, 0, -1, g / max(w, 1e-12), w, 0.0]], [0]
    for _ in range(growth.depth):
        draw = rng.random((len(level), features)).argsort(axis=1).argsort(axis=1) if growth.forest else None
        splits = []  # node's place in the level, feature, bin, gain, sums on both sides
        for start in range(0, len(level), NODES_AT_ONCE):
            left, whole = _left_sums(hist[:, start:start + NODES_AT_ONCE], data.features, first)
            right = whole - left
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - whole[0] ** 2 / whole[1]
            gain[~((left[2] >= growth.rows_per_leaf) & (right[2] >= growth.rows_per_leaf) & np.isfinite(gain))] = 0
            gain[:, unused] = 0
            if growth.forest:
                gain[draw[start:start + NODES_AT_ONCE, feature_of] >= max(1, round(features * growth.feature_share))] = 0
            best = gain.argmax(axis=1)
            top = gain[np.arange(len(best)), best]
            for i in np.flatnonzero(top > 1e-9 * np.maximum(1, np.abs(whole[0, :, 0]))):
                b = best[i]
                f = int(feature_of[b])
                splits.append((start + i, f, int(b) % MAX_BINS if f < data.features else 0, float(top[i]),
                               left[:, i, b], right[:, i, b]))
        if not splits:
            break
        children, smaller = [], np.zeros(len(nodes) + 2 * len(splits), np.int64) - 1
        for k, (i, f, c, gained, *sides) in enumerate(splits):
            nodes[level[i]][:3], nodes[level[i]][5] = [f, c, len(nodes)], gained
            for side in sides:
                nodes.append([-1, 0, -1, side[0] / side[1], side[1], 0.0])
            children += [len(nodes) - 2, len(nodes) - 1]
            smaller[children[-2 if sides[0][2] <= sides[1][2] else -1]] = k
        rows = drawn if growth.forest else everyone
        place[rows] = _moved(data, place, rows, nodes, children[0])
        # Only the smaller child of each node is counted; the other has what remains.
        slot = smaller.take(place.take(drawn))
        at = np.flatnonzero(slot >= 0)
        own = {id(s): None if s is None else s[at] for s in sums}
        small = total(_histograms(data, drawn[at], slot[at], len(splits), [own[id(s)] for s in sums], counted))
        parents, hist = hist[:, [x[0] for x in splits]], np.empty((3, len(children), hist.shape[2]))
        larger_first = (smaller[children[::2]] < 0).astype(int)
        at = 2 * np.arange(len(splits))
        hist[:, at + larger_first] = small
        hist[:, at + 1 - larger_first] = parents - small
        level = children
    return nodes, place


def _bin_rows(batches: Iterator[pd.DataFrame], edges: list[np.ndarray], levels: list[str]) -> Iterator[pd.DataFrame]:
    """Blocks of binned rows from ``features..., label, weight, value of the indicators``."""
    position, packs = {v: i for i, v in enumerate(levels, 1)}, pack_features([len(e) + 1 for e in edges])
    for pdf in batches:
        rows = pdf.iloc[:, :-1].to_numpy(np.float64)
        codes = np.zeros((len(packs), len(rows)), np.uint16)
        for i, pack in enumerate(packs):
            for f, stride in zip(pack.features, pack.strides):
                codes[i] += (np.searchsorted(edges[f], rows[:, f]) * stride).astype(np.uint16)
        level = pdf.iloc[:, -1].map(position).fillna(0).to_numpy(np.int32)
        parts = (codes, rows[:, -2], rows[:, -1], level)
        yield pd.DataFrame([[x.tobytes() for x in parts]], columns=["codes", "target", "weight", "level"])


def _fit_rows(batches: Iterator[pd.DataFrame], growth: Growth, edges: list[np.ndarray], levels: int,
              partitions: int) -> Iterator[pd.DataFrame]:
    """Fit on the binned rows of all workers; the first returns the nodes."""
    sizes = [len(e) + 1 for e in edges]
    packs = pack_features(sizes)
    codes, rest = [np.zeros((len(packs), 0), np.uint16)], [(np.zeros(0), np.zeros(0), np.zeros(0, np.int32))]
    for pdf in batches:
        for block in pdf.itertuples(index=False):
            codes.append(np.frombuffer(block.codes, np.uint16).reshape(len(packs), -1))
            rest.append((np.frombuffer(block.target), np.frombuffer(block.weight), np.frombuffer(block.level, np.int32)))
    codes, (target, weight, level) = np.concatenate(codes, axis=1), map(np.concatenate, zip(*rest))
    del rest
    data = BinnedRows(codes, packs, sizes, level, levels)
    context = BarrierTaskContext.get() if partitions > 1 else None
    worker = context.partitionId() if context else 0

    def total(part: np.ndarray) -> np.ndarray:
        if context is None:
            return part
        sent = context.allGather(base64.b64encode(part.tobytes()).decode())
        return np.sum([np.frombuffer(base64.b64decode(x)).reshape(part.shape) for x in sent], axis=0)

    whole = total(np.array([(target * weight).sum(), weight.sum()]))
    base = whole[0] / whole[1] if whole[1] else 0.0
    residual, scale = target - base, 1 / growth.trees if growth.forest else growth.rate
    weight = None if (weight == 1).all() else weight
    found = [(-1, 0, -1, 0.0, -1, base, float(whole[1]), 0.0)]
    for tree in (growth.part or range(growth.trees)) if whole[1] else ():
        own = np.random.default_rng([growth.seed, tree, worker])
        count = own.poisson(1, len(target)) if growth.forest else own.random(len(target)) < growth.row_share
        nodes, place = _grow_tree(data, residual, weight, count, growth,
                                  np.random.default_rng([growth.seed, tree]), total)
        if not growth.forest:
            residual -= scale * np.array([x[3] for x in nodes])[place]
        found += [(tree, i, f, float(edges[f][cut]) if 0 <= f < len(edges) else 0.0, left, scale * value, cover, gain)
                  for i, (f, cut, left, value, cover, gain) in enumerate(nodes)]
    if worker == 0:
        yield pd.DataFrame(found, columns=[c.split()[0] for c in NODES.split(", ")])


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Cuts between the bins of every feature, at about equal numbers of rows."""
    shares = [i / MAX_BINS for i in range(1, MAX_BINS)]
    found = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), shares, 2000).alias(f) for f in features]).first()
    return [np.unique(np.array(found[f] or [], float)) for f in features]


def binned_rows(rows: DataFrame, features: list[str], label: str, edges: list[np.ndarray], weight: str | None = None,
                indicators: str | None = None, levels: list[str] | None = None) -> DataFrame:
    """Blocks of rows as small numbers, made where the rows are."""
    columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, label])]
    data = rows.select(*columns, (F.col(weight) if weight else F.lit(1)).cast("double").alias("w"),
                       (F.col(indicators) if indicators else F.lit(None)).cast("string").alias("v"))
    return data.mapInPandas(lambda batches: _bin_rows(batches, edges, levels or []),
                            "codes binary, target binary, weight binary, level binary")


def grow_trees(binned: DataFrame, edges: list[np.ndarray], growth: Growth, partitions: int = 1, levels: int = 0) -> DataFrame:
    """Nodes of a model of binned rows.  ``partitions`` workers hold them and must run at once."""
    return binned.repartition(partitions).mapInPandas(
        lambda batches: _fit_rows(batches, growth, edges, levels, partitions), NODES, barrier=partitions > 1)


def fit_trees(rows: DataFrame, features: list[str], label: str, growth: Growth, weight: str | None = None,
              partitions: int = 1, edges: list[np.ndarray] | None = None) -> DataFrame:
    """Nodes of a model of ``label``; feature values must be finite."""
    edges = bin_edges(rows, features) if edges is None else edges
    return grow_trees(binned_rows(rows, features, label, edges, weight), edges, growth, partitions)


class TreeModel:
    """Nodes in arrays; a prediction is the base plus one value per tree."""

    def __init__(self, nodes: pd.DataFrame, features: list[str]):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        self.features = features
        self.base = float(nodes["value"][0])
        self.nodes = nodes[nodes["tree"] >= 0].reset_index(drop=True)
        first = self.nodes.index.to_numpy() - self.nodes["node"].to_numpy()
        self.roots = np.unique(first)
        self.feature, self.split = self.nodes["feature"].to_numpy(), self.nodes["split"].to_numpy()
        self.left = self.nodes["left"].to_numpy() + first
        self.value, self.cover = self.nodes["value"].to_numpy(), self.nodes["cover"].to_numpy()

    def predict(self, rows: np.ndarray, indicator: np.ndarray | None = None) -> np.ndarray:
        """Predictions for rows of the first features.  Of the others, the indicators, only the
        one numbered ``indicator`` is 1."""
        out = np.full(len(rows), self.base)
        for start in range(0, len(rows), SCORED_ROWS):
            part = rows[start:start + SCORED_ROWS]
            at, who = np.tile(self.roots, (len(part), 1)), np.arange(len(part))[:, None]
            while np.any((feature := self.feature[at]) >= 0):
                right = part[who, np.minimum(feature, part.shape[1] - 1)] > self.split[at]
                if indicator is not None:
                    right = np.where(feature < part.shape[1], right, indicator[start:start + SCORED_ROWS, None] == feature)
                at = np.where(feature >= 0, self.left[at] + right, at)
            out[start:start + SCORED_ROWS] += self.value[at].sum(axis=1)
        return out

    def importances(self) -> dict[str, float]:
        """Share of every feature in the trees' gains; each tree counts the same."""
        gains = self.nodes[self.nodes["feature"] >= 0].groupby(["tree", "feature"])["gain"].sum()
        shares = (gains / gains.groupby("tree").transform("sum")).groupby("feature").sum()
        return {f: float(shares.get(i, 0.0) / max(shares.sum(), 1e-300)) for i, f in enumerate(self.features)}

    def _leaves(self) -> Iterator[tuple[float, dict[int, list[float]]]]:
        """Value of every leaf, and per feature on its path: lower bound, upper bound, and the
        share of training rows that go that way."""
        stack = [(int(root), {}) for root in self.roots]
        while stack:
            at, path = stack.pop()
            f = int(self.feature[at])
            if f < 0:
                yield self.value[at], path
                continue
            low, high, share = path.get(f, (-math.inf, math.inf, 1.0))
            for child, bounds in ((self.left[at], (low, min(high, self.split[at]))),
                                  (self.left[at] + 1, (max(low, self.split[at]), high))):
                stack.append((int(child), path | {f: (*bounds, share * self.cover[child] / self.cover[at])}))

    def mean(self) -> float:
        """Prediction for the training rows on average, as the trees' shares give it."""
        return self.base + sum(v * math.prod(x[2] for x in path.values()) for v, path in self._leaves())

    def attributions(self, rows: np.ndarray) -> np.ndarray:
        """Exact Shapley value of every feature: each row's values add up to its prediction less
        :meth:`mean`.  An unknown feature sends a row both ways, by the training rows' shares."""
        out = np.zeros((len(rows), len(self.features)))
        for value, path in self._leaves():
            if not path:
                continue
            d, shares = len(path), [x[2] for x in path.values()]
            # A row counts only by which features of the path let it pass.
            passes = (np.arange(2 ** d)[:, None] >> np.arange(d)) & 1
            sizes = np.array([1 / (d * math.comb(d - 1, k)) for k in range(d)])
            table = np.empty((2 ** d, d))
            for j in range(d):
                known = np.zeros((2 ** d, d))  # by number of known features: product over the others
                known[:, 0] = 1
                for k in range(d):
                    if k != j:
                        known[:, 1:] = known[:, 1:] * shares[k] + known[:, :-1] * passes[:, k:k + 1]
                        known[:, 0] *= shares[k]
                table[:, j] = value * (passes[:, j] - shares[j]) * (known @ sizes)
            pattern = np.zeros(len(rows), np.int64)
            for j, (f, (low, high, _)) in enumerate(path.items()):
                pattern += ((rows[:, f] > low) & (rows[:, f] <= high)).astype(np.int64) << j
            out[:, list(path)] += table[pattern]
        return out
