"""Gradient-boosted trees on binned columns, small enough for one task per fit.

A fit takes a bounded number of labelled rows, so searches run one fit per task all over the
cluster. Scoring has no bound: the fitted trees go to the rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 64  # values of a feature told apart by splits


def bin_edges(x: np.ndarray) -> list[np.ndarray]:
    """Cuts between the values of each column: all of them, or at the quantiles if there are many."""
    out = []
    for column in x.T:
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
        out.append((values[1:] + values[:-1]) / 2)
    return out


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)], axis=1).astype(np.int64)


@dataclass
class Trees:
    """Trees of one depth. Node 1 is the root, the children of k are 2k and 2k + 1; a row goes right
    if its bin is above ``cut``. Leaves lie on the last level; nodes that end early only go left."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def margins(self, bins: np.ndarray, counts: Sequence[int]) -> list[np.ndarray]:
        """Log odds of the rows after the first so many trees, for each count (rising)."""
        depth, rows = int(np.log2(self.leaf.shape[1])), np.arange(len(bins))
        total, out = np.full(len(bins), self.start), []
        for t in range(max(counts)):
            node = np.ones(len(bins), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + (bins[rows, self.feature[t][node]] > self.cut[t][node])
            total = total + self.leaf[t][node - (1 << depth)]
            out += [total] * (t + 1 in counts)
        return out


def fit_trees(bins: np.ndarray, y: np.ndarray, trees: int, depth: int = 3, rate: float = 0.1, l1: float = 0.0, l2: float = 1.0,
              least_gain: float = 0.0, least_weight: float = 1e-3, least_rows: int = 1, leaves: int = 1 << 30,
              row_share: float = 1.0, column_share: float = 1.0, loss: str = "log", base: float | None = None,
              seed: int = 42) -> tuple[Trees, np.ndarray]:
    """Boosted trees for labels 0 and 1, and how much loss the splits on each feature saved.

    Every level adds up gradients per node, feature and bin, and splits each node where that saves
    most loss. ``leaves`` bounds the leaves of a tree, best splits first. Rows and columns may be
    sampled per tree. ``loss`` is "log" or "exponential"; ``base`` is the first probability.
    """
    rng, (n, width) = np.random.default_rng(seed), bins.shape
    size = int(bins.max(initial=0)) + 1
    share = np.clip(base if base is not None else y.mean() if n else 0.5, 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    feature, cut = np.zeros((2, trees, 1 << depth), dtype=np.int64)
    cut += size
    leaf, gains, margin, sign = np.zeros((trees, 1 << depth)), np.zeros(width), np.full(n, start), 2.0 * y - 1
    by_column, flat, first = np.ascontiguousarray(bins.T), bins.ravel(), np.arange(n) * width

    def strength(g, h):
        return np.sign(g) * np.maximum(np.abs(g) - l1, 0) / (h + l2 + 1e-12)

    def saved(g, h):
        return (np.maximum(np.abs(g) - l1, 0) if l1 else g) ** 2 / (h + l2 + 1e-12)

    for t in range(trees):
        if loss == "log":
            p = 1 / (1 + np.exp(-margin))
            g, h = p - y, p * (1 - p)
        else:  # half the margin, so that it stays the log odds
            h = np.exp(-sign * margin / 2) / 4
            g = -2 * sign * h
        rows = np.flatnonzero(rng.random(n) < row_share) if row_share < 1 else np.arange(n)
        columns = np.sort(rng.permutation(width)[:max(1, round(width * column_share))]) if column_share < 1 else np.arange(width)
        last, live, grown = np.ones(n, dtype=np.int64), rows, 1
        for level in range(depth):
            # the nodes of this level that are large enough to be split, and the place among them of each row
            node = last[live] - (1 << level)
            held = ((np.bincount(node, minlength=1 << level) >= 2 * max(1, least_rows))
                    & (np.bincount(node, h[live], 1 << level) * (1 + 1e-9) >= 2 * least_weight))
            live, node = live[held[node]], node[held[node]]
            nodes, of = np.flatnonzero(held) + (1 << level), (np.cumsum(held) - 1)[node]
            # column by column, so that rows and sums stay in the processor's cache
            sums, g_live, h_live = np.empty((3, len(columns), len(nodes), size)), g[live], h[live]
            for i, column in enumerate(columns):
                at = of * size + by_column[column][live]
                for out, weights in zip(sums, (g_live, h_live, None)):
                    out[i] = np.bincount(at, weights, len(nodes) * size).reshape(len(nodes), size)
            left = sums.cumsum(axis=3)[..., :-1]
            total = sums[:, :1].sum(axis=3, keepdims=True)
            right = total - left
            gain = (saved(*left[:2]) + saved(*right[:2]) - saved(*total[:2])) - least_gain
            allowed = (np.minimum(left[1], right[1]) >= least_weight) & (np.minimum(left[2], right[2]) >= max(1, least_rows))
            gain = np.where(allowed, gain, 0).transpose(1, 0, 2).reshape(len(nodes), len(columns) * (size - 1))
            best = gain.argmax(axis=1) if gain.size else np.zeros(len(nodes), dtype=np.int64)
            value = gain[np.arange(len(nodes)), best] if gain.size else np.zeros(len(nodes))
            split = np.flatnonzero(value > 1e-12)
            split = split[np.argsort(-value[split], kind="stable")][:leaves - grown]
            if not len(split):
                last <<= depth - level  # every node has ended, so its rows only go left
                break
            grown += len(split)
            chosen, place = np.divmod(best[split], size - 1)
            feature[t, nodes[split]], cut[t, nodes[split]] = columns[chosen], place
            np.add.at(gains, columns[chosen], value[split])
            goes_on = np.zeros(len(nodes), dtype=bool)
            goes_on[split] = True
            live = live[goes_on[of]]
            last = 2 * last + (flat[first + feature[t, last]] > cut[t, last])
        last -= 1 << depth
        inside = last[rows]
        leaf[t] = -rate * strength(np.bincount(inside, g[rows], 1 << depth), np.bincount(inside, h[rows], 1 << depth))
        margin = margin + leaf[t][last]
    return Trees(feature, cut, leaf, start), gains


@dataclass
class BoostedModel:
    """Fitted trees with the columns they read."""

    features: list[str]
    edges: list[np.ndarray]
    trees: Trees
    gains: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows with ``probability_1`` and ``prediction``; a null feature counts as 0."""
        edges, trees = self.edges, self.trees

        def probability(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in batches:
                x = np.stack([c.to_numpy(float) for c in columns], axis=1)
                margin, = trees.margins(binned(x, edges), [len(trees.leaf)])
                yield pd.Series(1 / (1 + np.exp(-margin)))

        score = F.pandas_udf(probability, "double")
        out = df.withColumn("probability_1", score(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.features]))
        return out.withColumn("prediction", F.when(F.col("probability_1") >= 0.5, 1.0).otherwise(0.0))


def fit_boosted(x: np.ndarray, y: np.ndarray, features: Sequence[str], **params) -> BoostedModel:
    edges = bin_edges(x)
    return BoostedModel(list(features), edges, *fit_trees(binned(x, edges), y, **params))
