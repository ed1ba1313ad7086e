"""Model searches: how far they reach, and their fits against direct computations."""

import json
import math
import random

import numpy as np
import pytest

from cartwheel.ml import boosting
from cartwheel.ml.features import assemble


@pytest.fixture(scope="module")
def table(spark):
    """Made-up rows: label 1 if a is large, less often if b is."""
    rng = np.random.default_rng(4)
    a, b = rng.integers(0, 9, 240), rng.normal(size=240)
    rows = [(f"k{i}", float(x), float(y), int(x + y > 5)) for i, (x, y) in enumerate(zip(a, b))]
    return spark.createDataFrame(rows, "k string, a double, b double, churn int")


def test_one_split_is_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(80, 3)), rng.integers(0, 2, 80)
    edges = boosting.bin_edges(x)
    trees, gains = boosting.fit_trees(boosting.binned(x, edges), y, trees=1, depth=1, rate=1.0, l2=2.0)
    g, h = y.mean() - y, np.full(80, y.mean() * (1 - y.mean()))

    def saved(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + 2.0)

    options = {(f, i): saved(x[:, f] <= e) + saved(x[:, f] > e) - saved(x[:, f] < np.inf)
               for f in range(3) for i, e in enumerate(edges[f])}
    f, cut = max(options, key=options.get)
    assert (trees.feature[0, 1], trees.cut[0, 1]) == (f, cut) and gains[f] == pytest.approx(options[f, cut])
    left = x[:, f] <= edges[f][cut]
    expected = np.where(left, *[-g[s].sum() / (h[s].sum() + 2.0) for s in (left, ~left)]) + math.log(y.mean() / (1 - y.mean()))
    margin, = trees.margins(boosting.binned(x, edges), [1])
    assert np.allclose(margin, expected)


def test_fewer_trees_are_the_first_of_more():
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(150, 4)), rng.integers(0, 2, 150)
    bins = boosting.binned(x, boosting.bin_edges(x))
    settings = {"depth": 4, "rate": 0.2, "leaves": 5, "row_share": 0.7, "column_share": 0.5, "l1": 0.1, "loss": "exponential"}
    few, many = (boosting.fit_trees(bins, y, trees=n, **settings)[0] for n in (7, 30))
    assert np.allclose(few.margins(bins, [7])[0], many.margins(bins, [7, 30])[0])
    assert max(len(np.unique(leaf[leaf != 0])) for leaf in many.leaf) <= 5


@pytest.fixture(scope="module")
def parted(spark):
    """Made-up rows in two parts; the price follows a and b."""
    rng = np.random.default_rng(8)
    rows = [(i, i % 2, float(a), float(b), float(c), float(100 * a + 7 * b)) for i, (a, b, c) in enumerate(rng.integers(0, 9, (600, 3)))]
    return assemble(spark.createDataFrame(rows, "k long, part int, a double, b double, c double, price double"), ["a", "b", "c"])
