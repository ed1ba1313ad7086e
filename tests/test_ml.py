import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from cartwheel.ml.naive_bayes import fit_gaussian_nb
from cartwheel.operators import ranking


def test_naive_bayes_recovers_a_planted_split(spark):
    rng = np.random.default_rng(1)
    rows = [(float(rng.normal(3.0 * c, 1.0)), float(rng.normal(0, 1)), c) for c in (0, 1) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    model = fit_gaussian_nb(df, ["a", "b"], "y")
    acc = model.transform(df).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.9
    const = spark.createDataFrame([(1.0, 0), (1.0, 1)], "a double, y int")
    assert fit_gaussian_nb(const, ["a"], "y").transform(const).where(F.col("probability_1").isNull()).count() == 0


def test_quantiles_of_crowded_and_missing_groups(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANGES", 7)
    rng = np.random.default_rng(2)
    groups = {"a": rng.normal(size=101).round(1), "b": np.full(50, 3.0), None: rng.exponential(size=4) * 1e6, "d": np.array([5.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("a", None), ("e", None)], "g string, v double")
    found = {r["g"]: r[1:] for r in ranking.exact_quantiles(df, ["g"], "v", [0, 0.1, 0.5, 1], ["p0", "p1", "p5", "p10"]).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g] == pytest.approx(np.quantile(values, [0, 0.1, 0.5, 1]).tolist())
    every = np.concatenate(list(groups.values()))
    assert ranking.exact_quantiles(df, [], "v", [0.3], ["q"]).first()["q"] == pytest.approx(np.quantile(every, 0.3))
