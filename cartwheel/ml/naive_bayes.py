"""Gaussian naive Bayes with variance smoothing, fitted by one aggregation per class.

The fitted model is a handful of numbers per class and feature; scoring is a native column
expression (log-likelihood per class, then a softmax), so it stays inside code generation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class GaussianNBModel:
    features: list[str]
    classes: list[int]
    priors: list[float]
    means: list[list[float]]
    variances: list[list[float]]

    def transform(self, df: DataFrame) -> DataFrame:
        logs = []
        for ci in range(len(self.classes)):
            ll = F.lit(math.log(self.priors[ci]))
            for j, f in enumerate(self.features):
                v = self.variances[ci][j]
                d = F.col(f).cast("double") - F.lit(self.means[ci][j])
                ll = ll - F.lit(0.5 * math.log(2 * math.pi * v)) - d * d / F.lit(2 * v)
            logs.append(ll)
        top = F.greatest(*logs)
        exps = [F.exp(l - top) for l in logs]
        total = sum(exps[1:], exps[0])
        pos = self.classes.index(1) if 1 in self.classes else len(self.classes) - 1
        prob1 = exps[pos] / total
        return df.withColumn("probability_1", prob1).withColumn(
            "prediction", F.when(F.col("probability_1") >= 0.5, 1.0).otherwise(0.0))


def fit_gaussian_nb(df: DataFrame, features: Sequence[str], label: str, var_smoothing: float = 1e-9) -> GaussianNBModel:
    """Per-class priors, means and population variances, plus ``var_smoothing`` × the largest
    feature variance added to every variance (so a constant feature stays finite)."""
    features = list(features)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{j}"), F.var_pop(f).alias(f"v{j}")]
    per = df.groupBy(F.col(label).cast("int").alias("_c")).agg(*aggs).orderBy("_c").collect()
    overall = df.agg(*[F.var_pop(f).alias(f"v{j}") for j, f in enumerate(features)]).first()
    eps = var_smoothing * max([(overall[f"v{j}"] or 0.0) for j in range(len(features))] + [0.0])
    eps = eps if eps > 0 else var_smoothing
    n = sum(r["_n"] for r in per)
    return GaussianNBModel(features, [r["_c"] for r in per], [r["_n"] / n for r in per],
                           [[r[f"m{j}"] for j in range(len(features))] for r in per],
                           [[(r[f"v{j}"] or 0.0) + eps for j in range(len(features))] for r in per])
