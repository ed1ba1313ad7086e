"""Categorical encoders fitted once on a table and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Levels:
    """Sorted (binary order) distinct values of categorical columns: the fitted encoder."""

    values: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Levels":
        # category levels are model-sized: one small row comes back to the driver
        row = df.select(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
        return cls({c: list(row[c]) for c in columns})

    def code(self, c: str) -> Column:
        """0-based ordinal code in alphabetical order; null for a null value, -1 if unseen."""
        return (F.array_position(F.array(*[F.lit(v) for v in self.values[c]]), F.col(c)) - 1).cast("int")

    def dummies(self, c: str, drop_first: bool = True) -> list[tuple[str, Column]]:
        """(name, 0/1 column) per level, named ``column_value``; the first level dropped."""
        levels = self.values[c][1:] if drop_first else self.values[c]
        return [(f"{c}_{v}", (F.col(c) == F.lit(v)).cast("int")) for v in levels]


def assemble(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out, handleInvalid="keep").transform(df)
