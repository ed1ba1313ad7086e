"""A text-quality classifier whose whole model is a set of lookup tables."""

from __future__ import annotations

import sys
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import id_remainder, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "log_bytes", "lower", "upper", "digit", "punctuation", "other_ascii", "space", "newline", "non_ascii",
    "letter_to_mark", "log_words", "word_length", "distinct_words", "distinct_lines", "line_length",
    "short_words", "bars", "repeated_bytes",
)


def _byte_classes() -> np.ndarray:
    """Class of each byte value: lower, upper, digit, punctuation, other ASCII, space, newline, non-ASCII."""
    table = np.full(256, 4, dtype=np.uint8)
    table[ord("a"):ord("z") + 1] = 0
    table[ord("A"):ord("Z") + 1] = 1
    table[ord("0"):ord("9") + 1] = 2
    for c in b".,;:'\"()-?":
        table[c] = 3
    table[ord(" ")], table[ord("\n")], table[128:] = 5, 6, 7
    return table


def text_features(text: bytes, classes: np.ndarray) -> list[float]:
    """``FEATURES`` of one UTF-8 text; every share is 0 for an empty text."""
    n = max(1, len(text))
    raw = np.frombuffer(text, dtype=np.uint8)
    kinds = classes[raw]
    shares = np.bincount(kinds, minlength=8) / n
    letter = (kinds < 2) | (kinds == 7)
    mark = (kinds == 3) | (kinds == 4)
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    return [
        np.log1p(len(text)), *shares,
        float(np.count_nonzero(letter[:-1] & mark[1:])) / count, np.log1p(len(words)),
        (len(text) - text.count(b" ")) / count, len(set(words)) / count, len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines)), sum(len(w) < 3 for w in words) / count, text.count(b"|") / count,
        float(np.count_nonzero(raw[1:] == raw[:-1])) / n,
    ]


def _features(batches):
    classes = _byte_classes()
    for batch in batches:
        rows = [text_features(t.as_buffer().to_pybytes() if t.is_valid else b"", classes)
                for t in batch.column("text").cast(pa.large_binary())]
        flat = pa.array(np.array(rows, dtype=np.float32).ravel())
        offsets = pa.array(np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in batch.schema.names if c != "text"],
                                          pa.ListArray.from_arrays(offsets, flat)],
                                         [*[c for c in batch.schema.names if c != "text"], "features"])


@dataclass
class AdditiveModel:
    """Sum of one table per feature and one per pair of features, indexed by binned values."""

    edges: list[np.ndarray]
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _stump(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best two-leaf tree on binned sums of gradients ``g`` and weights ``h``: a value per bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    if not len(left_g):
        return np.full(len(g), g.sum() / (h.sum() + 1.0))
    cut = int(np.argmax(_gain(left_g, left_h) + _gain(right_g, right_h)))
    return np.where(np.arange(len(g)) <= cut, left_g[cut] / (left_h[cut] + 1), right_g[cut] / (right_h[cut] + 1))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cross of one cut per feature on a two-way table: its gain and a value per cell."""
    cg, ch = np.cumsum(np.cumsum(g, 0), 1), np.cumsum(np.cumsum(h, 0), 1)

    def corners(c):
        a = c[:-1, :-1]
        return a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a

    gs, hs = corners(cg), corners(ch)
    if not gs[0].size:
        return 0.0, np.zeros_like(g)
    gain = sum(_gain(a, b) for a, b in zip(gs, hs))
    r, c = np.unravel_index(int(np.argmax(gain)), gain.shape)
    leaf = [a[r, c] / (b[r, c] + 1.0) for a, b in zip(gs, hs)]
    low_r, low_c = (np.arange(n) <= k for n, k in zip(g.shape, (r, c)))
    values = np.where(low_r[:, None], np.where(low_c, leaf[0], leaf[1]), np.where(low_c, leaf[2], leaf[3]))
    return float(gain[r, c]), values


def fit_additive(x: np.ndarray, y: np.ndarray, rounds: int = 150, pairs: int = 8, rate: float = 0.15,
                 bins: int = 32) -> AdditiveModel:
    """Cyclic boosting: each round gives every feature one shallow tree on the current residuals.

    Each tree is added to its feature's lookup table. The ``pairs`` feature pairs with the
    largest gain on what is left then get tables of their own in the same way.
    """
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def sums(cell, size):
        p = 1.0 / (1.0 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            tree = rate * _stump(*sums(b[:, j], len(table)))
            table += tree
            total += tree[b[:, j]]

    def crossed(i, j):
        shape = (len(model.tables[i]), len(model.tables[j]))
        cell = b[:, i] * shape[1] + b[:, j]
        g, h = sums(cell, shape[0] * shape[1])
        return cell, *_quadrants(g.reshape(shape), h.reshape(shape))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda ij: -crossed(*ij)[1])[:pairs]
    for _ in range(rounds // 3):
        for i, j in ranked:
            cell, _, tree = crossed(i, j)
            tree = rate * tree
            model.pairs[i, j] = model.pairs.get((i, j), 0.0) + tree
            total += tree.ravel()[cell]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                        text_col: str = "text", max_rows: int = 40_000, usable: Column | None = None) -> AdditiveModel:
    """Fit the classifier on labelled documents.

    At most ``max_rows`` labelled documents are used, those with the smallest hashed identifiers,
    so the driver holds a bounded table of numbers and never a text. ``usable`` filters the
    labels first. Null labels are left out; several labels of one document are averaged. Labels
    of one kind only give a constant score, no labels at all a score of 0.5.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if usable is None else known.where(usable)
    sample = (known.groupBy(F.col(id_col).alias("id")).agg(F.round(F.avg(label_col)).cast("float").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
            .select("label", "text").mapInArrow(_features, "label float, features array<float>").toPandas())
    if rows.empty:
        return AdditiveModel([np.array([])] * len(FEATURES), 0.0, [np.zeros(1)] * len(FEATURES))
    return fit_additive(np.stack(rows["features"].to_numpy()).astype(float), rows["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``, the probability that a text is good. Null texts are scored as empty ones.

    Other columns stay; a column already named ``out`` is replaced. Tasks read one Arrow batch at
    a time and look values up in the model's tables.
    """
    rest = [c for c in docs.columns if c not in (text_col, out)]
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in (*rest, text_col))

    def scored(batches):
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(text_col)], ["text"])
            x = next(_features([texts])).column("features")
            x = x.values.to_numpy().reshape(-1, len(FEATURES)).astype(float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(x))], [*batch.schema.names, out])

    return docs.select(*rest, text_col).mapInArrow(scored, f"{kinds}, `{out}` double")


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out third's labels."""
    docs, labels = read_corpus(spark, root), read_corpus(spark, root, "labels")
    model = train_quality_model(docs, labels, usable=id_remainder("doc_id", 3) != 1)
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
