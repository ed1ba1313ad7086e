"""Likelihood of texts under a context-tree-weighting model of a corpus."""

from __future__ import annotations

import math
import sys
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import id_remainder, materialise, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH = 5        # bytes of context
EDGE = 0xFF      # before the first byte and after the last one; never part of UTF-8
CHUNK_BYTES = 24 << 20  # text that one task scores together
SUBTREE_KEYS = 200_000  # contexts weighed together, about; those after the same two bytes always are
SLICE = 1 << 20  # bytes turned into context keys or words at a time


# -- keys ----------------------------------------------------------------------------------
# A context key packs the preceding bytes, nearest first, and the byte itself in a positive
# integer, so contexts that share a suffix are neighbours. Words are negative hashes.

def _parts(texts: list[bytes]):
    """Lists of (text number, ``DEPTH`` bytes of context and the bytes to code), about ``SLICE`` long.

    A long text is cut into several parts, each with the bytes before it as context.
    """
    edge, found, size = bytes([EDGE]), [], 0
    for i, text in enumerate(texts):
        framed = edge * DEPTH + text + edge
        for start in range(0, len(text) + 1, SLICE):
            found.append((i, framed[start:start + DEPTH + SLICE]))
            size += len(found[-1][1])
            if size > SLICE:
                yield found
                found, size = [], 0
    if found:
        yield found


def _context_keys(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all coded bytes of the parts, and where each part starts."""
    raw = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64)
    keys = raw[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= raw[DEPTH - back:len(raw) - back] << (8 * (DEPTH + 1 - back))
    lengths = np.array([len(p) - DEPTH for p in parts])
    # positions whose context reaches over a part's start belong to the context of the next part
    starts = np.cumsum(lengths + DEPTH) - (lengths + DEPTH)
    keep = np.ones(len(keys), dtype=bool)
    for pad in range(DEPTH):
        keep[starts[1:] - DEPTH + pad] = False
    return keys[keep], np.cumsum(lengths) - lengths


def _word_key(word: bytes) -> int:
    return -(xxhash.xxh3_64_intdigest(word) >> 1) - 1


def _raw(group: pa.Table) -> list[bytes]:
    return [t or b"" for t in group.column("text").cast(pa.binary()).to_pylist()]


def _slices(texts: list[bytes]):
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size > SLICE or end == len(texts):
            yield slice(start, end)
            start, size = end, 0


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    k, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(k, kind="stable")
    k, n = k[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
    return k[first], np.add.reduceat(n, first)


def _sums(found) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of many (keys, counts) with the sums of their counts.

    What waits to be added never outgrows the sums so far by more than one item, so memory
    follows the distinct keys and not all that were found.
    """
    keys, counts, waiting = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    for key, count in found:
        keys.append(key)
        counts.append(count)
        waiting += len(key)
        if waiting > len(keys[0]):
            k, n = _added(keys, counts)
            keys, counts, waiting = [k], [n], 0
    return _added(keys, counts) if waiting else (keys[0], counts[0])


def _words_found(texts: list[bytes], training: np.ndarray):
    """Keys of the words and end marks of each slice, with their counts in the training texts."""
    for s in _slices(texts):
        words = Counter()
        for text, train in zip(texts[s], training[s]):
            found = text.lower().split()
            found.append(b"")
            words.update(found if train else dict.fromkeys(found, 0))
        yield np.fromiter(map(_word_key, words), np.int64, len(words)), np.fromiter(words.values(), np.int64, len(words))


def _contexts_found(texts: list[bytes], training: np.ndarray):
    """Keys of the contexts of each slice, with their counts in the training texts."""
    for train in (True, False):
        for parts in _parts([t for t, chosen in zip(texts, training) if chosen == train]):
            k, n = np.unique(_context_keys([part for _, part in parts])[0], return_counts=True)
            yield k, n * train


def _count_keys(group: pa.Table) -> pa.Table:
    """Distinct words and contexts of one chunk with their counts in its training texts."""
    texts, training = _raw(group), group.column("training").to_numpy()
    k, n = _sums(chain(_words_found(texts, training), _contexts_found(texts, training)))
    chunk = group.column("chunk")[0].as_py()
    return pa.table({"chunk": np.full(len(k), chunk, np.int32), "key": k, "n": n})


# -- the tree ------------------------------------------------------------------------------

def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for positive numbers: Stirling's series eight steps up."""
    steps = np.ones_like(x)
    for i in range(8):
        steps = steps * (x + i)
    z = x + 8
    return ((z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3)
            + 1 / (1260 * z**5) - np.log(steps))


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a series with so many zeros and ones."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi))


def _weighted(own: np.ndarray, below: np.ndarray) -> np.ndarray:
    """ln of the mean of a node's own estimate and the product of those below it."""
    return np.logaddexp(own, below) - math.log(2)


class _Level:
    """The nodes of one context depth for one bit of the byte."""

    def __init__(self, node: np.ndarray, bit: np.ndarray, n: np.ndarray):
        _, self.first, self.of = np.unique(node, return_index=True, return_inverse=True)
        self.ones = np.bincount(self.of, n * bit)
        self.n = np.bincount(self.of, n)
        self.own = kt_log(self.n - self.ones, self.ones)
        self.total = self.own


def _levels(key: np.ndarray, n: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, list[_Level]]:
    """Bit ``k`` of the byte, its node and the levels from depth 2 down, weighted from below."""
    byte = key & 255
    prefix, bit = (1 << k) | (byte >> (8 - k)), (byte >> (7 - k)) & 1
    levels = [_Level((key >> (8 * (DEPTH - d + 1))) << 8 | prefix, bit, n) for d in range(2, DEPTH + 1)]
    for upper, lower in zip(levels[-2::-1], levels[:0:-1]):
        below = np.bincount(upper.of[lower.first], lower.total, len(upper.n))
        upper.total = _weighted(upper.own, below)
    return prefix, bit, levels


def _summaries(group: pa.Table) -> pa.Table:
    """Counts and weighted probability of the depth-2 nodes of some pairs of preceding bytes."""
    key, n = group.column("key").to_numpy(), group.column("n").to_numpy()
    parts = []
    for k in range(8):
        prefix, _, levels = _levels(key, n, k)
        top = levels[0]
        parts.append((key[top.first] >> (8 * DEPTH), prefix[top.first], top.n - top.ones, top.ones, top.total))
    near, node, zeros, ones, total = (np.concatenate(p) for p in zip(*parts))
    return pa.table({"near": near.astype(np.int32), "node": node.astype(np.int32),
                     "zeros": zeros.astype(float), "ones": ones.astype(float), "total": total})


def _top_of_tree(rows: list) -> np.ndarray:
    """For each preceding byte and node: (mixed so far, weight left, value if nothing is below).

    ``rows`` are the depth-1 nodes, at most 256 x 255 of them.
    """
    zeros, ones, below = np.zeros((3, 256, 256))
    for r in rows:
        zeros[r["near"], r["node"]], ones[r["near"], r["node"]], below[r["near"], r["node"]] = r["zeros"], r["ones"], r["total"]
    own, n = kt_log(zeros, ones), zeros + ones
    total = _weighted(own, below)
    root_own = kt_log(zeros.sum(0), ones.sum(0))
    share = np.exp(root_own - math.log(2) - _weighted(root_own, total.sum(0)))
    p0 = (ones.sum(0) + 0.5) / (n.sum(0) + 1)
    p1, share1 = (ones + 0.5) / (n + 1), np.exp(own - math.log(2) - total)
    seen = n > 0
    mixed = share * p0 + np.where(seen, (1 - share) * share1 * p1, 0.0)
    left = np.where(seen, (1 - share) * (1 - share1), 0.0)
    return np.stack([mixed, left, np.where(seen, share * p0 + (1 - share) * p1, p0)])


def _byte_scores(top: np.ndarray):
    """log10 probability of every byte after its context, mixing all depths."""

    def scores(group: pa.Table) -> pa.Table:
        key, n = group.column("key").to_numpy(), group.column("n").to_numpy()
        value = np.zeros(len(key))
        for k in range(8):
            prefix, bit, levels = _levels(key, n, k)
            mixed, left, result = (part[key >> (8 * DEPTH), prefix] for part in top)
            for level in levels:
                p = ((level.ones + 0.5) / (level.n + 1))[level.of]
                share = np.exp(level.own - math.log(2) - level.total)[level.of]
                # the deepest context seen in training takes the weight that is left
                result = np.where(level.n[level.of] > 0, mixed + left * p, result)
                mixed, left = mixed + left * share * p, left * (1 - share)
            value += np.log10(np.where(bit == 1, result, 1 - result))
        return pa.table({"key": key, "value": value})

    return scores


# -- scoring -------------------------------------------------------------------------------

def _score_texts(tokens: int, vocabulary: int):
    def scored(group: pa.Table, values: pa.Table) -> pa.Table:
        key, value = values.column("key").to_numpy(), values.column("value").to_numpy()
        order = np.argsort(key)
        key, value = key[order], value[order]
        texts = _raw(group)
        word_key, word_count = _sums(_words_found(texts, group.column("training").to_numpy()))
        answered = np.searchsorted(word_key, key[:np.searchsorted(key, 0)])
        word_count[answered] = value[:len(answered)]
        base = np.log10((word_count + 1) / (tokens + vocabulary + 1))
        score = np.zeros(len(texts))
        for parts in _parts(texts):
            keys, starts = _context_keys([part for _, part in parts])
            np.add.at(score, [i for i, _ in parts], np.add.reduceat(value[np.searchsorted(key, keys)], starts))
        columns = [[], [], []]
        for s in _slices(texts):
            found = [text.lower().split() for text in texts[s]]
            distinct = {word: i for i, word in enumerate({b"", *(w for words in found for w in words)})}
            place = np.searchsorted(word_key, np.fromiter(map(_word_key, distinct), np.int64, len(distinct)))
            lengths = np.array([len(words) + 1 for words in found])
            for words in found:
                words.append(b"")
            of = place[np.fromiter((distinct[w] for words in found for w in words), np.int64, lengths.sum())]
            starts = np.cumsum(lengths) - lengths
            columns[0].append(np.add.reduceat(base[of], starts))
            columns[1].append(np.add.reduceat((word_count[of] > 0).astype(np.int64), starts))
            columns[2].append(lengths)
        base_score, n_known, n_tokens = (np.concatenate(c) for c in columns)
        return pa.table({"id": group.column("id"), "training": group.column("training"), "n_tokens": n_tokens,
                         "n_known": n_known, "base_score": base_score, "score": score,
                         "n_bytes": pa.array([len(t) for t in texts], pa.int64())})

    return scored


def score_likelihood(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text under a byte model learned from the rows where ``training`` holds.

    Context-tree weighting: each byte is eight yes-no choices, each choice has a
    Krichevsky-Trofimov estimate after every context of 0 to ``DEPTH`` preceding bytes, and a
    node weighs its own estimate against those of longer contexts by how well both would have
    coded the training texts. Choices that a long context never met fall back to shorter ones.

    Documents are dealt into chunks. A chunk lists its distinct contexts and words; Spark adds up
    the lists, weighs the tree below each pair of preceding bytes as a whole (a fixed
    small share of all contexts), and sends each chunk the values it asked for. Only the 65,280 nodes of the
    first two levels come to the driver.

    Returns ``id_col``, ``training``, ``n_tokens`` (words between ASCII white space, A-Z
    lower-cased, and an end mark), ``n_known`` (those found in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one word frequencies), ``score`` (log10 probability
    of the text and its end by the model) and ``bits_per_byte`` (its code length; the end counts
    as a byte). A null text counts as empty. Repeated rows are scored, and learned from, once each.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(1, -(-size // CHUNK_BYTES))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
                       F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).cast("int").alias("chunk"))
    kind = dict(rows.dtypes)["id"]
    asked = materialise(rows.groupBy("chunk").applyInArrow(_count_keys, "chunk int, key long, n long"), "context-counts")
    counts = materialise(asked.groupBy("key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("key < 0")
    seen = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    contexts = counts.where("key >= 0")
    subtrees = max(1, contexts.count() // SUBTREE_KEYS)
    two_bytes = F.shiftright("key", 8 * (DEPTH - 1))
    contexts = contexts.groupBy(F.pmod(F.xxhash64(two_bytes), F.lit(subtrees)).alias("subtree"))
    summaries = contexts.applyInArrow(_summaries, "near int, node int, zeros double, ones double, total double")
    top = _top_of_tree(summaries.groupBy("near", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "total")]).collect())
    values = contexts.applyInArrow(_byte_scores(top), "key long, value double").union(words.select("key", F.col("n").cast("double")))
    # A chunk has counted its own words, so only words that others have too need an answer.
    answers = (asked.join(values, "key").where((F.col("key") >= 0) | (F.col("value") > F.col("n")))
               .select("chunk", "key", "value"))
    scored = (rows.groupBy("chunk").cogroup(answers.groupBy("chunk"))
              .applyInArrow(_score_texts(seen["tokens"], seen["words"]),
                            f"id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, n_bytes long"))
    return scored.select(F.col("id").alias(id_col), "training", "n_tokens", "n_known",
                         F.lit(seen["tokens"]).cast("long").alias("train_tokens"), "base_score", "score",
                         (-F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def text_likelihood_job(spark: SparkSession, root: str) -> DataFrame:
    """Word-frequency and context-tree scores of every document; a seventh is held out."""
    scored = score_likelihood(read_corpus(spark, root), F.coalesce(id_remainder("doc_id", 7) != 2, F.lit(True)))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")
