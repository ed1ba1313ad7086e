"""Word shingles of texts as sorted hashes, and their exact comparison."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import materialise

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REMEMBERED = 400_000   # word hashes kept by a task
PARITY_BITS = 4096
SMALL_TABLE = 1_000_000  # up to so many keys (16 MB) are sent to every executor


class WordHashes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) >> 1
        return value


def shingle_hashes(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; of all words if fewer.

    Words stand between ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(h))
    mixed = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for j in range(width):
        mixed = (mixed ^ h[j:len(h) - width + 1 + j]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _shingle_sets(width: int):
    def sets(batches):
        hashes = WordHashes()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([shingle_hashes(t.as_py(), width, hashes).tobytes()
                                                for t in batch.column("text")], pa.binary())], ["key", "shingles"])

    return sets


def _parities(width: int):
    """Size of each set, and for each of 4096 cells whether it holds an odd number of shingles."""

    def parities(batches):
        hashes = WordHashes()
        for batch in batches:
            n, bits = [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), width, hashes)
                cells = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS)
                n.append(len(shingles))
                bits.append(np.packbits((cells & 1).astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), pa.array(bits, pa.binary())],
                                             ["key", "n", "bits"])

    return parities


def _possible(percent: int):
    """Pairs that may be similar: every cell of different parity holds a shingle that only one set has."""

    def possible(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("bits_a", "bits_b"))
                both = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
                needed = -(-both * percent // (100 + percent))
                apart = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
                yield batch.select(["a", "b"]).filter(pa.array(apart <= both - 2 * needed))

    return possible


def _similar(percent: int):
    """Pairs with 100 * intersection >= percent * union, on the full sets."""

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                common = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return similar


def sent_if_small(keys: DataFrame) -> DataFrame:
    """A table of keys for a join: sent to every executor after counting its rows, else shuffled."""
    return F.broadcast(keys) if keys.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE else keys


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (a, b) with the values of both keys, named with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(values.toDF(*[side if c == "key" else f"{c}_{side}" for c in values.columns]), side)
    return pairs


def _paired(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    keys = materialise(pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct(), "paired-texts")
    return texts.join(sent_if_small(keys), "key", "left_semi")


def similar_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of keys whose texts share ``percent`` of their shingles, compared on full sets.

    ``texts`` has ``key`` and ``text``. Only texts that occur in a pair are cut into shingles. Most
    pairs that are not similar show it by 512 bytes of parities, so their sets are not sent about.
    """
    parities = _paired(pairs, texts).mapInArrow(_parities(width), "key long, n long, bits binary")
    possible = materialise(_with_both(pairs, materialise(parities, "parities"))
                           .select("a", "b", "n_a", "n_b", "bits_a", "bits_b")
                           .mapInArrow(_possible(percent), "a long, b long"), "possible-pairs")
    sets = materialise(_paired(possible, texts).mapInArrow(_shingle_sets(width), "key long, shingles binary"), "shingle-sets")
    return materialise(_with_both(possible, sets).select("a", "b", "shingles_a", "shingles_b")
                       .mapInArrow(_similar(percent), "a long, b long"), "similar-pairs")
