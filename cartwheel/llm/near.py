"""Near-duplicate removal by MinHash signatures, banding and exact verification."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import materialise, read_corpus
from cartwheel.llm.components import connected_components
from cartwheel.llm.ngram_join import count_shingles, frequencies, link_texts
from cartwheel.llm.shingles import WordHashes, sent_if_small, shingle_hashes, similar_pairs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 40 bands of 6 minima miss a pair at similarity 0.8 with probability 5e-6.
BANDS, ROWS = 40, 6
# Share of equal minima below which a pair is not worth an exact comparison, as a distance from
# the threshold: five standard deviations of the estimate from 240 minima.
MARGIN = 0.13


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of the universal hashes h(x) = a * x + b modulo 2^32."""
    rng = np.random.default_rng(20)
    return (rng.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32))


def minima(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The least value of every hash over the set."""
    a, b = family
    least = np.full(len(a), 2**32 - 1, dtype=np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(x), 1024):
        np.minimum(least, (x[start:start + 1024] * a + b).min(axis=1), out=least)
    return least


def _sketch(width: int):
    family = _hash_family()
    weights = np.random.default_rng(21).integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            n, digest, bands, signatures = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), width, hashes)
                least = minima(shingles, family)
                keys = ((least.reshape(BANDS, ROWS) + np.uint64(1)) * weights).sum(axis=1, dtype=np.uint64)
                n.append(len(shingles))
                digest.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append((keys ^ keys >> np.uint64(31)).view(np.int64) if len(shingles) else np.empty(0, np.int64))
                signatures.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("mark"), pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["id", "mark", "n", "digest", "bands", "minima"])

    return sketch


def _promising(least: float):
    """Pairs whose share of equal minima reaches ``least``."""

    def promising(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("minima_a", "minima_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    return promising


def _link(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all rows, the classes of equal shingle sets, and links (a, b) between class keys.

    A row is known by its identifier and the hash of its text (``id``, ``mark``), a class by the
    least of its rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    sketches = materialise(rows.mapInArrow(
        _sketch(width), "id long, mark long, n long, digest binary, bands array<long>, minima binary"), "sketches")
    usable = sketches.where("n > 0 AND id IS NOT NULL")
    classes = materialise(usable.groupBy("digest").agg(F.min(F.struct("id", "mark")).alias("head"))
                          .select("digest", "head.*", F.monotonically_increasing_id().alias("key")), "classes")
    keys = classes.select("id", "mark", "key")
    heads = materialise(usable.select("id", "mark", "bands", "minima").join(keys, ["id", "mark"]).dropDuplicates(["key"])
                        .select("key", "bands", "minima"), "class-sketches")
    banded = heads.select("key", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.min("key").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    met = materialise(banded.join(crowded, "band"), "buckets")
    pairs = met.where("key <> pivot").select(F.col("pivot").alias("a"), F.col("key").alias("b")).distinct()
    signatures = heads.select("key", "minima")
    likely = materialise(
        pairs.join(signatures.withColumnsRenamed({"key": "a", "minima": "minima_a"}), "a")
        .join(signatures.withColumnsRenamed({"key": "b", "minima": "minima_b"}), "b")
        .select("a", "b", "minima_a", "minima_b").mapInArrow(_promising(percent / 100 - MARGIN), "a long, b long"),
        "likely-pairs")
    texts = rows.join(sent_if_small(keys), ["id", "mark"]).select("key", "text")
    links = similar_pairs(likely, texts, width, percent)
    placed = (met.where("size > 2").select("band", "key")
              .join(connected_components(links), F.col("key") == F.col("node"), "left")
              .select("band", "key", F.coalesce("component", "key").alias("component")))
    still_open = placed.groupBy("band").agg((F.min("component") != F.max("component")).alias("open")).where("open")
    left = materialise(placed.join(still_open, "band", "left_semi").select("key").distinct(), "open-classes")
    rest = rows.join(sent_if_small(keys.join(left, "key")), ["id", "mark"])
    frequency = frequencies(count_shingles(rest, width))
    return sketches, classes, links.union(link_texts(rest.select("key", "text"), frequency, 0, width, percent))


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """Link texts whose word shingles overlap by at least ``percent`` and group what is linked.

    Texts with equal sets form one class. Classes that share a band of minima meet in a bucket,
    which never makes all its pairs: its first member is compared with the others, and links join
    components. The members of buckets that then still hold several components are joined on their
    rarest shingles, which finds every link that is left among them.

    Returns ``id_col`` (a long), ``n_shingles``, ``component_id`` (the smallest identifier
    reachable over links) and ``kept`` (whether the row has it), one row per input row. Texts
    without words, or null, have no shingles and no links. Rows with a null identifier are not
    compared and stay, with a null component. Rows that repeat an identifier share its links.
    """
    sketches, classes, links = _link(docs, id_col, text_col, width, percent)
    ids = classes.select("key", "id")
    linked = (links.join(ids.withColumnsRenamed({"key": "a", "id": "id_a"}), "a")
              .join(ids.withColumnsRenamed({"key": "b", "id": "id_b"}), "b").select("id_a", "id_b"))
    same = (sketches.where("n > 0 AND id IS NOT NULL").select("id", "digest")
            .join(classes.select("digest", F.col("id").alias("head")), "digest").select("id", "head").distinct())
    components = connected_components(linked.union(same).toDF("a", "b"))
    return (sketches.select("id", "n").join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """The rows that stay, with all their columns: one text of each group of linked texts.

    The text with the smallest identifier stays. Here an identifier links nothing, so that of two
    different texts under one identifier the one that nothing resembles stays. Rows without
    identifier or words stay, and so do rows that repeat one that stays.
    """
    sketches, classes, links = _link(docs, id_col, text_col, width, percent)
    groups = classes.join(connected_components(links), F.col("key") == F.col("node"), "left").select(
        "digest", "id", "mark", F.coalesce("component", "key").alias("component"))
    stays = groups.groupBy("component").agg(F.min(F.struct("id", "mark")).alias("stays"))
    gone = (sketches.where("n > 0 AND id IS NOT NULL").select("id", "mark", "digest")
            .join(groups.join(stays, "component").select("digest", "stays"), "digest")
            .where(F.struct("id", "mark") != F.col("stays")).select("id", "mark").distinct())
    gone = sent_if_small(materialise(gone, "near-copies"))
    same = (docs[id_col].cast("long") == gone["id"]) & (F.xxhash64(docs[text_col]) == gone["mark"])
    return docs.join(gone, same, "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by pairs of words."""
    return find_near_duplicates(read_corpus(spark, root), width=2)
