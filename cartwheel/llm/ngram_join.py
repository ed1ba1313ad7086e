"""Similarity join of texts on shared runs of words, with small and large sets joined differently."""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import materialise, read_corpus
from cartwheel.llm.components import connected_components
from cartwheel.llm.shingles import WordHashes, sent_if_small, shingle_hashes, similar_pairs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_BITS, SLICE = 20, 4096  # shingle frequencies are counted in 2^20 buckets, sent in slices
LARGEST_SMALL_SET = 40         # above, subsets are never the cheaper way
SCAN_COST = 8                  # reading and comparing an entry of an inverted list, in subsets


# -- what a pair must share --------------------------------------------------------------------

def least_overlap(x: int, y: int, percent: int) -> int:
    """Shingles that sets of ``x`` and ``y`` shingles share at least, to be similar."""
    return -(-(x + y) * percent // (100 + percent))


def subset_sizes(n: int, percent: int) -> list[int]:
    """The overlaps that a set of ``n`` shingles may need with its partners."""
    partners = range(-(-n * percent // 100), n * 100 // percent + 1)
    return sorted({c for c in (least_overlap(n, y, percent) for y in partners) if c <= n})


def list_length(n: int, percent: int) -> int:
    """How many of its rarest shingles a set must be found by."""
    return n - -(-n * percent // 100) + 1


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest set size whose subsets are enumerated, with the least total cost.

    ``sizes`` counts the sets of each size. A smaller set costs one step per subset, a larger one
    ``SCAN_COST`` steps per inverted list it is in.
    """
    def saved(n: int) -> int:
        subsets = sum(math.comb(n, c) for c in subset_sizes(n, percent))
        return sizes.get(n, 0) * (list_length(n, percent) * SCAN_COST - subsets)

    gains = list(itertools.accumulate((saved(n) for n in range(1, LARGEST_SMALL_SET + 1)), initial=0))
    return gains.index(max(gains))


# -- passes over the texts ---------------------------------------------------------------------

def _digests(width: int):
    """Size and digest of each set; at the end, how many sets of this partition hold the shingles of each bucket."""

    def digests(batches):
        hashes, counts = WordHashes(), np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        names = ["id", "mark", "n", "digest", "slice", "counts"]
        for batch in batches:
            n, digest = [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), width, hashes)
                n.append(len(shingles))
                digest.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                np.add.at(counts, (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(n, pa.int64()),
                                              pa.array(digest, pa.binary()), pa.nulls(len(n), pa.int32()),
                                              pa.nulls(len(n), pa.binary())], names)
        used = [i for i, part in enumerate(counts.reshape(-1, SLICE)) if part.any()]
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(used), pa.binary()), pa.array(used, pa.int32()),
             pa.array([counts[i * SLICE:(i + 1) * SLICE].tobytes() for i in used], pa.binary())], names)

    return digests


def _added_slices(batches):
    """Slices of frequencies, added up as they arrive."""
    total = {}
    for batch in batches:
        for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            total[i] = total.get(i, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                     ["slice", "counts"])


def count_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Size and digest of the shingles of each text (``id``, ``mark``, ``text``), and slices of their frequencies."""
    return materialise(rows.select("id", "mark", "text").mapInArrow(
        _digests(width), "id long, mark long, n long, digest binary, slice int, counts binary"), "shingle-digests")


def frequencies(read: DataFrame) -> np.ndarray:
    """Half powers of two that tell how frequent the shingles of each bucket are: one byte for each of 2^20 buckets."""
    slices = (read.where("slice IS NOT NULL").select("slice", "counts").repartition("slice")
              .mapInArrow(_added_slices, "slice int, counts binary"))
    counts = np.zeros((1 << BUCKET_BITS) // SLICE * SLICE)
    for row in slices.collect():
        counts[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], np.int64)
    return (2 * np.log2(counts + 1)).astype(np.uint8)


def _entries(width: int, percent: int, frequency: np.ndarray, boundary: int):
    """The lists that each text is in: subsets of small sets (place below 0), rarest shingles of large ones."""
    left_out = {(n, c): np.array(list(itertools.combinations(range(n), n - c)), dtype=np.int64).reshape(math.comb(n, c), n - c)
                for n in range(1, boundary + 1) for c in subset_sizes(n, percent)}
    first_listed = -(-(boundary + 1) * percent // 100)

    def entries(batches):
        hashes = WordHashes()
        for batch in batches:
            n, lists, places = [], [], []
            for text in batch.column("text"):
                shingles, found, at = shingle_hashes(text.as_py(), width, hashes), [], []
                size = len(shingles)
                if 0 < size <= boundary:
                    for c in subset_sizes(size, percent):
                        keys = shingles.sum() - shingles[left_out[size, c]].sum(axis=1, dtype=np.uint64)
                        found.append((keys ^ np.uint64(c)) * np.uint64(0x9E3779B97F4A7C15))
                        at.append(np.full(len(keys), -c))
                if size >= max(1, first_listed):
                    rare = np.argsort(frequency[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)], kind="stable")
                    found.append(shingles[rare[:list_length(size, percent)]])
                    at.append(np.arange(len(found[-1])))
                n.append(size)
                lists.append(np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64))
                places.append(np.concatenate(at) if at else np.empty(0, np.int64))
            starts = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
            if lists:
                inner = pa.StructArray.from_arrays([pa.array(np.concatenate(lists)),
                                                    pa.array(np.concatenate(places).astype(np.int32))], ["list", "place"])
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int32()),
                                                  pa.ListArray.from_arrays(starts, inner)], ["key", "n", "entries"])

    return entries


# -- the join ----------------------------------------------------------------------------------

def _may_be_similar(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether a pair that meets in a list can share enough.

    In a list of a subset, the subset itself must be enough. In one of a rare shingle, what both sets
    hold from there on must be: a similar pair passes in the list of its first common shingle.
    """
    needed = F.floor(((n + other_n) * percent + (99 + percent)) / (100 + percent))  # as least_overlap
    return F.when(place < 0, needed <= -place).otherwise((n - place >= needed) & (other_n - other_place >= needed))


def link_texts(texts: DataFrame, frequency: np.ndarray, boundary: int, width: int, percent: int) -> DataFrame:
    """Links (a, b) between similar texts that connect all that similarity connects.

    ``texts`` has ``key`` and ``text``, one key for each set of shingles. Every similar pair meets in a
    list. A list first compares all its members with one of them, the one that the rest most
    likely derives from. Members that this leaves apart from the list's largest component are then
    compared with every member they may be similar to, so no connection is lost.
    """
    entries = (texts.mapInArrow(_entries(width, percent, frequency, boundary),
                                "key long, n int, entries array<struct<list: long, place: int>>")
               .select("key", "n", F.inline("entries")))
    whole = Window.partitionBy("list")
    lists = materialise(entries.select("*", F.min(F.struct("place", "n", "key")).over(whole).alias("pivot"),
                                       F.count("*").over(whole).alias("size")).where("size > 1")
                        .dropDuplicates(["list", "key"]), "inverted-lists")
    col = F.col
    first = lists.where((col("key") != col("pivot.key"))
                        & _may_be_similar(col("n"), col("place"), col("pivot.n"), col("pivot.place"), percent))
    pairs = materialise(first.select(F.least("key", "pivot.key").alias("a"), F.greatest("key", "pivot.key").alias("b"))
                        .distinct(), "pairs")
    links = similar_pairs(pairs, texts, width, percent)
    components = connected_components(links)
    # A subset's list is done: what its smallest set cannot be linked to, no other can.
    placed = (lists.where("place >= 0 AND size > 2").select("list", "key", "n", "place")
              .join(components, col("key") == col("node"), "left")
              .select("list", "key", "n", "place", F.coalesce("component", "key").alias("component")))
    placed = materialise(placed, "placed-entries")
    sizes = placed.groupBy("list", "component").agg(F.count("*").alias("size"))
    main = (sizes.groupBy("list").agg(F.max(F.struct("size", "component"))["component"].alias("main"),
                                      F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    apart = placed.join(main, "list").where("component <> main")
    others = placed.select("list", *[col(c).alias(f"other_{c}") for c in ("key", "n", "place", "component")])
    more = (apart.join(others, "list").where(
        (col("component") != col("other_component"))
        & _may_be_similar(col("n"), col("place"), col("other_n"), col("other_place"), percent))
        .select(F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b")).distinct())
    more = materialise(more.join(pairs, ["a", "b"], "left_anti"), "more-pairs")
    return links.union(similar_pairs(more, texts, width, percent))


def join_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                       percent: int = 85) -> DataFrame:
    """Group texts that are linked by sharing ``percent`` of their word shingles.

    Texts with equal shingles form one class, and classes are joined. Small sets enumerate the
    subsets that a similar partner must share, so partners meet under an equal subset. Large sets
    stand in the inverted lists of their rarest shingles. The boundary between both is the size
    with the least total cost for the corpus at hand.

    Returns ``id_col`` (a long), ``n_shingles`` and ``component_id``, the smallest identifier
    reachable over links, one row per input row. Texts without words, or null, have no shingles and
    no links. Rows with a null identifier are linked with nothing. Rows that repeat an identifier
    share its links.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    read = count_shingles(rows, width)
    sets = read.where("slice IS NULL").select("id", "mark", "n", "digest")
    usable = sets.where("n > 0 AND id IS NOT NULL")
    classes = materialise(usable.groupBy("digest").agg(F.min(F.struct("id", "mark")).alias("head"), F.first("n").alias("n"))
                          .select("digest", "head.*", "n", F.monotonically_increasing_id().alias("key")), "classes")
    sizes = {r["n"]: r["count"] for r in classes.where(F.col("n") <= LARGEST_SMALL_SET).groupBy("n").count().collect()}
    heads = sent_if_small(classes.select("id", "mark", "key"))
    links = link_texts(rows.join(heads, ["id", "mark"]).select("key", "text"), frequencies(read),
                       choose_boundary(sizes, percent), width, percent)
    ids = classes.select("key", "id")
    linked = (links.join(ids.withColumnsRenamed({"key": "a", "id": "id_a"}), "a")
              .join(ids.withColumnsRenamed({"key": "b", "id": "id_b"}), "b").select("id_a", "id_b"))
    same = usable.join(classes.select("digest", F.col("id").alias("head")), "digest").select("id", "head").distinct()
    components = connected_components(linked.union(same).toDF("a", "b"))
    return (sets.join(components, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))


def similar_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return join_similar_texts(read_corpus(spark, root))
