"""How text filters overlap: what each removes in every order, from a document-term matrix."""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import UPPER, materialise, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_BYTES = 4 << 20  # text counted with one local word list
FILTERS = "ABCDE"
MIN_WORDS = 200          # A: fewer words
MIN_DISTINCT_PCT = 50    # B: a smaller share of distinct words
MAX_CAPITALS_PCT = 3     # C: a larger share of A-Z
MARKS = "[#$%&*|]"       # D: any of these
FLAGS = ["too_short", "repetitive", "capitals", "marks", "copy"]  # of A to E


class _Codes(dict):
    """Words numbered as they come."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = len(self)
        return code


def _slices(sizes: np.ndarray):
    start, size = 0, 0
    for end, more in enumerate(sizes.tolist(), 1):
        size += more
        if size > SHARD_BYTES or end == len(sizes):
            yield start, end
            start, size = end, 0


def _count_words(batches):
    """Rows of the matrix under word numbers of their own shard, which lists its words."""
    shard = TaskContext.get().partitionId() << 33
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        for start, end in _slices(np.array([len(t) for t in texts])):
            codes, terms, counts, starts = _Codes(), [], [], [0]
            for text in texts[start:end]:
                words = text.split()
                found, n = np.unique(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)), return_counts=True)
                terms.append(found)
                counts.append(n.astype(np.int32))
                starts.append(starts[-1] + len(found))
            columns = {"shard": pa.scalar(shard, pa.int64()), "rows": batch.column("row")[start:end],
                       "starts": pa.array(starts, pa.int32()), "terms": pa.array(np.concatenate(terms)),
                       "counts": pa.array(np.concatenate(counts)), "words": pa.array(codes, pa.binary())}
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64())]
                + [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in list(columns.values())[1:]],
                list(columns))
            shard += 1


def term_matrix(docs: DataFrame, row: list[str], text_col: str = "text") -> DataFrame:
    """The sparse document-term matrix of a corpus, in compressed rows.

    Every distinct word (between ASCII white space, case kept) has one number in the whole corpus.
    A shard holds some documents: ``rows`` has their columns ``row``, and the row ``i`` of the
    matrix lies at ``starts[i]`` to ``starts[i + 1]`` of ``terms`` (word numbers) and ``counts``.

    Shards count words under numbers of their own first, so that a word travels once per shard and
    not once per document. A null text has no words.
    """
    kinds = ", ".join(f"`{c}`: {docs.select(c).schema[0].dataType.simpleString()}" for c in row)
    shards = materialise(
        docs.select(F.struct(*row).alias("row"), F.col(text_col).alias("text")).mapInArrow(
            _count_words, f"shard long, rows array<struct<{kinds}>>, starts array<int>, terms array<int>, "
                          "counts array<int>, words array<binary>"), "word-shards")
    words = shards.select("shard", F.posexplode("words").alias("code", "word"))
    dictionary = materialise(words.select("word").distinct()
                             .select("word", F.monotonically_increasing_id().alias("number")), "dictionary")
    numbers = (words.join(dictionary, "word").groupBy("shard")
               .agg(F.sort_array(F.collect_list(F.struct("code", "number")))["number"].alias("numbers")))
    return (shards.drop("words").join(numbers, "shard", "left")
            .select("shard", "rows", "starts", F.transform("terms", lambda t: F.col("numbers")[t]).alias("terms"), "counts"))


def _row_sizes(batches):
    """Row sums and numbers of filled cells of the matrix."""
    for batch in batches:
        rows, sums, filled = [], [], []
        for i in range(batch.num_rows):
            starts, counts = (batch.column(c)[i].values.to_numpy() for c in ("starts", "counts"))
            rows.append(batch.column("rows")[i].values)
            sums.append(np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[starts]))
            filled.append(np.diff(starts).astype(np.int64))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(rows), pa.array(np.concatenate(sums)),
                                              pa.array(np.concatenate(filled))], ["row", "n_words", "n_distinct"])


def document_sizes(matrix: DataFrame) -> DataFrame:
    """Words and distinct words of every document of a matrix, beside its own columns."""
    row = matrix.schema["rows"].dataType.elementType.simpleString()
    return (matrix.select("rows", "starts", "counts").mapInArrow(_row_sizes, f"row {row}, n_words long, n_distinct long")
            .select("row.*", "n_words", "n_distinct"))


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """Documents per part and set of failed filters: ``part``, ``failed`` (letters), ``n``, ``good``, ``toxic``.

    A text fails A with too few words, B with too few distinct ones, C with too many capitals, D by
    certain marks, and E if a row with a smaller identifier has the same text. A null text counts as
    empty, a null part as the empty string. Rows that repeat an identifier with one text are not
    copies of each other, and rows without identifier are copies of nothing and nothing's original.
    ``good`` and ``toxic`` count documents that any label row marks so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.char_length(text) - F.char_length(F.translate(text, UPPER, ""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha"),
                       (100 * capitals > MAX_CAPITALS_PCT * F.char_length(text)).alias("capitals"),
                       text.rlike(MARKS).alias("marks"), text.alias("text"))
    words = F.col("n_words")
    sized = document_sizes(term_matrix(rows, ["id", "part", "sha", "capitals", "marks"])).select(
        "id", "part", "sha", (words < MIN_WORDS).alias("too_short"),
        (100 * F.col("n_distinct") < MIN_DISTINCT_PCT * words).alias("repetitive"), "capitals", "marks")
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("bad"))
    # Equal texts share all flags but the last, so copies shrink to one row per part and label
    # before the least identifier among them is looked for.
    per_id = sized.groupBy(*sized.columns).agg(F.count("*").alias("n")).join(marked, "id", "left")
    same = ["sha", "part", *FLAGS[:4], "good", "bad"]
    groups = per_id.groupBy(*same).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.col("n"))), F.lit(0)).alias("known"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"))
    least = F.min("first.id").over(Window.partitionBy("sha"))
    original = F.when(F.col("first.id") == least, F.col("first.n")).otherwise(0)
    copies = groups.withColumn("copies", F.col("known") - original).select(
        "part", *FLAGS[:4], "good", "bad", F.explode(F.array(
            F.struct(F.lit(True).alias("copy"), F.col("copies").alias("n")),
            F.struct(F.lit(False).alias("copy"), (F.col("n") - F.col("copies")).alias("n")))).alias("_c")
    ).select("part", *FLAGS[:4], "good", "bad", "_c.*")
    failed = F.concat(*[F.when(F.col(flag), letter).otherwise("") for flag, letter in zip(FLAGS, FILTERS)])
    return copies.groupBy("part", failed.alias("failed")).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).alias("toxic"))


def audit_filter_orders(failed: DataFrame) -> DataFrame:
    """What every filter does at every place of all 120 orders, per part.

    ``kept`` and ``removed`` count documents after and at the step. Of those that fail the step's
    filter, ``redundant`` ones are gone before, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are removed documents with these labels. ``shapley`` adds up what the filter
    removes in all orders: a document that fails k filters meets each of them first in 120 / k.
    """
    orders = ["".join(order) for order in itertools.permutations(FILTERS)]
    steps = (failed.select("*", F.explode(F.split(F.lit(" ".join(orders)), " ")).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")))
    here = F.contains("failed", F.substr("filter_order", "step", F.lit(1)))
    gone = F.expr("translate(failed, left(filter_order, step - 1), '') <> failed")

    def total(what, when):
        return F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", ~gone & ~here).alias("kept"), total("n", ~gone & here).alias("removed"),
        total("n", gone & here).alias("redundant"), total("n", here & (F.length("failed") == 1)).alias("unique_fails"),
        total("good", ~gone & here).alias("good_lost"), total("toxic", ~gone & here).alias("toxic_lost"),
        F.coalesce(F.sum(F.when(here, F.col("n") * len(orders) / F.length("failed"))), F.lit(0)).cast("long").alias("shapley"))


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Interaction of the five filters per language over all documents."""
    return audit_filter_orders(failed_filters(read_corpus(spark, root), read_corpus(spark, root, "labels")))
