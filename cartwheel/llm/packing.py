"""Packing texts of similar length into training batches with little padding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import read_corpus
from cartwheel.operators.ranking import position_in_group

WORD = r"[^\x20\x09-\x0D]+"


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` length ranges with the least padding in total.

    Dynamic programming over the histogram: the cheapest way to cover the lengths up to j with
    k ranges ends in a range (i, j], padded to length j, after the cheapest way to cover the
    lengths up to i with k - 1.
    """
    order = np.argsort(lengths)
    sizes = np.asarray(lengths, dtype=float)[order]
    seen = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=float)[order])])
    n = len(sizes)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        longer, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for j in range(1, n + 1):
            total = cost[:j] + sizes[j - 1] * (seen[j] - seen[:j])
            cut[j] = int(np.argmin(total))
            longer[j] = total[cut[j]]
        cost = longer
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(int(sizes[j - 1]))
            j = cut[j]
    return ends[::-1]


def word_count(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(WORD))


def pack_batches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = 2048,
                 buckets: int = 12, batch_tokens: int = 32768) -> DataFrame:
    """Assign every piece of text to a length bucket and a token-budget batch.

    Tokens are words between white space and one end mark per text. Texts longer than
    ``max_length`` are cut into consecutive pieces of that length, so no word is lost and the
    histogram, which alone comes to the driver, has at most ``max_length`` rows. Dynamic
    programming picks the ``buckets`` bucket lengths with the least padding. Inside a bucket,
    pieces take gapless positions in hash order, and every ``batch_tokens // bucket_length``
    of them (one at least) form a batch: a full batch fits the budget when padded.

    Returns ``id_col``, ``piece`` (from 0), ``text`` (of the piece), ``n_tokens``,
    ``bucket_length``, ``batch`` and ``slot`` (both from 0; batches count per bucket). A null or
    empty text is one piece with only the end mark. Repeated rows are packed once each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       (word_count(text) + 1).cast("int").alias("n"))
    last = F.pmod(F.col("n") - 1, F.lit(max_length)) + 1  # tokens in the last piece
    histogram = (rows.groupBy(last.alias("length"))
                 .agg(F.count("*").alias("texts"), F.sum(F.ceil(F.col("n") / max_length) - 1).alias("full")).collect())
    counts = {r["length"]: r["texts"] for r in histogram}
    counts[max_length] = counts.get(max_length, 0) + sum(r["full"] for r in histogram)
    counts = {length: n for length, n in counts.items() if n}
    ends = best_boundaries(list(counts), list(counts.values()), buckets) or [max_length]

    # A word keeps the white space before it, and the last word that after it.
    units = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+$)?"), F.lit(0))
    pieces = F.when(F.col("n") <= max_length, F.array("text")).otherwise(F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("n") / max_length).cast("int") - 1),
        lambda k: F.array_join(F.slice(F.col("units"), k * max_length + 1, max_length), "")))
    cut = (rows.withColumn("units", F.when(F.col("n") > max_length, units))
           .select("id", "n", F.posexplode(pieces).alias("piece", "text"))
           .withColumn("n_tokens", F.least(F.lit(max_length), F.col("n") - F.col("piece") * max_length)))
    bucket = F.lit(ends[-1])
    for end in reversed(ends[:-1]):
        bucket = F.when(F.col("n_tokens") <= end, end).otherwise(bucket)
    spread = F.pmod(F.xxhash64("id", "piece", F.length("text")), F.lit(1 << 32))
    placed = position_in_group(cut.withColumn("bucket_length", bucket).withColumn("spread", spread),
                               ["bucket_length"], "spread", "id", bucket_bits=8)
    size = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length"))).cast("long")
    return placed.select(F.col("id").alias(id_col), "piece", "text", "n_tokens", "bucket_length",
                         F.floor(F.col("position") / size).alias("batch"), (F.col("position") % size).alias("slot"))


def length_packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its bucket, batch and slot."""
    return pack_batches(read_corpus(spark, root))
