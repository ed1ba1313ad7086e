"""From raw documents to packed training batches.

Each stage takes (spark, docs, tables) and returns the documents that go on; the last returns the
packed pieces. ``tables`` is the folder that also holds the quality labels. A stage's result is
written as Parquet before the next one reads it, so a failed stage is run again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import free_name, materialise, read_corpus
from cartwheel.llm.credentials import mask_credentials
from cartwheel.llm.exact import drop_equal_texts
from cartwheel.llm.near import drop_near_duplicates
from cartwheel.llm.packing import pack_batches
from cartwheel.llm.quality import score_quality, train_quality_model


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on all labels, rates below one half."""
    model = train_quality_model(docs, read_corpus(spark, tables, "labels"))
    score = free_name(docs, "_score")
    return score_quality(docs, model, out=score).where(F.col(score) >= 0.5).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of those with the same text."""
    return drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group linked by 80% of equal five-word shingles."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    return mask_credentials(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents with their length bucket, batch and slot."""
    return pack_batches(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``."""
    docs = read_corpus(spark, tables)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
