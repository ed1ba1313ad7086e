"""Shuffling a corpus into training shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import read_corpus
from cartwheel.session import result_dir
from cartwheel.sources.tables import table_path

ROW_BYTES = 8  # counted for each record besides its text


def _draw(key: Column, seed: int, shard: Column) -> Column:
    return F.xxhash64(F.lit(seed), shard, key)


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with the key is highest.

    Only the key and the number of shards decide. With one more shard, a record either stays
    or moves into the new shard.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda s: F.struct(_draw(key, seed, s).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def grown_shard(key: Column, shard: Column, shards: int, seed: int = 0) -> Column:
    """The record's shard once there is one more than ``shards``."""
    new = F.lit(shards)
    return F.when(_draw(key, seed, new) >= _draw(key, seed, shard), new).otherwise(shard)


def _size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def shuffle_into_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                        seed: int = 0, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Two-pass external shuffle of whole records into ``shards`` shards.

    First pass: seeded hashes scatter records over shards (``shard_of``) and, inside each shard,
    over enough buckets that one holds about ``bucket_bytes`` of text. Second pass: each bucket
    is shuffled in memory (``shuffle`` is Spark's seeded Fisher-Yates) and takes its place in
    the shard's gapless order. Records are sorted before the in-memory step, so a task that is
    run again gives the same order.

    Returns ``record`` (a struct of all input columns, so that no name can clash), ``size``
    (UTF-8 bytes of the text plus 8), ``shard``, ``slot`` (position in the shard from 0) and
    ``grown_shard`` (the shard with one more shard in place). Null texts have no bytes; records
    with a null identifier share one shard; repeated rows all stay.
    """
    size = _size(F.col(text_col))
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / (shards * bucket_bytes)))
    key = F.col(id_col)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), size.alias("size"),
                       key.alias("key"), shard_of(key, shards, seed).alias("shard"),
                       F.xxhash64(F.lit(seed + 1), key, F.col(text_col)).alias("mix"))
    rows = rows.withColumn("bucket", F.pmod("mix", F.lit(buckets)).cast("int"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    shuffled = (rows.repartition(shards * buckets, "shard", "bucket")
                .sortWithinPartitions("shard", "bucket", "mix", "key")
                .groupBy("shard", "bucket")
                .agg(F.shuffle(F.collect_list(F.struct("record", "size", "key")), seed).alias("rows")))
    return (shuffled.join(offsets, ["shard", "bucket"])
            .select("shard", "offset", F.posexplode("rows").alias("at", "row"))
            .select("row.record", "row.size", "shard", (F.col("offset") + F.col("at")).alias("slot"),
                    grown_shard(F.col("row.key"), F.col("shard"), shards, seed).alias("grown_shard")))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` as one folder per shard.

    Each file holds whole buckets with their records in slot order.
    """
    (shuffled.select("shard", "slot", "record").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_assignment_job(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Write the shards; shard and slot of every written document, with its size and the CRC-32 of its text."""
    shuffled = shuffle_into_shards(read_corpus(spark, root), shards)
    path = f"{result_dir(spark, 'training_shards', table_path(root, 'documents'))}/shards"
    write_shards(shuffled, path)
    written = spark.read.schema(shuffled.select("slot", "record", "shard").schema).parquet(path)
    doc_id, text = F.col("record.doc_id"), F.col("record.text")
    return written.select(
        doc_id.alias("doc_id"), _size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", grown_shard(doc_id, F.col("shard"), shards).alias("grown_shard"))
