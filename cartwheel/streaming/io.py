"""Stream sources and exactly-once table sinks for micro-batches.

Sinks are written so that replaying a micro-batch after a failure changes nothing:

* ``BatchLog`` writes each batch's rows to its own ``batch_id=N`` folder, overwriting it on a
  replay; readers keep the latest row per key (used for running aggregates in update mode).
* ``insert_new_rows`` appends only rows whose key is not stored yet, so a replayed batch finds
  its rows already present (used for deduplicated tables).

Streams run with ``availableNow`` triggers against a checkpoint below the shared folder, so a
stopped job resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
        # commit only the changes of each micro-batch instead of a full snapshot
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a stream under a declared
    schema; ``max_files_per_trigger`` cuts a backlog into several micro-batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               output_mode: str = "update") -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` on rerun."""
    query = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


class BatchLog:
    """Per-batch folders of updated rows; replays overwrite their own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """The last written row per key (the current value of a running aggregate), picked by a
        ``max_by`` aggregate that combines map-side, however many batches updated a key."""
        log = spark.read.parquet(self.path)
        cols = [c for c in log.columns if c != "batch_id"]
        rest = [c for c in cols if c not in keys]
        last = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
        return last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def insert_new_rows(batch: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Append rows of ``batch`` whose key is not in the table at ``path`` (insert-if-absent).

    Rows sharing a key inside the batch are copies, so one is kept. When the table is
    partitioned, only the partitions present in the batch are read back for the check.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(list(keys))
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        if partition_by:
            touched = new.select(*partition_by).distinct()
            stored = stored.join(touched, list(partition_by), "left_semi")
        new = new.join(stored.select(*keys), list(keys), "left_anti")
    if partition_by:
        # adaptive rebalance: few files per partition value, and a hot value is split
        new = new.hint("rebalance", *partition_by)
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
