"""Exact duplicate removal by sorting the corpus by content."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import free_name, materialise, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX = 32  # leading characters that steer a text to its range, before its hash


def _number_runs(batches):
    """Number runs of equal neighbours in one sorted range.

    Holds one batch and the text before it. The text itself is passed on only for the first and
    the last run, which may go on in a neighbouring range.
    """
    base = TaskContext.get().partitionId() << 33
    run, previous, last_id, last_sha = -1, None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, sha, text = (batch.column(c) for c in ("id", "sha", "text"))
        new = np.ones(len(text), dtype=bool)
        new[0] = previous is None or text[0].as_py() != previous
        if len(text) > 1:
            new[1:] = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        again = np.zeros(len(text), dtype=bool)
        for i in np.flatnonzero(~new):
            again[i] = ids[i].as_py() == (ids[i - 1].as_py() if i else last_id)
        edge = pa.nulls(len(text), pa.string())
        if run < 0:
            edge = pa.concat_arrays([text.slice(0, 1).cast(pa.string()), edge.slice(1)])
        yield pa.RecordBatch.from_arrays(
            [ids, sha, pa.array(runs + base), pa.array(again), edge], ["id", "sha", "run", "again", "edge"])
        run, previous = int(runs[-1]), text[-1].as_py()
        last_id, last_sha = ids[-1].as_py(), sha[-1].as_py()
    if run > 0:
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, ids.type), pa.array([last_sha], sha.type), pa.array([run + base]), pa.array([None], pa.bool_()),
             pa.array([previous], pa.string())], ["id", "sha", "run", "again", "edge"])


def find_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise=lambda text: text) -> DataFrame:
    """Group rows with equal texts and say which row of each group stays.

    Spark samples splitters and range-partitions the corpus by (leading characters, SHA-256,
    identifier), then sorts each range on disk, so equal texts are neighbours and a large group
    spreads over ranges. One pass compares each text in full with the one before it. Runs that
    touch the end of a range are joined with their other parts by their text.

    ``normalise`` maps the text column before the comparison; ``keep`` is "smallest" or
    "largest" and picks the identifier that stays. Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the normalised text) for
    each input row. A null text counts as empty. Exactly one row of a group is kept, also where
    rows repeat an identifier. A null identifier stays only if its group has no other.
    """
    text = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .withColumn("sha", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
            .withColumn("head", F.substring("text", 1, PREFIX)))
    kind = dict(rows.dtypes)["id"]
    runs = (rows.repartitionByRange("head", "sha", "id").sortWithinPartitions("head", "sha", "text", "id")
            .select("id", "sha", "text")
            .mapInArrow(_number_runs, f"id {kind}, sha binary, run long, again boolean, edge string"))
    runs = materialise(runs, "text-runs")
    edges = runs.where("edge IS NOT NULL").select("sha", "edge", "run").distinct()
    first = edges.groupBy("sha", "edge").agg(F.min("run").alias("first_run"))
    joined = (edges.join(first, ["sha", "edge"]).where("run <> first_run").select("run", "first_run").distinct())
    rows = (runs.where("again IS NOT NULL").drop("edge").join(joined, "run", "left")
            .withColumn("run", F.coalesce("first_run", "run")).drop("first_run"))
    chosen = (F.max if keep == "largest" else F.min)("id")
    groups = rows.groupBy("run").agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "run").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & ~F.col("again")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """The rows that stay, with all their columns; fully repeated rows leave one."""
    stays = (find_equal_texts(docs, id_col, text_col, keep).where("kept")
             .select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha")))
    key = free_name(docs, "_key")
    keyed = docs.withColumn(key, F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    match = keyed[id_col].eqNullSafe(stays["_id"]) & (keyed[key] == stays["_sha"])
    return keyed.join(stays, match, "left_semi").dropDuplicates([id_col, key]).drop(key)


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The document that stays for every document, by its unchanged text."""
    return find_equal_texts(read_corpus(spark, root), keep="largest")


# The same result stated in SQL, by grouping on the text.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
