"""Exact top-k search by inner product, reading sorted component lists with score bounds."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import materialise, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 4096    # vectors that travel together; candidates whose lists are read together
QUERIES = 256   # queries answered together
PARTS = 8192    # most tasks for the pairs of blocks
EXACT = 2.0**53  # doubles hold integers below this exactly


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``q`` with all rows of ``x``."""
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(1, q.shape[1])
    if largest < EXACT:
        return (q.astype(float) @ x.astype(float).T).astype(np.int64)
    return q @ x.T


def search_block(q: np.ndarray, q_ids: np.ndarray, x: np.ndarray, x_ids: np.ndarray, k: int):
    """The ``k`` best candidates of every query in one block, without random access.

    Each component has a list of the block's values in order. A query reads its lists from the
    end where its own component scores highest, all to the same depth. A candidate seen in a list
    adds its true part to both bounds; elsewhere its part lies between the list's far end and the
    value last read. Candidates whose upper bound stays below the k-th best lower bound cannot
    qualify; when few are left, or the lists are read through, their scores are resolved.
    What the lists show at a depth is worked out once and serves all queries.
    Yields positions in ``q`` and ``x`` with scores; equal scores go to smaller ids.
    """
    n = len(x)
    values, order = x.astype(float), np.sort(x, axis=0).astype(float)
    signed = np.hstack([np.maximum(q, 0), np.minimum(q, 0)]).astype(float)
    open_queries = np.arange(len(q))
    for depth in (n - n // 8, n - n // 32, n):
        if depth < n:
            top, bottom = order[n - 1 - depth], order[depth]
            read_down, read_up = values >= top, values <= bottom
            most = np.hstack([np.where(read_down, values, top), np.where(read_up, values, bottom)]).T
            least = np.hstack([np.where(read_down, values, order[0]), np.where(read_up, values, order[-1])]).T
        left = []
        for start in range(0, len(open_queries), QUERIES):
            some = open_queries[start:start + QUERIES]
            own = q_ids[some][:, None] == x_ids[None, :]
            if depth < n:
                upper, lower = signed[some] @ most, signed[some] @ least
                lower[own] = -np.inf
                kth = np.partition(lower, -k, axis=1)[:, -k] if n > k else np.full(len(some), -np.inf)
                # scores are integers, so rounding cannot drop one
                alive = (upper + (1e-9 * np.abs(upper) + 0.5) >= kth[:, None]) & ~own
                done = alive.sum(axis=1) <= max(16 * k, n // 16)
                row, at = np.nonzero(alive & done[:, None])
                score = (q[some[row]] * x[at]).sum(axis=1)
                left.append(some[~done])
            else:
                row, at = np.nonzero(~own)
                score = _scores(q[some], x)[row, at]
            ranked = np.lexsort((x_ids[at], -score, row))
            place = np.arange(len(row)) - np.searchsorted(row, row)  # ``row`` is in order before and after
            best = ranked[place < k]
            yield some[row[best]], at[best], score[best]
        open_queries = np.concatenate(left) if left else open_queries[:0]
        if not len(open_queries):
            break


def _matrix(batch: pa.RecordBatch, ids: str, vectors: str, row: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(batch.column(ids)[row].as_py(), np.int64)
    return keys, np.frombuffer(batch.column(vectors)[row].as_py(), np.int64).reshape(len(keys), -1)


def _pack(table: pa.Table) -> pa.Table:
    """One row for a block: its ids in order and its vectors, all of one length, as packed integers."""
    ids = table.column("id").to_numpy()
    order = np.argsort(ids)
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return pa.table({"block": table.column("block")[:1], "size": table.column("size")[:1],
                     "ids": pa.array([ids[order].tobytes()], pa.binary()), "vectors": pa.array([values[order].tobytes()], pa.binary())})


def _blocks(vectors: DataFrame) -> DataFrame:
    count = max(1, -(-vectors.count() // BLOCK))
    return (vectors.select(F.pmod(F.xxhash64("id"), F.lit(count)).cast("long").alias("block"), F.size("v").alias("size"), "id", "v")
            .groupBy("block", "size").applyInArrow(_pack, "block long, size int, ids binary, vectors binary"))


def top_k_search(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Components x become the integers floor(``scale`` * x), with x as a double. Both sides are
    packed into blocks of bounded size; every query block meets every candidate block once. The
    pairs are dealt over many tasks, so no task or broadcast holds a whole side. Each gives back
    ``k`` rows per query, which are then ranked together.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller id. A query never finds its own id. Vectors that are null, empty or hold a null, NaN
    or infinite component take no part, nor do null ids. Rows repeating an id count once, with
    the smallest vector. Queries and candidates of different length never meet.
    """
    def usable(rows: DataFrame) -> DataFrame:
        x = F.transform(vector_col, lambda c: c.cast("double"))
        whole = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0)).where(whole)
                .select(F.col(id_col).cast("long").alias("id"),
                        F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))
                .groupBy("id").agg(F.min("v").alias("v")))

    asked = materialise(_blocks(usable(queries)), "query-blocks").withColumnsRenamed(
        {"ids": "q_ids", "vectors": "q_vectors", "block": "q_block"})
    given = materialise(_blocks(usable(candidates)), "candidate-blocks")

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q = _matrix(batch, "q_ids", "q_vectors", row)
                x_ids, x = _matrix(batch, "ids", "vectors", row)
                for i, j, score in search_block(q, q_ids, x, x_ids, k):
                    yield pa.RecordBatch.from_arrays([pa.array(q_ids[i]), pa.array(x_ids[j]), pa.array(score)],
                                                     ["query_id", "vec_id", "score"])

    # A pair of blocks is the join key, so pairs spread evenly however few blocks a side has. Each side is
    # repeated for every block of the other: small files would make Spark broadcast it, hence the merge join.
    pair = ["q_block", "block", "size"]
    q_blocks, blocks = [(side.agg(F.max(column)).first()[0] or 0) + 1 for side, column in ((asked, "q_block"), (given, "block"))]
    parts = min(PARTS, q_blocks * blocks)

    def dealt(side: DataFrame, column: str, count: int) -> DataFrame:
        return side.withColumn(column, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))).repartition(parts, *pair)

    best = (dealt(given, "q_block", q_blocks).join(dealt(asked, "block", blocks).hint("merge"), pair)
            .select("q_ids", "q_vectors", "ids", "vectors")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours_job(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five best matches of every vector whose id is divisible by ``every``."""
    vectors = read_corpus(spark, root, "embeddings")
    return top_k_search(vectors.where(F.col("vec_id") % every == 0), vectors)
