"""Whitening of embeddings from the singular values of a bidiagonal matrix."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import materialise, read_corpus

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS, SHIFT = 64, 1_000_000  # an entry c becomes floor(64 c) + 1000000
LARGEST = 2.0**40             # entries beyond it count as this
BLOCK = 4096                  # rows reduced by one QR step
GROUPS = 64                   # tasks that merge the triangles of all partitions
EPS = np.finfo(float).eps


# -- singular values and directions of a small matrix ------------------------------------------

def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' r V by Householder reflections, and V."""
    r, d = r.copy(), r.shape[1]
    right = np.eye(d)
    for k in range(d):
        _reflect(r[k:, k:])
        if k < d - 2:
            v = _reflect(r[k:, k + 1:].T)
            right[:, k + 1:] -= np.outer(right[:, k + 1:] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _reflect(a: np.ndarray) -> np.ndarray:
    """Reflect the columns of ``a`` in place so that its first one keeps one entry; returns sqrt(2) times the normal."""
    v = a[:, 0].copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    size = np.linalg.norm(v)
    if size:
        v *= np.sqrt(2) / size
        a -= np.outer(v, v @ a)
    return v


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential quotient-difference step with a shift; also its differences."""
    d, new_q, new_e, differences = q[0] - shift, [], [], []
    for off, after in zip(e.tolist(), q[1:].tolist()):
        differences.append(d)
        new_q.append(d + off)
        t = after / new_q[-1] if new_q[-1] else np.inf
        new_e.append(off * t)
        d = d * t - shift
    return np.array([*new_q, d]), np.array(new_e), np.array([*differences, d])


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix by dqds, largest first.

    The differences of a step without shift give the trace of the inverse, and so a shift that is
    never too large. A block ends where an off-diagonal value no longer counts.
    """
    top = max(np.max(diagonal**2, initial=0.0), np.max(upper**2, initial=0.0))
    if not top:
        return np.zeros(len(diagonal))
    # a zero on the diagonal becomes one that no sum with the largest value would show
    blocks, found = [(np.maximum((diagonal**2) / top, EPS**2), upper**2 / top, 0.0)], []
    while blocks:
        q, e, shift = blocks.pop()
        if len(q) == 1:
            found.append(shift + q[0])
            continue
        cut = np.flatnonzero(e <= EPS**2 * (shift + np.minimum(q[:-1], q[1:])))
        if len(cut):
            k = cut[0] + 1
            blocks += [(q[:k], e[:k - 1], shift), (q[k:], e[k:], shift)]
            continue
        q, e, differences = _qd_step(q, e, 0.0)
        step = (1 - 1e-12) / np.sum(1 / np.maximum(differences, EPS**4))
        moved = _qd_step(q, e, step)
        if step > EPS * (shift + step) and moved[2].min() >= 0:
            q, e, shift = *moved[:2], shift + step
        blocks.append((q, e, shift))
    return np.sort(np.array(found))[::-1] * top


def right_directions(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix, one column per squared singular value.

    Factorisations from the top and from the bottom meet ("twist") where the remainder is
    smallest. Values that nearly agree twist at different places and are made orthogonal.
    """
    n, k = len(diagonal), len(values)
    tiny = max(EPS**2 * np.max(diagonal**2, initial=0.0), 1e-300)
    pivots = np.where(diagonal == 0, np.sqrt(tiny), diagonal)
    d, lower = pivots**2, upper / pivots[:-1]
    down, up, s, p = np.zeros((n, k)), np.zeros((n, k)), np.zeros((n, k)), np.zeros((n, k))
    s[0] = -values
    for i in range(n - 1):
        pivot = d[i] + s[i]
        pivot = np.where(np.abs(pivot) < tiny, tiny, pivot)
        down[i] = d[i] * lower[i] / pivot
        s[i + 1] = down[i] * lower[i] * s[i] - values
    p[-1] = d[-1] - values
    for i in range(n - 2, -1, -1):
        p[i + 1] = np.where(np.abs(p[i + 1]) < tiny, tiny, p[i + 1])
        pivot = d[i] * lower[i]**2 + p[i + 1]
        pivot = np.where(np.abs(pivot) < tiny, tiny, pivot)
        up[i] = lower[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - values
    order = np.argsort(np.abs(s + p + values), axis=0)
    found, near = np.zeros((n, k)), 0
    for j in range(k):
        near = near + 1 if j and values[j - 1] - values[j] <= 1e-9 * values[0] else 0
        for twist in order[near:, j].tolist() + order[:near, j].tolist():
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i, j] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i, j] * z[i]
            z /= np.linalg.norm(z)
            close = found[:, j - near:j]
            rest = z - close @ (close.T @ z)
            rest -= close @ (close.T @ rest)
            if np.linalg.norm(rest) > 1e-3:
                found[:, j] = rest / np.linalg.norm(rest)
                break
    return found


def principal_directions(r: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``r``, largest first, and the right directions of the first ``k``."""
    diagonal, upper, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    return values, right @ right_directions(diagonal, upper, values[:k])


# -- passes over the rows ----------------------------------------------------------------------

def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def _sums(d: int):
    def sums(batches):
        n, total = 0, np.zeros(d, dtype=np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _matrix(batch.column("x"), d).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()], pa.list_(pa.int64()))], ["n", "sums"])

    return sums


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean. The whole part of the mean goes first, in integers, so that no digit is lost."""
    return (x - sums // n).astype(float) - (sums % n) / n


def _triangles(n: int, sums: np.ndarray):
    """The triangular factor of the centred rows of a partition, block after block."""
    d = len(sums)

    def triangles(batches):
        r = np.zeros((0, d))
        for batch in batches:
            rows = _centred(_matrix(batch.column("x"), d), n, sums)
            for start in range(0, len(rows), BLOCK):
                r = np.linalg.qr(np.vstack([r, rows[start:start + BLOCK]]), mode="r")
        yield _triangle(TaskContext.get().partitionId() % GROUPS, r)

    return triangles


def _triangle(group: int, r: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([r.ravel().tolist()], pa.list_(pa.float64()))],
                                      ["part", "r"])


def _merged(d: int):
    def merged(triangles: pa.Table) -> pa.Table:
        r = np.zeros((0, d))
        for one in triangles.column("r"):
            r = np.linalg.qr(np.vstack([r, one.values.to_numpy().reshape(-1, d)]), mode="r")
        return pa.Table.from_batches([_triangle(0, r)])

    return merged


def _products(n: int, sums: np.ndarray, scaled: np.ndarray):
    """Sums and products of the whitened rows of a partition."""
    def products(batches):
        k = scaled.shape[1]
        total = np.zeros((k + 1, k))
        for batch in batches:
            w = _centred(_matrix(batch.column("x"), len(sums)), n, sums) @ scaled
            total += np.vstack([w.sum(axis=0), w.T @ w])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    return products


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum over dimensions of (n x - sums)^2 as whole numbers of any size."""
    mean, rest = sums // n, sums % n
    largest = n * (int(np.abs(x - mean).max(initial=0)) + 1)
    if largest**2 * max(1, x.shape[1]) < 2**63:
        return ((n * (x - mean) - rest)**2).sum(axis=1).tolist()
    return [sum((n * a - b)**2 for a, b in zip(row, rest.tolist())) for row in (x - mean).tolist()]


def _whitened(n: int, sums: np.ndarray, scaled: np.ndarray):
    def whitened(batches):
        k = scaled.shape[1]
        for batch in batches:
            x = _matrix(batch.column("x"), len(sums))
            deviation = pa.array(map(str, _deviations(x, n, sums)), pa.string())
            values = (_centred(x, n, sums) @ scaled).ravel()
            at = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 deviation.take(at), pa.array(values, mask=np.isnan(values))], ["id", "component", "deviation", "whitened"])

    return whitened


def whole_steps(vector: Column) -> Column:
    """Entries of an array of doubles as whole steps of 1/64, moved above zero."""
    return F.transform(vector, lambda c: F.floor(
        F.greatest(F.least(c, F.lit(LARGEST)), F.lit(-LARGEST)) * STEPS).cast("long") + SHIFT)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their principal directions, each scaled to variance one.

    The directions are fitted on the distinct vectors in whole steps of 1/64. Every partition reduces
    its centred rows to a small triangle by blockwise QR, and triangles are merged the same way,
    so no product of rows loses digits. Only the last triangle, as wide as a vector, comes to the
    driver, which finds its singular values by the differential qd algorithm.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum of squares of n x - sum of x, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity, at most). Vectors that are null, empty or hold null or
    non-finite entries take no part, nor do those of another length than most. Repeated rows are
    projected once each. A direction without variance has null in ``whitened``.
    """
    usable = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where((F.size("v") > 0) & usable))
    usual = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = usual["d"] if usual else 1
    rows = rows.where(F.size("v") == d).select("id", whole_steps(F.col("v")).alias("x"))
    fit = materialise(rows.select("x").distinct(), "distinct-vectors")
    parts = fit.mapInArrow(_sums(d), "n long, sums array<long>").select("n", F.posexplode("sums").alias("place", "total"))
    totals = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    n = max(1, totals[0]["n"] if totals else 1)
    sums = np.array([t["total"] for t in totals] or [0] * d, dtype=np.int64)
    triangles = fit.mapInArrow(_triangles(n, sums), "part int, r array<double>")
    for _ in ("by part", "all"):
        triangles = triangles.groupBy("part").applyInArrow(_merged(d), "part int, r array<double>")
    last = triangles.first()
    r = np.array(last["r"] if last else [], dtype=float).reshape(-1, d)
    r = np.vstack([r, np.zeros((max(0, d - len(r)), d))])
    k = min(components, d)
    squares, directions = principal_directions(r, k)
    variance = squares / n
    varies = variance[:k] > EPS * d * max(variance[0], 1e-300)
    scaled = np.where(varies, directions / np.sqrt(np.where(varies, variance[:k], 1.0)), np.nan)
    seen = fit.mapInArrow(_products(n, sums, scaled[:, varies]), "place long, value double")
    products = np.array([t["value"] for t in seen.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])
    products = products.reshape(-1, max(1, int(varies.sum()))) / n
    covariance = products[1:] - np.outer(products[0], products[0]) if len(products) else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
    shares = (variance[:k] / max(variance.sum(), 1e-300)).tolist()
    kind = dict(rows.dtypes)["id"]
    out = rows.mapInArrow(_whitened(n, sums, scaled), f"id {kind}, component int, deviation string, whitened double")
    return out.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"),
                      F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
                      F.element_at(F.array(*map(F.lit, shares)), F.col("component")).alias("explained"),
                      F.lit(error).alias("identity_error"))


def embedding_whitening_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding; a deviation too large for a long is null."""
    return (whiten(read_corpus(spark, root, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
