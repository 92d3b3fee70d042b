"""Whitened principal components of a table of vectors.

Vectors are first rounded to whole 256ths, so that their sums and distances from the
mean are exact.  Every distinct rounded vector counts once.  Spark tasks multiply the
centred vectors to partial scatter matrices, which add up to one matrix of the vectors'
length squared.  That matrix is factored by Cholesky's method with pivots, and
rotations make the factor's columns orthogonal (one-sided Jacobi): the columns' lengths
then give the eigenvalues, and the columns scaled to unit length the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rnalake.llm.texts import finite_vectors, matrix_of
from rnalake.operators.sizing import checkpointed

ROW = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a`` for a symmetric matrix without negative eigenvalues.

    Each step takes the largest diagonal entry left as its pivot.  The factor has as many
    columns as ``a`` has rank; its rows keep the order of ``a``, so they form a triangle
    only in the order of the pivots.
    """
    rest = np.array(a, np.float64)
    least = np.finfo(np.float64).eps * len(rest) * rest.diagonal().max(initial=0.0)
    columns = []
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths, largest first, and directions of ``factor``'s columns once rotations made them orthogonal.

    In each step all columns meet in pairs, and every pair is turned within its plane.
    A full set of steps, in which each column meets every other, is repeated until no
    pair is further from a right angle than rounding errors are.
    """
    u = np.array(factor, np.float64)
    if u.shape[1] % 2:
        u = np.column_stack([u, np.zeros(len(u))])
    order = np.arange(u.shape[1])
    half = len(order) // 2
    turned = half > 0
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            x, y = u[:, i], u[:, j]
            xx, yy, xy = (np.einsum("ij,ij->j", a, b) for a, b in ((x, x), (y, y), (x, y)))
            skew = np.abs(xy) > 4 * np.finfo(np.float64).eps * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                zeta = (yy - xx)[skew] / (2 * xy[skew])
                tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cosine = 1 / np.hypot(1.0, tangent)
                sine = cosine * tangent
                x, y, i, j = x[:, skew], y[:, skew], i[skew], j[skew]
                u[:, i], u[:, j] = cosine * x - sine * y, sine * x + cosine * y
            order[1:] = np.roll(order[1:], 1)
    squares = np.einsum("ij,ij->j", u, u)
    largest = np.argsort(-squares, kind="stable")
    largest = largest[squares[largest] > 0]
    return squares[largest], u[:, largest] / np.sqrt(squares[largest])


def summed(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``values(x)`` over all batches of a table with a column ``x`` of equally long vectors.

    ``values`` turns a matrix with a vector per row into a matrix of fixed size.  Tasks add
    up their batches, and Spark adds up the tasks' rows.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(matrix_of(batch["x"]))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "v": list(total)})

    parts = vectors.select("x").mapInArrow(partial, "i long, v array<double>")
    cells = parts.select("i", F.posexplode("v").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v"))
    rows = cells.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("r")).select("i", "r.v").collect()
    return np.array([r.v for r in sorted(rows, key=lambda r: r.i)])


def exact_deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums`` for each row of whole numbers, as Python's unbounded ones where 64 bits might not hold their squares' sum."""
    bound = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if bound * bound * max(1, x.shape[1]) >= 1 << 63:
        x, sums = x.astype(object), sums.astype(object)
    return n * x - sums


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = 4) -> DataFrame:
    """Each vector's coordinates along the main directions of all vectors, scaled to unit variance.

    Returns a row per vector and component, numbered from 1 by falling variance: vec_id,
    component, n (distinct rounded vectors), deviation (squared distance from the mean
    times n squared, in 256ths), whitened, explained (the component's share of the whole
    variance) and identity_error (how far the whitened values' covariance is from the
    identity matrix at most, over all distinct vectors).

    Vectors that are null, empty or hold a null or non-finite number have no rows, and
    neither have those of another length than most vectors (the longer one, if two
    lengths are equally common).  Directions without any variance are left out, so equal
    vectors alone, or no vectors, give an empty table.  Repeated rows are all returned; a
    null id stays null.
    """
    usable = finite_vectors(vectors, id_column, vector_column)
    distinct = checkpointed(usable.select("x").distinct())
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("d")).first()
    n, length = size.n, size.d or 0
    if not n:
        return vectors.sparkSession.createDataFrame([], ROW)
    totals = distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).collect()
    sums = np.array([r.s for r in sorted(totals, key=lambda r: r.i)], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return exact_deviations(x, n, sums).astype(np.float64) / n

    def scatter(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = summed(distinct, scatter) / n
    variances, directions = orthogonal_columns(pivoted_cholesky(covariance))
    kept = min(components, len(variances), length)
    if not kept:
        return vectors.sparkSession.createDataFrame([], ROW)
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    explained = variances[:kept] / np.trace(covariance)

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.vstack([w.T @ w, w.sum(0)])

    moments = summed(distinct, spread) / n
    error = float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.num_rows
            if m:
                x = matrix_of(batch["x"])
                deviation = (exact_deviations(x, n, sums) ** 2).sum(1)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(m), kept))),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), m), "n": np.full(m * kept, n),
                    "deviation": pa.array(np.repeat(deviation, kept).tolist(), pa.int64()),
                    "whitened": (centred(x) @ scaled).ravel(), "explained": np.tile(explained, m),
                    "identity_error": np.full(m * kept, error)})

    return usable.mapInArrow(project, ROW)
