"""Whitens embeddings: projects them on their main components, each with variance one.

Tasks add up their vectors' sums and centred products, Spark adds those of all tasks.
The covariance matrix, as large as the vectors are wide, is solved on the driver: a
tridiagonal matrix with the same eigenvalues, bisection by counts of sign changes for
the largest ones, inverse iteration for their vectors. Tasks then project their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.tables import read_table

STEPS_PER_UNIT = 1024
OFFSET = 100_000
EPSILON = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead there."""
    matrix, mirrors = matrix.copy(), []
    n = len(matrix)
    off = np.zeros(max(n - 1, 0))
    for k in range(n - 2):
        mirror = matrix[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] += length
        mirror /= np.linalg.norm(mirror) or 1.0
        rest = matrix[k + 1:, k + 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        off[k] = -length
        mirrors.append(mirror)
    if n > 1:
        off[-1] = matrix[-1, -2]
    return np.diag(matrix).copy(), off, mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each bound: the negative pivots there."""
    least = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    pivot, below = np.ones(len(bounds)), np.zeros(len(bounds), int)
    for entry, beside in zip(diagonal, np.append(0, off), strict=True):
        pivot = entry - bounds - beside**2 / pivot
        pivot[np.abs(pivot) < least] = -least
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues, falling, each enclosed as closely as doubles allow."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(n)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solves (T - shift) x = right for a tridiagonal T, with row exchanges; pivots aren't smaller than ``least``."""
    main, upper, second, out = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * len(diagonal), right.tolist()
    for k, lower in enumerate(off.tolist()):
        if abs(lower) > abs(main[k]):
            factor = main[k] / lower
            main[k], main[k + 1], upper[k], second[k], upper[k + 1] = (
                lower, upper[k] - factor * main[k + 1], main[k + 1], upper[k + 1], -factor * upper[k + 1])
            out[k], out[k + 1] = out[k + 1], out[k] - factor * out[k + 1]
        else:
            main[k] = main[k] if abs(main[k]) > least else least
            factor = lower / main[k]
            main[k + 1] -= factor * upper[k]
            out[k + 1] -= factor * out[k]
    x = [*out, 0.0, 0.0]
    for k in range(len(main) - 1, -1, -1):
        pivot = main[k] if abs(main[k]) > least else least
        x[k] = (out[k] - upper[k] * x[k + 1] - second[k] * x[k + 2]) / pivot
    return np.array(x[:-2])


def leading_components(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a symmetric matrix, falling, and a column with the unit eigenvector of each.

    Vectors of eigenvalues that lie close together are kept at right angles. The largest entry is positive.
    """
    diagonal, off, mirrors = tridiagonalise(matrix)
    values = largest_eigenvalues(diagonal, off, n)
    size = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0) or 1.0
    draw = np.random.default_rng(0)
    vectors = np.zeros((len(matrix), n))
    for k, value in enumerate(values):
        near = vectors[:, :k][:, np.abs(values[:k] - value) < 1e-3 * size]
        vector = draw.standard_normal(len(matrix))
        for _ in range(5):
            for _ in range(2):
                vector -= near @ (near.T @ vector)
            vector = solve_shifted(diagonal, off, value, vector / np.linalg.norm(vector), EPSILON * size)
            vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= near @ (near.T @ vector)
        vectors[:, k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(n)])


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has finite entries only."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False)))


def steps(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole steps, so that their sums are exact in any order."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return (np.floor(STEPS_PER_UNIT * entries) + OFFSET).astype(np.int64).reshape(len(column), -1)


def add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of what ``part`` gives for the vectors of every batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(steps(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    added = vectors.mapInArrow(add, f"place bigint, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return added.orderBy("place").toPandas()["total"].to_numpy()


@dataclass
class Whitening:
    """What all vectors have in common: their number, sums of steps, components and the shares of the variance."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.projection


def learn_whitening(vectors: DataFrame, n_components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """The whitening of all usable vectors of the most frequent width (the largest on ties).

    Directions in which vectors don't differ have no component. None if there are none at all.
    """
    rows = usable(vectors, vector_col).select(vector_col)
    widths = rows.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    rows, n = rows.where(F.size(vector_col) == widths["width"]), widths["count"]
    sums = add_up(rows, lambda x: x.sum(axis=0), "bigint")
    mean = sums / n
    covariance = add_up(rows, lambda x: ((x - mean).T @ (x - mean)).ravel(), "double").reshape(len(sums), -1) / n
    values, components = leading_components((covariance + covariance.T) / 2, min(n_components, len(sums)))
    kept = values > len(sums) * 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(n, sums, components[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance)) if kept.any() else None


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""
    rows = usable(vectors, vector_col).where(F.size(vector_col) == len(model.sums)).select(vector_col)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.project(x)
        return (white.T @ white).ravel()

    found = add_up(rows, products, "double").reshape(len(model.explained), -1) / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (vec_id, whitened array, deviation) of all usable vectors that are as wide as the model's.

    ``deviation`` is the squared distance from the mean, in steps times the number of vectors; exact, and null
    beyond 64 bits. Vectors that are null or hold null, infinite or undefined entries have no row, nor has
    any without a model. Repeated rows and ids stay. Other columns are ignored.
    """
    schema = "vec_id bigint, whitened array<double>, deviation bigint"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = steps(batch.column(1))
            white = model.project(x)
            ends = (np.arange(len(x) + 1) * white.shape[1]).astype(np.int32)
            far = np.square((x - model.sums / model.n) * model.n).sum(axis=1) > 9.2e18
            deviation = np.square(model.n * x - model.sums).sum(axis=1)
            yield pa.record_batch([
                batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())), pa.array(deviation, mask=far),
            ], names=["vec_id", "whitened", "deviation"])

    rows = usable(vectors, vector_col).where(F.size(vector_col) == len(model.sums))
    return rows.select(F.col(id_col).cast("bigint"), vector_col).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight main components, one row for each."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = learn_whitening(vectors)
    rows = whiten(vectors, model).select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    n, explained, error = (0, [], 0.0) if model is None else (model.n, model.explained.tolist(), identity_error(vectors, model))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
