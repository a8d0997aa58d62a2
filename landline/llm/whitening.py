"""Whitening of embeddings: principal components of unit variance, found by contour integration.

The covariance matrix is as wide as a vector, however many vectors there are. Its spectrum is cut into
slices of a few eigenvalues. For each slice, complex shifted solves along a contour around it filter
random vectors down to the slice's eigenvectors, which a small projected problem then tells apart.
Eigenvalues are also counted by inertia, so that a missed component is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.session import materialize

COMPONENTS = 32
LEVELS, LEVEL_OFFSET = 64, 1_000_000
SLICE_VALUES = 8
CONTOUR_POINTS = 8
MOST_ROUNDS = 60
#: Vectors with larger entries than this have no exact level and are left out, like those without a number.
LARGEST_ENTRY = 2.0**40

TOTALS = "width int, place int, total bigint"
PRODUCTS = "place int, total double"
EIGENPAIRS = "value double, vector array<double>"
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def levels(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole-number levels of the complete, finite vectors: by width, their rows and a matrix of levels."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    entries = vectors.flatten()
    numbers = entries.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    bad = ~(np.abs(numbers) <= LARGEST_ENTRY)
    faults = np.concatenate([[0], np.cumsum(bad)])
    sound = (sizes > 0) & (faults[offsets[1:]] == faults[offsets[:-1]])
    for width in np.unique(sizes[sound]).tolist():
        rows = np.flatnonzero(sound & (sizes == width))
        matrix = numbers[offsets[rows][:, None] + np.arange(width)]
        yield width, rows, np.floor(LEVELS * matrix).astype(np.int64) + LEVEL_OFFSET


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and per-dimension sums of the vectors of the commonest width."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, rows, matrix in levels(batch["embedding"]):
                sums[width] = sums.get(width, 0) + np.concatenate([[len(rows)], matrix.sum(axis=0)])
        for width, totals in sums.items():
            yield pa.RecordBatch.from_pydict({
                "width": pa.array(np.full(len(totals), width, np.int32)), "place": pa.array(np.arange(len(totals), dtype=np.int32)),
                "total": pa.array(totals),
            })

    totals = materialize(vectors.mapInArrow(add, TOTALS).groupBy("width", "place").agg(F.sum("total").alias("total")))
    commonest = totals.where("place = 0").orderBy(F.desc("total"), F.desc("width")).first()
    if commonest is None:
        return 0, np.zeros(0, np.int64)
    rows = totals.where(F.col("width") == commonest.width).orderBy("place").collect()
    return rows[0].total, np.array([r.total for r in rows[1:]], np.int64)


def centred(matrix: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Levels minus their mean; whole numbers are subtracted first, so nothing cancels."""
    whole = sums // n
    return (matrix - whole) - (sums - n * whole) / n


def _mean_products(vectors: DataFrame, n: int, sums: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance matrix of the levels, or of their projections on ``weights``, with divisor ``n``."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products: np.ndarray | None = None
        for batch in batches:
            for width, _, matrix in levels(batch["embedding"]):
                if width == len(sums):
                    z = centred(matrix, n, sums)
                    if weights is not None:
                        z = z @ weights
                    z = np.column_stack([np.ones(len(z)), z])
                    products = z.T @ z if products is None else products + z.T @ z
        if products is not None:
            total = products.ravel()
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total), dtype=np.int32)), "total": pa.array(total)})

    rows = vectors.mapInArrow(multiply, PRODUCTS).groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    size = len(sums) if weights is None else weights.shape[1]
    products = np.array([r[1] for r in rows]).reshape(size + 1, size + 1) / n
    return products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            part = a[k + 1 :, k:]
            part -= 2 * np.outer(v, v @ part)
            part = a[k:, k + 1 :]
            part -= 2 * np.outer(part @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = 1.0, 0
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()], strict=True):
        pivot = entry - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def spectrum_slices(matrix: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that together hold the ``wanted`` largest positive eigenvalues, with how many each holds.

    Eigenvalues within rounding of zero are left out. Equal eigenvalues always share a slice.
    """
    diagonal, beside = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    floor = top * len(matrix) * float(np.finfo(float).eps)
    waiting = [(floor, top, count_above(diagonal, beside, floor), 0)] if top > 0 else []
    slices = []
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high or above_high >= wanted:
            continue
        middle = (low + high) / 2
        if above_low - above_high <= SLICE_VALUES or high - low < 1e-9 * top:
            slices.append((low, high, above_low - above_high))
        else:
            above = count_above(diagonal, beside, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return slices


def slice_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix between ``low`` and ``high``, and their unit vectors.

    Gauss-Legendre quadrature of shifted solves on a half circle around the interval filters a random
    subspace; its Rayleigh-Ritz pairs start the next round until they no longer improve.
    """
    size = len(matrix)
    subspace = np.random.default_rng(size).standard_normal((size, min(size, 2 * count + 8)))
    nodes, weights = np.polynomial.legendre.leggauss(CONTOUR_POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    centre, radius = (low + high) / 2, (high - low) / 2
    enough = np.abs(matrix).sum(axis=1).max() * size * np.finfo(float).eps
    best = np.inf
    for _ in range(MOST_ROUNDS):
        filtered = np.zeros_like(subspace)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, subspace)
            filtered += weight * (radius * turn * solved).real
        basis, _ = np.linalg.qr(filtered)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        subspace = basis @ mixed
        inside = (values > low) & (values <= high)
        if inside.sum() == count:
            vectors = subspace[:, inside]
            residual = np.linalg.norm(matrix @ vectors - vectors * values[inside], axis=0).max()
            if residual <= enough and residual >= best / 4:
                return values[inside], vectors
            best = min(best, residual)
    raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues between {low} and {high}")


def largest_eigenpairs(frame: DataFrame, matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their vectors as columns; each slice is a task."""
    slices = spectrum_slices(matrix, wanted)
    if not slices:
        return np.zeros(0), np.zeros((len(matrix), 0))
    spark = frame.sparkSession
    shared = spark.sparkContext.broadcast(matrix)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values, vectors = slice_eigenpairs(shared.value, low, high, count)
                yield pa.RecordBatch.from_pydict({"value": values, "vector": vectors.T.tolist()})

    tasks = spark.createDataFrame(slices, "low double, high double, count int").repartition(len(slices), "low")
    pairs = sorted(tasks.mapInArrow(solve, EIGENPAIRS).collect(), key=lambda p: -p.value)[:wanted]
    return np.array([p.value for p in pairs]), np.array([p.vector for p in pairs]).T


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the ``components`` largest principal components, each of unit variance.

    ``embeddings`` has ``vec_id, embedding``. Entries become whole levels of 1/64 first. Vectors that
    are NULL, empty, hold NULL, a non-finite or a huge entry, or are not as wide as most are left out.
    Components without variance are, too, so equal vectors give an empty result. Returns a row per
    vector and component: ``vec_id``, ``component`` from 1, ``n`` vectors, ``deviation`` (squared
    distance from the mean, times n squared; NULL beyond bigint), ``whitened``, ``explained`` share of
    the variance, and ``identity_error``, how far the result's covariance is from the identity.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    n, sums = _sums(vectors)
    if n == 0:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    covariance = _mean_products(vectors, n, sums)
    values, axes = largest_eigenpairs(embeddings, covariance, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    weights = axes / np.sqrt(values)
    identity_error = float(np.abs(_mean_products(vectors, n, sums, weights) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for width, rows, matrix in levels(batch["embedding"]):
                if width != len(sums):
                    continue
                ids = batch["vec_id"].take(pa.array(np.repeat(rows, k)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(ids), n)),
                     deviations(matrix, n, sums).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                     pa.array((centred(matrix, n, sums) @ weights).ravel()), pa.array(np.tile(explained, len(rows))),
                     pa.array(np.full(len(ids), identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(project, WHITENED)


def deviations(matrix: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sum over the dimensions of ``(n * level - sum) ** 2``, NULL where it exceeds a bigint."""
    largest = int(np.abs(matrix - sums // n).max()) + 1 if len(matrix) else 0
    if (n * largest) ** 2 * len(sums) < 2**63:
        return pa.array(((n * matrix - sums) ** 2).sum(axis=1))
    exact = [sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist(), strict=True)) for row in matrix.tolist()]
    return pa.array([d if d < 2**63 else None for d in exact], pa.int64())
