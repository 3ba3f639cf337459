"""Whitening of embeddings: decorrelated components of equal variance.

Vectors are first put on a grid of whole numbers, so that counts and sums are
exact and equal vectors can be told.  Every different vector counts once in the
statistics, however often it is repeated.  Spark gathers the covariance; its
size depends on the number of dimensions alone, so the eigenvectors are found
where the job was started and sent to the tasks.

The eigenvectors come from spectral divide and conquer: the polar factor of the
shifted covariance (found by the QR-based dynamically weighted Halley
iteration) is +1 on the eigenvectors above the shift and -1 on those below.
That splits the space in two parts, each of which is split again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.vectors import dimensions, matrix
from shoplens.sources.workspace import run_dir

STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
LEAST_VARIANCE = 1e-10
BLOCK_ROWS = 8192
_EXACT = 2.0**52
_LONG = 2**63


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix."""
    size = len(a)
    x = a / np.linalg.norm(a, 2)
    low = max(np.linalg.svd(x, compute_uv=False)[-1] * 0.9, np.finfo(float).eps)
    for _ in range(20):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        p = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        low = min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-13 * np.sqrt(size):
            break
    return x


def _halves(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """A basis whose first columns span the eigenvectors above some shift, and how many these are; None if all eigenvalues are equal."""
    size = len(a)
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size), 2)
    if spread <= 4 * np.finfo(float).eps * scale * size:
        return None
    best = None
    shifts = np.concatenate([np.quantile(np.diag(a), [0.5, 0.4, 0.6, 0.25, 0.75]), np.trace(a) / size + spread * np.array([0.0, 0.01, -0.01, 0.1, -0.1, 0.3, -0.3, 0.6, -0.6])])
    for shift in shifts:
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(above)))
        if not 0 < rank < size:
            continue
        draws = np.random.default_rng(size).normal(size=(size, rank))
        span, _ = np.linalg.qr(above @ draws)
        basis, _ = np.linalg.qr(above @ span, mode="complete")
        left = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or left < best[0]:
            best = left, basis, rank
        if left <= 8 * np.finfo(float).eps * scale * size:
            break
    return best and best[1:]


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns."""
    scale = np.linalg.norm(a, 2) if a.size else 0.0
    values, vectors, parts = [], [], [np.eye(len(a))] if len(a) else []
    while parts:
        span = parts.pop()
        own = span.T @ a @ span
        own = (own + own.T) / 2
        halves = _halves(own, scale) if len(own) > 1 else None
        if halves is None:
            values += list(np.diag(own))
            vectors.append(span)
        else:
            basis, rank = halves
            parts += [span @ basis[:, :rank], span @ basis[:, rank:]]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order] if vectors else a


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of a table: n different vectors, their sums, the kept eigenvectors and eigenvalues."""

    dims: int
    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    total: float

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """The whitened components of each row."""
        return (grid - np.array([s / self.n for s in self.sums])) @ self.vectors / np.sqrt(self.values)

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Squared distance of each row from the mean, times n squared; exact, null beyond 64 bits."""
        if not len(grid):
            return []
        edges = [int(edge) for edge in (*grid.min(axis=0), *grid.max(axis=0))]
        reach = max(abs(self.n * edge - s) for edge, s in zip(edges, self.sums * 2, strict=True))
        fits = reach * reach * self.dims < _LONG and self.n * max(map(abs, edges)) < _LONG
        kind = np.int64 if fits else object  # Python's own numbers have no limit
        away = self.n * grid.astype(np.int64).astype(kind) - np.array(self.sums, kind)
        return [int(x) if x < _LONG else None for x in (away * away).sum(axis=1)]


def to_grid(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors and their grid points, whole numbers held as doubles.

    Vectors with a component too large for exact whole numbers are not usable.
    """
    places, rows = matrix(vectors, dims)
    near = (np.abs(rows) < _EXACT / STEPS - ORIGIN).all(axis=1) if dims else np.zeros(0, bool)
    return places[near], np.floor(rows[near] * STEPS) + ORIGIN


def _grid_points(table: DataFrame, column: str, dims: int) -> DataFrame:
    """The different grid points of a table, as bytes of 64-bit numbers, written to the shared folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, grid = to_grid(batch.column(0), dims)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in grid.astype("<i8")], pa.binary())], ["point"])

    spark, path = table.sparkSession, run_dir(table.sparkSession, "grid-points")
    table.select(column).mapInArrow(run, "point binary").distinct().write.parquet(path)
    return spark.read.schema("point binary").parquet(path)


def _totals(points: DataFrame, dims: int, kind: str, summed: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sums over all points of the numbers that summed gives for a block of them; each task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = summed(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8").reshape(-1, dims))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = points.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [row["value"] for row in sorted(found, key=lambda row: row["place"])]


def _covariance(points: DataFrame, dims: int, n: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    def summed(grid: np.ndarray) -> np.ndarray:
        away = centred(grid)
        return (away.T @ away).ravel()

    return np.array(_totals(points, dims, "double", summed)).reshape(size, size) / n


def fit(table: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """Learn a whitening from all different vectors of a table.

    Also gives the largest difference between the covariance of the whitened
    vectors, measured over the table, and the identity.  Directions without
    variance are left out.  Without a usable vector, or with only one, there is
    no whitening (None).
    """
    dims = dimensions(table, column)
    points = _grid_points(table, column, dims)
    n, *sums = _totals(points, dims, "long", lambda grid: np.concatenate([[len(grid)], grid.sum(axis=0)])) or [0]
    if n < 2:
        return None, 0.0
    mean = np.array([s / n for s in sums])
    covariance = _covariance(points, dims, n, lambda grid: grid - mean, dims)
    values, vectors = eigenvectors(covariance)
    kept = min(components, int((values > LEAST_VARIANCE * values[0]).sum()))
    model = Whitening(dims, n, sums, vectors[:, :kept], values[:kept], float(np.trace(covariance)))
    return model, float(np.abs(_covariance(points, dims, n, model.apply, kept) - np.eye(kept)).max())


def whiten(table: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: key, component (from 1), deviation and whitened.

    Repeated rows each give their own; rows with a null or unusable vector none.
    """
    schema = table.select(key).schema.add("component", "integer").add("deviation", "long").add("whitened", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows if model else 0, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                places, grid = to_grid(part.column(1), model.dims)
                white = model.apply(grid)
                each = np.repeat(np.arange(len(places)), white.shape[1])
                columns = [part.column(0).take(pa.array(places[each])), pa.array(np.tile(np.arange(1, white.shape[1] + 1, dtype=np.int32), len(places)))]
                columns += [pa.array(model.deviations(grid), pa.int64()).take(pa.array(each)), pa.array(white.ravel())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return table.select(key, column).mapInArrow(run, schema)


def whitened_components(table: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector with the figures of the fit.

    Columns: key, component, n (different vectors), deviation, whitened,
    explained (the component's share of the variance) and identity_error.
    """
    model, error = fit(table, column, components)
    shares = [] if model is None else (model.values / model.total).tolist()
    explained = F.element_at(F.array(*map(F.lit, shares)), F.col("component")) if shares else F.lit(None).cast("double")
    return whiten(table, model, key, column).select(
        key, "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )
