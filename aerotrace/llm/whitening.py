"""Whiten vectors along their main axes by Chebyshev-filtered subspace iteration.

The covariance matrix is never formed. A pass over the stored vectors gives
the product of the covariance with a narrow block of directions: each task
centres its rows and multiplies them, and Spark adds the tasks' blocks. A
polynomial in the covariance, built up by the three-term Chebyshev recurrence
with one pass a step, stays small on the unwanted part of the spectrum and
grows steeply above it. After each polynomial the block is made orthonormal
(QR) and turned to the best axes within it (Rayleigh-Ritz), until the
residuals certify the wanted ones.

What reaches the driver has the size of the block, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotrace.llm.storage import stored
from aerotrace.llm.vectors import finite

DEGREE = 10
LANCZOS_STEPS = 8
MOST_ROUNDS = 60
#: Residual of a certified axis, in parts of the largest eigenvalue.
TOLERANCE = 1e-13
#: Eigenvalues below this part of the total variance are none.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Number and sums of the fitted vectors, and their main axes by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float
    identity_error: float = 0.0
    residuals: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distances from the mean; the integers are subtracted before any rounding."""
        return (self.n * x - self.sums) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.values)


def whole_vectors(vectors: DataFrame, scale: float = 1024.0, offset: int = 100_000) -> DataFrame:
    """vec_id and x, the components as integers floor(scale * c) + offset.

    Vectors that are null, empty or hold null or non-finite components are
    left out, and so are those not of the most common length.
    """
    usable = (vectors.where(finite())
              .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x")))
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return usable.where(F.size("x") == (common.width if common else 0))


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all rows; tasks send one value for each of its cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_integers(batch)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = (rows.select("x").mapInArrow(run, f"cell long, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect())
    return np.array([c.value for c in cells])


def _lower_end(product: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """A value hardly above the least eigenvalue, from a few Lanczos steps."""
    basis = np.zeros((width, 0))
    q = rng.normal(size=width)
    rest = float(np.linalg.norm(q))
    images = []
    for _ in range(min(width, LANCZOS_STEPS)):
        basis = np.column_stack((basis, q / rest))
        images.append(product(basis[:, -1:])[:, 0])
        q = images[-1] - basis @ (basis.T @ images[-1])
        q -= basis @ (basis.T @ q)
        rest = float(np.linalg.norm(q))
        if rest <= 1e-9 * np.linalg.norm(images[-1]):
            rest = 0.0
            break
    inner = basis.T @ np.column_stack(images)
    values, turned = np.linalg.eigh((inner + inner.T) / 2)
    return max(0.0, float(values[0] - rest * abs(turned[-1, 0])))


def main_axes(product: Callable[[np.ndarray], np.ndarray], width: int, count: int,
              seed: int = 11) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, their unit vectors and residuals.

    ``product`` multiplies a block of columns by a symmetric matrix without
    negative eigenvalues. The block holds four times the wanted axes, so that
    near ties among these do not slow it down.
    """
    rng = np.random.default_rng(seed)
    count = min(count, width)
    size = min(width, 4 * count)
    low = _lower_end(product, width, rng) if size < width else 0.0
    block, _ = np.linalg.qr(rng.normal(size=(width, size)))
    before = np.inf
    for _ in range(MOST_ROUNDS):
        image = product(block)
        inner = block.T @ image
        values, turned = np.linalg.eigh((inner + inner.T) / 2)
        values, turned = values[::-1], turned[:, ::-1]
        block, image = block @ turned, image @ turned
        residuals = np.linalg.norm(image - block * values, axis=0)[:count]
        worst = float(residuals.max()) / max(float(values[0]), 1e-300)
        # Below 1e-11 only rounding is left once a round stops helping.
        if worst <= TOLERANCE or (worst < 1e-11 and worst > before / 4) or values[0] <= 0:
            return values[:count], block[:, :count], residuals
        before = worst
        high = max(float(values[-1]), low + 1e-6 * float(values[0]))
        block, _ = np.linalg.qr(_filtered(product, block, image, low, high, float(values[0])))
    raise ArithmeticError(f"axes not certified after {MOST_ROUNDS} rounds: residual {worst:.1e}")


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray,
              low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix, small on [low, high] and 1 at ``top``, times the block."""
    middle, half = (high + low) / 2, (high - low) / 2
    first = half / (top - middle)
    sigma, old, new = first, block, (image - middle * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - sigma)
        old, new = new, (product(new) - middle * new) * (2 * following / half) - sigma * following * old
        sigma = following
    return new


def fit_whitening(rows: DataFrame, count: int = 8) -> Whitening | None:
    """Fit on all rows of x (see ``whole_vectors``), best stored; None without rows.

    Axes without variance are left out, so there may be fewer than ``count``.
    """
    sums = _added(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    fitted = Whitening(int(sums[-1]), sums[:-1], np.zeros((len(sums) - 1, 0)), np.zeros(0), 0.0)
    centred, n, width = fitted.centred, fitted.n, len(sums) - 1
    fitted.total = float(_added(rows, lambda x: np.array([(centred(x) ** 2).sum()]), "double")[0]) / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return z.T @ (z @ block)
        return _added(rows, part, "double").reshape(block.shape) / n

    if fitted.total > 0:
        values, axes, residuals = main_axes(product, width, count)
        real = values > NO_VARIANCE * fitted.total
        fitted = Whitening(n, sums[:-1], axes[:, real], values[real], fitted.total, 0.0, residuals[real])
        found = fitted.axes.shape[1]

        def moments(x: np.ndarray) -> np.ndarray:
            w = fitted.whiten(x)
            return np.vstack((w.T @ w, w.sum(axis=0)))
        seen = _added(rows, moments, "double").reshape(found + 1, found) / n
        off = seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(found)
        fitted.identity_error = float(np.abs(off).max())
    return fitted


def _deviations(x: np.ndarray, fitted: Whitening) -> pa.Array:
    """Sum over dimensions of (n * x - sums)^2 in exact integers of any size."""
    apart = fitted.n * x - fitted.sums
    if float((apart.astype(float) ** 2).sum(axis=1).max(initial=0)) < 2.0 ** 62:
        return pa.array((apart ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([int(v) for v in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))


OUTPUT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def whitened(vectors: DataFrame, count: int = 8) -> DataFrame:
    """One row for each vector and axis: its whitened coordinate and how the fit did.

    Columns: vec_id, component (from 1), n (fitted vectors), deviation (see
    ``_deviations``), whitened, explained (the axis' part of all variance) and
    identity_error (largest entry of the whitened covariance minus the
    identity). See ``whole_vectors`` for vectors that take no part. Repeated
    rows and rows without vec_id count like any other. Vectors without any
    variance, a single one for instance, have no axes and give no rows.
    """
    rows = stored(whole_vectors(vectors).select(F.col("vec_id").cast("long"), "x"), "whole-vectors")
    fitted = fit_whitening(rows, count)
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], OUTPUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = len(fitted.values)
        for batch in batches:
            if not len(batch):
                continue
            x = _integers(batch)
            each = pa.array(np.repeat(np.arange(len(x)), axes))
            axis = np.tile(np.arange(axes), len(x))
            yield pa.record_batch(
                [batch.column("vec_id").take(each), pa.array(axis + 1, pa.int32()),
                 pa.array(np.full(len(axis), fitted.n)), _deviations(x, fitted).take(each),
                 pa.array(fitted.whiten(x).ravel()), pa.array((fitted.values / fitted.total)[axis]),
                 pa.array(np.full(len(axis), fitted.identity_error))],
                [c.split()[0] for c in OUTPUT.split(", ")])
    return rows.mapInArrow(run, OUTPUT)
