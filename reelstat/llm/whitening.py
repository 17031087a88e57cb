"""Whitening of embeddings by shifted Cholesky QR.

Vectors are put on a grid of whole numbers, so counts, sums and distances are
exact.  The distinct vectors, centred, are the rows of a tall matrix.  Each pass
over it sums the Gram matrix of the rows divided by the triangular factors found
so far, and its Cholesky factor makes them closer to orthonormal.  A small shift
lets the first factor exist for nearly dependent columns too.  The product of
the factors has the singular values and right singular vectors of the whole
matrix, without the loss of digits of a single Gram matrix.

Only square matrices as wide as a vector pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import materialize

CELLS = 64  # grid cells per unit
OFFSET = 1_000_000
COMPONENTS = 16
PASSES = 3
_LARGEST = 2.0**32
_NO_VARIANCE = 1e-9  # beside the largest singular value


class Whitening(NamedTuple):
    """What whitening needs to know of the fitted vectors."""

    n: int
    sums: np.ndarray  # by dimension, whole numbers
    vectors: np.ndarray  # a column for each component
    variances: np.ndarray
    total_variance: float
    identity_error: float


def grid_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector as whole numbers ``x = floor(CELLS * entry) + OFFSET``.

    Rows whose vector is missing, empty, or holds missing, non-finite or
    absurdly large entries are left out.
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c) < _LARGEST, F.lit(False))) & (F.size(column) > 0)
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * CELLS) + OFFSET)
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches with their vectors as the rows of a matrix."""
    for batch in batches:
        if len(batch):
            yield batch, batch.column("x").flatten().to_numpy().reshape(len(batch), -1)


def _sum_matrices(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all blocks of rows of the matrices that ``of`` makes of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(block) for _, block in _blocks(batches))
        if isinstance(total, np.ndarray):
            row, column = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (row, column, total)], names=["row", "column", "value"])

    cells = vectors.select("x").mapInArrow(run, f"row long, column long, value {kind}").groupBy("row", "column").agg(F.sum("value"))
    found = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    for row, column, value in cells.collect():  # a cell for each pair of dimensions
        found[row, column] = value
    return found


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct vectors ``x`` of the most common length; none if there are no vectors.

    Components without variance are left out, so there may be fewer than asked for.
    """
    distinct = materialize(vectors.select("x").distinct(), "fitted_vectors")
    width, n = next(iter(distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").take(1)), (0, 0))
    if not n:
        return None
    distinct = distinct.where(F.size("x") == width)
    (sums,) = _sum_matrices(distinct, lambda x: x.sum(axis=0, keepdims=True), "long", (1, width))

    factor = np.eye(width)
    for turn in range(PASSES):

        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, _centred(x, n, sums).T)
            return rows @ rows.T

        found = _sum_matrices(distinct, gram, "double", (width, width))
        found = (found + found.T) / 2
        if not found.any():
            break
        shifted = found + 11 * np.finfo(float).eps * width * np.trace(found) * np.eye(width)
        try:
            lower = np.linalg.cholesky(found if turn else shifted)
        except np.linalg.LinAlgError:  # dependent dimensions stay dependent
            lower = np.linalg.cholesky(shifted)
        factor = lower.T @ factor

    _, singular, right = np.linalg.svd(factor if found.any() else np.zeros((width, width)))
    variances = singular**2 / n
    kept = min(components, int((singular > singular[0] * _NO_VARIANCE).sum()))
    model = Whitening(n, sums, right[:kept].T, variances[:kept], float(variances.sum()), 0.0)
    if not kept:
        return model
    covariance = _sum_matrices(distinct, lambda x: (w := project(x, model)).T @ w, "double", (kept, kept)) / n
    return model._replace(identity_error=float(np.abs(covariance - np.eye(kept)).max()))


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    """The rows of ``x`` on the components, each divided by its standard deviation."""
    return _centred(x, model.n, model.sums) @ model.vectors / np.sqrt(model.variances)


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable row of ``embeddings`` (``vec_id`` and the vector).

    One row per ``vec_id`` and ``component`` (from 1, by falling variance):
    ``n`` distinct vectors were fitted, each counting once however often it
    occurs; ``deviation`` is the squared distance from their mean in units of
    ``1 / n``, exact, or missing beyond 64 bits; ``whitened`` is the coordinate;
    ``explained`` is the component's share of the variance; ``identity_error`` says
    how far the whitened vectors' covariance is from the identity.  Vectors that
    ``grid_vectors`` leaves out and those of another than the most common length
    have no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = grid_vectors(embeddings, column)
    model = fit(vectors, components)
    if not model:
        return embeddings.sparkSession.createDataFrame([], schema)
    kept = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            away = model.n * x - model.sums
            large = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63
            columns = [
                np.repeat(batch.column("vec_id"), kept),
                np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                np.full(len(x) * kept, model.n),
                pa.array(np.repeat((away * away).sum(axis=1), kept), mask=np.repeat(large, kept)),
                project(x, model).ravel(),
                np.tile(model.variances / model.total_variance, len(x)),
                np.full(len(x) * kept, model.identity_error),
            ]
            names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return vectors.where(F.size("x") == len(model.sums)).mapInArrow(run, schema)
