"""Whiten embeddings: turn them so that their components are uncorrelated and vary alike.

Spark adds up means and covariances over all vectors. The covariance, whose size
depends on the dimension alone, is then taken apart on the driver by spectral
divide-and-conquer: the polar factor of the covariance less a shift tells the
directions above the shift from those below, which splits the space in two, and each
half is split again down to single components. The polar factor comes from the
QR-based dynamically weighted Halley iteration, which needs no inverse and few
steps. The directions, scaled, are broadcast to whiten every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.llm.batches import append_columns

EPS = np.finfo(float).eps
# Components whose share of the whole variance is below this hold rounding errors only.
LEAST_SHARE = 1e-13


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; its sign, for eigenvalues away from 0."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = max(1 / np.linalg.cond(x, 1) / np.sqrt(n), EPS) if np.linalg.matrix_rank(x) == n else EPS
    for _ in range(30):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        p = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:n] @ basis[n:].T
        new = (new + new.T) / 2
        low = min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-10 and 1 - low < 1e-10:
            break
    return x


def spectral_split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors, as columns, of a symmetric matrix, in no order."""
    n, mean = len(a), np.trace(a) / len(a)
    if n == 1 or np.linalg.norm(a - mean * np.eye(n)) <= EPS * n * np.linalg.norm(a):
        return np.diag(a).copy(), np.eye(n)
    # The mean of the eigenvalues always lies between them; the middle of the diagonal splits more evenly.
    for shift in (np.median(np.diag(a)), mean):
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = int(round(np.trace(above)))
        if 0 < rank < n:
            break
    else:
        return np.linalg.eigh(a)  # eigenvalues too close to be told apart by a shift
    # Subspace iteration on the projector: its range first, the rest of the space after it.
    columns = np.argsort(-np.diag(above))
    basis = np.linalg.qr(above[:, columns[:rank]])[0]
    basis = np.linalg.qr(above @ basis)[0]
    rest = np.linalg.svd(np.eye(n) - basis @ basis.T)[0][:, :n - rank]
    parts = []
    for half in (basis, rest):
        inner = half.T @ a @ half
        values, vectors = spectral_split((inner + inner.T) / 2)
        parts.append((values, half @ vectors))
    return np.concatenate([v for v, _ in parts]), np.hstack([v for _, v in parts])


@dataclass
class Whitening:
    """What a fit learns: counts and sums of the vectors, and the components by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one unit column per component
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float = 0.0  # largest entry of the whitened covariance less the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; whole numbers are centred before they are rounded to floating point."""
        return (x * self.n - self.sums) / self.n if x.dtype.kind == "i" else x - self.sums / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is not null or empty and holds neither nulls nor non-finite numbers."""
    bad = lambda x: x.isNull() | ~(F.abs(x.cast("double")) < float("inf"))
    return vectors.where((F.size("embedding") > 0) & ~F.exists("embedding", bad))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.int64 if flat.dtype.kind == "i" else np.float64)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the array that `measure` makes of a batch; empty without vectors.

    Every task sends one number for each entry, and Spark adds these up, so the
    driver gets one array whatever the number of tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("embedding").mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return sums.orderBy("place").toArrow().column("total").to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn to whiten `vectors`, keeping up to `components` of the largest variance.

    `embedding` is an array of numbers of one length. Whole numbers are added up
    exactly. Vectors that are null, empty or hold nulls or non-finite numbers take no
    part; repeated rows count each. Components without variance are left out, so a
    table of fewer than two different vectors gives none.
    """
    used = usable_vectors(vectors)
    whole = isinstance(vectors.schema["embedding"].dataType.elementType, T.IntegralType)
    totals = _totals(used, lambda x: np.concatenate([[len(x)], x.sum(0)]), "bigint" if whole else "double")
    if not len(totals):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    size = len(totals) - 1
    model = Whitening(int(totals[0]), totals[1:], np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        d = model.centred(x)
        return d.T @ d

    covariance = _totals(used, products, "double").reshape(size, size) / model.n
    values, vectors_ = spectral_split((covariance + covariance.T) / 2)
    order = np.argsort(-values)
    order = order[values[order] > LEAST_SHARE * np.trace(covariance)][:components]
    # Signs are free; the largest entry of each direction is made positive.
    directions = vectors_[:, order]
    directions = directions * np.sign(directions[np.abs(directions).argmax(0), np.arange(len(order))])
    fitted = Whitening(model.n, model.sums, directions, values[order], values[order] / max(np.trace(covariance), np.finfo(float).tiny))
    if len(order):
        def moments(x: np.ndarray) -> np.ndarray:
            w = fitted.apply(x)
            return np.vstack([w.sum(0), w.T @ w])

        found = _totals(used, moments, "double").reshape(-1, len(order)) / model.n
        fitted.identity_error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(len(order))).max())
    return fitted


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """`vectors` with `whitened`, one number for each component of the model; unusable vectors are dropped.

    An input column named whitened is replaced.
    """
    def run(column: pa.Array) -> list[pa.Array]:
        return [pa.array(list(model.apply(_matrix(column))), pa.list_(pa.float64()))]

    return append_columns(usable_vectors(vectors), "whitened array<double>", run, text="embedding")
