"""Whiten vectors: turn them so that their components are uncorrelated and of equal spread.

The scatter of the vectors about their mean is summed exactly by Spark.  Its
pivoted Cholesky factor is then rotated from the right, two columns at
a time, until all columns are orthogonal (one-sided Jacobi).  The squared lengths of
the columns are the eigenvalues of the covariance, and their directions the components.
This never forms or squares a rounded matrix, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import picked
from starmart.llm.vectors import matrices, on_grid, usable
from starmart.session import saved, ship_code

#: Largest whole number in a vector.
LARGEST = 1 << 40

#: Sums of fractions are added up as whole numbers of this size.
_UNIT = 2.0 ** 50


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: the mean, split into a whole vector and the rest, and the components."""

    n: int
    whole: np.ndarray
    sums: np.ndarray  #: exact sums of the vectors less ``whole``
    directions: np.ndarray  #: one unit vector per column
    variances: np.ndarray
    total: float  #: of all variances

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        rest = (self.sums / self.n).astype(np.float64)
        return (vectors - self.whole - rest) @ (self.directions / np.sqrt(self.variances))

    def deviation(self, vectors: np.ndarray) -> pa.Array:
        """The squared length of n times each vector's distance from the mean, exactly."""
        apart = vectors - self.whole
        size = self.n * int(np.abs(apart).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        kind = np.int64 if size * size * max(1, apart.shape[1]) < 1 << 63 else object
        squares = ((apart.astype(kind) * self.n - self.sums.astype(kind)) ** 2).sum(axis=1)
        return pa.array(squares.tolist(), pa.decimal128(38, 0))


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``measure``, which gives whole numbers for a block of vectors.

    Each task sends one row for each number.  The result is exact in any order of adding.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(vectors).astype(object) for _, vectors in matrices(batches)), 0)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int64()), pa.array(list(total), pa.decimal128(38, 0))],
                                  ["AT", "SUM"])

    sums = rows.select("V").mapInArrow(add, "AT long, SUM decimal(38,0)").groupBy("AT").agg(F.sum("SUM").alias("SUM"))
    return np.array([int(r.SUM) for r in sums.orderBy("AT").collect()], dtype=object)


def _products(apart: np.ndarray) -> np.ndarray:
    """Exact sums and products of the columns of a block of whole vectors."""
    largest = int(np.abs(apart).max())
    # Sums of products below 2^53 are exact in floating point, and much faster.
    kind, back = (np.float64, np.int64) if largest * largest * len(apart) < 1 << 53 else (object, object)
    apart = apart.astype(kind)
    return np.concatenate([apart.sum(axis=0), (apart.T @ apart).ravel()]).astype(back)


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor F with F @ F.T equal to ``covariance``.

    Each step takes the row with the most variance left, so F is triangular in the order
    in which rows are taken.  It has as many columns as the rank.
    """
    left = np.diag(covariance).copy()
    factor = np.zeros((len(left), 0))
    smallest = left.max(initial=0) * len(left) * np.finfo(float).eps
    open_ = np.ones(len(left), dtype=bool)
    while open_.any() and (left[open_] > smallest).any():
        row = int(np.argmax(np.where(open_, left, -np.inf)))
        column = (covariance[:, row] - factor @ factor[row]) / np.sqrt(left[row])
        column[~open_] = 0
        column[row] = np.sqrt(left[row])
        open_[row] = False
        factor = np.column_stack([factor, column])
        left -= column ** 2
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; longest first."""
    a = factor.T.copy()  # columns lie together as rows
    for _ in range(sweeps):
        turned = False
        for i in range(len(a) - 1):
            for j in range(i + 1, len(a)):
                p, q, both = a[i] @ a[i], a[j] @ a[j], a[i] @ a[j]
                if abs(both) <= 1e-15 * np.sqrt(p * q):
                    continue
                turned = True
                slope = (q - p) / (2 * both)
                tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                a[i], a[j] = cosine * (a[i] - tangent * a[j]), cosine * (tangent * a[i] + a[j])
        if not turned:
            break
    return a[np.argsort(-(a * a).sum(axis=1), kind="stable")].T


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Learn the ``components`` directions of greatest variance from the whole vectors V of all ``rows``."""
    first = _summed(rows, lambda x: np.concatenate([[len(x)], x.sum(axis=0, dtype=object)]))
    if not len(first):
        return None
    n, total = first[0], first[1:]
    whole = np.array([(2 * s + n) // (2 * n) for s in total], dtype=np.int64)
    width = len(whole)
    found = _summed(rows, lambda x: _products(x - whole))
    sums, products = found[:width], found[width:].reshape(width, width)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    axes = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (axes * axes).sum(axis=0)
    return Whitening(n, whole, sums, axes[:, :components] / np.sqrt(variances[:components]), variances[:components],
                     float(np.trace(covariance)))


def _identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    def measure(vectors: np.ndarray) -> np.ndarray:
        white = fitted(vectors)
        sums = np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])
        return np.array([int(x) for x in np.rint(sums * _UNIT)], dtype=object)

    found = (_summed(rows, measure) / fitted.n).astype(np.float64) / _UNIT
    k = fitted.directions.shape[1]
    mean, products = found[:k], found[k:].reshape(k, k)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
           steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project every vector on the ``components`` directions of greatest variance, each scaled to variance 1.

    Vectors lie on a grid: component c counts as floor(steps * c) + offset.
    Returns one row per vector and component: ID, COMPONENT (from 1), N (vectors in all), DEVIATION
    (squared length of N times the distance from the mean, exact), WHITENED, EXPLAINED (the
    component's share of all variance) and IDENTITY_ERROR (largest difference between the
    covariance of all whitened vectors and the identity; one value).

    Left out are rows without an id, and vectors that are null, hold null or non-finite components or ones
    beyond :data:`LARGEST` on the grid, or are of another length than most.  Repeated rows each count.
    Directions without any variance are no components: equal vectors,
    a single one and an empty table give no rows.
    """
    spark = df.sparkSession
    ship_code(spark)
    rows = usable(picked(df, ID=id_col, V=vector_col), "ID", "V")
    rows = saved(on_grid(rows, steps, offset, LARGEST), "grid-vectors")
    fitted = fit_whitening(rows, components)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "ID long, COMPONENT int, N long, DEVIATION decimal(38,0), WHITENED double, "
                                         "EXPLAINED double, IDENTITY_ERROR double")
    sent = spark.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in matrices(batches):
            white = sent.value(vectors)
            ends = pa.array(np.arange(0, white.size + 1, white.shape[1]), pa.int32())
            yield pa.record_batch([batch.column(0), sent.value.deviation(vectors),
                                   pa.ListArray.from_arrays(ends, pa.array(white.ravel()))], ["ID", "DEVIATION", "WHITE"])

    shares = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances))
    return (rows.mapInArrow(project, "ID long, DEVIATION decimal(38,0), WHITE array<double>")
            .select("ID", "DEVIATION", F.posexplode("WHITE").alias("_at", "WHITENED"))
            .select("ID", (F.col("_at") + 1).alias("COMPONENT"), F.lit(fitted.n).cast("long").alias("N"), "DEVIATION",
                    "WHITENED", F.get(shares, F.col("_at")).alias("EXPLAINED"),
                    F.lit(_identity_error(rows, fitted)).alias("IDENTITY_ERROR")))
