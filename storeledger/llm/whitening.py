"""Embedding whitening: projects vectors on principal components of equal variance.

The covariance comes from squares alone (polarisation): since
(a + b)^2 = a^2 + b^2 + 2ab, the variance of the sum of two dimensions minus
their own variances is twice their covariance. Tasks add up the squares of
every dimension and of every sum of two dimensions; each returns one small
triangle of totals. Entries become whole numbers, and are centred on the
whole number next to their mean before they are squared. What the mean is off
that number by is taken into account exactly at the end, in whole numbers of
any size, so the covariance is exact however many vectors there are.

Rows without a finite vector are left out, before anything is counted.
Missing entries of shorter vectors count as zero. Repeated rows and ids count
as often as they occur. Components without any variance have whitened values
of zero. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.vectors import matrix, whole_vectors

SCALE = 64             # entries become floor(SCALE * entry); adding a constant to all would change no result
NO_VARIANCE = 1e-12    # share of the largest eigenvalue below which a component is rounding noise

RESULT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: `centre` + `rest` / `n` is the exact mean of the whole-number vectors."""

    n: int
    centre: np.ndarray      # whole number next to the mean, by dimension
    rest: np.ndarray        # n * (mean - centre), a whole number
    axes: np.ndarray        # unit eigenvectors over the root of their eigenvalue, by dimension and component
    explained: np.ndarray   # share of the total variance, by component

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - self.rest / self.n) @ self.axes

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum of (n*x - S)^2 over the dimensions, NULL where it doesn't fit 64 bits; S is the sum of x over all vectors."""
        far = self.n * (vectors - self.centre) - self.rest
        fits = (far.astype(float) ** 2).sum(1) < 2.0 ** 63
        return pa.array((far * far).sum(1), mask=~fits)


def _square_sums(rows: np.ndarray) -> np.ndarray:
    """By pair of columns i < j the sum of (a_i + a_j)^2, on the diagonal that of a_i^2."""
    if rows.dtype == np.int64 and len(rows) * 4.0 * np.abs(rows).max(initial=0) ** 2.0 > 2.0 ** 62:
        rows = rows.astype(object)
    sums = np.zeros((rows.shape[1],) * 2, rows.dtype)
    for i in range(rows.shape[1]):
        sums[i, i + 1:] = ((rows[:, i, None] + rows[:, i + 1:]) ** 2).sum(0)
        sums[i, i] = (rows[:, i] ** 2).sum()
    return sums


def _totals(vectors: DataFrame, transform, width: int, number: str) -> np.ndarray:
    """`_square_sums` over all vectors after `transform`; `number` is the SQL type that holds a total."""
    kind = pa.decimal128(38) if number.startswith("decimal") else pa.float64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            sums = sums + _square_sums(transform(batch.column("_x"))).astype(object)
        if np.ndim(sums):
            i, j = np.triu_indices(len(sums))
            yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32),
                                   "total": pa.array(sums[i, j].tolist(), kind)})

    rows = (vectors.select("_x").mapInArrow(partial, f"i int, j int, total {number}")
            .groupBy("i", "j").agg(F.sum("total").cast(number).alias("total")).collect())
    out = np.zeros((width, width), object)
    for i, j, total in rows:
        out[i, j] = int(total) if number.startswith("decimal") else total
    return out


def _covariances(squares: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Covariances (divisor n) from the totals of `_square_sums` and the columns' sums."""
    width = len(sums)
    spread = n * squares  # n^2 times the variance of each column, or of a sum of two
    for i in range(width):
        spread[i, i] -= sums[i] ** 2
        for j in range(i + 1, width):
            spread[i, j] -= (sums[i] + sums[j]) ** 2
    out = np.zeros((width, width))
    for i in range(width):
        out[i, i] = spread[i, i] / n ** 2
        for j in range(i + 1, width):
            out[i, j] = out[j, i] = (spread[i, j] - spread[i, i] - spread[j, j]) / (2 * n ** 2)
    return out


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fits on all rows of `vectors` (column _x); None if there are none."""
    size = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_x")).alias("width")).first()
    n, width = size["n"], size["width"]
    if not n or not width:
        return None
    sums = np.zeros(width, object)
    for i, total in vectors.select(F.posexplode("_x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[i] = total
    centre = (2 * sums + n) // (2 * n)
    rest = sums - n * centre
    near = centre.astype(np.int64)
    squares = _totals(vectors, lambda x: matrix(x, width) - near, width, "decimal(38,0)")
    covariances = _covariances(squares, rest, n)
    values, axes = np.linalg.eigh(covariances)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > NO_VARIANCE * max(values[0], 0)
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)
    return Whitening(n, near, rest.astype(np.int64), axes * scale, values / (np.trace(covariances) or 1.0))


def whitened(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id",
             vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component.

    Columns: vec_id, component (1 has the largest eigenvalue), n (vectors
    fitted on), deviation (exact squared distance from the mean, times n^2),
    whitened, explained (share of the total variance) and identity_error: the
    largest difference between the covariances of the whitened values,
    measured on all of them, and the identity.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings, vector_col, SCALE, _id=F.col(id_col).cast("bigint"))
    model = fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], RESULT)
    width, kept = len(model.centre), model.axes.shape[1]
    measured = _covariances(_totals(vectors, lambda x: model.project(matrix(x, width)), kept, "double"),
                            np.zeros(kept), model.n)
    error = float(np.abs(measured - np.eye(kept)).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("_x"), width)
            values = pa.FixedSizeListArray.from_arrays(model.project(x).ravel(), kept)
            yield pa.record_batch({"vec_id": batch.column("_id"), "deviation": model.deviations(x),
                                   "whitened": values.cast(pa.list_(pa.float64()))})

    rows = vectors.mapInArrow(projected, "vec_id bigint, deviation bigint, whitened array<double>")
    shares = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
