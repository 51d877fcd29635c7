"""Whitening of embeddings that occur many times each.

Components are stored as fixed-point integers, so equal vectors can be grouped
and sums are exact.  The covariance is fitted on the distinct vectors, each
weighted by how often it occurs, and each distinct vector is whitened once;
the rows then fetch the result by their vector.  What tasks send on for the
fit are sums over whole partitions, whose size depends on the number of
dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid.session import materialize, ship_package

COMPONENTS = 32
_ROWS_AT_ONCE = 8192
_LARGEST = float(1 << 40)


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` of every component; null for a vector with a null, non-finite or huge component."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST))
    return F.when(usable, F.transform(vector, lambda c: F.floor(scale * c.cast("double")) + F.lit(offset).cast("long")))


def _matrices(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors (one a row) and weights of a batch, a bounded number at a time."""
    for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
        part = batch.slice(start, _ROWS_AT_ONCE)
        yield part.column(0).flatten().to_numpy().reshape(-1, dimensions), part.column(1).to_numpy()


def _summed(rows: DataFrame, dimensions: int, size: int, kind: str, add: Callable) -> np.ndarray:
    """``add(vectors, weights)``, an array of ``size`` numbers, summed over all rows of (vector, weight)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for vectors, weights in _matrices(batch, dimensions):
                total += add(vectors, weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["at", "value"])

    sums = rows.mapInArrow(partial, f"at int, value {'long' if kind == 'int64' else 'double'}").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    total = np.zeros(size, kind)
    total[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


class Whitener:
    """Mean and scaled components of a covariance, from ``n`` vectors with integer sums ``sums``."""

    def __init__(self, n: int, sums: np.ndarray, components: int):
        self.n, self.sums, self.components = n, sums, components
        self.near = sums // max(n, 1)
        self.rest = (sums - n * self.near) / max(n, 1)
        self.axes = np.zeros((len(sums), 0))
        self.explained = np.zeros(0)

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the integer part is taken off first, so nothing is rounded away."""
        return (vectors - self.near) - self.rest

    def fit(self, covariance: np.ndarray) -> None:
        """Keep the components with the largest eigenvalues, as far as they hold any variance."""
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:self.components], axes[:, ::-1][:, :self.components]
        held = values > np.trace(covariance) * len(covariance) * np.finfo(float).eps
        self.axes = axes[:, held] / np.sqrt(values[held])
        self.explained = values[held] / max(np.trace(covariance), np.finfo(float).tiny)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Exact sums of (n * x - sums) squared; null where one exceeds 64 bits."""
        apart = self.n * (vectors - self.near) - (self.sums - self.n * self.near)
        large = np.square(apart.astype(float)).sum(axis=1) > 2.0**62
        exact = np.where(large, 0, np.square(np.where(large[:, None], 0, apart)).sum(axis=1))
        return pa.array(exact, pa.int64(), mask=large)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64, offset: int = 0,
           components: int = COMPONENTS, weighted: bool = True) -> DataFrame:
    """Whiten every vector with the covariance of all of them.

    One row per usable input row: its id, ``n`` (vectors behind the fit),
    ``deviation`` (sum over the dimensions of (n * x - sum of x) squared,
    exact), ``whitened`` (array, one number per component, by falling
    eigenvalue), ``explained`` (array, each component's share of the variance)
    and ``identity_error``, the largest absolute entry of the covariance of
    ``whitened`` minus the identity.  x is a component in fixed point,
    ``floor(scale * c) + offset``.  With ``weighted`` off, each distinct vector
    counts once in the fit.

    Vectors that are null or hold a null, non-finite or huge (2**40) component
    are left out, and so are those whose length is not the most common one
    (the longest of equally common ones).  Components without variance are
    left out, so equal vectors alone give empty arrays.  ``deviation`` is null
    beyond 62 bits.  Repeated rows and null ids count like any other.  An empty
    table gives no rows.  Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    vectors = rows.select(id_col, fixed_point(F.col(vector_col), scale, offset).alias("_x")).filter(F.size("_x") > 0)
    distinct = materialize(vectors.groupBy("_x").agg(F.count(F.lit(1)).alias("copies")), spark)
    lengths = distinct.groupBy(F.size("_x").alias("length")).agg(F.sum("copies").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    dimensions = common["length"] if common else 1
    distinct = distinct.filter(F.size("_x") == dimensions)
    fit_rows = distinct.select("_x", (F.col("copies") if weighted else F.lit(1)).cast("long").alias("weight"))

    totals = _summed(fit_rows, dimensions, dimensions + 1, "int64", lambda x, w: np.append(w @ x, w.sum()))
    model = Whitener(int(totals[-1]), totals[:-1], components)

    def product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return ((centred * w[:, None]).T @ centred).ravel()

    covariance = _summed(fit_rows, dimensions, dimensions**2, "float64", product).reshape(dimensions, -1) / max(model.n, 1)
    model.fit(covariance)
    kept = model.axes.shape[1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for x, weights in _matrices(batch, dimensions):
                z = model.centred(x) @ model.axes
                offsets = np.arange(len(x) + 1, dtype=np.int32) * kept
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(x)), pa.array(weights), model.deviations(x),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(z.ravel()))], names=["_x", "weight", "deviation", "whitened"])
                start += len(x)

    done = materialize(fit_rows.mapInArrow(apply, "_x array<long>, weight long, deviation long, whitened array<double>"), spark)

    def whitened_product(z: np.ndarray, w: np.ndarray) -> np.ndarray:
        with_one = np.column_stack([z, np.ones(len(z))])
        return ((with_one * w[:, None]).T @ with_one).ravel()

    error = 0.0
    if kept:
        moments = _summed(done.select("whitened", "weight"), kept, (kept + 1)**2, "float64", whitened_product)
        moments = moments.reshape(kept + 1, -1) / model.n
        error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(kept)).max())
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return vectors.join(done, "_x").select(
        id_col, F.lit(model.n).cast(T.LongType()).alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error"))
