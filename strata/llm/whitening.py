"""Whitening of embeddings: uncorrelated components of equal variance.

1. Entries become whole steps, so equal vectors meet exactly and sums are exact.  The
   distinct vectors are written once; everything is fitted to them, however often each occurs.
2. Tasks add up the vectors, then their products after the mean is taken off; one
   value for each pair of dimensions leaves a task.
3. The driver gets the covariance matrix, whose size depends on the dimensions alone, and
   finds its leading eigenvectors.
4. The components are sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.eigen import leading_eigenpairs
from strata.llm.scratch import ScratchTables
from strata.llm.vectors import is_usable, matrix, whole_steps

COMPONENTS = 16

#: Added to every step, as stored embeddings are often kept without signs.
OFFSET = 1_000_000

_SQUARES = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """What projecting a vector takes: the number and exact sum of the fitted vectors, and the components."""

    count: int
    total: np.ndarray
    #: One column for each component, already divided by its standard deviation.
    axes: np.ndarray
    #: Share of all variance in each component.
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exact."""
        return steps * self.count - self.total

    def projected(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.count @ self.axes


def offset_steps(vector: Column, scale: int, width: int) -> Column:
    """Whole steps of a vector, with zeros up to ``width`` entries, raised by ``OFFSET``."""
    steps = whole_steps(vector, scale)
    padded = F.concat(steps, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(steps)))
    return F.transform(padded, lambda x: x + OFFSET)


def summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all blocks of vectors, flat.  Its size must not depend on the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0), width)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = vectors.select("steps").mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(
        F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()


def fit_whitening(distinct: DataFrame, width: int, components: int) -> Whitening:
    """Fit to a stored table of distinct vectors (column ``steps``)."""
    sums = summed(distinct, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not len(sums):
        return Whitening(0, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0))
    count, total = int(sums[-1]), sums[:-1]

    def products(steps: np.ndarray) -> np.ndarray:
        apart = (steps * count - total) / count
        return apart.T @ apart

    covariance = summed(distinct, width, products, "double").reshape(width, width) / count
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    varied = values > width * np.finfo(float).eps * values.max(initial=0.0)
    values, vectors = values[varied], vectors[:, varied]
    return Whitening(count, total, vectors / np.sqrt(values), values / np.trace(covariance))


def identity_error(distinct: DataFrame, width: int, fitted: Whitening) -> float | None:
    """The largest difference between the whitened vectors' covariance and the identity."""
    size = len(fitted.explained)
    if not size:
        return None

    def products(steps: np.ndarray) -> np.ndarray:
        white = fitted.projected(steps)  # centred, as the mean went before the projection
        return white.T @ white

    return float(np.abs(summed(distinct, width, products, "double").reshape(size, size) / fitted.count - np.eye(size)).max())


def exact_squares(apart: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact."""
    most = int(np.abs(apart).max(initial=0))
    if most * most * apart.shape[1] < 1 << 63:
        return pa.array((apart * apart).sum(axis=1), pa.int64()).cast(_SQUARES)
    return pa.array([Decimal(int(x)) for x in (apart.astype(object) ** 2).sum(axis=1)], _SQUARES)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = 64,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened components of every vector.

    Entries are multiplied by ``scale`` and rounded down; each distinct vector then counts
    once in the fit.  Returns for every row and component, numbered from 1 by falling variance:
    ``vec_id, component``, the number ``n`` of fitted vectors, ``deviation`` (exact squared distance of ``n`` times
    the vector from the sum of all), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error``.  Vectors that are NULL or hold a NULL or non-finite entry are left
    out; shorter vectors go on with zeros.  Repeated rows stay.  Components without variance
    can't be whitened and are left out, so a table of equal vectors, like an empty one, gives no
    rows.  Other columns are ignored."""
    tables = ScratchTables(vectors.sparkSession)
    usable = vectors.filter(is_usable(F.col(vector_column)))
    width = usable.agg(F.max(F.size(vector_column))).first()[0] or 0
    rows = usable.select(F.col(id_column).alias("vec_id"), offset_steps(F.col(vector_column), scale, width).alias("steps"))
    distinct = tables.write("distinct", rows.select("steps").distinct())
    fitted = fit_whitening(distinct, width, components)
    error = identity_error(distinct, width, fitted)
    tables.drop()
    size, shared = len(fitted.explained), vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            steps = matrix(batch.column(1), width)
            row = pa.array(np.repeat(np.arange(len(steps)), size))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(steps))),
                exact_squares(model.centred(steps)).take(row), pa.array(model.projected(steps).ravel()),
                pa.array(np.tile(model.explained, len(steps)))], names=["vec_id", "component", "deviation", "whitened", "explained"])

    id_kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {id_kind}, component int, deviation decimal(38,0), whitened double, explained double").select(
        "vec_id", "component", F.lit(fitted.count).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))
