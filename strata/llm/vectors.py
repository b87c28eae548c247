"""Columns of vectors, in Spark and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    entries = vector.cast("array<double>")
    return F.coalesce(~F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))


def whole_steps(vector: Column, scale: int) -> Column:
    """Every entry times ``scale``, rounded down to a whole number."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows of a matrix; a shorter vector goes on with zeros."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows
