"""Arrays of numbers in Arrow columns, as NumPy matrices inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is not null and has only finite entries."""
    limit = F.lit(float("inf"))
    return F.coalesce(F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c) < limit, F.lit(False))), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """The rows of a list column whose lists all have ``dimensions`` entries."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
