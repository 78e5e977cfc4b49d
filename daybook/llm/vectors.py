"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; a null vector is not complete."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of each component, taken as a double."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def as_matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of whole numbers as the rows of a matrix."""
    if not len(column):
        return np.empty((0, 0), np.int64)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
