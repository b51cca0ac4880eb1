"""Shared helpers for embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all of its components are finite."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(all_finite, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to a matrix, zero-padding or truncating each row to `width`.

    `width` defaults to the length of the longest vector.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets)
    values = vectors.flatten().to_numpy()
    padded_width = max(lengths.max(initial=0), width or 0)
    matrix = np.zeros((len(vectors), padded_width), values.dtype)
    matrix[np.arange(padded_width) < lengths[:, None]] = values
    return matrix[:, :width]
