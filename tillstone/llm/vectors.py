"""Vector validation and matrix helpers shared by the two embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BATCH_ELEMENTS = 2**20


def is_valid_vector(column: str) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(column, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(column, lambda component: component != 0), F.lit(False)
    )


def max_dimensions(vectors: DataFrame) -> int:
    """Return the length of the longest `embedding`, with a minimum of two."""
    return max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 2)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix, zero-padding or truncating each row to `dimensions`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    width = max(dimensions, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows, summing the components in order.

    Rounding in a matrix multiplication depends on row position, so equal vectors could get different scores.
    """
    products = np.empty(len(left_rows))
    batch_size = max(_MAX_BATCH_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(
            left[left_rows[batch]] * right[right_rows[batch]], axis=1
        )[:, -1]
    return products
