"""Convert between Arrow columns of equal-length arrays and NumPy matrices with one row per array position."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert ``vectors`` to a matrix with one column per vector; nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the columns of ``matrix`` to an Arrow list array. Inverse of ``as_matrix``."""
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )
