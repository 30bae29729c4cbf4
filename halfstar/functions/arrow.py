"""Conversions between Arrow columns and NumPy, for use inside tasks."""

import numpy as np
import pyarrow as pa


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Pass ``width`` if the input may be empty."""
    return _combine_chunks(lists).flatten().to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def as_codes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, int]:
    """Dictionary-encode a column, including nulls. Return the zero-based codes and the number of distinct values."""
    encoded = _combine_chunks(column).dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
