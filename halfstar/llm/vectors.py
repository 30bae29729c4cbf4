"""What the operators on embeddings share: which vectors count, and vectors of whole numbers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    floor,
    lit,
    transform,
)

MAX_BIGINT = 2**63 - 1


def is_finite_vector() -> Column:
    """Whether the ``embedding`` is there and holds no null, NaN or infinity."""
    largest, smallest = (
        coalesce(extreme("embedding"), lit(0)) for extreme in (array_max, array_min)
    )
    # NaN is the largest value of all, and looking for one that is absent gives null if the array holds a null.
    without_null = ~array_contains("embedding", lit(float("nan")).cast("float"))
    return without_null & (largest < float("inf")) & (smallest > float("-inf"))


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, point`` for each finite ``embedding``: every entry times ``scale``, as a double, rounded down.

    An entry beyond the range of a bigint becomes the nearest bigint.
    """
    point = transform("embedding", lambda entry: floor(entry.cast("double") * scale))
    return vectors.where(is_finite_vector()).select(
        col("vec_id").cast("bigint"), point.alias("point")
    )


def to_padded_matrix(points: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix. Shorter ones are filled up with zeros, and longer ones cut."""
    points = (
        pc.list_slice(points, 0, width)
        if (pc.max(pc.list_value_length(points)).as_py() or 0) > width
        else points
    )
    matrix = np.zeros((len(points), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(points).to_numpy()[:, None]] = (
        points.flatten().to_numpy()
    )
    return matrix


def max_abs(values: np.ndarray) -> int:
    """The largest absolute value."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def overflow_safe_dtype(bound: int) -> type:
    """The array type in which whole numbers up to this size cannot overflow."""
    return np.int64 if bound <= MAX_BIGINT else object


def copies_before(points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, how many smaller ids have the very same point.

    Ties go to the smaller id, so a row with more than ``k`` of them is among nobody's ``k`` nearest.
    """
    spelled = (
        np.ascontiguousarray(points)
        .view(f"V{points.shape[1] * points.itemsize}")
        .ravel()
    )
    kinds, id_ranks = (
        np.unique(values, return_inverse=True)[1] for values in (spelled, ids)
    )
    pairs, places = np.unique(kinds * len(ids) + id_ranks, return_inverse=True)
    return (places - np.searchsorted(pairs, kinds * len(ids))).astype(np.int32)
