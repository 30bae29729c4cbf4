"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The points are integer vectors (see ``vectors.quantize_vectors``), so their scatter matrix is exact regardless of
summation order, and ``exact_spectrum`` derives the components from its characteristic polynomial.

Points are deduplicated before fitting so that a heavily duplicated point does not become a component. Every row is
then whitened, including duplicates and null ids. Shorter points are zero-padded. Repeated eigenvalues get
orthogonal components, and a zero-variance component is 0 in every row. Other columns are ignored, and an
empty table gives an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_repeat, col, concat, lit, size

from halfstar.functions.arrow import matrix_to_lists
from halfstar.functions.numeric import sql_array
from halfstar.llm.arrays import slice_batches
from halfstar.llm.exact_spectrum import leading_eigenpairs
from halfstar.llm.vectors import overflow_safe_dtype, max_abs, to_padded_matrix
from halfstar.sources.scratch import spill

# Products of DIGIT_BITS-bit digits, summed over ROWS_PER_SUM rows, are exact in double precision.
DIGIT_BITS = 16
ROWS_PER_SUM = 2**14
DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening model fitted on ``n`` distinct ``points``, with exact per-dimension ``sums``.

    ``variances`` and ``explained`` hold the variance and explained variance ratio of each row of ``components``.
    """

    points: DataFrame
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def transform(self, points: DataFrame) -> DataFrame:
        """Whiten each ``vec_id, point`` row, returning ``vec_id, whitened, deviation``.

        ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null if it exceeds 38 digits.
        """
        n = max(self.n, 1)
        sums = self.sums
        scales = np.sqrt(self.variances)
        projection = self.components.T / np.where(scales > 0, scales, 1)
        mean_floor = (sums // n).astype(float)
        mean_fraction = (sums % n / n).astype(float)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = to_padded_matrix(batch["point"], len(sums))
                dtype = overflow_safe_dtype(
                    len(sums) * (n * max_abs(matrix) + max_abs(sums)) ** 2
                )
                deviations = (
                    np.square(n * matrix.astype(dtype) - sums.astype(dtype))
                    .sum(axis=1)
                    .tolist()
                )
                nullable_deviations = [
                    value if value < 10**DECIMAL_DIGITS else None
                    for value in deviations
                ]
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "whitened": matrix_to_lists(
                            (matrix - mean_floor - mean_fraction) @ projection
                        ),
                        "deviation": pa.array(
                            nullable_deviations, pa.decimal128(DECIMAL_DIGITS)
                        ),
                    }
                )

        schema = f"vec_id bigint, whitened array<double>, deviation decimal({DECIMAL_DIGITS})"
        return points.select("vec_id", "point").mapInArrow(whiten, schema)

    def identity_error(self) -> float:
        """Return the whitened covariance's maximum deviation from the identity, ignoring zero-variance components."""
        pairs = [*combinations_with_replacement(np.flatnonzero(self.variances), 2)]
        if not pairs:
            return 0.0
        errors = sql_array(
            f"abs(covar_pop(whitened[{a}], whitened[{b}]) - {int(a == b)})"
            for a, b in pairs
        )
        return (
            self.transform(self.points.selectExpr("0L AS vec_id", "point"))
            .select(array_max(errors))
            .first()[0]
        )


def compute_exact_moments(points: DataFrame, width: int) -> np.ndarray:
    """Return the sum of ``outer(p, p)`` as Python integers, where ``p`` is each point with a 1 appended."""
    rows, columns = np.triu_indices(width + 1)

    def sum_digit_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, ROWS_PER_SUM):
            quotient = np.pad(
                to_padded_matrix(chunk["point"], width),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            digits = []
            while max_abs(quotient) > 2**DIGIT_BITS:
                quotient, digit = np.divmod(quotient, 2**DIGIT_BITS)
                digits.append(digit.astype(float))
            for (i, left), (j, right) in product(
                enumerate([*digits, quotient.astype(float)]), repeat=2
            ):
                keys = {
                    "cell": np.arange(len(rows)),
                    "shift": np.full(len(rows), DIGIT_BITS * (i + j)),
                }
                yield pa.record_batch(
                    keys | {"total": (left.T @ right)[rows, columns].astype(np.int64)}
                )

    partial_sums = points.select("point").mapInArrow(
        sum_digit_products, "cell bigint, shift bigint, total bigint"
    )
    totals = partial_sums.groupBy("cell", "shift").agg(
        F.sum(col("total").cast(f"decimal({DECIMAL_DIGITS})"))
    )
    moments = np.zeros((width + 1, width + 1), object)
    for cell, shift, total in totals.collect():
        moments[rows[cell], columns[cell]] += int(total) << shift
    moments[columns, rows] = moments[rows, columns]
    return moments


def fit_whitening(points: DataFrame, n_components: int) -> WhiteningModel:
    """Fit a whitening model on the distinct values of ``point``, capping ``n_components`` at the dimension."""
    width = points.select(F.max(size("point"))).first()[0] or 0
    padded = concat("point", array_repeat(lit(0).cast("bigint"), width - size("point")))
    distinct_points = spill(points.select(padded.alias("point")).distinct())
    moments = compute_exact_moments(distinct_points, width)
    n, sums = moments[-1, -1], moments[-1, :-1]
    # Integer arithmetic makes this as exact as centring the points first. The result is n squared times the covariance.
    scatter = n * moments[:-1, :-1] - np.outer(sums, sums)
    eigenvalues, components = leading_eigenpairs(
        points.sparkSession, scatter, min(n_components, width)
    )
    variances = eigenvalues / float(max(n, 1) ** 2)
    explained = eigenvalues / float(scatter.trace() or 1)
    return WhiteningModel(distinct_points, n, sums, components, variances, explained)
