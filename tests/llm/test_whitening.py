"""Tests for whitening and its exact eigendecomposition against exact arithmetic and NumPy."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from halfstar.llm import jobs
from halfstar.llm.exact_spectrum import (
    characteristic_polynomial,
    isolate_root,
    leading_eigenpairs,
    null_space,
    characteristic_polynomial_mod,
    count_roots_above,
)
from halfstar.llm.vectors import quantize_vectors
from halfstar.llm.whitening import compute_exact_moments, fit_whitening
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import INVALID_VECTORS, embeddings
from tests.llm.support import fail_first_task_attempt, stored
from tests.support import collect_sorted_rows

SMALL_MATRICES = arrays(
    np.int64,
    array_shapes(min_dims=2, max_dims=2, max_side=6),
    elements=st.integers(-2, 2),
)


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], matrix * 0
    for step in range(1, len(matrix) + 1):
        power = matrix @ power + coefficients[-1] * matrix
        coefficients.append(-power.trace() // step)
    return coefficients


def reference_whitening(rows: list[tuple]) -> list[tuple]:
    points = np.floor(
        256 * np.array([vector for _, vector in rows], np.float32).astype(float)
    ).astype(int)
    distinct = np.unique(points, axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1][..., :4]
        for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    whitened = (points - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    deviations = np.square(len(distinct) * points - distinct.sum(axis=0)).sum(axis=1)
    return sorted(
        (
            vec_id,
            j + 1,
            len(distinct),
            deviations[i],
            whitened[i, j],
            eigenvalue / distinct.var(axis=0).sum(),
            0,
        )
        for i, (vec_id, _) in enumerate(rows)
        for j, eigenvalue in enumerate(eigenvalues)
    )


def assert_whitened(actual: list[tuple], input_rows: list[tuple]) -> None:
    expected = reference_whitening(input_rows)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], atol=1e-10
    )


def run_whitening_job(spark, data_dir, rows: list[tuple]) -> list[tuple]:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), data_dir / "embeddings.parquet"
    )
    return collect_sorted_rows(jobs.whitened_embeddings(spark, str(data_dir)))


@settings(deadline=None)
@given(SMALL_MATRICES, st.sampled_from([2, 3, 7, 2**31 - 1]))
def test_modular_polynomial_handles_zero_pivots(factor, prime):
    matrix = (factor @ factor.T).astype(object)
    assert characteristic_polynomial_mod(matrix, prime).tolist() == [
        value % prime for value in reference_characteristic_polynomial(matrix)
    ]


@settings(deadline=None)
@given(SMALL_MATRICES)
def test_roots_and_null_spaces_handle_repeated_eigenvalues(factor):
    matrix = (factor @ factor.T).astype(object)
    polynomial = reference_characteristic_polynomial(matrix)
    eigenvalues = []
    eigenvectors = np.zeros((0, len(matrix)))
    assert count_roots_above(polynomial, Fraction(0)) == np.linalg.matrix_rank(factor)
    for position in range(1, np.linalg.matrix_rank(factor) + 1):
        root, n_larger = isolate_root(polynomial, position)
        eigenvalues.append(float(root))
        eigenvectors = np.vstack(
            [eigenvectors, null_space(matrix, root, position - n_larger)[-1]]
        )
    assert eigenvalues == sorted(eigenvalues, reverse=True)
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-14
    )
    np.testing.assert_allclose(
        eigenvectors.T * eigenvalues @ eigenvectors, matrix.astype(float), atol=1e-12
    )


def test_reconstructs_exact_polynomial_from_residues(spark):
    factor = np.random.default_rng(1).integers(-(2**62), 2**62, (12, 9)).astype(object)
    assert characteristic_polynomial(
        spark, factor @ factor.T
    ) == reference_characteristic_polynomial(factor @ factor.T)


def test_resolves_eigenvectors_when_eigenvalue_gap_is_below_double_precision(spark):
    axes = np.array([[2, 3, 6], [6, 2, -3], [-3, 6, -2]], object)
    eigenvalues, eigenvectors = leading_eigenpairs(
        spark, axes.T * [10**40 + 1, 10**40, 1] @ axes, 3
    )
    np.testing.assert_allclose(eigenvalues, [49e40, 49e40, 49], rtol=1e-15)
    np.testing.assert_allclose(eigenvectors, axes.astype(float) / 7, rtol=1e-15)


def test_moments_are_exact_for_int64_extremes_with_task_retries(spark):
    rows = [[2**63 - 1, -(2**63), 5], [-70_000, 3, 2**40], [1], []]
    df = fail_first_task_attempt(
        create_literal_table(spark, zip(rows), "point array<bigint>")
    )
    padded = np.array([[*row, 0, 0, 0][:3] + [1] for row in rows], object)
    assert compute_exact_moments(df, 3).tolist() == (padded.T @ padded).tolist()


def test_fits_on_deduplicated_vectors_and_drops_invalid_vectors(spark, tmp_path):
    points = (
        np.random.default_rng(2).normal(size=(300, 6)) * [3, 1, 2, 0.1, 0.5, 4] + 50
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    assert_whitened(
        run_whitening_job(
            spark, tmp_path, [*rows, *enumerate(INVALID_VECTORS, start=1000)]
        ),
        rows,
    )


def test_zero_pads_short_vectors_and_preserves_all_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0]),
        (None, [-1.0]),
        (3, [0.0, 1.0]),
        (4, [0.0, -1.0]),
        (5, []),
    ]
    points = quantize_vectors(embeddings(spark, rows), 1)
    model = fit_whitening(points, 4)
    assert (
        model.n == 5
        and model.explained.tolist() == [0.5, 0.5]
        and model.identity_error() < 1e-14
    )
    whitened = model.transform(points).collect()
    squared_norms = [
        (row.vec_id, round(math.hypot(*row.whitened) ** 2, 9), row.deviation)
        for row in whitened
    ]
    assert sorted(squared_norms, key=str) == sorted(
        [(vec_id, 2.5, 25) for vec_id, _ in rows[:-1]] + [(5, 0, 0)], key=str
    )


def test_extreme_outlier_does_not_degrade_component_precision(spark, tmp_path):
    rows = [
        *enumerate(np.random.default_rng(3).normal(size=(50, 5)).tolist()),
        (50, [3e38, 0.0, 0.0, 0.0, 0.0]),
    ]
    actual = run_whitening_job(spark, tmp_path, rows)
    assert (
        len(actual) == 4 * 51
        and {row[3] for row in actual} == {None}
        and actual[0][-1] < 1e-9
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, [])], []),
        ([(1, [0.5]), (2, [0.5])], [(1, 1, 1, 0, 0, 0, 0), (2, 1, 1, 0, 0, 0, 0)]),
        (
            [(1, [0.0, 1.0]), (2, [1 / 128, 1.0])],
            [
                (1, 1, 2, 4, -1, 1, 0),
                (1, 2, 2, 4, 0, 0, 0),
                (2, 1, 2, 4, 1, 1, 0),
                (2, 2, 2, 4, 0, 0, 0),
            ],
        ),
    ],
)
def test_components_without_variance_are_zero(spark, tmp_path, rows, expected):
    assert run_whitening_job(spark, tmp_path, rows) == expected


def test_job_matches_numpy_reference(spark, medium_dir):
    rows = stored(medium_dir, "embeddings", "vec_id", "embedding")
    assert_whitened(
        collect_sorted_rows(jobs.whitened_embeddings(spark, medium_dir)), rows
    )
