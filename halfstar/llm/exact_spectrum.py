"""Eigenvalues and eigenvectors of a positive semidefinite integer matrix, from its exact characteristic polynomial.

Tasks reduce the matrix to Hessenberg form modulo different primes (Cohen, 1993), and the resulting polynomials are
combined with the Chinese remainder theorem. One task per component then isolates its root and computes the
corresponding null space. Values are only rounded to doubles at the end, so clustered or very small eigenvalues are
as accurate as any others.
"""

import decimal
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from halfstar.functions.arrow import lists_to_matrix

# Small enough that the product of two residues fits in a 64-bit integer.
PRIME_BITS = 31
# Root precision in bits. Roots that agree to this precision count as one repeated root with several eigenvectors.
ROOT_BITS = 192
INVERSE_ITERATIONS = 3


def _iter_primes() -> Iterator[int]:
    """Yield the primes with ``PRIME_BITS`` bits in descending order."""
    divisors = np.arange(3, math.isqrt(2**PRIME_BITS) + 1, 2)
    return (
        candidate
        for candidate in range(2**PRIME_BITS - 1, 2 ** (PRIME_BITS - 1), -2)
        if (candidate % divisors).all()
    )


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Return the characteristic polynomial's coefficients modulo ``prime``, highest degree first."""
    hessenberg = (matrix % prime).astype(np.int64)
    size = len(matrix)
    for row in range(1, size - 1):
        pivot = row + int(np.argmax(hessenberg[row:, row - 1] != 0))
        if not hessenberg[pivot, row - 1]:
            continue
        hessenberg[[row, pivot]] = hessenberg[[pivot, row]]
        hessenberg[:, [row, pivot]] = hessenberg[:, [pivot, row]]
        factors = (
            hessenberg[row + 1 :, row - 1]
            * pow(int(hessenberg[row, row - 1]), -1, prime)
            % prime
        )
        hessenberg[row + 1 :] = (
            hessenberg[row + 1 :] - np.outer(factors, hessenberg[row])
        ) % prime
        hessenberg[:, row] = (
            hessenberg[:, row]
            + (hessenberg[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime

    # Row k holds the polynomial of the leading k-by-k submatrix, by cofactor expansion along its last column.
    minors = np.zeros((size + 1, size + 1), np.int64)
    subdiag_products = np.ones(size, np.int64)
    minors[0, -1] = 1
    for col in range(size):
        subdiag_products[:col] = (
            subdiag_products[:col] * hessenberg[col, col - 1] % prime
        )
        weights = subdiag_products[: col + 1] * hessenberg[: col + 1, col] % prime
        cofactors = (weights[:, None] * minors[: col + 1] % prime).sum(axis=0)
        minors[col + 1] = (np.roll(minors[col], -1) - cofactors) % prime
    return minors[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the characteristic polynomial's exact coefficients, highest degree first."""
    # Each coefficient is a sum of principal minors, each at most the product of its diagonal (Hadamard's inequality).
    bound = math.prod(1 + entry for entry in matrix.diagonal())
    primes = [*islice(_iter_primes(), 1 + bound.bit_length() // (PRIME_BITS - 1))]

    def compute_residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prime in (
            primes[index] for batch in batches for index in batch["id"].tolist()
        ):
            yield pa.record_batch(
                {
                    "prime": [prime],
                    "residues": [characteristic_polynomial_mod(matrix, prime)],
                }
            )

    residue_table = (
        spark.range(len(primes))
        .mapInArrow(compute_residues, "prime bigint, residues array<bigint>")
        .toArrow()
    )
    modulus = math.prod(primes)
    crt_basis = [
        modulus // prime * pow(modulus // prime, -1, prime)
        for prime in residue_table["prime"].to_pylist()
    ]
    coefficients = np.array(crt_basis, object) @ lists_to_matrix(
        residue_table["residues"]
    ).astype(object)
    return [(value + modulus // 2) % modulus - modulus // 2 for value in coefficients]


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at a dyadic rational ``point``, constant term first."""
    shift = point.denominator.bit_length() - 1
    remaining = [
        coefficient << shift * index for index, coefficient in enumerate(polynomial)
    ]
    while remaining:
        *remaining, value = accumulate(
            remaining, lambda acc, coeff: acc * point.numerator + coeff
        )
        yield value


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots greater than ``point`` using Descartes' rule of signs, which is exact when all roots are real."""
    signs = [value > 0 for value in _taylor_coefficients(polynomial, point) if value]
    return sum(previous != current for previous, current in pairwise(signs))


def isolate_root(polynomial: Sequence[int], rank: int) -> tuple[Fraction, int]:
    """Isolate the positive root with the given ``rank`` (1 is the largest) by bisection.

    Return a tight lower bound on the root and the number of larger roots.
    """
    low = Fraction(0)
    high = Fraction(2 ** abs(polynomial[1]).bit_length())
    n_above_low = count_roots_above(polynomial, low)
    n_above_high = 0
    while (high - low) * 2**ROOT_BITS > high:
        mid = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above_mid = count_roots_above(polynomial, mid)
        else:
            # With one root left in the interval, the polynomial's sign at the midpoint shows which half contains it.
            n_above_mid = (
                n_above_low
                if next(_taylor_coefficients(polynomial, mid)) * (-1) ** n_above_low > 0
                else n_above_high
            )
        if n_above_mid >= rank:
            low, n_above_low = mid, n_above_mid
        else:
            high, n_above_high = mid, n_above_mid
    return low, n_above_high


def _lu_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise ``matrix`` in place with partial pivoting, returning the packed LU factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for i in range(len(matrix)):
        pivot = i + int(np.argmax(abs(matrix[i:, i])))
        matrix[[i, pivot]], permutation[[i, pivot]] = (
            matrix[[pivot, i]],
            permutation[[pivot, i]],
        )
        matrix[i + 1 :, i] /= matrix[i, i]
        matrix[i + 1 :, i + 1 :] -= np.outer(matrix[i + 1 :, i], matrix[i, i + 1 :])
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for i in range(len(vector)):
        vector[i + 1 :] -= lu[i + 1 :, i] * vector[i]
    for i in reversed(range(len(vector))):
        vector[i] /= lu[i, i]
        vector[:i] -= lu[:i, i] * vector[i]
    return vector


def null_space(matrix: np.ndarray, root: Fraction, n_vectors: int) -> np.ndarray:
    """Return orthonormal row vectors in the null space of ``matrix - root * I``, using inverse iteration.

    Increasing ``n_vectors`` appends rows without changing the earlier ones.
    """
    precision_bits = 2 * ROOT_BITS + int(matrix.trace() / root).bit_length()
    with decimal.localcontext(prec=math.ceil(precision_bits * math.log10(2))):
        shift = decimal.Decimal(root.numerator) / root.denominator
        lu, permutation = _lu_factor(
            matrix - shift * np.eye(len(matrix), dtype=int).astype(object)
        )
        basis = []
        for seed in range(n_vectors):
            vector = np.array(
                [
                    *map(
                        decimal.Decimal,
                        np.random.default_rng(seed).standard_normal(len(matrix)),
                    )
                ]
            )
            for _ in range(INVERSE_ITERATIONS):
                vector = _lu_solve(lu, vector[permutation])
                for basis_vector in basis:
                    vector -= basis_vector * (basis_vector @ vector)
                vector /= (vector @ vector).sqrt().copy_sign(max(vector, key=abs))
            basis.append(vector)
    return np.array(basis, float)


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``n_components`` largest eigenvalues of a matrix of Python integers, and their unit eigenvectors.

    Each eigenvector is a row whose largest-magnitude entry is positive. Eigenvalues that are exactly zero get the
    zero vector.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    n_positive = min(n_components, count_roots_above(polynomial, Fraction(0)))

    def compute_eigenpairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rank in (rank for batch in batches for rank in batch["id"].tolist()):
            root, n_larger = isolate_root(polynomial, rank)
            vector = null_space(matrix, root, rank - n_larger)[-1]
            yield pa.record_batch(
                {"place": [rank], "value": [float(root)], "vector": [vector]}
            )

    ranks = spark.range(1, n_positive + 1, numPartitions=max(n_positive, 1))
    eigenvalues = np.zeros(n_components)
    eigenvectors = np.zeros((n_components, len(matrix)))
    for rank, value, vector in ranks.mapInArrow(
        compute_eigenpairs, "place bigint, value double, vector array<double>"
    ).collect():
        eigenvalues[rank - 1], eigenvectors[rank - 1] = value, vector
    return eigenvalues, eigenvectors
