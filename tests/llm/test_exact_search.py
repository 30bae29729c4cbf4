"""Test vector-approximation file (VA-file) search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from halfstar.llm import exact_search, jobs, jobs_sql, vector_tiles
from halfstar.llm.exact_search import (
    quantize_points,
    build_approximation_file,
    find_top_k_inner_products,
    search_block,
)
from halfstar.llm.vector_tiles import TopKNeighbours
from halfstar.llm.vectors import MAX_BIGINT, quantize_vectors
from tests.llm.made_up import INVALID_VECTORS, embeddings
from tests.llm.support import fail_first_task_attempt, run_duckdb_query, stored
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    setting,
    collect_sorted_rows,
)


def brute_force_knn(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {}
        for query in (point for vec_id, point in rows if vec_id == query_id):
            for vec_id, point in rows:
                score = min(
                    max(sum(a * b for a, b in zip(query, point)), -MAX_BIGINT),
                    MAX_BIGINT,
                )
                scores[vec_id] = max(score, scores.get(vec_id, score))
        top_k_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return results


def search_in_memory(
    points: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    k: int,
    n_blocks: int = 1,
) -> list[tuple]:
    neighbours = TopKNeighbours(ids[query_indices], k, np.int64)
    for block_indices in np.array_split(np.arange(len(points)), n_blocks):
        row = {
            "width": [points.shape[1]],
            "ids": [ids[block_indices]],
            "exact": [points[block_indices].tobytes()],
        }
        (block,) = pa.record_batch(
            row | quantize_points(points[block_indices], ids[block_indices])
        ).to_struct_array()
        search_block(neighbours, points[query_indices], block, k)
    results = pa.Table.from_batches(neighbours.results()).to_pylist()
    return [(row["query_id"], row["vec_id"], -row["distance"]) for row in results]


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        (30, 3),
        elements=st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1),
    ),
    st.integers(1, 8),
    st.integers(1, 3),
)
def test_pruning_is_exact_despite_ties_and_rounding(points, k, n_blocks):
    ids = np.arange(30)[::-1]
    expected = brute_force_knn([*zip(ids.tolist(), points.tolist())], range(30), k)
    assert search_in_memory(points, ids, ids, k, n_blocks) == [
        (query_id, *rest) for query_id, _, *rest in expected
    ]


@pytest.mark.parametrize("n_copies", [0, 700])
def test_pruning_skips_most_exact_vector_reads(monkeypatch, large_dir, n_copies):
    points = np.floor(
        64 * np.array(stored(large_dir, "embeddings", "embedding"))[:, 0]
    ).astype(np.int64)
    points[:n_copies] = points[0]
    read_counts = []
    original_exact_distances = exact_search.exact_distances

    def spy_exact_distances(queries, vectors):
        read_counts.append(len(vectors))
        return original_exact_distances(queries, vectors)

    monkeypatch.setattr(exact_search, "exact_distances", spy_exact_distances)
    ids = np.arange(len(points))
    assert len(search_in_memory(points, ids, ids[::20], 20)) == len(points)
    assert sum(read_counts) < 0.1 * len(points) * len(ids[::20])


def test_searches_multiple_groups_and_blocks_with_duplicates_and_task_retries(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_tiles, "GROUP_BYTES", 3000)
    points = np.random.default_rng(1).integers(-40, 40, (900, 7))
    points[::3] = 39
    rows = list(enumerate(points.tolist()))
    points_df = fail_first_task_attempt(quantize_vectors(embeddings(spark, rows), 1))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"):
        result_df = find_top_k_inner_products(
            build_approximation_file(points_df), points_df.where("vec_id % 10 = 0"), 5
        )
        assert collect_sorted_rows(result_df) == brute_force_knn(
            rows, range(0, 900, 10), 5
        )
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (-1, [0, 0]),
        (2, []),
        (3, [-5]),
        (4, [1, 1, 1]),
        (4, [0, 9]),
        (2**40, [7, -3]),
    ]
    overflow_rows = [(5, [3e38, 3e38]), (6, [-3e38, 0])]
    embeddings_df = embeddings(
        spark,
        [
            *valid_rows,
            *overflow_rows,
            (None, [1, 1]),
            *enumerate(INVALID_VECTORS, start=10),
        ],
    )
    points_df = quantize_vectors(embeddings_df, 1)
    rows = [*valid_rows, (5, [2**63 - 1] * 2), (6, [-(2**63), 0])]
    actual = collect_sorted_rows(
        find_top_k_inner_products(build_approximation_file(points_df), points_df, 20)
    )
    assert actual == brute_force_knn(rows, {vec_id for vec_id, _ in rows}, 20)


def test_reads_high_dimensional_vectors_in_batches(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-999, 999, (150, 4001)).tolist())
    )
    points_df = quantize_vectors(embeddings(spark, rows), 1)
    result_df = find_top_k_inner_products(
        build_approximation_file(points_df), points_df.where("vec_id % 50 = 0"), 20
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(rows, [0, 50, 100], 20)


def test_supports_queries_with_more_dimensions_than_indexed_vectors(spark):
    points_df, queries_df = (
        quantize_vectors(embeddings(spark, rows), 2)
        for rows in ([(1, [1.4]), (2, [-0.1])], [(9, [1, 5])])
    )
    assert collect_sorted_rows(
        find_top_k_inner_products(build_approximation_file(points_df), queries_df, 3)
    ) == [(9, 1, 1, 4), (9, 2, 2, -2)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    points_df = quantize_vectors(embeddings(spark, rows), 64)
    assert find_top_k_inner_products(
        build_approximation_file(points_df), points_df, 20
    ).isEmpty()


def test_job_matches_reference_sql(spark, large_dir):
    assert_same_rows(
        jobs.top_inner_products(spark, large_dir),
        run_duckdb_query(jobs_sql.TOP_INNER_PRODUCTS, large_dir),
    )
