"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import jobs, vector_index, vector_search, vector_tiles
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.vector_index import build_index
from halfstar.llm.vector_search import (
    measure_recall,
    find_nearest_neighbours,
    plausible_shares,
    surviving_pairs,
)
from tests.llm.made_up import INVALID_VECTORS, embeddings
from tests.llm.support import stored
from tests.support import collect_sorted_rows, disable_broadcast_joins


def brute_force_knn(rows: list[tuple], query_ids) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbours = []
    for query_id in sorted(query_ids):
        distances = np.linalg.norm(points - points[ids == query_id], axis=1)
        nearest = sorted(
            zip(distances[ids != query_id].tolist(), ids[ids != query_id].tolist())
        )[:10]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query, vec_id): score for query, _, vec_id, score in actual}
    hits = [
        (scores[query, vec_id], score)
        for query, _, vec_id, score in expected
        if (query, vec_id) in scores
    ]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(*zip(*hits), rtol=1e-12)
    return len(hits) / len(expected)


def test_clustered_vectors_need_few_probes_and_duplicates_break_ties_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_index, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_index, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_tiles, "GROUP_BYTES", 20_000)
    rng = np.random.default_rng(1)
    points = 4 * rng.normal(size=(40, 48))[rng.integers(0, 40, 6000)] + rng.normal(
        size=(6000, 48)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, sample_rows=2000)
    with disable_broadcast_joins(spark):
        actual = collect_sorted_rows(
            find_nearest_neighbours(index, df.where("vec_id % 20 = 0"))
        )
    expected = brute_force_knn(rows, range(0, 6000, 20))
    assert recall(actual, expected) >= 0.95
    assert [row for row in actual if row[0] % 3 == 0] == [
        row for row in expected if row[0] % 3 == 0
    ]
    assert index.layouts[48].n_probes < len(index.layouts[48].centroids) / 4
    shards = (
        index.blocks.rows.selectExpr("list", "shard", "explode(ids)")
        .groupBy("list", "shard")
        .count()
        .collect()
    )
    assert (
        sum(shard["count"] for shard in shards) == 6000
        and max(shard["count"] for shard in shards) < 600
    )
    duplicates = index.blocks.rows.selectExpr(
        "shard", "inline(arrays_zip(ids, copies_before))"
    ).where("ids % 3 = 0")
    ranks = duplicates.selectExpr(
        "copies_before", "row_number() OVER (PARTITION BY shard ORDER BY ids) - 1"
    ).collect()
    assert all(stored_rank == rank for stored_rank, rank in ranks)
    assert sum(rank <= 10 for rank, _ in ranks) < 0.1 * len(ranks)
    assert measure_recall(index, df.where("vec_id % 20 = 0")) == pytest.approx(
        recall(actual, expected)
    )


def test_query_groups_receive_only_probed_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_tiles, "GROUP_BYTES", 10_000)
    sent_counts = []
    original_search_tiles = vector_search.search_tiles

    def search_tiles_spy(queries, blocks, n_groups, *args):
        assert n_groups >= 10
        sent_counts.append(blocks.selectExpr("explode(ids)").count())
        return original_search_tiles(queries, blocks, n_groups, *args)

    monkeypatch.setattr(vector_search, "search_tiles", search_tiles_spy)
    rng = np.random.default_rng(3)
    points = 9 * rng.normal(size=(60, 32))[rng.integers(0, 60, 4000)] + rng.normal(
        size=(4000, 32)
    )
    df = embeddings(spark, enumerate(points.tolist()))
    assert (
        find_nearest_neighbours(build_index(df), df.where("vec_id % 15 = 0")).count()
        == 2670
    )
    assert sum(sent_counts) < 4 * 4000


def test_prunes_distant_candidates_on_leading_dimensions():
    points = np.zeros((3, 64))
    points[0, :16], points[1], points[2, 48:] = 0.24, 0.12, 0.26
    search_args = np.hsplit(np.zeros((1, 64)), 4), np.hsplit(points, 4), np.ones(1)
    # The first point is within the radius but is pruned on its partial distance over 16 dimensions. The last is outside.
    assert surviving_pairs(*search_args, plausible_shares(64, 0.005))[1].tolist() == [1]
    assert surviving_pairs(*search_args, plausible_shares(64, 0))[1].tolist() == [0, 1]


@pytest.mark.parametrize("width", [20, 64, 100])
def test_pruning_rate_matches_significance_for_axis_aligned_vectors(width):
    squares = np.square(
        np.vstack(
            [
                vector_index._apply_random_rotation(np.eye(width), seed)
                for seed in range(200)
            ]
        )
    )
    for n_blocks, threshold in enumerate(plausible_shares(width, 0.02)[:-1], start=1):
        assert np.mean(
            squares[:, : 16 * n_blocks].sum(axis=1) > threshold
        ) == pytest.approx(0.02, abs=0.01)


def test_pruned_pairs_skip_remaining_dimensions(spark, monkeypatch, large_dir):
    df = read_corpus_table(spark, large_dir, "embeddings")
    index = build_index(df)
    queries = df.where("vec_id % 100 = 0").selectExpr(
        "*", "0 AS group", "64 AS width", "double('inf') AS reach"
    )
    original_paired_distances = vector_search.paired_distances
    exhaustive_counts = []
    computed_counts = []

    def paired_distances_spy(left, right):
        computed_counts.append(len(left))
        return original_paired_distances(left, right)

    def checked_surviving_pairs(
        query_blocks, candidate_blocks, squared_radii, thresholds
    ):
        partials = [
            np.square(left[:, None] - right).sum(axis=2)
            for left, right in zip(query_blocks, candidate_blocks)
        ]
        active = np.logical_and.accumulate(
            np.cumsum(partials, axis=0)
            <= np.outer(thresholds, squared_radii)[:, :, None]
        )
        exhaustive_counts.append(active.size)
        computed_counts.append(active[0].size)
        with monkeypatch.context() as patch:
            patch.setattr(vector_search, "paired_distances", paired_distances_spy)
            actual = surviving_pairs(
                query_blocks, candidate_blocks, squared_radii, thresholds
            )
        assert computed_counts[-3:] == active[:-1].sum(axis=(1, 2)).tolist()
        np.testing.assert_array_equal(actual, np.nonzero(active[-1]))
        return actual

    monkeypatch.setattr(vector_search, "surviving_pairs", checked_surviving_pairs)
    (batch,) = queries.toArrow().combine_chunks().to_batches()
    config = vector_search.ScanConfig(
        k=10, significance=0.005, n_probes=10**6, is_first=True
    )
    (probes,) = vector_search.build_probe_rows(index.layouts[64], batch, config)
    blocks = iter(index.blocks.rows.toArrow().to_struct_array())
    nearest = vector_search.scan_lists([*probes.to_struct_array()], blocks, config)
    assert len(pa.Table.from_batches(nearest.results())) == 200
    assert sum(exhaustive_counts) == 20 * 2000 * 4 and sum(computed_counts) < 0.7 * sum(
        exhaustive_counts
    )


def test_ignores_invalid_vectors_and_finds_all_neighbours_in_small_index(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (-1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [1.0, 0.0]),
        (2**40, [3e38, -3e38]),
    ]
    invalid_vectors = [*INVALID_VECTORS, [], [0.0, -0.0]]
    df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(build_index(df), df)
    ) == brute_force_knn(valid_rows, [row[0] for row in valid_rows])


def test_matches_only_vectors_of_the_same_dimension(spark):
    rng = np.random.default_rng(4)
    shapes = (300, 8), (5, 3), (2, 5000), (1, 1)
    groups = [
        [*enumerate(rng.normal(size=shape).tolist(), start=1000 * i)]
        for i, shape in enumerate(shapes)
    ]
    df = embeddings(spark, sum(groups, []))
    actual = collect_sorted_rows(
        find_nearest_neighbours(build_index(df, sample_rows=40), df)
    )
    expected = [row for rows in groups for row in brute_force_knn(rows, dict(rows))]
    assert (
        recall(actual, expected) >= 0.9 and recall(actual[3000:], expected[3000:]) == 1
    )


def test_extreme_outlier_does_not_degrade_distance_precision(spark):
    rows = [
        *enumerate(np.random.default_rng(2).normal(size=(600, 20)).tolist()),
        (600, [1e30] * 20),
    ]
    df = embeddings(spark, rows)
    actual = collect_sorted_rows(
        find_nearest_neighbours(build_index(df), df.where("vec_id % 20 = 1"))
    )
    assert recall(actual, brute_force_knn(rows, range(1, 600, 20))) >= 0.9


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert find_nearest_neighbours(
        build_index(embeddings(spark, rows)), embeddings(spark, rows)
    ).isEmpty()


@pytest.mark.parametrize("data", ["medium_dir", "large_dir"])
def test_job_meets_recall_target(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = stored(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    assert (
        recall(collect_sorted_rows(jobs.nearest_vectors(spark, data_dir)), expected)
        >= 0.9
    )
