"""Tests that approximate results stay within their documented error bounds."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from halfstar.jobs import JOBS
from halfstar.operators import audiences
from halfstar.sources.scratch import create_literal_table
from tests.support import (
    load_pandas_table,
    collect_sorted_rows,
    disable_broadcast_joins,
)


@pytest.fixture(params=["awkward_dir", "medium_dir", "barren_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_audience_counts_are_within_error_bounds(spark, data_dir):
    groups = {}
    for row in load_pandas_table(data_dir, "train").itertuples():
        year = None if pd.isna(row.release_year) else str(int(row.release_year))
        genres = [None] if row.genres is None else row.genres.split("|")
        for group in [
            ("all", None),
            ("year", year),
            *(("genre", genre) for genre in genres),
        ]:
            groups.setdefault(group, []).append((row.user_id, row.movie_id))

    estimates = JOBS["approx_audience_counts"](spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for breakdown, item, n_ratings, *counts in estimates:
        assert n_ratings == len(groups[breakdown, item])
        for count, ids in zip(
            counts, zip(*groups[breakdown, item], strict=True), strict=True
        ):
            assert count == pytest.approx(len(set(ids)), rel=0.05, abs=2)


def test_profile_quartiles_are_within_rank_error_bounds(spark, data_dir):
    train = load_pandas_table(data_dir, "train")
    series = {
        "rating": train.rating,
        "rated_at": train.rated_at.dropna(),
        "user_activity": train.user_id.value_counts(),
        "movie_activity": train.movie_id.value_counts(),
    }
    estimates = collect_sorted_rows(JOBS["approx_profile_quartiles"](spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (name, quartile, len(series[name]))
        for name in sorted(series)
        for quartile in (1, 2, 3)
    ]
    for name, quartile, n, estimate in estimates:
        assert estimate in (set(series[name]) or {None})
        if n:
            assert (series[name] < estimate).sum() <= (quartile / 4 + 0.001) * n + 1
            assert (series[name] <= estimate).sum() >= (quartile / 4 - 0.001) * n - 1


def test_heavy_hitter_movies_are_within_error_bounds(spark, data_dir):
    counts = load_pandas_table(data_dir, "train").movie_id.value_counts()
    estimates = dict(JOBS["approx_heavy_movies"](spark, data_dir).collect())
    required, allowed = (
        set(counts.index[counts >= threshold * counts.sum()])
        for threshold in (0.005, 0.004)
    )
    assert required <= set(estimates) <= allowed
    assert all(
        abs(estimate - counts[movie]) <= 0.001 * counts.sum()
        for movie, estimate in estimates.items()
    )


def test_shared_audiences_match_exact_jaccard_similarity(spark, data_dir):
    raters = {
        movie: set(users)
        for movie, users in load_pandas_table(data_dir, "train")
        .groupby("movie_id")
        .user_id
    }
    pairs = combinations(
        [movie for movie in sorted(raters) if len(raters[movie]) >= 10], 2
    )
    overlaps = (
        (
            a,
            b,
            n_shared := len(raters[a] & raters[b]),
            n_shared / (len(raters[a]) + len(raters[b]) - n_shared),
        )
        for a, b in pairs
    )
    assert collect_sorted_rows(JOBS["approx_shared_audiences"](spark, data_dir)) == [
        pair for pair in overlaps if pair[-1] >= 0.4
    ]


def test_finds_pairs_at_threshold_and_identical_audiences(spark):
    threshold_rows = [
        (100 * pair + 4 * side + user, 2 * pair + side)
        for pair in range(300)
        for side in (0, 1)
        for user in range(10 + side)
    ]
    same_audience_rows = [
        (-user, -movie) for user in range(1, 11) for movie in range(1, 31)
    ]
    with disable_broadcast_joins(spark):
        actual = collect_sorted_rows(
            audiences.find_overlapping_audiences(
                create_literal_table(
                    spark,
                    threshold_rows + same_audience_rows,
                    "user_id bigint, movie_id bigint",
                )
            )
        )
    assert [pair for pair in actual if pair[0] < 0] == [
        (*pair, 10, 1.0) for pair in combinations(range(-30, 0), 2)
    ]
    assert sum(pair[2:] == (6, 0.4) for pair in actual) == 300


@pytest.mark.parametrize("min_overlap", [0.15, 0.4, 0.7])
def test_finds_all_similar_pairs_among_nested_or_shifted_audiences(spark, min_overlap):
    rng = np.random.default_rng(1)
    user_ranges = rng.integers(3, 90, (150, 2))
    raters = [
        set(rng.integers(start, start + size, 2 * size).tolist())
        for start, size in user_ranges
    ]
    rows = [(user, movie) for movie, users in enumerate(raters) for user in users]
    actual = audiences.find_overlapping_audiences(
        create_literal_table(spark, rows, "user_id bigint, movie_id bigint"),
        min_overlap,
        1,
    )
    pairs = combinations(range(len(raters)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if len(raters[a] & raters[b]) / len(raters[a] | raters[b]) >= min_overlap
    ]
    assert collect_sorted_rows(actual.select("movie_a", "movie_b")) == expected


def test_users_who_rated_every_movie_add_no_candidate_pairs(spark, monkeypatch):
    """Five users rate every movie. Each movie has five more raters, and the first 400 form pairs sharing one of those."""
    candidate_counts = []
    generate_candidates = audiences._meetings

    def generate_candidates_spy(*args):
        candidate_counts.append(generate_candidates(*args).count())
        return generate_candidates(*args)

    monkeypatch.setattr(audiences, "_meetings", generate_candidates_spy)
    rater_slots = spark.range(6000).selectExpr(
        "id AS movie_id", "explode(sequence(0, 9)) AS seat"
    )
    user_group_expr = "CASE WHEN seat < 5 THEN -1 WHEN seat < 6 AND movie_id < 400 THEN movie_id div 2 * 2 ELSE movie_id END"
    actual = collect_sorted_rows(
        audiences.find_overlapping_audiences(
            rater_slots.selectExpr(
                f"10 * {user_group_expr} + seat AS user_id", "movie_id"
            )
        )
    )
    assert actual == [(movie, movie + 1, 6, 6 / 14) for movie in range(0, 400, 2)]
    assert candidate_counts == [200]
