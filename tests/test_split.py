"""Tests for train/holdout splits."""

import math

import pytest

from halfstar.jobs import JOBS
from halfstar.operators import ranking, split
from halfstar.operators.split import (
    assign_subsets,
    flag_stable_candidates,
    flag_stratified_candidates,
)
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.tables import read_ratings
from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    collect_sorted_rows,
    disable_partition_coalescing,
)


@pytest.mark.parametrize("single_range_bytes", [0, ranking.SINGLE_RANGE_BYTES])
def test_split_cutoff_can_fall_within_user_movie_pair_and_between_duplicates(
    spark, tmp_path, monkeypatch, single_range_bytes
):
    monkeypatch.setattr(ranking, "SINGLE_RANGE_BYTES", single_range_bytes)
    monkeypatch.setattr(split, "COPIES_PER_CHUNK", 7)
    low_ratings = (
        [(1, 1, 1.0, None)] * 3
        + [(1, 1, 1.0, 5)] * 50
        + [(1, 1, 1.5, rated_at) for rated_at in range(30)]
    )
    high_ratings = [(2, 2, 5.0, rated_at) for rated_at in range(70)]
    data_dir = write_tables(tmp_path, {"ratings": low_ratings + high_ratings})
    with disable_partition_coalescing(spark):
        assert_same_rows(
            JOBS["stratified_split"](spark, data_dir),
            compute_expected_rows("stratified_split", data_dir),
        )


@pytest.mark.parametrize(
    ("n_rows", "share", "n_candidates"),
    [(25, 0.1, 3), (30, 0.1, 3), (100, 0.07, 7), (1, 0.1, 1)],
)
def test_equal_ratings_form_one_stratum_with_exact_sample_size(
    spark, n_rows, share, n_candidates
):
    ratings = spark.range(n_rows).selectExpr(
        "id AS user_id", "1L AS movie_id", "4D AS rating", "0L AS rated_at"
    )
    counts_df = (
        flag_stratified_candidates(ratings, share)
        .groupBy("stratum")
        .agg({"is_candidate": "count_if"})
    )
    assert collect_sorted_rows(counts_df) == [(1, n_candidates)]


def test_split_is_independent_of_partitioning(spark, small_dir):
    repartitioned_df = read_ratings(spark, small_dir).repartition(11, "rated_at")
    assert_same_rows(
        flag_stratified_candidates(repartitioned_df),
        compute_expected_rows("stratified_split", small_dir),
    )


def test_candidates_with_unseen_user_or_movie_are_assigned_to_train(spark):
    rows = [
        (1, 1, False),
        (2, 2, False),
        (1, 2, True),
        (3, 1, True),
        (3, 2, True),
        (1, 9, True),
    ]
    subsets = assign_subsets(
        create_literal_table(
            spark, rows, "user_id bigint, movie_id bigint, is_candidate boolean"
        )
    )
    assert [row for row in collect_sorted_rows(subsets) if row[2] != "train"] == [
        (1, 2, "holdout")
    ]
    assert subsets.count() == len(rows)


def test_candidate_flags_cover_about_ten_percent_per_slice_and_are_stable_as_data_grows(
    spark, medium_dir
):
    flagged_df = JOBS["approx_holdout_split"](spark, medium_dir).toArrow().to_pandas()
    key_cols = ["user_id", "movie_id"]
    hot_key_slices = [
        flagged_df[flagged_df[key] == flagged_df[key].mode()[0]] for key in key_cols
    ]
    for slice_df in [
        flagged_df,
        *hot_key_slices,
        *(slice_df for _, slice_df in flagged_df.groupby("rating")),
    ]:
        pairs = slice_df.drop_duplicates(key_cols)
        assert (
            abs(pairs.is_candidate.sum() - len(pairs) / 10)
            <= 1.5 * math.sqrt(len(pairs)) + 2
        )

    earlier_df = (
        flag_stable_candidates(
            read_ratings(spark, medium_dir).where("rated_at < 1400000000")
        )
        .toArrow()
        .to_pandas()
    )
    joined_df = earlier_df.merge(flagged_df, on=key_cols)
    assert (
        len(joined_df) and (joined_df.is_candidate_x == joined_df.is_candidate_y).all()
    )
