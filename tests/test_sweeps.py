"""Tests for partitioning in parameter sweeps and data splits, and for unlabelled prediction inputs."""

import pytest

from halfstar.jobs import JOBS
from halfstar.models import residuals
from halfstar.operators import split
from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    load_pandas_table,
    collect_sorted_rows,
)


@pytest.fixture
def bucket_sizes(monkeypatch) -> list[int]:
    """Record the row count of the largest bucket in each shuffle by user."""
    max_sizes = []
    original_numbered_groups = residuals.numbered_groups

    def record_max_bucket_size(df, *args):
        max_sizes.append(
            max(bucket["count"] for bucket in df.groupBy("bucket").count().collect())
        )
        return original_numbered_groups(df, *args)

    monkeypatch.setattr(residuals, "numbered_groups", record_max_bucket_size)
    return max_sizes


@pytest.mark.parametrize(
    "job", ["sweep_movie_user", "sweep_all_effects", "best_lambda"]
)
def test_bucket_size_is_bounded_for_skewed_users_in_one_sorted_file(
    spark, tmp_path, monkeypatch, bucket_sizes, job
):
    """One user has a third of the ratings, all for distinct movies; another has a sixth, all for one movie."""
    monkeypatch.setattr(residuals, "BUCKET_ROWS", 500)
    pairs = (
        [(0, movie) for movie in range(6000)]
        + [(1, 7)] * 3000
        + [(2 + n // 6, n * n % 997) for n in range(9000)]
    )
    ratings = [
        (user, movie, 0.5 + (i * i + movie) % 10 / 2, None)
        for i, (user, movie) in enumerate(pairs)
    ]
    movies = [
        (movie, "Film (2000)", ["Drama", "Drama|War"][movie % 2])
        for movie in range(5000)
    ]
    data_dir = write_tables(
        tmp_path,
        {"ratings": ratings, "validation_ratings": ratings[::13], "movies": movies},
    )
    assert_same_rows(JOBS[job](spark, data_dir), compute_expected_rows(job, data_dir))
    assert len(bucket_sizes) == 1 and bucket_sizes[0] <= 2 * 500


def test_split_seeds_reuse_strata_and_materialized_ratings(
    spark, monkeypatch, small_dir
):
    spilled_dfs = []
    stratum_calls = []
    original_spill = split.spill
    original_stratum = split._stratum

    def record_spill(df):
        spilled_dfs.append(spilled_df := original_spill(df))
        return spilled_df

    monkeypatch.setattr(split, "spill", record_spill)
    monkeypatch.setattr(
        split, "_stratum", lambda df: stratum_calls.append(df) or original_stratum(df)
    )
    JOBS["split_seed_stability"](spark, small_dir)
    assert len(stratum_calls) == 1 and sum(
        df.count() for df in spilled_dfs
    ) < 1.6 * len(load_pandas_table(small_dir, "train"))


def test_unlabelled_inputs_retain_rows_with_null_or_nan_labels(spark, awkward_dir):
    validation = load_pandas_table(awkward_dir, "validation_ratings")
    pairs = sorted(zip(validation.user_id, validation.movie_id, strict=True))
    labelled = load_pandas_table(awkward_dir, "test")
    assert len(set(zip(labelled.user_id, labelled.movie_id, strict=True))) < len(
        set(pairs)
    )
    assert (
        collect_sorted_rows(
            JOBS["hide_label"](spark, awkward_dir).select("user_id", "movie_id")
        )
        == pairs
    )
    assert collect_sorted_rows(
        JOBS["collapse_predictions"](spark, awkward_dir).select("user_id", "movie_id")
    ) == sorted(set(pairs))
