"""Tests for shuffle volume, per-task memory bounds and partitioning-independent results."""

import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from halfstar.jobs import JOBS
from halfstar.models.backfit import backfit_movie_user
from halfstar.models.four_effects import Penalties
from halfstar.models.sweep import FourEffectSweep, compute_fold_errors
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.partitioning import numbered_groups
from halfstar.operators.upsert import current_ratings
from halfstar.sources import tables
from tests.made_up import write_tables
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    get_physical_plan,
    count_shuffled_rows,
    disable_broadcast_joins,
)

N_RATINGS = 40_000


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory) -> str:
    """Write a synthetic dataset with 10 ratings per user and about 100 per movie."""
    rng = np.random.default_rng(1)
    movie_ids = rng.integers(400, size=N_RATINGS).tolist()
    half_stars = rng.integers(1, 11, N_RATINGS).tolist()
    ratings = [
        (i // 10, movie_ids[i], half_stars[i] / 2, i * 7919 % N_RATINGS)
        for i in range(N_RATINGS)
    ]
    rows_by_table = {
        "ratings": ratings,
        "validation_ratings": [
            (user_id, (movie_id + 1) % 400, *rest)
            for user_id, movie_id, *rest in ratings[::100]
        ],
        "movies": [
            (movie_id, "Film (2000)", ["Drama", "Drama|War"][movie_id % 2])
            for movie_id in range(400)
        ],
        "user_profiles": [
            (user_id, "FM"[user_id % 2], 30, "cook") for user_id in range(2000)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("log"), rows_by_table)


@pytest.fixture
def logs_shuffled(spark, tmp_path, log_dir):
    """Return a function that runs a job and reports its shuffled row count as a multiple of N_RATINGS."""
    return (
        lambda job: count_shuffled_rows(
            spark, tmp_path, lambda: job(spark, log_dir).toArrow()
        )
        / N_RATINGS
    )


def test_four_effect_backfit_rounds_shuffle_only_movie_aggregates(logs_shuffled):
    assert logs_shuffled(JOBS["backfit_all_effects"]) < 5.5


def test_coordinate_descent_sweeps_share_one_ratings_shuffle(
    spark, log_dir, monkeypatch
):
    shuffle_calls = []
    monkeypatch.setattr(
        "halfstar.models.residuals.numbered_groups",
        lambda *args: shuffle_calls.append(args) or numbered_groups(*args),
    )
    inputs = (
        reader(spark, log_dir)
        for reader in (
            tables.read_ratings,
            tables.read_validation,
            tables.read_catalogue,
        )
    )
    best_penalties = FourEffectSweep(*inputs).descend(
        Penalties.shared(0.0), grid=(0.0, 20.0)
    )
    assert (best_penalties.user_lam, len(shuffle_calls)) == (20.0, 1)


def test_two_effect_backfit_rounds_shuffle_only_movie_aggregates(logs_shuffled):
    def backfit_six_rounds(*args):
        return backfit_movie_user(
            tables.read_ratings(*args), tolerance=0.0, max_rounds=6
        )[0].effect_table()

    assert logs_shuffled(backfit_six_rounds) < 3.5


def test_point_in_time_features_shuffle_once_each_by_time_movie_and_user(logs_shuffled):
    assert logs_shuffled(JOBS["point_in_time_features"]) < 4


def has_bounded_initial_shuffle(df) -> bool:
    """Return whether ratings are shuffled into partitions of about 1,000 rows before the first aggregation."""
    shuffle_match = re.search(
        rf"hashpartitioning\(.*, {N_RATINGS // 1000}\)",
        get_physical_plan(df).split("Aggregate")[-1],
    )
    return shuffle_match is not None


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr("halfstar.operators.partitioning.TASK_ROWS", 1000)


def test_current_ratings_uses_bounded_partitions(spark, log_dir, small_tasks):
    assert has_bounded_initial_shuffle(
        current_ratings(tables.read_ratings(spark, log_dir))
    )


def test_demographic_effects_do_not_shuffle_exploded_genre_rows(logs_shuffled):
    assert logs_shuffled(JOBS["demographic_effects"]) < 4.2


def test_user_activity_counts_uses_bounded_partitions(spark, log_dir, small_tasks):
    assert has_bounded_initial_shuffle(JOBS["user_activity_counts"](spark, log_dir))


def test_rating_overview_uses_bounded_partitions(spark, log_dir, small_tasks):
    assert has_bounded_initial_shuffle(JOBS["rating_overview"](spark, log_dir))


def test_cross_validation_folds_share_one_ratings_shuffle(logs_shuffled):
    assert logs_shuffled(JOBS["cross_validate_penalty"]) < 3.5


def test_user_genre_affinity_uses_bounded_partitions(spark, log_dir, small_tasks):
    assert has_bounded_initial_shuffle(JOBS["user_genre_affinity"](spark, log_dir))


def test_two_effect_tuning_shuffles_ratings_once(logs_shuffled):
    assert logs_shuffled(JOBS["sweep_movie_user"]) < 1.8


def test_checkpoint_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    checkpointed = checkpoint_and_measure(spark.range(1000).repartition(4))
    assert list_shuffle_files() <= files_before
    assert checkpointed.rows.count() == 1000


def test_two_effect_backfit_rounds_avoid_shuffling_a_row_per_movie_and_bucket(
    logs_shuffled,
):
    def backfit_six_rounds(*args):
        return backfit_movie_user(
            tables.read_ratings(*args), tolerance=0.0, max_rounds=6
        )[0].effect_table()

    assert logs_shuffled(backfit_six_rounds) < 1.8


def test_backfit_is_independent_of_user_skew_handling_and_movie_id_range(
    spark, log_dir, monkeypatch
):
    ratings = tables.read_ratings(spark, log_dir).selectExpr(
        "least(user_id, 3000) AS user_id", "movie_id", "rating"
    )
    scaled_id_expr = "(movie_id - 200) * 46116860184273879 AS movie_id"
    baseline_model, _ = backfit_movie_user(ratings, max_rounds=2)
    monkeypatch.setattr("halfstar.models.residuals.USER_SHARE", 1e-3)
    salted_model, _ = backfit_movie_user(
        ratings.selectExpr("user_id", scaled_id_expr, "rating"), max_rounds=2
    )
    assert_same_rows(salted_model.users.rows, baseline_model.users.rows)
    assert_same_rows(
        salted_model.movies.rows,
        baseline_model.movies.rows.selectExpr(scaled_id_expr, "n_i", "b_i"),
    )


def test_all_six_effects_share_one_ratings_shuffle(spark, log_dir, monkeypatch):
    shuffle_calls = []
    monkeypatch.setattr(
        "halfstar.models.residuals.numbered_groups",
        lambda *args: shuffle_calls.append(args) or numbered_groups(*args),
    )
    with disable_broadcast_joins(spark):
        assert_same_rows(
            JOBS["demographic_effects"](spark, log_dir),
            compute_expected_rows("demographic_effects", log_dir),
        )
    assert len(shuffle_calls) == 1


def test_packed_ratings_are_not_reshuffled(spark, tmp_path_factory):
    def measure_shuffle_bytes(action) -> int:
        count_shuffled_rows(
            spark, event_log_dir := tmp_path_factory.mktemp("events"), action
        )
        return sum(
            map(
                int,
                re.findall(
                    r'"Shuffle Bytes Written":(\d+)',
                    (event_log_dir / "events").read_text(),
                ),
            )
        )

    columns = (
        "id DIV 100 AS user_id",
        "id % 100 AS movie_id",
        "rand(1) AS rating",
        "int(id % 3) AS fold",
    )
    ratings = spark.range(200_000).selectExpr(*columns)
    single_shuffle_bytes = measure_shuffle_bytes(
        ratings.repartition(8, "user_id").toArrow
    )
    assert (
        measure_shuffle_bytes(
            lambda: compute_fold_errors(ratings, 3, [(1.0, 1.0)]).collect()
        )
        < 1.35 * single_shuffle_bytes
    )
