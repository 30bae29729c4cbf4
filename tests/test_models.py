"""Tests for additive models against hand-computed values and pandas reference implementations."""

import numpy as np
import pandas as pd
import pytest

from halfstar.jobs import JOBS
from halfstar.models.backfit import backfit_movie_user
from halfstar.models.four_effects import FourEffectModel, Penalties, fit_four_effects
from halfstar.models.leaderboard import UNTUNED_SETTINGS, CurvePoint
from halfstar.models.movie_user import fit_movie_user
from halfstar.models.sweep import (
    FourEffectSweep,
    get_best_point,
    mark_best,
    compute_movie_user_errors,
)
from halfstar.plans.common_sql import (
    GENRE_ROWS,
    MEAN,
    TYPED_LOG,
    four_effect_ctes,
    build_query,
)
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.tables import read_ratings
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    load_pandas_table,
    collect_sorted_rows,
    disable_broadcast_joins,
)

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def by_hand(spark):
    """Return eight training ratings, three holdout ratings and their movie catalogue."""
    train = [
        (1, 1, 5.0),
        (1, 2, 3.0),
        (2, 1, 4.0),
        (2, 3, 2.0),
        (3, 2, 1.5),
        (3, 3, 2.5),
        (3, 4, 0.5),
        (4, 1, 4.5),
    ]
    movies = [
        (1, 1995, "Comedy|War"),
        (2, 1997, "Sci-Fi"),
        (3, 1995, "War|Western|Comedy"),
        (4, 1930, "(none)"),
    ]
    return (
        create_literal_table(spark, train, RATING_SCHEMA),
        create_literal_table(
            spark, [(1, 3, 4.0), (2, 2, 2.5), (3, 1, 3.5)], RATING_SCHEMA
        ),
        create_literal_table(
            spark, movies, "movie_id bigint, release_year int, genres string"
        ),
    )


def genre_rows(ratings: pd.DataFrame) -> pd.DataFrame:
    genre_lists = ratings.genres.fillna("no genre at all").str.split("|")
    return (
        ratings.assign(genre=genre_lists, release_year=ratings.release_year.fillna(-1))
        .explode("genre")
        .reset_index()
    )


def refit_effects(df: pd.DataFrame, mu: float, effects: dict[str, pd.Series]) -> None:
    for key in effects:
        other_effects = sum(
            df[other_key].map(effects[other_key])
            for other_key in effects
            if other_key != key
        )
        residuals = (df.rating - mu - other_effects).groupby(df[key])
        effects[key] = residuals.sum() / (residuals.size() + 14)


def init_zero_effects(df: pd.DataFrame, *keys: str) -> dict[str, pd.Series]:
    return {key: pd.Series(0.0, index=df[key].unique()) for key in keys}


def test_two_effect_errors_match_hand_computed_values(by_hand):
    errors = collect_sorted_rows(
        compute_movie_user_errors(*by_hand[:2], [*UNTUNED_SETTINGS, (1.0, 1.0)])
    )
    assert [row[-1] for row in errors] == pytest.approx(
        [0.773924, 1.172604, 0.885192, 0.626382], abs=1e-6
    )


def test_four_effect_model_matches_hand_computed_values_after_save_and_load(
    spark, by_hand, tmp_path
):
    train, holdout, catalogue = by_hand
    fit_four_effects(train, catalogue).save(str(tmp_path))
    model = FourEffectModel.load(spark, str(tmp_path))
    assert (model.mu, model.n_ratings) == (2.875, 8)
    assert [b_y for *_, b_y in collect_sorted_rows(model.years)] == pytest.approx(
        [-0.133476, 0.167587, -0.067739], abs=1e-6
    )
    expected = [(1, 3, 3.097705, 3.0), (2, 2, 2.628418, 2.5), (3, 1, 3.402411, 3.5)]
    np.testing.assert_allclose(
        collect_sorted_rows(model.predict(holdout.drop("rating"))), expected, atol=1e-6
    )


def test_sweep_computes_rmse_at_rating_and_genre_grain(by_hand):
    score = FourEffectSweep(*by_hand).errors([Penalties()]).first()
    assert (score.n_scored, score.n_genre_rows) == (3, 6)
    assert (score.rmse, score.genre_row_rmse) == pytest.approx(
        (0.529198, 0.644496), abs=1e-6
    )


def test_near_tie_selects_smallest_penalty(spark):
    curve = [
        CurvePoint(0.0, 1, 0.9),
        CurvePoint(1.0, 1, 0.8 + 1e-12),
        CurvePoint(2.0, 1, 0.8),
        CurvePoint(3.0, 0, None),
    ]
    assert get_best_point(curve).lam == 1.0
    flagged_df = mark_best(
        create_literal_table(spark, curve, "lam double, n_scored bigint, rmse double"),
        "lam",
    )
    assert [row[-1] for row in collect_sorted_rows(flagged_df)] == [
        False,
        True,
        False,
        False,
    ]


def test_tuned_penalties_are_coordinate_wise_optimal(spark, small_dir):
    *tuned, n_scored, rmse = JOBS["tune_four_penalties"](spark, small_dir).first()
    candidates = {
        (*tuned[:i], lam, *tuned[i + 1 :]) for i in range(4) for lam in range(21)
    }
    grid = f"FROM (VALUES {', '.join(map(str, candidates | {(14,) * 4}))}) t(movie_lam, user_lam, year_lam, genre_lam)"
    curve = connect_duckdb(small_dir).sql(
        build_query(
            TYPED_LOG,
            MEAN,
            GENRE_ROWS,
            four_effect_ctes("near", grid),
            "FROM near_curve",
        )
    )
    scores = {row[:4]: row[4:6] for row in curve.fetchall()}
    assert (n_scored, rmse) == pytest.approx(scores[tuple(tuned)], rel=1e-9)
    assert rmse < scores[14, 14, 14, 14][1]
    assert rmse - min(scores[candidate][1] for candidate in candidates) <= 1e-5


def test_two_effect_backfit_matches_pandas(spark, awkward_dir):
    train = load_pandas_table(awkward_dir, "train")
    effects, n_rounds, max_delta = (
        init_zero_effects(train, "movie_id", "user_id"),
        0,
        np.inf,
    )
    while max_delta > 1e-4 and n_rounds < 50:
        previous_effects, n_rounds = dict(effects), n_rounds + 1
        refit_effects(train, train.rating.mean(), effects)
        max_delta = max(
            (effects[key] - previous_effects[key]).abs().max() for key in effects
        )

    rating_counts = {key: train[key].value_counts() for key in effects}
    expected = [
        (key[:-3], entity_id, rating_counts[key][entity_id], effect, n_rounds)
        for key in effects
        for entity_id, effect in effects[key].items()
    ]
    result = JOBS["backfit_movie_user_effects"](spark, awkward_dir)
    assert_same_rows(result, create_literal_table(spark, expected, result.schema))


def test_backfit_matches_single_pass_after_one_round_and_is_independent_of_join_strategy(
    spark, awkward_dir
):
    ratings = read_ratings(spark, awkward_dir)
    assert_same_rows(
        backfit_movie_user(ratings, max_rounds=1)[0].effect_table(),
        fit_movie_user(ratings).effect_table(),
    )
    expected = backfit_movie_user(ratings, max_rounds=3)[0].effect_table()
    with disable_broadcast_joins(spark):
        assert_same_rows(
            backfit_movie_user(ratings, max_rounds=3)[0].effect_table(), expected
        )


def test_four_effect_backfit_matches_pandas(spark, awkward_dir):
    mu = load_pandas_table(awkward_dir, "train").rating.mean()
    train, test = (
        genre_rows(load_pandas_table(awkward_dir, name)) for name in ("train", "test")
    )
    effects = init_zero_effects(train, "movie_id", "user_id", "release_year", "genre")
    expected = []
    for round_no in range(1, 11):
        refit_effects(train, mu, effects)
        train_residuals, test_residuals = (
            df.rating - mu - sum(df[key].map(effects[key]) for key in effects)
            for df in (train, test)
        )
        errors = test_residuals.groupby(test["index"]).mean().dropna()
        objective = (train_residuals**2).sum() + 14 * sum(
            (effect**2).sum() for effect in effects.values()
        )
        expected.append((round_no, objective, len(errors), np.sqrt((errors**2).mean())))
    np.testing.assert_allclose(
        collect_sorted_rows(JOBS["backfit_all_effects"](spark, awkward_dir)),
        expected,
        rtol=1e-9,
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_new_movie_effects_match_closed_form_ridge_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = load_pandas_table(data_dir, "train")
    movies = load_pandas_table(data_dir, "catalogue").set_index("movie_id").sort_index()
    deviations = (train.rating - train.rating.mean()).groupby(train.movie_id)
    targets = (deviations.sum() / (deviations.size() + 14)).reindex(movies.index)
    dummies = [
        movies.genres.fillna("").str.get_dummies("|"),
        pd.get_dummies(movies.release_year // 10),
    ]
    features = pd.concat(dummies, axis=1).assign(constant=1).to_numpy(float)
    is_rated = targets.notna().to_numpy()
    x_train = features[is_rated]
    weights = np.linalg.solve(
        x_train.T @ x_train + 14 * np.eye(x_train.shape[1]),
        x_train.T @ targets[is_rated],
    )

    movie_ids, effects = zip(
        *collect_sorted_rows(JOBS["new_movie_effects"](spark, data_dir)), strict=True
    )
    assert list(movie_ids) == list(movies.index[~is_rated])
    np.testing.assert_allclose(effects, features[~is_rated] @ weights, atol=1e-9)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("tune_four_penalties", [(14, 14, 14, 14, 0, None)]),
        ("backfit_movie_user_effects", []),
        (
            "backfit_all_effects",
            [(round_no, 0.0, 0, None) for round_no in range(1, 11)],
        ),
        ("new_movie_effects", [(1, 0.0)]),
        ("dense_rating_core", []),
    ],
)
def test_jobs_handle_input_without_valid_ratings(spark, barren_dir, job, expected):
    assert collect_sorted_rows(JOBS[job](spark, barren_dir)) == expected
