"""Compare five nested additive models on the same holdout set."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.models.four_effects import Penalties
from halfstar.models.movie_user import fit_movie_user
from halfstar.models.sweep import (
    FOUR_EFFECT_GRID,
    ABLATION_PENALTY,
    CurvePoint,
    FourEffectSweep,
    get_best_point,
    build_half_fixed_grid,
    build_shared_penalty_grid,
)
from halfstar.sources.scratch import create_literal_table

# Model labels, indexed by model number.
METHODS = (
    "Using mean only",
    "Movie Effect Model",
    "Movie and User Effect Model",
    "Regularized Movie and User Effect Model",
    "Reg Movie, User, Year, and Genre Effect Model",
)

# The (movie, user) penalties that reduce the two-effect model to models 0, 1 and 2.
UNTUNED_SETTINGS = [
    (ABLATION_PENALTY, ABLATION_PENALTY),
    (0.0, ABLATION_PENALTY),
    (0.0, 0.0),
]

SCORE_SCHEMA = "model_no int, method string, lam double, grain string, n_scored bigint, rmse double"
CURVE_SCHEMA = "lam double, n_scored bigint, rmse double"


class Leaderboard(NamedTuple):
    """Scores for all five models and the validation curves used to select the two tuned models."""

    scores: DataFrame
    movie_user_curve: DataFrame
    four_effect_curve: DataFrame


def compare_untuned(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return ``model_no, method, n_scored, rmse`` for the mean-only, movie and movie-plus-user models."""
    method = lit(list(METHODS))[col("model_no")].alias("method")
    return (
        fit_movie_user(train, penalty=0.0)
        .scores(holdout)
        .select("model_no", method, "n_scored", "rmse")
    )


def compare_all(
    train: DataFrame, holdout: DataFrame, catalogue: DataFrame
) -> Leaderboard:
    """Tune and score all five models, sharing a single shuffle of the ratings.

    Model 4 tunes its movie and user penalty with the year and genre penalties fixed at model 3's value,
    and is then scored with its tuned penalty on all four effects. It is scored on ratings exploded by
    genre, as ``grain`` indicates, so its RMSE is not computed over the same rows as the other models'.
    """
    spark = train.sparkSession
    sweep = FourEffectSweep(train, holdout, catalogue)
    residual_sums = sweep.residual_sums(
        build_shared_penalty_grid(FOUR_EFFECT_GRID),
        UNTUNED_SETTINGS + build_shared_penalty_grid(),
    )
    two_effect_points = residual_sums.two_effect_curve()
    untuned_points = two_effect_points[: len(UNTUNED_SETTINGS)]
    movie_user_curve = two_effect_points[len(UNTUNED_SETTINGS) :]
    model_3 = get_best_point(movie_user_curve)

    half_fixed_grid = build_half_fixed_grid(model_3.lam)
    four_effect_errors = sorted(
        residual_sums.errors(
            half_fixed_grid + [Penalties.shared(lam) for lam in FOUR_EFFECT_GRID]
        ).collect()
    )
    points = [
        CurvePoint(row.movie_lam, row.n_genre_rows, row.genre_row_rmse)
        for row in four_effect_errors
    ]
    four_effect_curve = points[: len(half_fixed_grid)]
    refit_points = points[len(half_fixed_grid) :]
    model_4 = refit_points[four_effect_curve.index(get_best_point(four_effect_curve))]

    results = [(None, "rating", point.n_scored, point.rmse) for point in untuned_points]
    for model, grain in ((model_3, "rating"), (model_4, "rating_genre")):
        results.append(
            (model.lam if model.n_scored else None, grain, model.n_scored, model.rmse)
        )
    scores = [
        (model_no, METHODS[model_no], *result)
        for model_no, result in enumerate(results)
    ]
    curves = (
        create_literal_table(spark, curve, CURVE_SCHEMA)
        for curve in (movie_user_curve, four_effect_curve)
    )
    return Leaderboard(create_literal_table(spark, scores, SCORE_SCHEMA), *curves)
