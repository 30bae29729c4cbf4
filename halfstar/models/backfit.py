"""Backfitting: refit each effect on the residuals of the others, so the result is independent of fitting order."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from halfstar.functions.numeric import rmse_from_sse
from halfstar.models.four_effects import (
    fit_on_cells,
    aggregate_rated_movies,
    with_cell_effects,
)
from halfstar.models.movie_user import DEFAULT_PENALTY, MovieUserModel, fit_movies
from halfstar.models.residuals import bucket_by_user
from halfstar.operators.buckets import Bucket
from halfstar.operators.enrich import explode_by_genre
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.movie_shards import MovieShards
from halfstar.operators.profile import sum_by
from halfstar.sources.scratch import checkpoint

TOLERANCE = 1e-4
MAX_ROUNDS = 50
# Per-movie sums after subtracting the user effects. The sums of squares are only used as grand totals,
# so each bucket assigns them to a single movie.
MOVIE_SUMS = (
    "train_sum",
    "test_n",
    "test_sum",
    "train_squares",
    "test_squares",
    "user_squares",
)


def backfit_movie_user(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> tuple[MovieUserModel, int]:
    """Alternately refit the movie and user effects until none changes by more than ``tolerance``.

    Returns the model and the number of rounds run. The ratings stay bucketed by user, and each round shuffles only
    per-movie aggregates. From the second round on, a user effect changes by a regularised mean of the changes in
    their movies' effects, so the convergence check only needs the movie effects.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    initial_model = fit_movies(ratings, penalty)
    mu = initial_model.mu

    def fit_users(bucket: Bucket, b_i: np.ndarray) -> pa.Table:
        n_u = bucket.user_sums(np.ones(len(bucket.user)))
        totals = bucket.user_sums(bucket["rating"] - mu - b_i[bucket.movie])
        return pa.table(
            {
                "user_id": bucket.user_ids,
                "n_u": n_u.astype(np.int64),
                "b_u": totals / (n_u + penalty),
            }
        )

    def sum_movie_residuals(bucket: Bucket, b_i: np.ndarray) -> np.ndarray:
        return bucket.movie_sums(
            bucket["rating"]
            - mu
            - fit_users(bucket, b_i)["b_u"].to_numpy()[bucket.user]
        )

    def checkpoint_with_max_delta(
        effects: DataFrame, delta_expr: str
    ) -> tuple[Measured, float]:
        measured = checkpoint_and_measure(
            effects, largest=expr(f"coalesce(max(abs({delta_expr})), 0)")
        )
        return measured, measured.totals["largest"]

    def compute_user_effects(movies: Measured) -> DataFrame:
        effects = movies.rows.select("movie_id", "b_i")
        schema = "user_id bigint, n_u bigint, b_u double"
        return buckets.per_user(
            effects,
            lambda bucket: fit_users(bucket, bucket.movies["b_i"].to_numpy()),
            schema,
        )

    b_i = col("total") / (col("n_i") + penalty)
    with bucket_by_user(ratings, initial_model.n_ratings) as buckets, MovieShards(
        buckets
    ) as shards:
        (movies, max_delta), n_rounds = (
            checkpoint_with_max_delta(initial_model.movies.rows, "b_i"),
            1,
        )
        if max_delta <= tolerance:
            _, max_delta = checkpoint_with_max_delta(
                compute_user_effects(movies), "b_u"
            )
        while n_rounds < max_rounds and max_delta > tolerance:
            sums = shards.totals(movies.rows, "b_i", sum_movie_residuals)
            previous = movies.rows.selectExpr("movie_id", "n_i", "b_i AS before")
            refitted = sum_by(
                sums.unionByName(previous, allowMissingColumns=True), "movie_id"
            ).withColumn("b_i", b_i)
            movies, max_delta = checkpoint_with_max_delta(
                refitted.drop("total"), "b_i - before"
            )
            n_rounds += 1
        users = checkpoint_and_measure(compute_user_effects(movies))
    return (
        MovieUserModel(
            mu, initial_model.n_ratings, movies.select("movie_id", "n_i", "b_i"), users
        ),
        n_rounds,
    )


class RoundScore(NamedTuple):
    """The penalised training error and the test error after one round of backfitting."""

    round_no: int
    objective: float
    n_scored: int
    rmse: float | None


def _refit_cells(movies: DataFrame, penalty: float) -> Measured:
    """Refit the year effects given the current genre effects, then the genre effects given the new year effects."""
    cells = explode_by_genre(movies).groupBy("release_year", "genre")
    cells = cells.agg(
        expr("sum(n_ratings) AS n_rows"),
        expr("sum(train_sum - n_ratings * (b_i + b_g)) AS residual"),
        expr("sum(n_ratings * b_g) AS by_genres"),
    )
    cells = fit_on_cells(cells, ["release_year"], "y", penalty).withColumn(
        "residual", expr("residual + by_genres")
    )
    # Weight each cell by its fraction of the year's or genre's rows so that every effect is counted exactly once.
    squared_effects = expr("sum(b_y * b_y * n_rows / n_y + b_g * b_g * n_rows / n_g)")
    return checkpoint_and_measure(
        fit_on_cells(cells, ["genre"], "g", penalty), squares=squared_effects
    )


def _refit_bucket_users(bucket: Bucket, mu: float, penalty: float) -> pa.Table:
    """Refit a bucket's user effects and return ``MOVIE_SUMS`` for its movies that appear in the training set."""
    weight, effects = (
        bucket.movies[name].fill_null(0).to_numpy()
        for name in ("weight", "movie_effects")
    )
    in_train = weight > 0
    is_test = bucket["is_test"]
    centred = bucket["rating"] - mu
    weight = weight[bucket.movie] * ~is_test
    support = bucket.user_sums(weight)
    b_u = bucket.user_sums(weight * (centred - effects[bucket.movie])) / (
        np.maximum(support, 1) + penalty
    )
    residual = centred - b_u[bucket.user]
    is_scored = is_test & in_train[bucket.movie] & (support > 0)[bucket.user]

    sums = [
        bucket.movie_sums(values)[in_train]
        for values in (residual * ~is_test, is_scored, residual * is_scored)
    ]
    # A hot user spans several buckets, so weight their effect by this bucket's fraction of their rows.
    row_fraction = np.bincount(bucket.user, weight) / np.maximum(support, 1)
    square_sums = (
        (weight * residual**2).sum(),
        (residual[is_scored] ** 2).sum(),
        (row_fraction * b_u**2).sum(),
    )
    square_columns = [
        np.where(np.arange(in_train.sum()) == 0, total, 0.0) for total in square_sums
    ]
    return pa.table(
        [bucket.movie_ids.filter(in_train), *sums, *square_columns],
        names=["movie_id", *MOVIE_SUMS],
    )


def _score_movies(movies: DataFrame, cells: Measured) -> Measured:
    """Join the updated year and genre effects onto the movies and aggregate the training and test errors."""

    def sse_reduction(count_col: str, sum_col: str) -> Column:
        effects = expr("b_i + b_y + b_g")
        return effects * (2 * col(sum_col) - col(count_col) * effects)

    effects = with_cell_effects(
        movies.select("movie_id", "release_year", "genres"), cells
    )
    train_reduction = col("weight") * (
        sse_reduction("n_ratings", "train_sum") - expr("n_ratings * genre_variance")
    )
    test_sse = greatest(
        F.sum(col("test_squares") - sse_reduction("test_n", "test_sum")), lit(0.0)
    )
    return checkpoint_and_measure(
        movies.drop("b_y", "b_g").join(
            effects.drop("release_year", "genres"), "movie_id"
        ),
        squares=expr("sum(b_i * b_i + user_squares)"),
        train_error=F.sum(col("train_squares") - train_reduction),
        n_scored=expr("bigint(coalesce(sum(test_n), 0))"),
        rmse=rmse_from_sse(test_sse, F.sum("test_n")),
    )


def backfit_four_effects(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    n_rounds: int,
    penalty: float = DEFAULT_PENALTY,
) -> Iterator[RoundScore]:
    """Backfit the four-effect model, yielding a score per round. Ratings are scanned once per round, not shuffled."""
    train, test = (df.select("user_id", "movie_id", "rating") for df in (train, test))
    all_ratings = train.withColumn("is_test", lit(False)).union(
        test.withColumn("is_test", lit(True))
    )
    rated_movies, mu = aggregate_rated_movies(train, catalogue)
    b_i = expr("weight * (train_sum - n_ratings * (b_y + b_g))") / (
        col("n_i") + penalty
    )
    zero = lit(0.0)
    schema = "movie_id bigint, " + ", ".join(f"{name} double" for name in MOVIE_SUMS)

    movie_columns = ["movie_id", "release_year", "genres", "n_ratings", "weight", "n_i"]
    movies = rated_movies.select(
        *movie_columns,
        b_i=col("deviation") / (col("n_i") + penalty),
        b_y=zero,
        b_g=zero,
    )
    with bucket_by_user(
        all_ratings, rated_movies.totals["n_ratings"] + test.count()
    ) as buckets:
        for round_no in range(1, n_rounds + 1):
            effects = movies.rows.selectExpr(
                "movie_id", "weight", "b_i + b_y + b_g AS movie_effects"
            )
            bucket_sums = buckets.apply(
                effects,
                lambda bucket: _refit_bucket_users(bucket, mu or 0.0, penalty),
                schema,
            )
            movie_sums = checkpoint(
                sum_by(bucket_sums, "movie_id").join(movies.join_side, "movie_id")
            )
            cells = _refit_cells(movie_sums, penalty)
            scored = _score_movies(movie_sums, cells)

            squared_effects = sum(
                table.totals["squares"] or 0.0 for table in (scored, cells)
            )
            objective = (
                scored.totals["train_error"] or 0.0
            ) + penalty * squared_effects
            yield RoundScore(
                round_no, objective, scored.totals["n_scored"], scored.totals["rmse"]
            )
            movies = scored.select(*movie_columns, "b_y", "b_g", b_i=b_i)
