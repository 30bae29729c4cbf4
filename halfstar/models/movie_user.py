"""The two-effect model: ``rating = mu + b_i[movie] + b_u[user]``.

``mu`` is the global mean rating. The movie effect is fitted first, then the user effect on the residuals,
each as ``sum(residual) / (rows + penalty)``. The penalty shrinks effects with few ratings towards zero.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from halfstar.functions.numeric import double, regularized_mean
from halfstar.operators.buckets import UserBuckets
from halfstar.operators.lookup import HotKeys, attach, join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.metrics import score_predictions

# Regularization penalty used by the deployed models.
DEFAULT_PENALTY = 14.0


def movie_totals(ratings: DataFrame, *group_keys: str) -> DataFrame:
    """Return ``n_ratings`` and ``total`` per movie: the sufficient statistics for a movie effect at any penalty."""
    return ratings.groupBy(*group_keys, "movie_id").agg(
        expr("count(*) AS n_ratings"), expr("sum(rating) AS total")
    )


def measure_with_mean(totals: DataFrame) -> tuple[Measured, float | None]:
    """Checkpoint a table of ``n_ratings`` and ``total``, and compute the mean rating in the same pass."""
    mu = expr("sum(total) / sum(n_ratings)")
    n_ratings = expr("coalesce(sum(n_ratings), 0)")
    measured = checkpoint_and_measure(totals, mu=mu, n_ratings=n_ratings)
    return measured, measured.totals["mu"]


def regularized_movie_effect(mu: float | None, penalty: Column | float) -> Column:
    """Compute the movie effect from the ``n_ratings`` and ``total`` columns."""
    return (col("total") - col("n_ratings") * double(mu)) / (col("n_ratings") + penalty)


@dataclass(frozen=True)
class MovieModel:
    """The global mean of ``n_ratings`` ratings (None if there are none) and the effects ``movie_id, n_i, b_i``."""

    mu: float | None
    n_ratings: int
    movies: Measured

    def fit_users(
        self,
        ratings: DataFrame,
        penalty: float = DEFAULT_PENALTY,
        are_new: bool = False,
    ) -> DataFrame:
        """Fit user effects on ratings of known movies and return ``user_id, n_u, b_u``.

        Set ``are_new`` if the ratings are not the model's training data.
        """
        hot_movies = (
            HotKeys(ratings, "movie_id")
            if are_new
            else HotKeys(self.movies.rows, "movie_id", counted_by="n_i")
        )
        return self.users_of(
            attach(
                ratings.select("user_id", "movie_id", "rating"), self.movies, hot_movies
            ),
            penalty,
        )

    def users_of(self, ratings: DataFrame, penalty: float) -> DataFrame:
        """Fit user effects as in ``fit_users``, on ratings already joined with their movie's ``b_i``."""
        residual = col("rating") - double(self.mu) - col("b_i")
        return ratings.groupBy("user_id").agg(
            count("*").alias("n_u"), regularized_mean(residual, penalty).alias("b_u")
        )


@dataclass(frozen=True)
class MovieUserModel(MovieModel):
    """A movie model extended with the user effects ``user_id, n_u, b_u``."""

    users: Measured

    def with_effects(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_i, b_i, n_u, b_u``, which are null for an unseen movie or user."""
        return join_movies_and_users(pairs, self.movies, self.users, "left")

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline``: the global mean plus both effects, with unknown effects defaulting to 0."""
        effects = [coalesce(effect, lit(0.0)) for effect in ("b_i", "b_u")]
        return self.with_effects(pairs).select(
            *pairs.columns, sum(effects, double(self.mu)).alias("baseline")
        )

    def scores(self, test: DataFrame) -> DataFrame:
        """Return ``model_no, n_scored, rmse, mae`` for the mean-only (0), movie (1) and movie-plus-user (2) models.

        All three are evaluated only on ratings whose user and movie are both known.
        """
        mu = double(self.mu)
        predictions = [mu, mu + col("b_i"), mu + expr("b_i + b_u")]
        return score_predictions(
            join_movies_and_users(test, self.movies, self.users), predictions
        )

    def effect_table(self) -> DataFrame:
        """Return both effects in one table; see ``stack_effects``."""
        return stack_effects(self.movies.rows, self.users.rows)


def stack_effects(movies: DataFrame, users: DataFrame) -> DataFrame:
    """Union the movie and user effects as ``term, entity_id, n_rows, effect``."""
    return movies.selectExpr(
        "'movie' AS term", "movie_id AS entity_id", "n_i AS n_rows", "b_i AS effect"
    ).union(users.selectExpr("'user'", "user_id", "n_u", "b_u"))


def fit_movies(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> MovieModel:
    """Fit the mean and the movie effects in one pass over the ratings."""
    totals, mu = measure_with_mean(movie_totals(ratings))
    movies = totals.select(
        "movie_id", n_i=col("n_ratings"), b_i=regularized_movie_effect(mu, penalty)
    )
    return MovieModel(mu, totals.totals["n_ratings"], movies)


def fit_movie_user(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    buckets: UserBuckets | None = None,
) -> MovieUserModel:
    """Fit the mean and both effects in two passes over the ratings. Pass their ``buckets`` to avoid a shuffle."""
    model = fit_movies(ratings, penalty)
    if buckets is None:
        users = model.fit_users(ratings, penalty)
    else:
        users = model.users_of(
            buckets.attach(model.movies.rows.select("movie_id", "b_i")), penalty
        )
    return MovieUserModel(
        model.mu, model.n_ratings, model.movies, checkpoint_and_measure(users)
    )
