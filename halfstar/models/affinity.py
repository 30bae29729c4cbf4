"""User-genre affinities, estimated from the residuals of the two-effect model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from halfstar.functions.numeric import double
from halfstar.functions.text import genre_pieces
from halfstar.models.movie_user import DEFAULT_PENALTY, fit_movies
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.partitioning import repartition_by_size
from halfstar.operators.profile import sum_by


def compute_genre_affinities(
    ratings: DataFrame, catalogue: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``user_id, genre, n_ratings, affinity``: the regularised mean residual per user and genre.

    The user effect needs no separate pass. Counting each rating only under its first genre
    lets a user's per-genre aggregates sum to their overall totals.
    """
    model = fit_movies(ratings, penalty)
    movies = checkpoint_and_measure(
        model.movies.rows.join(
            catalogue.select("movie_id", "genres"), "movie_id", "left"
        )
    )
    residual = (col("rating") - double(model.mu) - col("b_i")).alias("residual")
    hot_movies = HotKeys(movies.rows, "movie_id", counted_by="n_i")
    enriched = attach(
        ratings.select("user_id", "movie_id", "rating"), movies, hot_movies
    )
    salted = (
        HotKeys(ratings, "user_id")
        .with_one_salt(enriched)
        .select("user_id", "_salt", residual, "genres")
    )
    # Explode genres only after repartitioning by user, so that the rows aggregate locally into few cells.
    cells = (
        repartition_by_size(salted, "user_id", "_salt", n_rows=model.n_ratings)
        .select(
            "user_id",
            "_salt",
            "residual",
            posexplode(genre_pieces()).alias("position", "genre"),
        )
        .groupBy("user_id", "_salt", "genre")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("sum(residual) AS total"),
            expr("count_if(position = 0) AS n_first"),
            expr("sum(if(position = 0, residual, 0)) AS first_total"),
        )
    )
    cells = sum_by(
        repartition_by_size(cells.drop("_salt"), "user_id", n_rows=model.n_ratings),
        "user_id",
        "genre",
    )
    user_window = Window.partitionBy("user_id")
    b_u = F.sum("first_total").over(user_window) / (
        F.sum("n_first").over(user_window) + penalty
    )
    affinity = (col("total") - col("n_ratings") * b_u) / (col("n_ratings") + penalty)
    return cells.select("user_id", "genre", "n_ratings", affinity.alias("affinity"))
