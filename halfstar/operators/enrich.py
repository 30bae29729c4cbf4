"""Enrich ratings with movie metadata from the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from halfstar.functions.text import genre_pieces
from halfstar.operators.lookup import attach
from halfstar.operators.measured import checkpoint_and_measure, measure_in_place


def with_catalogue(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the catalogue's columns onto every row. They are null for movies missing from the catalogue."""
    movie_columns = [name for name in catalogue.columns if name != "movie_id"]
    return attach(ratings, measure_in_place(catalogue), "movie_id", "left").select(
        *ratings.columns, *movie_columns
    )


def with_catalogue_for_small_input(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Like ``with_catalogue``, for small inputs: a semi-join avoids shuffling or broadcasting the full catalogue."""
    measured = checkpoint_and_measure(df)
    matched_movies = catalogue.join(
        measured.select("movie_id").join_side, "movie_id", "left_semi"
    )
    return measured.rows.join(matched_movies, "movie_id", "left")


def explode_by_genre(df: DataFrame) -> DataFrame:
    """Explode ``genres`` into one row per ``genre``, keeping at least one row for every input row."""
    return df.withColumn("genre", explode(genre_pieces()))


def build_movie_profiles(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per rated movie with its catalogue columns, ``n_ratings``, ``total`` and ``squares``.

    Title, year and genres are movie attributes, so any report grouped by them can start here. Ratings are
    aggregated before the catalogue join, so individual ratings are never joined or exploded by genre.
    """
    totals = ratings.groupBy("movie_id").agg(
        expr("count(*) AS n_ratings"),
        expr("sum(rating) AS total"),
        expr("sum(rating * rating) AS squares"),
    )
    return totals.join(catalogue, "movie_id", "left")
