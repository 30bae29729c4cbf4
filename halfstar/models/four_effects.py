"""The deployed model: ``rating = mu + b_i[movie] + b_u[user] + b_y[release year] + b_g[genre]``.

``mu`` is the global mean rating. The four effects are fitted once, in that order, on ratings
exploded by genre, so a rating of a movie with three genres counts three times. A null year or
genre is treated as its own category.

The exploded ratings are never materialized. Year and genres are movie attributes, so each rating
is weighted by its movie's genre count, and the last two effects are computed from per-movie sums.
Fitting takes three narrow passes over the ratings, each aggregated before its shuffle.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, posexplode, size

from halfstar.functions.numeric import double
from halfstar.functions.scale import clamp_to_scale, to_half_star
from halfstar.functions.text import genre_pieces
from halfstar.models.movie_user import DEFAULT_PENALTY, measure_with_mean, movie_totals
from halfstar.models.residuals import bucket_by_user
from halfstar.operators.buckets import UserBuckets
from halfstar.operators.enrich import explode_by_genre, with_catalogue
from halfstar.operators.lookup import HotKeys, attach, join_movies_and_users
from halfstar.operators.measured import (
    Measured,
    checkpoint_and_measure,
    measure_in_place,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.store import read_table, write_table

MODEL_SCHEMA = (
    "term string, n_rows bigint, effect double, movie_id bigint, user_id bigint, release_year int, genre string, "
    "movie_score double"
)


class Penalties(NamedTuple):
    """The regularization penalty for each effect. An infinite penalty disables its effect."""

    movie: float = DEFAULT_PENALTY
    user: float = DEFAULT_PENALTY
    year: float = DEFAULT_PENALTY
    genre: float = DEFAULT_PENALTY

    @classmethod
    def shared(cls, penalty: float) -> "Penalties":
        """Use the same penalty for all four effects."""
        return cls(penalty, penalty, penalty, penalty)


DEFAULT_PENALTIES = Penalties()


@dataclass(frozen=True)
class FourEffectModel:
    """The global mean and one table per effect, each with its key, row count and effect value.

    ``movies`` also holds ``movie_score``: the sum of the global mean, the movie effect, the year
    effect and the mean genre effect. A prediction is that score plus the user effect.
    """

    mu: float | None
    n_ratings: int
    movies: Measured
    users: Measured
    years: DataFrame
    genres: DataFrame

    def predict(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add ``raw_prediction`` and ``predicted_rating``, which is rounded to a half star.

        Both are null for an unseen user or movie; ``how="inner"`` drops such rows instead.
        """
        movies = self.movies.select("movie_id", "movie_score")
        users = self.users.select("user_id", "b_u")
        scored = join_movies_and_users(pairs, movies, users, how)
        scored = scored.select(
            *pairs.columns, expr("movie_score + b_u AS raw_prediction")
        )
        return scored.withColumn("predicted_rating", to_half_star("raw_prediction"))

    def errors(self, ratings: DataFrame) -> DataFrame:
        """Return ratings of known users and movies, with ``error``: the rating minus the raw prediction."""
        return self.predict(ratings, "inner").withColumn(
            "error", expr("rating - raw_prediction")
        )

    def with_year_effect(self, df: DataFrame) -> DataFrame:
        """Add ``b_y`` by ``release_year``. There are at most 10,001 years, so the broadcast is safe."""
        years = broadcast(self.years.selectExpr("release_year AS effect_year", "b_y"))
        return df.join(years, expr("release_year <=> effect_year"), "left").drop(
            "effect_year"
        )

    def with_genre_effect(self, df: DataFrame) -> DataFrame:
        """Add ``b_g`` with a null-safe join on ``genre``."""
        return attach(
            df,
            checkpoint_and_measure(self.genres.select("genre", "b_g")),
            "genre",
            "left",
            match_nulls=True,
        )

    def _with_id_effects(self, pairs: DataFrame) -> DataFrame:
        return join_movies_and_users(
            pairs,
            self.movies.select("movie_id", "b_i"),
            self.users.select("user_id", "b_u"),
            "left",
        )

    def _per_genre_piece(self, df: DataFrame, catalogue: DataFrame) -> DataFrame:
        df = self.with_year_effect(
            with_catalogue(df, catalogue.select("movie_id", "release_year", "genres"))
        )
        return self.with_genre_effect(
            df.select("*", posexplode(genre_pieces()).alias("position", "genre"))
        )

    def explain(self, pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Return one row per user-movie pair and genre entry, with the mean, each effect and their sum."""
        exploded = self._per_genre_piece(
            self._with_id_effects(pairs), catalogue
        ).withColumn("mu", double(self.mu))
        detail_columns = ["position + 1 AS piece_no", "release_year", "genre"]
        terms = ["mu", "b_i", "b_u", "b_y", "b_g"]
        return exploded.selectExpr(
            *pairs.columns,
            *detail_columns,
            *terms,
            " + ".join(terms) + " AS prediction",
        )

    def predict_cold(self, pairs: DataFrame, catalogue: DataFrame) -> DataFrame:
        """Add ``known_user``, ``known_movie`` and a cold-start ``prediction`` in which unknown effects default to 0."""
        exploded = self._per_genre_piece(pairs.select("movie_id").distinct(), catalogue)
        catalogue_effects = exploded.groupBy("movie_id").agg(
            expr("avg(coalesce(b_y, 0) + coalesce(b_g, 0)) AS b_catalogue")
        )
        joined = self._with_id_effects(
            attach(pairs, checkpoint_and_measure(catalogue_effects), "movie_id", "left")
        )
        prediction = double(self.mu) + expr(
            "coalesce(b_i, 0) + coalesce(b_u, 0) + b_catalogue"
        )
        return joined.select(
            *pairs.columns,
            isnotnull("b_u").alias("known_user"),
            isnotnull("b_i").alias("known_movie"),
            clamp_to_scale(prediction).alias("prediction"),
        )

    def save(self, path: str) -> DataFrame:
        """Write the model as a single table partitioned by term, so that all terms are replaced together."""
        mean_rows = [("mu", self.n_ratings, self.mu)]
        terms = [
            create_literal_table(
                self.years.sparkSession,
                mean_rows,
                "term string, n_rows bigint, effect double",
            ),
            self.movies.rows.selectExpr(
                "'movie' AS term",
                "n_i AS n_rows",
                "b_i AS effect",
                "movie_id",
                "movie_score",
            ),
            self.users.rows.selectExpr(
                "'user' AS term", "n_u AS n_rows", "b_u AS effect", "user_id"
            ),
            self.years.selectExpr(
                "'year' AS term", "n_y AS n_rows", "b_y AS effect", "release_year"
            ),
            self.genres.selectExpr(
                "'genre' AS term", "n_g AS n_rows", "b_g AS effect", "genre"
            ),
        ]
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), terms
        )
        return write_table(combined, path, partition_by=["term"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FourEffectModel":
        """Load a model written by ``save``."""
        model_df = read_table(spark, path, MODEL_SCHEMA)

        def select_term(name: str, suffix: str, *columns: str) -> DataFrame:
            term_df = model_df.where(col("term") == name)
            return term_df.selectExpr(
                *columns, f"n_rows AS n_{suffix}", f"effect AS b_{suffix}"
            )

        mean_row, movies, users = run_concurrently(
            spark,
            model_df.where(col("term") == "mu").first,
            lambda: measure_in_place(
                select_term("movie", "i", "movie_id", "movie_score")
            ),
            lambda: measure_in_place(select_term("user", "u", "user_id")),
        )
        years = select_term("year", "y", "release_year")
        genres = select_term("genre", "g", "genre")
        return cls(mean_row.effect, mean_row.n_rows, movies, users, years, genres)


def aggregate_rated_movies(
    ratings: DataFrame, catalogue: DataFrame
) -> tuple[Measured, float | None]:
    """Return genre-weighted aggregates for each rated movie, and the global mean rating.

    ``weight`` is the movie's number of genre entries, ``n_i`` is its rating count after exploding
    by genre, and ``deviation`` is the sum of ``rating - mu`` over those exploded rows.
    """
    enriched = movie_totals(ratings).join(
        catalogue.select("movie_id", "release_year", "genres"), "movie_id", "left"
    )
    movies, mu = measure_with_mean(enriched.withColumn("weight", size(genre_pieces())))
    weight = col("weight")
    n_ratings = col("n_ratings")
    deviation = weight * (col("total") - n_ratings * double(mu))
    base_columns = ["movie_id", "release_year", "genres", "n_ratings", "weight"]
    return movies.select(*base_columns, n_i=weight * n_ratings, deviation=deviation), mu


def fit_on_cells(
    aggregates: DataFrame, keys: Sequence[str], suffix: str, penalty: Column | float
) -> DataFrame:
    """Fit the next effect on a pre-aggregated table with ``n_rows`` and ``residual`` per group.

    Adds ``n_<suffix>`` and ``b_<suffix>`` and subtracts the effect from ``residual``. Each window
    partition holds one row per combination of categories, regardless of the number of ratings.
    """
    window = Window.partitionBy(*keys)
    support = F.sum("n_rows").over(window)
    effect = F.sum("residual").over(window) / (support + penalty)
    fitted = aggregates.withColumns({f"n_{suffix}": support, f"b_{suffix}": effect})
    return fitted.withColumn("residual", expr(f"residual - n_rows * b_{suffix}"))


def aggregate_by_year_genre(movies: DataFrame, *group_keys: str) -> DataFrame:
    """Sum the movies' ``n_ratings`` and ``residual`` by ``group_keys``, release year and genre."""
    grouped = explode_by_genre(movies).groupBy(*group_keys, "release_year", "genre")
    return grouped.agg(
        expr("sum(n_ratings) AS n_rows"), expr("sum(residual) AS residual")
    )


def with_cell_effects(
    movies: DataFrame,
    year_genre_effects: Measured,
    id_columns: Sequence[str] = ("movie_id", "genres"),
) -> DataFrame:
    """Add each row's year effect ``b_y``, and the mean ``b_g`` and ``genre_variance`` of its genre effects.

    ``id_columns`` must uniquely identify each row. If they include ``setting``,
    ``year_genre_effects`` must have that column too.
    """
    join_keys = [name for name in id_columns if name == "setting"] + [
        "release_year",
        "genre",
    ]
    exploded = attach(
        explode_by_genre(movies),
        year_genre_effects.select(*join_keys, "b_y", "b_g"),
        join_keys,
        match_nulls=True,
    )
    passthrough_columns = [name for name in movies.columns if name not in id_columns]
    return exploded.groupBy(*id_columns).agg(
        *(expr(f"first({name}) AS {name}") for name in [*passthrough_columns, "b_y"]),
        expr("avg(b_g) AS b_g"),
        expr("var_pop(b_g) AS genre_variance"),
    )


def fit_four_effects(
    ratings: DataFrame,
    catalogue: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
    buckets: UserBuckets | None = None,
) -> FourEffectModel:
    """Fit the model on ``user_id, movie_id, rating`` and a catalogue with years and genres.

    Pass the ratings' existing ``buckets`` to avoid a shuffle.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    movies, mu = aggregate_rated_movies(ratings, catalogue)
    movies = movies.select(
        *movies.rows.columns, b_i=col("deviation") / (col("n_i") + penalties.movie)
    )

    weight = col("weight")
    centred = col("rating") - double(mu)
    b_u = F.sum(weight * (centred - col("b_i"))) / (F.sum(weight) + penalties.user)
    hot_movies = HotKeys(movies.rows, "movie_id", counted_by="n_ratings")
    effects = movies.select("movie_id", "weight", "b_i")
    # Bucket by user if the movies cannot be broadcast: a shuffle by movie would spread each user across partitions.
    needs_bucketing = buckets is None and not effects.fits_broadcast
    with (
        bucket_by_user(ratings, movies.totals["n_ratings"])
        if needs_bucketing
        else nullcontext(buckets)
    ) as buckets:
        by_user = (
            buckets.attach(effects.rows)
            if buckets
            else attach(ratings, effects, hot_movies)
        ).groupBy("user_id")
        users = checkpoint_and_measure(
            by_user.agg(
                expr("count(*) AS n_ratings"),
                F.sum(weight).alias("n_u"),
                b_u.alias("b_u"),
            )
        )

        effects, hot_users = users.select("user_id", "b_u"), HotKeys(
            users.rows, "user_id", counted_by="n_ratings"
        )
        with_users = (
            buckets.attach(users=effects.rows)
            if buckets
            else attach(ratings, effects, hot_users)
        )
        by_movie = with_users.groupBy("movie_id").agg(
            F.sum(centred - col("b_u")).alias("after_users")
        )
        residuals = by_movie.join(movies.join_side, "movie_id")
        by_year_genre = aggregate_by_year_genre(
            residuals.withColumn("residual", expr("after_users - n_ratings * b_i"))
        )
        by_year_genre = fit_on_cells(
            by_year_genre, ["release_year"], "y", penalties.year
        )
        by_year_genre = checkpoint_and_measure(
            fit_on_cells(by_year_genre, ["genre"], "g", penalties.genre)
        )

    score = double(mu) + expr("b_i + b_y + b_g")
    scored = with_cell_effects(movies.rows, by_year_genre).select(
        "movie_id", "n_i", "b_i", score.alias("movie_score")
    )
    return FourEffectModel(
        mu=mu,
        n_ratings=movies.totals["n_ratings"],
        movies=movies.one_for_one(scored),
        users=users.select("user_id", "n_u", "b_u"),
        years=by_year_genre.rows.select("release_year", "n_y", "b_y").distinct(),
        genres=by_year_genre.rows.select("genre", "n_g", "b_g").distinct(),
    )
