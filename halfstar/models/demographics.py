"""Demographic extension of the four-effect model: occupation, then genre preference by gender and age band."""

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline, lit, struct

from halfstar.functions.numeric import double, rmse_from_sse, sse_from_moments
from halfstar.models.four_effects import FourEffectModel, fit_on_cells
from halfstar.models.movie_user import DEFAULT_PENALTY
from halfstar.models.residuals import bucket_by_user
from halfstar.operators.buckets import UserBuckets
from halfstar.operators.enrich import explode_by_genre
from halfstar.operators.lookup import attach, join_movies_and_users
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import run_concurrently
from halfstar.sources.scratch import checkpoint

AGE_BAND_YEARS = 10
PREFERENCE_KEY = ("gender", "age_band", "genre")


@dataclass(frozen=True)
class DemographicModel:
    """Effects for ``occupations`` (``n_o, b_o``) and ``preferences`` (``n_p, b_p``), fitted on genre-exploded ratings.

    ``movies`` and ``users`` are the base model's tables, enriched with genres and profiles. Missing profiles
    and null profile values form their own group.
    """

    movies: Measured
    users: Measured
    occupations: DataFrame
    preferences: DataFrame

    def effect_table(self) -> DataFrame:
        """Return both effects as ``term, occupation, gender, age_band, genre, n_rows, effect``."""
        occupations = self.occupations.selectExpr(
            "*", "'occupation' AS term", "n_o AS n_rows", "b_o AS effect"
        )
        preferences = self.preferences.selectExpr(
            "*", "'preference' AS term", "n_p AS n_rows", "b_p AS effect"
        )
        effects = occupations.unionByName(preferences, allowMissingColumns=True)
        return effects.select("term", "occupation", *PREFERENCE_KEY, "n_rows", "effect")

    def scores(self, test: DataFrame) -> DataFrame:
        """Return ``n_effects, n_scored, rmse`` for four, five and six effects, evaluated on the same test ratings."""
        occupations, preferences = run_concurrently(
            test.sparkSession,
            lambda: checkpoint_and_measure(self.occupations),
            lambda: checkpoint_and_measure(self.preferences),
        )
        residuals = (
            attach(
                join_movies_and_users(test, self.movies, self.users),
                occupations,
                "occupation",
                match_nulls=True,
            )
            .withColumn("error4", expr("rating - movie_score - b_u"))
            .withColumn("error5", expr("error4 - b_o"))
        )
        # Pre-aggregate: ratings with the same gender, age band and genres have the same mean preference effect.
        groups = residuals.groupBy("gender", "age_band", "genres").agg(
            expr("count(*) AS n"),
            expr("sum(error4 * error4) AS squares4"),
            expr("sum(error5) AS sum5"),
            expr("sum(error5 * error5) AS squares5"),
        )
        exploded = attach(
            explode_by_genre(groups),
            preferences,
            PREFERENCE_KEY,
            "left",
            match_nulls=True,
        )
        groups = exploded.groupBy(*groups.columns).agg(
            expr("avg(coalesce(b_p, 0)) AS b_p")
        )
        six_effect_sse = sse_from_moments(
            col("n"), col("sum5"), col("squares5"), col("b_p")
        )
        sse_by_n_effects = {4: col("squares4"), 5: col("squares5"), 6: six_effect_sse}
        scores = (
            struct(
                lit(n_effects).alias("n_effects"),
                expr("coalesce(sum(n), 0) AS n_scored"),
                rmse_from_sse(F.sum(sse), F.sum("n")).alias("rmse"),
            )
            for n_effects, sse in sse_by_n_effects.items()
        )
        return groups.agg(array(*scores).alias("scores")).select(inline("scores"))


def fit_demographics(
    base: FourEffectModel,
    ratings: DataFrame,
    catalogue: DataFrame,
    profiles: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    buckets: UserBuckets | None = None,
) -> DemographicModel:
    """Fit both effects on the training residuals of ``base``, in one extra pass over ``ratings`` or ``buckets``."""
    age_band = floor(col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    demographics = profiles.select(
        "user_id", "occupation", "gender", age_band.alias("age_band")
    )
    enriched_movies = base.with_year_effect(
        base.movies.rows.join(catalogue, "movie_id", "left")
    )
    score_without_genre = (double(base.mu) + expr("b_i + b_y")).alias("before_genre")
    movies, users = run_concurrently(
        ratings.sparkSession,
        lambda: checkpoint_and_measure(
            enriched_movies.select(
                "movie_id", "genres", "movie_score", score_without_genre
            )
        ),
        lambda: checkpoint_and_measure(
            base.users.rows.select("user_id", "b_u").join(
                demographics, "user_id", "left"
            )
        ),
    )

    aggregates = expr("count(*) AS n_rows"), expr(
        "sum(rating - before_genre - b_u) AS residual"
    )
    ratings = ratings.select("user_id", "movie_id", "rating")
    with (
        nullcontext(buckets) if buckets else bucket_by_user(ratings, base.n_ratings)
    ) as buckets:
        exploded = explode_by_genre(
            buckets.attach(movies.rows.drop("movie_score"), users.rows)
        )
        cells = checkpoint(
            exploded.groupBy("occupation", *PREFERENCE_KEY).agg(*aggregates)
        )
    cells = base.with_genre_effect(cells).withColumn(
        "residual", expr("residual - n_rows * b_g")
    )
    cells = fit_on_cells(cells, ["occupation"], "o", penalty)
    cells = checkpoint(fit_on_cells(cells, PREFERENCE_KEY, "p", penalty))
    occupations = cells.select("occupation", "n_o", "b_o").distinct()
    return DemographicModel(
        movies,
        users,
        occupations,
        cells.select(*PREFERENCE_KEY, "n_p", "b_p").distinct(),
    )
