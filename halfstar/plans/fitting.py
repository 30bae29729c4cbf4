"""Jobs that fit additive effect models and report on movie and user effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from halfstar.functions.numeric import round_for_comparison, double
from halfstar.functions.text import genre_names
from halfstar.models.affinity import compute_genre_affinities
from halfstar.models.backfit import backfit_four_effects, backfit_movie_user
from halfstar.models.content import predict_cold_start_effects
from halfstar.models.demographics import DemographicModel, fit_demographics
from halfstar.models.four_effects import FourEffectModel, fit_four_effects
from halfstar.models.movie_user import (
    DEFAULT_PENALTY,
    fit_movie_user,
    fit_movies,
    measure_with_mean,
    movie_totals,
    regularized_movie_effect,
)
from halfstar.models.residuals import bucket_by_user
from halfstar.models.sweep import get_best_point, movie_user_curve
from halfstar.operators.buckets import UserBuckets
from halfstar.operators.enrich import (
    build_movie_profiles,
    with_catalogue_for_small_input,
)
from halfstar.operators.histogram import histogram
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.sources.scratch import create_literal_table, resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import (
    read_catalogue,
    read_input,
    read_ratings,
    read_validation,
)

# Bin counts for the movie and user effect histograms.
EFFECT_BINS = {"movie": 20, "user": 30}
CHART_LENGTH = 10
N_BACKFIT_ROUNDS = 10


def bucket_rating_log(spark: SparkSession, data_dir: str) -> UserBuckets:
    """Bucket the full rating log by user for reuse across multiple fits."""
    ratings = read_ratings(spark, data_dir).drop("rated_at")
    return bucket_by_user(ratings, ratings.count())


def fit_deployed_model(
    spark: SparkSession, data_dir: str, buckets: UserBuckets | None = None
) -> FourEffectModel:
    """Fit the four-effect model on the full rating log."""
    return fit_four_effects(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir), buckets=buckets
    )


def fit_demographic_model(spark: SparkSession, data_dir: str) -> DemographicModel:
    """Fit the deployed model and extend it with demographic effects from user profiles."""
    ratings = read_ratings(spark, data_dir)
    catalogue = read_catalogue(spark, data_dir)
    profiles = read_input(spark, data_dir, "user_profiles")
    with bucket_rating_log(spark, data_dir) as buckets:
        base_model = fit_deployed_model(spark, data_dir, buckets)
        return fit_demographics(
            base_model, ratings, catalogue, profiles, buckets=buckets
        )


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's rating bias relative to the global mean, without regularisation."""
    return fit_movies(read_ratings(spark, data_dir), penalty=0.0).movies.rows


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's rating bias after movie effects, without regularisation."""
    ratings = read_ratings(spark, data_dir)
    return fit_movies(ratings, penalty=0.0).fit_users(ratings, penalty=0.0)


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of unregularised movie effects (20 bins) and user effects (30 bins)."""
    effects = fit_movie_user(read_ratings(spark, data_dir), penalty=0.0).effect_table()
    return histogram(
        effects.selectExpr("term AS series", "effect AS x"), EFFECT_BINS, flat_edge=0.0
    )


def tuned_movie_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the penalty on the validation set, then refit and save the movie and user effects."""
    ratings = read_ratings(spark, data_dir)
    penalty = get_best_point(
        movie_user_curve(ratings, read_validation(spark, data_dir)).collect()
    ).lam
    model = fit_movie_user(ratings, penalty)
    schema = "term string, entity_id bigint, n_rows bigint, effect double"
    terms = model.effect_table().union(
        create_literal_table(spark, [("mu", None, model.n_ratings, model.mu)], schema)
    )
    path = f"{resolve_output_dir(spark, output_dir)}/movie_user_model"
    return write_table(
        terms.withColumn("lam", lit(penalty)), path, partition_by=["term"]
    ).where("term != 'mu'")


def fit_all_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit regularised movie, user, release-year and genre effects and save them for later scoring."""
    saved_effects = fit_deployed_model(spark, data_dir).save(
        f"{resolve_output_dir(spark, output_dir)}/four_effect_model"
    )
    item_expr = "coalesce(string(movie_id), string(user_id), string(release_year), genre) AS item"
    return saved_effects.selectExpr("term", item_expr, "n_rows", "effect")


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten movies per genre, shrinking scores based on few ratings towards the global mean."""
    movies, mu = measure_with_mean(
        build_movie_profiles(
            read_ratings(spark, data_dir), read_input(spark, data_dir, "movies")
        )
    )
    scored = movies.rows.withColumn(
        "score", double(mu) + regularized_movie_effect(mu, DEFAULT_PENALTY)
    )
    genre_rows = scored.withColumn("genre", explode(genre_names()))
    rankings = get_top_k_per_group(
        genre_rows,
        ["genre"],
        [round_for_comparison("score").desc(), "movie_id"],
        CHART_LENGTH,
    )
    return rankings.select("genre", "place", "movie_id", "title", "n_ratings", "score")


def best_and_worst_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the best and worst movies with and without regularisation to show distortion from low rating counts."""
    movies, mu = measure_with_mean(movie_totals(read_ratings(spark, data_dir)))
    candidates = (
        movies.rows.withColumn("lam", explode(lit([0.0, DEFAULT_PENALTY])))
        .withColumn("b_i", regularized_movie_effect(mu, col("lam")))
        .withColumn("side", explode(lit(["best", "worst"])))
    )
    order_by = [round_for_comparison(expr("if(side = 'best', -b_i, b_i)")), "movie_id"]
    rankings = get_top_k_per_group(candidates, ["lam", "side"], order_by, CHART_LENGTH)
    enriched = with_catalogue_for_small_input(
        rankings, read_input(spark, data_dir, "movies")
    )
    return enriched.select(
        "lam", "side", "place", "movie_id", "title", "n_ratings", "b_i"
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre affinities from the residuals after movie and user effects."""
    return compute_genre_affinities(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def demographic_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the four-effect model with an occupation effect and genre preferences by gender and age."""
    return fit_demographic_model(spark, data_dir).effect_table()


def backfit_movie_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit movie and user effects until convergence."""
    model, n_rounds = backfit_movie_user(read_ratings(spark, data_dir))
    return model.effect_table().withColumn("n_rounds", lit(n_rounds))


def backfit_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit all four effects for ten rounds, reporting the training objective and validation RMSE per round."""
    tables = (
        read_ratings(spark, data_dir),
        read_validation(spark, data_dir),
        read_catalogue(spark, data_dir),
    )
    scores = backfit_four_effects(*tables, N_BACKFIT_ROUNDS)
    return create_literal_table(
        spark, scores, "round_no int, objective double, n_scored bigint, rmse double"
    )


def new_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cold-start effects for unrated movies from their genres and release decade."""
    return predict_cold_start_effects(
        read_catalogue(spark, data_dir),
        fit_movies(read_ratings(spark, data_dir)).movies.rows,
    )
