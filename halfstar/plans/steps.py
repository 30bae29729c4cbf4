"""Standalone jobs that build the analysis's intermediate tables from the typed log and validation set.

Use them to inspect a single step or export its output to another tool.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.models.leaderboard import UNTUNED_SETTINGS, compare_all
from halfstar.operators import profile
from halfstar.operators.enrich import explode_by_genre, with_catalogue
from halfstar.operators.split import flag_cold_start
from halfstar.plans.fitting import fit_deployed_model
from halfstar.sources.tables import (
    read_catalogue,
    read_ratings,
    read_unlabelled,
    read_validation,
)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid rating with title, genres and release year (null for movies not in the catalogue)."""
    return with_catalogue(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with one row per rating and genre."""
    enriched = with_catalogue(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir).drop("title")
    )
    return explode_by_genre(enriched).drop("genres")


def hide_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation set with movie features and without the rating label, for blind scoring."""
    return with_catalogue(
        read_unlabelled(spark, data_dir), read_catalogue(spark, data_dir)
    )


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start validation ratings that cannot be scored, with flags for unseen users and movies."""
    ratings = read_ratings(spark, data_dir).withColumn("is_candidate", lit(False))
    validation = read_validation(spark, data_dir).withColumn("is_candidate", lit(True))
    return flag_cold_start(ratings.union(validation)).where("cold_movie OR cold_user")


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user and per movie, as used in the activity histograms."""
    return profile.count_activity(read_ratings(spark, data_dir))


def year_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with no null fields for each observed combination of release year and genre."""
    return profile.year_genre_counts(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune both regularised models on the validation set and return each one's best penalty and score."""
    tables = (
        read_ratings(spark, data_dir),
        read_validation(spark, data_dir),
        read_catalogue(spark, data_dir),
    )
    return compare_all(*tables).scores.where(col("model_no") >= len(UNTUNED_SETTINGS))


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four fitted effects to the validation set, with one row per rating and genre."""
    validation = read_validation(spark, data_dir).drop("rated_at")
    return fit_deployed_model(spark, data_dir).explain(
        validation, read_catalogue(spark, data_dir)
    )


def collapse_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and half-star predictions, averaged over genres, for each distinct validation user-movie pair."""
    pairs = read_unlabelled(spark, data_dir).select("user_id", "movie_id").distinct()
    return fit_deployed_model(spark, data_dir).predict(pairs)
