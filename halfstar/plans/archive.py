"""Jobs that process a text archive stored as the line tables ``rating_lines`` and ``movie_lines``.

The jobs restore the text files and run steps from ``halfstar.plans.analysis`` on them. Tables are written to
``output_dir``, or to a new scratch directory if it is not given.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.models.leaderboard import compare_untuned
from halfstar.operators.enrich import with_catalogue
from halfstar.operators.split import get_holdout_rows, split_ratings, get_train_rows
from halfstar.plans import analysis
from halfstar.session import run_concurrently
from halfstar.sources.archive import (
    LineTable,
    find_rejected_movie_lines,
    find_rejected_rating_lines,
    find_duplicate_movie_lines,
)
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import read_input


def ingest_rating_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rating file into a typed table and quarantine malformed lines."""
    lines = LineTable(data_dir, "rating_lines").read(spark)
    return analysis.store_rating_log(lines, resolve_output_dir(spark, output_dir))


def ingest_movie_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the catalogue file into a table with one row per movie, including its release year."""
    lines = LineTable(data_dir, "movie_lines").read(spark)
    return analysis.store_catalogue(lines, resolve_output_dir(spark, output_dir))


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame, str]:
    folder = resolve_output_dir(spark, output_dir)
    ingest_tasks = (
        partial(job, spark, data_dir, folder)
        for job in (ingest_rating_log, ingest_movie_catalogue)
    )
    ratings, catalogue = run_concurrently(spark, *ingest_tasks)
    return ratings, catalogue, folder


def load_enriched_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both files into one table of ratings enriched with title, genres and release year."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return write_table(
        with_catalogue(ratings, catalogue), f"{folder}/load_enriched_ratings"
    )


def prepare_train_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a deterministic 90/10 split, stratified by rating. Every holdout user and movie also appears in train."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_split(ratings, catalogue, folder)


def prepare_genre_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the train and holdout feature tables with one row per rating and genre."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_genre_rows(split_ratings(ratings), catalogue, folder)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the training set: return its summary metrics and write the source table for each chart."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_exploration(
        get_train_rows(split_ratings(ratings)), catalogue, folder
    )


def genre_popularity_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count training ratings per release year for the four charted genres, zero-filling missing counts."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_genre_popularity(
        get_train_rows(split_ratings(ratings)), catalogue, folder
    )


def baseline_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the holdout errors of the global mean, movie effect, and movie and user effect models."""
    ratings, _, _ = _ingest(spark, data_dir, output_dir)
    split = split_ratings(ratings)
    return compare_untuned(get_train_rows(split), get_holdout_rows(split))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune, fit and score the five additive models on the holdout."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_leaderboard(split_ratings(ratings), catalogue, folder)


def final_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a half-star rating for every holdout user-movie pair with the four-effect model."""
    ratings, catalogue, folder = _ingest(spark, data_dir, output_dir)
    return analysis.store_predictions(split_ratings(ratings), catalogue, folder)


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis, or resume an interrupted run, and return a control total for each main table."""
    sources = (LineTable(data_dir, name) for name in ("rating_lines", "movie_lines"))
    return analysis.run_analysis(spark, *sources, resolve_output_dir(spark, output_dir))


def rejected_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines of both files that ingestion rejects, with their line numbers and rejection reasons."""
    rating_lines, movie_lines = (
        read_input(spark, data_dir, name) for name in ("rating_lines", "movie_lines")
    )
    rejected_ratings = find_rejected_rating_lines(rating_lines).select(
        lit("rating_lines").alias("source_name"), "*"
    )
    rejected_movies = find_rejected_movie_lines(movie_lines).unionByName(
        find_duplicate_movie_lines(movie_lines)
    )
    return rejected_ratings.unionByName(
        rejected_movies.withColumn("source_name", lit("movie_lines"))
    )
