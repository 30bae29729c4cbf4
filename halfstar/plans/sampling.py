"""Jobs that sample ratings and split them into training and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.operators.core import compute_k_core
from halfstar.operators.profile import compute_pair_totals
from halfstar.operators.split import (
    assign_subsets,
    flag_stable_candidates,
    flag_stratified_candidates,
)
from halfstar.sources.tables import read_ratings, read_validation


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an exact, seeded 10% sample, stratified by rating quartile."""
    return flag_stratified_candidates(read_ratings(spark, data_dir))


def approx_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag about 10% of the log for holdout, keeping assignments stable as new data arrives."""
    return flag_stable_candidates(read_ratings(spark, data_dir))


def warm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move validation ratings with an unseen user or movie into the training set."""
    ratings = read_ratings(spark, data_dir).withColumn("source_name", lit("ratings"))
    validation = read_validation(spark, data_dir).withColumn(
        "source_name", lit("validation_ratings")
    )
    return assign_subsets(
        ratings.union(validation).withColumn(
            "is_candidate", col("source_name") != "ratings"
        )
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-core: prune until each user has at least five movies and each movie at least five users."""
    return compute_k_core(
        compute_pair_totals(read_ratings(spark, data_dir)).drop("total")
    )
