"""Jobs that monitor ratings over time, detect drift and retrain the model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.history import effects_as_of, compute_monthly_effects
from halfstar.models.registry import ModelRegistry
from halfstar.operators.drift import count_feature_values, compute_stability_index
from halfstar.plans.fitting import fit_deployed_model
from halfstar.plans.updates import merge_rating_feed
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import (
    read_catalogue,
    read_input,
    read_ratings,
    read_validation,
    filter_finite_ratings,
)


def rating_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ratings, active users and new users, plus the month effect after movie and user effects."""
    return compute_monthly_effects(read_ratings(spark, data_dir))


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rating with the mean and effects of strictly earlier ratings, to avoid leakage in training."""
    features = effects_as_of(read_ratings(spark, data_dir))
    return write_table(
        features, f"{resolve_output_dir(spark, output_dir)}/point_in_time_features"
    )


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rating, release-year and genre drift between the log and the feed, as a retraining signal."""
    events = filter_finite_ratings(read_input(spark, data_dir, "rating_feed"))
    deduplicated = events.select("event_id", "movie_id", "rating").distinct()
    return compute_stability_index(
        count_feature_values(
            read_ratings(spark, data_dir), deduplicated, read_catalogue(spark, data_dir)
        )
    )


def retrain_and_promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the log merged with the feed, and promote the new model only if its validation error is no worse.

    The first run deploys a model trained on the log alone as version 1. Reruns on the same data are idempotent.
    When new feed data arrives, the next run evaluates a new version as a challenger to the live model.
    """
    output_root = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, f"{output_root}/models")
    if registry.is_empty():
        registry.start(fit_deployed_model(spark, data_dir))
    merged = merge_rating_feed(spark, data_dir, output_root).select(
        "user_id", "movie_id", "rating"
    )
    model_versions = registry.challenge(
        merged, read_catalogue(spark, data_dir), read_validation(spark, data_dir)
    )
    return model_versions.drop("trained_on")
