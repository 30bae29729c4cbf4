"""Batch jobs that update the stored ratings and models from the rating feed."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from halfstar.models.incremental import IncrementalModel
from halfstar.models.movie_user import fit_movies
from halfstar.operators.upsert import current_ratings, merge_changes
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import get_current_version_dir, read_table, write_table
from halfstar.sources.tables import read_input, read_ratings, filter_finite_ratings

N_REFRESH_BATCHES = 2


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_ratings(read_input(spark, data_dir, "rating_feed"))


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current ratings table, initialising it from the rating log on the first run."""
    path = f"{resolve_output_dir(spark, output_dir)}/current_ratings"
    if get_current_version_dir(spark, path):
        target_df = read_table(spark, path)
    else:
        target_df = write_table(current_ratings(read_ratings(spark, data_dir)), path)
    return write_table(merge_changes(target_df, _read_events(spark, data_dir)), path)


def refresh_effects_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a stored two-effect model from the feed in time-based batches. The result matches a full refit."""
    model = IncrementalModel(
        spark, f"{resolve_output_dir(spark, output_dir)}/incremental_model"
    )
    model.start(read_ratings(spark, data_dir))
    events = _read_events(spark, data_dir)
    logged_micros = unix_micros("logged_ts")
    min_ts, max_ts = events.agg(F.min(logged_micros), F.max(logged_micros)).first()
    if min_ts is not None:
        boundaries = [
            min_ts + (max_ts + 1 - min_ts) * i // N_REFRESH_BATCHES
            for i in range(N_REFRESH_BATCHES + 1)
        ]
        for start, end in pairwise(boundaries):
            model.apply(events.where((logged_micros >= start) & (logged_micros < end)))
    return model.effect_table()


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate effects for users not seen in training from their feed ratings, holding the movie effects fixed."""
    ratings = read_ratings(spark, data_dir)
    events = (
        _read_events(spark, data_dir)
        .select("event_id", "user_id", "movie_id", "rating")
        .distinct()
    )
    user_effects = fit_movies(ratings).fit_users(events, are_new=True)
    return user_effects.join(
        ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
