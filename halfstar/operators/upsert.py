"""Deduplicate a rating log and upsert change batches to keep one current rating per user-movie pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.operators.partitioning import repartition_by_size

PAIR = ["user_id", "movie_id"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user-movie pair. Null timestamps count as oldest; ties keep the higher rating."""
    latest = (
        repartition_by_size(ratings, *PAIR)
        .groupBy(PAIR)
        .agg(F.max(struct("rated_at", "rating")).alias("latest"))
    )
    return latest.select(*PAIR, "latest.rating", "latest.rated_at")


def _full_outer_join(current: DataFrame, changes: Measured) -> DataFrame:
    """Full outer join on ``PAIR``. Spark cannot broadcast this join type, so small batches use left and anti joins."""
    if not changes.fits_broadcast:
        return current.join(changes.join_side, PAIR, "full")
    matched_keys = current.select(PAIR).join(changes.join_side, PAIR, "left_semi")
    inserts = changes.rows.join(matched_keys, PAIR, "left_anti")
    return current.join(changes.join_side, PAIR, "left").unionByName(
        inserts, allowMissingColumns=True
    )


def merge_changes(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert feed events into the output of ``current_ratings`` and record each pair's merge result in ``outcome``.

    Each pair's latest event, by timestamp and then id, is applied unless the stored rating is strictly newer.
    Both sides are unique on the join key before the join.
    """
    latest = events.groupBy(PAIR).agg(
        expr("max(struct(unix_seconds(rated_ts) AS at, event_id, rating)) AS latest")
    )
    changes = checkpoint_and_measure(
        latest.selectExpr(
            *PAIR, "latest.rating AS new_rating", "latest.at AS new_rated_at"
        )
    )
    should_apply = expr(
        "new_rating IS NOT NULL AND (rated_at IS NULL OR new_rated_at >= rated_at)"
    )
    return _full_outer_join(current, changes).select(
        *PAIR,
        *(
            when(should_apply, col(f"new_{name}")).otherwise(col(name)).alias(name)
            for name in ("rating", "rated_at")
        ),
        when(isnull("rating"), "inserted")
        .when(should_apply, "updated")
        .otherwise("kept")
        .alias("outcome"),
    )
