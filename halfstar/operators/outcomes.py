"""Match each prediction request to the rating that followed it, using a forward as-of join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    isnotnull,
    struct,
    timestamp_micros,
    when,
)

from halfstar.operators.ranking import running_min, with_running_aggregates

OUTCOME_HORIZON = timedelta(hours=24)


def build_timeline(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Union requests and rating events into one table or stream, with the timestamp in microseconds as ``at``.

    Each row has either a ``request_id``, or an ``event_id`` and a ``rating``.
    """
    request_rows = requests.selectExpr(
        "user_id", "movie_id", "unix_micros(requested_ts) AS at", "request_id"
    )
    event_rows = events.selectExpr(
        "user_id", "movie_id", "unix_micros(rated_ts) AS at", "event_id", "rating"
    )
    return request_rows.unionByName(
        event_rows.where(isnotnull("at")), allowMissingColumns=True
    )


def find_first_outcomes(
    timeline: DataFrame, horizon: timedelta = OUTCOME_HORIZON
) -> DataFrame:
    """For each request from ``build_timeline``, return its user-movie pair's first rating within the horizon, or nulls.

    In descending order of user, movie and time, the running minimum event is the next one after a
    request. It is computed over range partitions of the timeline, so a pair with many requests
    and events neither causes a join explosion nor ends up in a single task.
    """
    event = when(
        isnotnull("event_id"), struct("user_id", "movie_id", "at", "event_id", "rating")
    )
    sort_order = [
        desc("user_id"),
        desc("movie_id"),
        desc("at"),
        asc_nulls_first("request_id"),
        "event_id",
    ]
    requests = with_running_aggregates(
        timeline.distinct(), sort_order, next=running_min(event)
    ).where(isnotnull("request_id"))
    is_within_horizon = expr("next.at - at") <= horizon // timedelta(microseconds=1)
    outcome = when(
        expr("next.user_id = user_id AND next.movie_id = movie_id") & is_within_horizon,
        col("next"),
    )
    return requests.select(
        "request_id",
        outcome["event_id"].alias("event_id"),
        outcome["rating"].alias("rating"),
        timestamp_micros(outcome["at"]).alias("rated_ts"),
    )
