"""DuckDB reference queries for the final output of the rating feed streams."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    DEDUPLICATED_EVENTS,
    GENRE_ARRAY,
    TYPED_LOG,
    prediction_ctes,
    build_query,
)


def _utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


STREAM_LATEST_RATINGS = build_query(
    DEDUPLICATED_EVENTS,
    """
SELECT user_id, movie_id, event_id, rating, rated_ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
FROM events_once
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_ts DESC NULLS LAST, event_id DESC) = 1""",
)

STREAM_MOVIE_EFFECTS = build_query(
    TYPED_LOG,
    DEDUPLICATED_EVENTS,
    """everything AS (
    SELECT movie_id, rating, event_id FROM events_once UNION ALL SELECT movie_id, rating, NULL FROM train)""",
    """
SELECT movie_id, count(*) AS n_i, count(event_id) AS n_new, avg(rating) AS mean_rating,
       sum(rating - mu) / (count(*) + 14) AS b_i
FROM everything, (SELECT avg(rating) AS mu FROM everything) GROUP BY movie_id""",
)

STREAM_DAILY_GENRE_STATS = build_query(
    DEDUPLICATED_EVENTS,
    f"""
SELECT {_utc_date_sql("rated_ts")} AS rating_date, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (SELECT *, unnest({GENRE_ARRAY}) AS genre FROM events_once LEFT JOIN movies USING (movie_id))
WHERE rated_ts IS NOT NULL GROUP BY ALL""",
)

STREAM_TRENDING_MOVIES = build_query(
    DEDUPLICATED_EVENTS,
    f"""counts AS (
    SELECT {_utc_date_sql("rated_ts")} - days_back::INTEGER AS start_date, movie_id, count(*) AS n_ratings
    FROM events_once, range(7) t(days_back) WHERE rated_ts IS NOT NULL GROUP BY ALL)""",
    """
SELECT start_date, row_number() OVER (PARTITION BY start_date ORDER BY n_ratings DESC, movie_id)::INTEGER AS place,
       movie_id, n_ratings
FROM counts QUALIFY place <= 10""",
)

STREAM_ERROR_MONITOR = build_query(
    TYPED_LOG,
    DEPLOYED_MODEL,
    DEDUPLICATED_EVENTS,
    prediction_ctes("events_once"),
    f"""
SELECT {_utc_date_sql("logged_ts")} AS log_date, count(*) AS n_events, count(raw_prediction) AS n_scored,
       sqrt(avg((rating - raw_prediction) ^ 2)) AS rmse, avg(rating - raw_prediction) AS mean_error
FROM predicted GROUP BY ALL""",
)
