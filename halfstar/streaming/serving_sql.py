"""DuckDB reference queries for the final output of the prediction request streams."""

from halfstar.plans.common_sql import DEDUPLICATED_EVENTS, build_query
from halfstar.plans.scoring_sql import REQUEST_PREDICTIONS

STREAM_SCORE_REQUESTS = build_query(
    REQUEST_PREDICTIONS,
    "SELECT request_id, user_id, movie_id, requested_ts, predicted_rating FROM predicted",
)

STREAM_SCORE_WITH_LIVE_MODEL = build_query(
    REQUEST_PREDICTIONS,
    "SELECT request_id, user_id, movie_id, requested_ts, predicted_rating, 1 AS model_version FROM predicted",
)

STREAM_REQUEST_OUTCOMES = build_query(
    DEDUPLICATED_EVENTS,
    """
SELECT request_id, event_id, rating, rated_ts
FROM prediction_requests r LEFT JOIN events_once e ON e.user_id = r.user_id AND e.movie_id = r.movie_id
    AND epoch_us(rated_ts) - epoch_us(requested_ts) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_ts, event_id) = 1""",
)
