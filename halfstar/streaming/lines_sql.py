"""DuckDB reference query for the final output of the log line ingestion stream."""

from halfstar.plans.archive_sql import RATING_LINES
from halfstar.plans.common_sql import build_query

STREAM_INGEST_RATING_LINES = build_query(
    RATING_LINES,
    "SELECT line_no, user_id, movie_id, rating, rated_at FROM rating_fields WHERE reason IS NULL",
)
