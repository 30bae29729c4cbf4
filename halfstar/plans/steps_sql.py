"""DuckDB reference queries for the intermediate tables."""

from halfstar.plans.archive_sql import TUNED_SCORES
from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    GENRE_ROWS,
    TYPED_LOG,
    prediction_ctes,
    build_query,
)
from halfstar.plans.evaluation_sql import VALIDATION_ERRORS

ENRICH_RATINGS = build_query(
    TYPED_LOG,
    "SELECT user_id, movie_id, rating, rated_at, title, genres, release_year FROM train",
)

EXPLODE_GENRES = build_query(
    TYPED_LOG,
    GENRE_ROWS,
    "SELECT user_id, movie_id, rating, rated_at, release_year, genre FROM genre_rows",
)

HIDE_LABEL = build_query(
    TYPED_LOG,
    "SELECT * EXCLUDE (rating) FROM validation_ratings LEFT JOIN catalogue USING (movie_id)",
)

ANTI_JOIN_REMOVED = build_query(
    TYPED_LOG,
    """
SELECT user_id, movie_id, rating, rated_at, movie_id NOT IN (SELECT movie_id FROM train) AS cold_movie,
       user_id NOT IN (SELECT user_id FROM train) AS cold_user
FROM test WHERE movie_id NOT IN (SELECT movie_id FROM train) OR user_id NOT IN (SELECT user_id FROM train)""",
)

ACTIVITY_COUNTS = build_query(
    TYPED_LOG,
    """
SELECT 'user' AS series, user_id AS entity_id, count(*) AS n_ratings FROM train GROUP BY user_id
UNION ALL SELECT 'movie', movie_id, count(*) FROM train GROUP BY movie_id""",
)

YEAR_GENRE_COUNTS = build_query(
    TYPED_LOG,
    GENRE_ROWS,
    "SELECT release_year, genre, count(*) AS n_ratings FROM genre_rows WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL",
)

BEST_LAMBDA = build_query(TYPED_LOG, TUNED_SCORES, "SELECT * FROM tuned_scores")

ATTACH_EFFECTS = build_query(
    VALIDATION_ERRORS,
    """
SELECT user_id, movie_id, rating, piece_no, e.release_year, genre, mu, b_i, b_u, b_y, b_g, prediction
FROM test JOIN explained e USING (user_id, movie_id)""",
)

COLLAPSE_PREDICTIONS = build_query(
    TYPED_LOG,
    DEPLOYED_MODEL,
    prediction_ctes("validation_ratings"),
    "SELECT DISTINCT user_id, movie_id, raw_prediction, predicted_rating FROM predicted",
)
