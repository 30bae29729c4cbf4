"""DuckDB reference queries for the scoring jobs."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    TYPED_LOG,
    prediction_ctes,
    build_query,
)

REQUEST_PREDICTIONS = f"""{TYPED_LOG}, {DEPLOYED_MODEL}, {prediction_ctes("prediction_requests")},
request_pieces AS (
    SELECT request_id, e.* FROM prediction_requests r
    JOIN explained e ON e.movie_id = r.movie_id AND e.user_id IS NOT DISTINCT FROM r.user_id)"""

SCORE_REQUESTS = build_query(
    REQUEST_PREDICTIONS,
    "SELECT request_id, user_id, movie_id, raw_prediction, predicted_rating FROM predicted",
)

EXPLAIN_PREDICTIONS = build_query(
    REQUEST_PREDICTIONS,
    "SELECT request_id, piece_no, release_year, genre, mu, b_i, b_u, b_y, b_g, prediction FROM request_pieces",
)

COLD_START_PREDICTIONS = build_query(
    REQUEST_PREDICTIONS,
    """
SELECT request_id, known_user, known_movie,
       CASE WHEN raw IS NOT NULL THEN least(5, greatest(0.5, raw)) END AS prediction
FROM (SELECT request_id, count(b_u) > 0 AS known_user, count(b_i) > 0 AS known_movie,
             avg(mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_y, 0) + coalesce(b_g, 0)) AS raw
      FROM request_pieces GROUP BY request_id)""",
)

RECOMMEND_UNSEEN_MOVIES = build_query(
    TYPED_LOG,
    DEPLOYED_MODEL,
    "offered AS (SELECT NULL::BIGINT AS user_id, movie_id FROM deployed_movies SEMI JOIN movies USING (movie_id))",
    prediction_ctes("offered"),
    """chart AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, movie_id) AS chart_place
    FROM (SELECT movie_id, avg(mu + b_i + b_y + b_g) AS score FROM explained GROUP BY movie_id))""",
    """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY chart_place)::INTEGER AS place,
       movie_id, score + b_u AS prediction
FROM (SELECT *, unnest(generate_series(1, n_u + 10)) AS chart_place FROM deployed_users)
JOIN chart USING (chart_place) ANTI JOIN train USING (user_id, movie_id) QUALIFY place <= 10""",
)
