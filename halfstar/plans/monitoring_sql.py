"""DuckDB reference queries for the monitoring jobs."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    DEDUPLICATED_EVENTS,
    GENRE_ARRAY,
    TYPED_LOG,
    prediction_ctes,
    build_query,
)
from halfstar.plans.fitting_sql import REGULARISED_EFFECTS
from halfstar.plans.updates_sql import MERGE_RATING_FEED

RATING_TIMELINE = build_query(
    REGULARISED_EFFECTS,
    """dated AS (
    SELECT user_id, rating, rating - mu - b_i - b_u AS residual,
           CASE WHEN rated_at >= 0 AND rated_at < epoch(DATE '9999-12-31' + 1)
                THEN date_trunc('month', make_timestamp(rated_at * 1000000))::DATE END AS rating_month
    FROM train JOIN shrunk_movies USING (movie_id) JOIN shrunk_users USING (user_id))""",
    """
SELECT rating_month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (rating_month = first_month) AS n_new_users,
       avg(rating) AS mean_rating, sum(residual) / (count(*) + 14) AS month_effect
FROM (SELECT *, min(rating_month) OVER (PARTITION BY user_id) AS first_month FROM dated) GROUP BY rating_month""",
)

PRECEDING_WINDOW = (
    "ORDER BY rated_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = build_query(
    f"""by_movie AS (
    SELECT *, avg(rating) OVER past AS mu, count(*) OVER own AS n_i,
           coalesce(sum(rating) OVER own - n_i * mu, 0) / (n_i + 14) AS b_i
    FROM ratings WHERE isfinite(rating)
    WINDOW past AS (PARTITION BY rated_at IS NULL {PRECEDING_WINDOW}),
           own AS (PARTITION BY rated_at IS NULL, movie_id {PRECEDING_WINDOW}))""",
    f"""
SELECT *, count(*) OVER own AS n_u, coalesce(sum(rating - mu - b_i) OVER own, 0) / (n_u + 14) AS b_u,
       mu + b_i + b_u AS prediction
FROM by_movie WINDOW own AS (PARTITION BY rated_at IS NULL, user_id {PRECEDING_WINDOW})""",
)

FEED_DRIFT_REPORT = build_query(
    TYPED_LOG,
    DEDUPLICATED_EVENTS,
    """sides AS (
    SELECT false AS is_new, rating, release_year, genres FROM train
    UNION ALL SELECT true, rating, release_year, genres FROM events_once LEFT JOIN catalogue USING (movie_id))""",
    f"""items AS (
    SELECT is_new, 'rating' AS feature,
           if(2 * rating IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10), printf('%.1f', rating), 'off_scale') AS item FROM sides
    UNION ALL SELECT is_new, 'year', release_year::VARCHAR FROM sides
    UNION ALL SELECT is_new, 'genre', unnest({GENRE_ARRAY}) FROM sides)""",
    """shares AS (
    SELECT feature, item, count(*) FILTER (NOT is_new) AS n_stored, count(*) FILTER (is_new) AS n_new,
           (n_stored + 0.5) / sum(n_stored + 0.5) OVER (PARTITION BY feature) AS stored_share,
           (n_new + 0.5) / sum(n_new + 0.5) OVER (PARTITION BY feature) AS new_share
    FROM items GROUP BY feature, item)""",
    """
SELECT *, sum((new_share - stored_share) * ln(new_share / stored_share)) OVER (PARTITION BY feature) AS drift
FROM shares""",
)


def _model_version_sql(version: int, train_table: str) -> str:
    """Build a query for the per-row validation errors of a model fitted on `train_table`."""
    return build_query(
        f"train AS (SELECT * FROM {train_table})",
        DEPLOYED_MODEL,
        prediction_ctes("judged"),
        f"SELECT {version} AS model_version, n_train, row_no, rating - raw_prediction AS error"
        " FROM mean LEFT JOIN predicted ON true",
    )


RETRAIN_AND_PROMOTE_MODEL = build_query(
    TYPED_LOG,
    "logged AS (SELECT * FROM train)",
    f"merged AS (SELECT * FROM ({MERGE_RATING_FEED}) LEFT JOIN catalogue USING (movie_id))",
    """judged AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, user_id, movie_id, rating
    FROM test ANTI JOIN logged USING (user_id, movie_id) ANTI JOIN merged USING (user_id, movie_id))""",
    f"errors AS (SELECT * FROM ({_model_version_sql(1, 'logged')}) UNION ALL SELECT * FROM ({_model_version_sql(2, 'merged')}))",
    """scores AS (
    SELECT model_version, n_train, count(error) AS n_covered, count(error) FILTER (n_versions = 2) AS n_scored,
           sqrt(avg(error ^ 2) FILTER (n_versions = 2)) AS rmse
    FROM (SELECT *, count(error) OVER (PARTITION BY row_no) AS n_versions FROM errors) GROUP BY ALL)""",
    """
SELECT *, model_version = coalesce(
    (SELECT model_version FROM scores WHERE rmse IS NOT NULL ORDER BY round(rmse, 9), model_version DESC LIMIT 1), 1
) AS is_live FROM scores""",
)
