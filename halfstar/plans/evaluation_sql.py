"""DuckDB reference queries for the evaluation jobs."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    GENRE_ARRAY,
    QUARTER_GRID,
    TYPED_LOG,
    single_penalty_grid_sql,
    prediction_ctes,
    build_query,
    two_effect_ctes,
)
from halfstar.plans.fitting_sql import DEMOGRAPHIC_MODEL

VALIDATION_ERRORS = f"""{TYPED_LOG}, {DEPLOYED_MODEL}, {prediction_ctes("test")},
errors AS (SELECT *, rating - raw_prediction AS error FROM predicted WHERE raw_prediction IS NOT NULL)"""

LEADERBOARD_PER_RATING = build_query(
    VALIDATION_ERRORS,
    two_effect_ctes("tuned", QUARTER_GRID),
    """misses AS (
    SELECT unnest([0, 1, 2]) AS model_no, unnest([rating - mu, rating - mu - b_i, error]) AS miss
    FROM tuned_scored WHERE movie_lam = 0
    UNION ALL SELECT 3, error FROM tuned_scored SEMI JOIN tuned_best USING (movie_lam)
    UNION ALL SELECT unnest([4, 5]), unnest([error, rating - predicted_rating]) FROM errors)""",
    """
SELECT model_no, count(miss) AS n_scored, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT i::INTEGER AS model_no FROM range(6) t(i)) LEFT JOIN misses USING (model_no) GROUP BY model_no""",
)

PREDICTION_CONFUSION_MATRIX = build_query(
    VALIDATION_ERRORS,
    "SELECT rating, predicted_rating, count(*) AS n_ratings FROM predicted GROUP BY ALL",
)

ERROR_BY_GENRE_AND_YEAR = build_query(
    VALIDATION_ERRORS,
    f"""
SELECT breakdown, item, count(*) AS n_scored, sqrt(avg(error ^ 2)) AS rmse, avg(error) AS mean_error
FROM (SELECT 'year' AS breakdown, release_year::VARCHAR AS item, error FROM errors
      UNION ALL SELECT 'genre', unnest({GENRE_ARRAY}), error FROM errors)
GROUP BY ALL""",
)

ERROR_BY_SUPPORT = build_query(
    TYPED_LOG,
    two_effect_ctes(
        "either",
        f"{single_penalty_grid_sql(0)} UNION ALL {single_penalty_grid_sql(14)}",
    ),
    """
SELECT coalesce(10 ^ floor(log10(n_u)), 0)::BIGINT AS user_support,
       coalesce(10 ^ floor(log10(n_i)), 0)::BIGINT AS movie_support,
       count(*) FILTER (movie_lam = 0) AS n_ratings,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2) FILTER (movie_lam = 0)) AS plain_rmse,
       sqrt(avg((rating - mu - b_i - b_u) ^ 2) FILTER (movie_lam = 14)) AS shrunk_rmse
FROM test CROSS JOIN either_grid LEFT JOIN either_movies USING (movie_lam, user_lam, movie_id)
LEFT JOIN either_users USING (movie_lam, user_lam, user_id) GROUP BY ALL""",
)

LARGEST_ERRORS = build_query(
    VALIDATION_ERRORS,
    """
SELECT row_number() OVER (ORDER BY round(abs(error), 9) DESC, user_id, movie_id, rating)::INTEGER AS place,
       user_id, movie_id, title, rating, raw_prediction AS prediction
FROM errors QUALIFY place <= 100""",
)

RANKING_QUALITY = build_query(
    VALIDATION_ERRORS,
    """placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS shown_at,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS best_at
    FROM (SELECT user_id, movie_id, greatest(avg(rating), 0) AS gain, min(raw_prediction) AS prediction
          FROM errors GROUP BY ALL))""",
    """
SELECT user_id, count(*) AS n_movies,
       sum(gain / log2(shown_at + 1)) FILTER (shown_at <= 10)
           / nullif(sum(gain / log2(best_at + 1)) FILTER (best_at <= 10), 0) AS ndcg
FROM placed GROUP BY user_id HAVING count(*) >= 2""",
)

DEMOGRAPHIC_MODEL_SCORES = build_query(
    DEMOGRAPHIC_MODEL,
    prediction_ctes("test"),
    """extended AS (
    SELECT user_id, movie_id, unnest([4, 5, 6]) AS n_effects,
           unnest([avg(prediction), avg(prediction + b_o), avg(prediction + b_o + coalesce(b_p, 0))]) AS guess
    FROM explained e LEFT JOIN people u USING (user_id)
    LEFT JOIN occupations o ON o.occupation IS NOT DISTINCT FROM u.occupation
    LEFT JOIN preferences p ON p.gender IS NOT DISTINCT FROM u.gender AND p.age_band IS NOT DISTINCT FROM u.age_band
                           AND p.genre IS NOT DISTINCT FROM e.genre
    GROUP BY user_id, movie_id)""",
    """
SELECT n_effects, count(guess) AS n_scored, sqrt(avg((rating - guess) ^ 2)) AS rmse
FROM (SELECT unnest([4, 5, 6]) AS n_effects)
LEFT JOIN (FROM test JOIN extended USING (user_id, movie_id)) USING (n_effects)
GROUP BY n_effects""",
)
