"""DuckDB reference queries for the archive jobs."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    GENRE_ROWS,
    HALF_FIXED_SWEEP,
    GENRE_ARRAY,
    RELEASE_YEAR,
    four_effect_ctes,
    single_penalty_grid_sql,
    prediction_ctes,
    build_query,
    stratified_split_ctes,
    two_effect_ctes,
)


def _integer_field_sql(position: int) -> str:
    field = f"trim(fields[{position}], ' ')"
    return f"CASE WHEN regexp_full_match({field}, '[0-9]{{1,18}}') THEN {field}::BIGINT END"


RATING_LINES = rf"""
rating_fields AS (
    SELECT line_no, raw_line, {_integer_field_sql(1)} AS user_id, {_integer_field_sql(2)} AS movie_id, {_integer_field_sql(4)} AS rated_at,
           CASE WHEN regexp_full_match(trim(fields[3], ' '), '[0-9]{{1,18}}(\.[0-9]+)?')
                THEN fields[3]::DOUBLE END AS rating,
           CASE WHEN len(fields) <> 4 THEN 'field_count' WHEN user_id IS NULL THEN 'user_id'
                WHEN movie_id IS NULL THEN 'movie_id' WHEN rating IS NULL THEN 'rating' END AS reason
    FROM (SELECT *, string_split(raw_line, '::') AS fields FROM rating_lines)),
rating_log AS (SELECT user_id, movie_id, rating, rated_at FROM rating_fields WHERE reason IS NULL)"""

MOVIE_LINES = f"""
movie_fields AS (
    SELECT *, CASE WHEN movie_id IS NULL THEN 'movie_id'
                   WHEN row_number() OVER (PARTITION BY movie_id ORDER BY title, genres, line_no) > 1 THEN 'repeated_id'
              END AS reason
    FROM (SELECT line_no, raw_line, {_integer_field_sql(1)} AS movie_id, coalesce(fields[2], '') AS title,
                 coalesce(array_to_string(fields[3:], '::'), '') AS genres
          FROM (SELECT *, string_split(raw_line, '::') AS fields FROM movie_lines))),
catalogue AS (SELECT movie_id, title, genres, {RELEASE_YEAR} AS release_year FROM movie_fields WHERE reason IS NULL)"""

ENRICHED = f"{RATING_LINES}, {MOVIE_LINES}, enriched AS (SELECT * FROM rating_log LEFT JOIN catalogue USING (movie_id))"

SPLIT = f"""{ENRICHED}, {stratified_split_ctes("split", "enriched")},
train AS (SELECT * FROM split WHERE subset = 'train'),
test AS (SELECT * FROM split WHERE subset = 'holdout')"""

UNTUNED_SCORES = f"""{two_effect_ctes("plain", single_penalty_grid_sql(0))},
untuned AS (
    SELECT 0 AS model_no, 'Using mean only' AS method, count(*) AS n_scored, sqrt(avg((rating - mu) ^ 2)) AS rmse
    FROM plain_scored
    UNION ALL SELECT 1, 'Movie Effect Model', count(*), sqrt(avg((rating - mu - b_i) ^ 2)) FROM plain_scored
    UNION ALL SELECT 2, 'Movie and User Effect Model', count(*), sqrt(avg(error ^ 2)) FROM plain_scored)"""

REFIT_GRID = """SELECT movie_lam, user_lam, movie_lam AS year_lam, movie_lam AS genre_lam
    FROM swept_curve ORDER BY round(piece_rmse, 9), movie_lam LIMIT 1"""

TUNED_SCORES = f"""{HALF_FIXED_SWEEP}, {four_effect_ctes("refitted", REFIT_GRID)},
tuned_scores AS (
    SELECT 3 AS model_no, 'Regularized Movie and User Effect Model' AS method, if(n_scored > 0, movie_lam, NULL) AS lam,
           'rating' AS grain, n_scored, rmse
    FROM tuned_best
    UNION ALL
    SELECT 4, 'Reg Movie, User, Year, and Genre Effect Model', if(n_pieces > 0, movie_lam, NULL),
           'rating_genre', n_pieces, piece_rmse
    FROM refitted_curve)"""

INGEST_RATING_LOG = build_query(RATING_LINES, "SELECT * FROM rating_log")

INGEST_MOVIE_CATALOGUE = build_query(MOVIE_LINES, "SELECT * FROM catalogue")

LOAD_ENRICHED_RATINGS = build_query(ENRICHED, "SELECT * FROM enriched")

PREPARE_TRAIN_HOLDOUT = build_query(SPLIT, "SELECT * FROM split")

PREPARE_GENRE_ROWS = build_query(
    SPLIT,
    f"SELECT subset, user_id, movie_id, rating, rated_at, release_year, unnest({GENRE_ARRAY}) AS genre FROM split",
)

EXPLORATION_REPORT = build_query(
    SPLIT,
    GENRE_ROWS,
    """
SELECT 'totals' AS section, 'ratings' AS item, NULL::DOUBLE AS rating, count(*)::DOUBLE AS amount FROM train
UNION ALL SELECT 'totals', 'users', NULL, count(DISTINCT user_id) FROM train
UNION ALL SELECT 'totals', 'movies', NULL, count(DISTINCT movie_id) FROM train
UNION ALL SELECT 'totals', 'mean', NULL, avg(rating) FROM train
UNION ALL SELECT 'genre_count', genre, NULL, count(*) FROM genre_rows GROUP BY genre
UNION ALL SELECT 'genre_mean', genre, NULL, avg(rating) FROM genre_rows GROUP BY genre
UNION ALL (SELECT 'most_rated', movie_id::VARCHAR, NULL, count(*) FROM train
           GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 10)
UNION ALL SELECT 'year_mean', release_year::VARCHAR, NULL, avg(rating) FROM train GROUP BY release_year
UNION ALL SELECT 'rating_count', NULL, rating, count(*) FROM train WHERE rating <> 0 GROUP BY rating""",
)

GENRE_POPULARITY_REPORT = build_query(
    SPLIT,
    GENRE_ROWS,
    """cells AS (
    SELECT release_year, genre, count(*) AS n FROM genre_rows
    WHERE rated_at IS NOT NULL AND release_year IS NOT NULL AND genre IS NOT NULL GROUP BY ALL)""",
    """
SELECT release_year, genre, coalesce(n, 0) AS n_ratings
FROM (SELECT DISTINCT release_year FROM cells) CROSS JOIN (SELECT DISTINCT genre FROM cells)
LEFT JOIN cells USING (release_year, genre)
WHERE release_year > 1930 AND genre IN ('War', 'Sci-Fi', 'Animation', 'Western')""",
)

BASELINE_MODEL_COMPARISON = build_query(SPLIT, UNTUNED_SCORES, "SELECT * FROM untuned")

MODEL_LEADERBOARD = build_query(
    SPLIT,
    UNTUNED_SCORES,
    TUNED_SCORES,
    "SELECT * FROM tuned_scores UNION ALL SELECT model_no, method, NULL, 'rating', n_scored, rmse FROM untuned",
)

FINAL_PREDICTIONS = build_query(
    SPLIT,
    DEPLOYED_MODEL,
    prediction_ctes("test"),
    "SELECT DISTINCT user_id, movie_id, raw_prediction, predicted_rating FROM predicted",
)

FULL_ANALYSIS_RUN = " UNION ALL ".join(
    f"""SELECT '{name}' AS output_name, count(*) AS n_rows, coalesce(sum({sum_expr}), 0)::DOUBLE AS control_total
    FROM ({query})"""
    for name, query, sum_expr in [
        ("ingest_rating_log", INGEST_RATING_LOG, "rating"),
        ("ingest_movie_catalogue", INGEST_MOVIE_CATALOGUE, "release_year"),
        (
            "prepare_train_holdout",
            PREPARE_TRAIN_HOLDOUT,
            "if(subset = 'holdout', rating, NULL)",
        ),
        (
            "prepare_genre_rows",
            PREPARE_GENRE_ROWS,
            "if(subset = 'holdout', rating, NULL)",
        ),
        ("exploration_report", EXPLORATION_REPORT, "amount"),
        ("genre_popularity_report", GENRE_POPULARITY_REPORT, "n_ratings"),
        ("model_leaderboard", MODEL_LEADERBOARD, "rmse"),
        ("final_predictions", FINAL_PREDICTIONS, "predicted_rating"),
    ]
)

REJECTED_LINE_REPORT = build_query(
    RATING_LINES,
    MOVIE_LINES,
    """
SELECT 'rating_lines' AS source_name, line_no, raw_line, reason FROM rating_fields WHERE reason IS NOT NULL
UNION ALL SELECT 'movie_lines', line_no, raw_line, reason FROM movie_fields WHERE reason IS NOT NULL""",
)
