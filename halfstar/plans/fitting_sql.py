"""DuckDB reference queries for the fitting jobs."""

from halfstar.plans.common_sql import (
    DEPLOYED_MODEL,
    GENRE_ARRAY,
    QUARTER_GRID,
    TYPED_LOG,
    histogram_sql,
    single_penalty_grid_sql,
    union_effects_sql,
    build_query,
    two_effect_ctes,
)

UNREGULARISED_EFFECTS = (
    f"{TYPED_LOG}, {two_effect_ctes('plain', single_penalty_grid_sql(0))}"
)
REGULARISED_EFFECTS = f"{TYPED_LOG}, {two_effect_ctes('shrunk', single_penalty_grid_sql(14), test='train')}"

DEMOGRAPHIC_MODEL = f"""{TYPED_LOG}, {DEPLOYED_MODEL},
people AS (SELECT user_id, occupation, gender, (10 * floor(age / 10))::BIGINT AS age_band FROM user_profiles),
unexplained AS (
    SELECT occupation, gender, age_band, r.genre, rating - mu - b_i - b_u - b_y - b_g AS residual
    FROM genre_rows r CROSS JOIN mean
    JOIN deployed_movies USING (movie_id) JOIN deployed_users USING (user_id) LEFT JOIN people USING (user_id)
    JOIN deployed_years y ON y.release_year IS NOT DISTINCT FROM r.release_year
    JOIN deployed_genres g ON g.genre IS NOT DISTINCT FROM r.genre),
occupations AS (
    SELECT occupation, count(*) AS n_o, sum(residual) / (count(*) + 14) AS b_o FROM unexplained GROUP BY ALL),
preferences AS (
    SELECT gender, age_band, genre, count(*) AS n_p, sum(residual - b_o) / (count(*) + 14) AS b_p
    FROM unexplained r JOIN occupations o ON o.occupation IS NOT DISTINCT FROM r.occupation GROUP BY ALL)"""

MOVIE_EFFECTS = build_query(
    UNREGULARISED_EFFECTS, "SELECT movie_id, n_i, b_i FROM plain_movies"
)

USER_EFFECTS = build_query(
    UNREGULARISED_EFFECTS, "SELECT user_id, n_u, b_u FROM plain_users"
)

EFFECT_HISTOGRAMS = build_query(
    UNREGULARISED_EFFECTS,
    """items AS MATERIALIZED (
    SELECT 'movie' AS series, 20 AS n_bins, b_i AS x FROM plain_movies
    UNION ALL SELECT 'user', 30, b_u FROM plain_users)""",
    *histogram_sql(flat_edge="0"),
)

TUNED_MOVIE_USER_EFFECTS = build_query(
    TYPED_LOG,
    two_effect_ctes("tuned", QUARTER_GRID),
    union_effects_sql(
        "tuned", ", movie_lam AS lam", "movie_lam = (SELECT movie_lam FROM tuned_best)"
    ),
)

FIT_ALL_EFFECTS = build_query(
    TYPED_LOG,
    DEPLOYED_MODEL,
    """
SELECT 'mu' AS term, NULL::VARCHAR AS item, n_train AS n_rows, mu AS effect FROM mean
UNION ALL SELECT 'movie', movie_id::VARCHAR, n_i, b_i FROM deployed_movies
UNION ALL SELECT 'user', user_id::VARCHAR, n_u, b_u FROM deployed_users
UNION ALL SELECT 'year', release_year::VARCHAR, n_y, b_y FROM deployed_years
UNION ALL SELECT 'genre', genre, n_g, b_g FROM deployed_genres""",
)

TOP_MOVIES_PER_GENRE = build_query(
    REGULARISED_EFFECTS,
    f"entries AS (SELECT DISTINCT movie_id, title, unnest({GENRE_ARRAY}) AS genre FROM movies)",
    """
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(mu + b_i, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, title, n_i AS n_ratings, mu + b_i AS score
FROM shrunk_movies JOIN entries USING (movie_id) WHERE genre <> '' QUALIFY place <= 10""",
)

BEST_AND_WORST_MOVIES = build_query(
    TYPED_LOG,
    two_effect_ctes(
        "either",
        f"{single_penalty_grid_sql(0)} UNION ALL {single_penalty_grid_sql(14)}",
    ),
    """
SELECT movie_lam AS lam, side,
       row_number() OVER (PARTITION BY movie_lam, side ORDER BY direction * round(b_i, 9), movie_id)::INTEGER AS place,
       movie_id, title, n_i AS n_ratings, b_i
FROM either_movies LEFT JOIN movies USING (movie_id), (VALUES ('best', -1), ('worst', 1)) sides(side, direction)
QUALIFY place <= 10""",
)

USER_GENRE_AFFINITY = build_query(
    REGULARISED_EFFECTS,
    f"""
SELECT user_id, genre, count(*) AS n_ratings, sum(error) / (count(*) + 14) AS affinity
FROM (SELECT user_id, error, unnest({GENRE_ARRAY}) AS genre FROM shrunk_scored) GROUP BY ALL""",
)

DEMOGRAPHIC_EFFECTS = build_query(
    DEMOGRAPHIC_MODEL,
    """
SELECT 'preference' AS term, NULL::VARCHAR AS occupation, gender, age_band, genre, n_p AS n_rows, b_p AS effect
FROM preferences
UNION ALL SELECT 'occupation', occupation, NULL, NULL, NULL, n_o, b_o FROM occupations""",
)
