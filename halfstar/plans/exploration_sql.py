"""DuckDB reference queries for the exploration jobs."""

from halfstar.plans.common_sql import GENRE_ROWS, TYPED_LOG, histogram_sql, build_query

RATING_LOG_AUDIT = build_query(
    TYPED_LOG,
    "listed AS (SELECT * FROM ratings JOIN catalogue USING (movie_id))",
    """
SELECT 'all' AS check_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'missing_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL SELECT 'off_scale', count(*) FROM train WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
UNION ALL SELECT 'missing_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'uncatalogued', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'no_release_year', count(*) FROM listed WHERE release_year IS NULL
UNION ALL SELECT 'no_genres', count(*) FROM listed WHERE genres IS NULL OR genres = ''
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings""",
)


def _column_summary_sql(column: str, numeric_expr: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
       max(x) AS max_value, avg(x) AS mean_value
FROM (SELECT *, {numeric_expr}::DOUBLE AS x FROM train)"""


COLUMN_SUMMARY = build_query(
    TYPED_LOG,
    " UNION ALL ".join(
        [
            _column_summary_sql(column, column)
            for column in ("user_id", "movie_id", "rating", "rated_at", "release_year")
        ]
        + [_column_summary_sql(column, "NULL") for column in ("title", "genres")]
    ),
)

RATING_OVERVIEW = build_query(
    TYPED_LOG,
    """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, avg(rating) AS mean_rating FROM train""",
)

PREVIEW_ROWS = build_query(
    TYPED_LOG,
    """
SELECT row_number() OVER (ORDER BY user_id, movie_id, rating, rated_at NULLS FIRST)::INTEGER AS place,
       user_id, movie_id, rating, rated_at, title, genres
FROM train QUALIFY place <= 6""",
)

RATING_DISTRIBUTION = build_query(
    TYPED_LOG,
    "SELECT rating, count(*) AS n_ratings FROM train WHERE rating <> 0 GROUP BY rating",
)

TOP_RATING_VALUES = build_query(
    TYPED_LOG,
    """
SELECT rating, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC)::INTEGER AS place
FROM train GROUP BY rating QUALIFY place <= 5""",
)

MOVIE_POPULARITY_RANKING = build_query(
    TYPED_LOG,
    """
SELECT movie_id, title, count(*) AS n_ratings, row_number() OVER chart AS place,
       (sum(count(*)) OVER chart)::BIGINT AS running_ratings
FROM train GROUP BY movie_id, title WINDOW chart AS (ORDER BY count(*) DESC, movie_id)""",
)

TOP_MOVIES = f"""
SELECT place::INTEGER AS place, movie_id, title, n_ratings FROM ({MOVIE_POPULARITY_RANKING}) WHERE place <= 10"""

USER_ACTIVITY_COUNTS = build_query(
    TYPED_LOG,
    "SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies FROM train GROUP BY user_id",
)

ACTIVITY_HISTOGRAMS = build_query(
    TYPED_LOG,
    """items AS (
    SELECT 'user' AS series, 30 AS n_bins, log10(count(*)) AS x FROM train GROUP BY user_id
    UNION ALL SELECT 'movie', 30, log10(count(*)) FROM train GROUP BY movie_id)""",
    *histogram_sql(flat_edge="lowest"),
)

GENRE_RATING_COUNTS = build_query(
    TYPED_LOG,
    GENRE_ROWS,
    """
SELECT genre, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST)::INTEGER AS place
FROM genre_rows GROUP BY genre""",
)

GENRE_RATING_STATS = build_query(
    TYPED_LOG,
    GENRE_ROWS,
    """
SELECT *, mean_rating - 2 * std_error AS lower_bound, mean_rating + 2 * std_error AS upper_bound,
       row_number() OVER (ORDER BY round(mean_rating, 9), genre NULLS LAST)::INTEGER AS place
FROM (SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating, stddev_samp(rating) / sqrt(count(*)) AS std_error
      FROM genre_rows GROUP BY genre)""",
)

YEAR_GENRE_GRID = build_query(
    TYPED_LOG,
    GENRE_ROWS,
    """cells AS (
    SELECT release_year, genre, count(*) AS n FROM genre_rows
    WHERE rated_at IS NOT NULL AND release_year IS NOT NULL AND genres IS NOT NULL GROUP BY ALL)""",
    """
SELECT release_year, genre, coalesce(n, 0) AS n_ratings,
       release_year IN (SELECT release_year FROM cells) AS year_observed
FROM (SELECT unnest(generate_series(min(release_year), max(release_year)))::INTEGER AS release_year FROM cells)
CROSS JOIN (SELECT DISTINCT genre FROM cells) LEFT JOIN cells USING (release_year, genre)""",
)

YEAR_MEAN_RATING = build_query(
    TYPED_LOG,
    "SELECT release_year, count(*) AS n_ratings, avg(rating) AS mean_rating FROM train GROUP BY release_year",
)
