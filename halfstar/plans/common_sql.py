"""Shared common table expressions (CTEs) for the DuckDB reference queries that the jobs are tested against.

The ``*_sql`` modules define each job's expected result as simple single-node SQL: rows are exploded,
sorted and cross-joined with penalty grids regardless of cost. They share no logic with the Spark code.
"""


def build_query(*parts: str) -> str:
    """Combine CTEs and a final query into one SQL statement."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


RELEASE_YEAR = (
    "CAST(nullif(regexp_extract(title, '(?s)([0-9]{4}).$', 1), '') AS INTEGER)"
)
GENRE_ARRAY = "coalesce(string_split(genres, '|'), [NULL])"
HALF_STAR = """CASE WHEN raw_prediction IS NOT NULL
    THEN least(5, greatest(0.5, round_even(round(raw_prediction, 9) * 2, 0) / 2)) END"""
IS_BEST = "rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, {}) = 1 AS is_best"

# Defines the catalogue, train and test CTEs from the typed tables.
TYPED_LOG = f"""
catalogue AS (SELECT *, {RELEASE_YEAR} AS release_year FROM movies),
train AS (SELECT * FROM ratings LEFT JOIN catalogue USING (movie_id) WHERE isfinite(rating)),
test AS (SELECT * FROM validation_ratings LEFT JOIN catalogue USING (movie_id) WHERE isfinite(rating))"""

MEAN = "mean AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM train)"
GENRE_ROWS = f"genre_rows AS (SELECT *, unnest({GENRE_ARRAY}) AS genre FROM train)"
DEDUPLICATED_EVENTS = (
    "events_once AS (SELECT DISTINCT * FROM rating_feed WHERE isfinite(rating))"
)

QUARTER_GRID = "SELECT i / 4 AS movie_lam, i / 4 AS user_lam FROM range(41) t(i)"


def single_penalty_grid_sql(lam: int) -> str:
    """Return SQL for a single-row grid that uses the same penalty for every effect."""
    return "SELECT " + ", ".join(
        f"{lam}::DOUBLE AS {effect}_lam"
        for effect in ("movie", "user", "year", "genre")
    )


def two_effect_ctes(
    name: str, grid_sql: str, train: str = "train", test: str = "test"
) -> str:
    """Build the ``<name>_movies``, ``_users``, ``_scored`` and ``_curve`` CTEs, covering every row of the grid."""
    return f"""
{name}_grid AS ({grid_sql}),
{name}_movies AS (
    SELECT movie_lam, user_lam, mu, movie_id, count(*) AS n_i, sum(rating - mu) / (count(*) + movie_lam) AS b_i
    FROM {train}, {name}_grid, (SELECT avg(rating) AS mu FROM {train}) GROUP BY movie_lam, user_lam, mu, movie_id),
{name}_users AS (
    SELECT movie_lam, user_lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + user_lam) AS b_u
    FROM {train} JOIN {name}_movies USING (movie_id) GROUP BY movie_lam, user_lam, user_id),
{name}_scored AS (
    SELECT *, rating - mu - b_i - b_u AS error
    FROM {test} JOIN {name}_movies USING (movie_id) JOIN {name}_users USING (movie_lam, user_lam, user_id)),
{name}_curve AS (
    SELECT movie_lam, user_lam, count(error) AS n_scored, sqrt(avg(error ^ 2)) AS rmse
    FROM {name}_grid LEFT JOIN {name}_scored USING (movie_lam, user_lam) GROUP BY ALL),
{name}_best AS (SELECT * FROM {name}_curve ORDER BY round(rmse, 9) NULLS LAST, movie_lam LIMIT 1)"""


def four_effect_ctes(name: str, grid_sql: str) -> str:
    """Build the ``<name>_movies``, ``_users``, ``_years``, ``_genres`` and ``_curve`` CTEs.

    Requires the ``mean`` and ``genre_rows`` CTEs.
    """
    joins = {
        "movies": f"JOIN {name}_movies i ON i.setting = s.setting AND i.movie_id = r.movie_id",
        "users": f"JOIN {name}_users u ON u.setting = s.setting AND u.user_id = r.user_id",
        "years": f"JOIN {name}_years y ON y.setting = s.setting AND y.release_year IS NOT DISTINCT FROM r.release_year",
        "genres": f"JOIN {name}_genres g ON g.setting = s.setting AND g.genre IS NOT DISTINCT FROM r.genre",
    }

    def build_from_clause(source: str, n_effects: int) -> str:
        return " ".join(
            [
                f"{source} r CROSS JOIN {name}_grid s CROSS JOIN mean",
                *list(joins.values())[:n_effects],
            ]
        )

    return f"""
{name}_grid AS MATERIALIZED (SELECT row_number() OVER () AS setting, * FROM ({grid_sql})),
{name}_movies AS (
    SELECT s.setting, r.movie_id, count(*) AS n_i, sum(rating - mu) / (count(*) + min(movie_lam)) AS b_i
    FROM {build_from_clause("genre_rows", 0)} GROUP BY ALL),
{name}_users AS (
    SELECT s.setting, r.user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + min(user_lam)) AS b_u
    FROM {build_from_clause("genre_rows", 1)} GROUP BY ALL),
{name}_years AS (
    SELECT s.setting, r.release_year, count(*) AS n_y, sum(rating - mu - b_i - b_u) / (count(*) + min(year_lam)) AS b_y
    FROM {build_from_clause("genre_rows", 2)} GROUP BY ALL),
{name}_genres AS (
    SELECT s.setting, r.genre, count(*) AS n_g, sum(rating - mu - b_i - b_u - b_y) / (count(*) + min(genre_lam)) AS b_g
    FROM {build_from_clause("genre_rows", 3)} GROUP BY ALL),
{name}_test AS (SELECT *, unnest({GENRE_ARRAY}) AS genre FROM (SELECT row_number() OVER () AS row_no, * FROM test)),
{name}_scored AS (
    SELECT s.setting, row_no, count(*) AS n_pieces, avg(rating - mu - b_i - b_u - b_y - b_g) AS error,
           sum((rating - mu - b_i - b_u - b_y - b_g) ^ 2) AS piece_squares
    FROM {build_from_clause(f"{name}_test", 4)} GROUP BY ALL),
{name}_curve AS (
    SELECT movie_lam, user_lam, year_lam, genre_lam, count(error) AS n_scored, sqrt(avg(error ^ 2)) AS rmse,
           coalesce(sum(n_pieces), 0)::BIGINT AS n_pieces, sqrt(sum(piece_squares) / sum(n_pieces)) AS piece_rmse
    FROM {name}_grid LEFT JOIN {name}_scored USING (setting) GROUP BY ALL)"""


DEPLOYED_MODEL = ",".join(
    [MEAN, GENRE_ROWS, four_effect_ctes("deployed", single_penalty_grid_sql(14))]
)

# Defines tuned_best (the best two-effect penalty) and swept_curve (year and genre penalties fixed at that value).
HALF_FIXED_GRID = """SELECT i::DOUBLE AS movie_lam, i AS user_lam, b.movie_lam AS year_lam, b.movie_lam AS genre_lam
    FROM range(21) t(i), tuned_best b"""
HALF_FIXED_SWEEP = ",".join(
    [
        MEAN,
        GENRE_ROWS,
        two_effect_ctes("tuned", QUARTER_GRID),
        four_effect_ctes("swept", HALF_FIXED_GRID),
    ]
)


def prediction_ctes(pairs: str) -> str:
    """Build the ``explained`` (per distinct pair and genre entry) and ``predicted`` (per row of ``pairs``) CTEs."""
    return f"""
explained AS (
    SELECT p.*, mu, b_i, b_u, b_y, b_g, mu + b_i + b_u + b_y + b_g AS prediction
    FROM (SELECT user_id, movie_id, release_year, unnest({GENRE_ARRAY}) AS genre,
                 generate_subscripts({GENRE_ARRAY}, 1)::INTEGER AS piece_no
          FROM (SELECT DISTINCT user_id, movie_id FROM {pairs}) LEFT JOIN catalogue USING (movie_id)) p
    CROSS JOIN mean
    LEFT JOIN deployed_movies i ON i.movie_id = p.movie_id
    LEFT JOIN deployed_users u ON u.user_id = p.user_id
    LEFT JOIN deployed_years y ON y.release_year IS NOT DISTINCT FROM p.release_year
    LEFT JOIN deployed_genres g ON g.genre IS NOT DISTINCT FROM p.genre),
predicted AS (
    SELECT *, {HALF_STAR} AS predicted_rating
    FROM {pairs} LEFT JOIN (SELECT user_id, movie_id, avg(prediction) AS raw_prediction FROM explained GROUP BY ALL)
    USING (user_id, movie_id))"""


def stratified_split_ctes(name: str, source: str, seed: int = 1) -> str:
    """Build the ``<name>_flagged`` (adds stratum and is_candidate) and ``<name>`` (adds subset) CTEs."""
    return f"""
{name}_cuts AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts FROM {source}),
{name}_flagged AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY stratum
                  ORDER BY md5('{seed}:' || user_id || ':' || movie_id), rating, rated_at NULLS FIRST)
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS is_candidate
    FROM (SELECT r.*, (1 + len(list_filter(cuts[2:], lambda cut: rating > cut)))::INTEGER AS stratum
          FROM {source} r, {name}_cuts)),
{name} AS MATERIALIZED (
    SELECT * EXCLUDE (stratum, is_candidate),
           CASE WHEN is_candidate
                 AND user_id IN (SELECT user_id FROM {name}_flagged WHERE NOT is_candidate)
                 AND movie_id IN (SELECT movie_id FROM {name}_flagged WHERE NOT is_candidate)
                THEN 'holdout' ELSE 'train' END AS subset
    FROM {name}_flagged)"""


def histogram_sql(flat_edge: str) -> tuple[str, str]:
    """Return the CTEs and final query that bin ``items(series, n_bins, x)`` into histograms."""
    return (
        """
extents AS (
    SELECT series, min(x) AS lowest, if(max(x) - min(x) >= 1e-9, (max(x) - min(x)) / (min(n_bins) - 1), NULL) AS w
    FROM items GROUP BY series),
occupied AS (
    SELECT series,
           coalesce(greatest(ceil(round(x / w, 9) - 0.5), floor(round(lowest / w, 9) + 0.5)), 0)::BIGINT AS bin_no,
           count(*) AS n_items
    FROM items JOIN extents USING (series) GROUP BY ALL)""",
        f"""
SELECT series, bin_no, coalesce((bin_no - 0.5) * w, {flat_edge}) AS lower_edge,
       coalesce((bin_no + 0.5) * w, {flat_edge}) AS upper_edge, coalesce(n_items, 0) AS n_items
FROM (SELECT series, unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no FROM occupied GROUP BY series)
JOIN extents USING (series) LEFT JOIN occupied USING (series, bin_no)""",
    )


def union_effects_sql(name: str, extra_cols: str = "", condition: str = "true") -> str:
    """Return SQL that unions the movie and user effects from ``two_effect_ctes``."""
    return f"""
SELECT 'movie' AS term, movie_id AS entity_id, n_i AS n_rows, b_i AS effect {extra_cols} FROM {name}_movies WHERE {condition}
UNION ALL SELECT 'user', user_id, n_u, b_u {extra_cols} FROM {name}_users WHERE {condition}"""
