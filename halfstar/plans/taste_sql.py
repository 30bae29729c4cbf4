"""DuckDB reference queries for the collaborative filtering jobs."""

from halfstar.plans.common_sql import MEAN, build_query
from halfstar.plans.fitting_sql import REGULARISED_EFFECTS

NEIGHBOURS = f"""{REGULARISED_EFFECTS},
residuals AS MATERIALIZED (SELECT user_id, movie_id, avg(error) AS e FROM shrunk_scored GROUP BY ALL),
similarities AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.e * b.e) / sqrt(sum(a.e ^ 2) * sum(b.e ^ 2)) * count(*) / (count(*) + 14) AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 2 AND sum(a.e ^ 2) > 1e-12 AND sum(b.e ^ 2) > 1e-12),
neighbours AS (
    SELECT movie_id,
           row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
           neighbour_id, n_common, similarity
    FROM similarities WHERE similarity > 1e-9 QUALIFY place <= 20)"""

ITEM_NEIGHBOURS = build_query(NEIGHBOURS, "SELECT * FROM neighbours")

ITEM_CF_PREDICTIONS = build_query(
    NEIGHBOURS,
    MEAN,
    "pairs AS (SELECT DISTINCT user_id, movie_id FROM validation_ratings)",
    "wanted AS MATERIALIZED (SELECT * FROM pairs JOIN neighbours USING (movie_id))",
    """corrections AS (
    SELECT p.user_id, p.movie_id, count(*) AS n, sum(similarity * e) / (1 + sum(similarity)) AS correction
    FROM wanted p JOIN residuals r ON r.user_id = p.user_id AND r.movie_id = neighbour_id
    GROUP BY ALL)""",
    """
SELECT user_id, movie_id, mean.mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS baseline,
       coalesce(n, 0)::INTEGER AS n_neighbours,
       CASE WHEN baseline IS NOT NULL THEN least(5, greatest(0.5, baseline + coalesce(correction, 0))) END AS prediction
FROM pairs CROSS JOIN mean LEFT JOIN corrections USING (user_id, movie_id)
LEFT JOIN shrunk_movies USING (movie_id) LEFT JOIN shrunk_users USING (user_id)""",
)
