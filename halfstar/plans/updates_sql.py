"""DuckDB reference queries for the update jobs."""

from halfstar.plans.common_sql import (
    DEDUPLICATED_EVENTS,
    TYPED_LOG,
    single_penalty_grid_sql,
    union_effects_sql,
    build_query,
    two_effect_ctes,
)
from halfstar.plans.fitting_sql import REGULARISED_EFFECTS

MERGE_RATING_FEED = build_query(
    TYPED_LOG,
    DEDUPLICATED_EVENTS,
    """contenders AS (
    SELECT user_id, movie_id, rating, rated_at, NULL::BIGINT AS event_id FROM train
    UNION ALL SELECT user_id, movie_id, rating, floor(epoch_us(rated_ts) / 1e6)::BIGINT, event_id FROM events_once)""",
    """
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN bool_and(event_id IS NOT NULL) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN event_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM contenders
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1""",
)

REFRESH_EFFECTS_INCREMENTALLY = build_query(
    TYPED_LOG,
    DEDUPLICATED_EVENTS,
    """everything AS (
    SELECT user_id, movie_id, rating FROM train UNION ALL SELECT user_id, movie_id, rating FROM events_once)""",
    two_effect_ctes("refitted", single_penalty_grid_sql(14), train="everything"),
    union_effects_sql("refitted"),
)

FOLD_IN_NEW_USERS = build_query(
    REGULARISED_EFFECTS,
    DEDUPLICATED_EVENTS,
    """
SELECT user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + 14) AS b_u
FROM events_once JOIN shrunk_movies USING (movie_id) ANTI JOIN train USING (user_id) GROUP BY user_id""",
)
