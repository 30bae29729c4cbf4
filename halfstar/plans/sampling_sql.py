"""DuckDB reference queries for the sampling jobs."""

from halfstar.plans.common_sql import TYPED_LOG, build_query, stratified_split_ctes

STRATIFIED_SPLIT = build_query(
    TYPED_LOG,
    stratified_split_ctes("split", "train"),
    "SELECT user_id, movie_id, rating, rated_at, stratum, is_candidate FROM split_flagged",
)

WARM_HOLDOUT = build_query(
    TYPED_LOG,
    """
SELECT user_id, movie_id, rating, rated_at, 'ratings' AS source_name, 'train' AS subset FROM train
UNION ALL
SELECT user_id, movie_id, rating, rated_at, 'validation_ratings',
       if(user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train), 'holdout', 'train')
FROM test""",
)
