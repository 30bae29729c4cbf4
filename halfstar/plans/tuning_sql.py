"""DuckDB reference queries for the tuning jobs."""

from halfstar.plans.common_sql import (
    GENRE_ROWS,
    HALF_FIXED_SWEEP,
    IS_BEST,
    MEAN,
    QUARTER_GRID,
    TYPED_LOG,
    four_effect_ctes,
    single_penalty_grid_sql,
    build_query,
    stratified_split_ctes,
    two_effect_ctes,
)

SWEEP_MOVIE_USER = build_query(
    TYPED_LOG,
    two_effect_ctes("tuned", QUARTER_GRID),
    f"SELECT movie_lam AS lam, n_scored, rmse, {IS_BEST.format('movie_lam')} FROM tuned_curve",
)

SWEEP_SEPARATE_PENALTIES = build_query(
    TYPED_LOG,
    two_effect_ctes(
        "tuned",
        "SELECT i::DOUBLE AS movie_lam, u::DOUBLE AS user_lam FROM range(11) a(i), range(11) b(u)",
    ),
    f"SELECT *, {IS_BEST.format('movie_lam, user_lam')} FROM tuned_curve",
)

SWEEP_ALL_EFFECTS = build_query(
    TYPED_LOG,
    HALF_FIXED_SWEEP,
    f"""
SELECT *, {IS_BEST.format("lam")}
FROM (SELECT movie_lam AS lam, year_lam AS fixed_lam, n_pieces AS n_scored, piece_rmse AS rmse FROM swept_curve)""",
)

SWEEP_SHARED_PENALTY = build_query(
    TYPED_LOG,
    MEAN,
    GENRE_ROWS,
    four_effect_ctes(
        "swept",
        "SELECT i::DOUBLE AS movie_lam, i AS user_lam, i AS year_lam, i AS genre_lam FROM range(21) t(i)",
    ),
    f"SELECT movie_lam AS lam, n_scored, rmse, {IS_BEST.format('movie_lam')} FROM swept_curve",
)

EFFECT_ABLATION = build_query(
    TYPED_LOG,
    MEAN,
    GENRE_ROWS,
    """variants AS (
    SELECT left_out, if(left_out = 'movie', gone, 14) AS movie_lam, if(left_out = 'user', gone, 14) AS user_lam,
           if(left_out = 'year', gone, 14) AS year_lam, if(left_out = 'genre', gone, 14) AS genre_lam
    FROM (SELECT unnest(['none', 'movie', 'user', 'year', 'genre']) AS left_out, 'infinity'::DOUBLE AS gone))""",
    four_effect_ctes("swept", "SELECT * FROM variants"),
    "SELECT left_out, n_scored, rmse FROM swept_curve NATURAL JOIN variants",
)

CROSS_VALIDATE_PENALTY = build_query(
    TYPED_LOG,
    "folded AS (SELECT *, ('0x' || md5('1:' || user_id || ':' || movie_id)[:8])::BIGINT % 5 AS fold FROM train)",
    *(
        two_effect_ctes(
            f"fold{fold}",
            QUARTER_GRID,
            f"(FROM folded WHERE fold <> {fold})",
            f"(FROM folded WHERE fold = {fold})",
        )
        for fold in range(5)
    ),
    "pooled AS ("
    + " UNION ALL ".join(
        f"SELECT movie_lam, error FROM fold{fold}_scored" for fold in range(5)
    )
    + ")",
    f"""
SELECT *, {IS_BEST.format("lam")}
FROM (SELECT movie_lam AS lam, count(error) AS n_scored, sqrt(avg(error ^ 2)) AS rmse
      FROM fold0_grid LEFT JOIN pooled USING (movie_lam) GROUP BY ALL)""",
)

NESTED_PENALTY_SELECTION = build_query(
    TYPED_LOG,
    stratified_split_ctes("split", "train"),
    two_effect_ctes(
        "nested",
        QUARTER_GRID,
        "(FROM split_flagged WHERE NOT is_candidate)",
        "(FROM split_flagged WHERE is_candidate)",
    ),
    two_effect_ctes("tuned", QUARTER_GRID),
    """
SELECT 'inner' AS tuned_on, movie_lam AS lam, n_scored, rmse FROM tuned_curve SEMI JOIN nested_best USING (movie_lam)
UNION ALL SELECT 'validation', movie_lam, n_scored, rmse FROM tuned_best""",
)


def _seed_scores_sql(seed: int) -> str:
    return build_query(
        TYPED_LOG,
        stratified_split_ctes("split", "train", seed),
        two_effect_ctes(
            "shrunk",
            single_penalty_grid_sql(14),
            "(FROM split WHERE subset = 'train')",
            "(FROM split WHERE subset = 'holdout')",
        ),
        f"""
SELECT {seed} AS split_seed, (SELECT count(*) FROM split WHERE subset = 'train') AS n_train,
       (SELECT count(*) FROM split WHERE subset = 'holdout') AS n_holdout,
       sqrt(avg((rating - mu) ^ 2)) AS mean_only_rmse, sqrt(avg(error ^ 2)) AS rmse
FROM shrunk_scored""",
    )


SPLIT_SEED_STABILITY = " UNION ALL ".join(
    f"({_seed_scores_sql(seed)})" for seed in range(1, 6)
)


def _period_scores_sql(percent: int) -> str:
    return build_query(
        TYPED_LOG,
        f"""period AS (
    SELECT min(rated_at) FILTER (100 * so_far >= {percent} * n) AS cutoff,
           min(rated_at) FILTER (100 * so_far >= {percent + 10} * n) AS test_end
    FROM (SELECT rated_at, count(*) OVER (ORDER BY rated_at) AS so_far, count(*) OVER () AS n
          FROM train WHERE rated_at IS NOT NULL))""",
        "earlier AS (SELECT train.* FROM train, period WHERE rated_at <= cutoff)",
        "later AS (SELECT train.* FROM train, period WHERE rated_at > cutoff AND rated_at <= test_end)",
        two_effect_ctes("shrunk", single_penalty_grid_sql(14), "earlier", "later"),
        f"""
SELECT {percent} AS train_percent, cutoff, (SELECT count(*) FROM earlier) AS n_train,
       (SELECT count(*) FROM later) AS n_test, n_scored, rmse
FROM period, shrunk_curve WHERE cutoff IS NOT NULL""",
    )


TEMPORAL_BACKTEST = " UNION ALL ".join(
    f"({_period_scores_sql(percent)})" for percent in (60, 70, 80, 90)
)
