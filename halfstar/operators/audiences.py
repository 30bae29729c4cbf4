"""Find movies with similar audiences using prefix filtering (Bayardo, Ma and Srikant, 2007) and exact verification.

Each audience is ordered from its least active users to its most active. Two audiences that meet the overlap threshold
must share a user near the start of both, so only those prefixes are joined. Users who rated everything come last, and
produce a candidate pair only if they alone can meet the threshold. There are no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, least, log2, when

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.numeric import round_for_comparison
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure, measure_in_place
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import spill

MIN_OVERLAP = 0.4
MIN_AUDIENCE = 10

# Users are ordered by activity tier to avoid sorting each audience. Activity is binned into steps on a log2 scale,
# and the users in each step are hashed into tiers.
STEPS_PER_DOUBLING = 4
TIERS_PER_STEP = 16
# Extend each prefix by one user per this many audience members. Large audiences then need one more match per extra user.
USERS_PER_WITNESS = 16


def _with_user_tier(audiences: DataFrame) -> DataFrame:
    """Add each user's activity ``tier``."""
    step = floor(STEPS_PER_DOUBLING * log2("count"))
    tier = (step * TIERS_PER_STEP + hash_bucket(TIERS_PER_STEP, "user_id")).cast("int")
    users = checkpoint_and_measure(
        audiences.groupBy("user_id").count().withColumn("tier", tier)
    )
    return spill(
        attach(
            audiences,
            users.select("user_id", "tier"),
            HotKeys(users.rows, "user_id", counted_by="count"),
        )
    )


def _build_prefixes(
    tiered: DataFrame, min_overlap: float, min_audience: int
) -> DataFrame:
    """Return the users in each movie's long prefix, with the audience ``size`` and the bounds of both prefixes.

    The bounds are the last tier and the suffix length (``rest``). The long prefix is joined against smaller audiences.
    The short prefix is joined against larger ones, which require more users in common.
    """
    movie_window = Window.partitionBy("movie_id")
    n_preceding = F.sum("count").over(movie_window.orderBy("tier")) - col("count")
    tiers = tiered.groupBy("movie_id", "tier").count()
    tiers = tiers.withColumns(
        {"size": F.sum("count").over(movie_window), "before": n_preceding}
    )

    def build_prefix_bounds(name: str, min_fraction: float) -> tuple[Column, Column]:
        max_unshared = col("size") - ceil(
            round_for_comparison(min_fraction * col("size"))
        )
        in_prefix = col("before") <= max_unshared + floor(
            col("size") / USERS_PER_WITNESS
        )
        suffix_size = F.sum(when(in_prefix, 0).otherwise(col("count")))
        return F.max(when(in_prefix, col("tier"))).alias(
            f"{name}_tier"
        ), suffix_size.alias(f"{name}_rest")

    bounds = *build_prefix_bounds("long", min_overlap), *build_prefix_bounds(
        "short", 2 * min_overlap / (1 + min_overlap)
    )
    movies = checkpoint_and_measure(
        tiers.where(col("size") >= min_audience)
        .groupBy("movie_id", "size")
        .agg(*bounds)
    )
    return spill(
        attach(
            tiered, movies, HotKeys(movies.rows, "movie_id", counted_by="size")
        ).where("tier <= long_tier")
    )


def _meetings(prefixes: DataFrame, min_overlap: float) -> DataFrame:
    """Join the short prefix of each ``small`` audience to the long prefix of each ``large`` audience on ``user_id``."""
    short_prefixes = prefixes.where("tier <= short_tier")
    small = short_prefixes.selectExpr(
        "user_id", "movie_id AS small", "size AS small_size", "short_tier", "short_rest"
    )
    large = prefixes.selectExpr(
        "user_id", "movie_id AS large", "size AS large_size", "long_tier", "long_rest"
    )
    # Co-locate each movie pair's matches so that they are counted in one task, unless the join has to shuffle again.
    by_movie = large.repartitionByRange(
        get_shuffle_partitions(prefixes.sparkSession), "large", "user_id"
    )
    matches = attach(by_movie, measure_in_place(small), HotKeys(prefixes, "user_id"))
    is_smaller = expr(
        "small_size < large_size OR (small_size = large_size AND small < large)"
    )
    return matches.where(
        is_smaller & (col("small_size") / col("large_size") >= min_overlap)
    )


def find_overlapping_audiences(
    ratings: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    min_audience: int = MIN_AUDIENCE,
) -> DataFrame:
    """Return ``movie_a, movie_b, n_common, overlap`` for audiences with Jaccard similarity >= ``min_overlap``."""
    if not 0 < min_overlap < 1:
        raise ValueError("min_overlap must lie between 0 and 1")

    def compute_jaccard(n_common: Column) -> Column:
        return n_common / (col("small_size") + col("large_size") - n_common)

    audiences = spill(ratings.select("user_id", "movie_id").distinct())
    prefix_matches = _meetings(
        _build_prefixes(_with_user_tier(audiences), min_overlap, min_audience),
        min_overlap,
    )
    # Any remaining common users must come after the prefix that ends first.
    suffix_size = expr("if(short_tier <= long_tier, short_rest, long_rest) AS unseen")
    pair_cols = "small", "large", "small_size", "large_size"
    max_common = least(expr("count + unseen"), "small_size")
    candidates = checkpoint_and_measure(
        prefix_matches.groupBy(*pair_cols, suffix_size)
        .count()
        .where(compute_jaccard(max_common) >= min_overlap)
        .select(*pair_cols)
    )

    small_audiences = attach(
        audiences.withColumnRenamed("movie_id", "small"), candidates, "small"
    )
    large_audiences = audiences.withColumnRenamed("movie_id", "large").hint("merge")
    common_counts = (
        small_audiences.join(large_audiences, ["user_id", "large"])
        .groupBy(*pair_cols)
        .count()
    )
    return common_counts.select(
        least("small", "large").alias("movie_a"),
        greatest("small", "large").alias("movie_b"),
        col("count").alias("n_common"),
        compute_jaccard(col("count")).alias("overlap"),
    ).where(col("overlap") >= min_overlap)
