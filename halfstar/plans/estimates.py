"""Approximate jobs that use fixed-size sketches with documented error, for logs too large to shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from halfstar.functions.text import genre_pieces
from halfstar.operators.audiences import find_overlapping_audiences
from halfstar.operators.partitioning import coalesce_for_sketches
from halfstar.operators.profile import QUARTILES, count_activity
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.tables import read_catalogue, read_ratings

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# With this many counters, the frequent-items sketch has a count error below 0.05% of all rows.
HEAVY_COUNTERS = 10_000
# Given that error, a 0.45% threshold finds every movie with at least 0.5% of the rows, and none below 0.4%.
HEAVY_SHARE = 0.0045

# The groups that a movie belongs to, with the weight of its ratings in each group.
MOVIE_GROUPS = """concat(
    array(struct('all', string(NULL), 1), struct('year', string(release_year), 1)),
    transform(array_distinct(pieces), name -> struct('genre', string(name), size(filter(pieces, x -> x <=> name))))
)"""


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts overall, per release year and per genre.

    A HyperLogLog sketch of users is built once per movie, then merged per group. Movie counts are exact.
    """
    return (
        read_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("audience"),
        )
        .join(read_catalogue(spark, data_dir), "movie_id", "left")
        .withColumn("pieces", genre_pieces())
        .selectExpr(
            "n_ratings",
            "audience",
            f"inline({MOVIE_GROUPS}) AS (breakdown, item, times)",
        )
        .groupBy("breakdown", "item")
        .agg(
            expr("sum(n_ratings * times) AS n_ratings"),
            hll_sketch_estimate(hll_union_agg("audience")).alias("approx_users"),
            count("*").alias("approx_movies"),
        )
    )


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of ratings, timestamps and user and movie activity, with rank error within 0.1%."""
    ratings = read_ratings(spark, data_dir)
    column_values = coalesce_for_sketches(ratings).selectExpr(
        "stack(2, 'rating', rating, 'rated_at', double(rated_at))"
    )
    activity_counts = coalesce_for_sketches(count_activity(ratings)).selectExpr(
        "concat(series, '_activity')", "double(n_ratings)"
    )
    # Add a null placeholder row per series so that empty series still appear in the result.
    placeholder_rows = [
        (series, None)
        for series in ("rating", "rated_at", "user_activity", "movie_activity")
    ]
    quartiles = percentile_approx("value", QUARTILES, QUANTILE_ACCURACY)
    return (
        create_literal_table(spark, placeholder_rows, "series string, value double")
        .union(column_values)
        .union(activity_counts)
        .groupBy("series")
        .agg(count("value").alias("n_values"), quartiles.alias("quartiles"))
        .withColumn("quartile_no", explode(lit([1, 2, 3])))
        .selectExpr(
            "series",
            "quartile_no",
            "n_values",
            "quartiles[quartile_no - 1] AS estimate",
        )
    )


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (movies with about 0.5% or more of all ratings) in a single pass with fixed memory."""
    top_k_expr = (
        f"approx_top_k(movie_id, {math.ceil(2 / HEAVY_SHARE)}, {HEAVY_COUNTERS})"
    )
    return (
        coalesce_for_sketches(read_ratings(spark, data_dir))
        .selectExpr("count(*) AS n_ratings", f"{top_k_expr} AS leaders")
        .selectExpr("n_ratings", "inline(leaders) AS (movie_id, approx_ratings)")
        .where(col("approx_ratings") >= HEAVY_SHARE * col("n_ratings"))
        .drop("n_ratings")
    )


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies whose audiences overlap by 40% or more. A few false negatives are possible."""
    return find_overlapping_audiences(read_ratings(spark, data_dir))
