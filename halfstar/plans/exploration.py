"""Jobs that profile the rating log. All except the audit use only rows with a finite rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from halfstar.functions.scale import is_finite, is_valid_rating
from halfstar.operators import profile
from halfstar.operators.enrich import (
    build_movie_profiles,
    with_catalogue_for_small_input,
)
from halfstar.operators.ranking import (
    running_sum,
    get_top_k,
    with_row_number,
    with_running_aggregates,
)
from halfstar.operators.trend import smooth, smooth_with_band
from halfstar.sources.tables import read_catalogue, read_input, read_ratings

N_PREVIEW_ROWS = 6


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_movie_profiles(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def rating_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating log rows that fail each data quality check. A row can fail several checks."""
    raw_ratings = read_input(spark, data_dir, "ratings")
    rating = col("rating")

    def count_rows_where(condition, count_col: str = "copies"):
        return F.sum(when(condition, col(count_col)))

    # Aggregate by distinct row, then by user-movie pair, then by movie; each level is reduced before its shuffle.
    row_counts = raw_ratings.groupBy(*raw_ratings.columns).agg(
        expr("count(*) AS copies")
    )
    pair_counts = row_counts.groupBy("user_id", "movie_id").agg(
        F.sum("copies").alias("all"),
        count_rows_where(~is_finite(rating)).alias("missing_rating"),
        count_rows_where(is_finite(rating) & ~is_valid_rating(rating)).alias(
            "off_scale"
        ),
        count_rows_where(isnull("rated_at")).alias("missing_time"),
        expr("sum(copies - 1) AS repeated_row"),
        expr("sum(copies) - 1 AS repeated_pair"),
    )
    sum_exprs = [F.sum(check).alias(check) for check in pair_counts.columns[2:]]
    catalogue = read_catalogue(spark, data_dir).withColumn("is_listed", lit(True))
    totals = (
        pair_counts.groupBy("movie_id")
        .agg(*sum_exprs)
        .join(catalogue, "movie_id", "left")
        .agg(
            *sum_exprs,
            count_rows_where(isnull("is_listed"), "all").alias("uncatalogued"),
            count_rows_where(expr("is_listed AND release_year IS NULL"), "all").alias(
                "no_release_year"
            ),
            count_rows_where(
                expr("is_listed AND coalesce(genres, '') = ''"), "all"
            ).alias("no_genres"),
        )
    )
    return totals.unpivot([], totals.columns, "check_name", "n_rows").fillna(0)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every column of the enriched ratings: missing values, min, max, exact quartiles and mean."""
    return profile.summarise_enriched(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )


def rating_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, movies and user-movie pairs, and the mean rating."""
    return profile.compute_pair_totals(read_ratings(spark, data_dir)).selectExpr(
        "coalesce(sum(n_ratings), 0) AS n_ratings",
        "count(DISTINCT user_id) AS n_users",
        "count(DISTINCT movie_id) AS n_movies",
        "count(*) AS n_pairs",
        "sum(total) / sum(n_ratings) AS mean_rating",
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings with title and genres, in a deterministic order independent of storage layout."""
    ratings = read_ratings(spark, data_dir)
    preview = with_catalogue_for_small_input(
        get_top_k(ratings, ratings.columns, N_PREVIEW_ROWS),
        read_catalogue(spark, data_dir),
    )
    return preview.select("place", *ratings.columns, "title", "genres")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each non-zero rating value."""
    return profile.value_counts(read_ratings(spark, data_dir).where("rating != 0"))


def top_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most frequent rating values, including ties."""
    return profile.get_top_rating_values(read_ratings(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most rated movies with their titles."""
    return profile.get_most_rated_movies(_movies(spark, data_dir)).select(
        "place", "movie_id", "title", "n_ratings"
    )


def movie_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated movie by rating count, with a running total to show the long tail."""
    movies = _movies(spark, data_dir).select("movie_id", "title", "n_ratings")
    order_by = [desc("n_ratings"), "movie_id"]
    return with_running_aggregates(
        movies,
        order_by,
        place=running_sum(lit(1)),
        running_ratings=running_sum("n_ratings"),
    )


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings and distinct rated movies."""
    pairs_by_user = profile.compute_pair_totals(read_ratings(spark, data_dir)).groupBy(
        "user_id"
    )
    return pairs_by_user.agg(
        F.sum("n_ratings").alias("n_ratings"), count("*").alias("n_movies")
    )


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin, log-scale histograms of ratings per user and ratings per movie."""
    return profile.compute_activity_histogram(read_ratings(spark, data_dir))


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating count. A rating counts once for each of its genres."""
    counts = profile.compute_genre_stats(_movies(spark, data_dir)).select(
        "genre", "n_ratings"
    )
    ranked = with_row_number(counts, [desc("n_ratings"), asc_nulls_last("genre")])
    return ranked.withColumn("place", col("place").cast("int"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating with an interval of two standard errors, from lowest to highest mean."""
    return profile.compute_genre_intervals(_movies(spark, data_dir))


def year_genre_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings for every genre and every year from the first release to the last, zero-filling missing counts."""
    counts = profile.year_genre_counts(
        read_ratings(spark, data_dir), read_catalogue(spark, data_dir)
    )
    return profile.fill_missing_years(counts, fill_gaps=True)


def year_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean rating per release year."""
    return profile.compute_year_stats(_movies(spark, data_dir)).drop("std_error")


def year_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the mean ratings per release year with local quadratic regression."""
    return smooth(profile.build_year_series(_movies(spark, data_dir))).drop("series")


def year_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the release-year trend with its standard error and 95% confidence band."""
    return smooth_with_band(profile.build_year_series(_movies(spark, data_dir))).drop(
        "series"
    )


def genre_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate release-year trend of mean ratings for each genre."""
    means = profile.compute_genre_stats(
        _movies(spark, data_dir).dropna(subset=["release_year", "genres"]),
        "release_year",
    )
    points = means.selectExpr(
        "genre AS series", "release_year AS x", "mean_rating AS y"
    )
    return smooth(points).withColumnRenamed("series", "genre")
