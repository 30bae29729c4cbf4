"""Descriptive statistics for a rating log.

Arguments named ``movies`` are the output of ``build_movie_profiles``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    log10,
    sequence,
    sqrt,
    try_divide,
)
from pyspark.sql.types import NumericType

from halfstar.functions.numeric import round_for_comparison, sql_array, sql_number
from halfstar.operators.enrich import explode_by_genre, build_movie_profiles
from halfstar.operators.histogram import histogram
from halfstar.operators.partitioning import repartition_by_size
from halfstar.operators.quantiles import exact_quantiles
from halfstar.operators.ranking import get_top_k, get_top_k_with_ties, with_row_number
from halfstar.session import run_concurrently
from halfstar.sources.scratch import checkpoint

# Default report sizes: most rated movies, most frequent rating values and activity histogram bins.
N_TOP_MOVIES = 10
N_TOP_VALUES = 5
N_ACTIVITY_BINS = 30

QUARTILES = (0.25, 0.5, 0.75)


def summarise_columns(
    rows: DataFrame, columns: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Return one row per column with its null count and, if numeric, its min, max, exact quartiles and mean.

    ``weight`` is an SQL expression for the frequency weight: the number of rows that each row represents.
    """
    is_numeric = {
        name: isinstance(rows.schema[name].dataType, NumericType) for name in columns
    }
    value_exprs = [
        f"double(`{name}`)" if is_numeric[name] else "double(NULL)" for name in columns
    ]
    stacked = rows.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (series, value)",
        f"{weight} AS copies",
    )
    quartiles = exact_quantiles(stacked, QUARTILES)

    def build_summary_expr(index: int, name: str) -> str:
        value_expr, (q1, q2, q3) = value_exprs[index], map(
            sql_number, quartiles.get(index, [None] * 3)
        )
        return f"""struct(
            '{name}' AS column_name,
            coalesce(sum({weight}), 0) AS n_rows,
            coalesce(sum(if(`{name}` IS NULL, {weight}, 0)), 0) AS n_missing,
            min({value_expr}) AS min_value, {q1} AS q1, {q2} AS q2, {q3} AS q3, max({value_expr}) AS max_value,
            try_divide(sum({value_expr} * {weight}), sum(if({value_expr} IS NULL, 0, {weight}))) AS mean_value)"""

    summaries = sql_array(
        build_summary_expr(index, name) for index, name in enumerate(columns)
    )
    return rows.agg(summaries.alias("summaries")).select(inline("summaries"))


def summarise_enriched(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Run ``summarise_columns`` on the ratings and their catalogue columns, without a row-level join."""
    rating_columns = [name for name in ratings.columns if name not in catalogue.columns]
    rating_summary, movie_summary = run_concurrently(
        ratings.sparkSession,
        lambda: summarise_columns(ratings, rating_columns),
        lambda: summarise_columns(
            checkpoint(build_movie_profiles(ratings, catalogue)),
            catalogue.columns,
            "n_ratings",
        ),
    )
    return rating_summary.union(movie_summary)


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def group_by_pair(ratings: DataFrame) -> GroupedData:
    """Group by user and movie. Nearly every pair is unique, so repartition first to bound the rows per task."""
    return repartition_by_size(ratings, "user_id", "movie_id").groupBy(
        "user_id", "movie_id"
    )


def compute_pair_totals(ratings: DataFrame) -> DataFrame:
    """Return the rating count (``n_ratings``) and sum (``total``) for each user-movie pair."""
    return group_by_pair(ratings).agg(
        expr("count(*) AS n_ratings"), expr("sum(rating) AS total")
    )


def compute_pair_means(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` for each user-movie pair."""
    return group_by_pair(ratings).agg(avg("rating").alias("rating"))


def count_activity(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and per movie: ``series`` (``user`` or ``movie``), ``entity_id``, ``n_ratings``."""

    def count_by_entity(entity: str) -> DataFrame:
        counts = ratings.groupBy(col(f"{entity}_id").alias("entity_id")).agg(
            expr("count(*) AS n_ratings")
        )
        return counts.select(lit(entity).alias("series"), "*")

    return count_by_entity("user").unionByName(count_by_entity("movie"))


def compute_activity_histogram(
    ratings: DataFrame, n_bins: int = N_ACTIVITY_BINS
) -> DataFrame:
    """Compute histograms of the rating counts per user and per movie, on a log10 scale."""
    return histogram(
        count_activity(ratings).withColumn("x", log10("n_ratings")),
        {"user": n_bins, "movie": n_bins},
    )


def value_counts(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each rating value: ``rating, n_ratings``."""
    return ratings.groupBy("rating").agg(expr("count(*) AS n_ratings"))


def get_top_rating_values(ratings: DataFrame, k: int = N_TOP_VALUES) -> DataFrame:
    """Return the ``k`` most frequent rating values, including ties."""
    return get_top_k_with_ties(value_counts(ratings), "n_ratings", k)


def get_most_rated_movies(movies: DataFrame, k: int = N_TOP_MOVIES) -> DataFrame:
    """Return the ``k`` movies with the most ratings, breaking ties by ascending id."""
    return get_top_k(movies, [desc("n_ratings"), "movie_id"], k)


def _compute_rating_stats(movies: DataFrame, *keys: str) -> DataFrame:
    n, total = F.sum("n_ratings"), F.sum("total")
    variance = try_divide(
        greatest(F.sum("squares") - total * total / n, lit(0.0)), n - 1
    )
    return movies.groupBy(*keys).agg(
        n.alias("n_ratings"),
        (total / n).alias("mean_rating"),
        sqrt(variance / n).alias("std_error"),
    )


def compute_year_stats(movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings, mean_rating, std_error`` per ``release_year``."""
    return _compute_rating_stats(movies, "release_year")


def compute_genre_stats(movies: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_ratings, mean_rating, std_error`` per ``genre`` and ``keys``. Ratings count once per listed genre."""
    return _compute_rating_stats(explode_by_genre(movies), *keys, "genre")


def compute_genre_intervals(movies: DataFrame) -> DataFrame:
    """Compute each genre's mean rating plus or minus two standard errors, ranked by ascending mean."""
    mean = col("mean_rating")
    margin = 2 * col("std_error")
    intervals = compute_genre_stats(movies).withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )
    ranked = with_row_number(
        intervals, [round_for_comparison(mean), asc_nulls_last("genre")]
    )
    return ranked.withColumn("place", col("place").cast("int"))


def build_year_series(movies: DataFrame) -> DataFrame:
    """Return the mean rating per non-null release year, as a single series for trend fitting."""
    year_stats = compute_year_stats(movies.where(isnotnull("release_year")))
    return year_stats.selectExpr(
        "'all' AS series", "release_year AS x", "mean_rating AS y"
    )


def year_genre_counts(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` per ``release_year`` and ``genre``, excluding ratings with missing values."""
    movies = build_movie_profiles(ratings.dropna(), catalogue).dropna(
        subset=["release_year", "genres"]
    )
    return compute_genre_stats(movies, "release_year").select(
        "release_year", "genre", "n_ratings"
    )


def fill_missing_years(counts: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Zero-fill ``year_genre_counts`` so every genre has a row for every year, and add ``year_observed``.

    With ``fill_gaps``, include every year from the first to the last. The years are passed as a single
    array of at most 10,000 elements, which is exploded for each genre.
    """
    counts = checkpoint(counts)
    observed_years = counts.agg(collect_set("release_year")).scalar()
    genres = counts.select("genre").distinct().withColumn("observed", observed_years)
    years = (
        sequence(array_min("observed"), array_max("observed"))
        if fill_gaps
        else col("observed")
    )
    genre_years = genres.withColumn("release_year", explode(years))
    genre_years = genre_years.selectExpr(
        "release_year",
        "genre",
        "array_contains(observed, release_year) AS year_observed",
    )
    grid = genre_years.join(counts, ["release_year", "genre"], "left").fillna(
        0, "n_ratings"
    )
    return grid.select("release_year", "genre", "n_ratings", "year_observed")
