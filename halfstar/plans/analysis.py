"""Analysis pipeline for a text archive, available as individual steps or as one restartable run.

Each step writes its tables under ``folder`` and returns its main table, read back from storage.

The split DataFrame carries only ``user_id, movie_id, rating, rated_at, subset``. Titles and genres are
joined only to the tables that need them.
"""

import hashlib
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from halfstar.functions.scale import confirmed_on_scale
from halfstar.models.four_effects import fit_four_effects
from halfstar.models.leaderboard import compare_all
from halfstar.operators import profile
from halfstar.operators.enrich import (
    explode_by_genre,
    build_movie_profiles,
    with_catalogue,
)
from halfstar.operators.split import get_holdout_rows, split_ratings, get_train_rows
from halfstar.operators.trend import smooth_with_band
from halfstar.session import run_concurrently
from halfstar.sources.archive import (
    LineSource,
    parse_movie_lines,
    parse_rating_lines,
    find_rejected_movie_lines,
    find_rejected_rating_lines,
)
from halfstar.sources.files import exists, create_marker_file, list_entry_numbers
from halfstar.sources.scratch import checkpoint
from halfstar.sources.store import (
    get_current_version_dir,
    read_table,
    write_table,
    write_tables,
)
from halfstar.sources.tables import RATING_SCHEMA

# The genre popularity chart is limited to these genres and to release years after this cutoff.
CHARTED_GENRES = ("War", "Sci-Fi", "Animation", "Western")
CHARTED_AFTER_YEAR = 1930

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
# Schemas of the tables partitioned by subset (train or holdout).
PARTITIONED_SCHEMAS = {
    "prepare_train_holdout": f"{RATING_SCHEMA}, title string, genres string, release_year int, subset string",
    "prepare_genre_rows": f"subset string, {RATING_SCHEMA}, release_year int, genre string",
}


def store_rating_log(lines: DataFrame, folder: str) -> DataFrame:
    """Write the parsed rating lines as a typed table and quarantine malformed lines."""
    table_builders = {
        "ingest_rating_log": lambda: parse_rating_lines(lines),
        "quarantine/rating_lines": lambda: find_rejected_rating_lines(lines),
    }
    return write_tables(lines.sparkSession, folder, table_builders)[0]


def store_catalogue(lines: DataFrame, folder: str) -> DataFrame:
    """Write one row per movie and quarantine catalogue lines without a valid ID."""
    table_builders = {
        "ingest_movie_catalogue": lambda: parse_movie_lines(lines),
        "quarantine/movie_lines": lambda: find_rejected_movie_lines(lines),
    }
    return write_tables(lines.sparkSession, folder, table_builders)[0]


def _write_subsets(
    rows: DataFrame, folder: str, name: str, unlabelled_name: str
) -> DataFrame:
    return run_concurrently(
        rows.sparkSession,
        lambda: write_table(rows, f"{folder}/{name}", partition_by=["subset"]),
        lambda: write_table(
            get_holdout_rows(rows).drop("rating"), f"{folder}/{unlabelled_name}"
        ),
    )[0]


def store_split(ratings: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write the train and holdout sets with titles, genres and years, plus an unlabelled copy of the holdout."""
    enriched = with_catalogue(split_ratings(ratings), catalogue)
    enriched = enriched.select(
        *RATING_COLUMNS, "title", "genres", "release_year", "subset"
    )
    return _write_subsets(
        enriched, folder, "prepare_train_holdout", "unlabelled_holdout"
    )


def store_genre_rows(split: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write the train and holdout sets exploded by genre, plus an unlabelled copy of the holdout."""
    genre_rows = explode_by_genre(with_catalogue(split, catalogue.drop("title")))
    genre_rows = genre_rows.select("subset", *RATING_COLUMNS, "release_year", "genre")
    return _write_subsets(
        genre_rows, folder, "prepare_genre_rows", "unlabelled_holdout_genre_rows"
    )


def _compute_exploration_metrics(train: DataFrame, movies: DataFrame) -> DataFrame:
    def build_section(
        name: str, rows: DataFrame, item: str, amount: str, rating: str = "NULL"
    ) -> DataFrame:
        metrics = rows.selectExpr(
            f"'{name}'", f"string({item})", f"double({rating})", f"double({amount})"
        )
        return metrics.toDF("section", "item", "rating", "amount")

    totals = movies.selectExpr(
        "coalesce(sum(n_ratings), 0) AS ratings",
        "count(*) AS movies",
        "sum(total) / sum(n_ratings) AS mean",
    )
    genre_stats = profile.compute_genre_stats(movies)
    sections = [
        build_section(
            "totals",
            totals.unpivot([], totals.columns, "name", "figure"),
            "name",
            "figure",
        ),
        build_section("totals", train, "'users'", "count(DISTINCT user_id)"),
        build_section("genre_count", genre_stats, "genre", "n_ratings"),
        build_section("genre_mean", genre_stats, "genre", "mean_rating"),
        build_section(
            "most_rated", profile.get_most_rated_movies(movies), "movie_id", "n_ratings"
        ),
        build_section(
            "year_mean",
            profile.compute_year_stats(movies),
            "release_year",
            "mean_rating",
        ),
        build_section(
            "rating_count",
            profile.value_counts(train.where("rating != 0")),
            "NULL",
            "n_ratings",
            "rating",
        ),
    ]
    return reduce(DataFrame.union, sections)


def store_exploration(train: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write the training set's summary metrics and the source table for each chart."""
    movies = checkpoint(build_movie_profiles(train, catalogue.drop("title")))
    table_builders = {
        "exploration_report": lambda: _compute_exploration_metrics(train, movies),
        "charts/column_summary": lambda: profile.summarise_enriched(train, catalogue),
        "charts/top_rating_values": lambda: profile.get_top_rating_values(train),
        "charts/activity_histograms": lambda: profile.compute_activity_histogram(train),
        "charts/genre_rating_stats": lambda: profile.compute_genre_intervals(movies),
        "charts/year_trend_band": lambda: smooth_with_band(
            profile.build_year_series(movies)
        ).drop("series"),
    }
    return write_tables(train.sparkSession, folder, table_builders)[0]


def store_genre_popularity(
    train: DataFrame, catalogue: DataFrame, folder: str
) -> DataFrame:
    """Write zero-filled rating counts per release year and genre, plus the subset used in the chart."""
    grid = profile.fill_missing_years(profile.year_genre_counts(train, catalogue)).drop(
        "year_observed"
    )
    grid = write_table(grid, f"{folder}/charts/genre_popularity_grid")
    chart_data = grid.where(
        (col("release_year") > CHARTED_AFTER_YEAR) & col("genre").isin(*CHARTED_GENRES)
    )
    return write_table(chart_data, f"{folder}/genre_popularity_report")


def store_leaderboard(split: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write the holdout errors of the five models and both penalty tuning curves."""
    leaderboard = compare_all(get_train_rows(split), get_holdout_rows(split), catalogue)
    table_builders = {
        "model_leaderboard": lambda: leaderboard.scores,
        "charts/movie_user_curve": lambda: leaderboard.movie_user_curve,
        "charts/four_effect_curve": lambda: leaderboard.four_effect_curve,
    }
    return write_tables(split.sparkSession, folder, table_builders)[0]


def store_predictions(split: DataFrame, catalogue: DataFrame, folder: str) -> DataFrame:
    """Write the four-effect model's prediction for each holdout pair. Fail if any is not on the rating scale."""
    model = fit_four_effects(get_train_rows(split), catalogue)
    predictions = model.predict(
        get_holdout_rows(split).select("user_id", "movie_id").distinct()
    )
    validated = predictions.withColumn(
        "predicted_rating", confirmed_on_scale(col("predicted_rating"))
    )
    return write_table(validated, f"{folder}/final_predictions")


def _compute_control_totals(
    name: str, table: DataFrame, sum_col: Column | str
) -> DataFrame:
    total = coalesce(F.sum(sum_col).cast("double"), lit(0.0))
    return table.agg(
        lit(name).alias("output_name"),
        count("*").alias("n_rows"),
        total.alias("control_total"),
    )


def _check_input_fingerprint(
    spark: SparkSession, output_dir: str, *inputs: LineSource
) -> None:
    """Record a fingerprint of the inputs, and raise if ``output_dir`` holds a run on different inputs.

    Each input is fingerprinted by its line count and the sum of its line hashes, so line order does not matter.
    """
    agg_exprs = ["count(*)", "sum(cast(xxhash64(raw_line) AS decimal(28)))"]
    summaries = (
        source.lines(spark).selectExpr(str(index), *agg_exprs)
        for index, source in enumerate(inputs)
    )
    payload = repr(sorted(map(tuple, reduce(DataFrame.union, summaries).collect())))
    fingerprint = int.from_bytes(hashlib.sha256(payload.encode()).digest()[:16])
    stored_fingerprints = list_entry_numbers(spark, output_dir, "_input_")
    if stored_fingerprints != [fingerprint] and (
        stored_fingerprints or exists(spark, f"{output_dir}/_finished")
    ):
        raise ValueError(
            f"{output_dir} holds the analysis of other input; choose a new folder"
        )
    create_marker_file(spark, f"{output_dir}/_input_{fingerprint}")


def run_analysis(
    spark: SparkSession,
    rating_files: LineSource,
    movie_files: LineSource,
    output_dir: str,
) -> DataFrame:
    """Run every step that is not yet complete in ``output_dir``. Each output directory holds a single run.

    Returns ``output_name, n_rows, control_total`` for the eight main tables, computed from the stored data.
    """
    _check_input_fingerprint(spark, output_dir, rating_files, movie_files)
    control_totals: dict[str, DataFrame] = {}

    def run_step(
        name: str,
        sum_col: Column | str,
        store_fn: Callable[..., DataFrame],
        *inputs: DataFrame,
    ) -> DataFrame:
        table_path = f"{output_dir}/{name}"
        marker_path = f"{output_dir}/_finished/{name}"
        if exists(spark, marker_path) and get_current_version_dir(spark, table_path):
            table = read_table(spark, table_path, PARTITIONED_SCHEMAS.get(name))
        else:
            table = store_fn(*inputs, output_dir)
            create_marker_file(spark, marker_path)
        control_totals[name] = _compute_control_totals(name, table, sum_col)
        return table

    def ingest(
        name: str, sum_col: str, store_fn: Callable[..., DataFrame], source: LineSource
    ) -> DataFrame:
        return run_step(
            name, sum_col, lambda folder: store_fn(source.read(spark), folder)
        )

    ratings, catalogue = run_concurrently(
        spark,
        partial(ingest, "ingest_rating_log", "rating", store_rating_log, rating_files),
        partial(
            ingest,
            "ingest_movie_catalogue",
            "release_year",
            store_catalogue,
            movie_files,
        ),
    )
    holdout_rating = when(col("subset") == "holdout", col("rating"))
    split = run_step(
        "prepare_train_holdout", holdout_rating, store_split, ratings, catalogue
    )
    split = split.select(*RATING_COLUMNS, "subset")
    run_concurrently(
        spark,
        partial(
            run_step,
            "prepare_genre_rows",
            holdout_rating,
            store_genre_rows,
            split,
            catalogue,
        ),
        partial(
            run_step,
            "exploration_report",
            "amount",
            store_exploration,
            get_train_rows(split),
            catalogue,
        ),
        partial(
            run_step,
            "genre_popularity_report",
            "n_ratings",
            store_genre_popularity,
            get_train_rows(split),
            catalogue,
        ),
        partial(
            run_step, "model_leaderboard", "rmse", store_leaderboard, split, catalogue
        ),
        partial(
            run_step,
            "final_predictions",
            "predicted_rating",
            store_predictions,
            split,
            catalogue,
        ),
    )
    return reduce(
        DataFrame.union, (control_totals[name] for name in sorted(control_totals))
    )
