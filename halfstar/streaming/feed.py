"""Streaming jobs that incrementally update tables from the rating feed.

Each job processes the available files and returns its table. Rerunning it with the same ``output_dir``
resumes from its checkpoint. Events are deduplicated without a watermark, so each counts exactly once
however late it arrives, and results do not depend on batch boundaries, arrival order or restarts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    expr,
    floor,
    lit,
    try_divide,
    unix_seconds,
)

from halfstar.functions.numeric import rmse_from_sse
from halfstar.models.movie_user import (
    DEFAULT_PENALTY,
    measure_with_mean,
    movie_totals,
    regularized_movie_effect,
)
from halfstar.operators.enrich import explode_by_genre
from halfstar.operators.lookup import attach
from halfstar.operators.measured import measure_in_place
from halfstar.operators.ranking import get_top_k_per_group
from halfstar.sources.scratch import checkpoint, resolve_output_dir
from halfstar.sources.store import get_current_version_dir, read_table, write_table
from halfstar.sources.tables import (
    read_input,
    read_ratings,
    stream_input,
    filter_finite_ratings,
)
from halfstar.streaming.serving import load_or_fit_serving_model
from halfstar.streaming.sinks import UpsertTable, run_available_now, make_sum_merger

TRENDING_DAYS = 7
N_TRENDING = 10
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["event_id"].to_numpy(), return_index=True)[1])


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    """Stream the events with a finite rating, deduplicated by ``event_id``.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated event would skew
    a single task. Deduplicating each Arrow batch first leaves only one copy in ten thousand to shuffle.
    """
    events = filter_finite_ratings(stream_input(spark, data_dir, "rating_feed")).select(
        "event_id", *columns
    )
    return events.mapInArrow(_deduplicate_within_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _get_latest_per_pair(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(
            expr("max(struct(rated_ts, event_id, rating)) AS latest"),
            expr("sum(n_events) AS n_events"),
        )
        .select(
            "user_id",
            "movie_id",
            "latest.event_id",
            "latest.rating",
            "latest.rated_ts",
            "n_events",
        )
    )


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie. A late-arriving older event never overwrites a newer one."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_latest_ratings"
    schema = "user_id bigint, movie_id bigint, event_id bigint, rating double, rated_ts timestamp, n_events bigint"
    sink = UpsertTable(spark, f"{job_dir}/table", schema, _get_latest_per_pair)
    events = _read_deduplicated_events(
        spark, data_dir, "user_id", "movie_id", "rating", "rated_ts"
    ).withColumn("n_events", lit(1))
    run_available_now(
        spark, job_dir, latest=events.writeStream.foreachBatch(sink.upsert)
    )
    return sink.read()


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count, mean and regularised effect over the rating log plus the feed.

    Only counts and totals are stored. Effects are computed on read, because each event changes the
    global mean and therefore every effect.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_movie_effects"
    if not get_current_version_dir(spark, f"{job_dir}/log_totals"):
        write_table(
            movie_totals(read_ratings(spark, data_dir)), f"{job_dir}/log_totals"
        )
    schema = "movie_id bigint, n_ratings bigint, total double"
    sink = UpsertTable(spark, f"{job_dir}/table", schema, make_sum_merger("movie_id"))
    events = _read_deduplicated_events(
        spark, data_dir, "movie_id", "rating"
    ).selectExpr("movie_id", "1 AS n_ratings", "rating AS total")
    run_available_now(
        spark, job_dir, totals=events.writeStream.foreachBatch(sink.upsert)
    )

    log_totals = read_table(spark, f"{job_dir}/log_totals", schema).withColumn(
        "n_new", lit(0)
    )
    movies, mu = measure_with_mean(
        sink.merge(log_totals.union(sink.read().withColumn("n_new", col("n_ratings"))))
    )
    effects = movies.rows.withColumn(
        "b_i", regularized_movie_effect(mu, DEFAULT_PENALTY)
    )
    return effects.selectExpr(
        "movie_id",
        "n_ratings AS n_i",
        "n_new",
        "total / n_ratings AS mean_rating",
        "b_i",
    )


def stream_daily_genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the rating count and mean per genre and UTC rating date. Late events update their original date."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_daily_genre_stats"
    schema = "rating_date date, genre string, n_ratings bigint, total double"
    sink = UpsertTable(
        spark, f"{job_dir}/table", schema, make_sum_merger("rating_date", "genre")
    )
    catalogue = measure_in_place(
        read_input(spark, data_dir, "movies").select("movie_id", "genres")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        movies = attach(
            checkpoint(movie_totals(batch_df, "rating_date")),
            catalogue,
            "movie_id",
            "left",
        )
        sink.upsert(
            explode_by_genre(movies).select(
                "rating_date", "genre", "n_ratings", "total"
            ),
            batch_id,
        )

    events = _read_deduplicated_events(
        spark, data_dir, "movie_id", "rating", utc_date("rated_ts").alias("rating_date")
    )
    run_available_now(
        spark,
        job_dir,
        days=events.dropna(subset="rating_date").writeStream.foreachBatch(upsert_batch),
    )
    return sink.read().selectExpr(
        "rating_date", "genre", "n_ratings", "total / n_ratings AS mean_rating"
    )


def _get_trending_movies(counts: DataFrame) -> DataFrame:
    """Return the top movies per window by latest rating count.

    Dropping the rest is safe: counts only increase, so a movie can re-enter the ranking only with an updated count.
    """
    latest_counts = counts.groupBy("start_date", "movie_id").agg(
        F.max("n_ratings").alias("n_ratings")
    )
    top_movies = get_top_k_per_group(
        latest_counts, ["start_date"], [desc("n_ratings"), "movie_id"], N_TRENDING
    )
    return top_movies.select("start_date", "place", "movie_id", "n_ratings")


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the ten most-rated movies in each seven-day sliding window, aligned to midnight UTC."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_trending_movies"
    schema = "start_date date, place int, movie_id bigint, n_ratings bigint"
    sink = UpsertTable(spark, f"{job_dir}/table", schema, _get_trending_movies)
    events = _read_deduplicated_events(spark, data_dir, "movie_id", "rated_ts").dropna(
        subset="rated_ts"
    )
    windowed_events = events.withColumn("age", explode(lit(list(range(TRENDING_DAYS)))))
    start_date = date_sub(utc_date("rated_ts"), col("age")).alias("start_date")
    counts = windowed_events.groupBy(start_date, "movie_id").agg(
        count("*").alias("n_ratings")
    )
    run_available_now(
        spark,
        job_dir,
        charts=counts.writeStream.outputMode("update").foreachBatch(sink.upsert),
    )
    return sink.read()


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the deployed model's coverage and error per UTC log date as actual ratings arrive."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_error_monitor"
    schema = (
        "log_date date, n_events bigint, n_scored bigint, total double, squares double"
    )
    sink = UpsertTable(spark, f"{job_dir}/table", schema, make_sum_merger("log_date"))
    model = load_or_fit_serving_model(spark, data_dir, job_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors = model.predict(checkpoint(batch_df)).selectExpr(
            "log_date", "rating - raw_prediction AS error"
        )
        exprs = (
            "1 AS n_events",
            "int(error IS NOT NULL) AS n_scored",
            "error AS total",
            "error * error AS squares",
        )
        sink.upsert(errors.selectExpr("log_date", *exprs), batch_id)

    events = _read_deduplicated_events(
        spark,
        data_dir,
        "user_id",
        "movie_id",
        "rating",
        utc_date("logged_ts").alias("log_date"),
    )
    run_available_now(
        spark, job_dir, days=events.writeStream.foreachBatch(upsert_batch)
    )
    return sink.read().select(
        "log_date",
        "n_events",
        "n_scored",
        rmse_from_sse("squares", "n_scored").alias("rmse"),
        try_divide("total", "n_scored").alias("mean_error"),
    )
