"""The two-effect model over time: monthly effects, and point-in-time effects as of just before each rating."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    get,
    lit,
    percentile_approx,
    trunc,
    when,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.numeric import double, sql_array, sql_number
from halfstar.models.movie_user import DEFAULT_PENALTY, fit_movies
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.partitioning import coalesce_for_sketches, get_task_count
from halfstar.sources.scratch import spill

SECONDS_PER_DAY = 86_400
# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799
RATING_COLUMNS = "user_id", "movie_id", "rating", "rated_at"


def compute_monthly_effects(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return ``rating_month, n_ratings, n_users, n_new_users, mean_rating, month_effect`` for each UTC month.

    The month effect is fitted on the residuals of the movie and user effects. Timestamps that are null or outside the
    years 1970 to 9999 are grouped under a null month, which has no new users. Ratings are first aggregated to one row
    per user and month, so each user's window partition has fewer than 100,000 rows regardless of their rating count.
    """
    model = fit_movies(ratings, penalty)
    day = date_from_unix_date(expr(f"int(rated_at div {SECONDS_PER_DAY})"))
    month = when(
        col("rated_at").between(0, MAX_EPOCH_SECONDS), trunc(day, "month")
    ).alias("rating_month")
    residual = col("rating") - double(model.mu) - col("b_i")
    with_movies = attach(
        ratings, model.movies, HotKeys(model.movies.rows, "movie_id", counted_by="n_i")
    )
    by_user_month = with_movies.groupBy("user_id", month).agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum(residual).alias("residual"),
    )
    user_window = Window.partitionBy("user_id")
    b_u = F.sum("residual").over(user_window) / (F.sum("n").over(user_window) + penalty)
    with_users = by_user_month.withColumns(
        {"b_u": b_u, "first_month": F.min("rating_month").over(user_window)}
    )
    return with_users.groupBy("rating_month").agg(
        F.sum("n").alias("n_ratings"),
        count("*").alias("n_users"),
        expr("count_if(rating_month = first_month) AS n_new_users"),
        expr("sum(total) / sum(n) AS mean_rating"),
        (expr("sum(residual - n * b_u)") / (F.sum("n") + penalty)).alias(
            "month_effect"
        ),
    )


class Periods(NamedTuple):
    """Ascending timestamp boundaries (``cuts``) that split the rows evenly across ``n_tasks``.

    A very frequent timestamp is always a boundary.
    """

    cuts: list[int]
    n_tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> "Periods":
        """Compute boundaries from approximate quantiles of ``rated_at``. They only affect partitioning."""
        n_tasks = get_task_count(df.sparkSession, df.count())
        probabilities = sql_array(
            sql_number(i / n_tasks) for i in range(1, n_tasks + 1)
        )
        boundaries = (
            coalesce_for_sketches(df)
            .agg(percentile_approx("rated_at", probabilities, 10 * n_tasks))
            .first()[0]
        )
        return cls(sorted(set(boundaries or [0])), n_tasks)

    def number(self, df: DataFrame) -> DataFrame:
        """Add a chronological ``_period`` index by binary search. Each boundary gets its own odd-numbered period."""
        boundaries = sql_array(map(sql_number, self.cuts))
        timestamp = col("rated_at")
        n_before = col("_period")
        df = df.withColumn("_period", lit(0))
        for step in (
            2**power for power in reversed(range(len(self.cuts).bit_length()))
        ):
            is_later = get(boundaries, n_before + step - 1) < timestamp
            df = df.withColumn(
                "_period", when(is_later, n_before + step).otherwise(n_before)
            )
        return df.withColumn(
            "_period",
            2 * n_before + get(boundaries, n_before).eqNullSafe(timestamp).cast("int"),
        )


def with_prior_totals(
    df: DataFrame,
    key: str | None,
    value_column: str,
    source: DataFrame | None = None,
    periods: Periods | None = None,
) -> DataFrame:
    """Add ``n_past`` and ``past_total``: the count and sum of values per key with a strictly earlier ``rated_at``.

    Without a key, the totals are global. Timestamps must not be null. The rows are shuffled once. To avoid skew, hot
    keys are split into periods, each offset by the totals of the earlier ones; other keys use one window partition.
    ``source`` is a cheaper plan for the same rows. It must have their keys and timestamps, but may omit the value.
    """
    source = df if source is None else source
    keys = [] if key is None else [key]
    periods = periods or Periods.of(source)
    hot_keys = HotKeys(source, *keys)
    columns = df.columns
    if key is not None and not hot_keys.count():
        partition_keys = keys
        df = df.repartition(periods.n_tasks, key).selectExpr(
            "*", "0L AS _n", "0D AS _total"
        )
    else:
        if value_column not in source.columns:
            df = source = spill(df)
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy("_period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_exprs = F.sum(count("*")).over(prior_window).alias("_n"), F.sum(
            F.sum(value_column)
        ).over(prior_window).alias("_total")
        offsets = checkpoint_and_measure(
            periods.number(hot_keys.among(source) if keys else source)
            .groupBy(*keys, "_period")
            .agg(*offset_exprs)
        )

        df = periods.number(df)
        if keys:
            df = hot_keys.with_flag(df, "_is_hot").withColumn(
                "_period", expr("if(_is_hot, _period, 0)")
            )
        # Rows on a boundary share a timestamp and don't count towards each other's totals, so they are safe to salt.
        salt = hash_bucket(
            periods.n_tasks, *(name for name in RATING_COLUMNS if name in columns)
        )
        df = df.withColumn(
            "_piece", when(col("_period") % 2 == 1, salt).otherwise(0)
        ).drop("_is_hot")
        partition_keys = [*keys, "_period", "_piece"]
        join_keys = [*keys, "_period"]
        if offsets.fits_broadcast:
            df = attach(
                df.repartition(periods.n_tasks, *partition_keys),
                offsets,
                join_keys,
                "left",
            )
        else:
            df = attach(spill(df), offsets, join_keys, "left").repartition(
                periods.n_tasks, *partition_keys
            )
        df = df.fillna(0, ["_n", "_total"])

    running_window = Window.partitionBy(*partition_keys).orderBy("rated_at")
    peer_window = Window.partitionBy(*partition_keys, "rated_at")
    aggregates = {
        "n_past": (col("_n"), count("*")),
        "past_total": (col("_total"), F.sum(value_column)),
    }
    prior_totals = (
        (offset + (agg.over(running_window) - agg.over(peer_window))).alias(name)
        for name, (offset, agg) in aggregates.items()
    )
    return df.select(*columns, *prior_totals)


def effects_as_of(ratings: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Return each rating with ``mu, n_i, b_i, n_u, b_u, prediction`` computed from strictly earlier ratings.

    The movie effect is relative to the global mean at that timestamp. The user effect is the regularized mean of the
    user's earlier residuals, each as of its own timestamp. A rating with a null timestamp has no history and is
    excluded from the history of other ratings.
    """
    timestamped = ratings.select(*RATING_COLUMNS).where("rated_at IS NOT NULL")
    periods = Periods.of(timestamped)
    by_time = with_prior_totals(timestamped, None, "rating", timestamped, periods)
    by_time = by_time.selectExpr(
        *RATING_COLUMNS, "try_divide(past_total, n_past) AS mu"
    )

    denominator = col("n_past") + penalty
    b_i = expr("if(n_past > 0, past_total - n_past * mu, 0)") / denominator
    by_movie = with_prior_totals(by_time, "movie_id", "rating", timestamped, periods)
    by_movie = by_movie.select(
        *RATING_COLUMNS, "mu", col("n_past").alias("n_i"), b_i.alias("b_i")
    )

    b_u = expr("if(n_past > 0, past_total, 0)") / denominator
    residuals = by_movie.withColumn("residual", expr("ifnull(rating - mu - b_i, 0)"))
    by_user = with_prior_totals(residuals, "user_id", "residual", timestamped, periods)
    by_user = by_user.select(
        *by_movie.columns, col("n_past").alias("n_u"), b_u.alias("b_u")
    )

    missing_timestamp = ratings.where("rated_at IS NULL").selectExpr(
        *RATING_COLUMNS, "double(NULL)", "0L", "0D", "0L", "0D"
    )
    return by_user.union(missing_timestamp).withColumn(
        "prediction", expr("mu + b_i + b_u")
    )
