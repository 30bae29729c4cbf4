"""Bucket ratings by user and aggregate the residuals of movie and user effects over many penalty pairs.

A table of user effects with one column per penalty would be several times the size of the ratings log,
so it is never materialised. Instead, a narrow projection of the ratings is partitioned once into user
buckets. Each bucket fits its user effects for each penalty in turn and returns only residual sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from halfstar.functions.arrow import as_codes, matrix_to_lists, lists_to_matrix
from halfstar.functions.hashing import hash_bucket
from halfstar.functions.text import GENRE_SEPARATOR
from halfstar.operators.buckets import Bucket, UserBuckets
from halfstar.operators.lookup import HotKeys
from halfstar.operators.partitioning import round_to_core_multiple, numbered_groups
from halfstar.operators.profile import compute_pair_means

# Each movie is replicated to every bucket that rates it, so buckets are as large as a task can comfortably hold.
BUCKET_ROWS = 2_000_000
# Maximum fraction of a bucket taken up by one user, or by one salt of a hot user.
USER_SHARE = 1 / 8

ERROR_SCHEMA = "n bigint, setting int, error double"
# A test rating counts once in each year-genre cell of its movie. The shared_* sums split it evenly across those cells.
CELL_SUMS = (
    "n_rows",
    "residual",
    "n_test",
    "test_sum",
    "test_squares",
    "shared_n",
    "shared_sum",
    "shared_squares",
)
SUM_SCHEMA = (
    "part string, setting int, release_year int, genre string, sums array<double>"
)

# (movie penalty, user penalty)
IdPenalties = tuple[float, float]


def _with_duplicate_index(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Add a ``_copy`` index that distinguishes duplicate rows and is deterministic across task retries."""
    chunks = (
        rows.groupBy(rows.columns)
        .count()
        .withColumn("_first", expr(f"explode(sequence(1, count, {chunk_size}))"))
    )
    copy_index = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, count))) AS _copy"
    )
    return chunks.repartition(*rows.columns, "_first").select(*rows.columns, copy_index)


def bucket_by_user(
    ratings: DataFrame, n_rows: int, merge_duplicates: bool = False
) -> UserBuckets:
    """Partition about ``n_rows`` ratings by user into buckets of bounded size. Only hot users span several buckets.

    With ``merge_duplicates``, the buckets hold ``user_id, movie_id, rating`` averaged as in ``compute_pair_means``.
    """
    n_buckets = round_to_core_multiple(ratings.sparkSession, n_rows / BUCKET_ROWS)
    bucket = hash_bucket(n_buckets, "user_id", "_salt")
    max_user_rows = int(USER_SHARE * BUCKET_ROWS)
    hot_user_counts = (
        ratings.groupBy("user_id").count().where(col("count") > max_user_rows)
    )
    hot_keys = HotKeys(
        hot_user_counts, "user_id", counted_by="count", piece_rows=max_user_rows
    )
    has_hot_users = n_rows > max_user_rows and hot_keys.count() > 0

    def assign_buckets(users: DataFrame) -> DataFrame:
        salted_users = (
            hot_keys.with_every_salt(users)
            if has_hot_users
            else users.withColumn("_salt", lit(0))
        )
        return salted_users.withColumn("bucket", bucket).drop("_salt")

    salted = (hot_keys.apart_from(ratings) if has_hot_users else ratings).selectExpr(
        "*", "0 AS _salt", "false AS is_hot"
    )
    if has_hot_users:
        hot_ratings = hot_keys.among(ratings)
        if merge_duplicates:
            salted_hot = hot_keys.with_one_salt(
                compute_pair_means(hot_ratings), "user_id", "movie_id"
            )
        else:
            salted_hot = hot_keys.with_one_salt(
                _with_duplicate_index(hot_ratings, max_user_rows),
                *ratings.columns,
                "_copy",
            )
        salted = salted.unionByName(
            salted_hot.drop("_copy").withColumn("is_hot", lit(True))
        )
    groups = numbered_groups(
        salted.withColumn("bucket", bucket).drop("_salt"),
        "bucket",
        n_buckets,
        n_buckets,
    )
    column_types = (
        {"rating": "double"}
        if merge_duplicates
        else dict(ratings.drop("user_id", "movie_id").dtypes)
    )
    return UserBuckets(
        groups, n_buckets, column_types, assign_buckets, has_hot_users, merge_duplicates
    )


def _compute_residuals(
    bucket: Bucket,
    is_test: np.ndarray,
    mu: float,
    n_i: np.ndarray,
    total: np.ndarray,
    n_rows: np.ndarray,
    settings: Sequence[IdPenalties],
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the indices of the scorable test ratings and an iterator over all ratings' residuals for each setting.

    Each movie has ``n_i`` training ratings that sum to ``total``, each weighted by ``n_rows``.
    """
    centred = bucket["rating"] - mu
    weight = n_rows[bucket.movie] * ~is_test
    support = bucket.user_sums(weight)

    def iter_residuals() -> Iterator[np.ndarray]:
        for i, (movie_lam, user_lam) in enumerate(settings):
            if i == 0 or movie_lam != settings[i - 1][0]:
                movie_residual = (
                    centred
                    - ((total - n_i * mu) / (np.maximum(n_i, 1) + movie_lam / n_rows))[
                        bucket.movie
                    ]
                )
                user_totals = bucket.user_sums(weight * movie_residual)
            yield movie_residual - (
                user_totals / (np.maximum(support, 1.0) + user_lam)
            )[bucket.user]

    return (
        np.flatnonzero(is_test & (n_i > 0)[bucket.movie] & (support > 0)[bucket.user]),
        iter_residuals(),
    )


def sum_fold_errors(
    bucket: Bucket, means: Sequence[float | None], settings: Sequence[IdPenalties]
) -> pa.Table:
    """Return the two-effect model's sum of out-of-fold squared errors per setting, as ``ERROR_SCHEMA`` rows.

    The bucket's movies hold out-of-fold rating ``counts`` and ``totals``. ``means`` has each fold's out-of-fold mean.
    """
    counts = lists_to_matrix(bucket.movies["counts"])
    totals = lists_to_matrix(bucket.movies["totals"])
    folds = bucket["fold"]
    n = 0
    errors = np.zeros(len(settings))
    unit_weights = np.ones(len(counts))
    for fold, mu in enumerate(means):
        scored_idx, residuals = _compute_residuals(
            bucket,
            folds == fold,
            mu or 0.0,
            counts[:, fold],
            totals[:, fold],
            unit_weights,
            settings,
        )
        n = n + len(scored_idx)
        errors = errors + [
            np.square(residual[scored_idx]).sum() for residual in residuals
        ]
    return pa.table(
        {
            "n": np.full(len(errors), n),
            "setting": np.arange(len(errors), dtype=np.int32),
            "error": errors,
        }
    )


def _factorize_rows(labels: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct rows of a table and each input row's index into them."""
    codes, cardinalities = zip(*map(as_codes, labels.columns), strict=True)
    _, first_idx, inverse = np.unique(
        np.ravel_multi_index(codes, cardinalities),
        return_index=True,
        return_inverse=True,
    )
    return labels.take(first_idx), inverse


def _build_sum_table(
    part: str, setting: int, sums: Sequence, **labels: pa.ChunkedArray
) -> pa.Table:
    matrix = np.column_stack(sums).astype(float)
    n = len(matrix)
    key_columns = {"part": pa.repeat(part, n), "setting": np.full(n, setting, np.int32)}
    null_labels = {
        "release_year": pa.nulls(n, pa.int32()),
        "genre": pa.nulls(n, pa.string()),
    }
    return pa.table(
        key_columns | null_labels | labels | {"sums": matrix_to_lists(matrix)}
    )


def sum_residuals(
    bucket: Bucket,
    mu: float,
    rating_settings: Sequence[IdPenalties],
    genre_settings: Sequence[IdPenalties],
) -> pa.Table:
    """Aggregate a bucket's residuals into ``SUM_SCHEMA`` rows.

    Ratings must have ``is_test``, and movies must have ``n_i, total, release_year, genres``.

    The output has three parts. ``cells`` has the ``CELL_SUMS`` per year and genre for ``genre_settings``, fitted with
    each rating counted once per genre. ``lists`` has the number of scored ratings per distinct genre list. ``ratings``
    has their count and squared error for ``rating_settings``, fitted with each rating counted once.
    """
    is_test = bucket["is_test"]
    genres = bucket.movies["genres"].combine_chunks()
    n_i, total = (bucket.movies[name].to_numpy() for name in ("n_i", "total"))
    split_genres = pc.split_pattern(genres, GENRE_SEPARATOR).fill_null(
        pa.scalar([None], pa.list_(genres.type))
    )
    movie_idx = split_genres.value_parent_indices().to_numpy()
    n_genres = split_genres.value_lengths().to_numpy()
    years = bucket.movies["release_year"].take(movie_idx)
    cells, cell_idx = _factorize_rows(
        pa.table({"release_year": years, "genre": split_genres.flatten()})
    )
    genre_lists, list_idx = _factorize_rows(pa.table({"genres": genres}))

    scored_idx, residuals = _compute_residuals(
        bucket, is_test, mu, n_i, total, n_genres, genre_settings
    )
    test_movies = bucket.movie[scored_idx]
    n_train = bucket.movie_sums(~is_test)
    tables = [
        _build_sum_table(
            "lists",
            0,
            [np.bincount(list_idx[test_movies], minlength=len(genre_lists))],
            genre=genre_lists["genres"],
        )
    ]
    for i, residual in enumerate(residuals):
        moments = [
            np.bincount(test_movies, residual[scored_idx] ** power, len(n_i))
            for power in range(3)
        ]
        by_movie = [
            n_train,
            bucket.movie_sums(residual * ~is_test),
            *moments,
            *(sums / n_genres for sums in moments),
        ]
        by_cell = [np.bincount(cell_idx, sums[movie_idx]) for sums in by_movie]
        tables.append(
            _build_sum_table(
                "cells",
                i,
                by_cell,
                release_year=cells["release_year"],
                genre=cells["genre"],
            )
        )

    _, residuals = _compute_residuals(
        bucket, is_test, mu, n_i, total, np.ones(len(n_i)), rating_settings
    )
    for i, residual in enumerate(residuals):
        tables.append(
            _build_sum_table(
                "ratings", i, [len(scored_idx), np.square(residual[scored_idx]).sum()]
            )
        )
    return pa.concat_tables(tables).combine_chunks()
