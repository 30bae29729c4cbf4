"""Repeated scatter-gather of one value per movie to and from the user buckets, without shuffling ids.

With long-tailed data, a bucket has nearly as many movies as ratings, so sending a row per movie would cost as much as
shuffling the ratings. Instead, each movie shard caches which of its movies each bucket rates. A shard and a bucket
then exchange a single block of values, aligned with those ids.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halfstar.operators.buckets import Bucket, UserBuckets

# Lehmer generator constants, giving a hash that Spark and NumPy compute identically and without overflow.
MODULUS, MULTIPLIER = 2**31 - 1, 48_271
BLOCK_SCHEMA = "shard int, bucket int, block array<{0}>"


def _get_shard_id(movie_ids: Column | np.ndarray, n_shards: int) -> Column | np.ndarray:
    return (movie_ids % MODULUS + MODULUS) * MULTIPLIER % MODULUS % n_shards


def _pack_blocks(bucket: Bucket, values: np.ndarray, n_shards: int) -> pa.Table:
    """Pack a bucket's per-movie values into one ``BLOCK_SCHEMA`` row per shard."""
    shard_ids = _get_shard_id(bucket.movie_ids.to_numpy(), n_shards).astype(np.int32)
    shards, sizes = np.unique(shard_ids, return_counts=True)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    blocks = pa.ListArray.from_arrays(
        offsets, values[np.argsort(shard_ids, kind="stable")]
    )
    return pa.table(
        {
            "shard": shards,
            "bucket": np.full_like(shards, bucket.number),
            "block": blocks,
        }
    )


def _unpack_blocks(bucket: Bucket, n_shards: int) -> np.ndarray:
    """Unpack the blocks sent to a bucket into an array aligned with its ``movie_ids``."""
    order = np.argsort(
        _get_shard_id(bucket.movie_ids.to_numpy(), n_shards), kind="stable"
    )
    values = np.empty(len(order))
    values[order] = (
        bucket.part("blocks")
        .sort_by("shard")["block"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return values


def _scatter_to_buckets(routes: pa.Table, movies: pa.Table) -> pa.Table:
    ids = routes["block"].combine_chunks()
    values = (
        movies["value"]
        .combine_chunks()
        .take(pc.index_in(ids.flatten(), movies["movie_id"].combine_chunks()))
    )
    offsets = np.append(0, np.cumsum(ids.value_lengths())).astype(np.int32)
    return routes.select(["shard", "bucket"]).append_column(
        "block", pa.ListArray.from_arrays(offsets, values)
    )


def _sum_by_movie(routes: pa.Table, answers: pa.Table) -> pa.Table:
    ids, values = (
        table.sort_by("bucket")["block"].combine_chunks().flatten()
        for table in (routes, answers)
    )
    encoded_ids = ids.dictionary_encode()
    return pa.table(
        {
            "movie_id": encoded_ids.dictionary,
            "total": np.bincount(encoded_ids.indices, values),
        }
    )


class MovieShards(AbstractContextManager):
    """Each bucket's movie ids, cached in ``n_buckets`` shards. Exiting the ``with`` block unpersists the cache."""

    def __init__(self, buckets: UserBuckets):
        self._buckets = buckets
        n_shards = buckets.n_buckets
        ids = buckets.scan(
            lambda bucket: _pack_blocks(bucket, bucket.movie_ids.to_numpy(), n_shards),
            BLOCK_SCHEMA.format("bigint"),
        )
        self._routes = ids.repartitionById(n_shards, "shard").persist()
        # Materialize the cache so that the planner knows its partitioning.
        self._routes.count()

    def _meet(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        partitioned = df.withColumnRenamed("shard", "_to").repartitionById(
            self._buckets.n_buckets, "_to"
        )
        return (
            self._routes.groupBy("shard")
            .cogroup(partitioned.groupBy("_to"))
            .applyInArrow(func, schema)
        )

    def totals(
        self,
        movies: DataFrame,
        column: str,
        func: Callable[[Bucket, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Apply ``func`` to the ``column`` values of each bucket's movies and sum the results as ``movie_id, total``.

        ``movies`` has one row per rated movie. The input and output arrays are aligned with the bucket's ``movie_ids``.
        """
        n_shards = self._buckets.n_buckets
        schema = BLOCK_SCHEMA.format("double")

        def process_bucket(bucket: Bucket) -> pa.Table:
            return _pack_blocks(
                bucket, func(bucket, _unpack_blocks(bucket, n_shards)), n_shards
            )

        values = movies.selectExpr(
            "bigint(movie_id) AS movie_id", f"double({column}) AS value"
        )
        values = values.withColumn(
            "shard", _get_shard_id(col("movie_id"), n_shards).cast("int")
        )
        partials = self._buckets.deliver(
            {"blocks": self._meet(values, _scatter_to_buckets, schema)},
            process_bucket,
            schema,
        )
        return self._meet(partials, _sum_by_movie, "movie_id bigint, total double")

    def __exit__(self, *exc_info) -> None:
        self._routes.unpersist()
