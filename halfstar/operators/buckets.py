"""Ratings bucketed by user, so that movie and user tables can be joined without shuffling the ratings.

Joining a large movie table and then grouping by user shuffles every rating twice, the second time with its movie's
columns. Here a movie row is sent once to each bucket that rates it, and a user row to that user's bucket.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.arrow import matrix_to_lists, lists_to_matrix
from halfstar.operators.profile import sum_by
from halfstar.sources.scratch import checkpoint

# Maximum number of ratings per stored row and per output batch.
SLICE_ROWS = 65_536
ID_TYPES = {"user_ids": "bigint", "movie_ids": "bigint", "user": "int", "movie": "int"}


def _pack_bucket(
    ratings: pa.Table, columns: Sequence[str], merge_duplicates: bool
) -> pa.StructArray:
    """Pack a bucket's ratings into array slices, sorted by user with hot users first."""
    if merge_duplicates:
        pairs = ratings.group_by(
            [name for name in ratings.column_names if name not in columns],
            use_threads=False,
        )
        means = pairs.aggregate([(name, "mean") for name in columns])
        ratings = means.rename_columns({f"{name}_mean": name for name in columns})
    hot_ids = pc.unique(ratings["user_id"].filter(ratings["is_hot"])).sort()
    user_ids = pc.unique(
        pa.concat_arrays([hot_ids, pc.unique(ratings["user_id"]).sort()])
    )
    movie_ids = pc.unique(ratings["movie_id"]).sort()
    user_idx = pc.index_in(ratings["user_id"], user_ids)
    movie_idx = pc.index_in(ratings["movie_id"], movie_ids)
    order = np.argsort(
        user_idx.to_numpy().astype(np.int64) * len(movie_ids) + movie_idx.to_numpy()
    )
    rating_columns = {"user": user_idx, "movie": movie_idx} | {
        name: ratings[name] for name in columns
    }
    arrays = {"user_ids": user_ids, "movie_ids": movie_ids}
    arrays |= {
        name: values.take(order).combine_chunks()
        for name, values in rating_columns.items()
    }

    offsets = np.arange(0, len(ratings) + SLICE_ROWS, SLICE_ROWS, dtype=np.int32)
    starts = offsets[:-1]
    metadata = {"first": starts, "n_hot": np.full_like(starts, len(hot_ids))}
    slices = {
        name: pa.ListArray.from_arrays(np.minimum(offsets, len(arr)), arr)
        for name, arr in arrays.items()
    }
    return pa.record_batch(metadata | slices).to_struct_array()


def _align_to_ids(table: pa.Table, key: str, ids: pa.Array) -> pa.Table:
    """Return the table's row for each id, or an all-null row if the id is missing."""
    return table.take(pc.index_in(ids, table[key].combine_chunks()))


class Bucket:
    """A task-local view of one bucket. ``bucket[name]`` returns a column of its ratings.

    ``user`` and ``movie`` hold each rating's index into ``user_ids`` and ``movie_ids``, and therefore into the
    ``users`` and ``movies`` tables. Ratings are sorted by ``user``. The first ``n_hot`` users span multiple buckets.
    """

    def __init__(self, slices: pa.Table, side_inputs: pa.Table):
        self._slices = slices.sort_by("first")
        self._sent = side_inputs
        self.number = slices["bucket"][0].as_py()
        self.n_hot = slices["n_hot"][0].as_py()
        self.user_ids, self.movie_ids = self.column("user_ids"), self.column(
            "movie_ids"
        )
        self.user, self.movie = self["user"].astype(np.intp), self["movie"].astype(
            np.intp
        )
        self.hot_sums = np.empty((self.n_hot, 0))
        self._totals = None
        if self.n_hot and "_totals" in side_inputs.column_names:
            self._totals = lists_to_matrix(
                _align_to_ids(
                    self.part("totals"), "user_id", self.user_ids[: self.n_hot]
                )["_totals"]
            )

    def part(self, name: str) -> pa.Table:
        """Return this bucket's rows of the named side input, in no particular order."""
        return (
            self._sent.filter(pc.field("_part") == name)
            if "_part" in self._sent.column_names
            else self._sent
        )

    @cached_property
    def movies(self) -> pa.Table:
        """The rows of the movie table, aligned with ``movie_ids``."""
        return _align_to_ids(self.part("movies"), "movie_id", self.movie_ids)

    @property
    def users(self) -> pa.Table:
        """The rows of the user table, aligned with ``user_ids``."""
        return _align_to_ids(self.part("users"), "user_id", self.user_ids)

    def column(self, name: str) -> pa.Array:
        """Return a ratings column as an Arrow array, preserving nulls."""
        return self._slices[name].combine_chunks().flatten()

    def __getitem__(self, name: str) -> np.ndarray:
        return self.column(name).to_numpy(zero_copy_only=False)

    def completed(self, sums: np.ndarray) -> np.ndarray:
        """Replace hot users' partial sums with their totals across buckets. ``sums`` starts at the first user.

        Every bucket must request the same sums in the same order, and no sum may depend on an earlier total.
        """
        partial_sums = sums.reshape(len(sums), -1)[: self.n_hot]
        start = self.hot_sums.shape[1]
        self.hot_sums = np.hstack([self.hot_sums, partial_sums])
        if self._totals is not None:
            partial_sums[:] = self._totals[:, start : self.hot_sums.shape[1]]
        return sums

    def user_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-rating values by user across all buckets; see ``completed``."""
        return self.completed(np.bincount(self.user, values, len(self.user_ids)))

    def movie_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-rating values by movie within this bucket."""
        return np.bincount(self.movie, values, len(self.movie_ids))


class UserBuckets(AbstractContextManager):
    """Cached ratings with one partition per bucket. Exiting the ``with`` block unpersists the cache.

    ``grouped`` has ``bucket, user_id, movie_id, is_hot`` plus ``columns``, a mapping of column names to types.
    ``route_users`` replicates each row of a user table for every ``bucket`` that may hold that user. With
    ``merge_duplicates``, a bucket keeps one row per user and movie, averaging the ``columns``.
    """

    def __init__(
        self,
        grouped: GroupedData,
        n_buckets: int,
        columns: dict[str, str],
        route_users: Callable[[DataFrame], DataFrame],
        has_hot_users: bool,
        merge_duplicates: bool = False,
    ):
        self.n_buckets = n_buckets
        self._columns = columns
        self._address = route_users
        self._has_hot_users = has_hot_users
        array_fields = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in (ID_TYPES | columns).items()
        )
        input_columns = ["user_id", "movie_id", "is_hot", *columns]

        @arrow_udf(f"array<struct<first int, n_hot int, {array_fields}>>")
        def pack(*values: pa.Array) -> pa.Scalar:
            slices = _pack_bucket(
                pa.table(list(values), names=input_columns), columns, merge_duplicates
            )
            return pa.ListArray.from_arrays([0, len(slices)], slices)[0]

        # Unlike a grouped map, an aggregate preserves partitioning, so the slices need no extra shuffle.
        packed = grouped.agg(pack(*input_columns).alias("slices")).select(
            "bucket", inline("slices")
        )
        # Make the plan unique: identical plans share a cache, which one fit could unpersist while another uses it.
        self._slices = packed.withColumn("_owner", lit(uuid4().hex)).persist()
        # Building the routes also materializes the cache, so the planner knows its partitioning.
        movie_buckets = self._slices.select(
            "bucket", explode("movie_ids").alias("movie_id")
        ).repartition("movie_id")
        self._routes = checkpoint(
            movie_buckets.groupBy("movie_id").agg(
                collect_list("bucket").alias("buckets")
            )
        )

    def _run(
        self,
        tables: dict[str, DataFrame],
        func: Callable[[Bucket], pa.Table],
        schema: str,
    ) -> DataFrame:
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def process_bucket(slices: pa.Table, side_inputs: pa.Table) -> pa.Table:
            result = func(Bucket(slices, side_inputs)) if len(slices) else empty_result
            return pa.Table.from_batches(result.to_batches(SLICE_ROWS), result.schema)

        combined, *others = (
            df.withColumn("_part", lit(name)) for name, df in tables.items()
        )
        for df in others:
            combined = combined.unionByName(df, allowMissingColumns=True)
        combined = (combined if others else combined.drop("_part")).withColumnRenamed(
            "bucket", "_to"
        )
        grouped_inputs = combined.repartitionById(self.n_buckets, "_to").groupBy("_to")
        return (
            self._slices.groupBy("bucket")
            .cogroup(grouped_inputs)
            .applyInArrow(process_bucket, schema)
        )

    def _hot_totals(
        self, tables: dict[str, DataFrame], func: Callable[[Bucket], pa.Table]
    ) -> DataFrame:
        """Return ``user_id, _totals``: hot users' totals for every sum that ``func`` passes to ``completed``."""

        def compute_partial_sums(bucket: Bucket) -> pa.Table:
            if bucket.n_hot:
                func(bucket)
            return pa.table(
                {
                    "user_id": bucket.user_ids[: bucket.n_hot],
                    "sums": matrix_to_lists(bucket.hot_sums),
                }
            )

        partial_sums = self._run(
            tables, compute_partial_sums, "user_id bigint, sums array<double>"
        )
        partial_sums = partial_sums.select("user_id", posexplode("sums"))
        totals = (
            partial_sums.groupBy("user_id", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("user_id")
        )
        return checkpoint(
            totals.agg(
                expr("sort_array(collect_list(struct(pos, total))).total AS _totals")
            )
        )

    def _routed(self, movies: DataFrame) -> dict[str, DataFrame]:
        routed = movies.join(self._routes.hint("merge"), "movie_id")
        return {
            "movies": routed.select(*movies.columns, explode("buckets").alias("bucket"))
        }

    def scan(self, func: Callable[[Bucket], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each bucket's ratings, with no side inputs."""
        return self._slices.groupBy("bucket").applyInArrow(
            lambda slices: func(Bucket(slices, pa.table({}))), schema
        )

    def deliver(
        self,
        tables: dict[str, DataFrame],
        func: Callable[[Bucket], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bucket, with named side inputs routed by their ``bucket`` column."""
        if self._has_hot_users:
            tables = tables | {"totals": self._address(self._hot_totals(tables, func))}
        return self._run(tables, func, schema)

    def apply(
        self, movies: DataFrame, func: Callable[[Bucket], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each bucket, with ``movies`` (at most one row per ``movie_id``) as a side input."""
        return self.deliver(self._routed(movies), func, schema)

    def per_user(
        self, movies: DataFrame, func: Callable[[Bucket], pa.Table], schema: str
    ) -> DataFrame:
        """Like ``apply``, for a ``func`` that returns one row per ``user_id``. Hot users' rows are deduplicated."""
        result = self.apply(movies, func, schema)
        return result.dropDuplicates(["user_id"]) if self._has_hot_users else result

    def pair_means(
        self, movies: DataFrame, value_func: Callable[[Bucket], np.ndarray]
    ) -> DataFrame:
        """Return ``user_id, movie_id, value``: each pair's mean of the per-rating values from ``value_func``."""

        def sum_by_pair(bucket: Bucket) -> pa.Table:
            starts = np.flatnonzero(
                np.diff(bucket.user, prepend=-1) | np.diff(bucket.movie, prepend=-1)
            )
            ids = bucket.user_ids.take(bucket.user[starts]), bucket.movie_ids.take(
                bucket.movie[starts]
            )
            aggregates = np.diff(starts, append=len(bucket.user)), np.add.reduceat(
                value_func(bucket), starts
            )
            return pa.table(
                [*ids, *aggregates], names=["user_id", "movie_id", "n", "total"]
            )

        pairs = self.apply(
            movies,
            sum_by_pair,
            "user_id bigint, movie_id bigint, n bigint, total double",
        )
        if self._has_hot_users:
            pairs = sum_by(
                pairs.repartition(self.n_buckets, "user_id", "movie_id"),
                "user_id",
                "movie_id",
            )
        return pairs.selectExpr("user_id", "movie_id", "total / n AS value")

    def attach(
        self, movies: DataFrame | None = None, users: DataFrame | None = None
    ) -> DataFrame:
        """Left-join tables that are unique on ``movie_id`` and on ``user_id``, without shuffling the ratings."""
        movies = self._routes.select("movie_id").limit(0) if movies is None else movies
        tables = self._routed(movies)
        rating_types = self._columns
        movie_types = dict(movies.drop("movie_id").dtypes)
        user_types = {} if users is None else dict(users.drop("user_id").dtypes)
        if user_types:
            tables["users"] = self._address(users)

        def join_bucket(bucket: Bucket) -> pa.Table:
            columns = [
                bucket.user_ids.take(bucket.user),
                bucket.movie_ids.take(bucket.movie),
                *map(bucket.column, rating_types),
            ]
            columns += [
                column.take(bucket.movie)
                for column in bucket.movies.select(list(movie_types)).columns
            ]
            columns += (
                bucket.users.select(list(user_types)).take(bucket.user).columns
                if user_types
                else []
            )
            return pa.table(columns, names=list(output_types))

        output_types = (
            {"user_id": "bigint", "movie_id": "bigint"}
            | rating_types
            | movie_types
            | user_types
        )
        return self._run(
            tables,
            join_bucket,
            ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
        )

    def __exit__(self, *exc_info) -> None:
        self._slices.unpersist()
