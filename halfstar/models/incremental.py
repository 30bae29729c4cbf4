"""A persisted two-effect model whose incremental updates are equivalent to a full refit.

Every new rating changes ``mu`` and therefore every effect. However, a movie effect is linear in ``mu``::

    mu + b_i = level + mu * pull,  level = total / (n + penalty),  pull = penalty / (n + penalty)

Here ``level`` is the intercept and ``pull`` is the shrinkage factor. Each user therefore needs only the
sums of ``excess = rating - level`` and of ``pull`` over their ratings. These do not depend on ``mu``,
and a batch changes them only through the movies rated in that batch.
"""

from collections.abc import Container
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from halfstar.functions.hashing import hash_bucket
from halfstar.functions.numeric import double
from halfstar.models.movie_user import (
    DEFAULT_PENALTY,
    movie_totals,
    regularized_movie_effect,
    stack_effects,
)
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import checkpoint_and_measure, measure_in_place
from halfstar.operators.profile import compute_pair_totals, sum_by
from halfstar.session import run_concurrently
from halfstar.sources.files import list_entry_numbers
from halfstar.sources.scratch import checkpoint, create_literal_table
from halfstar.sources.store import (
    get_current_version_dir,
    list_partition_dirs,
    read_folders,
    read_table,
    write_parts,
    write_table,
)
from halfstar.sources.tables import filter_finite_ratings

STATE_SCHEMAS = {
    "events": "event_id bigint",
    "pairs": "user_id bigint, movie_id bigint, n_ratings bigint, total double",
    "movies": "movie_id bigint, n_ratings bigint, total double",
    "users": "user_id bigint, n_ratings bigint, excess double, pull double",
}
HISTORY_ORDER = {"events": ["event_id"], "pairs": ["movie_id", "user_id"]}
# Maximum number of affected movie IDs to push down to the scan as an IN filter.
MAX_LISTED_MOVIES = 500


@dataclass(frozen=True)
class IncrementalModel:
    """Model state under ``path``, one directory per step. ``penalty`` and ``n_parts`` must not change between steps.

    Each step writes its new ``events`` and ``pairs`` and the updated ``movies`` and ``users``. It is
    committed only once ``users`` is fully written. Events and pairs are hashed by event or movie ID
    into ``n_parts`` partitions and sorted within each. A batch reads only the affected partitions, and
    file statistics let it skip older events and, for a small batch, unaffected movies.
    """

    spark: SparkSession
    path: str
    penalty: float = DEFAULT_PENALTY
    n_parts: int = 32

    def _table(self, step: int, table_name: str) -> str:
        return f"{self.path}/step{step}/{table_name}"

    def _steps(self) -> list[int]:
        started_steps = list_entry_numbers(self.spark, self.path, "step")
        return [
            step
            for step in started_steps
            if get_current_version_dir(self.spark, self._table(step, "users"))
        ]

    def _last_step(self) -> int:
        if not (steps := self._steps()):
            raise FileNotFoundError(f"no model has been started in {self.path}")
        return steps[-1]

    def _read(self, step: int, table_name: str) -> DataFrame:
        return read_table(
            self.spark, self._table(step, table_name), STATE_SCHEMAS[table_name]
        )

    def _part(self, table_name: str) -> Column:
        return hash_bucket(self.n_parts, HISTORY_ORDER[table_name][0])

    def _history(self, table_name: str, parts: Container[int]) -> DataFrame:
        """Read the given partitions of ``events`` or ``pairs`` across all committed steps."""
        version_dirs = (
            get_current_version_dir(self.spark, self._table(step, table_name))
            for step in self._steps()
        )
        partition_dirs = [
            path
            for version_dir in version_dirs
            for path in list_partition_dirs(self.spark, version_dir, parts)
        ]
        return read_folders(self.spark, partition_dirs, STATE_SCHEMAS[table_name])

    def _level_and_pull(
        self, n_ratings: str = "n_ratings", total: str = "total"
    ) -> tuple[Column, Column]:
        denominator = expr(n_ratings) + self.penalty
        return expr(total) / denominator, self.penalty / denominator

    def _store(
        self,
        step: int,
        events: DataFrame,
        ratings: DataFrame,
        movies: DataFrame,
        users: DataFrame,
    ) -> None:
        """Write a step. The ``movies`` totals must already include its ``ratings``; the ``users`` sums must not."""
        increments = {
            "events": events,
            "pairs": (pairs := checkpoint(compute_pair_totals(ratings))),
        }
        writes = (
            partial(
                write_parts,
                df,
                self._table(step, table_name),
                self._part(table_name),
                *HISTORY_ORDER[table_name],
            )
            for table_name, df in increments.items()
        )
        movies, *_ = run_concurrently(
            self.spark,
            partial(write_table, movies, self._table(step, "movies")),
            *writes,
        )
        intercept, shrinkage = self._level_and_pull()
        user_deltas = attach(
            pairs,
            measure_in_place(movies).select(
                "movie_id", level=intercept, pull=shrinkage
            ),
            "movie_id",
        )
        user_deltas = user_deltas.selectExpr(
            "user_id", "n_ratings", "total - n_ratings * level", "n_ratings * pull"
        )
        write_table(
            sum_by(users.union(user_deltas), "user_id"), self._table(step, "users")
        )

    def _corrections(self, movies: DataFrame, batch_totals: DataFrame) -> DataFrame:
        """Compute adjustments to the per-user sums for previously rated movies whose totals have changed."""
        old_intercept, old_shrinkage = self._level_and_pull()
        intercept, shrinkage = self._level_and_pull(
            "n_ratings + n_added", "total + added"
        )
        affected_movies = movies.join(
            batch_totals.toDF("movie_id", "n_added", "added"), "movie_id"
        )
        deltas = affected_movies.select(
            "movie_id",
            (intercept - old_intercept).alias("level"),
            (shrinkage - old_shrinkage).alias("pull"),
        )
        deltas = checkpoint_and_measure(deltas, parts=collect_set(self._part("pairs")))
        pairs = self._history("pairs", set(deltas.totals["parts"]))
        if deltas.n_rows <= MAX_LISTED_MOVIES:
            pairs = pairs.where(
                col("movie_id").isin([row.movie_id for row in deltas.rows.collect()])
            )
        affected_pairs = attach(
            pairs, deltas, HotKeys(movies, "movie_id", counted_by="n_ratings")
        )
        return affected_pairs.selectExpr(
            "user_id", "0L", "-n_ratings * level", "n_ratings * pull"
        )

    def start(self, ratings: DataFrame) -> None:
        """Initialize the state from existing ratings. Does nothing if a model is already stored."""
        if not self._steps():
            empty_events, empty_users = (
                create_literal_table(self.spark, [], STATE_SCHEMAS[table_name])
                for table_name in ("events", "users")
            )
            self._store(0, empty_events, ratings, movie_totals(ratings), empty_users)

    def apply(self, events: DataFrame) -> None:
        """Apply a batch of feed events, skipping any that were already processed."""
        last_step = self._last_step()
        deduplicated = (
            filter_finite_ratings(events)
            .select("event_id", "user_id", "movie_id", "rating")
            .distinct()
        )
        batch = checkpoint_and_measure(
            deduplicated,
            parts=collect_set(self._part("events")),
            first=F.min("event_id"),
        )
        processed_ids = self._history("events", set(batch.totals["parts"])).where(
            col("event_id") >= batch.totals["first"]
        )
        duplicate_ids = attach(
            processed_ids,
            batch.select("event_id"),
            HotKeys(batch.rows, "event_id"),
            "left_semi",
        )
        new_events = checkpoint_and_measure(
            batch.rows.join(duplicate_ids, "event_id", "left_anti")
        )
        if new_events.n_rows:
            old_movies = self._read(last_step, "movies")
            batch_totals = movie_totals(new_events.rows)
            movies = sum_by(old_movies.union(batch_totals), "movie_id")
            users = self._read(last_step, "users").union(
                self._corrections(old_movies, batch_totals)
            )
            self._store(
                last_step + 1,
                new_events.rows.select("event_id"),
                new_events.rows,
                movies,
                users,
            )

    def effect_table(self) -> DataFrame:
        """Return the current effects as ``term, entity_id, n_rows, effect``."""
        last_step = self._last_step()
        movies = self._read(last_step, "movies")
        users = self._read(last_step, "users")
        mu = movies.agg(F.sum("total") / F.sum("n_ratings")).first()[0]
        b_u = (col("excess") - double(mu) * col("pull")) / (
            col("n_ratings") + self.penalty
        )
        return stack_effects(
            movies.withColumns(
                {
                    "n_i": col("n_ratings"),
                    "b_i": regularized_movie_effect(mu, self.penalty),
                }
            ),
            users.withColumns({"n_u": col("n_ratings"), "b_u": b_u}),
        )
