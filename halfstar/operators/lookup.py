"""Skew-aware joins of a lookup table onto a much larger fact table.

Movie and user tables grow with the ratings log, so they are never assumed to be small. ``attach``
broadcasts a table if its measured size allows. Otherwise it uses a shuffle join, salting each
hot key across a number of tasks proportional to its row count.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, spark_partition_id
from pyspark.sql.types import IntegralType

from halfstar.functions.hashing import hash_bucket
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import get_shuffle_partitions

# Hot keys are salted so that this many salt groups fill an average partition.
SALTS_PER_PARTITION = 8
# If there are too few partitions for the data, still cap the rows per salt, up to a maximum number of salts.
ROWS_PER_SALT = 1_000_000
MAX_SALTS = 1_000_000


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class HotKeys:
    """The skewed keys of a fact table. They are computed lazily, only when a shuffle needs them.

    ``rows`` is the fact table, a cheaper DataFrame with the same key frequencies, or a pre-aggregated
    table with counts in the ``counted_by`` column. A key with more than ``piece_rows`` rows is considered hot.
    """

    def __init__(
        self,
        rows: DataFrame,
        *keys: str,
        counted_by: str | None = None,
        piece_rows: int = ROWS_PER_SALT,
    ):
        self.keys = keys
        self._rows = rows
        self._counted_by = counted_by
        self._piece_rows = piece_rows

    @cached_property
    def _salt_counts(self) -> Measured:
        count_col = self._counted_by or "count"
        counts = (
            self._rows if self._counted_by else self._rows.groupBy(*self.keys).count()
        )
        target_salts = SALTS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
        rows_per_salt_sql = f"greatest(least(sum({count_col}) / {target_salts}, {self._piece_rows}), sum({count_col}) / {MAX_SALTS})"
        n_salts = ceil(
            col(count_col) / counts.selectExpr(rows_per_salt_sql).scalar()
        ).cast("int")
        return checkpoint_and_measure(
            counts.select(*self.keys, n_salts.alias("_salts")).where("_salts > 1")
        )

    def count(self) -> int:
        """Return the number of hot keys. It is below ``MAX_SALTS``, so they can always be broadcast."""
        return self._salt_counts.n_rows

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        if not self.count():
            return rows.withColumn("_salts", lit(1))
        return _join(
            rows, broadcast(self._salt_counts.rows), self.keys, "left", True
        ).fillna(1, "_salts")

    def with_flag(self, facts: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key is hot."""
        return self._with_salt_count(facts).select(
            *facts.columns, (col("_salts") > 1).alias(flag_col)
        )

    def among(self, facts: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._with_salt_count(facts).where("_salts > 1").drop("_salts")

    def apart_from(self, facts: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._with_salt_count(facts).where("_salts = 1").drop("_salts")

    def with_one_salt(self, facts: DataFrame, *hash_columns: str) -> DataFrame:
        """Add a ``_salt`` column that distributes the rows of a hot key and is 0 for all other keys.

        ``hash_columns`` distinguish rows that share a key. They default to all integral columns and the
        partition id, which are stable across task retries and keep a salt group within one input split.
        """
        integral_columns = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt = hash_bucket(
            col("_salts"), *(hash_columns or [spark_partition_id(), *integral_columns])
        )
        return self._with_salt_count(facts).select(*facts.columns, salt.alias("_salt"))

    def with_every_salt(self, table: DataFrame) -> DataFrame:
        """Replicate each row for every ``_salt`` value of its key."""
        return self._with_salt_count(table).select(
            *table.columns, expr("explode(sequence(0, _salts - 1)) AS _salt")
        )

    def cluster(self, facts: DataFrame) -> DataFrame:
        """Repartition by key and salt, so each key lands in one partition, or in several if it is hot.

        Useful before an aggregation with many sums: on unclustered data, partial aggregation would
        emit nearly as many rows as the input, and much wider ones.
        """
        return self.with_one_salt(facts).repartition(
            get_shuffle_partitions(facts.sparkSession), *self.keys, "_salt"
        )


def _salted_join(
    salted: DataFrame, table: Measured, hot_keys: HotKeys, how: str, match_nulls: bool
) -> DataFrame:
    replicated = hot_keys.with_every_salt(table.rows).hint(table.strategy)
    return _join(salted, replicated, [*hot_keys.keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def attach(
    facts: DataFrame,
    table: Measured,
    on: str | Sequence[str] | HotKeys,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``table`` onto ``facts``, using a broadcast join if it fits and a salted join otherwise.

    ``on`` gives the join keys; passing ``HotKeys`` saves a scan of the facts. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``match_nulls``, keys are compared using
    null-safe equality.
    """
    hot_keys = (
        on
        if isinstance(on, HotKeys)
        else HotKeys(facts, *([on] if isinstance(on, str) else on))
    )
    if table.fits_broadcast:
        return _join(facts, table.join_side, hot_keys.keys, how, match_nulls)
    return _salted_join(
        hot_keys.with_one_salt(facts), table, hot_keys, how, match_nulls
    )


def join_movies_and_users(
    pairs: DataFrame, movies: Measured, users: Measured, how: str = "inner"
) -> DataFrame:
    """Join ``pairs`` to ``movies`` on ``movie_id`` and to ``users`` on ``user_id``."""
    return attach(
        attach(pairs, movies, "movie_id", how), users, HotKeys(pairs, "user_id"), how
    )


class KeyedFacts(AbstractContextManager):
    """A fact table that is joined on the same keys in every iteration of an algorithm.

    The facts are repartitioned and cached the first time a lookup table is too large to broadcast. After
    that, only the lookup tables are shuffled. Exiting the ``with`` block unpersists the cache.
    """

    def __init__(self, facts: DataFrame, *keys: str):
        self.hot = HotKeys(facts, *keys)
        self._facts, self._clustered = facts, None

    def attach(self, table: Measured, how: str = "inner") -> DataFrame:
        """Join ``table`` onto the facts. Equivalent to ``attach(facts, table, keys, how)``."""
        if table.fits_broadcast:
            return attach(self._facts, table, self.hot, how)
        if self._clustered is None:
            self._clustered = self.hot.cluster(self._facts).persist()
            # Materialize the cache so that the planner knows its partitioning.
            self._clustered.count()
        return _salted_join(self._clustered, table, self.hot, how, False)

    def __exit__(self, *exc_info) -> None:
        if self._clustered is not None:
            self._clustered.unpersist()
