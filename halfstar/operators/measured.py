"""DataFrames whose size is measured from the data rather than estimated from the query plan."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from halfstar.session import get_broadcast_limit, get_shuffle_partitions
from halfstar.sources.scratch import checkpoint

WORD_BYTES = 8
# Use a shuffle hash join up to this size per partition, and a sort-merge join above it.
HASH_JOIN_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count, in-memory size and any aggregates computed in the same pass."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast limit."""
        return self.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def strategy(self) -> str:
        """The cheapest join strategy that the measured size allows."""
        if self.fits_broadcast:
            return "broadcast"
        partition_bytes = self.n_bytes / get_shuffle_partitions(self.rows.sparkSession)
        return "shuffle_hash" if partition_bytes <= HASH_JOIN_BYTES else "merge"

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with its join strategy hint. Sufficient when the other side of the join has no hot keys."""
        return self.rows.hint(self.strategy)

    def select(self, *columns: str, **new_columns: Column) -> "Measured":
        """Select ``columns`` and add fixed-width ``new_columns``. The size remains an upper bound."""
        rows = self.rows.select(
            *columns, *(column.alias(name) for name, column in new_columns.items())
        )
        delta_bytes = (
            (len(columns) + len(new_columns) - len(self.rows.columns))
            * WORD_BYTES
            * self.n_rows
        )
        return replace(self, rows=rows, n_bytes=self.n_bytes + delta_bytes)

    def one_for_one(self, df: DataFrame) -> "Measured":
        """Derive the size of ``df`` without evaluating it. It must have fixed-width columns and the same row count."""
        return replace(
            self, rows=df, n_bytes=(len(df.columns) + 1) * WORD_BYTES * self.n_rows
        )

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with all columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*names))

    def where(self, condition: Column, n_rows: int) -> "Measured":
        """Filter by ``condition``, given the known number of matching rows, ``n_rows``."""
        removed_bytes = (
            (len(self.rows.columns) + 1) * WORD_BYTES * (self.n_rows - n_rows)
        )
        return replace(
            self,
            rows=self.rows.where(condition),
            n_rows=n_rows,
            n_bytes=self.n_bytes - removed_bytes,
        )


def _value_size_sql(column: StructField) -> str:
    """Return a SQL expression for the size in bytes of one value in Spark's row format."""
    dtype = column.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        return f"coalesce(octet_length(`{column.name}`), 0) + {2 * WORD_BYTES}"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"(coalesce(array_size(`{column.name}`), 0) + 3) * {WORD_BYTES + 1}"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StringType):
        merge_sql = f"(total, text) -> total + coalesce(octet_length(text), 0) + {2 * WORD_BYTES}"
        return f"coalesce(aggregate(`{column.name}`, 0L, {merge_sql}), 0) + {3 * WORD_BYTES}"
    if isinstance(dtype, AtomicType):
        return str(WORD_BYTES)
    raise TypeError(
        f"cannot measure column {column.name} of type {dtype.simpleString()}"
    )


def _build_metric_columns(
    rows: DataFrame, totals: Mapping[str, Column]
) -> list[Column]:
    row_bytes = " + ".join([str(WORD_BYTES), *map(_value_size_sql, rows.schema)])
    size_metrics = [
        expr("count(*) AS n_rows"),
        expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
    ]
    return size_metrics + [total.alias(name) for name, total in totals.items()]


def _to_measured(rows: DataFrame, metrics: dict) -> Measured:
    return Measured(rows, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics)


def checkpoint_and_measure(rows: DataFrame, **totals: Column) -> Measured:
    """Checkpoint a DataFrame, computing its size and the given aggregates in the same pass.

    The metrics are observed in the job's last stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *_build_metric_columns(rows, totals))
    )
    return _to_measured(checkpointed, dict(observation.get))


def measure_in_place(rows: DataFrame, **totals: Column) -> Measured:
    """Like ``checkpoint_and_measure``, for data that is already materialized and needs no checkpoint."""
    return _to_measured(
        rows, rows.agg(*_build_metric_columns(rows, totals)).first().asDict()
    )
