"""Top-k selection, ranking and running aggregates that avoid moving a large table into a single partition."""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    least,
    lit,
    size,
    spark_partition_id,
)

from halfstar.operators.measured import checkpoint_and_measure
from halfstar.sources.scratch import checkpoint

Order = Sequence[Column | str]

# Tables with a measured size at or below this threshold are not worth range partitioning.
SINGLE_RANGE_BYTES = 2**20


def get_top_k(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, with their row number in ``place``. Each partition emits only its local top ``k``."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def get_top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so even a heavily
    skewed group shuffles at most ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)


def get_top_k_with_ties(rows: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by descending ``score_col``, including ties. Tied rows share a rank in ``place``."""
    top_scores = (
        rows.select(score_col)
        .orderBy(desc(score_col))
        .limit(k)
        .agg(collect_list(score_col))
    )
    n_higher = size(F.filter("_leaders", lambda top_score: top_score > col(score_col)))
    ranked = rows.withColumn("_leaders", top_scores.scalar()).withColumn(
        "place", n_higher + 1
    )
    return ranked.where(col("place") <= k).drop("_leaders")


class RunningAggregate(NamedTuple):
    """An aggregate over the current and all preceding rows, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a cumulative sum. Summing the constant 1 gives the row number."""
    return RunningAggregate(value, F.sum, add)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a cumulative minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    order: Order,
    by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates in the given order, over the whole table or per non-null grouping key ``by``.

    The table is range partitioned in that order. Each partition is aggregated independently, then combined
    with the aggregate of the preceding partitions, from an offset table with one row per partition and key.
    Range boundaries are sampled, so the checkpoint is required for both passes to see the same partitions.
    """
    measured = checkpoint_and_measure(rows)
    if measured.n_bytes <= SINGLE_RANGE_BYTES:
        running_window = (
            Window.partitionBy(*by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return measured.rows.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, (value, aggregate, _) in aggregates.items()
            }
        )

    partitioned = measured.rows.repartitionByRange(*by, *order)
    ranges = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    offset_cols, result_cols = [], []
    for name, (value, aggregate, combine) in aggregates.items():
        offset_cols.append(
            aggregate(aggregate(value)).over(preceding_window).alias(f"_start_{name}")
        )
        offset = col(f"_start_{name}")
        local_agg = aggregate(value).over(running_window)
        result_cols.append(
            coalesce(combine(offset, local_agg), offset, local_agg).alias(name)
        )
    range_offsets = ranges.groupBy("_range", *by).agg(*offset_cols)
    range_offsets = (
        checkpoint_and_measure(range_offsets).join_side
        if by
        else broadcast(range_offsets)
    )
    return ranges.join(range_offsets, ["_range", *by]).select(
        *rows.columns, *result_cols
    )


def with_row_number(rows: DataFrame, order: Order) -> DataFrame:
    """Add a global 1-based row number in the given order, as the bigint column ``place``."""
    return with_running_aggregates(rows, order, place=running_sum(lit(1)))
