"""Exact order statistics and quantiles, computed by iterative histogram refinement instead of sorting.

Each pass counts the values in a bounded number of buckets, and the next pass subdivides only the
buckets that contain a requested rank. Only the counts are shuffled, so duplicate values add no cost.

The input has two columns: ``series``, a small integer that identifies an independent set of
values, and ``value``, a finite double or a bigint. Null values are ignored. An optional third
column, ``copies``, is a frequency weight: the number of values that each row represents.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, log1p, signum, when

from halfstar.functions.numeric import sql_number
from halfstar.sources.scratch import spill

# Logarithmic buckets per factor of e in the first pass, so the value range need not be known.
# The largest double is about e^710, which bounds the bucket count.
BUCKETS_PER_E = 32
# Later passes split a bucket into this many equal-width parts, or by value if it has at most this many values.
BUCKETS_PER_PASS = 2048
SPILLED_SHARE = 0.1


class OrderStatistic(NamedTuple):
    """The value at a 1-based rank, with the counts of values below it and equal to it."""

    rank: int
    value: float | int
    n_below: int
    n_equal: int

    @property
    def n_up_to(self) -> int:
        """The number of values less than or equal to this one."""
        return self.n_below + self.n_equal


class RankedSeries(NamedTuple):
    """The size of a series and its order statistics, in the order requested."""

    n_values: int
    statistics: list[OrderStatistic]


class _Bucket(NamedTuple):
    series: int
    low: float | int
    high: float | int
    n_below: int
    n_inside: int


def to_single_series(rows: DataFrame, column: str) -> DataFrame:
    """Convert one column to the ``series, value`` input schema, as series 0."""
    return rows.select(lit(0).alias("series"), col(column).alias("value"))


def _count_buckets(
    values: DataFrame, group: str, bucket: Column
) -> dict[int, list[tuple]]:
    """Return the ``(low, high, count)`` of each group's non-empty buckets, in ascending order."""
    count_expr = F.sum("copies") if "copies" in values.columns else F.count("*")
    bucket_counts = values.groupBy(group, bucket.alias("bucket")).agg(
        F.min("value"), F.max("value"), count_expr
    )
    buckets_by_group = defaultdict(list)
    for key, low, high, count in bucket_counts.drop("bucket").collect():
        buckets_by_group[key].append((low, high, count))
    return {key: sorted(buckets) for key, buckets in buckets_by_group.items()}


def _find_bucket_for_rank(
    series: int, rank: int, n_below: int, buckets: Iterable[tuple]
) -> _Bucket:
    for low, high, count in buckets:
        if n_below < rank <= n_below + count:
            return _Bucket(series, low, high, n_below, count)
        n_below += count
    raise ValueError(f"series {series} has no rank {rank}")


def _filter_to_buckets(values: DataFrame, buckets: Sequence[_Bucket]) -> DataFrame:
    """Filter to values within the given buckets and add the matching bucket's index as ``parent``."""
    predicates = [
        f"series = {bucket.series} AND value >= {sql_number(bucket.low)} AND value <= {sql_number(bucket.high)}"
        for bucket in buckets
    ]
    cases = " ".join(
        f"WHEN {predicate} THEN {index}" for index, predicate in enumerate(predicates)
    )
    return values.where(" OR ".join(predicates)).withColumn(
        "parent", expr(f"CASE {cases} END")
    )


def _sub_bucket_expr(buckets: Sequence[_Bucket]) -> Column:
    def lookup_by_parent(values: Iterable[float | int]) -> Column:
        return expr(f"array({', '.join(map(sql_number, values))})[parent]")

    offset = col("value") - lookup_by_parent(bucket.low for bucket in buckets)
    relative_offset = offset / lookup_by_parent(
        bucket.high - bucket.low for bucket in buckets
    )
    is_large_bucket = (
        lookup_by_parent(bucket.n_inside for bucket in buckets) > BUCKETS_PER_PASS
    )
    return when(is_large_bucket, floor(relative_offset * BUCKETS_PER_PASS)).otherwise(
        relative_offset
    )


def order_statistics(
    values: DataFrame, ranks_fn: Callable[[int], Sequence[int]]
) -> dict[int, RankedSeries]:
    """Return the values at the 1-based ranks ``ranks_fn(series_size)`` for each non-empty series."""
    value = col("value")
    values = values.where(value.isNotNull())
    log_bucket = signum(value) * ceil(
        log1p(F.abs(value.cast("double"))) * BUCKETS_PER_E
    )
    coarse_buckets = _count_buckets(values, "series", log_bucket)
    sizes = {
        series: sum(count for _, _, count in buckets)
        for series, buckets in coarse_buckets.items()
    }
    rank_buckets = {
        (series, rank): _find_bucket_for_rank(series, rank, 0, coarse_buckets[series])
        for series in sizes
        for rank in ranks_fn(sizes[series])
    }

    while unresolved := sorted(
        {bucket for bucket in rank_buckets.values() if bucket.low < bucket.high}
    ):
        candidates = _filter_to_buckets(values, unresolved)
        if any(
            BUCKETS_PER_PASS**2 < bucket.n_inside < SPILLED_SHARE * sizes[bucket.series]
            for bucket in unresolved
        ):
            # Several passes remain over a small subset, so materialise it to avoid rescanning the full input.
            values = candidates = spill(candidates)
        sub_buckets = _count_buckets(candidates, "parent", _sub_bucket_expr(unresolved))
        for (series, rank), bucket in rank_buckets.items():
            if bucket in unresolved:
                rank_buckets[series, rank] = _find_bucket_for_rank(
                    series, rank, bucket.n_below, sub_buckets[unresolved.index(bucket)]
                )

    def get_statistic(series: int, rank: int) -> OrderStatistic:
        bucket = rank_buckets[series, rank]
        return OrderStatistic(rank, bucket.low, bucket.n_below, bucket.n_inside)

    return {
        series: RankedSeries(n, [get_statistic(series, rank) for rank in ranks_fn(n)])
        for series, n in sizes.items()
    }


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[float]
) -> dict[int, list[float]]:
    """Return the quantiles of each non-empty series, linearly interpolated at position ``1 + p * (n - 1)``."""

    def get_positions(n: int) -> list[float]:
        return [1 + probability * (n - 1) for probability in probabilities]

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(n)
            for round_fn in (math.floor, math.ceil)
        ]

    quantiles = {}
    for series, (n, statistics) in order_statistics(values, get_adjacent_ranks).items():
        value_by_rank = {statistic.rank: statistic.value for statistic in statistics}
        quantiles[series] = [
            value_by_rank[math.floor(position)]
            + position
            % 1
            * (value_by_rank[math.ceil(position)] - value_by_rank[math.floor(position)])
            for position in get_positions(n)
        ]
    return quantiles
