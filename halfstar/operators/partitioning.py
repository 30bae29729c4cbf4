"""Partitioning helpers that balance expensive work across tasks."""

import math

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import spill

MAX_INT32 = 2**31 - 1
MAX_SKETCH_COPIES = 16_384
# Number of narrow rows that a single task can sort or group in memory.
TASK_ROWS = 1_000_000


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits before expensive per-row work. Large scans are unchanged."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and limits each task to about ``TASK_ROWS`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / TASK_ROWS))


def repartition_by_size(
    rows: DataFrame, *keys: str, n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size. Runs a count unless ``n_rows`` is given.

    Use this before a sort, or an aggregation with nearly as many groups as rows. Otherwise, the operation would hold
    a whole input split or shuffle partition in memory while barely reducing the number of shuffled rows.
    """
    return rows.repartition(
        get_task_count(rows.sparkSession, rows.count() if n_rows is None else n_rows),
        *keys,
    )


def coalesce_for_sketches(rows: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, because a single task merges the sketches of all partitions."""
    return rows.coalesce(MAX_SKETCH_COPIES)


def round_to_core_multiple(spark: SparkSession, target: float) -> int:
    """Round ``target`` to the nearest positive multiple of the cluster's core count, to avoid idle cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, round(target / cores))


def numbered_groups(
    rows: DataFrame, number: str, n_groups: int, n_tasks: int | None = None
) -> GroupedData:
    """Group by the zero-based group id column ``number``, assigning groups to tasks round-robin.

    Use this for groups that are cheap to shuffle but expensive to process. Adaptive query execution would coalesce
    them into a few tasks, and hash partitioning is balanced only with very many groups. Each task sorts all its
    groups, so for large groups set ``n_tasks`` above the session's shuffle partition count.
    """
    n_tasks = max(
        1, min(n_groups, n_tasks or get_shuffle_partitions(rows.sparkSession))
    )
    if n_groups > MAX_INT32:
        return rows.repartition(n_tasks, number).groupBy(number)
    return (
        rows.withColumn(number, col(number).cast("int"))
        .repartitionById(n_tasks, number)
        .groupBy(number)
    )
