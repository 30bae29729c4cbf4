"""Tiled nearest neighbour search, for query sets and stored vector blocks that may both be too large for one task.

A tile holds one large query group in memory and streams through one stripe of the blocks, using its current results
to prune the rest of the search. There are only as many stripes as needed to keep the cluster busy and bound each
tile's input size. Each block is replicated once per group, and each query once per stripe.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.functions.hashing import hash_bucket
from halfstar.operators.measured import Measured
from halfstar.operators.ranking import get_top_k_per_group

# Memory budget for a group's queries and results, and target size of the blocks read by one tile.
GROUP_BYTES = 2**27
STRIPE_BYTES = 2**31
# A result is an id and a distance.
RESULT_BYTES = 16


def rank_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run of equal values. The input must be sorted ascending."""
    run_starts = np.flatnonzero(np.diff(values, prepend=-1))
    return np.arange(len(values)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(values))
    )


class TopKNeighbours:
    """Running top ``k`` neighbours for each query in a tile, deduplicated by id and excluding the query's own id."""

    def __init__(self, query_ids: np.ndarray, k: int, dtype: type):
        self._query_ids, self._k = query_ids, k
        self._ids = np.zeros((len(query_ids), k), np.int64)
        self._distances = np.zeros((len(query_ids), k), dtype)
        self._counts = np.zeros(len(query_ids), np.int64)

    def kth_distance(self, queries: np.ndarray) -> np.ndarray:
        """Return the k-th neighbour's distance for each query index, or infinity if it has fewer than ``k``."""
        return np.where(
            self._counts[queries] == self._k, self._distances[queries, -1], np.inf
        )

    def _held(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, rank = np.nonzero(np.arange(self._k) < self._counts[queries, None])
        return (
            queries[row],
            self._ids[queries[row], rank],
            self._distances[queries[row], rank],
        )

    def offer(
        self, queries: np.ndarray, ids: np.ndarray, distances: np.ndarray
    ) -> None:
        """Merge candidate ids and distances into each query's top ``k``. Ties go to the smaller id."""
        cutoff = self._distances[queries, -1]
        is_closer = (distances < cutoff) | (
            (distances == cutoff) & (ids < self._ids[queries, -1])
        )
        is_accepted = (is_closer | (self._counts[queries] < self._k)) & (
            ids != self._query_ids[queries]
        )
        candidates = queries[is_accepted], ids[is_accepted], distances[is_accepted]
        queries, ids, distances = map(
            np.concatenate, zip(self._held(np.unique(candidates[0])), candidates)
        )

        by_id = np.lexsort((distances, ids, queries))
        deduplicated = by_id[
            (np.diff(queries[by_id], prepend=-1) != 0)
            | (np.diff(ids[by_id], prepend=0) != 0)
        ]
        by_distance = deduplicated[
            np.lexsort((distances[deduplicated], queries[deduplicated]))
        ]
        ranks = rank_within_runs(queries[by_distance])
        top_k = by_distance[ranks < self._k]
        ranks = ranks[ranks < self._k]
        self._ids[queries[top_k], ranks], self._distances[queries[top_k], ranks] = (
            ids[top_k],
            distances[top_k],
        )
        np.maximum.at(self._counts, queries[top_k], ranks + 1)

    def results(self) -> Iterator[pa.RecordBatch]:
        """Yield the neighbours as batches of ``query_id, vec_id, distance``."""
        for chunk in np.array_split(
            np.arange(len(self._counts)), 1 + self._ids.size // 2**18
        ):
            queries, ids, distances = self._held(chunk)
            yield pa.record_batch(
                {
                    "query_id": self._query_ids[queries],
                    "vec_id": ids,
                    "distance": distances,
                }
            )


def count_groups(n_queries: int, query_bytes: int, k: int) -> int:
    """Return the number of query groups needed for each to fit in a tile's memory budget."""
    return max(1, math.ceil((query_bytes + n_queries * k * RESULT_BYTES) / GROUP_BYTES))


def search_tiles(
    queries: DataFrame,
    blocks: DataFrame,
    n_groups: int,
    index: Measured,
    search: Callable[
        [list[pa.StructScalar], Iterator[pa.StructScalar]], TopKNeighbours
    ],
    distance_type: str,
) -> DataFrame:
    """Run ``search`` on each query group and block stripe, returning ``query_id, vec_id, distance``.

    Each row of ``queries`` and ``blocks`` packs many vectors, with their ``ids``, their ``width``, and the ``group``
    they belong or are routed to. Only rows of equal width are compared. ``index`` holds the unreplicated blocks.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    n_stripes = math.ceil(
        max(1, min(cores / n_groups, index.n_rows), index.n_bytes / STRIPE_BYTES)
    )
    query_rows = queries.selectExpr(
        "*", f"explode(sequence(0, {n_stripes - 1})) AS stripe", "false AS is_block"
    )
    block_rows = blocks.withColumns(
        {"stripe": hash_bucket(n_stripes, "ids"), "is_block": lit(True)}
    )
    rows = query_rows.unionByName(block_rows, allowMissingColumns=True)
    tiles = rows.withColumn(
        "tile", (col("group") * n_stripes + col("stripe")).cast("int")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_rows = (row for batch in batches for row in batch.to_struct_array())
        for _, tile in groupby(partition_rows, lambda row: (row["tile"], row["width"])):
            group = []
            for row in tile:
                if not row["is_block"].as_py():
                    group.append(row)
                elif group:
                    yield from search(group, chain([row], tile)).results()

    sorted_tiles = tiles.repartitionById(
        n_groups * n_stripes, "tile"
    ).sortWithinPartitions("tile", "width", "is_block")
    return sorted_tiles.mapInArrow(
        search_partition, f"query_id bigint, vec_id bigint, distance {distance_type}"
    )


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-tile results into each query's ``k`` nearest ids, as ``query_id, rank, vec_id, distance``."""
    distinct = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("distance").alias("distance"))
    )
    top_k = get_top_k_per_group(distinct, ["query_id"], ["distance", "vec_id"], k)
    return top_k.selectExpr("query_id", "place AS rank", "vec_id", "distance")
