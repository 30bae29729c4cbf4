"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance that lies in the first ``d`` of ``D`` dimensions follows
a beta distribution. After each column block, a candidate is pruned if its partial distance rejects the
hypothesis that it is closer than the query's current k-th neighbour. Pruned candidates skip the remaining columns.

Each query first scans its nearest inverted lists, then uses the k-th distance found as the search radius for its
other lists. Queries are grouped by nearest list (see ``vector_tiles``), and a group receives only the lists it probes.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, spark_partition_id

from halfstar.llm.arrays import slice_batches
from halfstar.llm.bloom import join_few
from halfstar.llm.vector_index import (
    BLOCK_COLUMNS,
    IndexLayout,
    VectorIndex,
    column_blocks,
    to_column_blocks,
    find_nearest_centroids,
    split_by,
    squared_distances,
    filter_valid_vectors,
)
from halfstar.llm.vector_tiles import (
    TopKNeighbours,
    count_groups,
    merge_top_k,
    search_tiles,
)
from halfstar.operators.lookup import attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.sources.scratch import checkpoint

# Rounding tolerance for a matrix product, relative to the squared norms of its inputs.
ROUNDING = 1e-12
INTEGRATION_STEPS = 2**14
FIRST_SCAN_SHARE = 1 / 8
QUERIES_PER_ROW = 1024
QUERIES_AT_ONCE = 128
PROBE_SCHEMA = "group int, width int, ids array<bigint>, columns binary, reaches array<double>, probed binary, lists array<int>"


class ScanConfig(NamedTuple):
    """Search parameters, and whether this is the first or second scan."""

    k: int
    significance: float
    n_probes: int | None
    is_first: bool


@cache
def plausible_shares(width: int, significance: float) -> tuple[float, ...]:
    """Return the fraction of a squared distance exceeded with probability ``significance`` after each column block."""
    grid = (np.arange(INTEGRATION_STEPS) + 0.5) / INTEGRATION_STEPS
    quantiles = []
    for n_dims in range(BLOCK_COLUMNS, width, BLOCK_COLUMNS):
        log_density = (n_dims / 2 - 1) * np.log(grid) + (
            (width - n_dims) / 2 - 1
        ) * np.log1p(-grid)
        tail_mass = np.exp(log_density - log_density.max())[::-1].cumsum()
        quantiles.append(
            1
            - np.searchsorted(tail_mass, significance * tail_mass[-1])
            / INTEGRATION_STEPS
        )
    return (*quantiles, 1.0)


def paired_distances(these: np.ndarray, those: np.ndarray) -> np.ndarray:
    """Return the row-wise squared distances between two matrices."""
    differences = these - those
    return np.einsum("ij,ij->i", differences, differences)


def surviving_pairs(
    queries: list[np.ndarray],
    vectors: list[np.ndarray],
    reaches: np.ndarray,
    quantiles: tuple[float, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices that pass every pruning test against the squared radii in ``reaches``."""
    thresholds = np.outer(
        quantiles, reaches + ROUNDING * (reaches + np.square(queries[0]).sum(axis=1))
    )
    partial_dists = squared_distances(queries[0], vectors[0])
    query_idx, vector_idx = np.nonzero(partial_dists <= thresholds[0, :, None])
    partial_dists = partial_dists[query_idx, vector_idx]
    for query_block, vector_block, threshold in zip(
        queries[1:], vectors[1:], thresholds[1:]
    ):
        partial_dists += paired_distances(
            query_block.take(query_idx, axis=0), vector_block.take(vector_idx, axis=0)
        )
        unpruned = np.flatnonzero(partial_dists <= threshold[query_idx])
        query_idx = query_idx[unpruned]
        vector_idx = vector_idx[unpruned]
        partial_dists = partial_dists[unpruned]
    return query_idx, vector_idx


def scan_lists(
    group: list[pa.StructScalar], blocks: Iterator[pa.StructScalar], scan: ScanConfig
) -> TopKNeighbours:
    """Scan each block for the queries that probe its list, tightening the search radius as neighbours are found."""
    top_k = TopKNeighbours(
        np.concatenate([row["ids"].values for row in group]), scan.k, float
    )
    initial_radii = np.concatenate([row["reaches"].values for row in group])
    queries = [np.concatenate(columns) for columns in zip(*map(column_blocks, group))]
    bitmap = np.frombuffer(
        b"".join(row["probed"].as_py() for row in group), np.uint8
    ).reshape(len(initial_radii), -1)
    quantiles = plausible_shares(group[0]["width"].as_py(), scan.significance)

    def get_radii(query_batch: np.ndarray) -> np.ndarray:
        return np.minimum(initial_radii[query_batch], top_k.kth_distance(query_batch))

    for block in blocks:
        n_rows, list_id = (
            np.searchsorted(block["copies_before"].values, scan.k, "right"),
            block["list"].as_py(),
        )
        ids, vectors = block["ids"].values.to_numpy()[:n_rows], [
            columns[:n_rows] for columns in column_blocks(block)
        ]
        probing = np.flatnonzero(bitmap[:, list_id // 8] & (1 << list_id % 8))
        for query_batch in (
            probing[i : i + QUERIES_AT_ONCE]
            for i in range(0, len(probing), QUERIES_AT_ONCE)
        ):
            query_cols = [columns[query_batch].astype(float) for columns in queries]
            # Pruning needs a finite radius, so initialise it from a few vectors first.
            start, end = 0, (
                2 * scan.k if np.isinf(get_radii(query_batch)).any() else len(ids)
            )
            while start < len(ids):
                vector_cols = [columns[start:end].astype(float) for columns in vectors]
                query_idx, vector_idx = surviving_pairs(
                    query_cols, vector_cols, get_radii(query_batch), quantiles
                )
                # Recompute without the matrix product so that duplicate vectors get identical distances and tie.
                distances = sum(
                    paired_distances(q[query_idx], v[vector_idx])
                    for q, v in zip(query_cols, vector_cols)
                )
                top_k.offer(query_batch[query_idx], ids[start + vector_idx], distances)
                start, end = end, 3 * end
    return top_k


def _group_queries(
    layouts: dict[int, IndexLayout], queries: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Return the valid queries with a ``group`` column, and the number of groups."""

    def assign_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, chunk in (
            part for batch in batches for part in split_by(batch, "width")
        ):
            centroid_ids = find_nearest_centroids(
                layouts[width].rotated(chunk["embedding"]), layouts[width].centroids
            )
            yield chunk.append_column("home", pa.array(centroid_ids))

    valid = filter_valid_vectors(queries).where(col("width").isin(list(layouts)))
    assigned = checkpoint_and_measure(
        valid.mapInArrow(
            assign_centroids, valid.selectExpr("*", "width AS home").schema
        )
    )
    n_groups = count_groups(assigned.n_rows, assigned.n_bytes, k)
    partitioned = assigned.rows.repartitionByRange(n_groups, "width", "home", "vec_id")
    return checkpoint(partitioned.withColumn("group", spark_partition_id())), n_groups


def _select_probe_lists(
    layout: IndexLayout, points: np.ndarray, reaches: np.ndarray, scan: ScanConfig
) -> np.ndarray:
    """Return a boolean mask of the lists that each query probes.

    The first scan probes enough lists to hold ``k`` neighbours, or all lists if the sample is too small to guarantee
    that many. The second skips any list whose boundary with the query's nearest list is outside the search radius.
    If duplicate ids left a query without a finite radius, it probes all remaining lists.
    """
    distances = squared_distances(points, layout.centroids)
    n_probes = scan.n_probes or layout.n_probes
    nearest_first = distances.argsort(axis=1, kind="stable")
    last_required_rank = (layout.n_sampled[nearest_first].cumsum(axis=1) <= scan.k).sum(
        axis=1
    )
    ranks = nearest_first.argsort(axis=1)
    in_first_scan = (
        ranks
        <= np.maximum(last_required_rank, FIRST_SCAN_SHARE * (n_probes - 1))[:, None]
    )
    if scan.is_first:
        return in_first_scan
    separation = squared_distances(
        layout.centroids[nearest_first[:, 0]], layout.centroids
    )
    margins = np.square(distances - distances.min(axis=1)[:, None]) / np.where(
        separation > 0, 4 * separation, np.inf
    )
    return (
        ~in_first_scan
        & ((ranks < n_probes) | np.isinf(reaches)[:, None])
        & (margins <= reaches[:, None])
    )


def build_probe_rows(
    layout: IndexLayout, queries: pa.RecordBatch, scan: ScanConfig
) -> Iterator[pa.RecordBatch]:
    """Yield ``PROBE_SCHEMA`` rows for queries of one group and width. ``probed`` is a query-by-list bitmap."""
    for chunk in slice_batches([queries], QUERIES_PER_ROW):
        points = layout.rotated(chunk["embedding"])
        radii = chunk["reach"].to_numpy()
        probe_mask = _select_probe_lists(layout, points, radii, scan)
        yield pa.record_batch(
            {
                **{name: chunk[name][:1] for name in ("group", "width")},
                "ids": [chunk["vec_id"].to_numpy()],
                "columns": [to_column_blocks(points)],
                "reaches": [radii],
                "probed": [
                    np.packbits(probe_mask, axis=1, bitorder="little").tobytes()
                ],
                "lists": [np.flatnonzero(probe_mask.any(axis=0)).astype(np.int32)],
            }
        )


def _build_probes(
    layouts: dict[int, IndexLayout], queries: DataFrame, scan: ScanConfig
) -> DataFrame:
    def generate_probe_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in (
            part for batch in batches for part in split_by(batch, "group")
        ):
            for width, chunk in split_by(group, "width"):
                yield from build_probe_rows(layouts[width], chunk, scan)

    return checkpoint(queries.mapInArrow(generate_probe_rows, PROBE_SCHEMA))


def _with_exact_distances(
    candidates: DataFrame, queries: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute the ``distance`` between the original vectors for each ``query_id, vec_id`` pair."""
    candidate_vectors = checkpoint_and_measure(
        join_few(
            vectors,
            checkpoint_and_measure(candidates.select("vec_id").distinct()),
            ["vec_id"],
            "left_semi",
        )
    )
    query_vectors = queries.selectExpr(
        "vec_id AS query_id", "embedding AS query", "width"
    )
    pairs = attach(
        candidates.join(query_vectors, "query_id"),
        candidate_vectors,
        ["vec_id", "width"],
    )
    squares = "zip_with(query, embedding, (ours, theirs) -> pow(double(ours) - double(theirs), 2))"
    return pairs.selectExpr(
        "query_id",
        "vec_id",
        f"sqrt(aggregate({squares}, 0D, (sum, it) -> sum + it)) AS distance",
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    significance: float = 0.005,
    n_probes: int | None = None,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the approximate top ``k`` of each ``vec_id, embedding`` query.

    Only vectors with the query's dimension are candidates. The score is the Euclidean distance between the original
    vectors in double precision, and ties go to the smaller ``vec_id``. Results exclude the query's own id, are
    deduplicated by id, and include all candidates if there are fewer than ``k``. Each test prunes a true neighbour
    with probability at most ``significance``. ``n_probes`` overrides the index's default.

    Queries that fail the index's validation return no rows. Queries with the same id share one result set.
    """
    grouped, n_groups = _group_queries(index.layouts, queries, k)

    def run_scan(bounded_queries: DataFrame, is_first: bool) -> DataFrame:
        scan = ScanConfig(k, significance, n_probes, is_first)
        probes = _build_probes(index.layouts, bounded_queries, scan)
        scan_tile = partial(scan_lists, scan=scan)
        routes = checkpoint_and_measure(
            probes.select("group", "width", explode("lists").alias("list")).distinct()
        )
        blocks = attach(
            index.blocks.rows.where(col("copies_before")[0] <= k),
            routes,
            ["width", "list"],
        )
        return search_tiles(
            probes.drop("lists"), blocks, n_groups, index.blocks, scan_tile, "double"
        )

    unbounded = lit(float("inf"))
    first_scan = checkpoint(
        merge_top_k(run_scan(grouped.withColumn("reach", unbounded), is_first=True), k)
    )
    radii = first_scan.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "distance"
    )
    bounded_queries = grouped.join(radii, "vec_id", "left").withColumn(
        "reach", coalesce("distance", unbounded)
    )
    second_scan = run_scan(
        bounded_queries.repartitionById(n_groups, "group"), is_first=False
    )
    top_k = checkpoint(
        merge_top_k(first_scan.drop("rank").union(second_scan), k).select(
            "query_id", "vec_id"
        )
    )
    return merge_top_k(
        _with_exact_distances(top_k, grouped, index.vectors), k
    ).withColumnRenamed("distance", "score")


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the recall@k of the approximate search, using an exact search as ground truth."""
    n_lists = max(
        (len(layout.centroids) for layout in index.layouts.values()), default=1
    )
    exact = find_nearest_neighbours(index, queries, k, significance=0, n_probes=n_lists)
    approx = find_nearest_neighbours(index, queries, k).selectExpr(
        "query_id", "vec_id", "1 AS found"
    )
    return (
        exact.join(approx, ["query_id", "vec_id"], "left")
        .selectExpr("ifnull(avg(ifnull(found, 0)), 1)")
        .first()[0]
    )
