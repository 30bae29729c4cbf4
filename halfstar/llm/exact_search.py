"""Exact maximum inner product search using a vector-approximation file (Weber, Schek and Blott, 1998).

The VA-file stores each exact vector with a four-bit code per dimension that identifies its quantisation cell.
A search first scans only the cells to get lower and upper bounds on the distance (the negated inner product). It
then reads exact vectors in order of lower bound, stopping once the next bound exceeds the k-th best distance.

Points are integer vectors (see ``vectors.quantize_vectors``), and shorter ones are zero-padded. Scores are clamped
to the bigint range. Rows with a null ID are skipped. An ID shared by several rows is returned once with its best
score, and queries with the same ID share one result set. Other columns are ignored, and empty input produces an
empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from halfstar.llm.arrays import slice_batches
from halfstar.llm.vector_tiles import (
    TopKNeighbours,
    count_groups,
    merge_top_k,
    rank_within_runs,
    search_tiles,
)
from halfstar.llm.vectors import (
    MAX_BIGINT,
    copies_before,
    overflow_safe_dtype,
    max_abs,
    to_padded_matrix,
)
from halfstar.operators.measured import Measured, checkpoint_and_measure

CELL_BITS = 4
N_CELLS = 2**CELL_BITS
# Maximum row count and approximate value count per block.
BLOCK_ROWS, BLOCK_VALUES = 2**13, 2**19
QUERIES_AT_ONCE = 128
# Each query reads k exact vectors, then doubles its total each round, up to roughly this many values per round.
READ_VALUES = 2**14
# Widen cells by this fraction of their magnitude to cover all floating-point error in the bounds.
ROUNDING = 2.0**-32
VECTORS_SCHEMA = "width int, ids array<bigint>, exact binary"
BLOCK_SCHEMA = f"{VECTORS_SCHEMA}, cells binary, edges binary, copies_before array<int>"


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index. Each row of ``blocks`` holds ``ids``, ``exact`` vectors, ``cells`` and cell ``edges``."""

    blocks: Measured
    width: int


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield each block of points as a matrix and a ``VECTORS_SCHEMA`` row encoded in the smallest dtype that fits."""
    for block in slice_batches(batches, min(BLOCK_ROWS, 1 + BLOCK_VALUES // width)):
        points = to_padded_matrix(block["point"], width)
        downcast = points.astype(
            np.min_scalar_type(-1 - min(max_abs(points), MAX_BIGINT))
        )
        yield points, {
            "width": np.int32([width]),
            "ids": [block["vec_id"].to_numpy()],
            "exact": [downcast.tobytes()],
        }


def _decode_vectors(row: pa.StructScalar) -> np.ndarray:
    buffer = row["exact"].as_buffer()
    shape = (len(row["ids"]), row["width"].as_py())
    return np.frombuffer(buffer, f"i{len(buffer) // math.prod(shape)}").reshape(shape)


def quantize_points(points: np.ndarray, ids: np.ndarray) -> dict[str, list]:
    """Return the points' ``cells`` (packed two per byte), each cell's value range (``edges``) and ``copies_before``.

    Thresholds are the average of the equal-frequency and equal-width bin boundaries, which keeps outer cells narrow.
    """
    quantiles = np.arange(1, N_CELLS) / N_CELLS
    values = points.astype(float)
    thresholds = (
        np.quantile(values, quantiles, axis=0)
        + values.min(axis=0)
        + np.outer(quantiles, np.ptp(values, axis=0))
    ) / 2
    cells = sum((values > threshold).astype(np.uint8) for threshold in thresholds)
    edges = np.stack(
        [np.tile(reducer(values, axis=0), (N_CELLS, 1)) for reducer in (np.max, np.min)]
    )
    for bounds, reducer in zip(edges, (np.minimum, np.maximum)):
        reducer.at(bounds, (cells, np.arange(points.shape[1])), values)
    pairs = np.resize(cells, (math.ceil(cells.size / 2), 2))
    packed = pairs[:, 0] << CELL_BITS | pairs[:, 1]
    return {
        "cells": [packed.tobytes()],
        "edges": [edges.tobytes()],
        "copies_before": [copies_before(points, ids)],
    }


def _get_cell_boxes(
    block: pa.StructScalar, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres and half-widths of the cell bounding boxes for the given row indices."""
    n_rows = len(block["ids"])
    width = block["width"].as_py()
    pairs = np.column_stack(
        np.divmod(np.frombuffer(block["cells"].as_buffer(), np.uint8), N_CELLS)
    )
    cells = pairs.ravel()[: n_rows * width].reshape(n_rows, width)[rows]
    low, high = np.frombuffer(block["edges"].as_buffer()).reshape(2, N_CELLS, width)[
        :, cells, np.arange(width)
    ]
    return (high + low) / 2, (high - low) / 2 + ROUNDING * np.maximum(high, -low)


def exact_distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the row-wise negated inner products of ``queries`` and ``vectors``."""
    dtype = overflow_safe_dtype(queries.shape[1] * max_abs(queries) * max_abs(vectors))
    products = np.einsum("ij,ij->i", queries.astype(dtype), vectors.astype(dtype))
    return -products.clip(-MAX_BIGINT, MAX_BIGINT).astype(np.int64)


def search_block(
    top_k: TopKNeighbours, queries: np.ndarray, block: pa.StructScalar, k: int
) -> None:
    """Update ``top_k`` with every vector in the block that is among a query's ``k`` nearest neighbours so far."""
    rows = np.flatnonzero(block["copies_before"].values.to_numpy() <= k)
    ids, vectors, (centres, half_widths) = (
        block["ids"].values.to_numpy()[rows],
        _decode_vectors(block),
        _get_cell_boxes(block, rows),
    )
    # This many rows are guaranteed to contain k distinct IDs other than the query's own.
    n_required = k + 1 + len(ids) - len(np.unique(ids))
    for offset in range(0, len(queries), QUERIES_AT_ONCE):
        query_batch = queries[offset : offset + QUERIES_AT_ONCE].astype(float)
        estimates = -query_batch @ centres.T
        max_errors = np.abs(query_batch) @ half_widths.T
        thresholds = top_k.kth_distance(offset + np.arange(len(query_batch)))
        if np.isinf(thresholds).any() and n_required <= len(ids):
            kth_upper_bounds = np.partition(estimates + max_errors, n_required - 1)[
                :, n_required - 1
            ]
            thresholds = np.minimum(thresholds, kth_upper_bounds.clip(-MAX_BIGINT))
        lower_bounds = np.minimum(estimates - max_errors, MAX_BIGINT, out=estimates)

        query_idx, vector_idx = np.nonzero(lower_bounds <= thresholds[:, None])
        vector_idx = vector_idx[
            np.lexsort((lower_bounds[query_idx, vector_idx], query_idx))
        ]
        candidates, n_read = (
            offset + query_idx,
            vector_idx,
            lower_bounds[query_idx, vector_idx],
            rank_within_runs(query_idx),
        ), 0
        while len(candidates[0]):
            query_idx, vector_idx, bounds, ranks = candidates
            n_read += min(max(n_read, k), 1 + READ_VALUES // queries.shape[1])
            read_mask = ranks < n_read
            distances = exact_distances(
                queries[query_idx[read_mask]], vectors[rows[vector_idx[read_mask]]]
            )
            top_k.offer(query_idx[read_mask], ids[vector_idx[read_mask]], distances)
            pending_mask = ~read_mask & (bounds <= top_k.kth_distance(query_idx))
            candidates = tuple(column[pending_mask] for column in candidates)


def build_approximation_file(points: DataFrame) -> ApproximationFile:
    """Build a VA-file from ``vec_id, point`` rows. Cells are computed per block, avoiding sampling and shuffles."""
    points = points.where("vec_id IS NOT NULL").select("vec_id", "point")
    n_rows, width = points.selectExpr(
        "count(*)", "greatest(max(size(point)), 1)"
    ).first()

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(row | quantize_points(matrix, *row["ids"]))
            for matrix, row in _iter_blocks(batches, width)
        )

    blocks = points.coalesce(1 + n_rows // BLOCK_ROWS).mapInArrow(
        encode_blocks, BLOCK_SCHEMA
    )
    return ApproximationFile(checkpoint_and_measure(blocks), width)


def find_top_k_inner_products(
    va_file: ApproximationFile, queries: DataFrame, k: int
) -> DataFrame:
    """Return up to ``k`` best matches for each ``vec_id, point`` query, as ``query_id, rank, vec_id, score``.

    Self-matches are excluded, and ties are broken by ascending ``vec_id``.
    """
    width = va_file.width

    def encode_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(row) for _, row in _iter_blocks(batches, width))

    def search_group(
        query_group: list[pa.StructScalar], blocks: Iterator[pa.StructScalar]
    ) -> TopKNeighbours:
        top_k = TopKNeighbours(
            np.concatenate([row["ids"].values for row in query_group]), k, np.int64
        )
        query_vectors = np.concatenate([_decode_vectors(row) for row in query_group])
        for block in blocks:
            search_block(top_k, query_vectors, block, k)
        return top_k

    encoded = (
        queries.where("vec_id IS NOT NULL")
        .select("vec_id", "point")
        .mapInArrow(encode_queries, VECTORS_SCHEMA)
    )
    query_blocks = checkpoint_and_measure(
        encoded.withColumn("serial", monotonically_increasing_id()),
        n_queries=F.sum(size("ids")),
    )
    n_groups = count_groups(
        query_blocks.totals["n_queries"] or 0, query_blocks.n_bytes, k
    )
    query_groups = query_blocks.rows.withColumn(
        "group", pmod(xxhash64("serial"), n_groups)
    ).drop("serial")
    blocks = va_file.blocks.rows.withColumn(
        "group", explode(sequence(lit(0), lit(n_groups - 1)))
    )
    partial_results = search_tiles(
        query_groups, blocks, n_groups, va_file.blocks, search_group, "bigint"
    )
    return merge_top_k(partial_results, k).selectExpr(
        "query_id", "rank", "vec_id", "-distance AS score"
    )
