"""An inverted file (IVF) index of randomly rotated vectors, stored in blocks of a few dimensions each."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, xxhash64

from halfstar.functions.arrow import matrix_to_lists, lists_to_matrix
from halfstar.llm.arrays import slice_batches
from halfstar.llm.tables import bounded_sample
from halfstar.llm.vectors import copies_before, is_finite_vector
from halfstar.operators.measured import Measured, checkpoint_and_measure

# Lists are split into shards of at most about this many vectors, or twice the mean list size, and shards into blocks.
SHARD_ROWS = 2**15
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 16
ROTATION_ROUNDS = 3
SAMPLE_ROWS_PER_LIST = 16
KMEANS_STEPS = 8
TRIAL_QUERIES = 256
TRIAL_NEIGHBOURS = 10
LARGEST_FLOAT = float(np.finfo(np.float32).max)
BLOCK_SCHEMA = "width int, list int, shard bigint, ids array<bigint>, copies_before array<int>, columns binary"


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between the rows of two matrices."""
    left = left.astype(float, copy=False)
    right = right.astype(float, copy=False)
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    blocks = np.split(points, range(BLOCK_ROWS, len(points), BLOCK_ROWS))
    return np.concatenate(
        [squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    ).astype(np.int32)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding, width`` for the rows with a non-null id and a finite, non-zero vector."""
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite_vector()
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width"
    )


def split_by(
    rows: pa.RecordBatch | pa.Table, column: str
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    """Group rows by a numeric column, yielding ``(value, rows)`` pairs."""
    values = np.asarray(rows[column])
    return (
        (value, rows.filter(values == value)) for value in np.unique(values).tolist()
    )


def _apply_random_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Approximate a random rotation with repeated sign flips and Hartley transforms, avoiding a rotation matrix."""
    for signs in np.random.default_rng(seed).choice(
        [-1.0, 1.0], (ROTATION_ROUNDS, vectors.shape[1])
    ):
        spectrum = np.fft.fft(vectors * signs, norm="ortho")
        vectors = spectrum.real - spectrum.imag
    return vectors.clip(-LARGEST_FLOAT, LARGEST_FLOAT).astype(np.float32)


def to_column_blocks(points: np.ndarray) -> bytes:
    """Serialise the first ``BLOCK_COLUMNS`` dimensions of all points, then the next, and so on."""
    return b"".join(
        points[:, i : i + BLOCK_COLUMNS].tobytes()
        for i in range(0, points.shape[1], BLOCK_COLUMNS)
    )


def column_blocks(row: pa.StructScalar) -> list[np.ndarray]:
    """Deserialise the matrices that ``to_column_blocks`` stored in a row's ``columns`` field."""
    values = np.frombuffer(row["columns"].as_buffer(), np.float32)
    n_rows = len(row["ids"])
    block_size = n_rows * BLOCK_COLUMNS
    return [
        values[i : i + block_size].reshape(n_rows, -1)
        for i in range(0, len(values), block_size)
    ]


@dataclass(frozen=True)
class IndexLayout:
    """Fitted parameters for vectors of one width: their centre, the inverted lists and the number to probe."""

    seed: int
    centre: np.ndarray
    centroids: np.ndarray
    n_sampled: np.ndarray
    n_shards: np.ndarray
    n_probes: int

    def rotated(self, vectors: pa.Array) -> np.ndarray:
        """Centre and rotate the vectors, preserving distances but spreading them randomly across dimensions."""
        return _apply_random_rotation(lists_to_matrix(vectors) - self.centre, self.seed)


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``vectors``, with a layout per ``width`` and ``blocks`` that each hold ``ids`` from one ``list``.

    Each shard is sorted by ``copies_before``, so a search can skip most copies of a heavily duplicated vector.
    """

    layouts: dict[int, IndexLayout]
    blocks: Measured
    vectors: DataFrame


def _estimate_n_probes(points: np.ndarray, centroids: np.ndarray, recall: float) -> int:
    """Estimate how many lists to probe to reach ``recall``, using brute-force neighbours of a subset of the points."""
    list_ids = find_nearest_centroids(points, centroids)
    ranks = []
    for i, query in enumerate(points[:TRIAL_QUERIES, None]):
        distances = squared_distances(query, points)[0]
        distances[i] = np.inf
        neighbours = np.argpartition(distances, min(TRIAL_NEIGHBOURS, len(points) - 1))[
            :TRIAL_NEIGHBOURS
        ]
        ranks.append(
            squared_distances(query, centroids)[0]
            .argsort()
            .argsort()[list_ids[neighbours]]
        )
    return 1 + int(np.quantile(np.concatenate(ranks), recall, method="higher"))


def _fit_layout(
    sample: np.ndarray, n_rows: int, recall: float, seed: int
) -> IndexLayout:
    centre = np.median(sample.astype(float), axis=0)
    points = _apply_random_rotation(sample - centre, seed).astype(float)
    # Centroids fit their training points better than unseen ones, so hold out the second half for validation.
    train = points[: (len(points) + 1) // 2]
    holdout = points[len(points) // 2 :]
    centroids = train[
        : max(1, min(round(n_rows**0.5), len(points) // SAMPLE_ROWS_PER_LIST))
    ]
    for _ in range(KMEANS_STEPS):
        list_ids = find_nearest_centroids(train, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(list_ids, minlength=len(centroids))
        np.add.at(sums, list_ids, train)
        centroids = sums[counts > 0] / counts[counts > 0, None]

    n_sampled = np.bincount(
        find_nearest_centroids(points, centroids), minlength=len(centroids)
    )
    shard_rows = min(SHARD_ROWS, 2 * n_rows / len(centroids))
    n_shards = 1 + ((n_sampled + 1) * n_rows / len(points) // shard_rows).astype(
        np.int32
    )
    return IndexLayout(
        seed,
        centre,
        centroids,
        n_sampled,
        n_shards,
        _estimate_n_probes(holdout, centroids, recall),
    )


def build_index(
    vectors: DataFrame, sample_rows: int = 2**15, recall: float = 0.98, seed: int = 1
) -> VectorIndex:
    """Index every valid ``vec_id, embedding`` row, with a separate layout for each vector width.

    The inverted lists are fitted on half of a seeded sample of at most ``sample_rows`` rows. A brute-force search
    on the other half estimates how many lists a query must probe to reach the target ``recall``. A width that is
    too rare to appear in the sample gets a single list.

    A row is skipped if its id or vector is null, or if the vector is empty, is all zeros, or contains a null or
    non-finite value. Duplicate rows are all indexed, other columns are ignored, and empty input produces an
    empty index.
    """
    valid_vectors = filter_valid_vectors(vectors)
    counts = dict(valid_vectors.groupBy("width").count().collect())
    hashed_vectors = valid_vectors.withColumn("draw", xxhash64("vec_id", "embedding"))
    sample = bounded_sample(
        hashed_vectors, sum(counts.values()), sample_rows, seed, "draw"
    ).toArrow()
    samples = {
        width: lists_to_matrix(group["embedding"])
        for width, group in split_by(sample, "width")
    }
    layouts = {
        width: _fit_layout(
            samples.get(width, np.zeros((1, width))), n_rows, recall, seed
        )
        for width, n_rows in counts.items()
    }

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, group in (
            part for batch in batches for part in split_by(batch, "width")
        ):
            points = layouts[width].rotated(group["embedding"])
            list_ids = find_nearest_centroids(points, layouts[width].centroids)
            shard_ids = group["draw"].to_numpy() % layouts[width].n_shards[list_ids]
            shard_keys = {"width": group["width"], "list": list_ids, "shard": shard_ids}
            yield pa.record_batch(
                shard_keys
                | {"vec_id": group["vec_id"], "point": matrix_to_lists(points)}
            )

    def split_into_blocks(shard: pa.Table) -> pa.Table:
        blocks = []
        duplicate_ranks = copies_before(
            lists_to_matrix(shard["point"]), shard["vec_id"].to_numpy()
        )
        for block in slice_batches(
            [shard.append_column("before", [duplicate_ranks]).sort_by("before")],
            BLOCK_ROWS,
        ):
            row = {name: block[name][:1] for name in ("width", "list", "shard")}
            row |= {
                "ids": [block["vec_id"].to_numpy()],
                "copies_before": [block["before"].to_numpy()],
            }
            blocks.append(
                pa.table(
                    row
                    | {"columns": [to_column_blocks(lists_to_matrix(block["point"]))]}
                )
            )
        return pa.concat_tables(blocks)

    assigned = hashed_vectors.mapInArrow(
        assign_shards,
        "width int, list int, shard bigint, vec_id bigint, point array<float>",
    )
    blocks = assigned.groupBy("width", "list", "shard").applyInArrow(
        split_into_blocks, BLOCK_SCHEMA
    )
    return VectorIndex(layouts, checkpoint_and_measure(blocks), valid_vectors)
