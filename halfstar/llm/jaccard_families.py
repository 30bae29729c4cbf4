"""Group highly similar sets into families, delta-encoding each set against its family's anchor set.

Sets with matching minimum hashes form a candidate family, which is split into bounded-size groups called packs.
Within a pack, each set is compared with the anchor in full, and sets that are not close to it start new families.
Member properties, notably the links between members, are then derived from the anchor and their deltas (edits).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    floor,
    greatest,
    least,
    log,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.hashing import hash_bucket
from halfstar.llm.arrays import SpanHash, lengths_to_offsets
from halfstar.llm.bloom import prevent_inlining, join_documents
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import ROW_KEYS
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.sources.scratch import checkpoint, spill

# Sets share a candidate family if this many minimum hashes match and they fall in the same log-scale size bucket.
AGREEING_LEADS = 4
SIZE_RATIO = 1.25
PACK_SETS = 256
PACK_SHINGLES = 2**18
PRODUCT_COLUMNS = 4096
PACK_SCHEMA = """family bigint, anchor array<bigint>,
    members array<struct<set_id: bigint, n_copies: bigint, size: bigint, reaches: bigint, edits: array<bigint>>>"""


def get_anchor_id(family: str) -> Column:
    """Return the ``set_id`` of a family's anchor."""
    return shiftright(family, 1)


def is_connected_to_anchor(family: str) -> Column:
    """Return whether all members are known to be connected to the anchor. Other close sets form a second family."""
    return col(family) % 2 == 0


def count_packs(n_sets: Column, n_shingles: Column) -> Column:
    """Return the number of packs needed for the given set and shingle counts."""
    return least(
        n_sets, ceil(greatest(n_sets / PACK_SETS, n_shingles / PACK_SHINGLES))
    ).cast("int")


def symmetric_difference(shingles: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Return the symmetric difference, used both to encode a set as edits to an anchor and to decode it."""
    return np.setxor1d(shingles, edits, assume_unique=True) if len(edits) else shingles


def intersection_sizes(
    edits: list[np.ndarray], sizes: np.ndarray, n_left: int
) -> np.ndarray:
    """Compute intersection sizes between the first ``n_left`` sets and all sets, without decoding their edits.

    Two sets differ in ``|edits(x)| + |edits(y)| - 2 |edits(x) & edits(y)|`` shingles: the sum of their distances
    from the anchor, corrected for the few edits they share.
    """
    n_edits = np.array([len(set_edits) for set_edits in edits])
    rows = np.repeat(np.arange(len(edits)), n_edits)
    _, shingles, counts = np.unique(
        np.concatenate(edits), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1) & (
        np.bincount(shingles[rows < n_left], minlength=len(counts)) > 0
    )
    rows = rows[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    shared_edits = np.zeros((n_left, len(edits)), np.int64)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, PRODUCT_COLUMNS):
        in_block = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
        incidence = np.zeros(
            (len(edits), min(PRODUCT_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        shared_edits += (incidence[:n_left] @ incidence.T).astype(np.int64)
    np.fill_diagonal(shared_edits, n_edits)
    unedited = sizes - n_edits
    return (unedited[:n_left, None] + unedited) // 2 + shared_edits


def build_adjacency_matrix(
    edits: list[np.ndarray], sizes: np.ndarray, n_left: int, similarity: Similarity
) -> np.ndarray:
    """Build the adjacency matrix between the first ``n_left`` sets and the rest, or among them if none remain."""
    adjacency = np.zeros((len(edits), len(edits)), bool)
    if len(edits) > 1:
        overlap = intersection_sizes(edits, sizes, n_left)
        adjacency[:n_left] = 100 * overlap >= similarity.percent * (
            sizes[:n_left, None] + sizes - overlap
        )
    if n_left < len(edits):
        adjacency[:, :n_left] = False
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each set with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        updated := np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        ),
        labels,
    ):
        labels = updated[updated]
    return labels


def group_similar_sets(
    sets: list[np.ndarray], similarity: Similarity
) -> Iterator[np.ndarray]:
    """Cluster greedily, yielding the indices of the next unassigned set and all unassigned sets close to it."""
    sizes = np.array([len(shingles) for shingles in sets])
    unassigned = np.ones(len(sets), bool)
    offsets = lengths_to_offsets(sizes)
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    while unassigned.any():
        anchor = unassigned.argmax()
        in_anchor = np.zeros(len(codes), bool)
        in_anchor[codes[offsets[anchor] : offsets[anchor + 1]]] = True
        overlap = np.add.reduceat(in_anchor[codes], offsets[:-1], dtype=np.int64)
        is_close = unassigned & (
            100 * overlap
            >= similarity.close_percent * (sizes + sizes[anchor] - overlap)
        )
        unassigned &= ~is_close
        yield np.flatnonzero(is_close)


def _verify_candidate_pack(
    candidates: pa.StructArray, similarity: Similarity, word_hash: SpanHash
) -> Iterator[dict]:
    """Yield ``PACK_SCHEMA`` rows for a candidate pack. Its first set may be an anchor-only replica (``is_guest``)."""
    sets = similarity.sets(candidates.field("text"), word_hash)
    ids, copies, is_replica = (
        candidates.field(name).tolist() for name in ("set_id", "n_copies", "is_guest")
    )
    for group in group_similar_sets(sets, similarity):
        anchor, sizes = sets[group[0]], np.array([len(sets[index]) for index in group])
        edits = [
            anchor[:0],
            *(symmetric_difference(anchor, sets[index]) for index in group[1:]),
        ]
        labels = label_components(
            build_adjacency_matrix(edits, sizes, len(group), similarity)
        )
        connected, disconnected = [], []
        for index, size, label, set_edits in zip(group, sizes, labels, edits):
            if not is_replica[index]:
                (disconnected if label else connected).append(
                    (ids[index], copies[index], size, ids[group[label]], set_edits)
                )
        for is_disconnected, members in enumerate([connected, disconnected]):
            if members:
                yield {
                    "family": 2 * ids[group[0]] + is_disconnected,
                    "anchor": anchor,
                    "members": members,
                }


def _assign_candidate_families(sets: DataFrame) -> DataFrame:
    """Add the candidate family key, ``proposal``. Skip a set's relatively rare hashes, which come from its edits."""
    base_columns = sets.drop("leads").columns
    min_hashes = sets.select(*base_columns, explode("leads").alias("lead"))
    counts = checkpoint_and_measure(
        min_hashes.groupBy("lead").count().where("count > 1")
    )
    with_counts = attach(
        min_hashes, counts, HotKeys(counts.rows, "lead", counted_by="count"), "left"
    ).fillna(1, "count")
    by_set = with_counts.groupBy(base_columns).agg(
        sort_array(collect_list(struct("lead", "count"))).alias("all")
    )
    signature = F.slice(
        expr("filter(all, it -> 2 * it.count > median).lead"), 1, AGREEING_LEADS
    )
    candidate_key = xxhash64(signature, floor(log(SIZE_RATIO, "size"))).alias(
        "proposal"
    )
    median = prevent_inlining(expr("sort_array(all.count)[int(size(all) / 2)]"))
    return checkpoint(
        by_set.withColumn("median", median).select(*base_columns, candidate_key)
    )


def _assign_packs(sets: DataFrame) -> Measured:
    """Assign each set a ``pack``. Every pack tries its family's most typical set (``leader``) as the first anchor."""
    by_size = sets.groupBy("proposal", "size").agg(
        expr("count(*) AS n"), expr("min((n_own, set_id)) AS best")
    )
    candidates = by_size.groupBy("proposal").agg(
        F.sum("n").alias("n"),
        count_packs(F.sum("n"), expr("sum(n * size)")).alias("n_packs"),
        expr("min_by(best.set_id, (-n, best)) AS leader"),
    )
    non_singletons = checkpoint_and_measure(candidates.where("n > 1"))
    joined = attach(
        sets,
        non_singletons,
        HotKeys(non_singletons.rows, "proposal", counted_by="n"),
        "left",
    ).fillna(1, "n_packs")
    pack = hash_bucket(col("n_packs"), "set_id").alias("pack")
    is_non_leader = expr("NOT set_id <=> leader AS follows")
    return checkpoint_and_measure(
        joined.select(
            *ROW_KEYS, "set_id", "n_copies", "proposal", "n_packs", pack, is_non_leader
        )
    )


def build_families(
    texts: DataFrame, sets: DataFrame, similarity: Similarity, word_hash: SpanHash
) -> DataFrame:
    """Return ``PACK_SCHEMA`` rows containing each prefiltered, distinct set once. Large families span several rows.

    ``reaches`` is the first set in the pack that a member is connected to. This is the join's only shuffle of texts.
    """
    schema = to_arrow_schema(StructType.fromDDL(PACK_SCHEMA))

    def verify_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_shingles = [], 0
        for candidates in (pack.values for batch in batches for pack in batch["sets"]):
            for row in _verify_candidate_pack(candidates, similarity, word_hash):
                rows.append(row)
                n_shingles += len(row["anchor"]) * len(row["members"])
            if n_shingles > PACK_SHINGLES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_shingles = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    with_text = join_documents(
        texts, _assign_packs(_assign_candidate_families(sets)), ROW_KEYS
    )
    replicated = with_text.withColumn(
        "visited", expr("explode(if(follows, array(pack), sequence(0, n_packs - 1)))")
    )
    pack_entry = expr(
        "struct(follows, set_id, n_copies, visited != pack AS is_guest, text)"
    )
    packs = replicated.groupBy("proposal", "visited").agg(
        sort_array(collect_set(pack_entry)).alias("sets")
    )
    return spill(packs.select("sets").mapInArrow(verify_packs, PACK_SCHEMA))
