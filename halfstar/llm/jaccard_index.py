"""Candidate generation for the Jaccard join: a prefilter, rare-shingle prefixes, and a block-skipping index.

Every filter is provably free of false negatives.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from halfstar.functions.numeric import sql_array
from halfstar.llm.arrays import SpanHash, as_ragged_lists, slice_batches, text_slices
from halfstar.llm.bloom import join_few
from halfstar.llm.jaccard_families import symmetric_difference
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import ROW_KEYS
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import checkpoint, spill

# The prefilter requires one additional shared prefix shingle per this many shingles.
SHINGLES_PER_WITNESS = 16
N_LEADS = 13
# Shingles stored at most this many times are treated as equally rare, which avoids looking up their counts.
RARE_COUNT = 8
# The top byte of a shingle's key is the logarithm of its count.
RANK_BITS = 8
# A sketch counts every shingle once per row, so two keys are unlikely to collide in all rows.
SKETCH_ROWS, SKETCH_BUCKETS = 2, 24
SKETCH_CELLS = np.arange(SKETCH_ROWS * SKETCH_BUCKETS).reshape(
    SKETCH_ROWS, SKETCH_BUCKETS
)
BLOCK_ENTRIES = 2**14
ROWS_PER_BATCH = 1024


def prefilter_sets(
    texts: DataFrame, similarity: Similarity, word_hash: SpanHash
) -> DataFrame:
    """Return each row's keys, the ``size`` and ``digest`` of its shingle set, and a ``may_link`` flag.

    Under any fixed ordering, the j-th shingle a set shares with a matching set is among its first
    ``size - least_overlap + j``. A set whose hash-ordered prefix is almost entirely unique to it therefore has no
    match. This prunes most documents after shuffling about a quarter of their shingles. The remaining rows carry
    their count of unique prefix shingles (``n_own``) and their minimum hashes (``leads``).
    """

    def extract_hash_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = similarity.sets(batch["text"], word_hash)
            sizes = np.array([len(hashes) for hashes in sets])
            min_overlaps = similarity.least_overlap(sizes)
            lengths = np.minimum(
                sizes, sizes - min_overlaps + 1 + sizes // SHINGLES_PER_WITNESS
            )
            yield pa.record_batch(
                {
                    **{key: batch[key] for key in ROW_KEYS},
                    "size": sizes,
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "head": as_ragged_lists(
                        [hashes[:length] for hashes, length in zip(sets, lengths)]
                    ),
                    "leads": as_ragged_lists([hashes[:N_LEADS] for hashes in sets]),
                    "most_own": lengths - 1 - min_overlaps // SHINGLES_PER_WITNESS,
                }
            )

    schema = """id_key bigint, text_key bigint, size bigint, digest binary,
        head array<bigint>, leads array<bigint>, most_own bigint"""
    rows = spill(
        texts.mapInArrow(extract_hash_prefixes, schema).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    shingles = rows.select("serial", explode("head").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("serial").alias("serial"), count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("serial").agg(count("*").alias("n_own"))
    )
    flagged = (
        rows.join(unique_counts, "serial", "left")
        .fillna(0, "n_own")
        .withColumn("may_link", expr("n_own <= most_own"))
    )
    output_columns = (
        "serial",
        *ROW_KEYS,
        "size",
        "digest",
        "may_link",
        "n_own",
        "if(may_link, leads, NULL) AS leads",
    )
    return checkpoint(flagged.selectExpr(*output_columns))


def _build_sketch(keys: np.ndarray) -> np.ndarray:
    cells = [
        row[(keys >> 16 * row_index) % SKETCH_BUCKETS]
        for row_index, row in enumerate(SKETCH_CELLS)
    ]
    return np.bincount(np.concatenate(cells), minlength=SKETCH_CELLS.size)


def _pack_prefix(
    pack: pa.StructScalar, similarity: Similarity
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return a pack's minimum set size, prefix keys, their earliest positions, and element-wise maximum sketch."""
    anchor = pack["anchor"].values.to_numpy()
    sets = [
        symmetric_difference(anchor, edits.values.to_numpy())
        for edits in pack["edits"].values
    ]
    keys = []
    suffix_lengths = []
    sketch = np.zeros(SKETCH_CELLS.size, np.int64)
    for shingles in sets:
        set_keys = (shingles.view(np.uint64) >> RANK_BITS).view(np.int64)
        if pack["common"].is_valid:
            frequent, frequent_keys = (
                field.to_numpy() for field in pack["common"].values.flatten()
            )
            indices = np.searchsorted(frequent, shingles) % len(frequent)
            set_keys = np.where(
                frequent[indices] == shingles, frequent_keys[indices], set_keys
            )
        suffix_lengths.append(
            np.arange(len(shingles), similarity.least_overlap(len(shingles)) - 1, -1)
        )
        keys.append(np.sort(set_keys)[: len(suffix_lengths[-1])])
        sketch = np.maximum(sketch, _build_sketch(set_keys))

    min_size = min(map(len, sets))
    suffix_lengths = np.concatenate(suffix_lengths)
    longest_first = np.argsort(-suffix_lengths, kind="stable")
    keys, first_indices = np.unique(
        np.concatenate(keys)[longest_first], return_index=True
    )
    return (
        min_size,
        keys,
        (min_size - suffix_lengths[longest_first[first_indices]]).astype(np.int32),
        sketch.astype(np.int32),
    )


def build_prefixes(families: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``family, size, keys, positions, sketch`` for each row of ``build_families``.

    A set's prefix holds enough of its rarest shingles that linked sets must share one. Frequent shingles that
    occur in the same packs, such as those of a boilerplate paragraph, share one key. The sketch counts a set's
    shingles in buckets by key, so it fully reflects a paragraph that appears in only one of two sets.
    """

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ROWS_PER_BATCH):
            sizes, *arrays = zip(
                *(_pack_prefix(pack, similarity) for pack in batch.to_struct_array())
            )
            array_columns = dict(
                zip(("keys", "positions", "sketch"), map(as_ragged_lists, arrays))
            )
            yield pa.record_batch(
                {"family": batch["family"], "size": sizes} | array_columns
            )

    packs = families.selectExpr(
        "family", "members.set_id[0] AS first_set", "anchor", "members.edits"
    )
    shingles = packs.selectExpr(
        "first_set", "explode(concat(anchor, flatten(edits))) AS shingle"
    )
    packs_hash = expr("xxhash64(min(hash(first_set)), max(hash(first_set))) AS holders")
    counts = checkpoint_and_measure(
        shingles.groupBy("shingle")
        .agg(count("*").alias("n"), packs_hash)
        .where(col("n") > RARE_COUNT)
    )
    key = expr(
        f"shiftleft(floor(log2(n)), {64 - RANK_BITS}) | shiftrightunsigned(holders, {RANK_BITS})"
    )
    keyed = join_few(
        shingles,
        counts.select("shingle", key=key),
        HotKeys(counts.rows, "shingle", counted_by="n"),
    )
    frequent = keyed.groupBy("first_set").agg(
        sort_array(collect_set(struct("shingle", "key"))).alias("common")
    )

    schema = "family bigint, size bigint, keys array<bigint>, positions array<int>, sketch array<int>"
    return spill(
        packs.join(frequent, "first_set", "left").mapInArrow(compute_prefixes, schema)
    )


def _entries(prefixes: DataFrame) -> Measured:
    """Return ``list, family, size, position, sketch`` for keys in several families, merging equal posting lists."""
    positions = prefixes.selectExpr(
        "family",
        "size",
        "sketch",
        "inline(arrays_zip(keys, positions)) (key, position)",
    )
    list_id = "xxhash64(min(family), max(family), sum(hash(family))) AS list"
    posting_lists = positions.groupBy("key").agg(
        *map(expr, (list_id, "min(family) != max(family) AS mixed", "count(*) AS n"))
    )
    shared = checkpoint_and_measure(posting_lists.where("mixed").drop("mixed"))
    postings = join_few(
        positions,
        shared.select("key", "list"),
        HotKeys(shared.rows, "key", counted_by="n"),
    )
    max_sketch = sql_array(f"max(sketch[{cell}])" for cell in SKETCH_CELLS.flat).alias(
        "sketch"
    )
    entries = postings.groupBy("list", "size", "family").agg(
        F.min("position").alias("position"), max_sketch
    )
    # Entries are small but may probe long posting lists, so repartition to balance the work.
    return checkpoint_and_measure(
        entries.repartition(
            get_shuffle_partitions(prefixes.sparkSession), "list", "family"
        )
    )


def find_candidate_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``family, other`` for each pair of distinct families that may be linked.

    Each key's posting list is split into blocks by set size, and each block is sorted by the key's position in its
    sets. Two sets cannot overlap enough if their first shared shingle comes too late in either. A probe therefore
    skips blocks that fail on size or first position, and truncates the others at the first failing position, found
    by binary search. The remaining pairs are emitted only if their sketches overlap enough.
    """
    entries = _entries(prefixes)
    hot_keys = HotKeys(entries.rows, "list", piece_rows=BLOCK_ENTRIES)
    sorted_block = expr(
        "sort_array(collect_list((position AS place, family AS other, sketch AS other_sketch))) AS block"
    )
    grouped = (
        hot_keys.with_one_salt(entries.rows, "family")
        .groupBy("list", "size", "_salt")
        .agg(sorted_block)
    )
    blocks = replace(
        entries,
        rows=grouped.selectExpr(
            "list", "size AS other_size", "block.place AS places", "block"
        ),
    )

    percent = similarity.percent
    min_overlap = expr(
        f"({percent} * (size + other_size) + {99 + percent}) div {100 + percent}"
    )
    max_position = col("other_size") - min_overlap
    probed = attach(entries.rows, blocks, hot_keys).where(
        (col("other_size") <= col("size"))
        & (col("position") <= col("size") - min_overlap)
        & (col("places")[0] <= max_position)
    )

    def binary_search_step(acc: Column, exponent: Column) -> Column:
        next_count = acc + call_function("shiftleft", lit(1), exponent)
        return when(
            get("places", next_count - 1) <= max_position, next_count
        ).otherwise(acc)

    n_passed = aggregate(
        expr("sequence(int(log2(size(places))) + 1, 0)"), lit(0), binary_search_step
    )
    candidates = probed.select(
        "family",
        "sketch",
        min_overlap.alias("needed"),
        inline(F.slice("block", 1, n_passed)),
    )
    bounds = (
        " + ".join(f"least(sketch[{cell}], other_sketch[{cell}])" for cell in row)
        for row in SKETCH_CELLS
    )
    pairs = candidates.where(
        " AND ".join(["family != other", *(f"{bound} >= needed" for bound in bounds)])
    )
    return pairs.selectExpr(
        "least(family, other) AS family", "greatest(family, other) AS other"
    ).distinct()
