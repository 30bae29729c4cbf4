"""Verify links between the sets of two families, in bounded-size tiles.

Each family is split into packs, and a tile is a pair of packs. Only the two anchors are compared in full. Results
for each member are derived from that comparison and its edits, so full member sets are never sent to a tile.
A tile returns one row per linked set rather than one per pair.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from halfstar.functions.hashing import hash_bucket
from halfstar.llm.bloom import join_few
from halfstar.llm.jaccard_families import (
    count_packs,
    symmetric_difference,
    label_components,
    build_adjacency_matrix,
)
from halfstar.llm.shingles import Similarity
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import get_shuffle_partitions, run_concurrently
from halfstar.sources.scratch import checkpoint

PACK_FIELDS = "anchor", "ids", "copies", "sizes", "n_edits", "edits"
BOTH_CROWDED = "least(n_packs, n_others) > 1"


def _tile_links(
    left: pa.StructScalar, right: pa.StructScalar, similarity: Similarity
) -> np.ndarray:
    packs = [
        {name: pack[name].values.to_numpy() for name in PACK_FIELDS}
        for pack in (left, right)
        if pack.is_valid
    ]
    edits = []
    for pack in packs:
        anchor_diff = symmetric_difference(packs[0]["anchor"], pack["anchor"])
        edits += [
            symmetric_difference(set_edits, anchor_diff)
            for set_edits in np.split(pack["edits"], np.cumsum(pack["n_edits"])[:-1])
        ]
    ids, copies, sizes = (
        np.concatenate([pack[name] for pack in packs])
        for name in ("ids", "copies", "sizes")
    )
    adjacency = build_adjacency_matrix(edits, sizes, len(packs[0]["ids"]), similarity)
    return np.stack([ids, ids[label_components(adjacency)], adjacency @ copies])[
        :, adjacency.any(axis=1)
    ]


def _decide(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Find links between each tile's ``left`` and ``right`` packs, or within ``left`` if ``right`` is null."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.hstack(
                [
                    _tile_links(*tile, similarity)
                    for tile in zip(batch["left"], batch["right"])
                ]
            )
            yield pa.record_batch(
                [*np.ascontiguousarray(links)], names=["set_id", "reaches", "n_links"]
            )

    return tiles.mapInArrow(
        verify_tiles, "set_id bigint, reaches bigint, n_links bigint"
    )


def family_sizes(families: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``), set count (``n_sets``) and required ``n_packs`` for each ``family``."""
    n_sets = F.sum(size("members.set_id"))
    n_edits = F.sum(size(flatten("members.edits")))
    counts = (
        count("*").alias("n_rows"),
        n_sets.alias("n_sets"),
        count_packs(n_sets, n_edits).alias("n_packs"),
    )
    return families.groupBy("family").agg(*counts)


def with_pack_counts(pairs: DataFrame, large_families: Measured) -> Measured:
    """Add pack counts ``n_packs`` and ``n_others`` to each pair. ``n_crowded`` counts pairs where both exceed one.

    ``large_families`` holds the ``family_sizes`` of families that span several rows. All others have one pack.
    """
    pairs = checkpoint(pairs)
    n_packs = large_families.select("family", "n_packs")
    with_counts = attach(pairs, n_packs, "family", "left")
    with_counts = attach(
        with_counts,
        n_packs.renamed("other", "n_others"),
        HotKeys(pairs, "other"),
        "left",
    ).fillna(1)
    return checkpoint_and_measure(with_counts, n_crowded=count_if(expr(BOTH_CROWDED)))


def _build_packs(families: DataFrame, pairs: DataFrame) -> Measured:
    """Return ``family, pack, inward`` and the ``PACK_FIELDS``. ``inward`` flags a family paired with itself."""
    endpoints = pairs.selectExpr(
        "family = other AS inward",
        "stack(2, family, n_packs, other, n_others) AS (paired, n)",
    )
    by_family = endpoints.groupBy(
        col("paired").alias("family"), col("n").alias("n_packs")
    )
    paired = checkpoint_and_measure(by_family.agg(F.max("inward").alias("inward")))
    with_row_key = families.withColumn("first_set", col("members")[0]["set_id"])
    rows = join_few(
        with_row_key, paired, HotKeys(paired.rows, "family", counted_by="n_packs")
    )

    members = rows.select("family", "n_packs", inline("members"))
    by_pack = members.groupBy(
        "family", hash_bucket(col("n_packs"), "set_id").alias("pack")
    )
    pack_members = by_pack.agg(
        collect_list(struct("set_id", "n_copies", "size", "edits")).alias("all")
    )
    anchors = rows.groupBy("family", "inward", "n_packs").agg(
        first("anchor").alias("anchor")
    )
    packs = pack_members.join(
        anchors.withColumn("pack", expr("explode(sequence(0, n_packs - 1))")),
        ["family", "pack"],
    )
    edits = "transform(all.edits, it -> size(it))", "flatten(all.edits)"
    fields = "anchor", "all.set_id", "all.n_copies", "all.size", *edits
    return checkpoint_and_measure(
        packs.selectExpr("family", "pack", "inward", *fields).toDF(
            "family", "pack", "inward", *PACK_FIELDS
        )
    )


def _build_tiles(pairs: DataFrame, glance: Column) -> DataFrame:
    """Return ``family, pack, other, other_pack`` for each pair of distinct packs to compare."""

    def explode_pack_ids(count_column: str) -> Column:
        return explode(
            sequence(lit(0), when(glance, 0).otherwise(col(count_column) - 1))
        )

    rows = pairs.withColumn("pack", explode_pack_ids("n_packs"))
    # Tiles are cheap to shuffle but expensive to verify, so repartition the grid rows to balance the work.
    rows = rows.repartition(
        get_shuffle_partitions(pairs.sparkSession), "family", "pack", "other"
    )
    grid = rows.select(
        "family", "pack", "other", explode_pack_ids("n_others").alias("other_pack")
    )
    return checkpoint(grid.where("family != other OR pack > other_pack"))


def find_links(
    families: DataFrame,
    pairs: DataFrame,
    similarity: Similarity,
    glance: Column | bool = False,
) -> DataFrame:
    """Return ``set_id, reaches, n_links`` per tile: a set, its component's first set, and its linked document count.

    ``pairs`` comes from ``with_pack_counts`` and lists each ``family, other`` to compare once, including self-pairs.
    Where ``glance`` is true, only the first pack of each family is compared.
    """
    steps = partial(_build_packs, families, pairs), partial(
        _build_tiles, pairs, lit(glance)
    )
    packs, tiles = run_concurrently(families.sparkSession, *steps)
    other_packs = packs.renamed(
        "other", *(f"other_{name}" for name in packs.rows.columns[1:])
    )
    pack_pairs = attach(
        attach(tiles, packs, ["family", "pack"]),
        other_packs,
        HotKeys(tiles, "other", "other_pack"),
    )
    left = struct(*PACK_FIELDS).alias("left")
    right = struct(*(col(f"other_{name}").alias(name) for name in PACK_FIELDS)).alias(
        "right"
    )
    self_tiles = packs.rows.where("inward").select(left)
    return checkpoint(
        _decide(
            pack_pairs.select(left, right).unionByName(
                self_tiles, allowMissingColumns=True
            ),
            similarity,
        )
    )
