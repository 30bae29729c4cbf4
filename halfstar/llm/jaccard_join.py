"""An exact Jaccard similarity join on word shingles that uses set relations to skip work (Wang et al., 2017).

1. Prefilter documents that cannot link to any other, and deduplicate identical sets.
2. Group sets verified to be close to an anchor into a family, stored as edits (``jaccard_families``).
3. Generate candidate family pairs from a prefix index, skipping posting list entries by block and position
   (``jaccard_index``). A set with no close matches forms a singleton family.
4. Verify each family pair, deriving each set's results from those of its anchor (``jaccard_tiles``).

Shingles are compared by keyed 64-bit hashes. Texts are never truncated. A null or empty text, or one without
words, produces the empty set and has no links. Every row is treated as a document, so duplicate rows link to
each other. A null ``doc_id`` sorts last, and is used as a component's id only if all its ids are null. The
similarity threshold is inclusive. An empty table produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, struct

from halfstar.llm.arrays import BATCH_BYTES, SpanHash
from halfstar.llm.bloom import join_documents
from halfstar.llm.jaccard_families import (
    get_anchor_id,
    build_families,
    is_connected_to_anchor,
)
from halfstar.llm.jaccard_index import (
    find_candidate_pairs,
    build_prefixes,
    prefilter_sets,
)
from halfstar.llm.jaccard_tiles import (
    BOTH_CROWDED,
    family_sizes,
    find_links,
    with_pack_counts,
)
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import (
    ROW_KEYS,
    as_doc_id,
    wrap_in_struct,
    row_keys,
    text_or_empty,
)
from halfstar.operators.components import connected_components
from halfstar.operators.lookup import HotKeys, attach
from halfstar.operators.measured import Measured, checkpoint_and_measure
from halfstar.session import arrow_batches_of
from halfstar.sources.scratch import checkpoint

DEFAULT_SIMILARITY = Similarity()


def _connected_components(links: DataFrame) -> DataFrame:
    """Return ``set_id, component`` for every linked set. Each component is labelled with one of its set ids."""
    edges = links.selectExpr("set_id AS a", "reaches AS b").where("a != b").distinct()
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _self_pairs(sizes: DataFrame) -> DataFrame:
    return sizes.selectExpr("family", "family AS other")


def _find_family_components(
    families: DataFrame, pairs: Measured, similarity: Similarity
) -> DataFrame:
    """Compute ``_connected_components`` without comparing all pairs in large near-duplicate groups.

    Links within each family row are already known. One link is enough to merge two anchor-connected families, so
    if both have several packs, compare one pack of each first, and the rest only if the anchors stay disconnected.
    """
    first_pack_only = (
        is_connected_to_anchor("family")
        & is_connected_to_anchor("other")
        & expr(BOTH_CROWDED)
    )
    known_links = families.select(inline("members")).select("set_id", "reaches")
    links = known_links.union(
        find_links(families, pairs.rows, similarity, first_pack_only).drop("n_links")
    )
    components = _connected_components(links)
    if not pairs.totals["n_crowded"]:
        return components

    probed_pairs = pairs.rows.where(first_pack_only)
    labels = checkpoint_and_measure(components)
    for side in ("family", "other"):
        labelled = attach(
            probed_pairs.withColumn("set_id", get_anchor_id(side)),
            labels,
            "set_id",
            "left",
        )
        probed_pairs = labelled.select(
            *probed_pairs.columns,
            coalesce("component", "set_id").alias(f"{side}_component"),
        )
    disconnected = checkpoint_and_measure(
        probed_pairs.where("family_component != other_component")
    )
    if not disconnected.n_rows:
        return components
    return _connected_components(
        links.union(find_links(families, disconnected.rows, similarity).drop("n_links"))
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each row's keys, ``size``, component ``first_key`` and ``n_links`` (valid only with ``count_links``)."""
    texts = docs.select("doc_id", *row_keys(), text_or_empty().alias("text"))
    word_hash = SpanHash()
    rows = prefilter_sets(texts, similarity, word_hash)
    representative = F.min(
        struct(*ROW_KEYS, col("serial").alias("set_id"), "size", "n_own", "leads")
    ).alias("first")
    by_digest = (
        rows.where("may_link")
        .groupBy("digest")
        .agg(representative, count("*").alias("n_copies"))
    )
    distinct = checkpoint_and_measure(by_digest.select("digest", "n_copies", "first.*"))

    families = build_families(
        texts, distinct.rows.drop("digest"), similarity, word_hash
    )
    large_families = checkpoint_and_measure(family_sizes(families).where("n_rows > 1"))
    pairs = find_candidate_pairs(build_prefixes(families, similarity), similarity)
    sets = distinct.rows.select("digest", "n_copies", "set_id", "id_key")
    if count_links:
        self_pairs = _self_pairs(family_sizes(families).where("n_sets > 1"))
        links = find_links(
            families,
            with_pack_counts(pairs.union(self_pairs), large_families).rows,
            similarity,
        )
        link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_partners"))
        sets = sets.join(link_counts, "set_id", "left")
        components = _connected_components(links)
    else:
        self_pairs = _self_pairs(
            large_families.rows.where(~is_connected_to_anchor("family"))
        )
        components = _find_family_components(
            families,
            with_pack_counts(pairs.union(self_pairs), large_families),
            similarity,
        )
        sets = sets.withColumn("n_partners", lit(0))

    labelled = sets.join(components, "set_id", "left")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "set_id"))
    )
    min_keys = checkpoint_and_measure(
        labelled.groupBy("component").agg(
            F.min("id_key").alias("first_key"), count("*").alias("n")
        )
    )
    with_min_key = attach(
        labelled, min_keys, HotKeys(min_keys.rows, "component", counted_by="n")
    )
    assignments = checkpoint_and_measure(
        with_min_key.selectExpr(
            "digest", "first_key", "ifnull(n_partners, 0) + n_copies - 1 AS n_links"
        )
    )
    linked = attach(
        rows.where("may_link"),
        assignments,
        HotKeys(distinct.rows, "digest", counted_by="n_copies"),
    )
    return linked.unionByName(
        rows.where("NOT may_link").selectExpr(
            "*", "id_key AS first_key", "0L AS n_links"
        )
    )


def cluster_similar_documents(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component with its smallest id.

    ``count_links`` adds ``n_links``, the number of other rows a row links to. Unlike clustering alone, this requires
    verifying all pairs in large near-duplicate groups, in evenly sized tiles. Other input columns are ignored.
    """
    with arrow_batches_of(docs.sparkSession, BATCH_BYTES):
        clustered = _assign_components(docs, similarity, count_links)
    return clustered.select(
        as_doc_id("id_key").alias("doc_id"),
        col("size").alias("n_shingles"),
        as_doc_id("first_key").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each component, preserving all columns.

    Ties are all kept; use ``drop_exact_duplicates`` to remove repeated rows. Input column names cannot collide.
    """
    with arrow_batches_of(docs.sparkSession, BATCH_BYTES):
        duplicates = (
            _assign_components(docs, similarity, count_links=False)
            .where("id_key != first_key")
            .select(*ROW_KEYS)
        )
    return join_documents(
        wrap_in_struct(docs, "doc_id", *row_keys()),
        checkpoint_and_measure(duplicates),
        ROW_KEYS,
        "left_anti",
    ).select("row.*")
