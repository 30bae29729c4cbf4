"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jaccard_families, jaccard_index, jaccard_tiles, jobs
from halfstar.llm.arrays import SpanHash, text_slices
from halfstar.llm.jaccard_families import group_similar_sets, intersection_sizes
from halfstar.llm.jaccard_index import find_candidate_pairs, prefilter_sets
from halfstar.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import row_keys
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import documents, replace_random_words, odd_rows, generate_text
from tests.llm.support import count_rows, brute_force_jaccard_components, stored
from tests.support import collect_sorted_rows, disable_broadcast_joins


def make_overlapping_documents() -> list[tuple]:
    """Build rows with a near-duplicate cluster, a similarity chain, shared passages, threshold ties and tiny-vocabulary texts."""
    rng = random.Random(3)
    base_text = generate_text("crowd", 150)
    chain_words = generate_text("chain", 400).split()
    texts = [replace_random_words(base_text, i, i % 5) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text('licence', 60)} {generate_text(i, i % 20)}" for i in range(80)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 14))) for _ in range(150)]
    texts += [
        generate_text("tie", 24),
        generate_text("tie", 20),
        generate_text("miss", 25),
        generate_text("miss", 20),
        "É",
        "é",
        "one\t",
    ]
    texts.append(replace_random_words(generate_text("long", 60_000), 1, 100))
    return [*odd_rows(), *zip(rng.sample(range(10, 5000), len(texts)), texts)]


def make_templated_documents(
    n_docs: int, n_stock: int, paragraphs_per_doc: int = 6
) -> list[tuple]:
    """Build documents by concatenating random samples of ``n_stock`` boilerplate paragraphs."""
    rng = random.Random(4)
    paragraphs = [generate_text(f"stock {i}", 50) for i in range(n_stock)]
    return [
        (doc_id, " ".join(rng.sample(paragraphs, paragraphs_per_doc)))
        for doc_id in range(n_docs)
    ]


@pytest.fixture
def tile_work(monkeypatch) -> Counter:
    """Count the ``tiles`` evaluated and the ``shingles`` sent to them."""
    metrics = Counter()
    original_decide = jaccard_tiles._decide

    def decide_with_metrics(tiles, similarity):
        size_exprs = (
            f"ifnull(array_size({side}.{field}), 0)"
            for side in ("left", "right")
            for field in ("anchor", "edits")
        )
        metrics.update(
            tiles.selectExpr(
                "count(*) tiles", f"ifnull(sum({'+'.join(size_exprs)}), 0) shingles"
            )
            .first()
            .asDict()
        )
        return original_decide(tiles, similarity)

    monkeypatch.setattr(jaccard_tiles, "_decide", decide_with_metrics)
    return metrics


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 50)])
def test_links_and_components_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_families, "PACK_SETS", 16)
    actual = cluster_similar_documents(
        documents(spark, make_overlapping_documents()), similarity, count_links=True
    )
    assert count_rows(actual) == Counter(
        brute_force_jaccard_components(make_overlapping_documents(), similarity)
    )


def test_deduplication_keeps_first_document_per_component_when_tiles_are_pruned(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_families, "PACK_SETS", 3)
    monkeypatch.setattr(jaccard_index, "BLOCK_ENTRIES", 5)
    rows = make_overlapping_documents()
    expected = [
        row
        for row, (doc_id, _, component_id, _) in zip(
            rows, brute_force_jaccard_components(rows, Similarity())
        )
        if doc_id == component_id
    ]
    with disable_broadcast_joins(spark):
        assert count_rows(drop_near_duplicates(documents(spark, rows))) == count_rows(
            documents(spark, expected)
        )


def test_near_duplicate_cluster_requires_linear_work(spark, monkeypatch, tile_work):
    monkeypatch.setattr(jaccard_families, "PACK_SETS", 10)
    near_duplicates = documents(
        spark,
        [(i, replace_random_words(generate_text(0, 200), i, 1)) for i in range(2000)],
    )
    assert collect_sorted_rows(
        cluster_similar_documents(near_duplicates).select("component_id").distinct()
    ) == [(0,)]
    # Comparing all 200 packs pairwise would take 20,000 tiles.
    assert tile_work["tiles"] < 1500


def test_single_link_merges_two_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard_families, "PACK_SETS", 4)
    words = generate_text("bridge", 2400).split()
    texts = [
        " ".join(words[start : start + 2000] + [str(copy)])
        for start in (0, 230)
        for copy in range(60)
    ]
    rows = list(enumerate([*texts, " ".join(words[12:2012])]))
    assert {
        row[2] for row in brute_force_jaccard_components(rows[:-1], Similarity())
    } == {0, 60}
    assert collect_sorted_rows(
        cluster_similar_documents(documents(spark, rows))
        .select("component_id")
        .distinct()
    ) == [(0,)]


def test_templated_document_clusters_match_brute_force(spark):
    rows = make_templated_documents(600, n_stock=11)
    expected = brute_force_jaccard_components(rows, Similarity(4, 85))
    assert sum(n_links > 0 for *_, n_links in expected) > 300
    assert (
        collect_sorted_rows(
            cluster_similar_documents(
                documents(spark, rows), Similarity(4, 85), count_links=True
            )
        )
        == expected
    )


def test_unlinked_templated_documents_are_pruned_before_tiling(spark, tile_work):
    rows = make_templated_documents(8000, n_stock=60)
    n_combinations = len({frozenset(text.split()) for _, text in rows})
    components = (
        cluster_similar_documents(documents(spark, rows), Similarity(4, 85))
        .select("component_id")
        .distinct()
    )
    assert components.count() == n_combinations > 7990
    # Half of all pairs share a paragraph, yet tiles receive less than 1% of the documents' shingles.
    assert tile_work["shingles"] < 0.01 * 8000 * 300


def test_handles_empty_input_and_unlinked_documents(spark):
    assert cluster_similar_documents(documents(spark, [])).isEmpty()
    unlinked = documents(spark, [(1, None), (2, ""), (3, "a")])
    assert collect_sorted_rows(cluster_similar_documents(unlinked)) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 3),
    ]


def test_prefilter_excludes_documents_that_only_share_a_line(spark):
    rows = [
        (i, f"{generate_text('line', 12)} {generate_text(i, 500)}") for i in range(100)
    ]
    texts = documents(
        spark, [*rows, (100, replace_random_words(rows[7][1], 1, 5))]
    ).select(*row_keys(), "text")
    assert collect_sorted_rows(
        prefilter_sets(texts, Similarity(), SpanHash())
        .where("may_link")
        .select("id_key")
    ) == [(7,), (100,)]


def test_index_filters_candidates_by_size_position_and_sketch(spark):
    def make_entry(family: int, size: int, position: int, bucket: int = 0) -> tuple:
        sketch = [size * (i == bucket) for i in range(jaccard_index.SKETCH_BUCKETS)] * 2
        return family, size, [-family, 1], [0, position], sketch

    entries = [
        make_entry(1, 100, 0),
        make_entry(2, 100, 11),
        make_entry(3, 100, 12),
        make_entry(4, 79, 0),
        make_entry(5, 80, 0),
    ]
    schema = "family bigint, size bigint, keys array<bigint>, positions array<int>, sketch array<int>"
    prefixes = create_literal_table(
        spark, [*entries, make_entry(6, 100, 0, bucket=1)], schema
    )
    assert collect_sorted_rows(find_candidate_pairs(prefixes, Similarity())) == [
        (1, 2),
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=2, max_size=8))
def test_intersection_sizes_from_anchor_diffs_are_exact(sets):
    actual = intersection_sizes(
        [np.array(sorted(shingles ^ sets[-1]), int) for shingles in sets],
        np.array([*map(len, sets)]),
        2,
    )
    assert actual.tolist() == [
        [len(left & right) for right in sets] for left in sets[:2]
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 5), min_size=1), min_size=1, max_size=12))
def test_set_is_assigned_to_first_similar_anchor(sets):
    def is_similar(left: int, right: int) -> bool:
        return 100 * len(sets[left] & sets[right]) >= 64 * len(sets[left] | sets[right])

    groups = [
        group.tolist()
        for group in group_similar_sets(
            [np.array(sorted(shingles)) for shingles in sets], Similarity()
        )
    ]
    assert sorted(sum(groups, [])) == list(range(len(sets)))
    for group in groups:
        assert {
            next(
                candidate[0] for candidate in groups if is_similar(candidate[0], member)
            )
            for member in group
        } == {group[0]}


def test_jobs_match_brute_force(spark, medium_dir):
    expected = sorted(
        brute_force_jaccard_components(
            stored(medium_dir, "documents", "doc_id", "text"), Similarity(4, 85)
        )
    )
    assert collect_sorted_rows(jobs.jaccard_link_counts(spark, medium_dir)) == expected
    assert collect_sorted_rows(jobs.jaccard_components(spark, medium_dir)) == [
        row[:3] for row in expected
    ]


def test_limits_arrow_batch_size_for_long_texts(spark, monkeypatch):
    def checked_text_slices(batches):
        for batch in batches:
            assert batch.nbytes < 5 * 2**20
            yield from text_slices([batch])

    monkeypatch.setattr(jaccard_index, "text_slices", checked_text_slices)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    text_expr = "repeat(md5(string(id DIV 2)), 4000) AS text"
    original_limit = spark.conf.get(conf_key)
    docs = spark.range(0, 100, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    assert count_rows(cluster_similar_documents(docs, count_links=True)) == Counter(
        (i, 1, i - i % 2, 1) for i in range(100)
    )
    assert spark.conf.get(conf_key) == original_limit
