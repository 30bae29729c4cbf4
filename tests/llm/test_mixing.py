"""Tests for token budget allocation across the domain, language and source hierarchy."""

from collections import Counter, defaultdict

import pytest

from halfstar.llm import jobs
from halfstar.llm.mixing import MixtureConfig, allocate_budgets, plan_mixture
from halfstar.llm.tokens import Encoder
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import documents, library_ids, odd_rows, generate_text
from tests.llm.support import count_rows, stored
from tests.support import disable_broadcast_joins

LEAF_SCHEMA = (
    "domain string, lang string, source string, n_docs bigint, leaf_tokens bigint"
)


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((999, 999, 999, 999), (225, 75, 300, 400)),
        ((25, 999, 999, 999), (25, 275, 300, 400)),
        ((25, 75, 999, 999), (25, 75, 500, 400)),
        ((25, 75, 100, 999), (25, 75, 100, 800)),
        ((25, 75, 100, 300), (25, 75, 100, 300)),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, supply, expected
):
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "fr", "c"),
        ("books", "en", "d"),
    ]
    leaves = create_literal_table(
        spark, [(*path, 1, n) for path, n in zip(paths, supply)], LEAF_SCHEMA
    )
    config = MixtureConfig(
        weights={"domain": {"web": 0.6, "books": 0.4}, "source": {"a": 3}}, tokens=1000
    )
    assert (
        tuple(
            row.budget
            for row in allocate_budgets(leaves, config).rows.orderBy("source").collect()
        )
        == expected
    )


def test_each_leaf_samples_in_seeded_epoch_order_up_to_its_budget(spark):
    sources = ["big"] * 400 + ["small"] * 20 + [None] * 50 + ["banned"] * 30
    rows = [
        (i, generate_text(i, 1 + i % 30), "en", source)
        for i, source in enumerate(sources)
    ]
    config = MixtureConfig(
        weights={"source": {"banned": 0}}, tokens=6001, max_epochs=3, seed=7
    )
    docs = documents(spark, rows)
    with disable_broadcast_joins(spark):
        mixture = plan_mixture(docs, Encoder(spark), config)
        samples = mixture.readings().collect()
        mixed_counts = count_rows(mixture.documents(docs))

    budgets = {leaf.source: leaf.budget for leaf in mixture.leaves.rows.collect()}
    assert sorted(budgets.values()) == [2000, 2000, 2001] and "banned" not in budgets
    epochs = docs.selectExpr(
        "doc_id", "text", "source", "explode(sequence(0L, 2L)) AS pass"
    )
    expected = []
    for row in (
        epochs.selectExpr("*", "xxhash64(7, pass, doc_id, xxhash64(text)) at")
        .orderBy("pass", "at")
        .collect()
    ):
        if n_taken := min(budgets.get(row.source, 0), len(library_ids(row.text)) + 1):
            expected.append((row.doc_id, row["pass"], n_taken))
            budgets[row.source] -= n_taken
    samples.sort(key=lambda row: (row.epoch, row.position))
    assert [(row.doc_id, row.epoch, row.n_taken) for row in samples] == expected
    assert max(row.epoch for row in samples) > 0
    rows_by_id = {row.doc_id: tuple(row) for row in docs.collect()}
    assert mixed_counts == Counter(rows_by_id[row.doc_id] for row in samples)


@pytest.mark.parametrize("rows", [odd_rows(), []])
def test_oversized_budget_samples_every_edge_case_row_in_every_epoch(spark, rows):
    docs = documents(spark, rows)
    mixture = plan_mixture(
        docs, Encoder(spark), MixtureConfig(corpus_share=5, max_epochs=2)
    )
    assert count_rows(mixture.documents(docs)) == count_rows(docs) + count_rows(docs)
    expected = Counter(
        (doc_id, epoch, len(library_ids(text)) + 1)
        for doc_id, text in rows
        for epoch in (0, 1)
    )
    assert (
        count_rows(mixture.readings().select("doc_id", "epoch", "n_taken")) == expected
    )


def test_duplicate_rows_are_sampled_or_skipped_together_under_tight_budget(spark):
    rows = [(i, generate_text(i, 10)) for i in range(60)] * 3
    docs = documents(spark, rows)
    n_tokens = {doc_id: len(library_ids(text)) + 1 for doc_id, text in rows}
    mixture = plan_mixture(docs, Encoder(spark), MixtureConfig(tokens=2000))
    sampled_ids = [
        row.doc_id for row in mixture.readings().orderBy("position").collect()
    ]
    assert set(Counter(sampled_ids).values()) == {3} and count_rows(
        mixture.documents(docs).select("doc_id")
    ) == Counter(zip(sampled_ids))
    assert (
        sum(map(n_tokens.get, sampled_ids[:-3]))
        < 2000
        <= sum(map(n_tokens.get, sampled_ids))
        < sum(n_tokens.values()) * 2
    )


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {"colour": {}}}, {"weights": {"lang": {"en": -1}}}, {"tokens": -1}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)


def test_job_allocates_full_budget_in_target_proportions(spark, medium_dir):
    total_tokens = sum(
        len(library_ids(text)) + 1 for text, in stored(medium_dir, "documents", "text")
    )
    tokens_by_domain = defaultdict(int)
    for row in jobs.source_mixture(spark, medium_dir).collect():
        tokens_by_domain[row.domain] += row.n_taken
    assert sum(tokens_by_domain.values()) == round(0.7 * total_tokens)
    percentages = {
        domain: 100 * n_tokens / sum(tokens_by_domain.values())
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(jobs.RECIPE.weights["domain"], abs=0.01)
