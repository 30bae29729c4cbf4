"""Tests for the pipeline from documents to packed sequences."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from halfstar.llm.arrays import text_slices
from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import read_corpus_table
from halfstar.session import ARROW_BATCH_SETTING, run_concurrently
from halfstar.sources.store import read_table
from tests.llm.made_up import (
    documents,
    replace_random_words,
    library_ids,
    odd_rows,
    generate_text,
)
from tests.llm.support import count_rows, brute_force_jaccard_components, stored


def test_each_stage_processes_previous_stage_output(spark, tmp_path, medium_dir):
    sequences = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    tables = [
        read_table(spark, f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    source = read_corpus_table(spark, medium_dir, "documents")
    assert all(table.dtypes == source.dtypes for table in tables)
    non_toxic, exact_deduped, near_deduped, mixed = (
        sorted(count_rows(table).elements()) for table in tables
    )
    assert (
        set(mixed)
        < set(near_deduped)
        < set(exact_deduped)
        < set(non_toxic)
        < set(count_rows(source))
    )

    labels = stored(medium_dir, "labels", "doc_id", "toxic")
    non_toxic_ids = {row[0] for row in non_toxic}
    assert (
        np.mean([(doc_id in non_toxic_ids) != toxic for doc_id, toxic in labels]) > 0.98
    )
    first_row_by_text = {
        " ".join(f"|{row[1]}|".split()): row for row in reversed(non_toxic)
    }
    assert exact_deduped == sorted(first_row_by_text.values())
    components = brute_force_jaccard_components(
        [row[:2] for row in exact_deduped], Similarity(5, 80)
    )
    assert [row[0] for row in near_deduped] == sorted(
        {component for _, _, component, _ in components}
    )
    packed = np.concatenate([np.frombuffer(row.ids, "<u2") for row in sequences])
    assert Counter(packed.tolist()) == Counter(
        token for row in mixed for token in [*library_ids(row[1]), 0]
    )
    assert len(sequences) <= len(packed) / 2048 + 2


def run_all_stages(spark, data_dir: str, rows) -> tuple[list[Counter], int]:
    """Run every stage on the same rows; return each filter's ``(doc_id, text)`` counts and the packed token count."""
    docs = documents(spark, rows)
    tasks = (
        lambda stage=stage: stage(spark, docs, data_dir)
        for _, stage in corpus_pipeline.STAGES
    )
    *filtered, packed = run_concurrently(spark, *tasks)
    stage_counts = [count_rows(table) for table in filtered]
    assert all(table.columns == docs.columns for table in filtered) and set().union(
        *stage_counts
    ) <= set(count_rows(docs))
    return [
        Counter(row[:2] for row in counts.elements()) for counts in stage_counts
    ], sum(row.n_tokens for row in packed.collect())


def test_every_stage_handles_edge_case_rows(spark, medium_dir):
    # The insult is synthetic test data.
    toxic = (20, "you stupid worthless idiot")
    near_duplicate = (21, replace_random_words(generate_text("long", 60_000), 1, 5))
    rows = Counter([*odd_rows(), toxic, near_duplicate])
    (non_toxic, exact_deduped, near_deduped, mixed), n_packed = run_all_stages(
        spark, medium_dir, rows.elements()
    )
    assert rows - non_toxic == Counter([toxic])
    assert rows - exact_deduped == Counter(
        [
            (1, ""),
            (None, None),
            (6, generate_text("repeated", 70)),
            (None, generate_text("no id", 80)),
        ]
    )
    assert rows - near_deduped == Counter(
        [near_duplicate, (None, generate_text("no id", 80))]
    )
    assert Counter() < mixed < rows
    assert n_packed == sum(len(library_ids(text)) + 1 for _, text in rows.elements())


def test_every_stage_handles_empty_input(spark, small_dir):
    assert run_all_stages(spark, small_dir, []) == ([Counter()] * 4, 0)


@pytest.mark.parametrize("name", ["toxicity", "mixing", "packing"])
def test_stages_limit_arrow_batch_size(spark, tmp_path, monkeypatch, name):
    def checked_text_slices(batches, *n_bytes):
        for batch in batches:
            assert batch.nbytes < 5 * 2**20
            yield from text_slices([batch], *n_bytes)

    monkeypatch.setattr(f"halfstar.llm.{name}.text_slices", checked_text_slices)
    ids = spark.range(0, 40, numPartitions=1).toDF("doc_id")
    ids.selectExpr("doc_id", "repeat('document ', 20000) AS text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    ids.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    original_limit = spark.conf.get(ARROW_BATCH_SETTING)
    docs = read_corpus_table(spark, str(tmp_path), "documents")
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path)).count() > 0
    assert spark.conf.get(ARROW_BATCH_SETTING) == original_limit
