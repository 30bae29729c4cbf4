"""Test exact deduplication and the Bloom filter that keeps most rows out of the shuffle."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from halfstar.llm import bloom, exact_dedup, jobs, jobs_sql
from halfstar.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from halfstar.llm.tables import wrap_in_struct, read_corpus_table, row_keys
from halfstar.operators.measured import checkpoint_and_measure
from tests.llm.made_up import documents, id_order, odd_rows
from tests.llm.support import (
    count_rows,
    fail_first_task_attempt,
    uses_python_workers,
    run_duckdb_query,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    disable_broadcast_joins,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \n b",
    "a\x0b\x0c\rb",
    " a b",
    "a b\n",
    "a b ",
    "A b",
    "a b",
    "ab",
    " ",
]
ROWS = [
    *odd_rows(),
    *enumerate(WHITESPACE_VARIANTS, start=20),
    *((900 - i, "a crowd") for i in range(300)),
]


def groups() -> dict[str, list]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(ROWS, key=lambda row: id_order(row[0])):
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return ids_by_digest


def test_marks_all_edge_case_rows_with_task_retries(spark):
    with disable_broadcast_joins(spark):
        actual = count_rows(
            mark_exact_duplicates(
                fail_first_task_attempt(
                    documents(spark, ROWS).select("doc_id", "text", "digest", "n")
                )
            )
        )
    assert actual == Counter(
        (doc_id, ids[0], len(ids), index == 0, digest)
        for digest, ids in groups().items()
        for index, doc_id in enumerate(ids)
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and not uses_python_workers(deduped_df)
    assert count_rows(deduped_df) <= count_rows(docs_df)
    assert count_rows(deduped_df.select("doc_id")) == Counter(
        (ids[0],) for ids in groups().values()
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    docs_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "string(id % 48000) AS text"
    )
    candidates_df, unique_df = exact_dedup.split_duplicate_candidates(docs_df)
    assert candidates_df.where("id_key % 48000 < 2000").count() == 4000
    assert 50_000 - unique_df.count() == candidates_df.count() < 4000 + 0.02 * 46_000


def test_first_pass_merges_bounded_pages_into_duplicate_bits(spark):
    hashes_df = spark.range(30_000, numPartitions=5).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 25000)) AS hash"
    )
    pages_df = exact_dedup.build_partition_pages(
        hashes_df.withColumn("word", bloom.bloom_word_index(col("hash"), 2**15)), 2**11
    )
    assert (
        pages_df.count() == 5 * 16
        and pages_df.selectExpr("max(size(places))").first()[0] < 1300
    )

    seen_bits = defaultdict(int)
    duplicate_bits = defaultdict(int)
    for (hash_value,) in hashes_df.collect():
        word, bits = (hash_value >> 24) % 2**15, sum(
            {1 << (hash_value >> shift) % 64 for shift in (0, 6, 12, 18)}
        )
        duplicate_bits[word] |= seen_bits[word] & bits
        seen_bits[word] |= bits
    actual = {
        word: bits % 2**64
        for word, bits in exact_dedup.find_duplicate_bits(pages_df, 2**11).collect()
    }
    assert actual == {word: bits for word, bits in duplicate_bits.items() if bits}


def test_sharded_bloom_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(bloom, "SHARD_WORDS", 256)
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id % 17000) AS text"
    )
    assert (
        6000
        <= exact_dedup.split_duplicate_candidates(docs_df)[0].count()
        < 6000 + 0.02 * 14_000
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df).select("doc_id")) == [
        (doc_id,) for doc_id in range(17_000)
    ]


def test_shard_range_filters_are_pushed_down_without_shuffle(
    spark, monkeypatch, small_dir
):
    monkeypatch.setattr(bloom, "SHARD_WORDS", 4)
    docs_df = wrap_in_struct(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", *row_keys()
    )
    candidates_df, _ = bloom.prefilter_documents(
        docs_df,
        checkpoint_and_measure(docs_df.select("id_key").where("id_key % 8 = 0")),
        ["id_key"],
    )
    assert "GreaterThanOrEqual(doc_id" in get_physical_plan(
        candidates_df
    ) and "Exchange" not in get_physical_plan(candidates_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("shard_words", [16, 64])
def test_bloom_joins_match_regular_joins_with_one_or_more_shards(
    spark, monkeypatch, how, shard_words
):
    monkeypatch.setattr(bloom, "SHARD_WORDS", shard_words)
    docs_df = (
        spark.range(2000)
        .selectExpr("nullif(id, 30) AS doc_id")
        .select("*", row_keys()[0])
    )
    lookup_df = docs_df.where("ifnull(doc_id, 0) % 15 = 0").selectExpr(
        "id_key", "id_key / 2 AS half"
    )
    expected_df = docs_df.join(lookup_df, "id_key", how)
    with disable_broadcast_joins(spark):
        for join_fn in (bloom.join_few, bloom.join_documents):
            assert count_rows(
                join_fn(docs_df, checkpoint_and_measure(lookup_df), ["id_key"], how)
            ) == count_rows(expected_df)


def test_job_matches_reference_sql(spark, medium_dir):
    marked_df = jobs.exact_copies(spark, medium_dir)
    assert_same_rows(marked_df, run_duckdb_query(jobs_sql.EXACT_COPIES, medium_dir))
    assert not uses_python_workers(marked_df)
