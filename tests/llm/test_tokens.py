"""Tests for tokenization and the flat files that store token IDs."""

import os
import weakref
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException

from halfstar.llm import jobs, tokens
from halfstar.llm.token_files import read_token_files, write_token_files
from tests.llm.made_up import (
    HASH_COLLISION_WORDS,
    documents,
    id_order,
    library_ids,
    odd_rows,
    generate_text,
)
from tests.llm.support import stored
from tests.support import collect_sorted_rows, disable_partition_coalescing

TRICKY_CHARACTERS = tokens.LETTERS + " .,;:!?'s\t\n\x0b\x1c\x85 ́ İΣ日😀09<|>" * 4


def load_word_cache(name: str = tokens.DEFAULT_TOKENIZER):
    return tokens._WordCache(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))


def encode_texts(cache, texts: list[str]) -> list[list[int]]:
    ids, offsets = cache.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def cache():
    return load_word_cache()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(TRICKY_CHARACTERS) | st.text(), min_size=1, max_size=4))
def test_word_cache_matches_full_text_tokenization(cache, texts):
    assert encode_texts(cache, texts) == [library_ids(text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "WORD_SLOTS", 16)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 900)
    small_cache = load_word_cache()
    for texts in [
        [generate_text(seed % 3, 100), generate_text(0, 50)] for seed in range(8)
    ]:
        assert encode_texts(small_cache, texts) == [library_ids(text) for text in texts]


@pytest.mark.parametrize("n_slots", [1, tokens.WORD_SLOTS])
def test_hash_collisions_are_resolved_by_comparing_bytes(monkeypatch, n_slots):
    monkeypatch.setattr(tokens, "WORD_SLOTS", n_slots)
    monkeypatch.setattr(tokens, "REMEMBERED_LIMBS", 40)
    small_cache = load_word_cache()
    words = [*HASH_COLLISION_WORDS, "responsibilitiez", "responsi", "a", "a\x00", "a"]
    for texts in [*([word] for word in words), words, [" ".join(words)], [""]] * 2:
        assert encode_texts(small_cache, texts) == [library_ids(text) for text in texts]


def test_worker_cache_is_reused_while_active_and_freed_when_idle(monkeypatch):
    freed_events = []

    class TrackedWordCache(tokens._WordCache):
        def __init__(self, definition):
            super().__init__(definition)
            freed_events.append(Event())
            weakref.finalize(self, freed_events[-1].set)

    monkeypatch.setattr(tokens, "_WordCache", TrackedWordCache)
    definition = Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )
    worker_cache = tokens._get_worker_cache.__wrapped__(definition)
    texts = [generate_text(1, 50), ""]
    expected = [library_ids(text) for text in texts]
    assert (
        encode_texts(worker_cache, texts)
        == encode_texts(worker_cache, texts)
        == expected
        and len(freed_events) == 1
    )
    assert freed_events[0].wait(timeout=15)
    assert encode_texts(worker_cache, texts) == expected and len(freed_events) == 2


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    name = "byte_bpe_50k.json"
    texts = ["Two  words\n here", ""]
    assert encode_texts(load_word_cache(name), texts) == [
        library_ids(text, name) for text in texts
    ]


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path):
    rows = [*odd_rows(), *((1000 - i, generate_text(i, 40)) for i in range(60))]
    with disable_partition_coalescing(spark):
        manifest = write_token_files(
            documents(spark, rows), tokens.Encoder(spark), f"{tmp_path}/a b", 2
        ).collect()
    loaded = read_token_files(spark, f"{tmp_path}/a b").orderBy("start").collect()
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in loaded]
    assert Counter(actual) == Counter(
        (doc_id, *library_ids(text), 2) for doc_id, text in rows
    )
    assert [row.doc_id for row in loaded] == sorted(
        (doc_id for doc_id, _ in rows), key=id_order
    )
    assert [row.start for row in loaded] == [
        0,
        *accumulate(row.n_tokens for row in loaded),
    ][:-1]

    all_tokens = [token for _, *ids in actual for token in ids]
    assert len(manifest) > 3
    for shard in manifest:
        stem = f"{tmp_path}/a b/shards/{shard.shard}"
        assert (
            np.memmap(f"{stem}.ids", "<u2", "r").tolist()
            == all_tokens[shard.first_token :][: shard.n_tokens]
        )
        starts = np.memmap(f"{stem}.offsets", "<u8", "r")[:-1] + shard.first_token
        assert starts.tolist() == [
            row.start for row in loaded[shard.first_doc :][: shard.n_docs]
        ]


def test_ignores_files_from_failed_attempts_and_earlier_runs(spark, tmp_path):
    class FailOnceEncoder(tokens.Encoder):
        def encode(self, texts, end_id):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up loss of an executor")
            return super().encode(texts, end_id)

    write_token_files(
        documents(spark, [(1, "one"), (2, "two")]),
        FailOnceEncoder(spark),
        str(tmp_path),
        2,
    )
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)).drop("ids")) == [
        (1, 0, 2),
        (2, 2, 2),
    ]
    write_token_files(documents(spark, []), tokens.Encoder(spark), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_rejects_truncated_file(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "one two")]), tokens.Encoder(spark), str(tmp_path), 2
    )
    next(tmp_path.rglob("*.ids")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="does not hold"):
        read_token_files(spark, str(tmp_path)).collect()


def test_job_reports_offsets_and_checksums(spark, small_dir):
    ids = {
        doc_id: [*library_ids(text), 2]
        for doc_id, text in sorted(stored(small_dir, "documents", "doc_id", "text"))
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    checksums = (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids.values())
    assert collect_sorted_rows(jobs.token_files(spark, small_dir)) == list(
        zip(ids, starts, map(len, ids.values()), checksums)
    )
