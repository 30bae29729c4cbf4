"""Test content-defined chunking and passage deduplication against a byte-by-byte reference implementation."""

import base64
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunker,
    compute_gear_hashes,
    remove_duplicate_passages,
)
from tests.llm.made_up import HASH_COLLISION_WORDS, documents, odd_rows, generate_text
from tests.llm.support import count_rows, stored
from tests.support import disable_broadcast_joins

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"


def random_text(
    seed: int, start_codepoint: int, stop_codepoint: int, length: int
) -> str:
    return "".join(
        map(
            chr,
            np.random.default_rng(seed).integers(
                start_codepoint, stop_codepoint, length
            ),
        )
    )


def reference_rolling_hashes(data: bytes) -> list[int]:
    hashes, state = [], 0
    for byte in data:
        state = ((state << 1) + int(GEAR_TABLE[byte])) % 2**16
        hashes.append(state)
    return hashes


def reference_chunks(text: str, max_bytes: int = 128) -> list[tuple[str, int]]:
    """Split the text into chunks and return each chunk's text and word count."""
    data = text.encode()
    hashes = reference_rolling_hashes(data)
    is_continuation = [0x80 <= byte < 0xC0 for byte in data]
    is_word_start = [
        0xE3 <= byte <= 0xE9
        or (byte not in WHITESPACE_BYTES and prev in WHITESPACE_BYTES)
        for prev, byte in pairwise(b" " + data)
    ]
    ranks = {
        i: (not is_word_start[i], hashes[i - 1])
        for i in range(16, len(data) - 15)
        if not is_continuation[i]
    }
    minima, cuts, step = [0], [0], max_bytes - 20
    for i, rank in ranks.items():
        if i - minima[-1] >= 16 and all(
            rank <= ranks.get(i + offset, rank) for offset in range(-15, 16)
        ):
            minima.append(i)
    for start, end in pairwise([*minima, len(data)] if data else []):
        for forced_cut in (
            range(start + step, end - 15, step) if end - start > max_bytes else ()
        ):
            cuts.append(
                next(i for i in range(forced_cut, 0, -1) if not is_continuation[i])
            )
        cuts.append(end)
    return [
        (data[i:end].decode(), max(sum(is_word_start[i:end]), (end - i) // 12))
        for i, end in pairwise(cuts)
    ]


def reference_chunk_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate passages and return ``doc_id, text, removed_chars, removed_spans``. IDs must be unique."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows):
        chunks, passages, start = reference_chunks(text), [], 0
        for index, (chunk_text, _) in enumerate(chunks):
            window, n_words = [], 0
            for chunk, word_count in chunks[index : index + 25]:
                if n_words < 25:
                    window = [*window, chunk]
                    n_words = n_words + word_count
            if n_words >= 25:
                passages.append((start, tuple(window), index))
            start += len(chunk_text)
        passages += [
            (start, tuple(chunk for chunk, _ in chunks[index:]), index)
            for start, _, index in passages[-1:]
        ]

        spans = []
        for start, window, _ in passages:
            source_id, source_start = first_seen.setdefault(window, (doc_id, start))
            end, prev_end = start + sum(map(len, window)), spans[-1][1] if spans else 0
            if source_id == doc_id or end <= prev_end:
                continue
            if (
                spans
                and start <= prev_end
                and (source_id, source_start - start + spans[-1][0]) == spans[-1][2:]
            ):
                spans[-1] = (spans[-1][0], end, *spans[-1][2:])
            else:
                spans.append(
                    (
                        max(start, prev_end),
                        end,
                        source_id,
                        source_start + max(prev_end - start, 0),
                    )
                )
        results.append(
            (
                doc_id,
                remove_spans(text, spans),
                sum(end - start for start, end, *_ in spans),
                spans,
            )
        )
    return results


def remove_spans(text: str, spans) -> str:
    for start, end, *_ in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_gear_hash_matches_rolling_reference():
    data = np.random.default_rng(1).integers(0, 256, 200, np.uint8)
    assert compute_gear_hashes(data).tolist() == reference_rolling_hashes(
        data.tobytes()
    )


@pytest.mark.parametrize("largest", [48, 128])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.text("ab \nß日ก😀", max_size=40), st.integers(1, 70)),
            max_size=3,
        ),
        max_size=3,
    )
)
@example([[(random_text(3, 0xE01, 0xE2F, 2000), 1)], [], [(generate_text(3, 500), 1)]])
def test_chunks_match_reference_and_respect_size_limits(largest, text_specs):
    texts = [
        "".join(fragment * n_repeats for fragment, n_repeats in spec)
        for spec in text_specs
    ]
    chunks = Chunker(16, largest).cut(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        actual = [
            (text[start:end], n_words)
            for text_index, start, end, n_words, _ in zip(*chunks)
            if text_index == i
        ]
        assert actual == reference_chunks(text, largest)
        assert all(
            min(16, len(text.encode())) <= len(chunk.encode()) <= largest
            for chunk, _ in actual
        )


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 2000), random_text(1, 0xE01, 0xE2F, 6000)],
    ids=["spaced", "unspaced"],
)
def test_chunks_cover_text_and_are_stable_under_insertions_and_batching(text):
    chunks = Chunker().cut(
        pa.array(
            [text, "new " + text[:5000] + " more words " + text[5000:], "ab", text]
        )
    )
    original, shifted, repeated = (
        chunks.digests[chunks.texts == i].tolist() for i in (0, 1, 3)
    )
    chunk_texts = [
        text[start:end]
        for start, end in zip(chunks.starts[: len(original)], chunks.ends)
    ]
    assert (
        chunk_texts == [chunk for chunk, _ in reference_chunks(text)]
        and "".join(chunk_texts) == text
    )
    assert (
        25 < len(text.encode()) / len(original) < 40
        and len({len(chunk) for chunk in chunk_texts}) > 5
    )
    assert repeated == original and len(set(original) - set(shifted)) <= 5


def test_crafted_collision_words_have_distinct_digests():
    assert len(set(Chunker().cut(pa.array(HASH_COLLISION_WORDS)).digests)) == 2


@pytest.mark.parametrize("sizes", [(8, 128), (16, 40)])
def test_rejects_invalid_chunk_sizes(sizes):
    with pytest.raises(ValueError):
        Chunker(*sizes)


def test_keeps_duplicate_passages_only_in_first_document(spark):
    passages = [generate_text(f"passage {i}", 51) for i in range(150)]
    passages.append(random_text(1, 0x4E00, 0x9FFF, 80))
    texts = {}
    for i, passage in enumerate(passages):
        for copy_index in range(200 if i == 0 else 2):
            doc_id = 1000 * copy_index + i
            texts[doc_id] = (
                f"{generate_text(f'before {doc_id}', copy_index % 40)} {passage}\n{generate_text(f'after {doc_id}', 30)}"
            )
    texts |= {
        -i: f"{generate_text(f'c{i}', 40)} {generate_text('short line', 15)}"
        for i in range(1, 50)
    }
    with disable_broadcast_joins(spark):
        deduped_rows = (
            remove_duplicate_passages(documents(spark, texts.items()))
            .orderBy("doc_id")
            .collect()
        )
    assert deduped_rows == reference_chunk_dedup(texts.items())
    for doc_id, _, n_removed, spans in deduped_rows:
        assert bool(spans) == (doc_id >= 1000)
        if spans:
            removed_text = texts[doc_id][spans[0].start : spans[-1].end]
            assert (
                len(removed_text) == n_removed
                and removed_text.strip() in passages[doc_id % 1000]
            )


def test_removes_shifted_passages_without_spaces(spark):
    thai = random_text(2, 0xE01, 0xE2F, 20_000)
    encoded = base64.b64encode(random.Random(1).randbytes(60_000)).decode()
    rows = [
        (1, thai),
        (2, encoded),
        (3, f"ก{thai[:9000]}ข{thai[9000:]}"),
        (4, f"x{encoded[:777]}y{encoded[777:]}"),
    ]
    deduped_rows = (
        remove_duplicate_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert deduped_rows == reference_chunk_dedup(rows)
    assert [row.text for row in deduped_rows[:2]] == [thai, encoded] and max(
        len(row.text) for row in deduped_rows[2:]
    ) < 200


def test_repeated_word_is_chunked_consistently_regardless_of_prefix(spark):
    rows = [(i, f"{generate_text(i, i)} {'spam ' * 60}") for i in range(1, 12)]
    deduped_rows = (
        remove_duplicate_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert deduped_rows == reference_chunk_dedup(rows) and all(
        row.removed_chars > 200 for row in deduped_rows[1:]
    )


def test_keeps_reordered_chunks(spark):
    lines = [generate_text(f"line {i}", 20) for i in range(12)]
    rows = [(1, " ".join(lines)), (2, " ".join(reversed(lines)))]
    rows += [
        (-i, f"{line} {prev_line}"[70:190])
        for i, (prev_line, line) in enumerate(pairwise(lines))
    ]
    assert (
        remove_duplicate_passages(documents(spark, rows))
        .where("removed_chars > 0")
        .isEmpty()
    )


def test_handles_edge_case_documents(spark):
    duplicate_rows = [(8, generate_text("repeated", 70))] * 2 + [
        (9, generate_text("long", 60_000)),
        (10, "spam " * 500),
    ]
    deduped_df = remove_duplicate_passages(
        documents(spark, [*odd_rows(), *duplicate_rows])
    )
    unchanged_rows = [
        (doc_id, text or "") for doc_id, text in odd_rows() if doc_id is not None
    ]
    emptied_rows = [(None, ""), (None, ""), (8, ""), (8, ""), (9, "")]
    assert count_rows(deduped_df.select("doc_id", "text")) == Counter(
        [*unchanged_rows, *emptied_rows, duplicate_rows[-1]]
    )
    assert remove_duplicate_passages(documents(spark, [])).isEmpty()
    assert remove_duplicate_passages(documents(spark, [(1, None)])).collect() == [
        (1, "", 0, [])
    ]


def test_job_is_consistent_with_brute_force_ngram_matching(spark, medium_dir):
    texts = dict(sorted(stored(medium_dir, "documents", "doc_id", "text")))

    def find_docs_with_duplicate_ngrams(n_words: int) -> set[int]:
        seen, duplicate_ids = set(), set()
        for doc_id, text in texts.items():
            words = text.split(" ")
            ngram_hashes = {
                hash(tuple(words[i : i + n_words]))
                for i in range(len(words) - n_words + 1)
            }
            duplicate_ids |= {doc_id} if ngram_hashes & seen else set()
            seen |= ngram_hashes
        return duplicate_ids

    deduped_rows = jobs.passage_dedup(spark, medium_dir).orderBy("doc_id").collect()
    assert deduped_rows == reference_chunk_dedup(texts.items())
    assert (
        set()
        < find_docs_with_duplicate_ngrams(50)
        <= {row.doc_id for row in deduped_rows if row.removed_chars}
        <= find_docs_with_duplicate_ngrams(10)
    )
    for doc_id, text, _, spans in deduped_rows:
        for start, end, source_id, source_start in spans:
            text = (
                text[:start]
                + texts[source_id][source_start:][: end - start]
                + text[start:]
            )
        assert text == texts[doc_id] and all(span.source_id < doc_id for span in spans)
