"""Tests for bin-packing plans and sequence assembly."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import jobs
from halfstar.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from halfstar.llm.packing_plan import (
    SOLVER_PRESETS,
    solve_knapsack,
    plan_sequences,
    solve_lp_relaxation,
)
from halfstar.llm.tokens import Encoder
from halfstar.sources.scratch import create_literal_table
from tests.llm.made_up import (
    documents,
    library_ids,
    odd_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.support import stored
from tests.support import collect_sorted_rows, disable_broadcast_joins


def make_length_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def split_into_chunks(rows, capacity: int) -> list[tuple]:
    tokenized = [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows]
    return [
        (doc_id, start // capacity, tuple(ids[start : start + capacity]))
        for doc_id, ids in tokenized
        for start in range(0, len(ids), capacity)
    ]


@given(st.lists(st.integers(0, 9), min_size=1, max_size=25))
def test_knapsack_matches_reference_recurrence(values):
    prices, best = [0, *values], [0]
    for capacity in range(1, len(prices)):
        best.append(
            max(
                prices[length] + best[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    assert solve_knapsack(np.array(prices, float)).tolist() == best


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 20) | st.integers(1, 10**11), max_size=8
    )
)
def test_plan_satisfies_demand_exactly(counts):
    plan = plan_sequences(make_length_histogram(40, counts))
    planned_counts = Counter()
    for lengths, copies in plan.items():
        assert 0 < sum(lengths) <= 40 and copies > 0
        for length in lengths:
            planned_counts[length] += copies
    assert planned_counts == counts


@pytest.mark.parametrize(
    ("counts", "fewest"),
    [
        # Best-fit decreasing needs 11,000 sequences here.
        ({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 9000),
        # Filling whole sequences with short pieces would leave each long piece in its own sequence.
        ({55: 1000, 10: 4000}, 1000),
    ],
)
def test_lp_solver_is_near_optimal_where_greedy_packing_is_not(counts, fewest):
    demand = make_length_histogram(100, counts)
    assert (
        fewest - 1e-6
        <= min(solve_lp_relaxation(demand, preset).total() for preset in SOLVER_PRESETS)
        <= 1.02 * fewest
    )
    assert plan_sequences(demand).total() <= 1.02 * fewest


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Find the minimum number of sequences by exhaustive search over piece orderings."""
    counts = []
    for i, length in enumerate(lengths):
        remaining = lengths[:i] + lengths[i + 1 :]
        needs_new_sequence = length > room
        counts.append(
            needs_new_sequence
            + fewest_sequences(
                remaining, capacity, (capacity if needs_new_sequence else room) - length
            )
        )
    return min(counts, default=0)


def test_small_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    gap_counts = Counter()
    for lengths in np.sort(np.random.default_rng(1).integers(3, 18, (60, 10))):
        plan = plan_sequences(np.bincount(lengths, minlength=31))
        gap_counts[plan.total() - fewest_sequences(tuple(lengths.tolist()), 30)] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 54


def test_each_piece_of_edge_case_documents_is_packed_exactly_once(spark):
    rows = [*odd_rows(), *((100 + i, generate_text(i, i % 50)) for i in range(300))]
    with disable_broadcast_joins(spark):
        pieces = split_into_pieces(documents(spark, rows), Encoder(spark), 64, 0)
        sequences = assemble_sequences(pack_pieces(pieces, 64)).collect()
    actual = Counter()
    for _, n_tokens, doc_ids, piece_indices, lengths, ids in sequences:
        assert sum(lengths) == n_tokens == len(ids) / 2 <= 64
        parts = np.split(np.frombuffer(ids, "<u2"), np.cumsum(lengths)[:-1])
        actual.update(
            zip(
                doc_ids,
                piece_indices,
                (tuple(part.tolist()) for part in parts),
                strict=True,
            )
        )
    assert actual == Counter(split_into_chunks(rows, 64))
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_preserves_extra_columns_and_overwrites_stale_placements(spark):
    pieces = with_conflicting_columns(
        create_literal_table(spark, [(3,), (3,), (2,)], "length bigint")
    )
    packed = pack_pieces(pieces, 8)
    assert sorted(packed.columns) == sorted(pieces.columns)
    assert collect_sorted_rows(packed.select("sequence_id", "offset", "rank")) == [
        (0, offset, "theirs") for offset in (0, 3, 6)
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="cannot be packed"):
        pack_pieces(create_literal_table(spark, [(1,), (length,)], "length bigint"), 8)


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(split_into_pieces(documents(spark, []), Encoder(spark), 8, 0), 8)
    ).isEmpty()


def test_job_packs_contiguously_and_close_to_lower_bound(spark, medium_dir):
    packed = jobs.packed_pieces(spark, medium_dir).orderBy("offset").collect()
    sequences = defaultdict(list)
    expected = [
        (doc_id, piece, 2048 * piece, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, piece, ids in split_into_chunks(
            stored(medium_dir, "documents", "doc_id", "text"), 2048
        )
    ]
    assert sorted(row[:5] for row in packed) == sorted(expected)
    for row in packed:
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= 2048
    assert len(sequences) <= sum(row.length for row in packed) / 2048 + 2
