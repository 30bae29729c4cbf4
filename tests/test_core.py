"""Tests for the k-core computation and the connected components used to speed it up."""

from collections import Counter

import pytest

from halfstar.jobs import JOBS
from halfstar.operators import core
from halfstar.operators.components import connected_components
from halfstar.sources.scratch import create_literal_table
from tests.support import (
    load_pandas_table,
    collect_sorted_rows,
    disable_broadcast_joins,
)

PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def prune_by_min_support(pairs: list[tuple], min_support: int) -> list[tuple]:
    """Drop pairs whose user or movie has degree below ``min_support``, repeating until convergence."""
    while True:
        user_degrees, movie_degrees = Counter(pair[0] for pair in pairs), Counter(
            pair[1] for pair in pairs
        )
        remaining_pairs = [
            pair
            for pair in pairs
            if min(user_degrees[pair[0]], movie_degrees[pair[1]]) >= min_support
        ]
        if remaining_pairs == pairs:
            return sorted(pairs)
        pairs = remaining_pairs


@pytest.mark.parametrize("steps_per_shortcut", [1, core.STEPS_PER_SHORTCUT])
def test_k_core_matches_iterative_pruning(
    spark, awkward_dir, monkeypatch, steps_per_shortcut
):
    monkeypatch.setattr(core, "STEPS_PER_SHORTCUT", steps_per_shortcut)
    pairs = [
        (*pair, n)
        for pair, n in load_pandas_table(awkward_dir, "train")
        .groupby(["user_id", "movie_id"])
        .size()
        .items()
    ]
    expected = prune_by_min_support(pairs, 5)
    assert 0 < len(expected) < len(pairs)
    assert (
        collect_sorted_rows(JOBS["dense_rating_core"](spark, awkward_dir)) == expected
    )


def test_prunes_short_chain_and_keeps_cycle(spark):
    cycle = [(100, 100), (100, 101), (101, 100), (101, 101)]
    chain = [(node, node + offset) for node in range(98, 100) for offset in (0, 1)]
    with disable_broadcast_joins(spark):
        assert (
            collect_sorted_rows(
                core.compute_k_core(
                    create_literal_table(spark, cycle + chain, PAIR_SCHEMA),
                    min_support=2,
                )
            )
            == cycle
        )


def test_prunes_long_chain_in_few_iterations_and_keeps_ring(spark, monkeypatch):
    ring = [
        (-1 - node, -1 - (node + offset) % 200)
        for node in range(200)
        for offset in range(5)
    ]
    chain = [(node, node + offset) for node in range(3000) for offset in range(5)]
    iterations, original_fn = [], core._take_stock
    monkeypatch.setattr(
        core,
        "_take_stock",
        lambda nodes: iterations.append(nodes) or original_fn(nodes),
    )
    pairs = create_literal_table(spark, [*ring, *chain, (1500, -1)], PAIR_SCHEMA)
    assert collect_sorted_rows(core.compute_k_core(pairs)) == sorted(ring)
    assert len(iterations) < 20


def test_prunes_bands_wider_than_min_support_in_few_iterations(spark, monkeypatch):
    ring = [
        (-1 - node, -1 - (node + offset) % 200)
        for node in range(200)
        for offset in range(6)
    ]
    users_by_width = {6: range(60_000, 63_000), 7: range(70_000, 73_000)}
    bands = [
        (user, user + offset)
        for width, users in users_by_width.items()
        for user in users
        for offset in range(width)
    ]
    iterations, original_fn = [], core._take_stock
    monkeypatch.setattr(
        core,
        "_take_stock",
        lambda nodes: iterations.append(nodes) or original_fn(nodes),
    )
    monkeypatch.setattr(core, "STEPS_PER_SHORTCUT", 2)
    assert collect_sorted_rows(
        core.compute_k_core(
            create_literal_table(spark, [*ring, *bands, (61_500, -1)], PAIR_SCHEMA)
        )
    ) == sorted(ring)
    assert len(iterations) < 10


def test_pruning_propagates_across_size_limited_regions(spark, monkeypatch):
    monkeypatch.setattr(core, "REGION_NODES", 24)
    monkeypatch.setattr(core, "STEPS_PER_SHORTCUT", 1)
    pairs = [
        (node, node + offset)
        for node in range(70)
        for offset in range(6 if node < 60 else 12)
    ]
    assert (
        collect_sorted_rows(
            core.compute_k_core(create_literal_table(spark, pairs, PAIR_SCHEMA))
        )
        == prune_by_min_support(pairs, 5)
        != []
    )


def test_pruned_pairs_are_not_rescanned(spark, monkeypatch):
    spilled_dfs, original_spill = [], core.spill
    monkeypatch.setattr(
        core,
        "spill",
        lambda df: spilled_dfs.append(original_spill(df)) or spilled_dfs[-1],
    )
    chain = [(node, node + offset) for node in range(3) for offset in (0, 1)]
    isolated_pairs = [(-node, -node) for node in range(1, 500)]
    assert core.compute_k_core(
        create_literal_table(spark, chain + isolated_pairs, PAIR_SCHEMA), min_support=2
    ).isEmpty()
    assert spilled_dfs[1].count() <= len(chain)


@pytest.mark.parametrize("last_edges", [0, 1000])
def test_connected_components_of_paths_stars_and_self_loops(
    spark, monkeypatch, last_edges
):
    monkeypatch.setattr("halfstar.operators.components.LAST_EDGES", last_edges)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, leaf) for leaf in range(101, 140)] * 2
        + [(200, 200)]
    )
    assignments = (
        connected_components(create_literal_table(spark, edges, "a bigint, b bigint"))
        .toArrow()
        .to_pandas()
    )
    components = sorted(
        sorted(nodes) for _, nodes in assignments.groupby("component").node
    )
    assert components == [list(range(61)), list(range(100, 140)), [200]]
