"""Tests for ranking, running aggregates and exact quantiles."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr

from halfstar.operators import quantiles, ranking
from halfstar.operators.quantiles import exact_quantiles, order_statistics
from halfstar.operators.ranking import (
    running_min,
    running_sum,
    get_top_k_per_group,
    get_top_k_with_ties,
    with_running_aggregates,
)
from halfstar.sources.scratch import create_literal_table
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    disable_partition_coalescing,
)


@pytest.mark.parametrize("single_range_bytes", [0, ranking.SINGLE_RANGE_BYTES])
def test_running_aggregates_carry_across_range_partitions(
    spark, monkeypatch, single_range_bytes
):
    monkeypatch.setattr(ranking, "SINGLE_RANGE_BYTES", single_range_bytes)
    df = (
        spark.range(1000)
        .selectExpr("id", "if(id IN (300, 900), -id, NULL) AS rare")
        .repartition(5)
    )
    with disable_partition_coalescing(spark):
        result = collect_sorted_rows(
            with_running_aggregates(
                df, ["id"], total=running_sum("id"), lowest=running_min("rare")
            )
        )
    assert [total for _, _, total, _ in result] == list(accumulate(range(1000)))
    assert [lowest for *_, lowest in result] == [None] * 300 + [-300] * 600 + [
        -900
    ] * 100


def test_top_k_keeps_ties_with_equal_rank(spark):
    counts_df = create_literal_table(
        spark, [(n,) for n in (9, 8, 7, 6, 5, 5, 1)], "n bigint"
    )
    assert collect_sorted_rows(get_top_k_with_ties(counts_df, "n", 5)) == [
        (5, 5),
        (5, 5),
        (6, 4),
        (7, 3),
        (8, 2),
        (9, 1),
    ]


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = get_top_k_per_group(
        spark.range(100).withColumn("group", expr("id % 2")), ["group"], [desc("id")], 2
    )
    assert "WindowGroupLimit" in get_physical_plan(top_k_df).split("Exchange")[1]
    assert collect_sorted_rows(top_k_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e15, 1e15) | st.sampled_from([0.0, 1.0, 1.0 + 1e-15, 3.5]),
        min_size=1,
        max_size=60,
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = create_literal_table(
        spark, [(0, value) for value in [*values, None]], "series int, value double"
    )
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    assert exact_quantiles(df, probabilities)[0] == pytest.approx(
        np.quantile(values, probabilities), rel=1e-9
    )


def test_order_statistics_converge_to_exact_bigints(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 8)
    rng = np.random.default_rng(3)
    series = {
        0: [2**62 + int(offset) for offset in rng.integers(0, 3000, 900)]
        + [2**62 + 1000] * 450,
        5: [-3, -3, 8],
    }
    df = create_literal_table(
        spark,
        [(series_id, value) for series_id in series for value in series[series_id]],
        "series int, value bigint",
    )
    result = order_statistics(df, lambda n: [1, n // 3, n // 2 + 1, n - 1])
    assert set(result) == set(series)
    for series_id, (n_values, statistics) in result.items():
        sorted_values = sorted(series[series_id])
        assert n_values == len(sorted_values)
        for rank, value, n_below, n_equal in statistics:
            assert (value, n_below, n_equal) == (
                sorted_values[rank - 1],
                sorted_values.index(value),
                sorted_values.count(value),
            )
