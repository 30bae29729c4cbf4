"""Tests for size-aware broadcast joins and salted joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from halfstar.operators.lookup import KeyedFacts, attach
from halfstar.operators.measured import checkpoint_and_measure, measure_in_place
from halfstar.session import get_broadcast_limit
from halfstar.sources.scratch import create_literal_table
from tests.support import (
    get_physical_plan,
    setting,
    collect_sorted_rows,
    disable_broadcast_joins,
)


@pytest.fixture(scope="module")
def names(spark):
    rows = [(key, f"name {key}") for key in [None, *range(0, 400, 2)]] + [
        (0, "second name")
    ]
    return checkpoint_and_measure(
        create_literal_table(spark, rows, "key bigint, name string")
    )


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows are identical, and another sixth have a null join key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 397 END AS key"
    return spark.range(0, 12_000, numPartitions=24).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_broadcast_joins_match_plain_join(
    spark, facts, names, how, match_nulls
):
    condition = expr("key <=> other" if match_nulls else "key = other")
    expected = collect_sorted_rows(
        facts.join(names.rows.toDF("other", "name"), condition, how).drop("other")
    )
    assert (
        collect_sorted_rows(attach(facts, names, "key", how, match_nulls)) == expected
    )
    with disable_broadcast_joins(spark):
        assert (
            collect_sorted_rows(attach(facts, names, "key", how, match_nulls))
            == expected
        )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(spark, facts, names):
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = attach(
            facts, names, "key", "left_semi", match_nulls=True
        ).withColumn("task", spark_partition_id())
        partition_counts = [
            row["count"]
            for row in joined_df.groupBy("key", "task").count().collect()
            if row.key == 0
        ]
    assert sum(partition_counts) == facts.where("key = 0").count()
    assert max(partition_counts) < 0.5 * sum(partition_counts)


def test_lookup_is_broadcast_only_within_threshold(spark, facts, names):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(names.n_bytes)):
        assert "_salt" not in get_physical_plan(attach(facts, names, "key"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(names.n_bytes - 1)):
        assert "_salt" in get_physical_plan(attach(facts, names, "key"))


def test_keyed_facts_are_shuffled_once_and_unpersisted_on_exit(spark, facts, names):
    expected = collect_sorted_rows(attach(facts, names, "key"))
    with disable_broadcast_joins(spark):
        with KeyedFacts(facts, "key") as keyed_facts:
            assert collect_sorted_rows(keyed_facts.attach(names)) == expected
            plan_above_cache, _ = get_physical_plan(keyed_facts.attach(names)).split(
                "InMemoryTableScan", 1
            )
            assert "Exchange" not in plan_above_cache
        assert "InMemoryTableScan" not in get_physical_plan(keyed_facts.attach(names))


def test_size_estimate_includes_strings_and_arrays(spark):
    df = spark.range(10).selectExpr(
        "id", "repeat('é', 1000) AS text", "array_repeat(1D, 500) AS numbers"
    )
    for measured in (
        checkpoint_and_measure(df, largest=F.max("id")),
        measure_in_place(df, largest=F.max("id")),
    ):
        assert (measured.n_rows, measured.totals) == (10, {"largest": 9})
        assert 60_000 < measured.n_bytes < 70_000


def test_broadcast_threshold_defaults_to_64_mib(spark):
    assert get_broadcast_limit(spark) == 64 * 2**20


@pytest.mark.parametrize(
    ("text", "n_bytes"),
    [("10485760b", 10 * 2**20), ("64m", 2**26), ("1GB", 2**30), ("-1", -1)],
)
def test_broadcast_threshold_parses_size_units(spark, text, n_bytes):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", text):
        assert get_broadcast_limit(spark) == n_bytes
