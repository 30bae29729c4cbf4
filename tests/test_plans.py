"""Tests for physical plan structure and correctness under task retries."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from halfstar.jobs import JOBS
from halfstar.operators.measured import checkpoint_and_measure
from tests.support import get_physical_plan, disable_broadcast_joins


def test_ratings_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(JOBS["top_movies"](spark, small_dir))
    assert (
        "PushedFilters: [IsNotNull(rating), GreaterThan(rating,-Infinity), LessThan(rating,Infinity)]"
        in plan
    )
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_ratings_are_aggregated_before_catalogue_join_and_genre_explode(
    spark, small_dir
):
    with disable_broadcast_joins(spark):
        plan = get_physical_plan(JOBS["year_genre_counts"](spark, small_dir))
    assert (
        plan.index("Generate explode")
        < plan.index("SortMergeJoin")
        < plan.index("HashAggregate(keys=[movie_id")
    )


@pytest.mark.parametrize("job", ["stratified_split", "approx_holdout_split"])
def test_flagging_holdout_candidates_does_not_shuffle_ratings(spark, small_dir, job):
    assert "Exchange" not in get_physical_plan(JOBS[job](spark, small_dir))


@pytest.mark.parametrize("job", ["year_genre_grid", "genre_trend_smooth"])
def test_grid_and_trend_jobs_avoid_cross_joins_and_python_udfs(spark, small_dir, job):
    plan = get_physical_plan(JOBS[job](spark, small_dir))
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "Python", "Arrow", "Pandas")
    )


def test_totals_do_not_double_count_retried_tasks(spark):
    @arrow_udf("bigint")
    def fail_last_batch_on_first_attempt(ids: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and ids[-1].as_py() == 49_999:
            raise OSError("executor lost")
        return ids

    df = spark.range(0, 50_000, numPartitions=2).select(
        fail_last_batch_on_first_attempt("id").alias("id")
    )
    measured = checkpoint_and_measure(df, total=F.sum("id"))
    assert (measured.n_rows, measured.totals["total"], measured.rows.count()) == (
        50_000,
        sum(range(50_000)),
        50_000,
    )
