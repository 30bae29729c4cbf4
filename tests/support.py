"""Helpers for comparing tables."""

import importlib
import importlib.util
import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from halfstar.jobs import JOBS
from halfstar.plans.common_sql import TYPED_LOG, build_query
from halfstar.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def load_expected_sql(job: str) -> str | None:
    """Return the reference DuckDB query from the job's companion ``_sql`` module, or None if it has none."""
    module = JOBS[job].__module__ + "_sql"
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def compute_expected_rows(job: str, data_dir: str) -> pa.Table:
    """Compute a job's expected output by running its reference query against ``data_dir``."""
    return connect_duckdb(data_dir).sql(load_expected_sql(job)).to_arrow_table()


def load_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    """Load an input table, ``catalogue``, or the enriched finite ratings (``train`` or ``test``) into pandas."""
    return (
        connect_duckdb(data_dir)
        .sql(build_query(TYPED_LOG, f"SELECT * FROM {name}"))
        .to_arrow_table()
        .to_pandas()
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def disable_partition_coalescing(spark: SparkSession):
    """Temporarily disable AQE shuffle partition coalescing to simulate large tables."""
    return setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false")


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the rows ``action`` shuffles with an 8 KB broadcast threshold, using an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", *log_args, conf, context.hadoopConfiguration()
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "8k"):
            with setting(spark, "spark.sql.maxPlanStringLength", "100"):
                action()
        context.listenerBus().waitUntilEmpty(120_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return sum(
        map(
            int,
            re.findall(
                r'"Shuffle Records Written":(\d+)', (log_dir / "events").read_text()
            ),
        )
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(position): column for position, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        _sort_table(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    schemas = [
        [(column.name, str(column.type)) for column in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        matches = np.asarray(actual_col.is_null()) == np.asarray(expected_col.is_null())
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, equal_nan=True
            )
        else:
            matches &= np.asarray(
                pc.fill_null(pc.equal(actual_col, expected_col), True), dtype=bool
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"
