"""Versioned output tables with atomic overwrites.

Each write creates a plain Parquet directory: ``<table>/v000001``, ``<table>/v000002`` and so on. Readers
use the latest version with a ``_SUCCESS`` marker. A failed write therefore leaves the previous
version intact, and a job can read the table that it overwrites. Old versions are never deleted.
"""

from collections.abc import Callable, Container, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from halfstar.session import run_concurrently
from halfstar.sources.files import exists, list_entry_numbers
from halfstar.sources.scratch import create_literal_table


def _get_version_dir(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"


def get_current_version_dir(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the table's latest committed version, or ``None`` if there is none."""
    version_dirs = (
        _get_version_dir(path, version)
        for version in reversed(list_entry_numbers(spark, path, "v"))
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if exists(spark, f"{version_dir}/_SUCCESS")
        ),
        None,
    )


def _write_version(rows: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    version_dir = _get_version_dir(
        path, max(list_entry_numbers(rows.sparkSession, path, "v"), default=0) + 1
    )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(version_dir)
    return version_dir


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new version of the table at ``path`` and read it back."""
    version_dir = _write_version(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(version_dir)
        .select(*rows.columns)
    )


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the current version of a table. Partitioned tables require an explicit ``schema``."""
    version_dir = get_current_version_dir(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no complete table in {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(version_dir)


def write_parts(rows: DataFrame, path: str, part: Column, *order: str) -> None:
    """Write a new table version, partitioned by the integer expression ``part``.

    Each file is sorted by ``order``. Large partitions are split across several files.
    """
    sorted_df = (
        rows.withColumn("part", part)
        .repartitionByRange("part", *order)
        .sortWithinPartitions("part", *order)
    )
    _write_version(sorted_df, path, ["part"])


def list_partition_dirs(
    spark: SparkSession, version_dir: str, partitions: Container[int] | None = None
) -> list[str]:
    """List the partition directories of a version written by ``write_parts``, optionally limited to ``partitions``."""
    values = list_entry_numbers(spark, version_dir, "part=")
    return [
        f"{version_dir}/part={value}"
        for value in values
        if partitions is None or value in partitions
    ]


def read_folders(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet directories into one DataFrame, which is empty if ``folders`` is empty."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_literal_table(spark, [], schema)
    )


def write_tables(
    spark: SparkSession, base_dir: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> list[DataFrame]:
    """Build and write tables concurrently, each to ``<base_dir>/<name>``, and read them back."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{base_dir}/{name}")

    return run_concurrently(
        spark, *(partial(build_and_write, name) for name in builders)
    )
