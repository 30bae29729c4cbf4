"""SparkSession setup and utilities. Job results do not depend on the session configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Iterative fits checkpoint on every iteration; let Spark delete the files once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single fit iteration generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Higher than Spark's default, which has to allow for size estimates based on compressed files.
DEFAULT_BROADCAST_LIMIT = "64m"
BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_local_settings(cores: int) -> dict[str, str]:
    """Return the Spark settings for local mode with ``cores`` threads."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.driver.memory": f"{2 + cores}g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session unchanged, or create one. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_bytes(size: str) -> int:
    size = size.strip().lower().removesuffix("b")
    number = size.rstrip("".join(BYTE_UNITS))
    return int(number) * BYTE_UNITS[size[len(number) :]]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for measured table sizes, in bytes; negative if broadcasting is disabled."""
    return _parse_bytes(
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_LIMIT)
    )


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the Arrow batches sent to Python workers at about ``n_bytes``. Rows are never split."""
    if _parse_bytes(spark.conf.get(ARROW_BATCH_SETTING)) <= n_bytes:
        yield
        return
    previous_limit = spark.conf.get(ARROW_BATCH_SETTING, None)
    spark.conf.set(ARROW_BATCH_SETTING, n_bytes)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        else:
            spark.conf.set(ARROW_BATCH_SETTING, previous_limit)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
