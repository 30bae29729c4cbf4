"""Helpers for running streaming queries and upserting their micro-batches into a keyed table."""

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from halfstar.operators.profile import sum_by
from halfstar.sources.files import list_entry_numbers
from halfstar.sources.store import (
    get_current_version_dir,
    list_partition_dirs,
    read_folders,
    write_parts,
    write_table,
)

# Duplicate events can arrive arbitrarily late, so state is never evicted and must be kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Minimum number of batches and relative growth between snapshots. Together they bound the total
# cost of all snapshots to a constant multiple of the table size.
MIN_SNAPSHOT_GAP = 16
SNAPSHOT_GROWTH = 0.25


def run_available_now(
    spark: SparkSession, folder: str, **writers: DataStreamWriter
) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder``, then stop."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    queries = []
    try:
        for name in unset_keys:
            spark.conf.set(name, STATE_SETTINGS[name])
        for name, writer in writers.items():
            queries.append(
                writer.trigger(availableNow=True).start(
                    checkpointLocation=f"{folder}/progress/{name}"
                )
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
        for name in unset_keys:
            spark.conf.unset(name)


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``keys`` and sums all other columns."""
    return lambda rows: sum_by(rows, *keys)


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Used as the merge function for append-only tables."""
    return rows


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table whose upsert cost is proportional to the micro-batch size.

    ``merge`` reduces rows of the table's schema to one per key and must give the same result however
    they are batched. Each batch is written separately and merged on read. The merged result is
    periodically written as a snapshot, which later reads start from. Upserts are idempotent: a batch
    that Spark replays after a restart overwrites its earlier attempt.

    If ``part``, an integer expression, is set, the table is stored in partitions that can be read
    independently. ``order`` then lists the columns used to split a large partition across files.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    min_snapshot_gap: int = MIN_SNAPSHOT_GAP
    part: Column | None = None
    order: Sequence[str] = ()

    def _write(self, rows: DataFrame, name: str) -> None:
        if self.part is None:
            write_table(rows, f"{self.path}/{name}")
        else:
            write_parts(rows, f"{self.path}/{name}", self.part, *self.order)

    def _snapshot(self) -> tuple[int, list[str]]:
        """Return ``(last batch ID, [directory])`` for the latest complete snapshot, or ``(-1, [])`` if none exists."""
        for batch_id in reversed(list_entry_numbers(self.spark, self.path, "snapshot")):
            if folder := get_current_version_dir(
                self.spark, f"{self.path}/snapshot{batch_id}"
            ):
                return batch_id, [folder]
        return -1, []

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return (
            get_current_version_dir(self.spark, f"{self.path}/batch{batch_id}")
            is not None
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Can be passed directly to ``foreachBatch``."""
        self._write(self.merge(rows), f"batch{batch_id}")
        snapshot_batch_id, _ = self._snapshot()
        if batch_id - snapshot_batch_id >= max(
            self.min_snapshot_gap, SNAPSHOT_GROWTH * snapshot_batch_id
        ):
            self._write(self.read(), f"snapshot{batch_id}")

    def read(self, parts: Container[int] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, as of the last complete batch."""
        snapshot_batch_id, folders = self._snapshot()
        for batch_id in list_entry_numbers(self.spark, self.path, "batch"):
            if batch_id > snapshot_batch_id and (
                folder := get_current_version_dir(
                    self.spark, f"{self.path}/batch{batch_id}"
                )
            ):
                folders.append(folder)
        if self.part is not None:
            folders = [
                part_dir
                for folder in folders
                for part_dir in list_partition_dirs(self.spark, folder, parts)
            ]
        return self.merge(read_folders(self.spark, folders, self.schema))
