"""Request and rating history, partitioned by time so that each batch reads only the partitions it can match."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, pmod

from halfstar.operators.outcomes import OUTCOME_HORIZON
from halfstar.streaming.sinks import UpsertTable, keep_all

HORIZON_MICROS = OUTCOME_HORIZON // timedelta(microseconds=1)
SPAN_DAYS = 128
# A day partition is sparse if both its share of the batch and its row count are below these thresholds.
SPARSE_SHARE_THRESHOLD = 1 / 256
SPARSE_ROW_THRESHOLD = 10_000


def _day_partition_expr() -> Column:
    """Return the day partition key: ``2 * day`` for requests and ``2 * day + 1`` for events."""
    return expr(
        f"2 * ((at - pmod(at, {HORIZON_MICROS})) div {HORIZON_MICROS}) + int(request_id IS NULL)"
    )


def count_rows_by_day_partition(timeline: DataFrame) -> dict[int, int]:
    """Count the timeline rows in each day partition. The size of the collected result is bounded by the date range."""
    return dict(timeline.groupBy(_day_partition_expr()).count().collect())


class StoredTimeline:
    """Append-only storage for ``build_timeline`` rows, with requests and events in separate partitions.

    Late events and clock skew spread a few rows of every batch across years. To avoid writing many small files,
    these sparse days share one partition per ``SPAN_DAYS``. All other days get their own partitions.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schema: str):
        day_key = _day_partition_expr()
        sort_columns = ["user_id", "movie_id", "at"]
        span_key = 2 * floor(day_key / (2 * SPAN_DAYS)) + pmod(day_key, 2)
        self.days = UpsertTable(
            spark,
            f"{base_dir}/days",
            schema,
            keep_all,
            part=day_key,
            order=sort_columns,
        )
        self.spans = UpsertTable(
            spark,
            f"{base_dir}/spans",
            schema,
            keep_all,
            part=span_key,
            order=sort_columns,
        )

    def add(
        self, timeline: DataFrame, row_counts: Mapping[int, int], batch_id: int
    ) -> None:
        """Store a batch, given its ``count_rows_by_day_partition`` result. A replay overwrites the earlier attempt."""
        min_rows = min(
            SPARSE_ROW_THRESHOLD, SPARSE_SHARE_THRESHOLD * sum(row_counts.values())
        )
        sparse_keys = [key for key, n_rows in row_counts.items() if n_rows < min_rows]
        is_sparse = _day_partition_expr().isin(sparse_keys)
        self.days.upsert(timeline.where(~is_sparse), batch_id)
        if sparse_keys:
            self.spans.upsert(timeline.where(is_sparse), batch_id)

    def around(self, partition_keys: Iterable[int]) -> DataFrame:
        """Read all candidate matches for the given day partitions, plus other sparse days in the same spans."""
        # Requests match events from the same or next day; events match requests from the same or previous day.
        day_keys = {
            key + (-offset if key % 2 else offset)
            for key in partition_keys
            for offset in (1, 3)
        }
        span_keys = {2 * (key // (2 * SPAN_DAYS)) + key % 2 for key in day_keys}
        return self.days.read(day_keys).union(self.spans.read(span_keys))
