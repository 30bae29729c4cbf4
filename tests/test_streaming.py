"""Streaming jobs produce the same table regardless of batch boundaries, arrival order and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.jobs import JOBS
from halfstar.sources.scratch import create_literal_table
from halfstar.streaming import feed, sinks
from halfstar.streaming.sinks import STATE_SETTINGS, UpsertTable, make_sum_merger
from tests.made_up import NEW_YEAR, make_edge_case_tables, write_rows, write_tables
from tests.support import assert_same_rows, compute_expected_rows, collect_sorted_rows

STREAMED_TABLES = ("rating_lines", "rating_feed", "prediction_requests")
N_BATCHES = 3


def deliver(data_dir: Path, batch_index: int) -> None:
    """Write a random third of each streamed table, plus the static tables on the first batch."""
    for name, rows in make_edge_case_tables().items():
        if name in STREAMED_TABLES:
            random.Random(name).shuffle(rows)
            write_rows(
                data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
                name,
                rows[batch_index::N_BATCHES],
            )
        elif batch_index == 0:
            write_rows(data_dir / f"{name}.parquet", name, rows)


@pytest.mark.parametrize("job", [job for job in JOBS if job.startswith("stream_")])
def test_recovers_from_crash_with_out_of_order_input(
    spark, tmp_path, monkeypatch, awkward_dir, job
):
    def run_job():
        return JOBS[job](spark, str(tmp_path / "data"), str(tmp_path / "output"))

    def upsert_then_fail(table, batch_df, batch_id, original_upsert=UpsertTable.upsert):
        original_upsert(table, batch_df, batch_id)
        raise OSError("stopped after writing, before Spark recorded the batch")

    deliver(tmp_path / "data", 0)
    run_job()
    deliver(tmp_path / "data", 1)
    if job == "stream_ingest_rating_lines":
        # Simulate a crash after both sinks write the batch but before it is committed to the checkpoint.
        run_job()
        commit_files = list((tmp_path / "output").glob("*/progress/*/commits/*1*"))
        assert len(commit_files) >= 2
        for commit_file in commit_files:
            commit_file.unlink()
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after writing"
        ):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            run_job()
    deliver(tmp_path / "data", 2)
    assert_same_rows(run_job(), compute_expected_rows(job, awkward_dir))
    assert not spark.streams.active
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_each_line_is_accepted_or_quarantined_exactly_once(
    spark, tmp_path, awkward_dir
):
    for _ in range(2):
        accepted = JOBS["stream_ingest_rating_lines"](spark, awkward_dir, str(tmp_path))
    rejected = spark.read.parquet(f"{tmp_path}/stream_ingest_rating_lines/quarantine")
    line_numbers = accepted.select("line_no").union(rejected.select("line_no"))
    assert collect_sorted_rows(line_numbers) == [
        row[:1] for row in make_edge_case_tables()["rating_lines"]
    ]


def test_repeated_events_are_deduplicated_before_shuffle(spark, tmp_path):
    skewed_rows = [
        (event_id, 1, 1, 4.0, NEW_YEAR, NEW_YEAR) for event_id in [1] * 30_000 + [2, 3]
    ]
    events = feed._read_deduplicated_events(
        spark, write_tables(tmp_path, {"rating_feed": skewed_rows})
    )
    query = events.writeStream.trigger(availableNow=True).start(
        format="noop", checkpointLocation=str(tmp_path / "run")
    )
    query.awaitTermination()
    state_metrics = query.lastProgress.stateOperators[0]
    assert state_metrics.numRowsTotal == len(set(skewed_rows))
    assert state_metrics.customMetrics["numDroppedDuplicateRows"] < 10


def test_small_batch_prunes_day_partitions(spark, tmp_path, monkeypatch):
    def run_batch(
        batch_index: int, request_days: list[float], rating_days: list[float]
    ):
        requests = [
            (int(10 * day), 1, 1, NEW_YEAR + timedelta(day)) for day in request_days
        ]
        events = [
            (int(10 * day), 1, 1, 4.0, NEW_YEAR + timedelta(day), NEW_YEAR)
            for day in rating_days
        ]
        for name, rows in (("prediction_requests", requests), ("rating_feed", events)):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet", name, rows
            )
        return JOBS["stream_request_outcomes"](
            spark, str(tmp_path), str(tmp_path / "output")
        )

    for batch_index in range(2):
        run_batch(
            batch_index,
            [day + 0.7 for day in range(batch_index, 40, 2)],
            [day + 0.5 for day in range(batch_index, 40, 6)],
        )
    scanned_dirs = []
    original_read = sinks.read_folders
    monkeypatch.setattr(
        sinks,
        "read_folders",
        lambda *args: scanned_dirs.extend(args[1]) or original_read(*args),
    )
    outcomes = run_batch(2, [35.9], [-3000, 3.1])
    assert len([path for path in scanned_dirs if "/days/" in path]) == 3
    assert_same_rows(
        outcomes, compute_expected_rows("stream_request_outcomes", str(tmp_path))
    )


def test_sparse_days_share_partitions_and_join_correctly(spark, tmp_path):
    def run_batch(
        batch_index: int, request_days: list[float], rating_days: list[float]
    ):
        id_offset = 10_000 * batch_index
        requests = [
            (id_offset + i, 1, 1, NEW_YEAR + timedelta(day))
            for i, day in enumerate(request_days)
        ]
        events = [
            (id_offset + i, 1, 1, 4.0, NEW_YEAR + timedelta(day), NEW_YEAR)
            for i, day in enumerate(rating_days)
        ]
        for name, rows in (("prediction_requests", requests), ("rating_feed", events)):
            write_rows(
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet", name, rows
            )
        return JOBS["stream_request_outcomes"](
            spark, str(tmp_path), str(tmp_path / "output")
        )

    # Both date ranges cross span boundaries. One also crosses the Unix epoch, where day numbers change sign.
    early_days = range(-20_240, -19_940)
    late_days = range(-600, -300)
    hot_day_offsets = [0.5] * 2000
    run_batch(
        0,
        [*hot_day_offsets, *(day + 0.9 for day in early_days)],
        [day + 1.1 for day in late_days],
    )
    history_dir = tmp_path / "output" / "stream_request_outcomes"
    assert (
        len(list(history_dir.glob("days/*/*/part=*"))) == 1
        and len(list(history_dir.glob("spans/*/*/part=*"))) <= 8
    )

    outcomes = run_batch(
        1, [day + 0.9 for day in late_days], [day + 1.1 for day in early_days]
    )
    assert outcomes.where("event_id IS NOT NULL").count() == len(early_days) + len(
        late_days
    )
    assert_same_rows(
        outcomes, compute_expected_rows("stream_request_outcomes", str(tmp_path))
    )


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="rating_feed"):
        JOBS["stream_latest_ratings"](spark, str(tmp_path))


def test_upsert_table_is_idempotent_and_reads_from_latest_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key int, n bigint",
        make_sum_merger("key"),
        min_snapshot_gap=2,
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        table.upsert(
            create_literal_table(spark, [(batch_id % 2, 10**batch_id)], table.schema),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(0, 10101), (1, 1010)]
    assert {Path(file).parent.parent.name for file in table.read().inputFiles()} == {
        "snapshot3",
        "batch4",
    }
