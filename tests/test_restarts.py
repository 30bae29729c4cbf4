"""Tests for table storage, failure recovery and idempotent job reruns."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from halfstar import cli
from halfstar.jobs import JOBS
from halfstar.models import incremental
from halfstar.plans import analysis
from halfstar.sources.archive import TextFiles, parse_rating_lines, unpack_lines
from halfstar.sources.scratch import (
    MAX_PLAUSIBLE_BYTES,
    checkpoint,
    get_checkpoint_dir,
    spill,
)
from halfstar.sources.store import get_current_version_dir, read_table, write_table
from halfstar.sources.tables import read_input, read_ratings
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    load_pandas_table,
    collect_sorted_rows,
)


def stop(*arguments):
    raise InterruptedError("stopped")


def test_failed_write_leaves_previous_table_version_intact(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    write_table(spark.range(2), path)
    # Simulate a partial write that was killed before creating its _SUCCESS marker.
    (tmp_path / "table" / "v000002").mkdir()
    (tmp_path / "table" / "v000002" / "part-0.parquet").write_text("half a file")
    assert collect_sorted_rows(read_table(spark, path)) == [(0,), (1,)]
    write_table(read_table(spark, path).withColumn("id", col("id") + 5), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(5,), (6,)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = spill(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_size_estimates_stay_bounded_across_checkpoints(spark):
    df = spark.range(3)
    for _ in range(7):
        df = checkpoint(df.join(df, "id"))
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    assert (
        df._jdf.queryExecution().analyzed().stats().sizeInBytes() < MAX_PLAUSIBLE_BYTES
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_raw_lines_round_trip_through_text_files(spark, awkward_dir):
    restored_df = unpack_lines(spark, awkward_dir, "rating_lines").read(spark)
    assert_same_rows(
        restored_df, read_input(spark, awkward_dir, "rating_lines").select("raw_line")
    )


def test_reads_files_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "log.txt").write_bytes(
        "1::2::3.5::4\r\n5::6::1::7\r\n".encode("utf-8-sig")
    )
    lines = TextFiles(str(tmp_path / "log.txt")).read(spark)
    assert collect_sorted_rows(parse_rating_lines(lines)) == [
        (1, 2, 3.5, 4),
        (5, 6, 1.0, 7),
    ]


def test_ingest_rerun_overwrites_output_without_losing_lines(
    spark, tmp_path, awkward_dir
):
    for _ in range(2):
        JOBS["ingest_rating_log"](spark, awkward_dir, str(tmp_path))
    counts = [
        read_table(spark, f"{tmp_path}/{name}").count()
        for name in ("ingest_rating_log", "quarantine/rating_lines")
    ]
    assert min(counts) > 0 and sum(counts) == len(
        load_pandas_table(awkward_dir, "rating_lines")
    )


def test_interrupted_analysis_resumes_without_rerunning_completed_steps(
    spark, tmp_path, monkeypatch, small_dir
):
    files = [tmp_path / f"{name}.txt" for name in ("rating_lines", "movie_lines")]
    for file in files:
        file.write_text(
            "".join(
                line + "\n" for line in load_pandas_table(small_dir, file.stem).raw_line
            ),
            encoding="utf-8",
        )
    output_dir = str(tmp_path / "run")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(analysis, "compare_all", stop)
        cli.main(
            [
                "analyse",
                "--ratings",
                str(files[0]),
                "--movies",
                str(files[1]),
                "--output",
                output_dir,
            ]
        )
    assert get_current_version_dir(spark, f"{output_dir}/model_leaderboard") is None

    for name in ("split_ratings", "parse_rating_lines", "fit_four_effects"):
        monkeypatch.setattr(analysis, name, stop)
    control_totals = analysis.run_analysis(
        spark, *(TextFiles(str(file)) for file in files), output_dir
    )
    assert_same_rows(
        control_totals, compute_expected_rows("full_analysis_run", small_dir)
    )
    for name, _, _ in control_totals.collect():
        expected = compute_expected_rows(name, small_dir)
        assert_same_rows(
            read_table(spark, f"{output_dir}/{name}").select(expected.column_names),
            expected,
        )

    holdout = read_table(spark, f"{output_dir}/prepare_train_holdout").where(
        "subset = 'holdout'"
    )
    assert_same_rows(
        read_table(spark, f"{output_dir}/unlabelled_holdout"),
        holdout.drop("subset", "rating"),
    )
    with pytest.raises(ValueError, match="other input"):
        analysis.run_analysis(
            spark, TextFiles(str(files[1])), TextFiles(str(files[1])), output_dir
        )
    chart_dirs = list((tmp_path / "run" / "charts").iterdir())
    assert len(chart_dirs) == 8 and not any(
        read_table(spark, str(chart_dir)).isEmpty() for chart_dir in chart_dirs
    )


def test_completed_analysis_of_line_tables_is_not_recomputed(
    spark, tmp_path, monkeypatch, awkward_dir
):
    first_result = collect_sorted_rows(
        JOBS["full_analysis_run"](spark, awkward_dir, str(tmp_path))
    )
    monkeypatch.setattr("halfstar.sources.archive.unpack_lines", stop)
    assert (
        collect_sorted_rows(
            JOBS["full_analysis_run"](spark, awkward_dir, str(tmp_path))
        )
        == first_result
    )
    assert not list(tmp_path.rglob("v000002"))


def test_restart_accepts_reordered_input_but_rejects_modified_input(
    spark, tmp_path, monkeypatch
):
    def run(filename: str, *lines: str) -> None:
        (tmp_path / filename).write_text("\n".join(lines))
        files = (TextFiles(f"{tmp_path}/{file}") for file in (filename, "movies"))
        analysis.run_analysis(spark, *files, f"{tmp_path}/run")

    (tmp_path / "movies").write_text("1::Film (2000)::Drama")
    monkeypatch.setattr(analysis, "split_ratings", stop)
    with pytest.raises(InterruptedError):
        run("first", "1::1::2::9", "1::1::2::9", "2::1::3::9")
    with pytest.raises(InterruptedError):
        run("reordered", "2::1::3::9", "1::1::2::9", "1::1::2::9")
    with pytest.raises(ValueError, match="other input"):
        run("corrected", "1::1::4::9", "1::1::4::9", "2::1::3::9")


def test_rating_feed_merge_is_idempotent(spark, tmp_path, awkward_dir):
    first_df, second_df = (
        JOBS["merge_rating_feed"](spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert second_df.where("outcome = 'inserted'").isEmpty()


def test_incremental_fit_matches_full_fit_after_overlapping_replayed_and_failed_batches(
    spark, tmp_path, monkeypatch, awkward_dir
):
    model = incremental.IncrementalModel(spark, str(tmp_path))
    feed = read_input(spark, awkward_dir, "rating_feed")
    model.start(read_ratings(spark, awkward_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "attach", stop)
        model.apply(feed.where("event_id < 50"))
    for condition in ("event_id > 100", "event_id > 100", "event_id < 200"):
        model.apply(feed.where(condition))
    assert_same_rows(
        model.effect_table(),
        compute_expected_rows("refresh_effects_incrementally", awkward_dir),
    )
    assert sorted(step_dir.name for step_dir in tmp_path.iterdir()) == [
        "step0",
        "step1",
        "step2",
    ]


def test_small_batch_reads_only_affected_history_partitions(
    spark, tmp_path, monkeypatch, awkward_dir
):
    model = incremental.IncrementalModel(spark, str(tmp_path), n_parts=8)
    feed = read_input(spark, awkward_dir, "rating_feed")
    model.start(read_ratings(spark, awkward_dir))
    for remainder in range(3):
        model.apply(feed.where(f"event_id < 300 AND event_id % 3 = {remainder}"))
    paths_per_read = []
    original_read = incremental.read_folders
    monkeypatch.setattr(
        incremental,
        "read_folders",
        lambda *args: paths_per_read.append(args[1]) or original_read(*args),
    )
    model.apply(feed.where("event_id = 300"))
    assert [
        len({path.rpartition("/")[2] for path in paths}) for paths in paths_per_read
    ] == [1, 1]
    assert_same_rows(
        model.effect_table(),
        compute_expected_rows("refresh_effects_incrementally", awkward_dir),
    )
