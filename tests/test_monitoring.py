"""Tests for model promotion across failures and reruns, and for point-in-time feature correctness."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from halfstar.jobs import JOBS
from halfstar.models import registry
from halfstar.models.history import (
    MAX_EPOCH_SECONDS,
    effects_as_of,
    compute_monthly_effects,
)
from halfstar.models.registry import ModelRegistry
from halfstar.sources.scratch import create_literal_table
from halfstar.sources.tables import RATING_SCHEMA, read_ratings
from halfstar.streaming.sinks import UpsertTable
from tests.made_up import NEW_YEAR, write_rows, write_tables
from tests.support import assert_same_rows, compute_expected_rows, collect_sorted_rows


def make_rating_batch(
    event_id_offset: int, user_ids: range, rating: float
) -> list[tuple]:
    return [
        (event_id_offset + user_id, user_id, 2, rating, NEW_YEAR, NEW_YEAR)
        for user_id in user_ids
    ]


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write a dataset where the rating log underrates movie 2 and the rating feed corrects it."""
    tables = {
        "movies": [(1, "One (2001)", "Drama"), (2, "Two (2002)", "Drama|War")],
        "ratings": [*((user_id, 1, 3.0, 1) for user_id in range(40)), (0, 2, 1.0, 1)],
        "rating_feed": make_rating_batch(0, range(1, 30), 5.0),
        "validation_ratings": [(user_id, 2, 5.0, 2) for user_id in range(25, 45)],
    }
    return write_tables(tmp_path / "data", tables)


def test_promotion_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, data_dir
):
    output_dir = tmp_path / "output"
    write_table = registry.write_table
    model_registry = ModelRegistry(spark, f"{output_dir}/models")
    request_df = create_literal_table(
        spark, [(35, 2)], "user_id bigint, movie_id bigint"
    )

    def fail(*args):
        raise InterruptedError("stopped")

    def fail_after_write(df, path):
        write_table(df, path)
        fail()

    def fail_during_write(df, path):
        # Simulate a partial write that was killed before creating its _SUCCESS marker.
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(f"{path}/v000002")
        fail()

    def get_live_state_after_failure(step: str, failing_stub) -> tuple:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(registry, step, failing_stub)
            JOBS["retrain_and_promote_model"](spark, data_dir, str(output_dir))
        live_model = model_registry.model()
        return (
            live_model.n_ratings,
            live_model.predict(request_df).first().predicted_rating,
        )

    assert get_live_state_after_failure("fit_four_effects", fail) == (41, 2.5)
    assert get_live_state_after_failure("write_table", fail_during_write) == (41, 2.5)
    assert get_live_state_after_failure("write_table", fail_after_write) == (70, 5.0)

    monkeypatch.setattr(registry, "fit_four_effects", fail)
    promotion_df = JOBS["retrain_and_promote_model"](spark, data_dir, str(output_dir))
    assert_same_rows(
        promotion_df, compute_expected_rows("retrain_and_promote_model", data_dir)
    )
    assert sorted(
        path.name for path in (output_dir / "models" / "versions").iterdir()
    ) == ["1", "2"]
    assert model_registry.model(1).n_ratings == 41
    with pytest.raises(FileExistsError):
        model_registry.start(model_registry.model(1))


def test_worse_model_is_versioned_but_not_promoted(spark, tmp_path, data_dir):
    def run_promotion() -> list[tuple]:
        promotion_df = JOBS["retrain_and_promote_model"](
            spark, data_dir, f"{tmp_path}/output"
        )
        return collect_sorted_rows(
            promotion_df.select("model_version", "n_scored", "is_live")
        )

    assert run_promotion() == [(1, 10, False), (2, 10, True)]
    write_rows(
        tmp_path / "data" / "rating_feed.parquet",
        "rating_feed",
        make_rating_batch(100, range(1, 20), 0.5),
    )
    assert run_promotion() == run_promotion() == [(2, 10, True), (3, 10, False)]

    model_registry = ModelRegistry(spark, f"{tmp_path}/output/models")
    for unknown_version in (0, 4):
        with pytest.raises(ValueError, match="versions 1 to 3"):
            model_registry.put_live(unknown_version)
    model_registry.put_live(1)
    assert (
        run_promotion() == [(1, None, True), (3, 10, False)]
        and model_registry.model().n_ratings == 41
    )
    model_registry.put_live(3)
    assert run_promotion() == [(3, 10, True)]


def test_scoring_follows_promotion_and_rollback_without_changing_past_predictions(
    spark, tmp_path, monkeypatch, data_dir
):
    def submit_and_score(request_id: int) -> list[tuple]:
        request_file = (
            tmp_path
            / "requests"
            / "prediction_requests.parquet"
            / f"{request_id}.parquet"
        )
        write_rows(request_file, "prediction_requests", [(request_id, 35, 2, NEW_YEAR)])
        predictions_df = JOBS["stream_score_with_live_model"](
            spark, f"{tmp_path}/requests", f"{tmp_path}/output"
        )
        return collect_sorted_rows(
            predictions_df.select("request_id", "model_version", "predicted_rating")
        )

    def fail_after_upsert(table, df, batch_id, original_upsert=UpsertTable.upsert):
        original_upsert(table, df, batch_id)
        raise OSError("stopped after writing")

    model_registry = ModelRegistry(spark, f"{tmp_path}/output/models")
    JOBS["retrain_and_promote_model"](spark, data_dir, f"{tmp_path}/output")
    assert submit_and_score(1) == [(1, 2, 5.0)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after writing"
    ):
        patch.setattr(UpsertTable, "upsert", fail_after_upsert)
        submit_and_score(2)
    assert collect_sorted_rows(
        model_registry.put_live(1).select("model_version", "n_scored", "is_live")
    ) == [(1, 10, True), (2, 10, False)]
    assert submit_and_score(3) == [(1, 2, 5.0), (2, 2, 5.0), (3, 1, 2.5)]


def test_future_ratings_do_not_leak_into_features(spark, awkward_dir):
    ratings = read_ratings(spark, awkward_dir)
    cutoff_filter = "rated_at <= 1205000000"
    assert_same_rows(
        effects_as_of(ratings).where(cutoff_filter),
        effects_as_of(ratings.where(cutoff_filter)),
    )


def test_rating_month_uses_utc_and_is_null_for_invalid_timestamps(spark):
    timestamps = [
        -(2**63),
        -1,
        0,
        31 * 86_400 - 1,
        31 * 86_400,
        MAX_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS + 1,
        2**63 - 1,
        None,
    ]
    monthly_df = compute_monthly_effects(
        create_literal_table(
            spark, [(1, 1, 3.0, ts) for ts in timestamps], RATING_SCHEMA
        )
    )
    assert collect_sorted_rows(
        monthly_df.select("rating_month", "n_ratings", "n_new_users")
    ) == [
        (None, 5, 0),
        (date(1970, 1, 1), 2, 1),
        (date(1970, 2, 1), 1, 0),
        (date(9999, 12, 1), 1, 0),
    ]
