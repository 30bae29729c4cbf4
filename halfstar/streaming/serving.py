"""Streaming jobs that score prediction requests and match them to subsequent ratings.

Each job processes the available files and returns its table. Rerunning it with the same ``output_dir``
resumes from its checkpoint.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct, when

from halfstar.models.four_effects import FourEffectModel
from halfstar.models.registry import ModelRegistry
from halfstar.operators.lookup import attach
from halfstar.operators.measured import checkpoint_and_measure
from halfstar.operators.outcomes import find_first_outcomes, build_timeline
from halfstar.plans.fitting import fit_deployed_model
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import get_current_version_dir
from halfstar.sources.tables import SCHEMAS, stream_input, filter_finite_ratings
from halfstar.streaming.history import (
    HORIZON_MICROS,
    StoredTimeline,
    count_rows_by_day_partition,
)
from halfstar.streaming.sinks import UpsertTable, run_available_now, keep_all


def load_or_fit_serving_model(
    spark: SparkSession, data_dir: str, folder: str
) -> FourEffectModel:
    """Load the stream's model, fitting and saving it on the first run so that restarts use the same model."""
    if not get_current_version_dir(spark, f"{folder}/model"):
        fit_deployed_model(spark, data_dir).save(f"{folder}/model")
    return FourEffectModel.load(spark, f"{folder}/model")


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with a half-star rating; unseen users and movies get null."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_score_requests"
    schema = SCHEMAS["prediction_requests"] + ", predicted_rating double"
    sink = UpsertTable(spark, f"{job_dir}/table", schema, keep_all)
    model = load_or_fit_serving_model(spark, data_dir, job_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.upsert(model.predict(batch_df).drop("raw_prediction"), batch_id)

    requests = stream_input(spark, data_dir, "prediction_requests")
    run_available_now(
        spark, job_dir, answers=requests.writeStream.foreachBatch(score_batch)
    )
    return sink.read()


def stream_score_with_live_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request with the current live model and record the model version.

    Uses the registry that ``retrain_and_promote_model`` maintains in the same ``output_dir``, so a promotion or
    rollback takes effect in the next batch. If the registry is empty, a model fitted on the rating log goes live as
    version 1. Stored predictions never change, even if a batch is replayed after a restart under a different version.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    job_dir = f"{base_dir}/stream_score_with_live_model"
    registry = ModelRegistry(spark, f"{base_dir}/models")
    if registry.is_empty():
        registry.start(fit_deployed_model(spark, data_dir))
    schema = (
        SCHEMAS["prediction_requests"] + ", predicted_rating double, model_version int"
    )
    sink = UpsertTable(spark, f"{job_dir}/table", schema, keep_all)
    load_model = lru_cache(maxsize=1)(registry.model)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink.holds(batch_id):
            version = registry.live_version()
            predictions = load_model(version).predict(batch_df).drop("raw_prediction")
            sink.upsert(predictions.withColumn("model_version", lit(version)), batch_id)

    requests = stream_input(spark, data_dir, "prediction_requests")
    run_available_now(
        spark, job_dir, answers=requests.writeStream.foreachBatch(score_batch)
    )
    return sink.read()


def _get_earliest_per_request(rows: DataFrame) -> DataFrame:
    outcome = when(isnotnull("event_id"), struct("rated_ts", "event_id", "rating"))
    earliest_df = rows.groupBy("request_id").agg(F.min(outcome).alias("earliest"))
    return earliest_df.select(
        "request_id", "earliest.event_id", "earliest.rating", "earliest.rated_ts"
    )


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each request to the first rating for the same user and movie within the next 24 hours.

    Either side may arrive first, and arbitrarily late. A stream-stream join would need a watermark to
    emit unmatched requests, and would produce every request-event combination for a hot join key.
    Instead, each batch is matched against the overlapping time range of a stored timeline and then
    appended to it. The timeline is partitioned by time, and partitions that cannot match are pruned.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_request_outcomes"
    events = filter_finite_ratings(stream_input(spark, data_dir, "rating_feed"))
    timeline = build_timeline(
        stream_input(spark, data_dir, "prediction_requests"), events
    )
    history = StoredTimeline(spark, job_dir, timeline.schema.toDDL())
    join_keys = ["user_id", "movie_id"]
    schema = "request_id bigint, event_id bigint, rating double, rated_ts timestamp"
    sink = UpsertTable(spark, f"{job_dir}/table", schema, _get_earliest_per_request)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        bounds = expr(f"min(at) - {HORIZON_MICROS} AS since"), expr(
            f"max(at) + {HORIZON_MICROS} AS until"
        )
        incoming_df = checkpoint_and_measure(batch_df).rows
        row_counts = count_rows_by_day_partition(incoming_df)
        time_ranges = checkpoint_and_measure(
            incoming_df.groupBy(join_keys).agg(*bounds)
        )
        candidates = attach(history.around(row_counts), time_ranges, join_keys).where(
            "at BETWEEN since AND until"
        )
        sink.upsert(
            find_first_outcomes(candidates.select(batch_df.columns).union(incoming_df)),
            batch_id,
        )
        history.add(incoming_df, row_counts, batch_id)

    run_available_now(
        spark, job_dir, outcomes=timeline.writeStream.foreachBatch(match_batch)
    )
    return sink.read()
