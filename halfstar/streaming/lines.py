"""Streaming ingestion of rating log lines."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.archive import parse_rating_lines, find_rejected_rating_lines
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.tables import stream_input
from halfstar.streaming.sinks import run_available_now


def stream_ingest_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming log lines into a typed table exactly once, and quarantine malformed lines.

    Both outputs are Spark file sinks, whose metadata logs exclude files from uncommitted batches.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_ingest_rating_lines"
    lines = stream_input(spark, data_dir, "rating_lines")
    valid_df = parse_rating_lines(lines)
    rejected_df = find_rejected_rating_lines(lines)
    run_available_now(
        spark,
        job_dir,
        table=valid_df.writeStream.format("parquet").option("path", f"{job_dir}/table"),
        quarantine=rejected_df.writeStream.format("parquet").option(
            "path", f"{job_dir}/quarantine"
        ),
    )
    return spark.read.schema(valid_df.schema).parquet(f"{job_dir}/table")
