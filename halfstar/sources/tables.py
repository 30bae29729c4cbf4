"""Readers for the rating service's input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.scale import is_finite
from halfstar.functions.text import release_year
from halfstar.sources.files import exists

LINE_SCHEMA = "line_no bigint, raw_line string"
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
SCHEMAS = {
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_ts timestamp, logged_ts timestamp"
    ),
    "prediction_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_ts timestamp",
    "user_profiles": "user_id bigint, gender string, age int, occupation string",
}

# Approximate micro-batch input size per cluster core when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, unfiltered, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    if not exists(spark, f"{data_dir}/{table_name}.parquet"):
        raise FileNotFoundError(f"no table {table_name} in {data_dir}")
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Using a glob allows the path to be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def filter_finite_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with a finite rating, including duplicates, zeros and out-of-range values."""
    return df.where(is_finite(col("rating")))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating log used for training, keeping only finite ratings."""
    return filter_finite_ratings(read_input(spark, data_dir, "ratings"))


def read_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation set, keeping only finite ratings."""
    return filter_finite_ratings(read_input(spark, data_dir, "validation_ratings"))


def read_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all validation rows without the rating column, to prevent label leakage."""
    return read_input(spark, data_dir, "validation_ratings").drop("rating")


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue with one row per movie: ``movie_id, title, genres, release_year``."""
    return read_input(spark, data_dir, "movies").withColumn(
        "release_year", release_year("title")
    )
