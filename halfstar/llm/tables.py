"""Schemas and row keys for the corpus tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from halfstar.functions.hashing import uniform_draw

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Replaces a null doc_id so that it sorts last. Kept below the largest bigint values, which real ids may use.
NULL_ID_SENTINEL = 2**63 - 1_000_003
ROW_KEYS = ("id_key", "text_key")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_keys() -> list[Column]:
    """Return the ``ROW_KEYS`` columns, which are never null and distinguish different texts that share an id."""
    id_key = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [id_key.alias("id_key"), xxhash64(text_or_empty()).alias("text_key")]


def as_doc_id(id_key: str) -> Column:
    """Convert an id key back to a ``doc_id``, mapping the sentinel to null."""
    return nullif(col(id_key), lit(NULL_ID_SENTINEL))


def bounded_sample(
    df: DataFrame, n_rows: int, limit: int, seed: int, *keys: str
) -> DataFrame:
    """Return a seeded sample of at most ``limit`` rows in random order, given an approximate row count ``n_rows``.

    Prefilters to about twice the limit, so that no task receives rows from every partition of a large table.
    """
    random_value = uniform_draw(seed, *keys)
    return (
        df.where(random_value * n_rows <= 2 * limit + 20)
        .orderBy(random_value, *keys)
        .limit(limit)
    )


def wrap_in_struct(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_cols`` alongside it, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *extra_cols)
