"""Read and parse the text archive: a rating log and a movie catalogue, ``::``-delimited, unquoted and headerless."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    monotonically_increasing_id,
    shiftleft,
    size,
    spark_partition_id,
    split,
    struct,
    when,
)

from halfstar.functions.text import (
    DECIMAL_PATTERN,
    FIELD_SEPARATOR,
    INTEGER_PATTERN,
    is_full_match,
    release_year,
    split_fields,
    split_fixed,
    whole_number,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import read_input

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a valid rating line: user id, movie id, rating and a final field with no further separator.
RATING_LINE = FIELD_SEPARATOR.join(
    [
        rf"(?s)\A *{INTEGER_PATTERN} *",
        f" *{INTEGER_PATTERN} *",
        f" *{DECIMAL_PATTERN} *",
        f"(?!.*{FIELD_SEPARATOR})",
    ]
)


@dataclass(frozen=True)
class TextFiles:
    """A UTF-8 file, directory or glob. If ``line_end`` is unset, LF, CR and CRLF are all line separators."""

    path: str
    line_end: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read one row per line into the ``raw_line`` column."""
        return spark.read.schema("raw_line string").text(
            self.path, lineSep=self.line_end
        )

    lines = read


@dataclass(frozen=True)
class LineTable:
    """An archive member stored as a table of raw lines."""

    data_dir: str
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Export the table to text files and read them back."""
        return unpack_lines(spark, self.data_dir, self.name).read(spark)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the lines directly from the table, without writing any files."""
        return read_input(spark, self.data_dir, self.name).select("raw_line")


LineSource = TextFiles | LineTable


def unpack_lines(spark: SparkSession, data_dir: str, table_name: str) -> TextFiles:
    """Export a table of raw lines to text files in scratch space."""
    line = col("raw_line")
    # Text readers strip a byte order mark (BOM) at the start of a file, so prepend an extra one if it is data.
    is_first_row = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    lines = read_input(spark, data_dir, table_name).withColumn(
        "opens_file", is_first_row
    )
    bom_prefix = when(
        col("opens_file") & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    files = TextFiles(new_scratch_path(spark, table_name), line_end="\n")
    lines.select(concat(bom_prefix, line)).write.text(
        files.path, lineSep=files.line_end
    )
    return files


def _get_passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "raw_line"]


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into ``user_id, movie_id, rating, rated_at``, dropping malformed lines."""
    # The first three fields of a valid line contain no colon, so splitting on ":" puts the fields
    # at even indices. This is three times as fast as splitting on the full separator.
    tokens = split("raw_line", ":", 7)
    return lines.where(col("raw_line").rlike(RATING_LINE)).select(
        *_get_passthrough_columns(lines),
        get(tokens, 0).try_cast("bigint").alias("user_id"),
        get(tokens, 2).try_cast("bigint").alias("movie_id"),
        get(tokens, 4).try_cast("double").alias("rating"),
        whole_number(get(tokens, 6)).alias("rated_at"),
    )


def find_rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_rating_lines`` drops, with the first failed check as ``reason``."""
    fields = split_fields("raw_line")
    reason = (
        when(size(fields) != 4, "field_count")
        .when(~is_full_match(get(fields, 0), INTEGER_PATTERN), "user_id")
        .when(~is_full_match(get(fields, 1), INTEGER_PATTERN), "movie_id")
        .otherwise("rating")
    )
    return lines.where(~col("raw_line").rlike(RATING_LINE)).withColumn("reason", reason)


def _parse_movie_fields() -> tuple[Column, Column, Column]:
    movie_id, title, genres = split_fixed("raw_line", 3)
    return whole_number(movie_id), title, genres


def _deduplicate_movie_lines(lines: DataFrame) -> DataFrame:
    movie_id, title, genres = _parse_movie_fields()
    entry = struct(
        title.alias("title"), genres.alias("genres"), *_get_passthrough_columns(lines)
    )
    deduped_df = (
        lines.where(movie_id.isNotNull())
        .groupBy(movie_id.alias("movie_id"))
        .agg(F.min(entry).alias("entry"))
    )
    return deduped_df.select("movie_id", "entry.*")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse catalogue lines into one row per movie id: ``movie_id, title, genres, release_year``.

    Duplicate ids resolve to the minimum ``(title, genres)``, so the result does not depend on line order.
    """
    return _deduplicate_movie_lines(lines.select("raw_line")).withColumn(
        "release_year", release_year("title")
    )


def find_rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalogue lines with an invalid movie id, adding a ``reason`` column."""
    movie_id, _, _ = _parse_movie_fields()
    return lines.where(movie_id.isNull()).withColumn("reason", lit("movie_id"))


def find_duplicate_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalogue lines dropped when deduplicating by movie id. Requires a unique ``line_no``."""
    movie_id, _, _ = _parse_movie_fields()
    retained_line_numbers = _deduplicate_movie_lines(lines).select("line_no")
    duplicates = lines.where(movie_id.isNotNull()).join(
        retained_line_numbers, "line_no", "left_anti"
    )
    return duplicates.withColumn("reason", lit("repeated_id"))
