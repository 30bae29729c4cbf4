"""Column expressions that parse fields, numbers, release years and genres from text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    get,
    lit,
    split,
    substring,
    when,
)

# Delimiters and numeric patterns of the archive's text format.
FIELD_SEPARATOR = "::"
GENRE_SEPARATOR = "|"
INTEGER_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *{pattern} *\z")


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, optionally surrounded by spaces, as a bigint. Return null for anything else."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split a line into fields from left to right. With a limit, the last field contains the remainder."""
    return split(line, re.escape(FIELD_SEPARATOR), limit)


def split_fixed(line: Column | str, n_fields: int) -> list[Column]:
    """Split a line into exactly ``n_fields`` fields, padding with empty strings. The last contains the remainder."""
    fields = split_fields(line, n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def release_year(title: Column | str) -> Column:
    """Parse the four ASCII digits before the title's last character, as in ``Heat (1995)``, or return null.

    There are at most 10,000 possible years, which bounds the size of any table keyed only by year.
    """
    digits = substring(title, -5, 4)
    return when(digits.rlike("[0-9]{4}"), digits.try_cast("int"))


def genre_pieces(genres: Column | str = "genres") -> Column:
    """Split genres into an array of raw tokens. Null input yields ``[null]``, so the array is never empty."""
    tokens = split(genres, re.escape(GENRE_SEPARATOR))
    return coalesce(tokens, array(lit(None).cast("string")))


def genre_names(genres: Column | str = "genres") -> Column:
    """Return the distinct, non-empty genres as an array, which may be empty."""
    return array_distinct(F.filter(genre_pieces(genres), lambda genre: genre != ""))
