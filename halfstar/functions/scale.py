"""The half-star rating scale."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import format_string, raise_error, rint, when

from halfstar.functions.numeric import round_for_comparison

# Ratings range from 0.5 to 5 stars in steps of 0.5.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
MIDDLE_RATING = (LOWEST_RATING + HIGHEST_RATING) / 2
RATING_VALUES = tuple(half_stars / 2 for half_stars in range(1, 11))


def is_finite(rating: Column) -> Column:
    """Return true unless the rating is null, NaN or infinite. Supports predicate pushdown to the file scan."""
    return rating.isNotNull() & (rating > -math.inf) & (rating < math.inf)


def is_valid_rating(rating: Column) -> Column:
    """Return true for the ten valid ratings and false for anything else, including null."""
    return rating.isNotNull() & rating.isin(*RATING_VALUES)


def clamp_to_scale(value: Column) -> Column:
    """Clamp a value to the rating range, preserving nulls."""
    return (
        when(value < LOWEST_RATING, LOWEST_RATING)
        .when(value > HIGHEST_RATING, HIGHEST_RATING)
        .otherwise(value)
    )


def to_half_star(value: Column | str) -> Column:
    """Round to the nearest valid rating. Ties round to the whole star: 3.25 becomes 3 and 3.75 becomes 4."""
    return clamp_to_scale(rint(round_for_comparison(value) * 2) / 2)


def confirmed_on_scale(rating: Column) -> Column:
    """Return the rating unchanged, failing the job at evaluation time if it is invalid."""
    error_message = format_string(
        "predicted rating %s is not on the half-star scale", rating
    )
    return when(is_valid_rating(rating), rating).otherwise(raise_error(error_message))
