"""Error metrics, regularized means and deterministic floating-point comparison."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lit, nanvl, sqrt, try_divide

COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimal places so that summation order does not affect tie-breaking."""
    return F.round(value, COMPARISON_DECIMALS)


def double(value: float | None) -> Column:
    """Return a literal of type double, even for null."""
    return lit(value).cast("double")


def sql_number(value: float | int | None) -> str:
    """Format a number as SQL without losing precision: bigint for an int, otherwise double."""
    if isinstance(value, int):
        return f"bigint('{value}')"
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array from SQL expressions. Parsing once is much cheaper than constructing dozens of Columns."""
    return expr(f"array({', '.join(expressions)})")


def regularized_mean(residual: Column | str, penalty: float) -> Column:
    """Aggregate residuals to a mean shrunk towards zero, equivalent to adding ``penalty`` zero-valued rows."""
    return F.sum(residual) / (F.count("*") + penalty)


def _nan_to_null(error: Column) -> Column:
    return nanvl(error, double(None))


def n_scored(error: Column) -> Column:
    """Count the errors that are neither null nor NaN."""
    return F.count(_nan_to_null(error))


def rmse(error: Column) -> Column:
    """Aggregate errors to the root mean squared error, ignoring null and NaN."""
    valid_error = _nan_to_null(error)
    return sqrt(avg(valid_error * valid_error))


def mae(error: Column) -> Column:
    """Aggregate errors to the mean absolute error, ignoring null and NaN."""
    return avg(F.abs(_nan_to_null(error)))


def rmse_from_sse(sse: Column | str, count: Column | str) -> Column:
    """Compute RMSE from a sum of squared errors and a count. Return null if the count is zero."""
    return sqrt(try_divide(sse, count))


def sse_from_moments(
    count: Column, total: Column, sum_squares: Column, prediction: Column
) -> Column:
    """Compute the sum of ``(x - prediction)^2`` from the count, sum and sum of squares of ``x``.

    The result is the sum of squared deviations from the mean plus a squared bias term, so it is never
    negative. Return null if the count is zero.
    """
    mean = try_divide(total, count)
    return greatest(sum_squares - total * mean, lit(0.0)) + count * (
        mean - prediction
    ) * (mean - prediction)
