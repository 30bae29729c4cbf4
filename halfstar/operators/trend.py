"""Local quadratic trends (LOESS; Cleveland and Devlin, 1988) and their confidence bands.

The input is one point ``(x, y)`` per distinct ``x`` of each ``series``. Series are smoothed in
parallel, and each must be an aggregate of bounded size, such as one mean per release year.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    every,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from halfstar.functions.distributions import student_t_critical
from halfstar.sources.scratch import checkpoint

# Trend chart defaults: 75% of the points per local fit, 80 evenly spaced grid points and a 95% confidence band.
SPAN = 0.75
N_STEPS = 80
CONFIDENCE = 0.95

MIN_WEIGHT = 1e-12
MIN_TRACE = 1e-9
# Rows per block in the block matrix multiplication for the confidence band.
BLOCK_POINTS = 256


def _group_points_by_series(points: DataFrame) -> DataFrame:
    point = struct(col("x").cast("double").alias("x"), "y")
    return points.groupBy("series").agg(sort_array(collect_list(point)).alias("points"))


def _explode_grid_points(series: DataFrame, n_steps: int) -> DataFrame:
    min_x = array_min("points.x")
    max_x = array_max("points.x")
    grid = series.withColumn("step_no", explode(sequence(lit(1), lit(n_steps))))
    return grid.withColumn(
        "at", min_x + (max_x - min_x) * (col("step_no") - 1) / (n_steps - 1)
    )


def _explode_observed_points(series: DataFrame) -> DataFrame:
    """Return an evaluation point per observed ``x``, numbered from 0 downwards to distinguish them from grid points."""
    return series.select("*", posexplode("points.x").alias("step_no", "at")).withColumn(
        "step_no", -col("step_no")
    )


def _compute_smoother_coefficients(eval_points: DataFrame, span: float) -> DataFrame:
    """Return one row per evaluation point and observation, with the observation's ``coefficient`` in the fitted value.

    The fit uses a polynomial basis that is orthogonal under the local weights. Unlike the
    normal equations, this stays accurate when one of only three points has a tiny weight.
    The coefficient is null where fewer than three points have a weight above ``MIN_WEIGHT``.
    """
    fit_window = Window.partitionBy("series", "step_no")
    z = col("z")
    weight = col("weight")
    linear = col("line")
    quadratic = col("curve")

    def weighted_sum(value: Column | float) -> Column:
        return F.sum(weight * value).over(fit_window)

    distances = sort_array(transform("points.x", lambda x: F.abs(x - col("at"))))
    bandwidth = get(distances, floor(size("points") * span).cast("int") - 1)
    rows = (
        eval_points.repartition("series", "step_no")
        .withColumn("reach", bandwidth)
        .select("series", "step_no", "at", "reach", inline("points"))
        .withColumn("z", expr("try_divide(x - at, reach)"))
        .withColumn("weight", expr("if(abs(z) < 1, pow(1 - pow(abs(z), 3), 3), 0)"))
    )

    # Evaluate each basis polynomial at the observations and, as "..._here", at the evaluation point. The
    # second Gram-Schmidt pass over the quadratic term removes the rounding error left by the first.
    is_solvable = count_if(weight > MIN_WEIGHT).over(fit_window) >= 3
    weighted_mean = when(is_solvable, try_divide(weighted_sum(z), weighted_sum(1.0)))
    rows = rows.withColumns({"line": z - weighted_mean, "line_here": -weighted_mean})
    rows = rows.withColumns({"curve": linear**2, "curve_here": col("line_here") ** 2})
    for _ in range(2):
        intercept = try_divide(weighted_sum(quadratic), weighted_sum(1.0))
        slope = try_divide(
            weighted_sum(quadratic * linear), weighted_sum(linear * linear)
        )
        rows = rows.withColumns({"level": intercept, "slope": slope})
        rows = rows.withColumns(
            {
                "curve": expr("curve - level - slope * line"),
                "curve_here": expr("curve_here - level - slope * line_here"),
            }
        )
    coefficient = weight * (
        try_divide(lit(1.0), weighted_sum(1.0))
        + try_divide(linear * col("line_here"), weighted_sum(linear * linear))
        + try_divide(quadratic * col("curve_here"), weighted_sum(quadratic * quadratic))
    )
    return rows.select(
        "series", "step_no", "at", "x", "y", coefficient.alias("coefficient")
    )


def _fit_local_regression(
    eval_points: DataFrame, span: float, *extra_aggs: str
) -> DataFrame:
    fits = _compute_smoother_coefficients(eval_points, span).groupBy(
        "series", "step_no", "at"
    )
    return fits.agg(
        *map(expr, ["sum(coefficient * y) AS fitted", *extra_aggs])
    ).withColumnRenamed("at", "x")


def smooth(points: DataFrame, span: float = SPAN, n_steps: int = N_STEPS) -> DataFrame:
    """Fit a LOESS trend to each series on an evenly spaced grid over its range: ``series, step_no, x, fitted``."""
    return _fit_local_regression(
        _explode_grid_points(_group_points_by_series(points), n_steps), span
    )


def _sum_tile(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute the contribution of two row blocks to the squared error, trace(R) and trace(R R), where R = M M'."""
    low_block, high_block = (
        tile[tile["block"] == tile[block_col]] for block_col in ("low", "high")
    )
    product = (
        np.stack(low_block["entries"]).astype(float)
        @ np.stack(high_block["entries"]).astype(float).T
    )
    is_diagonal = len(low_block) == len(tile)
    return tile.iloc[:1][["series"]].assign(
        squared_error=(low_block["residual"] ** 2).sum() if is_diagonal else 0.0,
        trace=np.trace(product) if is_diagonal else 0.0,
        square_trace=np.sum(product**2) * (1 if is_diagonal else 2),
    )


def _estimate_noise(observed_fits: DataFrame, confidence: float) -> DataFrame:
    """Estimate the residual ``variance`` and the Student's t ``critical`` value for each series.

    Each input row holds a point's ``residual`` and, as ``entries``, its row of M: identity minus the smoother matrix.
    """

    @pandas_udf("double")
    def t_critical_udf(degrees_of_freedom: pd.Series) -> pd.Series:
        return degrees_of_freedom.map(
            lambda value: student_t_critical(confidence, value)
        )

    tiles = (
        observed_fits.selectExpr(
            "*",
            f"explode(sequence(0, (size(entries) - 1) DIV {BLOCK_POINTS})) AS other",
        )
        .withColumn("block", expr(f"-step_no DIV {BLOCK_POINTS}"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("series", "low", "high")
    )
    schema = f"series {dict(observed_fits.dtypes)['series']}, squared_error double, trace double, square_trace double"
    return (
        tiles.applyInPandas(_sum_tile, schema)
        .groupBy("series")
        .agg(
            expr("try_divide(sum(squared_error), sum(trace)) AS variance"),
            expr("try_divide(pow(sum(trace), 2), sum(square_trace)) AS degrees"),
            (every(isnotnull("trace")) & (F.sum("trace") >= MIN_TRACE)).alias(
                "is_known"
            ),
        )
        .where("is_known")
        .select("series", "variance", t_critical_udf("degrees").alias("critical"))
    )


def smooth_with_band(
    points: DataFrame,
    span: float = SPAN,
    n_steps: int = N_STEPS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Like ``smooth``, but add ``std_error, lower_bound, upper_bound`` (null if the variance cannot be estimated)."""
    series = checkpoint(_group_points_by_series(points))
    extra_aggs = (
        "sum(coefficient * coefficient) AS leverage",
        "sum((double(x = at) - coefficient) * y) AS residual",
        "sort_array(collect_list(struct(x, double(x = at) - coefficient AS entry))).entry AS entries",
    )
    fits = checkpoint(
        _fit_local_regression(
            _explode_grid_points(series, n_steps).unionByName(
                _explode_observed_points(series)
            ),
            span,
            *extra_aggs,
        )
    )
    fitted = col("fitted")
    std_error = sqrt(col("variance") * col("leverage"))
    margin = col("critical") * std_error
    grid_fits = fits.where("step_no > 0").join(
        _estimate_noise(fits.where("step_no <= 0"), confidence), "series", "left"
    )
    return grid_fits.select(
        "series",
        "step_no",
        "x",
        fitted,
        std_error.alias("std_error"),
        (fitted - margin).alias("lower_bound"),
        (fitted + margin).alias("upper_bound"),
    )
