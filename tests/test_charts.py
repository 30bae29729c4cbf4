"""Tests for histograms, grids and trends."""

import math

import numpy as np
import pytest

from halfstar.functions.distributions import student_t_critical
from halfstar.jobs import JOBS
from halfstar.operators.histogram import histogram
from halfstar.operators.profile import fill_missing_years
from halfstar.operators.trend import smooth_with_band
from halfstar.sources.scratch import create_literal_table
from tests.support import load_pandas_table, collect_sorted_rows


def reference_smoother_matrix(xs: np.ndarray, eval_points: np.ndarray) -> np.ndarray:
    """Compute the LOESS smoother matrix by solving weighted least squares directly at each evaluation point."""
    smoother = np.full((len(eval_points), len(xs)), np.nan)
    for row, eval_point in zip(smoother, eval_points, strict=True):
        distance = np.abs(xs - eval_point)
        bandwidth = np.sort(distance)[max(len(xs) * 3 // 4 - 1, 0)]
        weights = (
            np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
            if bandwidth
            else distance * 0
        )
        if (weights > 1e-12).sum() >= 3:
            sqrt_weights = np.sqrt(weights)
            row[:] = (
                np.linalg.pinv(
                    np.vander((xs - eval_point) / bandwidth, 3) * sqrt_weights[:, None]
                )[-1]
                * sqrt_weights
            )
    return smoother


def test_histogram_bins_are_centred_right_closed_and_contiguous(spark):
    values = (
        [("log", math.log10(n)) for n in (1, 2, 10, 30, 100)]
        + [("gap", x) for x in (0.0, 0.5, 3.0)]
        + [("flat", 2.0)] * 2
    )
    bins = histogram(
        create_literal_table(spark, values, "series string, x double"),
        {"log": 3, "gap": 4, "flat": 30},
    )
    assert collect_sorted_rows(bins) == [
        ("flat", 0, 2.0, 2.0, 2),
        *[
            ("gap", bin_index, bin_index - 0.5, bin_index + 0.5, n)
            for bin_index, n in enumerate([2, 0, 0, 1])
        ],
        *[
            ("log", bin_index, bin_index - 0.5, bin_index + 0.5, n)
            for bin_index, n in enumerate([2, 2, 1])
        ],
    ]


def test_grid_adds_missing_years_only_with_fill_gaps(spark):
    counts = create_literal_table(
        spark,
        [(1990, "War", 4), (1992, "", 1)],
        "release_year int, genre string, n_ratings bigint",
    )
    observed = [
        (1990, "", 0, True),
        (1990, "War", 4, True),
        (1992, "", 1, True),
        (1992, "War", 0, True),
    ]
    assert collect_sorted_rows(fill_missing_years(counts)) == observed
    assert collect_sorted_rows(fill_missing_years(counts, fill_gaps=True)) == sorted(
        [*observed, (1991, "", 0, False), (1991, "War", 0, False)]
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_year_trend_and_confidence_band_match_direct_least_squares(
    spark, request, monkeypatch, data
):
    monkeypatch.setattr("halfstar.operators.trend.BLOCK_POINTS", 40)
    data_dir = request.getfixturevalue(data)
    means = load_pandas_table(data_dir, "train").groupby("release_year").rating.mean()
    xs = means.index.to_numpy(float)
    ys = means.to_numpy()
    eval_points = np.linspace(xs[0], xs[-1], 80)
    smoother = reference_smoother_matrix(xs, eval_points)
    residual_maker = np.eye(len(xs)) - reference_smoother_matrix(xs, xs)
    gram = residual_maker @ residual_maker.T
    std_error = np.sqrt(
        np.sum((residual_maker @ ys) ** 2) / gram.trace() * np.sum(smoother**2, axis=1)
    )
    margin = (
        student_t_critical(0.95, gram.trace() ** 2 / (gram @ gram).trace()) * std_error
    )
    fitted = smoother @ ys
    expected = np.column_stack(
        [
            np.arange(1, 81),
            eval_points,
            fitted,
            std_error,
            fitted - margin,
            fitted + margin,
        ]
    )

    np.testing.assert_allclose(
        collect_sorted_rows(JOBS["year_trend_band"](spark, data_dir)),
        expected,
        rtol=1e-9,
    )
    np.testing.assert_allclose(
        collect_sorted_rows(JOBS["year_trend_smooth"](spark, data_dir)),
        expected[:, :3],
        rtol=1e-9,
    )


def test_fits_separate_trend_per_genre(spark, awkward_dir):
    train = load_pandas_table(awkward_dir, "train").dropna(
        subset=["release_year", "genres"]
    )
    by_genre = (
        train.assign(genre=train.genres.str.split("|"))
        .explode("genre")
        .groupby("genre")
    )
    trends = (
        JOBS["genre_trend_smooth"](spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("step_no")
    )
    assert len(trends) == 80 * by_genre.ngroups
    assert 0 < trends.fitted.isna().mean() < 1
    for genre, group in by_genre:
        means = group.groupby("release_year").rating.mean()
        xs = means.index.to_numpy(float)
        expected = (
            reference_smoother_matrix(xs, np.linspace(xs[0], xs[-1], 80))
            @ means.to_numpy()
        )
        np.testing.assert_allclose(
            trends[trends.genre == genre].fitted, expected, rtol=1e-8
        )


def test_reproduces_quadratic_with_near_zero_weights(spark):
    series = {
        "even": range(1, 21),
        "lopsided": [0, 1, 99.99, 100, 140, 150],
        "short": [1, 2, 3],
    }
    points = [(name, float(x), float(x * x)) for name, xs in series.items() for x in xs]
    trends = (
        smooth_with_band(
            create_literal_table(spark, points, "series string, x double, y double")
        )
        .toArrow()
        .to_pandas()
    )
    even, uneven, short = (trends[trends.series == name] for name in series)
    for trend in (even, uneven):
        np.testing.assert_allclose(trend.fitted, trend.x**2, atol=1e-6)
    assert (even.upper_bound - even.lower_bound < 1e-9).all()
    assert len(short) == 80 and short[
        ["fitted", "std_error", "lower_bound"]
    ].isna().all(axis=None)


@pytest.mark.parametrize(
    "job", ["year_trend_smooth", "year_trend_band", "genre_trend_smooth"]
)
def test_trend_is_empty_without_training_data(spark, barren_dir, job):
    assert JOBS[job](spark, barren_dir).collect() == []
