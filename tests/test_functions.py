"""Edge-case tests for column expressions."""

import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col

from halfstar.functions.distributions import student_t_critical
from halfstar.functions.numeric import mae, n_scored, rmse, sql_number
from halfstar.functions.scale import confirmed_on_scale, is_finite, to_half_star
from halfstar.functions.text import (
    genre_names,
    genre_pieces,
    release_year,
    split_fixed,
    whole_number,
)
from halfstar.sources.scratch import create_literal_table


def assert_maps(spark, column_fn, data_type: str, expected: dict) -> None:
    input_df = create_literal_table(
        spark, [(value,) for value in expected], f"value {data_type}"
    )
    assert [
        row[0] for row in input_df.select(column_fn(col("value"))).collect()
    ] == list(expected.values())


def test_release_year_is_parsed_by_position(spark):
    years = {
        "Heat (1995)": 1995,
        "X [2001]": 2001,
        "0042🎞": 42,
        "X (1995) ": None,
        "1984": None,
        "X (2008-)": None,
    }
    assert_maps(
        spark,
        release_year,
        "string",
        years | {"X (１９９５)": None, "X (-995)": None, "": None, None: None},
    )


def test_whole_number_accepts_up_to_18_ascii_digits(spark):
    invalid_cases = dict.fromkeys(
        ["9" * 19, "", "+1", "-1", "1.0", "1 2", "1\n", "\t1", "１", None]
    )
    assert_maps(
        spark,
        whole_number,
        "string",
        {" 007 ": 7, "9" * 18: 10**18 - 1} | invalid_cases,
    )


def test_split_fixed_keeps_remainder_and_pads_missing_fields(spark):
    fields = {
        "1::a::b::c": ["1", "a", "b::c"],
        "1::a": ["1", "a", ""],
        "1:::a": ["1", ":a", ""],
        "": ["", "", ""],
    }
    assert_maps(spark, lambda line: array(*split_fixed(line, 3)), "string", fields)


def test_genre_pieces_are_verbatim_and_names_are_distinct(spark):
    assert_maps(
        spark,
        genre_pieces,
        "string",
        {"a| a|a|": ["a", " a", "a", ""], "": [""], None: [None]},
    )
    assert_maps(
        spark, genre_names, "string", {"a| a|a|": ["a", " a"], "": [], None: []}
    )


def test_to_half_star_rounds_ties_to_whole_stars_and_clamps(spark):
    expected = {
        3.25: 3.0,
        3.75: 4.0,
        3.25 + 1e-12: 3.0,
        3.2500001: 3.5,
        0.2: 0.5,
        0.75: 1.0,
        -4.0: 0.5,
        5.4: 5.0,
        None: None,
    }
    assert_maps(spark, to_half_star, "double", expected)


def test_is_finite_rejects_null_nan_and_infinity(spark):
    assert_maps(
        spark,
        is_finite,
        "double",
        {0.0: True, -1.0: True}
        | dict.fromkeys([None, math.nan, math.inf, -math.inf], False),
    )


@pytest.mark.parametrize("rating", [3.7, 0.0, None])
def test_off_scale_prediction_raises(spark, rating):
    with pytest.raises(SparkRuntimeException, match="not on the half-star scale"):
        assert_maps(spark, confirmed_on_scale, "double", {rating: rating})


def test_error_metrics_skip_missing_predictions(spark):
    errors_df = create_literal_table(
        spark, [(3.0,), (-4.0,), (None,), (math.nan,)], "error double"
    )
    error_col = col("error")
    assert tuple(
        errors_df.agg(n_scored(error_col), rmse(error_col), mae(error_col)).first()
    ) == (2, math.sqrt(12.5), 3.5)


def test_numbers_round_trip_through_sql_literals(spark):
    numbers = [0.1, -1e-300, 1e300, math.inf, None, -(2**63), 2**63 - 1]
    assert list(spark.range(1).selectExpr(*map(sql_number, numbers)).first()) == numbers


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [
        (1, 12.706204736),
        (2, 4.302652730),
        (10, 2.228138852),
        (100, 1.983971519),
        (10_000, 1.960201240),
    ],
)
def test_student_t_critical_matches_reference_values(degrees, expected):
    assert student_t_critical(0.95, degrees) == pytest.approx(expected, abs=1e-8)
