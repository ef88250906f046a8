"""Test column expressions against handwritten inputs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rampside.airports import MAX_AIRPORTS, Airport, Airports
from rampside.functions import metrics, times, values
from rampside.ml.reports import evaluate
from rampside.sources import schemas
from tests.support import END, START, at, rows_to_dict, frame

NAN = float("nan")


def evaluate_expression(spark, schema, rows, expression):
    return [row[0] for row in frame(spark, schema, rows).select(expression).collect()]


def test_seconds_between_is_signed_fractional_and_optionally_floored(spark):
    rows = [(at(0), at(90.9)), (at(0), at(-0.5)), (at(0), None), (at(0), at(0.000001))]
    schema = "a timestamp_ntz, b timestamp_ntz"
    seconds = times.seconds_between("a", "b")
    assert evaluate_expression(spark, schema, rows, seconds) == [90.9, -0.5, None, 1e-6]
    assert evaluate_expression(
        spark, schema, rows, times.whole_seconds_between("a", "b")
    ) == [90, -1, None, 0]


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    before_gap = datetime(2024, 3, 10, 1, 59)
    in_gap = datetime(2024, 3, 10, 2, 30)
    seconds = times.seconds_between("a", times.timestamp_literal(in_gap))
    assert evaluate_expression(spark, "a timestamp_ntz", [(before_gap,)], seconds) == [
        1860
    ]
    assert evaluate_expression(
        spark, "a timestamp_ntz", [(before_gap,)], times.add_seconds("a", seconds)
    ) == [in_gap]


def test_extract_terminal_returns_leading_letters_or_first_character(spark):
    cases = {
        "AB12": "AB",
        "b7": "b",
        "12": "1",
        " A": " ",
        "É1": "É",
        "😀x": "😀",
        "\nA": "\n",
    }
    cases |= {"": None, None: None}
    actual = evaluate_expression(
        spark,
        "stand string",
        [(stand,) for stand in cases],
        values.extract_terminal("stand"),
    )
    assert actual == list(cases.values())


def test_only_empty_strings_and_nan_are_normalized_to_null(spark):
    df = frame(
        spark, "id string, text string, number double", [("", "", NAN), ("", " ", 0.0)]
    )
    normalized_df = values.normalize_missing(df, keep=["id"])
    assert [tuple(row) for row in normalized_df.collect()] == [
        ("", None, None),
        ("", " ", 0.0),
    ]


def test_is_close_tolerance_is_relative_to_larger_magnitude(spark):
    rows = [
        (100.0, 99.0),
        (99.0, 100.0),
        (100.0, 98.9),
        (0.0, 0.0),
        (-100.0, -99.5),
        (1.0, None),
    ]
    is_close = values.is_close(F.col("a"), F.col("b"))
    actual = evaluate_expression(spark, "a double, b double", rows, is_close)
    assert actual == [True, True, False, True, True, None]


def test_magnitude_buckets_preserve_numeric_order(spark):
    numbers = [
        -float("inf"),
        -1e300,
        -2.0,
        -1e-9,
        0.0,
        1e-9,
        1.0,
        1.01,
        3600.0,
        1e300,
        float("inf"),
    ]
    buckets = evaluate_expression(
        spark, "x double", [(x,) for x in numbers], values.magnitude_bucket("x", 1024)
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(numbers) - 2


def test_all_metrics_match_expected_values(spark):
    rows = [
        ("g", 100.0, 110.0),
        ("g", 200.0, 180.0),
        ("g", 300.0, 300.0),
        ("g", 400.0, 460.0),
    ]
    report = evaluate(
        frame(spark, "k string, y double, p double", rows),
        ["k"],
        "y",
        "p",
        metrics.METRICS,
    )
    assert rows_to_dict(report, "metric", "metric_value") == pytest.approx(
        {
            "mean_absolute_error": 22.5,
            "mean_absolute_percentage_error": 8.75,
            "median_absolute_percentage_error": 10,
            "percent_within_n": 25,
            "rmse": 32.015621,
            "tilted_loss": 15,
            "fraction_less_than_actual": 0.25,
        }
    )


def test_percentage_errors_skip_zero_actuals_and_undefined_metrics_are_omitted(spark):
    rows = [
        ("some", 0.0, 5.0),
        ("some", 100.0, 90.0),
        ("zero", 0.0, 5.0),
        ("none", None, 5.0),
    ]
    selected_metrics = metrics.get_metrics_by_name(
        ["mean_absolute_percentage_error", "fraction_less_than_actual"]
    )
    report = evaluate(
        frame(spark, "k string, y double, p double", rows),
        ["k"],
        "y",
        "p",
        selected_metrics,
    )
    assert rows_to_dict(report, ("k", "metric"), "metric_value", "evaluated_rows") == {
        ("some", "mean_absolute_percentage_error"): (10.0, 1),
        ("some", "fraction_less_than_actual"): (0.5, 2),
        ("zero", "fraction_less_than_actual"): (0.0, 1),
    }


def test_percent_within_excludes_errors_equal_to_threshold(spark):
    assert 128.2 - 127.2 < 1
    metric = metrics.percent_within(1)("y", "p")
    assert evaluate_expression(
        spark, "y double, p double", [(128.2, 127.2), (5.0, 4.000001)], metric
    ) == [50]


def test_unknown_metric_is_rejected():
    with pytest.raises(ValueError, match="unknown metrics.*accuracy"):
        metrics.get_metrics_by_name(["rmse", "accuracy"])


def test_in_window_uses_inclusive_per_airport_bounds(spark):
    airports = Airports([Airport("XAAA", START, END), Airport("XBBB", START, at(0))])
    rows = [
        ("XAAA", START),
        ("XAAA", END),
        ("XBBB", at(0.000001)),
        ("xaaa", START),
        ("XAAA", None),
    ]
    actual = evaluate_expression(
        spark, "airport_icao string, t timestamp_ntz", rows, airports.in_window("t")
    )
    assert actual == [True, True, False, None, None]


def test_for_validation_uses_validation_window_and_skips_airports_without_one():
    airport = Airport(
        "XAAA", START, END, validate_start_time=at(0), validate_end_time=at(60)
    )
    (actual,) = Airports(
        [airport, Airport("XBBB", START, END, validate_end_time=END)]
    ).for_validation()
    assert (actual.start_time, actual.end_time, actual.test_set_start_time) == (
        at(0),
        at(60),
        at(0),
    )


def test_unknown_duplicate_and_too_many_airports_are_rejected(spark):
    airport = Airport("XAAA", START, END)
    with pytest.raises(ValueError, match="unknown airports.*XZZZ"):
        Airports([airport]).only(["XZZZ"])
    with pytest.raises(ValueError, match="more than once"):
        Airports([airport, airport])
    rows_over_limit = [(f"X{i}", START, END) for i in range(MAX_AIRPORTS + 5)]
    with pytest.raises(ValueError, match="at most"):
        Airports.from_table(frame(spark, schemas.AIRPORTS, rows_over_limit))
