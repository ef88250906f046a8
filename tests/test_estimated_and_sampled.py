"""Test jobs with no exact expected output: sketch error bounds and model sample properties."""

import math

import pytest

from rampside.plans import airline_accuracy, features, surface_stats
from rampside.sql_specs import sql_spec
from tests.support import assert_same_rows, rows_to_dict, data_dir, run_sql


@pytest.fixture(params=["realistic", "dirty"])
def source(request, dirty_dir):
    return dirty_dir if request.param == "dirty" else data_dir("sf0.1")


def query_grouped_values(source_dir, spec_name):
    """Run a SQL spec and return its key column names and a mapping of keys to the last column."""
    table = run_sql(source_dir, sql_spec(spec_name))
    rows = (tuple(row.values()) for row in table.to_pylist())
    return tuple(table.column_names[:-1]), {row[:-1]: row[-1] for row in rows}


@pytest.mark.parametrize(
    "job, statement, count, quantiles",
    [
        (
            surface_stats.approx_taxi_quantiles,
            "sorted_leg_times",
            "arrivals",
            {"p20": 0.2, "p50": 0.5, "p95": 0.95},
        ),
        (
            airline_accuracy.approx_error_percentiles,
            "sorted_percentage_errors",
            "estimates",
            {"median_ape": 0.5, "p90_ape": 0.9},
        ),
        (
            surface_stats.approx_speed_profile,
            "sorted_daily_speeds",
            "reports",
            {"p10": 0.1, "p50": 0.5, "p90": 0.9},
        ),
    ],
    ids=["taxi_times", "percentage_errors", "speeds"],
)
def test_approx_quantiles_are_within_one_percent_rank_error(
    spark, source, job, statement, count, quantiles
):
    key_cols, expected = query_grouped_values(source, statement)
    actual = rows_to_dict(job(spark, source), key_cols, count, *quantiles)
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        n, *estimates = actual[key]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(quantiles.values(), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n + 1), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_tracked_flight_count_is_within_five_percent(spark, source):
    key_cols, expected = query_grouped_values(source, "daily_tracked_flights")
    actual = rows_to_dict(
        surface_stats.approx_speed_profile(spark, source), key_cols, "tracked_flights"
    )
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_model_sample_is_deterministic_and_contains_distinct_source_arrivals(
    spark, source
):
    sample_df = features.export_model_sample(spark, source)
    assert_same_rows(features.export_model_sample(spark, source), sample_df)

    arrivals = run_sql(source, sql_spec("ramp_arrivals")).to_pandas().set_index("gufi")
    for code, sample in sample_df.toPandas().groupby("airport_icao"):
        airport_arrivals = arrivals[arrivals.airport_icao == code]
        assert sorted(sample.sample_number) == list(
            range(1, min(len(airport_arrivals), 10) + 1)
        )
        assert sample.gufi.is_unique and set(sample.gufi) != set(
            sorted(airport_arrivals.index)[:10]
        )
        expected = airport_arrivals.loc[
            sample.gufi, ["stand", "runway", "carrier", "ramp"]
        ]
        assert sample.iloc[:, 3:].values.tolist() == expected.values.tolist()
