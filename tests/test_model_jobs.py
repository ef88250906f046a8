"""End-to-end tests of the four models: exact checks against SQL where possible, else accuracy."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rampside import columns as c
from rampside.ml import presets
from rampside.ml.runs import RunStore
from rampside.plans import serving, training, tuning
from rampside.session import run_concurrently
from rampside.sql_specs import sql_spec
from tests.support import assert_same_rows, data_dir, run_sql

SMALL_TREE_COUNT = 20
VALIDATION_WINDOW_SQL = """
    WITH moved AS (
        SELECT * REPLACE (validate_start_time AS start_time, validate_end_time AS end_time,
                          validate_start_time AS test_set_start_time) FROM airports)
    FROM (WITH airports AS (FROM moved) FROM ({}))"""


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return RunStore(spark, str(tmp_path_factory.mktemp("store")))


@pytest.fixture(scope="module")
def run(spark, source, store):
    """Run a job against the shared store and return its result as a pandas DataFrame."""
    return lambda job, **options: job(
        spark, source, store_dir=store.folder, **options
    ).toPandas()


def make_small_regressor(regressor):
    """Reduce the tree count. Boosted models also get a high learning rate and all features."""
    if regressor == presets.RANDOM_FOREST:
        return regressor.with_trees(SMALL_TREE_COUNT)
    return replace(regressor, trees=SMALL_TREE_COUNT, rate=0.3, feature_share=1.0)


def run_sql_spec(source, name, wrapper="{}"):
    return run_sql(source, wrapper.format(sql_spec(name))).to_pandas()


def extract_terminals(stands):
    return stands.str.extract(r"^([A-Za-z]+)", expand=False).fillna(stands.str[0])


def assert_guardrails_and_baseline(source, spec, scored_df, reference_df):
    """Check the scored output that can be derived from the training rows without fitting trees."""
    train_df = run_sql_spec(source, f"{spec.table}_table").query(
        "split_group == 'train'"
    )
    eligible_df = train_df[train_df[c.UNIMPEDED]] if spec.unimpeded_only else train_df
    fallbacks = eligible_df.groupby(c.AIRPORT)[spec.target].quantile(
        spec.fallback_quantile
    )
    reference_df = reference_df[
        reference_df[c.AIRPORT].isin(fallbacks.index)
    ].sort_values(c.AIRPORT_FLIGHT_KEY)
    assert list(scored_df.index) == list(
        zip(reference_df[c.AIRPORT], reference_df[c.FLIGHT_ID])
    )
    assert list(scored_df.actual) == list(reference_df[spec.target])
    assert list(scored_df[c.SPLIT]) == list(reference_df[c.SPLIT])

    def build_airport_index(df, column):
        return pd.MultiIndex.from_frame(df[[c.AIRPORT, column]])

    excluded_df = (
        run_sql(source, "FROM airports").to_pandas().explode("excluded_runways")
    )
    is_flagged = build_airport_index(reference_df, c.RUNWAY).isin(
        build_airport_index(excluded_df, "excluded_runways")
    )
    for column in [c.RUNWAY, c.STAND] if spec.table == "impeded" else [c.RUNWAY]:
        is_flagged |= ~build_airport_index(reference_df, column).isin(
            build_airport_index(train_df, column)
        )
    assert is_flagged.any() and list(scored_df[c.MISSING_CORE_FEATURES]) == list(
        is_flagged
    )
    assert list(scored_df.predicted[is_flagged]) == list(
        reference_df[c.AIRPORT][is_flagged].map(fallbacks.round())
    )
    assert ((scored_df.predicted >= 0) & (scored_df.predicted % 1 == 0)).all()

    times_by_runway = train_df.groupby([c.AIRPORT, c.RUNWAY])[spec.target]
    quantile = spec.baseline.quantile
    runway_baselines = (
        times_by_runway.quantile(quantile) if quantile else times_by_runway.mean()
    )
    row_baselines = runway_baselines.reindex(
        build_airport_index(reference_df, c.RUNWAY)
    ).to_numpy()
    defaults = reference_df[c.AIRPORT].map(runway_baselines.groupby(c.AIRPORT).median())
    assert np.allclose(
        scored_df.predicted_baseline,
        np.where(np.isnan(row_baselines), defaults, row_baselines),
    )


def compute_relative_loss(spec, scored_df):
    test_df = scored_df[
        (scored_df[c.SPLIT] == "test") & ~scored_df[c.MISSING_CORE_FEATURES]
    ]
    if spec.unimpeded_only:
        test_df = test_df[test_df[c.UNIMPEDED]]
    assert len(test_df) >= 1000
    quantile = spec.fallback_quantile
    residuals = test_df[["predicted", "predicted_baseline"]].rsub(
        test_df.actual, axis=0
    )
    losses = np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()
    return losses.predicted / losses.predicted_baseline


def test_airports_trained_in_separate_runs_are_served_together(
    spark, dirty_dir, tmp_path
):
    def train_and_predict(store, *runs):
        options = {"regressor": "lookup", "store_dir": tmp_path / store}
        training_jobs = (
            partial(job, spark, dirty_dir, airports=codes, **options)
            for job, codes in runs
        )
        run_concurrently(spark, *training_jobs)
        return serving.predict_parking_time(
            spark, dirty_dir, store_dir=tmp_path / store
        )

    train_ama = training.train_impeded_ama
    train_ramp = training.train_impeded_ramp
    airport_codes = ["XAAA", "XBBB"]
    combined_runs_df = train_and_predict(
        "together", (train_ama, airport_codes), (train_ramp, airport_codes)
    )
    separate_runs_df = train_and_predict(
        "apart",
        (train_ama, ["XAAA"]),
        (train_ama, ["XBBB", "XCCC"]),
        (train_ramp, airport_codes),
    )
    assert combined_runs_df.select(c.AIRPORT).distinct().count() == 2
    assert_same_rows(separate_runs_df, combined_runs_df)


def add_group_columns(df):
    derived_columns = {
        "terminal": extract_terminals(df[c.STAND]),
        "carrier_category": df.carrier.fillna("missing_value"),
    }
    return df.assign(**derived_columns).reset_index()


GROUP_COLUMNS = [c.AIRPORT, c.RUNWAY, "terminal", "carrier_category"]


def test_loss_curve_starts_at_constant_quantile_loss_and_decreases(spark, source):
    curves_df = (
        tuning.quantile_boosting_rounds(spark, source)
        .toPandas()
        .sort_values("round_number")
    )
    arrivals_df = run_sql_spec(source, "ramp_arrivals")
    assert set(curves_df[c.AIRPORT]) == set(arrivals_df[c.AIRPORT])
    for code, curve_df in curves_df.groupby(c.AIRPORT):
        airport_df = arrivals_df[arrivals_df[c.AIRPORT] == code]
        residuals = airport_df.ramp - airport_df.ramp[airport_df.is_training].quantile(
            0.2
        )
        losses = np.maximum(0.2 * residuals, -0.8 * residuals)
        initial_stats = losses.groupby(airport_df.is_training).agg(["mean", "size"])
        first_round = curve_df.iloc[0]
        assert list(curve_df.round_number) == list(range(31))
        assert [first_round.test_rows, first_round.training_rows] == list(
            initial_stats["size"]
        )
        assert np.allclose(
            [first_round.test_loss, first_round.train_loss], initial_stats["mean"]
        )
        assert (curve_df.start_loss == first_round.train_loss).all()
        assert curve_df.train_loss.is_monotonic_decreasing
        assert curve_df.train_loss.iloc[-1] <= 0.9 * first_round.train_loss
