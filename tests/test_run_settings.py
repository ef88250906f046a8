"""Tests for reporting, validation, tuning and promotion of runs with custom settings."""

import hashlib
import logging
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from rampside import columns as c
from rampside.ml import presets
from rampside.ml.runs import RunStore
from rampside.plans import prepare, retraining
from rampside.plans.cross_validation import tune_by_cross_validation
from rampside.plans.extracts import extract_speed_fraction, query_and_save
from rampside.plans.modelling_tables import PreparationConfig
from rampside.plans.training import train
from rampside.sql_specs import sql_spec
from rampside.sources.versions import UnknownVersionError
from tests.support import (
    airport,
    make_arrival,
    rows_to_dict,
    data_dir,
    run_sql,
    write_sources,
)

RAMP_LOOKUP_SPEC = presets.customize_spec(presets.UNIMPEDED_RAMP, "lookup")
AMA_LOOKUP_SPEC = presets.customize_spec(presets.UNIMPEDED_AMA, "lookup")


def make_daily_arrivals(code, ramp_times):
    return [
        make_arrival(f"{code}{day}", landing=86_400 * day, ramp=ramp_time)
        | {c.DESTINATION: code}
        for day, ramp_time in enumerate(ramp_times)
        if ramp_time
    ]


def test_train_from_settings_excludes_stands_and_does_not_require_baseline(
    spark, tmp_path
):
    source_dir = data_dir("sf0.01")
    spec = replace(
        presets.customize_spec(presets.UNIMPEDED_AMA, trees=3), baseline=None
    )
    scored_df = retraining.train_from_settings(
        spark, source_dir, spec=spec, store_dir=tmp_path
    ).toPandas()
    speed_fraction_df = extract_speed_fraction(
        spark, source_dir, threshold_knots=6
    ).toPandas()
    assert len(scored_df.merge(speed_fraction_df)) == len(scored_df) > 500

    excluded_df = scored_df[scored_df[c.STAND].isin(["A1", "B2", "101"])]
    train_df = scored_df[scored_df[c.UNIMPEDED] & (scored_df[c.SPLIT] == "train")]
    medians = train_df.groupby(c.AIRPORT).actual.median().round()
    assert len(excluded_df) and excluded_df[c.MISSING_CORE_FEATURES].all()
    assert list(excluded_df.predicted) == list(excluded_df[c.AIRPORT].map(medians))

    store = RunStore(spark, str(tmp_path))
    metric_names = {row.metric_name for row in store.metrics().collect()}
    assert {"rmse_test", "check_excluded_categories", "valid_ok"} < metric_names
    assert not [name for name in metric_names if "baseline" in name]
    assert store.choose(spec.name, list(medians.index)) == {}


def test_train_rejects_data_saved_with_different_speed_threshold(
    spark, dirty_dir, tmp_path
):
    extract_names = ["flight_summary", "runway_actuals", "speed_fraction"]
    query_and_save(spark, dirty_dir, extract_names, output_dir=tmp_path)
    prepare.prepare_unimpeded_ama(
        spark, dirty_dir, extracts_dir=tmp_path, output_dir=tmp_path
    )
    train_options = {
        "preparation": PreparationConfig(threshold_knots=6),
        "store_dir": tmp_path,
    }
    with pytest.raises(UnknownVersionError, match="speed_fraction_at_6.0_knots"):
        train(spark, dirty_dir, AMA_LOOKUP_SPEC, extracts_dir=tmp_path, **train_options)
    with pytest.raises(ValueError, match="prepared otherwise"):
        train(spark, dirty_dir, AMA_LOOKUP_SPEC, prepared_dir=tmp_path, **train_options)


def test_challenger_is_promoted_only_where_incumbent_is_worse_or_missing(
    spark, tmp_path
):
    times_by_airport = {
        "XWIN": [200] * 9 + [100] * 20,
        "XTIE": [100] * 29,
        "XBAD": [200] * 9 + [100] * 10 + [200] * 10,
        "XNEW": [None] * 9 + [100] * 20,
        "XNIL": [],
    }
    flights = [
        row
        for code, ramp_times in times_by_airport.items()
        for row in make_daily_arrivals(code, ramp_times)
    ]
    source_dir = write_sources(
        tmp_path, airports=list(map(airport, times_by_airport)), flights=flights
    )
    holdout_periods = {
        "held_out": timedelta(days=10),
        "first_held_out": timedelta(days=20),
    }
    decisions_df = retraining.retrain_and_promote(
        spark, source_dir, spec=RAMP_LOOKUP_SPEC, store_dir=tmp_path, **holdout_periods
    )
    assert sorted(decisions_df.collect()) == [
        ("XBAD", 9, 19, 10, 0, 20, 20, "incumbent"),
        ("XNEW", 0, 10, 10, None, 0, 0, "challenger"),
        ("XNIL", 0, 0, 0, None, None, None, "none"),
        ("XTIE", 9, 19, 10, 0, 0, 0, "incumbent"),
        ("XWIN", 9, 19, 10, 80, 0, 0, "challenger"),
    ]
    promotion_runs_df = (
        RunStore(spark, str(tmp_path)).runs().where("tags.job = 'promote'")
    )
    promotion_params = dict(
        rows_to_dict(promotion_runs_df, c.AIRPORT, "params")["XWIN"]
    )
    assert (
        promotion_params["promoted"] == "True"
        and promotion_params["incumbent_run_id"]
        != promotion_params["challenger_run_id"]
    )


def test_cross_validation_selects_and_stores_best_hyperparameters_per_airport(
    spark, tmp_path
):
    source_dir = data_dir("sf0.01")
    param_grid = {"depths": (1, 4), "tree_counts": (0, 25)}
    results_df = tune_by_cross_validation(
        spark, source_dir, store_dir=tmp_path, **param_grid
    ).toPandas()
    train_sql = f"""SELECT t.* FROM ({sql_spec("unimpeded_ama_table")}) t JOIN airports USING
        (airport_icao) WHERE unimpeded_ama AND split_group = 'train'
        AND list_contains(excluded_runways, {c.RUNWAY}) IS NOT TRUE"""
    train_df = (
        run_sql(source_dir, train_sql)
        .to_pandas()
        .rename(columns={c.AMA_TAXI_TIME: "y"})
    )
    digests = (
        hashlib.md5(f"fold:{gufi}".encode()).hexdigest() for gufi in train_df.gufi
    )
    train_df["fold"] = [int(digest[:8], 16) % 3 for digest in digests]
    tunable_df = train_df.groupby(c.AIRPORT).filter(
        lambda airport_df: airport_df.fold.nunique() == 3
    )
    assert set(results_df[c.AIRPORT]) == set(tunable_df[c.AIRPORT])

    for code, airport_df in tunable_df.groupby(c.AIRPORT):
        airport_mean_errors, runway_mean_errors = [], []
        for fold, validation_df in airport_df.groupby("fold"):
            fold_train_df = airport_df[airport_df.fold != fold]
            runway_means = (
                validation_df[c.RUNWAY]
                .map(fold_train_df.groupby(c.RUNWAY).y.mean())
                .fillna(fold_train_df.y.mean())
            )
            airport_mean_errors += list(
                abs(validation_df.y - round(fold_train_df.y.mean()))
            )
            runway_mean_errors += list(abs(validation_df.y - runway_means))
        scores_df = results_df[results_df[c.AIRPORT] == code]
        scores_df = scores_df.sort_values(["cv_mae", "n_estimators", "max_depth"])
        assert list(scores_df.is_best) == [True, False, False, False]
        assert (scores_df.cv_rows == len(airport_df)).all() and scores_df.test_mae[
            1:
        ].isna().all()
        assert np.allclose(scores_df.baseline_mae, np.mean(runway_mean_errors))
        assert np.allclose(
            scores_df.cv_mae[scores_df.n_estimators == 0], np.mean(airport_mean_errors)
        )

    best_df = results_df[results_df.is_best].set_index(c.AIRPORT)
    assert (
        best_df.n_estimators["XQHB"] == 25
        and best_df.test_mae["XQHB"] < best_df.baseline_mae["XQHB"]
    )
    refit_runs_df = RunStore(spark, str(tmp_path)).runs().where("tags.job = 'train'")
    stored_params = {
        code: dict(params)
        for code, params in rows_to_dict(refit_runs_df, c.AIRPORT, "params").items()
    }
    assert {
        code: int(p["depth"]) for code, p in stored_params.items()
    } == best_df.max_depth.to_dict()
