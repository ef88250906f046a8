"""Tests for baselines, feature encoding, guardrails and model checks, using hand-crafted rows."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airport, Airports
from rampside.ml import presets
from rampside.ml.baseline import Baseline
from rampside.ml.checks import (
    OutputRules,
    run_all_checks,
    check_prediction_coverage,
    coverage_to_metrics,
)
from rampside.ml.encoding import FeatureSet
from rampside.ml.forest import Forest
from rampside.ml.model import TaxiModel, fit_with_baseline
from tests.support import END, START, assert_same_rows, rows_to_dict, frame

AIRPORTS = Airports(
    [Airport("XAAA", START, END, excluded_runways=("36",)), Airport("XBBB", START, END)]
)
ROW_SCHEMA = f"{c.AIRPORT} string, {c.RUNWAY} string, {c.STAND} string, {c.RAMP_TAXI_TIME} double"
SCHEMA_WITH_SPLIT = f"{ROW_SCHEMA}, {c.SPLIT} string"
LOOKUP_SPEC = presets.customize_spec(presets.IMPEDED_RAMP, "lookup")


def predicted(spark, model, *keys):
    scored_df = model.transform(
        frame(spark, ROW_SCHEMA, [(*key, None) for key in keys])
    )
    predictions = rows_to_dict(
        scored_df, (c.AIRPORT, c.RUNWAY, c.STAND), "predicted", c.MISSING_CORE_FEATURES
    )
    return [predictions[key] for key in keys]


@pytest.mark.parametrize(
    "quantile, fitted, default", [(0.2, 160, 160), (None, 250, 250)]
)
def test_baseline_defaults_to_median_of_group_baselines(
    spark, quantile, fitted, default
):
    times_by_runway = {
        "05": [100, 200, 300, 400],
        "5": [10] * 50,
        "23": [900],
        None: [5] * 99,
    }
    rows = [
        ("XAAA", runway, "A1", float(y))
        for runway, ys in times_by_runway.items()
        for y in ys
    ]
    baseline = Baseline((c.RUNWAY,), quantile).fit(
        frame(spark, ROW_SCHEMA, rows), c.RAMP_TAXI_TIME
    )

    input_df = frame(
        spark,
        ROW_SCHEMA,
        [("XAAA", "05"), ("XAAA", "new"), ("XAAA", None), ("XBBB", "05")],
    )
    scored_df = baseline.transform(input_df)
    assert rows_to_dict(
        scored_df, (c.AIRPORT, c.RUNWAY), "predicted_baseline", "used_default"
    ) == {
        ("XAAA", "05"): (pytest.approx(fitted), False),
        ("XAAA", "new"): (pytest.approx(default), True),
        ("XAAA", None): (pytest.approx(default), True),
        ("XBBB", "05"): (None, True),
    }


def test_preset_assigns_index_to_every_training_category(spark):
    df = spark.range(700).selectExpr(
        f"'XAAA' {c.AIRPORT}",
        f"'05' {c.RUNWAY}",
        f"'A1' {c.STAND}",
        "'C' || id carrier",
        "1D y",
    )
    encoded_df = presets.UNIMPEDED_RAMP.features.fit(df, "y").transform(df)
    assert sorted(rows_to_dict(encoded_df, "carrier", "carrier_slot").values()) == list(
        range(2, 702)
    )


def test_vectors_have_fixed_order_and_zeros_for_unseen_and_missing_values(spark):
    features = FeatureSet(("runway", "terminal"), {"mean": (c.RUNWAY,)}, ("traffic",))
    train_rows = [
        ("23", "B1", 10.0),
        ("23", "A1", 30.0),
        ("5", "A2", 7.0),
        ("5", "A1", 7.0),
    ]
    train_rows = [("XAAA", *row, 1.0) for row in [*train_rows, ("05", "A1", 99.0)]]
    encoder = features.fit(
        frame(spark, f"{ROW_SCHEMA}, traffic double", train_rows), c.RAMP_TAXI_TIME
    )

    input_rows = [("23", "B9", 3.0), ("05", "A1", float("nan")), ("new", None, None)]
    input_df = frame(
        spark, f"{c.RUNWAY} string, {c.STAND} string, traffic double", input_rows
    )
    vectors_df = encoder.vectors(input_df.withColumn(c.AIRPORT, F.lit("XAAA")))
    assert rows_to_dict(vectors_df, c.RUNWAY, "vector") == {
        "23": SparseVector(7, {0: 3.0, 1: 20.0, 3: 1.0, 6: 1.0}),
        "05": SparseVector(7, {1: 99.0, 2: 1.0, 5: 1.0}),
        "new": SparseVector(7, {}),
    }


def test_guardrails_rounding_and_fallback(spark):
    rows = [
        ("XAAA", "05", "A1", 0.5, "train"),
        ("XAAA", "05", "B1", 1.5, "train"),
        ("XAAA", "05", "C1", -8.0, "train"),
        *[("XAAA", "36", "A9", 42.5, "train")] * 4,
        ("XAAA", "23", "A2", 1000.0, "test"),
        ("XBBB", "05", "A1", 1000.0, "test"),
    ]
    df = frame(spark, SCHEMA_WITH_SPLIT, rows)
    strict_model, _ = fit_with_baseline(LOOKUP_SPEC, df, AIRPORTS)
    lenient_model, _ = fit_with_baseline(
        replace(LOOKUP_SPEC, must_be_known=("runway",)), df, AIRPORTS
    )
    assert strict_model.airports == ["XAAA"]

    cases = {
        ("05", "A1"): (0, False),
        ("05", "B1"): (2, False),
        ("05", "C1"): (42, False),
        ("05", "A9"): (0, False),
        ("05", "A2"): (42, True),
        ("05", ""): (42, True),
        ("36", "A9"): (42, True),
        ("23", "A1"): (42, True),
        (None, "A1"): (42, True),
    }
    assert predicted(spark, strict_model, *(("XAAA", *case) for case in cases)) == list(
        cases.values()
    )
    unseen_and_null_stands = [("XAAA", "05", "A2"), ("XAAA", "05", None)]
    assert predicted(spark, lenient_model, *unseen_and_null_stands) == [
        (0, False),
        (42, True),
    ]


def test_excluded_stand_is_not_fitted_but_is_flagged_and_checked(spark):
    times_by_stand = {"A1": 10.0, "A2": 90.0, "B1": 30.0}
    df = frame(
        spark,
        SCHEMA_WITH_SPLIT,
        [("XBBB", "05", *pair, "train") for pair in times_by_stand.items()],
    )
    airports_with_exclusion = AIRPORTS.excluding({"XBBB": {c.STAND: ["A2"]}})
    model, baseline = fit_with_baseline(
        replace(LOOKUP_SPEC, baseline=None), df, airports_with_exclusion
    )
    assert baseline is None
    keys = [("XBBB", "05", stand) for stand in times_by_stand]
    assert predicted(spark, model, *keys) == [(10, False), (30, True), (30, False)]
    checks_df = run_all_checks(
        model.transform, df, model.inputs, model.guard.exclusions
    )
    assert rows_to_dict(checks_df, "check_name", "trials", "passed")[
        "excluded_categories"
    ] == (3, 3)
    with pytest.raises(ValueError, match="can be excluded"):
        AIRPORTS.excluding({"XBBB": {"carrier": ["AA"]}})


def test_coverage_check_passes_at_99_percent_and_fails_at_98(spark):
    rows = [("XAAA", "05", "A1", 50.0)] * 99 + [("XAAA", "36", "A1", 50.0)]
    rows += [("XBBB", "05", "A1", 50.0)] * 98 + [
        ("XBBB", "", "A1", 5.0),
        ("XBBB", "05", "B", -5.0),
    ]
    df = frame(spark, SCHEMA_WITH_SPLIT, [(*row, "train") for row in rows])
    model, _ = fit_with_baseline(LOOKUP_SPEC, df, AIRPORTS)
    coverage_df = check_prediction_coverage(
        partial(model.transform, fall_back=False), df, model.inputs
    )
    assert sorted(coverage_df.collect()) == [
        ("XAAA", 100, 1, 1, 0.99, True, 100.0),
        ("XBBB", 100, 2, 1, 0.98, False, 50.0),
    ]
    metrics = rows_to_dict(
        coverage_to_metrics(coverage_df), (c.AIRPORT, "metric_name"), "metric_value"
    )
    assert metrics["XBBB", "percent_nulls_core"] == 50 and len(metrics) == 5


@pytest.mark.parametrize("regressor", presets.REGRESSORS)
def test_regressor_ignores_test_rows_and_round_trips_through_save_and_load(
    spark, tmp_path, regressor
):
    spec = replace(presets.IMPEDED_RAMP, features=FeatureSet(("runway", "terminal")))
    spec = presets.customize_spec(spec, regressor, trees=2)
    if regressor == "random_forest":
        spec = replace(
            spec, regressor=Forest(trees=2, min_leaf_rows=1, feature_share=1.0)
        )
    rows = [
        ("XBBB", "05", stand, y, "train")
        for stand, y in [("A1", 100.0), ("B1", 300.0)] * 10
    ]
    rows += [("XBBB", "05", "A1", 9000.0, "test")] * 50 + [
        ("XAAA", "36", "A1", 77.0, "train")
    ]
    df = frame(spark, SCHEMA_WITH_SPLIT, rows)
    model, _ = fit_with_baseline(spec, df, AIRPORTS)

    keys = [("XBBB", "05", "A1"), ("XBBB", "05", "B1"), ("XAAA", "36", "A1")]
    (a1_prediction, _), (b1_prediction, _), excluded_runway_result = predicted(
        spark, model, *keys
    )
    assert 100 <= a1_prediction < 200 < b1_prediction <= 300
    assert excluded_runway_result == (77, True)
    model.save(spark, str(tmp_path))
    assert_same_rows(
        TaxiModel.load(spark, str(tmp_path)).transform(df), model.transform(df)
    )


def test_unknown_regressor_is_rejected():
    with pytest.raises(ValueError, match="unknown regressor 'crystal_ball'"):
        presets.customize_spec(presets.IMPEDED_AMA, "crystal_ball")


def run_stub_model_checks(spark, prediction_sql, rules=OutputRules()):
    """Run all checks on a stub model that predicts by evaluating a SQL expression on its input."""
    schema = f"{c.AIRPORT} string, {c.RUNWAY} string, carrier string, traffic double"
    input_df = frame(
        spark, schema, [("XAAA", "05", "AA", 1.0)] * 2 + [("XAAA", "05", "BB", 2.0)]
    )

    def predict(df):
        return df.withColumn(
            "predicted", F.expr(prediction_sql.format(first=df.columns[0]))
        )

    exclusions = {"XAAA": {c.RUNWAY: ["36", "18"]}}
    checks_df = run_all_checks(
        predict, input_df, input_df.columns[1:], exclusions, rules
    )
    return rows_to_dict(checks_df, "check_name", "trials", "passed")


def test_valid_model_passes_all_trials_for_every_row(spark):
    trials_per_row = {
        "missing_features": 4,
        "unknown_categories": 2,
        "excluded_categories": 2,
    }
    trials_per_row |= dict.fromkeys(
        ["feature_order", "range", "type", "valid", "scale"], 1
    )
    assert run_stub_model_checks(spark, "100D") == {
        name: (3 * n, 3 * n) for name, n in trials_per_row.items()
    }


@pytest.mark.parametrize(
    "prediction, failures",
    [
        ("100 + 0 * traffic", {"missing_features": 6}),
        ("if(carrier IS NULL, 102D, 100D)", {"unknown_categories": 3}),
        (f"if({c.RUNWAY} = '36', 50D, 100D)", {"excluded_categories": 3}),
        ("double(length('{first}'))", {"feature_order": 3}),
        ("if(carrier = 'BB', -1D, 100D)", {"range": 1}),
        ("if(carrier = 'AA', 501D, 100D)", {"range": 2}),
        ("100", {"type": 3}),
        (
            f"if(carrier = 'BB' AND traffic = 2 AND {c.RUNWAY} = '05', NULL, 9D)",
            {"valid": 1},
        ),
        ("100.5D", {"scale": 3}),
    ],
)
def test_each_defect_fails_only_the_matching_check(spark, prediction, failures):
    results = run_stub_model_checks(spark, prediction, OutputRules(maximum=500))
    assert {
        name: trials - passed
        for name, (trials, passed) in results.items()
        if passed < trials
    } == failures
