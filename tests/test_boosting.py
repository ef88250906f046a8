"""Test boosted trees and forests against a brute-force reference and check their invariants."""

from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest

from rampside import columns as c
from rampside.ml import boosting, presets
from rampside.ml.boosting import BoostedTrees, Boosting
from rampside.ml.encoding import FeatureSet
from rampside.ml.forest import FittedForests, Forest, ForestTooLargeError
from tests.support import assert_same_rows, rows_to_dict

FEATURES = FeatureSet(indicators=("runway", "carrier"), numbers=("traffic",))


@pytest.fixture(scope="module")
def flights():
    """Generate synthetic taxi times for two airports, each with a different slow runway."""
    rng, size = np.random.default_rng(3), 1500
    pdf = pd.DataFrame(
        {
            "id": range(size),
            c.AIRPORT: rng.choice(["XAAA", "XBBB"], size),
            c.RUNWAY: rng.choice(["05", "18L", "23"], size),
            "carrier": rng.choice(["AA", "BB", "CC", None], size),
            "traffic": rng.integers(0, 12, size),
        }
    )
    is_slow_runway = pdf[c.RUNWAY] == np.where(pdf[c.AIRPORT] == "XAAA", "05", "23")
    base_seconds = (
        100 + 150 * is_slow_runway + 40 * pdf.carrier.isna() + 9 * pdf.traffic
    )
    return pdf.assign(y=np.round(base_seconds + rng.exponential(30, size), 3))


@pytest.fixture(scope="module")
def rows(spark, flights):
    return spark.createDataFrame(flights).checkpoint()


def fit(estimator, df):
    return estimator.fit(df, "y", FEATURES.fit(df, "y"))


def collect_predictions(model, df):
    return pd.Series(
        rows_to_dict(model.transform(df), "id", "raw_prediction")
    ).sort_index()


def pinball_loss(errors, quantile):
    return np.maximum(quantile * errors, (quantile - 1) * errors)


def brute_force_boosting(
    booster: Boosting, pdf: pd.DataFrame, binned: bool = False
) -> pd.Series:
    """Return reference gradient boosting predictions for one airport by exhaustive split search."""
    one_hot = pd.get_dummies(pdf[[c.RUNWAY, "carrier"]].fillna("missing_value"))
    features = np.column_stack([pdf.traffic, one_hot])
    y = pdf.y.to_numpy()
    splits = [
        column >= value for column in features.T for value in np.unique(column)[1:]
    ]

    def build_leaf_masks(mask, gradient, depth):
        def score_split(right):
            return sum(
                gradient[s].sum() ** 2 / s.sum() for s in (mask & right, mask & ~right)
            )

        min_rows = booster.min_leaf_rows
        valid_splits = [
            s for s in splits if min_rows <= (mask & s).sum() <= mask.sum() - min_rows
        ]
        if depth == 0 or not valid_splits or np.ptp(gradient[mask]) == 0:
            return [mask]
        best = max(valid_splits, key=score_split)
        return [
            leaf
            for side in (best, ~best)
            for leaf in build_leaf_masks(mask & side, gradient, depth - 1)
        ]

    quantile = booster.quantile
    predictions = np.full(len(y), np.quantile(y, quantile) if quantile else y.mean())
    for _ in range(booster.trees):
        residuals = y - predictions
        gradient = 1.0 * (residuals > 0) if quantile else residuals
        for leaf in build_leaf_masks(np.full(len(y), True), gradient, booster.depth):
            leaf_residuals = residuals[leaf]
            step = (
                np.quantile(leaf_residuals, quantile, method="inverted_cdf")
                if quantile
                else leaf_residuals.mean()
            )
            if quantile and binned:
                step = np.sign(step) * np.expm1(np.floor(np.log1p(abs(step)) * 64) / 64)
            predictions[leaf] += booster.rate * step
    return pd.Series(predictions, pdf.id)


@pytest.mark.parametrize(
    "booster, seconds",
    [
        (Boosting(trees=3, depth=2, rate=0.5, min_leaf_rows=40), 0.001),
        (Boosting(trees=60), 0.001),
        # Quantile leaf values use log-scale bins of width 1/64; no step here exceeds 250 seconds.
        (Boosting(quantile=0.5, trees=1, depth=2, rate=1.0), 250 / 64),
    ],
)
def test_boosted_trees_match_brute_force(rows, flights, booster, seconds):
    expected = pd.concat(
        brute_force_boosting(booster, pdf) for _, pdf in flights.groupby(c.AIRPORT)
    )
    assert (
        collect_predictions(fit(booster, rows), rows) - expected
    ).abs().max() < seconds


def test_quantile_ensemble_matches_brute_force_with_binned_leaves(rows, flights):
    booster = Boosting(quantile=0.3, trees=15, depth=2, min_leaf_rows=30)
    airport_groups = flights.groupby(c.AIRPORT)
    expected = pd.concat(
        brute_force_boosting(booster, pdf, binned=True) for _, pdf in airport_groups
    )
    assert (
        collect_predictions(fit(booster, rows), rows) - expected
    ).abs().max() < 0.001


@pytest.mark.parametrize(
    "preset", [presets.QUANTILE_BOOSTING, presets.SQUARED_BOOSTING]
)
def test_trees_are_unaffected_by_speculative_fitting_and_later_trees(
    rows, monkeypatch, preset
):
    monkeypatch.setattr(boosting, "_MAX_ROWS_UNCUT", 0)
    speculative_model = fit(preset.with_trees(25), rows)
    monkeypatch.setattr(boosting, "_CHEAP_NODE_VISITS", 0)
    sequential_model = fit(preset.with_trees(12), rows)
    assert (speculative_model.splits[:, :12] == sequential_model.splits).all()
    assert (speculative_model.values[:, :12] == sequential_model.values).all()


@pytest.mark.parametrize("spec", presets.MODELS.values(), ids=presets.MODELS)
def test_with_trees_changes_only_tree_count(spec):
    assert asdict(spec.regressor.with_trees(20)) == asdict(spec.regressor) | {
        "trees": 20
    }


def test_forest_without_feature_subsampling_matches_brute_force_tree(rows, flights):
    tree = Boosting(trees=1, depth=5, rate=1.0, min_leaf_rows=7)
    expected = pd.concat(
        brute_force_boosting(tree, pdf) for _, pdf in flights.groupby(c.AIRPORT)
    )
    forest = fit(Forest(trees=60, depth=5, feature_share=1.0), rows)
    assert (collect_predictions(forest, rows) - expected).abs().max() < 0.001


def test_min_leaf_size_is_seven_rows_even_for_large_airports(spark):
    large_df = spark.range(200_000).selectExpr(
        "id",
        f"'XAAA' AS {c.AIRPORT}",
        f"if(id < 7, '23', '05') AS {c.RUNWAY}",
        "if(id BETWEEN 7 AND 12, 'BB', 'AA') AS carrier",
        "0 AS traffic",
        "if(id < 13, 900D, 100D) AS y",
    )
    predictions = collect_predictions(
        fit(Forest(trees=1, feature_share=1.0), large_df), large_df.where("id < 20")
    )
    assert list(predictions.round()) == [900] * 7 + [100] * 13


def test_batched_scoring_of_oversized_forest_matches_single_broadcast(
    spark, rows, tmp_path
):
    forest = Forest(trees=12, depth=3, feature_share=0.7)
    broadcast_model = fit(forest, rows)
    fit(replace(forest, max_nodes=160), rows).save(spark, str(tmp_path / "model"))
    batched_model = FittedForests.load(spark, str(tmp_path / "model"))
    assert broadcast_model.fits_one_broadcast and not batched_model.fits_one_broadcast
    for batch in batched_model.waves:
        assert (
            batch.where("name = 'values'")
            .selectExpr("sum(length(bytes)) / 8")
            .first()[0]
            <= 160
        )

    duplicated_df = rows.union(rows.replace("XAAA", "XNEW"))
    assert_same_rows(
        *(
            m.transform(duplicated_df).drop("cells")
            for m in (batched_model, broadcast_model)
        )
    )
    assert batched_model.transform(rows.limit(0)).isEmpty()
    with pytest.raises(ForestTooLargeError, match="foreachBatch"):
        batched_model.transform(
            spark.readStream.schema(rows.schema).parquet(str(tmp_path))
        )


def test_quantile_boosting_is_calibrated_and_loss_never_increases(rows, flights):
    model = fit(Boosting(quantile=0.2, trees=40, rate=0.3, feature_share="sqrt"), rows)
    staged = model.transform_staged(rows).toPandas()
    row_losses = pinball_loss(staged.y - staged.raw_prediction, 0.2)
    mean_losses = (
        row_losses.groupby([staged.tree_count, staged[c.AIRPORT]]).mean().unstack()
    )

    assert list(mean_losses.index) == list(range(41))
    assert (mean_losses.diff().dropna() <= 1e-9).all(axis=None)
    noise_only_loss = -30 * 0.8 * np.log(0.8)
    assert (mean_losses.iloc[-1] < noise_only_loss).all()
    predictions = collect_predictions(model, rows)
    assert 0.76 < (predictions < flights.y).mean() < 0.84
    assert np.allclose(
        staged[staged.tree_count == 40].sort_values("id").raw_prediction, predictions
    )


@pytest.mark.parametrize("quantile", [0.2, None])
def test_airport_model_is_independent_of_partitioning_and_other_airports(
    rows, quantile
):
    booster = Boosting(quantile, trees=3, feature_share=0.5)
    airport_df = rows.where("airport_icao = 'XBBB'")
    baseline = collect_predictions(fit(booster, airport_df.repartition(5)), airport_df)
    assert np.allclose(
        baseline, collect_predictions(fit(booster, rows), airport_df), rtol=0, atol=1e-9
    )
    assert not np.allclose(
        baseline,
        collect_predictions(fit(replace(booster, seed=1), airport_df), airport_df),
    )


def test_large_l1_penalty_predicts_mean(rows, flights):
    model = fit(Boosting(trees=1, depth=1, l1=1e9), rows)
    assert np.allclose(
        collect_predictions(model, rows), flights.groupby(c.AIRPORT).y.transform("mean")
    )


def test_reloaded_model_matches_original_and_predicts_null_for_unseen_airports(
    spark, rows, tmp_path
):
    model = fit(Boosting(0.5, trees=2), rows.where("airport_icao = 'XBBB'"))
    model.save(spark, str(tmp_path))
    original_df, reloaded_df = (
        trees.transform(rows).select("id", c.AIRPORT, "raw_prediction")
        for trees in (model, BoostedTrees.load(spark, str(tmp_path)))
    )
    assert_same_rows(reloaded_df, original_df)
    assert original_df.where(
        "(airport_icao = 'XAAA') != (raw_prediction IS NULL)"
    ).isEmpty()


@pytest.mark.parametrize(
    "wrong", [{"quantile": 1.0}, {"trees": -1}, {"depth": 0}, {"rate": 0}]
)
def test_invalid_parameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        Boosting(**wrong)
