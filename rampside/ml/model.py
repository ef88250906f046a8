"""An end-to-end taxi-time model: feature validation, regression, rounding and fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions.times import SECOND_DECIMALS
from rampside.functions.values import all_of, map_lookup
from rampside.ml.artifacts import load_artifact, save_artifact
from rampside.ml.baseline import Baseline, FittedBaseline, compute_airport_statistic
from rampside.ml.boosting import BoostedTrees, Boosting
from rampside.ml.encoding import FeatureSet
from rampside.ml.forest import FittedForests, Forest
from rampside.ml.guard import (
    CORE_FEATURES,
    CoreFeatureValidator,
    has_missing_core_features,
    is_excluded,
)
from rampside.ml.lookup import FittedLookupRegressor, LookupRegressor
from rampside.session import run_concurrently
from rampside.sources import files

Regressor = Boosting | Forest | LookupRegressor
FittedRegressor = BoostedTrees | FittedForests | FittedLookupRegressor

_FITTED_REGRESSORS_BY_KIND = {
    cls.kind: cls for cls in (BoostedTrees, FittedForests, FittedLookupRegressor)
}


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a model, its baseline and their evaluation.

    `table` names the modelling table, and `undelayed` names its column with the legacy surface
    system's time for the same leg. An `unimpeded_only` model is trained and evaluated on arrivals
    that never slowed down. `features` is None if the regressor reads the input columns directly,
    and `baseline` is None if the model has no baseline.
    """

    name: str
    table: str
    target: str
    features: FeatureSet | None
    regressor: Regressor
    baseline: Baseline | None
    metrics: tuple[str, ...]
    must_be_known: tuple[str, ...]
    fallback_quantile: float = 0.5
    unimpeded_only: bool = False
    undelayed: str | None = None

    @property
    def needs_classes(self) -> bool:
        """Whether fitting needs the aircraft classes table."""
        return self.features is not None and "class" in self.features.indicators


@dataclass(frozen=True)
class TaxiModel:
    """Scores batches and streams from the `inputs` columns, for each airport in `fallbacks`."""

    inputs: list[str]
    guard: CoreFeatureValidator
    regressor: FittedRegressor
    fallbacks: dict[str, float]

    @property
    def airports(self) -> list[str]:
        """The sorted codes of the fitted airports."""
        return sorted(self.fallbacks)

    def only(self, airports: Sequence[str]) -> TaxiModel:
        """Return a copy restricted to `airports`, ignoring any that the model does not cover."""
        fallbacks = {
            code: value for code, value in self.fallbacks.items() if code in airports
        }
        regressor = self.regressor
        if isinstance(regressor, FittedForests):
            regressor = replace(regressor, served=list(fallbacks))
        return replace(self, regressor=regressor, fallbacks=fallbacks)

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the airports that the model covers."""
        return df.filter(F.col(c.AIRPORT).isin(self.airports))

    def transform(self, df: DataFrame, fall_back: bool = True) -> DataFrame:
        """Add `predicted`, in whole seconds, and `missing_core_features`.

        Rows that fail validation or have a null or negative prediction get the airport's
        fallback value, or null if `fall_back` is False.
        """
        validated_df = self.guard.transform(df, probe=df).withColumn(
            c.MISSING_CORE_FEATURES, has_missing_core_features()
        )
        scored_df = self.regressor.transform(
            validated_df, wanted=~F.col(c.MISSING_CORE_FEATURES)
        )
        valid_prediction = F.when(
            ~F.col(c.MISSING_CORE_FEATURES), F.col("raw_prediction")
        )
        predicted = round_with_fallback(
            valid_prediction, self.fallbacks if fall_back else {}
        )
        return scored_df.select(
            *df.columns, predicted.alias("predicted"), c.MISSING_CORE_FEATURES
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        run_concurrently(
            spark,
            lambda: self.guard.save(spark, files.join(path, "guard")),
            lambda: self.regressor.save(spark, files.join(path, "regressor")),
        )
        settings = {
            "inputs": self.inputs,
            "kind": self.regressor.kind,
            "fallbacks": self.fallbacks,
        }
        save_artifact(spark, path, settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TaxiModel:
        """Load a saved model from `path`."""
        settings, _ = load_artifact(spark, path)
        return cls(
            settings["inputs"],
            CoreFeatureValidator.load(spark, files.join(path, "guard")),
            _FITTED_REGRESSORS_BY_KIND[settings["kind"]].load(
                spark, files.join(path, "regressor")
            ),
            settings["fallbacks"],
        )


def round_with_fallback(prediction: Column, fallbacks: dict[str, float]) -> Column:
    """Replace null or negative predictions with the airport's fallback, then round half to even."""
    seconds = F.when(prediction >= 0, prediction).otherwise(
        map_lookup(fallbacks, c.AIRPORT, "double")
    )
    return F.rint(F.round(seconds, SECOND_DECIMALS))


def training_rows(df: DataFrame) -> DataFrame:
    """Return the training split of a modelling table. No other rows may be used for fitting."""
    return df.filter(f"{c.SPLIT} = 'train'")


def select_training_rows(
    spec: ModelSpec, df: DataFrame, airports: Airports
) -> DataFrame:
    """Return the valid training rows used to fit the regressor.

    All training values are known to the validator, so only excluded or missing values can
    invalidate these rows.
    """
    exclusions = airports.exclusions()
    core_columns = CORE_FEATURES.values()
    is_valid = all_of(
        (F.col(name) != "") & ~is_excluded(exclusions, name) for name in core_columns
    )
    return _filter_eligible_rows(spec, df).filter(is_valid)


def _filter_eligible_rows(spec: ModelSpec, df: DataFrame) -> DataFrame:
    train_df = training_rows(df)
    return train_df.filter(c.UNIMPEDED) if spec.unimpeded_only else train_df


def fit_variants(
    spec: ModelSpec,
    regressors: Sequence[Regressor],
    df: DataFrame,
    airports: Airports,
    classes_df: DataFrame | None = None,
) -> list[TaxiModel]:
    """Fit one model per regressor, covering every airport that has training rows.

    The variants share a validator, encoder and fallbacks. Invalid rows contribute to the
    fallbacks but are not used to fit the encoder or regressors.
    """
    spark = df.sparkSession
    train_df = training_rows(df)
    eligible_df = _filter_eligible_rows(spec, df)
    valid_df = select_training_rows(spec, df, airports)

    def fit_regressors() -> list[FittedRegressor]:
        encoder = (
            spec.features.fit(valid_df, spec.target, classes_df)
            if spec.features
            else None
        )
        jobs = (
            partial(regressor.fit, valid_df, spec.target, encoder)
            for regressor in regressors
        )
        return run_concurrently(spark, *jobs)

    fitted_regressors, validator, fallbacks = run_concurrently(
        spark,
        fit_regressors,
        lambda: CoreFeatureValidator.fit(train_df, airports, spec.must_be_known),
        lambda: compute_airport_statistic(
            eligible_df, spec.target, spec.fallback_quantile
        ),
    )
    inputs = spec.features.inputs if spec.features else list(CORE_FEATURES.values())
    return [
        TaxiModel(inputs, validator, regressor, fallbacks)
        for regressor in fitted_regressors
    ]


def fit_with_baseline(
    spec: ModelSpec,
    df: DataFrame,
    airports: Airports,
    classes_df: DataFrame | None = None,
) -> tuple[TaxiModel, FittedBaseline | None]:
    """Fit the model and its baseline, if any. The baseline uses the full training split."""
    (model,), baseline = run_concurrently(
        df.sparkSession,
        lambda: fit_variants(spec, [spec.regressor], df, airports, classes_df),
        lambda: (
            spec.baseline.fit(training_rows(df), spec.target) if spec.baseline else None
        ),
    )
    return model, baseline


def score(
    spec: ModelSpec, model: TaxiModel, baseline: FittedBaseline | None, df: DataFrame
) -> DataFrame:
    """Score the model's airports, also adding `actual`, `undelayed` and any baseline prediction."""
    covered_df = model.own_rows(df)
    label_columns = {
        "actual": F.col(spec.target),
        "undelayed": F.expr(spec.undelayed or "double(NULL)"),
    }
    scored_df = model.transform(covered_df).withColumns(label_columns)
    return baseline.transform(scored_df).drop("used_default") if baseline else scored_df
