"""Input robustness and output validation checks for a fitted model, run over entire tables.

A check never raises. It reports `trials` and `passed` counts per airport and `check_name`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from rampside.airports import Exclusions
from rampside.columns import AIRPORT, MISSING_CORE_FEATURES
from rampside.functions.values import is_close, map_lookup
from rampside.ml.guard import CORE_FEATURES
from rampside.ml.tree_rows import repartition_for_scoring
from rampside.session import shuffle_partitions

UNKNOWN_CATEGORY = "unknown_category"
_CORE_COLUMNS = tuple(CORE_FEATURES.values())

# Adds a `predicted` column to a DataFrame with airport and feature columns.
Predictor = Callable[[DataFrame], DataFrame]


class FeatureOverride(NamedTuple):
    """A replacement value for one feature, given as a string regardless of the feature's type."""

    feature: str
    value: str | None


class PerturbationTrial(NamedTuple):
    """A test that a perturbed row gets a prediction, close to the one for `like` if that is set."""

    check_name: str
    change: FeatureOverride
    like: FeatureOverride | None = None


@dataclass(frozen=True)
class OutputRules:
    """Validation rules for predictions. `scale` is the number of decimal places allowed."""

    minimum: float = 0.0
    maximum: float | None = None
    scale: int = 0
    min_valid_share: float = 0.99
    data_type: type[DataType] = FractionalType

    def in_range(self, prediction: Column) -> Column:
        """Return whether a prediction is within the inclusive bounds."""
        if self.maximum is None:
            return prediction >= self.minimum
        return prediction.between(self.minimum, self.maximum)

    def on_scale(self, prediction: Column) -> Column:
        """Return whether a prediction has at most `scale` decimal places."""
        scaled = prediction * 10.0**self.scale
        return F.abs(scaled - F.rint(scaled)) < 1e-8


def build_missing_value_trials(
    data_types: Mapping[str, str],
) -> list[PerturbationTrial]:
    """Build a trial for each feature and each missing-value representation its type allows."""
    missing_values = {
        "string": (None, ""),
        "double": (None, "NaN"),
        "float": (None, "NaN"),
    }
    return [
        PerturbationTrial("missing_features", FeatureOverride(feature, value))
        for feature, data_type in data_types.items()
        for value in missing_values.get(data_type, (None,))
    ]


def build_unknown_category_trials(features: Iterable[str]) -> list[PerturbationTrial]:
    """Build trials checking that an unknown category gets a prediction.

    For non-core features, it must also score the same as a missing value.
    """
    return [
        PerturbationTrial(
            "unknown_categories",
            FeatureOverride(feature, UNKNOWN_CATEGORY),
            None if feature in _CORE_COLUMNS else FeatureOverride(feature, None),
        )
        for feature in features
    ]


def build_exclusion_trials(
    excluded: Mapping[str, Iterable[str]],
) -> list[PerturbationTrial]:
    """Build trials checking that each excluded value scores the same as an unknown category."""
    return [
        PerturbationTrial(
            "excluded_categories",
            FeatureOverride(feature, value),
            FeatureOverride(feature, UNKNOWN_CATEGORY),
        )
        for feature, values in excluded.items()
        for value in values
    ]


def run_trials(
    predict: Predictor,
    df: DataFrame,
    features: Sequence[str],
    trials: Mapping[str, list[PerturbationTrial]],
) -> DataFrame:
    """Run each airport's perturbation trials on all of its rows.

    Rows with identical features are deduplicated and weighted by their count, and all perturbed
    copies are scored in a single predictor call.
    """
    overrides, comparisons = {}, {}
    for airport, airport_trials in trials.items():
        specs = [
            (trial.check_name, trial.change, trial.like or trial.change)
            for trial in airport_trials
        ]
        distinct = list(
            dict.fromkeys(override for _, *pair in specs for override in pair)
        )
        overrides[airport] = [override._asdict() for override in distinct]
        comparisons[airport] = [
            {
                "check_name": name,
                "one": distinct.index(override),
                "other": distinct.index(reference),
            }
            for name, override, reference in specs
        ]

    deduped_df = _deduplicate_feature_rows(df, features)
    airport_overrides = map_lookup(
        overrides, AIRPORT, "array<struct<feature:string,value:string>>"
    )
    perturbed_cols = {
        name: F.expr(
            f"if(change.feature = '{name}', try_cast(change.value AS {dtype}), {name})"
        )
        for name, dtype in deduped_df.dtypes
        if name in features
    }
    perturbed_df = (
        deduped_df.withColumn("original", F.struct(*features))
        .select("*", F.posexplode(airport_overrides).alias("number", "change"))
        .withColumns(perturbed_cols)
    )

    max_overrides = max(map(len, overrides.values()), default=1)
    pivot_sql = ", ".join(
        f"max(if(number = {n}, predicted, NULL))" for n in range(max_overrides)
    )
    airport_comparisons = map_lookup(
        comparisons, AIRPORT, "array<struct<check_name:string,one:int,other:int>>"
    )
    actual, expected = (
        F.expr(f"nanvl(answers[{side}], NULL)") for side in ("one", "other")
    )
    results_df = (
        predict(perturbed_df)
        .groupBy(AIRPORT, "original", "weight")
        .agg(F.expr(f"array({pivot_sql}) AS answers"))
        .select(AIRPORT, "weight", "answers", F.inline(airport_comparisons))
        .withColumn("ok", is_close(actual, expected))
    )
    return _aggregate_check_results(results_df)


def check_outputs(
    predict: Predictor,
    df: DataFrame,
    features: Sequence[str],
    rules: OutputRules = OutputRules(),
) -> DataFrame:
    """Check predictions for range, type, missing values, scale and invariance to column order."""
    scored_df = predict(_deduplicate_feature_rows(df, features)).drop(
        MISSING_CORE_FEATURES
    )
    scored_df = scored_df.withColumnRenamed("predicted", "answer")
    rescored_df = predict(scored_df.select(*reversed(scored_df.columns)))
    prediction = F.expr("nanvl(answer, NULL)")
    check_cols = {
        "feature_order": F.equal_null("answer", "predicted"),
        "range": F.isnull(prediction) | rules.in_range(prediction),
        "type": F.lit(isinstance(scored_df.schema["answer"].dataType, rules.data_type)),
        "valid": F.isnotnull(prediction),
        "scale": F.isnull(prediction) | rules.on_scale(prediction),
    }
    results_df = rescored_df.withColumns(check_cols)
    return _aggregate_check_results(
        results_df.unpivot([AIRPORT, "weight"], list(check_cols), "check_name", "ok")
    )


def run_all_checks(
    predict: Predictor,
    df: DataFrame,
    features: Sequence[str],
    exclusions: Exclusions,
    rules: OutputRules = OutputRules(),
) -> DataFrame:
    """Run all eight checks for each airport in `df`; inapplicable checks report zero trials."""
    data_types = {name: dtype for name, dtype in df.dtypes if name in features}
    optional_types = {
        name: dtype for name, dtype in data_types.items() if name not in _CORE_COLUMNS
    }
    categorical_cols = [name for name, dtype in data_types.items() if dtype == "string"]
    common_trials = build_missing_value_trials(
        optional_types
    ) + build_unknown_category_trials(categorical_cols)
    trials = {
        airport: common_trials + build_exclusion_trials(excluded)
        for airport, excluded in exclusions.items()
    }

    check_names_sql = "explode(array('missing_features', 'unknown_categories', 'excluded_categories'))"
    zero_counts_df = (
        df.select(AIRPORT).distinct().selectExpr(AIRPORT, check_names_sql, "0L", "0L")
    )
    return (
        run_trials(predict, df, features, trials)
        .union(check_outputs(predict, df, features, rules))
        .union(zero_counts_df)
        .groupBy(AIRPORT, "check_name")
        .agg(F.expr("sum(trials) AS trials"), F.expr("sum(passed) AS passed"))
    )


def checks_to_metrics(checks_df: DataFrame) -> DataFrame:
    """Convert each check with at least one trial to a `check_<name>` pass-rate metric."""
    return checks_df.filter("trials > 0").selectExpr(
        AIRPORT,
        "'check_' || check_name AS metric_name",
        "passed / trials AS metric_value",
    )


def check_prediction_coverage(
    predict: Predictor,
    df: DataFrame,
    features: Sequence[str],
    rules: OutputRules = OutputRules(),
) -> DataFrame:
    """Check prediction coverage per airport and count the nulls caused by missing core features.

    `predict` must have no fallback, and must also add `missing_core_features`.
    """
    valid_count = F.col("predictions") - F.col("null_predictions")
    required_count = F.col("predictions") * Decimal(str(rules.min_valid_share))
    return (
        predict(_deduplicate_feature_rows(df, features))
        .groupBy(AIRPORT)
        .agg(
            F.expr("sum(weight) AS predictions"),
            F.expr("sum(if(predicted IS NULL, weight, 0)) AS null_predictions"),
            F.expr(f"sum(if({MISSING_CORE_FEATURES}, weight, 0)) AS core_nulls"),
        )
        .withColumns(
            {
                "valid_share": valid_count / F.col("predictions"),
                "valid_ok": valid_count >= required_count,
            }
        )
        .withColumn(
            "percent_nulls_core",
            F.expr("try_divide(100 * core_nulls, null_predictions)"),
        )
    )


def coverage_to_metrics(coverage_df: DataFrame) -> DataFrame:
    """Unpivot coverage results into metrics, including `percent_nulls_core` only on failure."""
    metrics_sql = """stack(3, 'valid_share', valid_share, 'valid_ok', double(valid_ok),
        'percent_nulls_core', if(valid_ok, NULL, percent_nulls_core))
        AS (metric_name, metric_value)"""
    return coverage_df.selectExpr(AIRPORT, metrics_sql).dropna()


def _deduplicate_feature_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return distinct feature rows with their count as `weight`, repartitioned for scoring."""
    deduped_df = df.groupBy(AIRPORT, *features).agg(F.expr("count(*) AS weight"))
    return repartition_for_scoring(
        deduped_df, features, shuffle_partitions(df.sparkSession)
    )


def _aggregate_check_results(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy(AIRPORT, "check_name").agg(
        F.expr("sum(weight) AS trials"), F.expr("sum(if(ok, weight, 0)) AS passed")
    )
