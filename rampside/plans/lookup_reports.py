"""Scoring and evaluation of unimpeded models that use an exact lookup instead of trees.

Feature validation, rounding, fallback, baseline and reporting are shared with the tree models.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rampside import columns as c
from rampside.functions.times import SECOND_DECIMALS
from rampside.ml import presets
from rampside.ml.model import fit_with_baseline, score
from rampside.ml.reports import performance_report, undelayed_report
from rampside.plans.extracts import Extracts
from rampside.plans.modelling_tables import FEATURE_TABLES
from rampside.plans.prepare import open_extracts
from rampside.plans.training import open_store, build_run_parameters
from rampside.session import run_concurrently
from rampside.sources.partitioned import save_per_airport
from rampside.sources.workspace import materialize

LOOKUP_MODELS = {
    "ramp": presets.customize_spec(presets.UNIMPEDED_RAMP, "lookup"),
    "ama": presets.customize_spec(presets.UNIMPEDED_AMA, "lookup"),
}


def score_leg(extracts: Extracts, leg: str) -> DataFrame:
    """Fit the lookup model and baseline for one taxi leg and score the full modelling table."""
    spec = LOOKUP_MODELS[leg]
    features_df = materialize(FEATURE_TABLES[spec.table].build(extracts))
    model, baseline = fit_with_baseline(spec, features_df, extracts.airports)
    return score(spec, model, baseline, features_df).selectExpr(
        f"'{leg}' AS leg",
        *c.AIRPORT_FLIGHT_KEY,
        c.SPLIT,
        "actual",
        "undelayed",
        c.UNIMPEDED if spec.unimpeded_only else f"boolean(NULL) AS {c.UNIMPEDED}",
        "predicted",
        f"round(predicted_baseline, {SECOND_DECIMALS}) AS predicted_baseline",
        c.MISSING_CORE_FEATURES,
    )


def score_guarded_lookup(
    spark: SparkSession, source_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Score both unimpeded legs by runway and terminal, and save them partitioned by airport."""
    extracts = open_extracts(spark, source_dir)
    ramp_df, ama_df = run_concurrently(
        spark, *(partial(score_leg, extracts, leg) for leg in LOOKUP_MODELS)
    )
    return save_per_airport(
        ramp_df.union(ama_df), extracts.airports.codes, output_dir, "scored_by_lookup"
    )


def _log_report(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None,
    leg: str,
    report_fn: Callable,
) -> DataFrame:
    extracts = open_extracts(spark, source_dir)
    spec = LOOKUP_MODELS[leg]
    store = open_store(spark, source_dir, store_dir)
    with store.start(
        spec.name, build_run_parameters(spec, extracts.airports), job="report"
    ) as run:
        metrics = materialize(
            report_fn(score_leg(extracts, leg), spec.metrics, spec.unimpeded_only)
        )
        store.log_metrics(run.run_id, metrics)
    return metrics


def report_model_vs_baseline(
    spark: SparkSession, source_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Log and return the ramp lookup's train and test loss, and its baseline's test loss."""
    return _log_report(spark, source_dir, store_dir, "ramp", performance_report)


def report_vs_undelayed(
    spark: SparkSession, source_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Log and return metrics comparing the ramp lookup with the legacy surface system."""
    return _log_report(spark, source_dir, store_dir, "ramp", undelayed_report)


def report_unimpeded_ama(
    spark: SparkSession, source_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Log and return the movement-area lookup's error metrics and underprediction rate."""
    return _log_report(spark, source_dir, store_dir, "ama", performance_report)


def report_ama_vs_undelayed(
    spark: SparkSession, source_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Log and return metrics comparing the movement-area lookup with the legacy surface system."""
    return _log_report(spark, source_dir, store_dir, "ama", undelayed_report)
