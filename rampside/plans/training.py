"""End-to-end training pipeline for each model: prepare, fit, save, score, evaluate and check."""

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Unpack

from pyspark.sql import DataFrame, SparkSession

from rampside import __version__
from rampside import columns as c
from rampside.airports import Airports, Exclusions
from rampside.ml import checks, presets
from rampside.ml.checks import OutputRules
from rampside.ml.model import ModelSpec, Regressor, TaxiModel, fit_with_baseline, score
from rampside.ml.reports import performance_report, undelayed_report
from rampside.ml.runs import RunStore
from rampside.ml.samples import export_sample
from rampside.plans.extracts import Extracts
from rampside.plans.modelling_tables import FEATURE_TABLES, PreparationConfig
from rampside.plans.prepare import (
    InputOptions,
    load_prepared,
    open_extracts,
    prepare_table,
)
from rampside.plans.stored_models import StoredModel
from rampside.session import run_concurrently
from rampside.sources import files
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)


class TrainOptions(InputOptions, total=False):
    """`InputOptions` plus the remaining keyword arguments of `train`."""

    store_dir: str | None
    prepared_dir: str | None
    extracts: Extracts | None
    preparation: PreparationConfig
    exclusions: Exclusions | None
    rules: OutputRules
    register: bool
    tags: Mapping[str, str] | None


@dataclass(frozen=True)
class TrainingResult:
    """Outputs of a training run, all of which are also persisted in `store`."""

    store: RunStore
    stored: StoredModel
    scored: DataFrame
    unfitted_airports: list[str]


def open_store(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> RunStore:
    """Open the run store in `store_dir`, defaulting to a path based on a hash of `source_dir`."""
    if store_dir is None:
        path_hash = hashlib.sha256(
            files.qualify_path(spark, source_dir).encode()
        ).hexdigest()[:16]
        store_dir = files.join(get_shared_folder(spark), "runs", __version__, path_hash)
    return RunStore(spark, str(store_dir))


def train(
    spark: SparkSession,
    source_dir: str,
    spec: ModelSpec,
    *,
    store_dir: str | None = None,
    prepared_dir: str | None = None,
    extracts: Extracts | None = None,
    preparation: PreparationConfig = PreparationConfig(),
    exclusions: Exclusions | None = None,
    rules: OutputRules = OutputRules(),
    register: bool = True,
    tags: Mapping[str, str] | None = None,
    **inputs: Unpack[InputOptions],
) -> TrainingResult:
    """Run a model's training pipeline for every airport and track it as a new run.

    With `prepared_dir`, the job resumes from the modelling table that a prepare job saved there.
    Otherwise it prepares that table, reusing `extracts` if the caller has already opened them.
    `exclusions` extend each airport's configured exclusions, and `rules` configure the prediction
    checks. With `register=False`, the model is stored but not registered for serving.
    """
    tables = SourceTables(spark, source_dir, inputs.pop("airports", None))
    airports = tables.airports.excluding(exclusions or {})
    store = open_store(spark, source_dir, store_dir)
    classes_df = tables["aircraft_classes"] if spec.needs_classes else None

    params = build_run_parameters(spec, airports, preparation, rules=asdict(rules))
    with store.start(spec.name, params, job="train") as run:
        run.tags |= tags or {}
        run_dir = store.artifact(run.run_id)
        if prepared_dir is None:
            extracts = extracts or open_extracts(
                spark, source_dir, preparation, airports=airports, **inputs
            )
            features_df = prepare_table(
                FEATURE_TABLES[spec.table], extracts, run_dir, preparation
            )
        else:
            features_df = load_prepared(
                spark, prepared_dir, spec.table, airports, preparation
            )

        model, baseline = fit_with_baseline(spec, features_df, airports, classes_df)
        stored = StoredModel(run.run_id, model, baseline, preparation)
        run.failed = [code for code in airports.codes if code not in model.airports]
        if run.failed:
            log.warning(
                "%s has no training rows at %s", spec.name, ", ".join(run.failed)
            )
        log_metrics = partial(store.log_metrics, run.run_id)

        def save_and_evaluate() -> DataFrame:
            saved_df = stored.save(
                store, spec.name, score(spec, model, baseline, features_df)
            )
            log_metrics(build_evaluation_report(spec, saved_df))
            return saved_df

        covered_df = model.own_rows(features_df)
        sample_dir = files.join(run_dir, "sample")
        scored_df, *_ = run_concurrently(
            spark,
            save_and_evaluate,
            lambda: log_metrics(
                checks.checks_to_metrics(check_model(model, features_df, rules))
            ),
            lambda: log_metrics(
                checks.coverage_to_metrics(evaluate_validity(model, features_df, rules))
            ),
            lambda: export_sample(
                covered_df, model.inputs, spec.target, sample_dir, model.airports
            ),
        )
        run.stored_model = register
    return TrainingResult(store, stored, scored_df, run.failed)


def build_run_parameters(
    spec: ModelSpec,
    airports: Airports,
    preparation: PreparationConfig = PreparationConfig(),
    **extra: Any,
) -> dict[str, dict[str, Any]]:
    """Return the parameters needed to reproduce a run, keyed by airport."""
    shared_params = {
        **asdict(spec),
        "regressor": type(spec.regressor).__name__,
        **asdict(spec.regressor),
        "preparation": asdict(preparation),
        **extra,
    }
    return {
        airport.airport_icao: shared_params | asdict(airport) for airport in airports
    }


def build_evaluation_report(spec: ModelSpec, scored_df: DataFrame) -> DataFrame:
    """Compute a model's metrics against the actual times, its baseline and the undelayed times."""
    report_df = performance_report(scored_df, spec.metrics, spec.unimpeded_only)
    if spec.undelayed:
        report_df = report_df.unionByName(
            undelayed_report(scored_df, spec.metrics, spec.unimpeded_only)
        )
    return report_df


def check_model(
    model: TaxiModel, features_df: DataFrame, rules: OutputRules = OutputRules()
) -> DataFrame:
    """Run the eight model checks on every row of `features_df` that the model covers."""
    covered_df = model.own_rows(features_df)
    exclusions = model.guard.exclusions
    return checks.run_all_checks(
        model.transform, covered_df, model.inputs, exclusions, rules
    )


def evaluate_validity(
    model: TaxiModel, features_df: DataFrame, rules: OutputRules = OutputRules()
) -> DataFrame:
    """Check per airport that prediction coverage is sufficient with the fallback disabled."""
    predict = partial(model.transform, fall_back=False)
    return checks.check_prediction_coverage(
        predict, model.own_rows(features_df), model.inputs, rules
    )


def select_prediction_columns(spec: ModelSpec, scored_df: DataFrame) -> DataFrame:
    """Select the columns of a scored table that the training and validation jobs return."""
    return scored_df.select(
        *c.AIRPORT_FLIGHT_KEY,
        c.SPLIT,
        c.RUNWAY,
        c.STAND,
        "carrier",
        "actual",
        "predicted",
        *(["predicted_baseline"] if "predicted_baseline" in scored_df.columns else []),
        c.MISSING_CORE_FEATURES,
        *([c.UNIMPEDED] if spec.unimpeded_only else []),
    )


def _train_preset(
    spark: SparkSession,
    source_dir: str,
    preset: ModelSpec,
    *,
    regressor: Regressor | str | None = None,
    trees: int | None = None,
    **options: Unpack[TrainOptions],
) -> DataFrame:
    spec = presets.customize_spec(preset, regressor, trees)
    return select_prediction_columns(
        spec, train(spark, source_dir, spec, **options).scored
    )


class ShortcutOptions(TrainOptions, total=False):
    """`TrainOptions` plus the arguments of `presets.customize_spec`."""

    regressor: Regressor | str | None
    trees: int | None


def train_unimpeded_ramp(
    spark: SparkSession, source_dir: str, **options: Unpack[ShortcutOptions]
) -> DataFrame:
    """Train the unimpeded ramp model and score all rows.

    The model predicts a low quantile of ramp time by runway, terminal and carrier.
    """
    return _train_preset(spark, source_dir, presets.UNIMPEDED_RAMP, **options)


def train_unimpeded_ama(
    spark: SparkSession, source_dir: str, **options: Unpack[ShortcutOptions]
) -> DataFrame:
    """Train the movement-area time model on unimpeded arrivals only and score all rows."""
    return _train_preset(spark, source_dir, presets.UNIMPEDED_AMA, **options)


def train_impeded_ramp(
    spark: SparkSession, source_dir: str, **options: Unpack[ShortcutOptions]
) -> DataFrame:
    """Train a model of median ramp time given the traffic at landing and score all rows."""
    return _train_preset(spark, source_dir, presets.IMPEDED_RAMP, **options)


def train_impeded_ama(
    spark: SparkSession, source_dir: str, **options: Unpack[ShortcutOptions]
) -> DataFrame:
    """Train a model of movement-area time given the traffic at landing and score all rows."""
    return _train_preset(spark, source_dir, presets.IMPEDED_AMA, **options)
