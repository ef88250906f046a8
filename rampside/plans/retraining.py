"""Retraining jobs: experiments with alternative settings and challenger model promotion."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions import metrics
from rampside.functions.values import map_lookup
from rampside.ml import presets
from rampside.ml.guard import is_excluded
from rampside.ml.model import ModelSpec, training_rows
from rampside.ml.runs import RunStore
from rampside.plans.modelling_tables import PreparationConfig
from rampside.plans.serving import Deployment
from rampside.plans.training import TrainingResult, train
from rampside.session import run_concurrently
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder


def train_from_settings(
    spark: SparkSession,
    source_dir: str,
    *,
    spec: ModelSpec = replace(presets.UNIMPEDED_AMA, baseline=None),
    threshold_knots: float = 6,
    closed_stands: tuple[str, ...] = ("A1", "B2", "101"),
    store_dir: str | None = None,
) -> DataFrame:
    """Train the unimpeded movement-area model with a custom speed threshold and stand exclusions.

    The run is stored but not registered. Call `train` directly for any model, exclusions and rules.
    """
    airports = SourceTables(spark, source_dir).airports
    result = train(
        spark,
        source_dir,
        spec,
        airports=airports,
        store_dir=resolve_output_folder(spark, store_dir),
        preparation=PreparationConfig(threshold_knots=threshold_knots),
        exclusions={code: {c.STAND: closed_stands} for code in airports.codes},
        register=False,
    )
    return result.scored.select(
        *(
            *c.AIRPORT_FLIGHT_KEY,
            c.SPLIT,
            c.RUNWAY,
            c.STAND,
            "carrier",
            c.SPEED_FRACTION,
            c.UNIMPEDED,
        ),
        *("actual", "predicted", c.MISSING_CORE_FEATURES),
    )


def promote_challenger(
    spec: ModelSpec, challenger: TrainingResult, airports: Airports
) -> DataFrame:
    """Register the challenger for each airport where its loss is lower than the incumbent's.

    Both models are evaluated on the challenger's test set without refitting. All decisions are
    logged first and promotions are registered in one step, so an interrupted job leaves the
    incumbents in service.
    """
    store = challenger.store
    run_id = challenger.stored.run_id
    incumbent = Deployment.load(store, spec, store.choose(spec.name, airports.codes))
    comparison_df = materialize(_compare_models(spec, incumbent, challenger, airports))
    should_promote = "challenger_loss < coalesce(incumbent_loss, double('infinity'))"
    decisions = {
        row[c.AIRPORT]: row.asDict()
        | {
            "challenger_run_id": run_id,
            "incumbent_run_id": incumbent.runs.get(row[c.AIRPORT]),
        }
        for row in comparison_df.selectExpr(
            "*", f"({should_promote}) IS TRUE AS promoted"
        ).collect()
    }
    with store.start(spec.name, decisions, job="promote") as run:
        loss_cols = [name for name in comparison_df.columns if name.endswith("_loss")]
        metrics_df = comparison_df.unpivot(
            c.AIRPORT, loss_cols, "metric_name", "metric_value"
        )
        store.log_metrics(run.run_id, metrics_df.dropna())
    store.register(
        run_id, [code for code, decision in decisions.items() if decision["promoted"]]
    )

    serving = {
        code: "challenger" if serving_run_id == run_id else "incumbent"
        for serving_run_id, codes in store.choose(spec.name, airports.codes).items()
        for code in codes
    }
    return comparison_df.withColumn(
        "serving", map_lookup(serving, c.AIRPORT, "string")
    ).fillna("none")


def _compare_models(
    spec: ModelSpec,
    incumbent: Deployment,
    challenger: TrainingResult,
    airports: Airports,
) -> DataFrame:
    """Return per-airport training row counts and losses on the challenger's test set."""
    test_df = challenger.scored.filter(f"{c.SPLIT} = 'test'")
    test_df = test_df.filter(~is_excluded(airports.exclusions(), c.RUNWAY))
    spark = test_df.sparkSession
    loss_fn = metrics.tilted_loss(spec.fallback_quantile)

    def count_by_airport(scored_df: DataFrame) -> dict[str, int]:
        return dict(scored_df.groupBy(c.AIRPORT).count().collect())

    def mean_loss(
        scored_df: DataFrame, prediction_col: str = "predicted"
    ) -> dict[str, float]:
        return dict(
            scored_df.groupBy(c.AIRPORT)
            .agg(loss_fn("actual", prediction_col))
            .collect()
        )

    train_counts = count_by_airport(training_rows(challenger.scored))
    counts = {
        "incumbent": {},
        "challenger": train_counts,
        "judged": count_by_airport(test_df),
    }
    losses = {"incumbent": {}, "challenger": mean_loss(test_df), "baseline": {}}
    if spec.baseline:
        losses["baseline"] = mean_loss(test_df, "predicted_baseline")
    if incumbent.parts:
        incumbent_df = incumbent.each(
            lambda stored: stored.scored_rows(incumbent.store, spec.name)
        )
        counts["incumbent"] = count_by_airport(training_rows(incumbent_df))
        losses["incumbent"] = mean_loss(
            incumbent.transform(test_df.drop("predicted", c.MISSING_CORE_FEATURES))
        )
    count_cols = {
        f"{name}_rows": map_lookup(counts[name], c.AIRPORT, "bigint") for name in counts
    }
    loss_cols = {
        f"{name}_loss": map_lookup(losses[name], c.AIRPORT, "double") for name in losses
    }
    return (
        airports.frame(spark).withColumns(count_cols).fillna(0).withColumns(loss_cols)
    )


def retrain_and_promote(
    spark: SparkSession,
    source_dir: str,
    *,
    spec: ModelSpec = presets.UNIMPEDED_RAMP,
    held_out: timedelta = timedelta(days=30),
    first_held_out: timedelta = timedelta(days=90),
    store_dir: str | None = None,
) -> DataFrame:
    """Train a challenger on all but the last `held_out` of each window; run `promote_challenger`.

    If the store has no incumbent, one is trained and registered with a `first_held_out` holdout.
    """
    airports = SourceTables(spark, source_dir).airports
    store = RunStore(spark, resolve_output_folder(spark, store_dir))

    def fit(holdout_period: timedelta, register: bool) -> TrainingResult:
        options = {
            "airports": airports.holding_out(holdout_period),
            "store_dir": store.folder,
        }
        return train(spark, source_dir, spec, register=register, **options)

    fit_tasks = [lambda: fit(held_out, register=False)]
    if not store.choose(spec.name, airports.codes):
        fit_tasks.append(lambda: fit(first_held_out, register=True))
    challenger, *_ = run_concurrently(spark, *fit_tasks)
    return promote_challenger(spec, challenger, airports)
