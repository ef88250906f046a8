"""Model tuning: regressor comparison and selection of the number of trees."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions import metrics
from rampside.ml import presets
from rampside.ml.boosting import Boosting
from rampside.ml.model import (
    ModelSpec,
    Regressor,
    TaxiModel,
    fit_variants,
    score,
    training_rows,
)
from rampside.plans.extracts import LiveExtracts
from rampside.plans.flights import ramp_arrivals
from rampside.plans.modelling_tables import FEATURE_TABLES
from rampside.plans.training import (
    build_evaluation_report,
    open_store,
    build_run_parameters,
)
from rampside.session import run_concurrently
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize


def quantile_boosting_rounds(
    spark: SparkSession,
    source_dir: str,
    *,
    quantile: float = presets.FREE_FLOW_QUANTILE,
    rounds: int = 30,
    depth: int = 3,
    rate: float = 0.1,
) -> DataFrame:
    """Return the train and test pinball loss of ramp time per airport and boosting round."""
    features = presets.UNIMPEDED_FEATURES
    arrivals = ramp_arrivals(SourceTables(spark, source_dir), *features.inputs)
    train_df = arrivals.filter("is_training")
    encoder = features.fit(train_df, "ramp")
    model = Boosting(quantile, rounds, depth, rate).fit(train_df, "ramp", encoder)

    loss = metrics.tilted_loss(quantile)
    is_training = F.col("is_training")
    round_window = Window.partitionBy(c.AIRPORT).orderBy("round_number")
    return (
        model.transform_staged(arrivals)
        .groupBy(c.AIRPORT, F.col("tree_count").alias("round_number"))
        .agg(
            F.expr("count_if(is_training) AS training_rows"),
            F.expr("count_if(NOT is_training) AS test_rows"),
            loss.only(is_training)("ramp", "raw_prediction").alias("train_loss"),
            loss.only(~is_training)("ramp", "raw_prediction").alias("test_loss"),
        )
        .select(
            c.AIRPORT,
            "round_number",
            "training_rows",
            "test_rows",
            F.first("train_loss").over(round_window).alias("start_loss"),
            "train_loss",
            "test_loss",
        )
    )


def compare_regressors(
    spark: SparkSession,
    source_dir: str,
    *,
    preset: ModelSpec = presets.IMPEDED_RAMP,
    trees: int | None = None,
    regressors: Mapping[str, Regressor] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Fit a model with each tree regressor and compare them with the baseline on the test set.

    `regressors` overrides presets by name. Each fit is logged as a separate run, but the models
    are not saved.
    """
    tables = SourceTables(spark, source_dir)
    store = open_store(spark, source_dir, store_dir)
    airports = tables.airports
    selected_regressors = [
        (regressors or {}).get(name, name) for name in presets.TREE_REGRESSORS
    ]
    specs = [
        presets.customize_spec(preset, regressor, trees)
        for regressor in selected_regressors
    ]
    features_df = materialize(FEATURE_TABLES[preset.table].build(LiveExtracts(tables)))
    variants = [spec.regressor for spec in specs]
    models, baseline = run_concurrently(
        spark,
        lambda: fit_variants(
            preset, variants, features_df, airports, tables["aircraft_classes"]
        ),
        lambda: preset.baseline.fit(training_rows(features_df), preset.target),
    )

    def score_and_log(name: str, spec: ModelSpec, model: TaxiModel) -> DataFrame:
        with store.start(
            spec.name, build_run_parameters(spec, airports), job="compare"
        ) as run:
            scored_df = materialize(score(spec, model, baseline, features_df))
            store.log_metrics(run.run_id, build_evaluation_report(spec, scored_df))
        return scored_df.withColumn("regressor", F.lit(name))

    fits = zip(presets.TREE_REGRESSORS, specs, models)
    scored_dfs = run_concurrently(
        spark, *(partial(score_and_log, *fit) for fit in fits)
    )
    baseline_columns = {
        "regressor": F.lit("baseline"),
        "predicted": F.col("predicted_baseline"),
    }
    rmse_window = Window.partitionBy(c.AIRPORT).orderBy("rmse", "regressor")
    return (
        reduce(DataFrame.union, scored_dfs, scored_dfs[0].withColumns(baseline_columns))
        .filter(f"{c.SPLIT} = 'test' AND NOT {c.MISSING_CORE_FEATURES}")
        .groupBy(c.AIRPORT, "regressor")
        .agg(
            F.expr("count(*) AS test_rows"),
            metrics.mean_absolute_error("actual", "predicted").alias("mae"),
            metrics.mean_absolute_percentage_error("actual", "predicted").alias("mape"),
            metrics.rmse("actual", "predicted").alias("rmse"),
        )
        .withColumn("is_best", F.row_number().over(rmse_window) == 1)
    )
