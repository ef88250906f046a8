"""Per-airport tuning of tree depth and tree count by cross-validation."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions import metrics
from rampside.functions.values import map_lookup
from rampside.ml import presets
from rampside.ml.baseline import Baseline, compute_airport_statistic
from rampside.ml.model import ModelSpec, select_training_rows, round_with_fallback
from rampside.plans.extracts import LiveExtracts
from rampside.plans.modelling_tables import FEATURE_TABLES
from rampside.plans.prepare import prepare_table
from rampside.plans.training import open_store, build_run_parameters, train
from rampside.session import run_concurrently
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_HYPERPARAMETER_COLUMNS = ["max_depth", "n_estimators"]


def compute_fold_errors(
    spec: ModelSpec,
    df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    folds: int,
) -> DataFrame:
    """Compute `fold_rows` and the model and baseline MAE per airport, parameter set and `fold`.

    Airports with an empty fold are skipped. Each (airport, held-out fold) pair is fitted as a
    separate airport, so all folds share the same passes over the data. Smaller tree counts are
    evaluated using staged predictions from the largest ensemble.
    """
    fold = F.expr(
        f"bigint(conv(left(md5('fold:' || {c.FLIGHT_ID}), 8), 16, 10)) % {folds}"
    )
    df = df.select(c.AIRPORT, *spec.features.inputs, spec.target, fold.alias("fold"))
    fold_counts = df.groupBy(c.AIRPORT).agg(F.count_distinct("fold").alias("folds"))
    tunable_airports = [
        row[c.AIRPORT] for row in fold_counts.filter(f"folds = {folds}").collect()
    ]
    replicated = (
        df.filter(F.col(c.AIRPORT).isin(tunable_airports))
        .withColumns(
            {"code": F.col(c.AIRPORT), "left_out": F.explode(F.lit(list(range(folds))))}
        )
        .withColumn(c.AIRPORT, F.expr("left_out || ' ' || code"))
    )
    train_df, validation_df = replicated.filter("fold != left_out"), replicated.filter(
        "fold = left_out"
    )
    encoder, fallbacks, overall_means = run_concurrently(
        df.sparkSession,
        lambda: spec.features.fit(train_df, spec.target),
        lambda: compute_airport_statistic(
            train_df, spec.target, spec.fallback_quantile
        ),
        lambda: compute_airport_statistic(train_df, spec.target, None),
    )
    runway_means = Baseline((c.RUNWAY,)).values(train_df, spec.target)
    baseline = F.coalesce("value", map_lookup(overall_means, c.AIRPORT, "double"))
    validation_df = validation_df.join(runway_means, [c.AIRPORT, c.RUNWAY], "left")

    def fit_and_predict(depth: int) -> DataFrame:
        booster = replace(spec.regressor, depth=depth, trees=max(tree_counts))
        predictions = booster.fit(train_df, spec.target, encoder).transform_staged(
            validation_df, tree_counts
        )
        return predictions.withColumns(
            {"max_depth": F.lit(depth), "n_estimators": F.col("tree_count")}
        )

    prediction_dfs = run_concurrently(
        df.sparkSession, *(partial(fit_and_predict, depth) for depth in depths)
    )
    mae = partial(metrics.mean_absolute_error, spec.target)
    return (
        reduce(DataFrame.union, prediction_dfs)
        .groupBy(F.col("code").alias(c.AIRPORT), *_HYPERPARAMETER_COLUMNS, "fold")
        .agg(
            F.count("*").alias("fold_rows"),
            mae(round_with_fallback(F.col("raw_prediction"), fallbacks)).alias("mae"),
            mae(baseline).alias("baseline_mae"),
        )
    )


def tune_by_cross_validation(
    spark: SparkSession,
    source_dir: str,
    *,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (50, 100, 500),
    folds: int = 3,
    store_dir: str | None = None,
) -> DataFrame:
    """Grid-search the unimpeded movement-area model, then refit and test each airport's best one.

    Per-fold errors are logged as one run, and each best parameter set is stored as a separate run
    for the airports that selected it. None of the models is registered.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    spec = presets.UNIMPEDED_AMA
    tables = SourceTables(spark, source_dir)
    store = open_store(spark, source_dir, resolve_output_folder(spark, store_dir))
    grid = {"depths": depths, "tree_counts": tree_counts, "folds": folds}
    with store.start(
        spec.name, build_run_parameters(spec, tables.airports, **grid), job="tune"
    ) as run:
        prepared_dir = store.artifact(run.run_id)
        table = prepare_table(
            FEATURE_TABLES[spec.table], LiveExtracts(tables), prepared_dir
        )
        train_df = select_training_rows(spec, table, tables.airports)
        errors = materialize(compute_fold_errors(spec, train_df, **grid))
        metric_name = F.format_string(
            "mae_depth_%d_trees_%d_fold_%d", *_HYPERPARAMETER_COLUMNS, "fold"
        )
        metrics_df = errors.withColumns(
            {"metric_name": metric_name, "metric_value": F.col("mae")}
        )
        store.log_metrics(run.run_id, metrics_df)

        rank_window = Window.partitionBy(c.AIRPORT).orderBy(
            "cv_mae", "n_estimators", "max_depth"
        )
        results = materialize(
            errors.groupBy(c.AIRPORT, *_HYPERPARAMETER_COLUMNS)
            .agg(
                F.expr("sum(fold_rows) AS cv_rows"),
                # Round so that floating-point summation order cannot break ties.
                F.expr("round(sum(fold_rows * mae) / sum(fold_rows), 9) AS cv_mae"),
                F.expr(
                    "sum(fold_rows * baseline_mae) / sum(fold_rows) AS baseline_mae"
                ),
            )
            .withColumn("is_best", F.row_number().over(rank_window) == 1)
        )
        best_params = (
            results.filter("is_best")
            .groupBy(_HYPERPARAMETER_COLUMNS)
            .agg(F.collect_set(c.AIRPORT))
            .collect()
        )
        run.failed = sorted(
            set(tables.airports.codes).difference(*(row[-1] for row in best_params))
        )
        if run.failed:
            log.warning(
                "%s cannot be tuned: some fold has no rows", ", ".join(run.failed)
            )

    def refit_and_test(depth: int, trees: int, codes: list[str]) -> list:
        tuned_spec = replace(
            spec, regressor=replace(spec.regressor, depth=depth, trees=trees)
        )
        folders = {"store_dir": store.folder, "prepared_dir": prepared_dir}
        scored = train(
            spark, source_dir, tuned_spec, airports=codes, register=False, **folders
        ).scored
        test_df = scored.filter(
            f"{c.SPLIT} = 'test' AND {c.UNIMPEDED} AND NOT {c.MISSING_CORE_FEATURES}"
        )
        mae = metrics.mean_absolute_error("actual", "predicted")
        return test_df.groupBy(c.AIRPORT).agg(mae).collect()

    test_results = run_concurrently(
        spark, *(partial(refit_and_test, *params) for params in best_params)
    )
    test_errors = map_lookup(
        dict(row for rows in test_results for row in rows), c.AIRPORT, "double"
    )
    return results.withColumn("test_mae", F.when(F.col("is_best"), test_errors))
