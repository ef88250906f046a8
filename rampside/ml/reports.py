"""Evaluation of predictions against actual times and the legacy surface system.

A scored table has the columns `airport_icao`, `split_group`, `actual`, `undelayed`, `predicted`
and `missing_core_features`. It also has `predicted_baseline` if the model has a baseline, and
`unimpeded_ama` if it is evaluated with `unimpeded_only`.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.metrics import Metric, get_metrics_by_name
from rampside.operators.quantiles import exact_quantiles

_SCORED_BY_MODEL = f"NOT {c.MISSING_CORE_FEATURES} AND predicted IS NOT NULL"


def evaluate(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    prediction_col: str,
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Compute `metric_value` and `evaluated_rows` for each group and `metric`.

    All mean-based metrics share one aggregation. Metrics with no evaluated rows and groups whose
    labels are all null are omitted.
    """
    y_true = F.col(label_col)
    y_pred = F.col(prediction_col)
    terms_df = df.withColumns(
        {f"_{name}": metric.term(y_true, y_pred) for name, metric in metrics.items()}
    )
    median_names = [
        name for name, metric in metrics.items() if metric.combine == "median"
    ]
    mean_exprs = [
        F.struct(
            F.lit(name).alias("metric"),
            metric.aggregate(f"_{name}").alias("metric_value"),
            F.count(f"_{name}").alias("evaluated_rows"),
        )
        for name, metric in metrics.items()
        if name not in median_names
    ]
    metric_dfs = [
        exact_quantiles(terms_df, keys, f"_{name}", {"metric_value": 0.5}).selectExpr(
            *keys, f"'{name}' AS metric", "metric_value", "n AS evaluated_rows"
        )
        for name in median_names
    ]
    if mean_exprs:
        agg_df = terms_df.groupBy(*keys).agg(
            F.count(label_col).alias("n"), F.array(mean_exprs).alias("all")
        )
        metric_dfs.append(agg_df.filter("n > 0").select(*keys, F.inline("all")))
    return reduce(DataFrame.unionByName, metric_dfs).filter("evaluated_rows > 0")


def performance_report(
    scored: DataFrame, metric_names: Sequence[str], unimpeded_only: bool = False
) -> DataFrame:
    """Evaluate the model on both splits and its baseline (`baseline_...`) on the same test rows."""
    df, metrics = _select_evaluation_inputs(
        scored, metric_names, unimpeded_only, _SCORED_BY_MODEL
    )
    baseline_expr = (
        "predicted_baseline"
        if "predicted_baseline" in scored.columns
        else "double(NULL)"
    )
    unpivot_expr = (
        f"stack(2, '', predicted, 'baseline_', {baseline_expr}) AS (prefix, prediction)"
    )
    report_filter = f"prefix = '' OR ({c.SPLIT} = 'test' AND prediction IS NOT NULL)"
    df = df.selectExpr("*", unpivot_expr).filter(report_filter)
    return _format_metrics(
        evaluate(df, [c.AIRPORT, "prefix", c.SPLIT], "actual", "prediction", metrics)
    )


def undelayed_report(
    scored: DataFrame, metric_names: Sequence[str], unimpeded_only: bool = False
) -> DataFrame:
    """Evaluate the model on the test split, using undelayed times as labels (`undelayed_...`)."""
    is_comparable = f"{_SCORED_BY_MODEL} AND undelayed IS NOT NULL"
    df, metrics = _select_evaluation_inputs(
        scored, metric_names, unimpeded_only, is_comparable
    )
    df = df.filter(f"{c.SPLIT} = 'test'").withColumn("prefix", F.lit("undelayed_"))
    return _format_metrics(
        evaluate(df, [c.AIRPORT, "prefix", c.SPLIT], "undelayed", "predicted", metrics)
    )


def _select_evaluation_inputs(
    scored: DataFrame, metric_names: Sequence[str], unimpeded_only: bool, condition: str
) -> tuple[DataFrame, dict[str, Metric]]:
    """Return the rows and metrics to evaluate.

    A free-flow model's errors are only meaningful on unimpeded flights. Its predictions should
    still be below the actual time for all flights, so `fraction_less_than_actual` uses every row.
    """
    metrics = get_metrics_by_name(metric_names)
    if not unimpeded_only:
        return scored.filter(condition), metrics
    unimpeded_filter = F.expr(f"{c.UNIMPEDED} AND {condition}")
    return scored, {
        name: (
            metric
            if name == "fraction_less_than_actual"
            else metric.only(unimpeded_filter)
        )
        for name, metric in metrics.items()
    }


def _format_metrics(metrics_df: DataFrame) -> DataFrame:
    name_expr = f"concat(prefix, metric, '_', {c.SPLIT}) AS metric_name"
    return metrics_df.selectExpr(c.AIRPORT, name_expr, "metric_value", "evaluated_rows")
