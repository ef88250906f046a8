"""Accuracy metrics for airline-provided taxi time estimates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.metrics import (
    METRICS,
    Metric,
    get_metrics_by_name,
    percent_within,
)
from rampside.functions.times import interval_literal, seconds_between
from rampside.ml.checks import OutputRules
from rampside.ml.reports import evaluate
from rampside.operators.joins import salted_join
from rampside.operators.quantiles import approximate_quantiles
from rampside.plans.estimates import (
    estimated_taxi_seconds,
    get_first_usable_messages,
    join_latest_message_before,
)
from rampside.plans.flights import deduplicate_flights, load_recorded_arrivals
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize

_METRIC_ALIASES = {
    "mean_absolute_error": "mae",
    "mean_absolute_percentage_error": "mape",
    "median_absolute_percentage_error": "median_ape",
    "percent_within_n": "percent_within_1",
}


def evaluate_airline_estimates(
    spark: SparkSession, source_dir: str, *, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Compute `metrics` for the scheduled estimate and the latest estimate before landing."""
    selected_metrics = {
        _METRIC_ALIASES.get(name, name): m
        for name, m in get_metrics_by_name(metrics).items()
    }
    tables = SourceTables(spark, source_dir)
    arrivals = _load_timed_arrivals(tables)
    messages = tables["airline_messages"]
    at_landing, scheduled = (
        df.withColumn("estimate", estimated_taxi_seconds())
        .filter("estimate IS NOT NULL")
        .selectExpr(c.AIRPORT, f"'{predictor}' AS predictor", "total", "estimate")
        for predictor, df in (
            ("at_landing", join_latest_message_before(arrivals, messages)),
            (
                "scheduled",
                arrivals.join(get_first_usable_messages(messages), c.FLIGHT_ID),
            ),
        )
    )
    keys = [c.AIRPORT, "predictor"]
    row_count_metric = {"every_row": Metric(lambda actual, _: actual)}
    estimates = materialize(at_landing.union(scheduled))
    metrics_df = evaluate(
        estimates, keys, "total", "estimate", selected_metrics | row_count_metric
    )
    pivot_exprs = [
        f"max(metric_value) FILTER (WHERE metric = '{name}') AS {name}"
        for name in selected_metrics
    ]
    return metrics_df.groupBy(keys).agg(
        *map(F.expr, ["max(evaluated_rows) AS arrivals", *pivot_exprs])
    )


def within_n_curve(
    spark: SparkSession, source_dir: str, *, step: int = 30, maximum: int = 300
) -> DataFrame:
    """Compute the percentage of at-landing estimates within each error threshold.

    Thresholds are multiples of `step` seconds, ending with the first at or above `maximum`.
    """
    if step <= 0 or maximum <= 0:
        raise ValueError("step and maximum must be positive")
    tables = SourceTables(spark, source_dir)
    thresholds = list(range(step, maximum + step, step))
    metric = percent_within(F.col("threshold_seconds"))
    return (
        join_latest_message_before(
            _load_timed_arrivals(tables), tables["airline_messages"]
        )
        .withColumn("estimate", estimated_taxi_seconds())
        .filter("estimate IS NOT NULL")
        .withColumn("threshold_seconds", F.explode(F.lit(thresholds)))
        .groupBy(c.AIRPORT, "threshold_seconds")
        .agg(
            F.expr("count(*) AS arrivals"),
            metric("total", "estimate").alias("percent_within"),
        )
    )


def airline_error_by_lead_time(
    spark: SparkSession,
    source_dir: str,
    *,
    lead_minutes: Sequence[int] = (0, 15, 60, 180, 720),
) -> DataFrame:
    """Compute the error of the latest estimate available at each lead time before landing."""
    tables = SourceTables(spark, source_dir)
    keys = [c.AIRPORT, "lead_minutes"]
    lead_times = F.explode(F.lit(list(lead_minutes)))
    asof_time = F.col(c.LANDING) - interval_literal(timedelta(minutes=1)) * F.col(
        "lead_minutes"
    )
    probes = (
        _load_timed_arrivals(tables)
        .withColumn("lead_minutes", lead_times)
        .withColumn("moment", asof_time)
    )
    probe_keys = [c.FLIGHT_ID, "lead_minutes"]
    errors = (
        join_latest_message_before(
            probes, tables["airline_messages"], "moment", probe_keys
        )
        .withColumn("taxi_error", estimated_taxi_seconds() - F.col("total"))
        .filter("taxi_error IS NOT NULL")
        .groupBy(keys)
        .agg(
            F.expr("count(*) AS with_estimate"),
            F.avg(F.abs(seconds_between(c.PARKING, c.AIRLINE_PARKING))).alias(
                "parking_mae"
            ),
            F.expr("avg(abs(taxi_error)) AS taxi_mae"),
        )
    )
    arrival_counts = probes.groupBy(keys).agg(F.expr("count(*) AS arrivals"))
    return arrival_counts.join(errors, keys, "left").fillna({"with_estimate": 0})


def approx_error_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate the median and p90 absolute percentage error per airport and carrier.

    Includes every complete estimate recorded before landing, with messages deduplicated.
    """
    tables = SourceTables(spark, source_dir)
    arrivals = load_recorded_arrivals(tables).filter(
        "carrier IS NOT NULL AND total > 0"
    )
    estimates = _load_estimates(tables, "record_timestamp").filter(
        "estimate IS NOT NULL"
    )
    errors = (
        salted_join(estimates, arrivals, [c.FLIGHT_ID])
        .filter(f"record_timestamp < {c.LANDING}")
        .withColumn("ape", F.expr("100 * abs(total - estimate) / total"))
        .select(c.AIRPORT, "carrier", "message_id", "ape")
        .distinct()
    )
    return errors.groupBy(c.AIRPORT, "carrier").agg(
        F.expr("count(*) AS estimates"),
        *approximate_quantiles("ape", {"median_ape": 0.5, "p90_ape": 0.9}),
    )


def check_prediction_outputs(
    spark: SparkSession, source_dir: str, *, rules: OutputRules = OutputRules()
) -> DataFrame:
    """Validate each carrier's estimates against the output rules for model predictions."""
    tables = SourceTables(spark, source_dir)
    estimate = F.col("estimate")
    count_conditions = {
        "predictions": F.lit(True),
        "null_predictions": F.isnull(estimate),
        "negative_predictions": estimate < 0,
        "fractional_predictions": ~rules.on_scale(estimate),
        "out_of_range": ~rules.in_range(estimate),
    }
    counts_per_flight = (
        _load_estimates(tables)
        .distinct()
        .groupBy(c.FLIGHT_ID)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    valid_share = F.expr("(predictions - null_predictions) / predictions")
    checks = {
        "range_ok": F.expr("out_of_range = 0"),
        "scale_ok": F.expr("fractional_predictions = 0"),
        "valid_ok": valid_share >= rules.min_valid_share,
    }
    return (
        counts_per_flight.join(
            deduplicate_flights(tables["flights"]).filter("carrier != ''"), c.FLIGHT_ID
        )
        .groupBy("carrier")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_conditions))
        .withColumns(checks)
        .drop("out_of_range")
    )


def _load_timed_arrivals(tables: SourceTables) -> DataFrame:
    arrivals = load_recorded_arrivals(tables).filter("total IS NOT NULL")
    return arrivals.select(*c.AIRPORT_FLIGHT_KEY, c.LANDING, c.PARKING, "total")


def _load_estimates(tables: SourceTables, *columns: str) -> DataFrame:
    estimate = estimated_taxi_seconds().alias("estimate")
    return tables["airline_messages"].select(
        "message_id", c.FLIGHT_ID, estimate, *columns
    )
