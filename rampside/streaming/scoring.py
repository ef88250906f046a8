"""Streaming jobs that score flight summaries with a stored model or baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions import metrics
from rampside.functions.values import empty_to_null
from rampside.ml import presets
from rampside.ml.artifacts import artifact_exists
from rampside.ml.baseline import Baseline, FittedBaseline
from rampside.plans.flights import (
    filter_by_destination,
    leg_durations,
    resolve_resources,
)
from rampside.plans.serving import Deployment, load_deployment
from rampside.sources import files
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import resolve_output_folder
from rampside.streaming.feeds import StreamJob, stream_table, upsert_job


def score_flights(flights: DataFrame, model: Deployment) -> DataFrame:
    """Score every row whose destination airport has a model, even if features are missing."""
    features = resolve_resources(flights).select(
        "row_id",
        c.FLIGHT_ID,
        F.col(c.DESTINATION).alias(c.AIRPORT),
        c.STAND,
        c.RUNWAY,
        empty_to_null("carrier").alias("carrier"),
    )
    return model.transform(features).select(
        *features.columns, c.MISSING_CORE_FEATURES, "predicted"
    )


def prediction_writer(scored_df: DataFrame, work_dir: str) -> DataStreamWriter:
    """Return a writer that appends each row exactly once to Parquet table `<work_dir>/table`."""
    return scored_df.writeStream.format("parquet").options(
        path=files.join(work_dir, "table"),
        checkpointLocation=files.join(work_dir, "checkpoint"),
    )


def get_timed_arrivals(flights: DataFrame, airports: Airports) -> DataFrame:
    """Return rows that landed at `airports` with a positive ramp time, including duplicates."""
    arrivals = filter_by_destination(flights, airports).withColumns(leg_durations())
    valid_arrivals = arrivals.filter(
        f"{c.LANDING} IS NOT NULL AND {c.RAMP_TAXI_TIME} > 0"
    )
    return valid_arrivals.withColumn(c.RUNWAY, empty_to_null(c.RUNWAY))


def fit_runway_means(flights: DataFrame, airports: Airports) -> FittedBaseline:
    """Fit the mean ramp time per runway on `get_timed_arrivals` rows in each airport's window."""
    train_df = get_timed_arrivals(flights.filter(airports.in_span(c.LANDING)), airports)
    return Baseline((c.RUNWAY,)).fit(
        train_df.filter(airports.in_window(c.LANDING)), c.RAMP_TAXI_TIME
    )


def daily_error_job(
    flights: DataFrame, airports: Airports, baseline: FittedBaseline, work_dir: str
) -> StreamJob:
    """Build a job that tracks the baseline's ramp-time error per airport and day.

    Late rows update the metrics for their landing date.
    """
    updates = (
        baseline.transform(get_timed_arrivals(flights, airports))
        .filter("predicted_baseline IS NOT NULL")
        .groupBy(c.AIRPORT, F.expr(f"date({c.LANDING}) AS landing_date"))
        .agg(
            F.expr("count(*) AS scored_rows"),
            F.expr("count_if(used_default) AS default_rows"),
            metrics.mean_absolute_error(c.RAMP_TAXI_TIME, "predicted_baseline").alias(
                "mae"
            ),
            metrics.rmse(c.RAMP_TAXI_TIME, "predicted_baseline").alias("rmse"),
        )
    )
    return upsert_job(updates, [c.AIRPORT, "landing_date"], work_dir)


def stream_score_model(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Score new flight summaries with the unimpeded ramp model and return all predictions.

    Each `work_dir` is pinned to the models from its first run, even if newer ones are trained.
    """
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    deployment_options = {"store_dir": store_dir, "run_id": run_id, "pin_dir": job_dir}
    model = load_deployment(tables, presets.UNIMPEDED_RAMP, **deployment_options)
    scored_df = score_flights(stream_table(tables, "flights", job_dir), model)
    prediction_writer(scored_df, job_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
    return spark.read.schema(scored_df.schema).parquet(files.join(job_dir, "table"))


def stream_daily_baseline_error(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update and return the daily error of the per-runway mean ramp time baseline.

    The baseline is fitted and saved on the first run, then reused by later runs.
    """
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    airports = tables.airports
    path = files.join(job_dir, "baseline")
    if not artifact_exists(spark, path):
        fit_runway_means(tables["flights"], airports).save(spark, path)
    flights = stream_table(tables, "flights", job_dir)
    return daily_error_job(
        flights, airports, FittedBaseline.load(spark, path), job_dir
    ).catch_up()
