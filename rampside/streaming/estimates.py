"""Streaming jobs that maintain airline estimate tables from airline messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions.times import seconds_between
from rampside.operators.dedupe import first_per_key
from rampside.plans.estimates import estimated_taxi_seconds, join_latest_message_before
from rampside.plans.flights import filter_by_destination
from rampside.sources import files
from rampside.sources.keyed import (
    DELETED,
    HASH_PARTS,
    MergedTable,
    UpsertTable,
    hash_part,
)
from rampside.sources.schemas import INTEGER, NUMBER, TEXT, TIME, schema
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder
from rampside.streaming.feeds import StreamJob, merge_job, stream_table

# Field order matters: messages are ranked by the leading timestamp, then by message ID.
_LATEST_MESSAGE_COLUMNS = (
    "latest_record_timestamp",
    "latest_message_id",
    "latest_on_time",
    "latest_in_time",
)
_FIRST_MESSAGE_COLUMNS = (
    "first_source_timestamp",
    "first_message_id",
    "scheduled_taxi_seconds",
)

_ESTIMATE_AT_LANDING_SCHEMA = schema(
    (TEXT, c.FLIGHT_ID, c.AIRPORT),
    (TIME, c.LANDING),
    (INTEGER, "message_id"),
    (NUMBER, "airline_taxi_seconds", "estimate_age_seconds"),
)


def latest_estimate_job(messages: DataFrame, work_dir: str) -> StreamJob:
    """Build a job tracking each flight's latest recorded message and earliest sent valid one."""
    is_valid = F.expr(
        f"source_timestamp IS NOT NULL AND {c.AIRLINE_PARKING} IS NOT NULL"
    )
    latest = map(
        F.col, ["record_timestamp", "message_id", c.AIRLINE_LANDING, c.AIRLINE_PARKING]
    )
    first = [F.col("source_timestamp"), F.col("message_id"), estimated_taxi_seconds()]
    candidates = messages.select(
        c.FLIGHT_ID, *latest, *(F.when(is_valid, col) for col in first)
    )
    return merge_job(
        candidates.toDF(c.FLIGHT_ID, *_LATEST_MESSAGE_COLUMNS, *_FIRST_MESSAGE_COLUMNS),
        _aggregate_latest_and_first,
        work_dir,
    )


def _aggregate_latest_and_first(candidates: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*_LATEST_MESSAGE_COLUMNS)).alias("latest")
    first = F.min(
        F.when(F.isnotnull("first_message_id"), F.struct(*_FIRST_MESSAGE_COLUMNS))
    ).alias("first")
    return (
        candidates.groupBy(c.FLIGHT_ID)
        .agg(latest, first)
        .select(c.FLIGHT_ID, "latest.*", "first.*")
    )


def estimate_at_landing_job(
    flights: DataFrame,
    messages: DataFrame,
    airports: Airports,
    work_dir: str,
    num_partitions: int = HASH_PARTS,
) -> StreamJob:
    """Build a job that tracks each arrival's latest estimate recorded before landing.

    Either stream may lag. A late flight row can change or remove a landing, and a stream-stream
    join cannot retract its output. The job therefore stores each flight's first row and selected
    message as state, and compares new messages against it. The history is hash-partitioned into
    `num_partitions` partitions. Older messages are read only when a flight's first row changes,
    and only from that flight's partition.
    """
    spark = flights.sparkSession
    landings = flights.select(c.FLIGHT_ID, "row_id", c.DESTINATION, c.LANDING)
    estimates = messages.withColumn(
        "airline_taxi_seconds", estimated_taxi_seconds()
    ).select(c.FLIGHT_ID, "message_id", "record_timestamp", "airline_taxi_seconds")
    events = landings.unionByName(estimates, allowMissingColumns=True)
    partition = hash_part(c.FLIGHT_ID, num_partitions)
    path = partial(files.join, work_dir)
    history = MergedTable(
        spark, path("history"), events.schema, lambda df: df, partition
    )
    state = UpsertTable(
        spark, path("chosen"), events.schema, [c.FLIGHT_ID], part=partition
    )
    table = UpsertTable(
        spark, path("table"), _ESTIMATE_AT_LANDING_SCHEMA, [c.FLIGHT_ID], part=partition
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.apply(batch_df, batch_id)
        updates = history.batch(batch_id)
        existing = state.read(batch_id, state.parts_of(updates))
        existing = existing.join(
            updates.select(c.FLIGHT_ID).distinct(), c.FLIGHT_ID, "left_semi"
        )
        versions = existing.selectExpr("*", "false AS is_new").union(
            updates.filter("row_id IS NOT NULL").selectExpr("*", "true")
        )
        first_rows = materialize(
            first_per_key(versions, [c.FLIGHT_ID], "row_id", "is_new")
        )
        arrivals = filter_by_destination(first_rows, airports).filter(
            f"{c.LANDING} IS NOT NULL"
        )

        changed_ids = arrivals.filter("is_new").select(c.FLIGHT_ID)
        past_events = history.read(batch_id, history.parts_of(changed_ids)).join(
            changed_ids, c.FLIGHT_ID, "left_semi"
        )
        candidates = (
            updates.union(past_events)
            .union(first_rows.drop("is_new"))
            .select(estimates.columns)
        )
        candidates = materialize(candidates.filter("record_timestamp IS NOT NULL"))
        latest_messages = join_latest_message_before(
            arrivals.select(c.FLIGHT_ID, c.LANDING), candidates
        ).drop(c.LANDING)
        state.upsert(
            first_rows.select(landings.columns).join(
                latest_messages, c.FLIGHT_ID, "left"
            ),
            batch_id,
        )

        output_columns = {
            c.AIRPORT: F.col(c.DESTINATION),
            "estimate_age_seconds": seconds_between("record_timestamp", c.LANDING),
            DELETED: F.isnull("message_id"),
        }
        table.upsert(state.batch(batch_id).withColumns(output_columns), batch_id)

    return StreamJob(events, apply_batch, table, work_dir)


def stream_latest_estimate(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update and return the table of first and latest estimates in `work_dir`."""
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    df = latest_estimate_job(
        stream_table(tables, "airline_messages", job_dir), job_dir
    ).catch_up()
    return df.select(
        c.FLIGHT_ID,
        "latest_message_id",
        "latest_record_timestamp",
        "latest_on_time",
        "latest_in_time",
        "first_message_id",
        "scheduled_taxi_seconds",
    )


def stream_estimate_at_landing(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update and return the table of estimates as of landing time in `work_dir`."""
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    flights, messages = (
        stream_table(tables, n, job_dir) for n in ("flights", "airline_messages")
    )
    return estimate_at_landing_job(
        flights, messages, tables.airports, job_dir
    ).catch_up()
