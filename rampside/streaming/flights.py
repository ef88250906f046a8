"""Streaming jobs that maintain per-flight tables from flight summaries and speed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.plans.flights import (
    leg_durations,
    load_recorded_arrivals,
    resolve_resources,
)
from rampside.plans.speeds import THRESHOLD_KNOTS, join_reports_after_landing
from rampside.sources import files
from rampside.sources.keyed import MergedTable, hash_part
from rampside.sources.schemas import FLAG, INTEGER, NUMBER, TEXT, schema
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize, resolve_output_folder
from rampside.streaming.feeds import StreamJob, merge_job, stream_table

_RESOLVED_COLUMNS = (
    c.DESTINATION,
    c.STAND,
    c.RUNWAY,
    c.AMA_TAXI_TIME,
    c.RAMP_TAXI_TIME,
)
_SPEED_COUNTS_SCHEMA = schema(
    (TEXT, c.FLIGHT_ID, c.AIRPORT),
    (INTEGER, "reports", "fast_reports"),
    (NUMBER, c.SPEED_FRACTION),
    (FLAG, c.UNIMPEDED),
)


def flight_deduplication_job(flights: DataFrame, work_dir: str) -> StreamJob:
    """Build a job that deduplicates flights and counts the versions of each.

    The row with the lowest `row_id` is kept, even if it arrives out of order.
    """
    resolved = resolve_resources(flights).withColumns(
        leg_durations() | {"versions": F.lit(1)}
    )
    return merge_job(
        resolved.select(c.FLIGHT_ID, "row_id", "versions", *_RESOLVED_COLUMNS),
        _deduplicate_by_flight,
        work_dir,
    )


def _deduplicate_by_flight(rows: DataFrame) -> DataFrame:
    first_row = F.expr(f"min(struct(row_id, {', '.join(_RESOLVED_COLUMNS)})) AS first")
    merged = rows.groupBy(c.FLIGHT_ID).agg(
        first_row, F.expr("sum(versions) AS versions")
    )
    return merged.select(
        c.FLIGHT_ID,
        "first.row_id",
        "versions",
        *(f"first.{n}" for n in _RESOLVED_COLUMNS),
    )


def speed_fraction_job(
    positions: DataFrame,
    arrivals: DataFrame,
    work_dir: str,
    threshold_knots: float = THRESHOLD_KNOTS,
) -> StreamJob:
    """Build a job that tracks each arrival's fraction of reports at or above `threshold_knots`.

    Each micro-batch is joined to the static `arrivals` with a batch join, so that skew from a
    stuck track can be detected and redistributed. Its counts are added to the stored totals.
    """
    spark = arrivals.sparkSession
    path = files.join(work_dir, "table")
    table = MergedTable(
        spark, path, _SPEED_COUNTS_SCHEMA, _merge_speed_counts, hash_part(c.FLIGHT_ID)
    )

    def apply_batch(reports: DataFrame, batch_id: int) -> None:
        is_fast = (F.col("knots") >= threshold_knots).cast("long")
        counts = {"reports": F.lit(1), "fast_reports": is_fast}
        table.apply(
            _merge_speed_counts(
                join_reports_after_landing(arrivals, reports).withColumns(counts)
            ),
            batch_id,
        )

    speeds = positions.select(c.FLIGHT_ID, "report_time", c.SURFACE_SPEED)
    return StreamJob(speeds, apply_batch, table, work_dir)


def _merge_speed_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(c.FLIGHT_ID, c.AIRPORT).agg(
        F.expr("sum(reports) AS reports"),
        F.expr("sum(fast_reports) AS fast_reports"),
        F.expr(f"sum(fast_reports) / sum(reports) AS {c.SPEED_FRACTION}"),
        F.expr(f"sum(fast_reports) = sum(reports) AS {c.UNIMPEDED}"),
    )


def stream_first_flight_rows(
    spark: SparkSession, source_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update and return the table of resolved, deduplicated flights in `work_dir`."""
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    return flight_deduplication_job(
        stream_table(tables, "flights", job_dir), job_dir
    ).catch_up()


def stream_speed_fraction(
    spark: SparkSession,
    source_dir: str,
    *,
    work_dir: str | None = None,
    threshold_knots: float = THRESHOLD_KNOTS,
) -> DataFrame:
    """Update and return each arrival's fraction of reports at or above `threshold_knots`."""
    tables = SourceTables(spark, source_dir)
    job_dir = resolve_output_folder(spark, work_dir)
    arrivals = materialize(
        load_recorded_arrivals(tables).select(*c.AIRPORT_FLIGHT_KEY, c.LANDING)
    )
    positions = stream_table(tables, "positions", job_dir)
    return speed_fraction_job(positions, arrivals, job_dir, threshold_knots).catch_up()
