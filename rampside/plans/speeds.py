"""Per-arrival metrics derived from surface speed reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import REPORT_MARGIN, Airports
from rampside.functions.times import interval_literal
from rampside.operators.intervals import sum_within_intervals
from rampside.operators.joins import salted_join
from rampside.plans.flights import filter_by_destination, load_recorded_arrivals
from rampside.sources.tables import SourceTables

# An aircraft reporting a speed below this threshold is considered impeded.
THRESHOLD_KNOTS = 4.0


def has_speed(speed: str) -> str:
    """Return a SQL predicate that checks the `speed` column is neither null nor NaN."""
    return f"{speed} IS NOT NULL AND NOT isnan({speed})"


def speed_fraction(
    flights_df: DataFrame,
    positions_df: DataFrame,
    airports: Airports,
    threshold_knots: float = THRESHOLD_KNOTS,
    speed: str = c.SURFACE_SPEED,
    hot: list[str] | None = None,
) -> DataFrame:
    """Compute each arrival's fraction of post-landing reports at or above `threshold_knots`.

    Only arrivals parked within the window are included. The fraction is null if no such report
    has a speed. If a flight has duplicate rows, each report is counted once for every row that
    had landed by the report time.
    """
    margin = interval_literal(REPORT_MARGIN)
    intervals_df = (
        filter_by_destination(flights_df.filter(airports.in_span(c.PARKING)), airports)
        .filter(airports.in_window(c.PARKING) & F.isnotnull(c.LANDING))
        .select(
            *c.VISIT_KEY,
            F.greatest(c.LANDING, airports.setting("start_time") - margin).alias(
                "start"
            ),
            (airports.setting("end_time") + margin).alias("end"),
        )
    )
    in_time_range = airports.in_span("report_time", REPORT_MARGIN, REPORT_MARGIN)
    reports_df = positions_df.filter(in_time_range).selectExpr(
        c.FLIGHT_ID,
        "report_time",
        "1 AS reports",
        f"int({has_speed(speed)}) AS measured",
        f"int({has_speed(speed)} AND {speed} >= {float(threshold_knots)}D) AS fast",
    )
    count_cols = ["reports", "measured", "fast"]
    return (
        sum_within_intervals(
            intervals_df, reports_df, c.FLIGHT_ID, "report_time", count_cols, hot=hot
        )
        .filter("reports > 0")
        .selectExpr(
            *c.AIRPORT_FLIGHT_KEY, f"try_divide(fast, measured) AS {c.SPEED_FRACTION}"
        )
    )


def join_reports_after_landing(
    arrivals_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Join `arrivals_df` (one row per flight) to post-landing surface speeds (`knots`)."""
    reports_df = positions_df.filter(has_speed(c.SURFACE_SPEED)).selectExpr(
        c.FLIGHT_ID, "report_time", f"{c.SURFACE_SPEED} AS knots"
    )
    return salted_join(reports_df, arrivals_df, [c.FLIGHT_ID]).filter(
        f"report_time > {c.LANDING}"
    )


def speed_fraction_by_system(
    spark: SparkSession,
    source_dir: str,
    *,
    system_id: str = "ASDEX",
    threshold_knots: float = THRESHOLD_KNOTS,
) -> DataFrame:
    """Compute each arrival's speed fraction using only position reports from `system_id`."""
    tables = SourceTables(spark, source_dir)
    reports_df = tables["positions"].filter(F.col("system_id") == system_id)
    return speed_fraction(
        tables["flights"],
        reports_df,
        tables.airports,
        threshold_knots,
        speed="position_speed",
    )


def unimpeded_threshold_sweep(
    spark: SparkSession,
    source_dir: str,
    *,
    thresholds_knots: Sequence[int] = (2, 4, 6, 8),
    min_percents: Sequence[int] = (80, 90, 100),
) -> DataFrame:
    """Compute the count and mean movement-area time of unimpeded arrivals per threshold pair.

    An arrival is unimpeded if at least `min_percent` of its reports reach `threshold_knots`. The
    reports are scanned once, and only the per-flight counts are exploded for each pair.
    """
    tables = SourceTables(spark, source_dir)
    arrivals_df = load_recorded_arrivals(tables).filter("ama > 0 AND ama < 3600")
    fast_counts = [
        F.expr(
            f"struct({knots} AS threshold_knots, count_if(knots >= {knots}) AS fast)"
        )
        for knots in thresholds_knots
    ]
    is_unimpeded = "100 * fast >= min_percent * reports"
    return (
        join_reports_after_landing(arrivals_df, tables["positions"])
        .groupBy(*c.AIRPORT_FLIGHT_KEY, "ama")
        .agg(F.expr("count(*) AS reports"), F.array(fast_counts).alias("fast_counts"))
        .select("*", F.inline("fast_counts"))
        .withColumn("min_percent", F.explode(F.lit(list(min_percents))))
        .groupBy(c.AIRPORT, "threshold_knots", "min_percent")
        .agg(
            F.expr("count(*) AS tracked_arrivals"),
            F.expr(f"count_if({is_unimpeded}) AS unimpeded_arrivals"),
            F.expr(f"avg(ama) FILTER (WHERE {is_unimpeded}) AS mean_unimpeded_ama"),
        )
    )
