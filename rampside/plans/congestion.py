"""Surface congestion and stand occupancy features at landing time."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.times import interval_literal
from rampside.operators.intervals import count_open_intervals
from rampside.plans.extracts import LiveExtracts
from rampside.plans.reconcile import reconcile
from rampside.sources.tables import SourceTables
from rampside.sources.workspace import materialize

# Maps each count column to its taxi phase's (direction flag, start time, end time) columns.
Phases = Mapping[str, tuple[str, str, str]]
PHASES: Phases = {
    "arr_runway_ama_count": ("isarrival", c.LANDING, c.RAMP_ENTRY),
    "ama_gate_count": ("isarrival", c.RAMP_ENTRY, c.PARKING),
    "dep_stand_ama_count": ("isdeparture", c.PUSHBACK, c.RAMP_EXIT),
    "dep_ama_runway_count": ("isdeparture", c.RAMP_EXIT, c.TAKEOFF),
}

GATE_HORIZON = timedelta(minutes=30)

# Columns that the functions below require for each flight at an airport.
MOVEMENT_COLUMNS = (
    *c.AIRPORT_FLIGHT_KEY,
    "isarrival",
    "isdeparture",
    c.STAND,
    c.DEPARTURE_STAND,
    *c.ARRIVAL_TIMES,
    *c.DEPARTURE_TIMES,
)


def build_taxi_phase_intervals(
    movements: DataFrame, phases: Phases = PHASES
) -> DataFrame:
    """Unpivot each flight to one row per applicable phase: airport, `kind`, `start` and `end`."""
    stack_args = ", ".join(
        f"'{kind}', {', '.join(columns)}" for kind, columns in phases.items()
    )
    stack_expr = f"stack({len(phases)}, {stack_args}) AS (kind, applies, start, `end`)"
    return movements.selectExpr(c.AIRPORT, stack_expr).filter("applies").drop("applies")


def with_surface_counts(
    arrivals: DataFrame,
    movements: DataFrame,
    phases: Phases = PHASES,
    landings: DataFrame | None = None,
) -> DataFrame:
    """Add the number of other flights in each taxi phase at each arrival's landing time.

    `movements` has one row per airport and flight, and `arrivals` is a subset of it. If other
    features were joined to `arrivals`, pass the pre-join rows as `landings` to avoid recomputing
    those joins.
    """
    intervals = build_taxi_phase_intervals(movements, phases)
    kinds = list(phases)
    counts_df = count_open_intervals(
        arrivals, intervals, [c.AIRPORT], c.LANDING, kinds, points=landings
    )
    self_counts = {
        kind: f"if({flag} AND {start} <= {c.LANDING} AND {c.LANDING} < {end}, 1, 0)"
        for kind, (flag, start, end) in phases.items()
    }
    other_counts = {kind: F.expr(f"{kind} - {self_counts[kind]}") for kind in phases}
    return counts_df.withColumns(other_counts).withColumn(
        c.SURFACE_TOTAL, F.expr(" + ".join(phases))
    )


def with_gate_occupancy(
    arrivals: DataFrame, movements: DataFrame, horizon: timedelta = GATE_HORIZON
) -> DataFrame:
    """Flag arrivals whose stand is vacated by another flight within `horizon` after landing.

    This uses post-landing data, so it is suitable for historical analysis but not live prediction.
    """
    pushback = F.col(c.PUSHBACK)
    return with_stand_occupied_flag(
        arrivals, movements, pushback - interval_literal(horizon), pushback
    )


def with_stand_occupied_flag(
    arrivals: DataFrame, movements: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Flag arrivals that land while another departure occupies their stand, in [`start`, `end`)."""
    occupancy_intervals = movements.filter("isdeparture").select(
        c.AIRPORT,
        F.col(c.DEPARTURE_STAND).alias(c.STAND),
        F.expr("'holders' AS kind"),
        start.alias("start"),
        end.alias("end"),
    )
    counts_df = count_open_intervals(
        arrivals,
        occupancy_intervals,
        [c.AIRPORT, c.STAND],
        c.LANDING,
        ["holders"],
        timedelta(hours=1),
    )
    landing = F.col(c.LANDING)
    same_stand = F.expr(f"isdeparture AND {c.DEPARTURE_STAND} = {c.STAND}")
    self_count = F.when(same_stand & (start <= landing) & (landing < end), 1).otherwise(
        0
    )
    is_occupied = F.coalesce(F.col("holders") > self_count, F.lit(False))
    return counts_df.withColumn(c.GATE_OCCUPIED, is_occupied).drop("holders")


def _load_reconciled_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    reconciled = reconcile(LiveExtracts(SourceTables(spark, source_dir)))
    return materialize(reconciled.select(*MOVEMENT_COLUMNS))


def surface_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the other aircraft in each taxi phase at every landing."""
    movements = _load_reconciled_movements(spark, source_dir)
    counts_df = with_surface_counts(movements.filter("isarrival"), movements)
    return counts_df.select(*c.AIRPORT_FLIGHT_KEY, c.LANDING, *c.TRAFFIC_COUNTS)


def gate_occupied_at_landing(
    spark: SparkSession, source_dir: str, *, horizon: timedelta = GATE_HORIZON
) -> DataFrame:
    """Flag whether each arrival's stand was likely still occupied at landing time."""
    movements = _load_reconciled_movements(spark, source_dir)
    flagged = with_gate_occupancy(movements.filter("isarrival"), movements, horizon)
    return flagged.select(*c.AIRPORT_FLIGHT_KEY, c.STAND, c.LANDING, c.GATE_OCCUPIED)
