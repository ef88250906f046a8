"""Explicit schemas for the source tables and extracts.

Schema inference is never used because it would parse runways '05' and '5' as the same number.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rampside import columns as c

TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
NUMBER = DoubleType()
INTEGER = LongType()


def schema(*groups: tuple[DataType, *tuple[str, ...]]) -> StructType:
    """Build a schema of nullable columns from `(type, name, name, ...)` groups."""
    return StructType(
        [StructField(name, dtype) for dtype, *names in groups for name in names]
    )


def empty_table(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], table_schema).limit(0)


def _resource_columns(prefix: str) -> list[str]:
    return [
        *(f"{prefix}_stand_{source}" for source in ("actual", "user", "airline")),
        *(f"{prefix}_spot_{source}" for source in ("actual", "user", "airline")),
        *(
            f"{prefix}_runway_{source}"
            for source in ("actual", "user", "assigned", "airline")
        ),
    ]


AIRPORTS = schema(
    (TEXT, c.AIRPORT),
    (TIME, "start_time", "end_time", "test_set_start_time"),
    (FLAG, "surface_surveillance_available"),
    (ArrayType(TEXT), "excluded_runways"),
    (TIME, "validate_start_time", "validate_end_time"),
    (TEXT, "validate_default"),
    (ArrayType(schema((TEXT, "model_name", "run_id"))), "pinned_runs"),
)

AIRCRAFT_CLASSES = schema((TEXT, "aircraft_type", "category"))

FLIGHTS = schema(
    (INTEGER, "row_id"),
    (TEXT, c.FLIGHT_ID, "acid", "carrier", "aircraft_type", c.DESTINATION, c.ORIGIN),
    (TEXT, *_resource_columns("arrival")),
    (TIME, *c.ARRIVAL_TIMES, c.AIRLINE_PARKING),
    (TEXT, *_resource_columns("departure")),
    (TIME, c.TAKEOFF, c.RAMP_EXIT, c.PUSHBACK, c.AIRLINE_PUSHBACK, c.PLANNED_PUSHBACK),
)

RUNWAY_DETECTIONS = schema(
    (INTEGER, "detection_id"),
    (TEXT, c.FLIGHT_ID, c.DESTINATION_IATA, c.RUNWAY),
    (TIME, c.LANDING),
    (TEXT, c.ORIGIN_IATA, c.DEPARTURE_RUNWAY),
    (TIME, c.TAKEOFF),
    (FLAG, "points_on_runway"),
)

POSITIONS = schema(
    (TEXT, c.FLIGHT_ID),
    (TIME, "report_time"),
    (TEXT, "system_id"),
    (NUMBER, "position_speed", c.SURFACE_SPEED),
)

AIRLINE_MESSAGES = schema(
    (INTEGER, "message_id"),
    (TEXT, c.FLIGHT_ID, "message_type"),
    (
        TIME,
        "source_timestamp",
        "record_timestamp",
        c.AIRLINE_LANDING,
        c.AIRLINE_PARKING,
    ),
)

UNDELAYED_TIMES = schema(
    (INTEGER, "summary_id"),
    (TEXT, c.AIRPORT, c.FLIGHT_ID, "acid"),
    (FLAG, "isarrival", "isdeparture"),
    (TEXT, c.DESTINATION, c.ORIGIN),
    (TIME, c.PLANNED_PUSHBACK, c.TAKEOFF, c.PARKING),
    (NUMBER, *c.UNDELAYED_TIMES),
    (TEXT, "flow_at_on"),
    (FLAG, "metered_indicator"),
    (NUMBER, "actual_gate_hold"),
    (TEXT, "associated_gate_conflict_gufi", "wake_turbulence_category"),
)

MODEL_RUNS = schema(
    (TEXT, "run_id", "model_name", c.AIRPORT, "run_status"),
    (TIME, "started_time", "registered_time"),
    (ArrayType(schema((TEXT, "param_name", "param_value"))), "params"),
)

RUN_METRICS = schema(
    (TEXT, "run_id", "metric_name"), (NUMBER, "metric_value"), (TIME, "logged_time")
)

SOURCE_TABLES = {
    "airports": AIRPORTS,
    "aircraft_classes": AIRCRAFT_CLASSES,
    "flights": FLIGHTS,
    "runway_detections": RUNWAY_DETECTIONS,
    "positions": POSITIONS,
    "airline_messages": AIRLINE_MESSAGES,
    "undelayed_times": UNDELAYED_TIMES,
    "model_runs": MODEL_RUNS,
    "run_metrics": RUN_METRICS,
}

EXTRACTS = {
    "flight_summary": schema(
        (TEXT, c.AIRPORT),
        (INTEGER, "row_id"),
        (
            TEXT,
            c.FLIGHT_ID,
            "acid",
            "carrier",
            "aircraft_type",
            c.DESTINATION,
            c.ORIGIN,
        ),
        (FLAG, "isarrival", "isdeparture"),
        (TEXT, c.STAND, "arrival_spot_actual", c.RUNWAY),
        (TEXT, c.DEPARTURE_STAND, "departure_spot_actual", c.DEPARTURE_RUNWAY),
        (TIME, *c.ARRIVAL_TIMES, c.TAKEOFF, c.RAMP_EXIT, c.PUSHBACK),
        (TIME, c.AIRLINE_PARKING, c.AIRLINE_PUSHBACK, c.PLANNED_PUSHBACK),
        (NUMBER, c.RAMP_TAXI_TIME, c.AMA_TAXI_TIME),
    ),
    "runway_actuals": schema(
        (TEXT, c.AIRPORT),
        (INTEGER, "detection_id"),
        (TEXT, c.FLIGHT_ID, c.RUNWAY, c.DEPARTURE_RUNWAY),
        (TIME, c.LANDING, c.TAKEOFF),
    ),
    "speed_fraction": schema(
        (TEXT, c.AIRPORT, c.FLIGHT_ID), (NUMBER, c.SPEED_FRACTION)
    ),
    "undelayed_times": schema(
        (TEXT, c.AIRPORT),
        (INTEGER, "summary_id"),
        (TEXT, c.FLIGHT_ID, "acid"),
        (FLAG, "isarrival", "isdeparture"),
        (TIME, c.PLANNED_PUSHBACK),
        (TEXT, c.DESTINATION, c.ORIGIN),
        (NUMBER, *c.UNDELAYED_TIMES),
    ),
    "airline_estimate": schema(
        (TEXT, c.AIRPORT, c.FLIGHT_ID),
        (INTEGER, "message_id"),
        (TIME, c.LANDING, "source_timestamp"),
        (TIME, f"{c.AIRLINE_LANDING}_at_landing", f"{c.AIRLINE_PARKING}_at_landing"),
        (NUMBER, "airline_taxi_seconds"),
    ),
    "scheduled_estimate": schema(
        (TEXT, c.AIRPORT, c.FLIGHT_ID),
        (INTEGER, "message_id"),
        (TEXT, "message_type"),
        (TIME, "source_timestamp", "airline_on_time", "airline_in_time"),
        (NUMBER, "scheduled_taxi_seconds"),
    ),
}
