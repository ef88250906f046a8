"""Reconcile the extracts into one cleaned row per airport and flight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.functions.times import seconds_between, whole_seconds_between
from rampside.operators.dedupe import first_per_key
from rampside.operators.joins import left_join_null_safe
from rampside.plans.extracts import Extracts

DETECTED_COLUMNS = (c.RUNWAY, c.DEPARTURE_RUNWAY, c.LANDING, c.TAKEOFF)
# The original flight summary values of these columns are preserved in `<name>_orig`.
PRESERVED_COLUMNS = (
    "isarrival",
    "isdeparture",
    c.RUNWAY,
    c.LANDING,
    c.PARKING,
    c.PUSHBACK,
)

# The legacy surface system has its own flight IDs, so join on these columns instead.
UNDELAYED_JOIN_KEYS = (
    c.PLANNED_PUSHBACK,
    "acid",
    c.AIRPORT,
    "isarrival_orig",
    "isdeparture_orig",
    c.DESTINATION,
    c.ORIGIN,
)


def reconcile(extracts: Extracts) -> DataFrame:
    """Deduplicate flights, apply runway detections, fill stand times and repair direction flags."""
    return (
        first_per_key(extracts["flight_summary"], c.VISIT_KEY, "row_id")
        .withColumns({f"{name}_orig": F.col(name) for name in PRESERVED_COLUMNS})
        .transform(apply_detections, extracts["runway_actuals"])
        .transform(fill_stand_times)
        .transform(repair_direction_flags)
        .withColumn(c.TOTAL_TAXI_TIME, seconds_between(c.LANDING, c.PARKING))
    )


def apply_detections(flights: DataFrame, actuals: DataFrame) -> DataFrame:
    """Override runways and runway times with the first detection matching each flight's direction.

    The movement-area time is then recomputed for every flight, in whole seconds.
    """
    detection_struct = f"struct(detection_id, {', '.join(DETECTED_COLUMNS)})"
    direction_filters = {
        "landing": f"{c.RUNWAY} IS NOT NULL AND {c.DEPARTURE_RUNWAY} IS NULL",
        "takeoff": f"{c.RUNWAY} IS NULL AND {c.DEPARTURE_RUNWAY} IS NOT NULL",
        "round_trip": f"{c.RUNWAY} IS NOT NULL AND {c.DEPARTURE_RUNWAY} IS NOT NULL",
    }
    # Pivot to one column per direction so the join key is just airport and flight. Deduplication
    # already partitioned the wide flight rows on that key, so they are not shuffled again.
    first_detections_df = actuals.groupBy(c.VISIT_KEY).agg(
        *(
            F.expr(f"min({detection_struct}) FILTER (WHERE {condition}) AS {direction}")
            for direction, condition in direction_filters.items()
        )
    )
    match_expr = "CASE WHEN NOT isdeparture THEN landing WHEN isarrival THEN round_trip ELSE takeoff END"
    return (
        flights.join(first_detections_df, c.VISIT_KEY, "left")
        .withColumn("detected", F.expr(match_expr))
        .withColumns(
            {name: F.coalesce(f"detected.{name}", name) for name in DETECTED_COLUMNS}
        )
        .withColumn("detection_id", F.col("detected.detection_id"))
        .withColumn(c.AMA_TAXI_TIME, whole_seconds_between(c.LANDING, c.RAMP_ENTRY))
        .drop("detected", *direction_filters)
    )


def fill_stand_times(flights: DataFrame) -> DataFrame:
    """Fill null parking and pushback times from airline data. Ramp time is not recomputed."""
    return flights.withColumns(
        {
            c.PARKING: F.coalesce(c.PARKING, c.AIRLINE_PARKING),
            c.PUSHBACK: F.coalesce(c.PUSHBACK, c.AIRLINE_PUSHBACK),
        }
    )


def repair_direction_flags(flights: DataFrame) -> DataFrame:
    """Clear a direction flag if all its timestamps are null, e.g. a round trip seen at one end."""
    return flights.withColumns(
        {
            flag: F.expr(f"{flag} AND coalesce({', '.join(time_cols)}) IS NOT NULL")
            for flag, time_cols in (
                ("isarrival", c.ARRIVAL_TIMES),
                ("isdeparture", c.DEPARTURE_TIMES),
            )
        }
    )


def with_undelayed_times(
    reconciled_df: DataFrame, undelayed_df: DataFrame
) -> DataFrame:
    """Left join `undelayed_gufi` and the undelayed times from the first matching summary."""
    renamed_df = undelayed_df.withColumnsRenamed(
        {
            c.FLIGHT_ID: "undelayed_gufi",
            "isarrival": "isarrival_orig",
            "isdeparture": "isdeparture_orig",
        }
    )
    deduped_df = first_per_key(renamed_df, UNDELAYED_JOIN_KEYS, "summary_id").drop(
        "summary_id"
    )
    return left_join_null_safe(reconciled_df, deduped_df, UNDELAYED_JOIN_KEYS)
