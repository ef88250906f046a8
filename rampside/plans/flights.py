"""Shared transformations of the raw flights table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions.times import seconds_between
from rampside.functions.values import any_of, empty_to_null
from rampside.operators.dedupe import first_per_key
from rampside.sources.tables import Tables
from rampside.sources.workspace import materialize

# Sources for a flight's stand, spot and runway, in descending priority.
SOURCE_PRIORITY = {
    "stand": ("actual", "user", "airline"),
    "spot": ("actual", "user", "airline"),
    "runway": ("actual", "user", "assigned", "airline"),
}

CATEGORICAL_COLUMNS = (c.RUNWAY, c.STAND, "carrier", "aircraft_type")


def resolve_resources(flights: DataFrame) -> DataFrame:
    """Coalesce arrival and departure stand, spot and runway into `*_actual` by source priority."""
    return flights.withColumns(
        {
            f"{direction}_{resource}_actual": empty_to_null(
                F.coalesce(*(f"{direction}_{resource}_{source}" for source in sources))
            )
            for direction in ("arrival", "departure")
            for resource, sources in SOURCE_PRIORITY.items()
        }
    )


def leg_durations() -> dict[str, Column]:
    """Return expressions for movement-area and ramp taxi-in seconds, keyed by column name."""
    return {
        c.AMA_TAXI_TIME: seconds_between(c.LANDING, c.RAMP_ENTRY),
        c.RAMP_TAXI_TIME: seconds_between(c.RAMP_ENTRY, c.PARKING),
    }


def get_airport_visits(flights: DataFrame, airports: Airports) -> DataFrame:
    """Explode each flight into one row per origin or destination in `airports`.

    A round trip produces a single row with both `isarrival` and `isdeparture` set.
    """
    airport_icao = F.explode(F.array_distinct(F.array(c.DESTINATION, c.ORIGIN)))
    flags = {
        "isarrival": F.equal_null(c.DESTINATION, c.AIRPORT),
        "isdeparture": F.equal_null(c.ORIGIN, c.AIRPORT),
    }
    return (
        flights.withColumn(c.AIRPORT, airport_icao)
        .filter(airports.includes())
        .withColumns(flags)
    )


def get_visits_in_window(flights: DataFrame, airports: Airports) -> DataFrame:
    """Return `get_airport_visits` rows with a takeoff or arrival milestone in the airport's window.

    `first_seen` is the earliest matching timestamp.
    """
    departs_in_span = airports.includes(c.ORIGIN) & airports.in_span(c.TAKEOFF)
    arrives_in_span = airports.includes(c.DESTINATION) & any_of(
        map(airports.in_span, c.ARRIVAL_TIMES)
    )
    milestones = [
        ("isdeparture", c.TAKEOFF),
        *(("isarrival", time_col) for time_col in c.ARRIVAL_TIMES),
    ]
    times_in_window = [
        F.expr(
            f"if({flag_col} AND {time_col} BETWEEN start_time AND end_time, {time_col}, NULL)"
        )
        for flag_col, time_col in milestones
    ]
    window_bounds = {
        name: airports.setting(name) for name in ("start_time", "end_time")
    }
    return (
        get_airport_visits(flights.filter(departs_in_span | arrives_in_span), airports)
        .withColumns(window_bounds)
        .withColumn("first_seen", F.least(*times_in_window))
        .filter("first_seen IS NOT NULL")
        .drop(*window_bounds)
    )


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate by flight ID, keeping the first loaded row."""
    return first_per_key(flights, [c.FLIGHT_ID], "row_id")


def filter_by_destination(flights: DataFrame, airports: Airports) -> DataFrame:
    """Filter to flights with a destination in `airports` and copy it to `airport_icao`."""
    arrivals = flights.filter(airports.includes(c.DESTINATION))
    return arrivals.withColumn(c.AIRPORT, F.col(c.DESTINATION))


def load_recorded_arrivals(tables: Tables) -> DataFrame:
    """Load the first record of every historical arrival, using only the flights table.

    Adds the leg durations (`ama`, `ramp`) and total taxi time (`total`) in seconds, and
    `is_training`, which is true when the landing falls within the airport's time window.
    """
    derived_columns = {
        **{name: empty_to_null(name) for name in CATEGORICAL_COLUMNS},
        "ama": seconds_between(c.LANDING, c.RAMP_ENTRY),
        "ramp": seconds_between(c.RAMP_ENTRY, c.PARKING),
        "total": seconds_between(c.LANDING, c.PARKING),
        "is_training": F.coalesce(tables.airports.in_window(c.LANDING), F.lit(False)),
    }
    arrivals = filter_by_destination(
        deduplicate_flights(tables["flights"]), tables.airports
    )
    return arrivals.select(
        *c.AIRPORT_FLIGHT_KEY, *CATEGORICAL_COLUMNS, *c.ARRIVAL_TIMES
    ).withColumns(derived_columns)


def ramp_arrivals(tables: Tables, *columns: str) -> DataFrame:
    """Materialize recorded arrivals with a positive ramp time for reuse in fitting and scoring."""
    arrivals = load_recorded_arrivals(tables).filter("ramp > 0")
    return materialize(
        arrivals.select(*c.AIRPORT_FLIGHT_KEY, "is_training", "ramp", *columns)
    )


def unpivot_legs(arrivals: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot `load_recorded_arrivals` output to one row per `leg` with positive `seconds`."""
    return arrivals.unpivot(list(id_columns), ["ama", "ramp"], "leg", "seconds").filter(
        "seconds > 0"
    )
