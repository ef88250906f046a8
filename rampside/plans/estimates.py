"""Selection of each flight's taxi time estimates from airline messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import MESSAGE_LOOKBACK, Airports
from rampside.functions.times import interval_literal, seconds_between
from rampside.functions.values import empty_to_null
from rampside.operators.dedupe import first_per_key
from rampside.operators.joins import asof_join, find_hot_keys, salted_join
from rampside.plans.flights import filter_by_destination


def estimated_taxi_seconds() -> Column:
    """Return a message's estimated time from landing to parking, in seconds."""
    return seconds_between(c.AIRLINE_LANDING, c.AIRLINE_PARKING)


def join_latest_message_before(
    probes: DataFrame,
    messages: DataFrame,
    asof_col: str = c.LANDING,
    probe_keys: Sequence[str] = (c.FLIGHT_ID,),
    condition: Column | None = None,
    hot: list[str] | None = None,
) -> DataFrame:
    """Join each row to its flight's latest message recorded before `asof_col`, complete or not."""
    return asof_join(
        probes,
        messages.drop("message_type"),
        on=c.FLIGHT_ID,
        probe_keys=probe_keys,
        instant=asof_col,
        event_time="record_timestamp",
        tie_break="message_id",
        condition=condition,
        hot=hot,
    )


def get_first_usable_messages(
    messages: DataFrame, keys: Sequence[str] = (c.FLIGHT_ID,)
) -> DataFrame:
    """Return each flight's earliest sent message that has an estimated parking time."""
    usable = messages.filter(
        f"source_timestamp IS NOT NULL AND {c.AIRLINE_PARKING} IS NOT NULL"
    )
    return first_per_key(usable, keys, "source_timestamp", "message_id")


def airline_estimate(
    flights: DataFrame,
    messages: DataFrame,
    airports: Airports,
    hot: list[str] | None = None,
) -> DataFrame:
    """Return the latest pre-landing estimate for each arrival that lands in the window.

    Duplicate flight records may have different landing times. To avoid joining every record to
    every message, the message is selected as of the latest landing time, then reported with the
    first-loaded record whose landing it precedes.
    """
    landings = _get_landings_in_window(flights, airports).select(
        *c.AIRPORT_FLIGHT_KEY, "row_id", c.LANDING
    )
    latest_landings = landings.groupBy(c.VISIT_KEY).agg(
        F.expr(f"max({c.LANDING}) AS last_landing")
    )
    latest_messages = join_latest_message_before(
        latest_landings,
        _filter_messages_in_span(messages, airports),
        "last_landing",
        c.VISIT_KEY,
        _in_message_window(airports),
        hot,
    )
    matched = salted_join(landings, latest_messages, c.VISIT_KEY)
    matched = matched.filter(f"record_timestamp < {c.LANDING}")
    return first_per_key(matched, c.VISIT_KEY, "row_id").select(
        *c.AIRPORT_FLIGHT_KEY,
        "message_id",
        c.LANDING,
        "source_timestamp",
        F.col(c.AIRLINE_LANDING).alias(f"{c.AIRLINE_LANDING}_at_landing"),
        F.col(c.AIRLINE_PARKING).alias(f"{c.AIRLINE_PARKING}_at_landing"),
        estimated_taxi_seconds().alias("airline_taxi_seconds"),
    )


def scheduled_estimate(
    flights: DataFrame,
    messages: DataFrame,
    airports: Airports,
    hot: list[str] | None = None,
) -> DataFrame:
    """Return each in-window arrival's first usable estimate that predicts an in-window landing."""
    arrivals = _get_landings_in_window(flights, airports).select(c.VISIT_KEY).distinct()
    candidates = _filter_messages_in_span(messages, airports).filter(
        airports.in_span(c.AIRLINE_LANDING)
    )
    matched = salted_join(
        candidates.drop("record_timestamp"), arrivals, [c.FLIGHT_ID], hot=hot
    )
    matched = matched.filter(
        _in_message_window(airports) & airports.in_window(c.AIRLINE_LANDING)
    )
    return get_first_usable_messages(matched, c.VISIT_KEY).select(
        *c.AIRPORT_FLIGHT_KEY,
        "message_id",
        empty_to_null("message_type").alias("message_type"),
        "source_timestamp",
        F.col(c.AIRLINE_LANDING).alias("airline_on_time"),
        F.col(c.AIRLINE_PARKING).alias("airline_in_time"),
        estimated_taxi_seconds().alias("scheduled_taxi_seconds"),
    )


def find_hot_flights(messages: DataFrame, airports: Airports) -> list[str]:
    """Find flights with skewed message counts in the windows, used as `hot` by both estimates."""
    return find_hot_keys(_filter_messages_in_span(messages, airports), c.FLIGHT_ID)


def _get_landings_in_window(flights: DataFrame, airports: Airports) -> DataFrame:
    arrivals = filter_by_destination(
        flights.filter(airports.in_span(c.LANDING)), airports
    )
    return arrivals.filter(airports.in_window(c.LANDING))


def _filter_messages_in_span(messages: DataFrame, airports: Airports) -> DataFrame:
    return messages.filter(
        airports.in_span("source_timestamp", before=MESSAGE_LOOKBACK)
    )


def _in_message_window(airports: Airports) -> Column:
    window_start = airports.setting("start_time") - interval_literal(MESSAGE_LOOKBACK)
    return F.col("source_timestamp").between(window_start, airports.setting("end_time"))
