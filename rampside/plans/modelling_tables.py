"""Modelling table definitions: columns, filters and train/test split."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions.times import timestamp_literal
from rampside.operators.funnel import FilterFunnel
from rampside.operators.sampling import uniform_hash
from rampside.plans.congestion import (
    MOVEMENT_COLUMNS,
    with_gate_occupancy,
    with_surface_counts,
)
from rampside.plans.extracts import Extracts
from rampside.plans.reconcile import reconcile, with_undelayed_times
from rampside.plans.speeds import THRESHOLD_KNOTS
from rampside.session import run_concurrently
from rampside.sources.workspace import materialize

MAX_TAXI_SECONDS = 3600

_KEY_AND_LOCATION_COLUMNS = (*c.AIRPORT_FLIGHT_KEY, c.RUNWAY, c.STAND)
_DURATION_COLUMNS = (c.RAMP_TAXI_TIME, c.AMA_TAXI_TIME, c.TOTAL_TAXI_TIME)
_AIRLINE_ESTIMATE_COLUMNS = (
    f"{c.AIRLINE_LANDING}_at_landing",
    f"{c.AIRLINE_PARKING}_at_landing",
    "airline_taxi_seconds",
)
_SCHEDULED_ESTIMATE_COLUMNS = (
    "airline_on_time",
    "airline_in_time",
    "scheduled_taxi_seconds",
)


@dataclass(frozen=True)
class PreparationConfig:
    """Configuration for preparing a modelling table."""

    test_share: float = 0.2
    seed: int = 1234
    # Overrides `test_set_start_time` for all airports.
    cutoff: datetime | None = None
    # Minimum fraction of fast position reports for an arrival to count as unimpeded.
    unimpeded_fraction: float = 1.0
    # Minimum speed for a position report to count as fast.
    threshold_knots: float = THRESHOLD_KNOTS

    def to_json(self) -> str:
        """Serialize the config to JSON so it can be stored alongside its outputs."""
        return json.dumps(asdict(self), default=datetime.isoformat)

    @classmethod
    def from_json(cls, text: str) -> PreparationConfig:
        """Deserialize a config produced by `to_json`."""
        config = cls(**json.loads(text))
        return replace(
            config, cutoff=config.cutoff and datetime.fromisoformat(config.cutoff)
        )

    def test_start(self, airports: Airports) -> Column:
        """Return the landing time at which an airport's test set starts, or null for a random split."""
        return (
            timestamp_literal(self.cutoff)
            if self.cutoff
            else airports.setting("test_set_start_time")
        )

    def split_group(self, airports: Airports) -> Column:
        """Assign 'train' or 'test' by landing time if the airport has a cutoff, else at random.

        The random split hashes the flight ID, so assignments are stable across tables and runs.
        """
        cutoff = self.test_start(airports)
        in_test_sample = uniform_hash(c.FLIGHT_ID, self.seed) < self.test_share
        is_test = F.when(F.isnull(cutoff), in_test_sample).otherwise(
            F.col(c.LANDING) >= cutoff
        )
        return F.when(is_test, "test").otherwise("train")


PreparationStep = Callable[[Extracts, PreparationConfig], DataFrame]


@dataclass(frozen=True)
class PreparedTableSpec:
    """Table definition: an input step (`candidates`), row filters (`funnel`) and output `columns`.

    `figures` maps metric names to SQL aggregates over the candidate rows, reported on each run.
    """

    name: str
    candidates: PreparationStep
    columns: Sequence[str]
    funnel: FilterFunnel = field(default_factory=FilterFunnel)
    figures: Mapping[str, str] = field(default_factory=dict)

    def needed(self, candidates: DataFrame) -> DataFrame:
        """Prune `candidates` to the columns used by the output, filters and metrics."""
        sql_tokens = re.findall(
            r"\w+", " ".join([self.funnel.condition, *self.figures.values()])
        )
        referenced_names = {*self.columns, *sql_tokens}
        return candidates.select(
            sorted(referenced_names.intersection(candidates.columns))
        )

    def keep(self, candidates: DataFrame) -> DataFrame:
        """Apply the funnel's filters to `candidates` and select the output columns."""
        return candidates.filter(self.funnel.condition).select(*self.columns)

    def build(
        self, extracts: Extracts, options: PreparationConfig = PreparationConfig()
    ) -> DataFrame:
        """Build the table without saving it or reporting metrics."""
        return self.keep(self.candidates(extracts, options))


class SharedExtracts:
    """Extracts wrapper that caches steps shared by several `tables` so each runs only once."""

    def __init__(self, extracts: Extracts, tables: Sequence[PreparedTableSpec]):
        self.spark = extracts.spark
        self.airports = extracts.airports
        self._extracts = extracts
        self._tables = tables
        self._stored: dict[tuple[PreparationStep, PreparationConfig], DataFrame] = {}
        self._storing = Lock()

    def __getitem__(self, name: str) -> DataFrame:
        return self._extracts[name]

    def result_of(self, step: PreparationStep, options: PreparationConfig) -> DataFrame:
        """Return the step's output pruned to the required columns, materializing it on first use."""
        with self._storing:
            if (step, options) not in self._stored:
                df = step(self._extracts, options)
                required_columns = (
                    name for table in self._tables for name in table.needed(df).columns
                )
                self._stored[step, options] = materialize(
                    df.select(*dict.fromkeys(required_columns))
                )
        return self._stored[step, options]


def _memoize_step(step: PreparationStep) -> PreparationStep:
    """Memoize `step` across all tables built from the same `SharedExtracts`."""

    @wraps(step)
    def wrapper(extracts: Extracts, options: PreparationConfig) -> DataFrame:
        if isinstance(extracts, SharedExtracts):
            return extracts.result_of(step, options)
        return step(extracts, options)

    return wrapper


def labelled_flights(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    """Return reconciled flights with their train/test split assignment."""
    return reconcile(extracts).withColumn(
        c.SPLIT, options.split_group(extracts.airports)
    )


def flights_with_speeds(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    """Return `labelled_flights` with the speed fraction, which is null for untracked flights."""
    return _with_speeds(
        labelled_flights(extracts, options), extracts["speed_fraction"], options
    )


def _with_speeds(
    flights: DataFrame, speeds: DataFrame, options: PreparationConfig
) -> DataFrame:
    flights = flights.join(speeds, c.VISIT_KEY, "left")
    return flights.withColumn(
        c.UNIMPEDED, F.col(c.SPEED_FRACTION) >= options.unimpeded_fraction
    )


@_memoize_step
def flights_in_traffic(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    """Return `labelled_flights` with each arrival's traffic counts and gate occupancy at landing."""
    passthrough_columns = (
        c.RUNWAY,
        "carrier",
        "aircraft_type",
        *_DURATION_COLUMNS,
        c.SPLIT,
    )
    movements = materialize(
        labelled_flights(extracts, options).select(
            *MOVEMENT_COLUMNS, *passthrough_columns
        )
    )
    landings = movements.filter("isarrival")
    arrivals = with_gate_occupancy(landings, movements)
    arrivals = with_surface_counts(arrivals, movements, landings=landings)
    return arrivals.unionByName(
        movements.filter("NOT isarrival"), allowMissingColumns=True
    )


@_memoize_step
def _build_common_rows(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    return with_undelayed_times(
        labelled_flights(extracts, options), extracts["undelayed_times"]
    )


def _build_unimpeded_ama_rows(
    extracts: Extracts, options: PreparationConfig
) -> DataFrame:
    if isinstance(extracts, SharedExtracts):
        flights, speeds = run_concurrently(
            extracts.spark,
            lambda: _build_common_rows(extracts, options),
            lambda: materialize(extracts["speed_fraction"]),
        )
        return _with_speeds(flights, speeds, options)
    # When building this table alone, join the speeds first to avoid a shuffle.
    return with_undelayed_times(
        flights_with_speeds(extracts, options), extracts["undelayed_times"]
    )


def _build_total_taxi_rows(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    is_from_airline = F.isnull(f"{c.PARKING}_orig")
    return flights_with_speeds(extracts, options).withColumn(
        "parking_from_airline", is_from_airline
    )


def _build_impeded_rows(extracts: Extracts, options: PreparationConfig) -> DataFrame:
    flights, airline_estimates, scheduled_estimates = run_concurrently(
        extracts.spark,
        lambda: flights_in_traffic(extracts, options),
        lambda: extracts["airline_estimate"].select(
            *c.VISIT_KEY, *_AIRLINE_ESTIMATE_COLUMNS
        ),
        lambda: extracts["scheduled_estimate"].select(
            *c.VISIT_KEY, *_SCHEDULED_ESTIMATE_COLUMNS
        ),
    )
    return flights.join(airline_estimates, c.VISIT_KEY, "left").join(
        scheduled_estimates, c.VISIT_KEY, "left"
    )


def all_not_null(*names: str) -> str:
    """Build a SQL predicate that checks all the given columns are non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in names)


def is_plausible_duration(duration_col: str) -> str:
    """Build a SQL predicate that checks a taxi time is positive and under an hour."""
    return f"{duration_col} > 0 AND {duration_col} < {MAX_TAXI_SECONDS}"


def percent_expr(part: str, whole: str = "true") -> str:
    """Build a SQL aggregate for the percentage of rows matching `whole` that also match `part`.

    The result is null if no rows match `whole`.
    """
    return f"try_divide(100 * count_if(({whole}) AND ({part})), count_if({whole}))"


def build_impeded_funnel(features: Sequence[str]) -> FilterFunnel:
    """Build a funnel for arrivals with positive leg times and non-null stand, runway and `features`."""
    not_null_predicate = all_not_null(*dict.fromkeys([c.STAND, c.RUNWAY, *features]))
    return ARRIVALS.then(
        complete=f"{not_null_predicate} AND {c.AMA_TAXI_TIME} > 0 AND {c.RAMP_TAXI_TIME} > 0"
    )


ARRIVALS = FilterFunnel(arrivals="isarrival")
LOCATED_ARRIVALS = ARRIVALS.then(
    times=all_not_null(*c.ARRIVAL_TIMES),
    stand=all_not_null(c.STAND),
    runway=all_not_null(c.RUNWAY),
)
TIMED_IN_AMA = LOCATED_ARRIVALS.then(ama_time=is_plausible_duration(c.AMA_TAXI_TIME))
TRACKED_IN_AMA = TIMED_IN_AMA.then(speed=all_not_null(c.SPEED_FRACTION))

RECONCILED = PreparedTableSpec(
    name="reconciled",
    candidates=labelled_flights,
    columns=(
        *c.AIRPORT_FLIGHT_KEY,
        "row_id",
        "detection_id",
        "carrier",
        "aircraft_type",
        "isarrival",
        "isdeparture",
        c.RUNWAY,
        c.STAND,
        c.DEPARTURE_RUNWAY,
        c.DEPARTURE_STAND,
        *c.ARRIVAL_TIMES,
        c.TAKEOFF,
        c.RAMP_EXIT,
        c.PUSHBACK,
        f"{c.PARKING}_orig",
        f"{c.PUSHBACK}_orig",
        *_DURATION_COLUMNS,
    ),
    figures={
        "percent_detected": percent_expr(all_not_null("detection_id")),
        "arrival_flags_cleared": "count_if(isarrival_orig AND NOT isarrival)",
        "departure_flags_cleared": "count_if(isdeparture_orig AND NOT isdeparture)",
    },
)

COMMON = PreparedTableSpec(
    name="common",
    candidates=_build_common_rows,
    columns=(
        *c.AIRPORT_FLIGHT_KEY,
        "carrier",
        "isarrival",
        "isdeparture",
        c.RUNWAY,
        c.STAND,
        *c.ARRIVAL_TIMES,
        *_DURATION_COLUMNS,
        "undelayed_gufi",
        *c.UNDELAYED_TIMES,
        c.SPLIT,
    ),
    figures={
        **RECONCILED.figures,
        "percent_undelayed": percent_expr(all_not_null("undelayed_gufi")),
    },
)

UNIMPEDED_RAMP = PreparedTableSpec(
    name="unimpeded_ramp",
    candidates=_build_common_rows,
    funnel=LOCATED_ARRIVALS.then(ramp_time=f"{c.RAMP_TAXI_TIME} > 0"),
    columns=(
        *_KEY_AND_LOCATION_COLUMNS,
        "carrier",
        c.LANDING,
        c.RAMP_TAXI_TIME,
        c.UNDELAYED_RAMP,
        c.SPLIT,
    ),
    figures=COMMON.figures,
)

UNIMPEDED_AMA = PreparedTableSpec(
    name="unimpeded_ama",
    candidates=_build_unimpeded_ama_rows,
    funnel=TRACKED_IN_AMA,
    columns=(
        *_KEY_AND_LOCATION_COLUMNS,
        "carrier",
        c.LANDING,
        c.AMA_TAXI_TIME,
        c.UNDELAYED_AMA,
        c.SPEED_FRACTION,
        c.UNIMPEDED,
        c.SPLIT,
    ),
    figures={
        **COMMON.figures,
        "percent_with_speed": percent_expr(
            all_not_null(c.SPEED_FRACTION), TIMED_IN_AMA.condition
        ),
        "percent_unimpeded": percent_expr(c.UNIMPEDED, TRACKED_IN_AMA.condition),
    },
)

IN_TRAFFIC = PreparedTableSpec(
    name="in_traffic",
    candidates=flights_in_traffic,
    funnel=build_impeded_funnel(["carrier", "aircraft_type"]),
    columns=(
        *_KEY_AND_LOCATION_COLUMNS,
        "carrier",
        "aircraft_type",
        c.LANDING,
        *_DURATION_COLUMNS,
        *c.TRAFFIC_COUNTS,
        c.GATE_OCCUPIED,
        c.SPLIT,
    ),
)

IMPEDED = replace(
    IN_TRAFFIC,
    name="impeded",
    candidates=_build_impeded_rows,
    columns=(
        *IN_TRAFFIC.columns[:-1],
        *_AIRLINE_ESTIMATE_COLUMNS,
        *_SCHEDULED_ESTIMATE_COLUMNS,
        c.SPLIT,
    ),
)

TOTAL_TAXI = PreparedTableSpec(
    name="total_taxi",
    candidates=_build_total_taxi_rows,
    funnel=LOCATED_ARRIVALS.then(total_time=is_plausible_duration(c.TOTAL_TAXI_TIME)),
    columns=(
        *_KEY_AND_LOCATION_COLUMNS,
        *_DURATION_COLUMNS,
        "parking_from_airline",
        c.SPEED_FRACTION,
    ),
)

MODELLING_TABLES = {
    table.name: table for table in (UNIMPEDED_RAMP, UNIMPEDED_AMA, IMPEDED)
}
PREPARED_TABLES = MODELLING_TABLES | {
    t.name: t for t in (RECONCILED, COMMON, TOTAL_TAXI)
}
# No model uses the airline estimates, so jobs that only fit or score omit them.
FEATURE_TABLES = MODELLING_TABLES | {
    IMPEDED.name: replace(IN_TRAFFIC, name=IMPEDED.name)
}
