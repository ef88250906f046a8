"""The six per-airport extracts used to build all modelling tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce
from threading import Lock
from typing import Protocol, TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside import columns as c
from rampside.airports import Airports
from rampside.functions.values import map_lookup, normalize_missing
from rampside.plans.estimates import (
    airline_estimate,
    find_hot_flights,
    scheduled_estimate,
)
from rampside.plans.flights import (
    leg_durations,
    resolve_resources,
    get_visits_in_window,
)
from rampside.plans.speeds import THRESHOLD_KNOTS, speed_fraction
from rampside.session import run_concurrently
from rampside.sources import files, schemas
from rampside.sources.partitioned import AirportTable
from rampside.sources.tables import AirportChoice, SourceTables, Tables
from rampside.sources.versions import VersionedTable
from rampside.sources.workspace import resolve_output_folder

EXTRACT_NAMES = tuple(schemas.EXTRACTS)
# The legacy surface system only covered some airports.
OPTIONAL_EXTRACTS = ("undelayed_times",)
SORTED_EXTRACTS = ("airline_estimate", "scheduled_estimate")

SURFACE_SUMMARY_COLUMNS = (
    c.AIRPORT,
    "summary_id",
    c.FLIGHT_ID,
    "isarrival",
    "isdeparture",
    c.TAKEOFF,
    c.PARKING,
    "flow_at_on",
    "metered_indicator",
    "actual_gate_hold",
    "associated_gate_conflict_gufi",
    "wake_turbulence_category",
)


def flight_summary(flights: DataFrame, airports: Airports) -> DataFrame:
    """Return each airport's arrivals and departures with resolved resources and leg durations."""
    visits = resolve_resources(get_visits_in_window(flights, airports)).withColumns(
        leg_durations()
    )
    return _select_and_normalize(visits, schemas.EXTRACTS["flight_summary"].names)


def runway_actuals(detections: DataFrame, airports: Airports) -> DataFrame:
    """Return the detected takeoffs and landings within each airport's time window.

    Landings require `points_on_runway` to be true at airports with surface surveillance and
    false at all other airports. This filter does not apply to takeoffs.
    """
    icao_by_short_code: dict[str, list[str]] = {}
    for airport in airports:
        icao_by_short_code.setdefault(airport.short_code, []).append(
            airport.airport_icao
        )
    origin = F.col(c.ORIGIN_IATA)
    destination = F.col(c.DESTINATION_IATA)
    candidates = detections.filter(
        (origin.isin(list(icao_by_short_code)) & airports.in_span(c.TAKEOFF))
        | (destination.isin(list(icao_by_short_code)) & airports.in_span(c.LANDING))
    )
    icao_arrays = (
        map_lookup(icao_by_short_code, iata, "array<string>")
        for iata in (origin, destination)
    )
    airport_icao = F.explode(
        F.array_union(*(F.coalesce(codes, F.array()) for codes in icao_arrays))
    )

    short_code = F.substring(c.AIRPORT, 2, 3)
    matches_surveillance = F.col("points_on_runway") == airports.setting(
        "surface_surveillance_available"
    )
    is_takeoff = (origin == short_code) & airports.in_window(c.TAKEOFF)
    is_landing = (
        (destination == short_code)
        & airports.in_window(c.LANDING)
        & matches_surveillance
    )
    actuals = candidates.withColumn(c.AIRPORT, airport_icao).filter(
        is_takeoff | is_landing
    )
    return _select_and_normalize(actuals, schemas.EXTRACTS["runway_actuals"].names)


def undelayed_times(summaries: DataFrame, airports: Airports) -> DataFrame:
    """Return the legacy surface system's undelayed taxi times and their flight join keys."""
    columns = schemas.EXTRACTS["undelayed_times"].names
    return _select_and_normalize(
        _filter_summaries_in_window(summaries, airports), columns
    )


def surface_summary(summaries: DataFrame, airports: Airports) -> DataFrame:
    """Return the legacy surface system's flow, metering, gate conflict and wake class data."""
    return _select_and_normalize(
        _filter_summaries_in_window(summaries, airports), SURFACE_SUMMARY_COLUMNS
    )


def _filter_summaries_in_window(summaries: DataFrame, airports: Airports) -> DataFrame:
    prefilter = airports.includes() & (
        airports.in_span(c.TAKEOFF) | airports.in_span(c.PARKING)
    )
    departed_in_window = F.col("isdeparture") & airports.in_window(c.TAKEOFF)
    parked_in_window = F.col("isarrival") & airports.in_window(c.PARKING)
    return summaries.filter(prefilter).filter(departed_in_window | parked_in_window)


def _select_and_normalize(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return normalize_missing(df.select(*names), keep=[c.FLIGHT_ID])


class Extracts(Protocol):
    """Source-agnostic interface for looking up extracts by name for a set of airports."""

    spark: SparkSession
    airports: Airports

    def __getitem__(self, name: str) -> DataFrame: ...


class LiveExtracts:
    """Extracts computed on demand from the source tables.

    `hot_flights` maps `positions` or `airline_messages` to that table's known hot keys (flight
    IDs with very high row counts). Providing them skips the table's skew detection scan.
    """

    def __init__(
        self,
        tables: Tables,
        threshold_knots: float = THRESHOLD_KNOTS,
        hot_flights: Mapping[str, list[str]] | None = None,
    ):
        self.spark = tables.spark
        self.airports = tables.airports
        self.tables = tables
        self.threshold_knots = threshold_knots
        self._hot = dict(hot_flights or {})
        self._probing = Lock()

    def __getitem__(self, name: str) -> DataFrame:
        tables, airports = self.tables, self.airports
        match name:
            case "flight_summary":
                return flight_summary(tables["flights"], airports)
            case "runway_actuals":
                return runway_actuals(tables["runway_detections"], airports)
            case "speed_fraction":
                sources = (tables["flights"], tables["positions"])
                hot_keys = self._hot.get("positions")
                return speed_fraction(
                    *sources, airports, self.threshold_knots, hot=hot_keys
                )
            case "undelayed_times":
                return undelayed_times(tables["undelayed_times"], airports)
            case "airline_estimate":
                return self._from_messages(airline_estimate)
            case "scheduled_estimate":
                return self._from_messages(scheduled_estimate)
        raise KeyError(name)

    def _from_messages(self, extract_fn: Callable[..., DataFrame]) -> DataFrame:
        """Build an airline message extract, caching the hot keys so both extracts share one scan."""
        table_name = "airline_messages"
        tables = self.tables
        with self._probing:
            if table_name not in self._hot:
                self._hot[table_name] = find_hot_flights(
                    tables[table_name], self.airports
                )
        return extract_fn(
            tables["flights"], tables[table_name], self.airports, self._hot[table_name]
        )


@dataclass(frozen=True)
class SavedExtracts:
    """Extracts stored in a folder, each as a table partitioned by airport.

    Speed extracts with a non-default threshold use separate tables to avoid mixing thresholds.
    """

    spark: SparkSession
    folder: str
    airports: Airports
    file_format: str = "parquet"
    threshold_knots: float = THRESHOLD_KNOTS

    def __getitem__(self, name: str) -> DataFrame:
        table = self._table(name)
        is_optional = name in OPTIONAL_EXTRACTS
        df = table.read_if_present(self.airports.codes) if is_optional else table.read()
        if self.file_format == "csv":
            # Flight IDs are never null, so a null read from CSV was originally an empty string.
            df = df.fillna({c.FLIGHT_ID: ""})
        return df.filter(self.airports.includes())

    def save(self, source: Extracts, names: Iterable[str] = EXTRACT_NAMES) -> None:
        """Write the extracts from `source`, overwriting only the selected airports' partitions."""
        names = list(dict.fromkeys(names))
        if unknown := [name for name in names if name not in EXTRACT_NAMES]:
            raise ValueError(f"unknown extracts {unknown}; choose from {EXTRACT_NAMES}")
        run_concurrently(
            self.spark, *(partial(self._save_one, source, name) for name in names)
        )

    def _save_one(self, source: Extracts, name: str) -> None:
        df = source[name]
        if name in SORTED_EXTRACTS:
            df = df.orderBy(c.AIRPORT_FLIGHT_KEY)
        self._table(name).replace(df, self.airports.codes)

    def _table(self, name: str) -> AirportTable:
        has_custom_threshold = (
            name == "speed_fraction" and self.threshold_knots != THRESHOLD_KNOTS
        )
        suffix = (
            f"_at_{float(self.threshold_knots)}_knots" if has_custom_threshold else ""
        )
        path = files.join(self.folder, f"{name}{suffix}.{self.file_format}")
        return AirportTable(self.spark, path, schemas.EXTRACTS[name], self.file_format)


@dataclass(frozen=True)
class VersionedExtracts:
    """Extracts versioned on every save. Reads use the `pinned` version if set, else the latest."""

    spark: SparkSession
    folder: str
    airports: Airports
    pinned: Mapping[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._table(name)
            .load(self.pinned.get(name))
            .filter(self.airports.includes())
        )

    def save(self, source: Extracts, name: str) -> int:
        """Save an extract from `source` as a new version and return the version number."""
        return self._table(name).save(source[name])

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, files.join(self.folder, name), schemas.EXTRACTS[name]
        )


def save_extracts(
    tables: Tables,
    output_dir: str | None,
    names: Iterable[str] = EXTRACT_NAMES,
    file_format: str = "parquet",
    threshold_knots: float = THRESHOLD_KNOTS,
) -> SavedExtracts:
    """Write the named extracts for the airports in `tables`, from file or database sources."""
    folder = resolve_output_folder(tables.spark, output_dir)
    extracts = SavedExtracts(
        tables.spark, folder, tables.airports, file_format, threshold_knots
    )
    extracts.save(LiveExtracts(tables, threshold_knots), names)
    return extracts


def describe_extracts(
    extracts: Extracts, names: Sequence[str] = EXTRACT_NAMES
) -> DataFrame:
    """Count rows and distinct flights per airport and extract."""
    labelled_dfs = (
        extracts[n].selectExpr(*c.AIRPORT_FLIGHT_KEY, f"'{n}' AS extract_name")
        for n in names
    )
    extract_name = F.explode(F.lit(list(names)))
    expected_groups = extracts.airports.frame(extracts.spark).withColumn(
        "extract_name", extract_name
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .unionByName(expected_groups, allowMissingColumns=True)
        .groupBy(c.AIRPORT, "extract_name")
        .agg(
            F.expr(f"count({c.FLIGHT_ID}) AS saved_rows"),
            F.expr(f"count(DISTINCT {c.FLIGHT_ID}) AS saved_flights"),
        )
    )


class ExtractOptions(TypedDict, total=False):
    """Output directory, airport and time window options; see `query_and_save`."""

    output_dir: str | None
    airports: AirportChoice
    start_time: datetime | None
    end_time: datetime | None


def query_and_save(
    spark: SparkSession,
    source_dir: str,
    names: Iterable[str] = EXTRACT_NAMES,
    *,
    output_dir: str | None = None,
    airports: AirportChoice = None,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
    file_format: str = "parquet",
    threshold_knots: float = THRESHOLD_KNOTS,
) -> SavedExtracts:
    """Save the named extracts for the selected airports, optionally overriding their time windows.

    Unknown airports and extract names are rejected before anything is written.
    """
    selected_airports = SourceTables(spark, source_dir, airports).airports.with_window(
        start_time, end_time
    )
    tables = SourceTables(spark, source_dir, selected_airports)
    return save_extracts(tables, output_dir, names, file_format, threshold_knots)


def _run_extract(
    spark: SparkSession, source_dir: str, name: str, **options
) -> DataFrame:
    return query_and_save(spark, source_dir, [name], **options)[name]


def extract_flight_summary(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save and return each airport's arrivals and departures."""
    return _run_extract(spark, source_dir, "flight_summary", **options)


def extract_runway_actuals(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save and return each airport's detected landings and takeoffs."""
    return _run_extract(spark, source_dir, "runway_actuals", **options)


def extract_speed_fraction(
    spark: SparkSession,
    source_dir: str,
    *,
    threshold_knots: float = THRESHOLD_KNOTS,
    **options: Unpack[ExtractOptions],
) -> DataFrame:
    """Save and return each arrival's fraction of position reports at or above `threshold_knots`."""
    return _run_extract(
        spark, source_dir, "speed_fraction", threshold_knots=threshold_knots, **options
    )


def extract_undelayed_times(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save and return the legacy surface system's undelayed taxi times."""
    return _run_extract(spark, source_dir, "undelayed_times", **options)


def extract_airline_estimate(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save and return the latest airline estimate before each landing."""
    return _run_extract(spark, source_dir, "airline_estimate", **options)


def extract_scheduled_estimate(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save and return each arrival's scheduled taxi time."""
    return _run_extract(spark, source_dir, "scheduled_estimate", **options)


def extract_surface_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the legacy surface system's wide summary of each flight in the time window."""
    tables = SourceTables(spark, source_dir)
    return surface_summary(tables["undelayed_times"], tables.airports)


def extract_all_and_save(
    spark: SparkSession, source_dir: str, **options: Unpack[ExtractOptions]
) -> DataFrame:
    """Save all six extracts as CSV and return their row and flight counts per airport."""
    return describe_extracts(
        query_and_save(spark, source_dir, file_format="csv", **options)
    )
