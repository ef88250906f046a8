"""Per-airport job configuration: time windows and other settings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rampside.columns import AIRPORT, RUNWAY, STAND
from rampside.functions.times import timestamp_literal
from rampside.functions.values import typed_literal, map_lookup
from rampside.sources import schemas

# Settings are embedded in query plans as literals, so the number of airports must stay small.
MAX_AIRPORTS = 1000

# Margins for including speed reports and airline messages outside an airport's window.
REPORT_MARGIN = timedelta(hours=1)
MESSAGE_LOOKBACK = timedelta(days=1)
NO_MARGIN = timedelta(0)

# Airport code -> core feature column -> values excluded from model scoring.
Exclusions = Mapping[str, Mapping[str, Sequence[str]]]
_EXCLUSION_FIELDS = {RUNWAY: "excluded_runways", STAND: "excluded_stands"}


@dataclass(frozen=True)
class Airport:
    """Settings for one airport. Timestamps are naive UTC; window bounds are inclusive."""

    airport_icao: str
    start_time: datetime
    end_time: datetime
    test_set_start_time: datetime | None = None
    surface_surveillance_available: bool = True
    excluded_runways: tuple[str, ...] = ()
    validate_start_time: datetime | None = None
    validate_end_time: datetime | None = None
    excluded_stands: tuple[str, ...] = ()

    @property
    def short_code(self) -> str:
        """The IATA code that runway detections are keyed by."""
        return self.airport_icao[1:4]


class Airports:
    """A bounded set of airports whose settings are available as column expressions.

    Settings are inlined as literals rather than joined, so airport and time predicates are pushed
    down to the Parquet or JDBC scan and the same expressions work on streaming DataFrames.
    """

    def __init__(self, airports: Iterable[Airport]):
        self._airports = sorted(airports, key=lambda airport: airport.airport_icao)
        self.codes = [airport.airport_icao for airport in self._airports]
        if len(self.codes) > MAX_AIRPORTS:
            raise ValueError(f"a job can run for at most {MAX_AIRPORTS} airports")
        if len(set(self.codes)) < len(self.codes):
            raise ValueError("an airport is listed more than once")

    @classmethod
    def from_table(cls, df: DataFrame) -> Airports:
        """Load the airports table. An oversized table fails without being collected in full."""
        runways = F.coalesce(
            F.array_distinct(F.array_compact("excluded_runways")), F.array()
        )
        settings_df = df.withColumn("excluded_runways", runways)
        columns = [field.name for field in fields(Airport) if field.name in df.columns]
        rows = settings_df.select(columns).take(MAX_AIRPORTS + 1)
        return cls(
            Airport(**row.asDict() | {"excluded_runways": tuple(row.excluded_runways)})
            for row in rows
        )

    def __iter__(self) -> Iterator[Airport]:
        return iter(self._airports)

    def only(self, codes: Iterable[str]) -> Airports:
        """Select airports by ICAO code, raising `ValueError` for unknown codes."""
        requested = set(codes)
        if unknown := requested.difference(self.codes):
            raise ValueError(
                f"unknown airports {sorted(unknown)}; choose from {self.codes}"
            )
        return Airports(
            airport for airport in self if airport.airport_icao in requested
        )

    def with_window(self, start: datetime | None, end: datetime | None) -> Airports:
        """Return a copy with the given window bounds. `None` leaves a bound unchanged."""
        return Airports(
            replace(a, start_time=start or a.start_time, end_time=end or a.end_time)
            for a in self
        )

    def excluding(self, exclusions: Exclusions) -> Airports:
        """Return a copy with additional runways or stands excluded from model scoring."""
        self.only(exclusions)

        def merge_exclusions(airport: Airport) -> Airport:
            for column, values in exclusions.get(airport.airport_icao, {}).items():
                if column not in _EXCLUSION_FIELDS:
                    raise ValueError(f"only {list(_EXCLUSION_FIELDS)} can be excluded")
                field_name = _EXCLUSION_FIELDS[column]
                merged = tuple(dict.fromkeys([*getattr(airport, field_name), *values]))
                airport = replace(airport, **{field_name: merged})
            return airport

        return Airports(map(merge_exclusions, self))

    def exclusions(self) -> Exclusions:
        """Return the excluded runways and stands for each airport."""
        return {
            a.airport_icao: {
                column: getattr(a, name) for column, name in _EXCLUSION_FIELDS.items()
            }
            for a in self
        }

    def holding_out(self, period: timedelta) -> Airports:
        """Return a copy that holds out the last `period` of each window as the test set."""
        return Airports(
            replace(a, test_set_start_time=a.end_time - period) for a in self
        )

    def for_validation(self) -> Airports:
        """Return airports with a validation window, using it as both their window and test set."""
        return Airports(
            replace(
                airport,
                start_time=airport.validate_start_time,
                end_time=airport.validate_end_time,
                test_set_start_time=airport.validate_start_time,
            )
            for airport in self
            if airport.validate_start_time and airport.validate_end_time
        )

    def span(
        self, before: timedelta = NO_MARGIN, after: timedelta = NO_MARGIN
    ) -> tuple[datetime, datetime]:
        """Return the smallest time range covering all windows and their margins."""
        return (
            min(
                (airport.start_time - before for airport in self), default=datetime.max
            ),
            max((airport.end_time + after for airport in self), default=datetime.min),
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per airport, so reports can include airports without data."""
        codes = F.explode(typed_literal(self.codes, "array<string>"))
        return spark.range(0, 1, numPartitions=1).select(codes.alias(AIRPORT))

    def includes(self, airport_col: str = AIRPORT) -> Column:
        """Check whether `airport_col` holds the code of one of these airports."""
        return F.col(airport_col).isin(self.codes)

    def setting(self, name: str, airport_col: str = AIRPORT) -> Column:
        """Look up a setting for the airport in `airport_col`; null for unknown airports."""
        values = {airport.airport_icao: getattr(airport, name) for airport in self}
        return map_lookup(
            values, airport_col, schemas.AIRPORTS[name].dataType.simpleString()
        )

    def in_window(self, time_col: str, airport_col: str = AIRPORT) -> Column:
        """Check whether `time_col` falls within the window of the airport in `airport_col`."""
        return F.col(time_col).between(
            self.setting("start_time", airport_col),
            self.setting("end_time", airport_col),
        )

    def in_span(
        self, time_col: str, before: timedelta = NO_MARGIN, after: timedelta = NO_MARGIN
    ) -> Column:
        """Build a coarse `in_window` filter over all airports that allows predicate pushdown."""
        start, end = self.span(before, after)
        return F.col(time_col).between(timestamp_literal(start), timestamp_literal(end))
