"""Resumable, chunked extraction of flights over a long time window."""

import json
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rampside import columns as c
from rampside.airports import Airport, Airports
from rampside.functions.times import (
    interval_literal,
    periods_between,
    timestamp_literal,
)
from rampside.functions.values import any_of, map_lookup
from rampside.plans.flights import get_visits_in_window
from rampside.sources import schemas
from rampside.sources.tables import SourceTables
from rampside.sources.versions import VersionedTable
from rampside.sources.workspace import resolve_output_folder

CHUNK_LENGTH = timedelta(days=5)

_CHUNK_KEYS = [c.AIRPORT, "chunk_index"]
_CHUNK_SCHEMA = (
    StructType(list(schemas.FLIGHTS))
    .add(c.AIRPORT, "string")
    .add("chunk_index", "integer")
)


@dataclass(frozen=True)
class ChunkedExtract:
    """A flight extract partitioned by airport and chunk. Each commit records its completed chunks.

    A row is assigned to a chunk by its earliest timestamp in the window, so it is written
    exactly once.
    """

    spark: SparkSession
    folder: str
    airports: Airports
    length: timedelta = CHUNK_LENGTH
    chunks_per_write: int = 8

    def __post_init__(self):
        if self.length <= timedelta(0):
            raise ValueError("chunks must have a positive length")

    def run(self, flights: DataFrame, stop_after: int | None = None) -> None:
        """Write all pending chunks, or only those in the next `stop_after` periods.

        A batch is committed only after its rows are written. An interrupted write is never read,
        and the next run rewrites its chunks.
        """
        pending = self.pending()
        periods = sorted({index for indexes in pending.values() for index in indexes})
        for batch in batched(periods[:stop_after], self.chunks_per_write):
            chunks = {
                code: [i for i in indexes if i in batch]
                for code, indexes in pending.items()
            }
            self._save(
                flights, {code: indexes for code, indexes in chunks.items() if indexes}
            )

    def pending(self) -> dict[str, list[int]]:
        """Return the indexes of the uncommitted chunks for each airport."""
        commits = [json.loads(note) for note in self._saves.notes().values()]
        pending = {}
        for airport in self.airports:
            airport_commits = [
                commit[airport.airport_icao]
                for commit in commits
                if airport.airport_icao in commit
            ]
            if airport_commits and airport_commits[0]["layout"] != self._layout(
                airport
            ):
                raise ValueError(
                    f"{self.folder} has {airport.airport_icao} as {airport_commits[0]['layout']}"
                )
            completed = {
                index for commit in airport_commits for index in commit["chunks"]
            }
            num_chunks = (airport.end_time - airport.start_time) // self.length + 1
            pending[airport.airport_icao] = [
                i for i in range(num_chunks) if i not in completed
            ]
        return pending

    def read(self) -> DataFrame:
        """Read the committed rows, with `airport_icao`, `chunk_index` and `chunk_start`."""
        version_dfs = map(self._saves.load, self._saves.versions())
        df = reduce(
            DataFrame.unionByName,
            version_dfs,
            schemas.empty_table(self.spark, _CHUNK_SCHEMA),
        )
        start = self.airports.setting("start_time") + interval_literal(
            self.length
        ) * F.col("chunk_index")
        return df.filter(self.airports.includes()).withColumn("chunk_start", start)

    def _save(self, flights: DataFrame, chunks: dict[str, list[int]]) -> None:
        airports = self.airports.only(chunks)
        airport_chunks = map_lookup(chunks, c.AIRPORT, "array<int>")
        starts = [
            a.start_time + i * self.length
            for a in airports
            for i in chunks[a.airport_icao]
        ]
        batch_start = timestamp_literal(min(starts))
        batch_end = timestamp_literal(max(starts) + self.length)
        in_batch_range = any_of(
            F.col(time).between(batch_start, batch_end)
            for time in (c.TAKEOFF, *c.ARRIVAL_TIMES)
        )
        chunk_index = periods_between(
            airports.setting("start_time"), "first_seen", self.length
        )
        batch_df = (
            get_visits_in_window(flights.filter(in_batch_range), airports)
            .withColumn("chunk_index", chunk_index.cast("int"))
            .filter(F.array_contains(airport_chunks, F.col("chunk_index")))
            .select(_CHUNK_SCHEMA.names)
            # Rebalance to avoid small files while still splitting skewed chunks across tasks.
            .hint("rebalance", *_CHUNK_KEYS)
        )
        commit_metadata = {
            a.airport_icao: {
                "layout": self._layout(a),
                "chunks": chunks[a.airport_icao],
            }
            for a in airports
        }
        self._saves.save(batch_df, note=json.dumps(commit_metadata))

    @property
    def _saves(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.folder, _CHUNK_SCHEMA, tuple(_CHUNK_KEYS)
        )

    def _layout(self, airport: Airport) -> str:
        return f"{airport.start_time} to {airport.end_time} in chunks of {self.length}"


def extract_in_chunks(
    spark: SparkSession,
    source_dir: str,
    *,
    output_dir: str | None = None,
    chunk_length: timedelta = CHUNK_LENGTH,
) -> DataFrame:
    """Write the flight chunks missing from `output_dir` and summarize all stored chunks."""
    tables = SourceTables(spark, source_dir)
    job = ChunkedExtract(
        spark, resolve_output_folder(spark, output_dir), tables.airports, chunk_length
    )
    job.run(tables["flights"])
    return (
        job.read()
        .groupBy(*_CHUNK_KEYS, "chunk_start")
        .agg(
            F.expr("count(*) AS saved_rows"),
            F.expr(f"count(DISTINCT {c.FLIGHT_ID}) AS saved_flights"),
            F.expr("min(row_id) AS min_row_id"),
            F.expr("max(row_id) AS max_row_id"),
        )
    )
